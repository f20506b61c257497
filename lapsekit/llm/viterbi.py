"""Batched Viterbi decoding: each vectorized NumPy step advances all active sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lapsekit.llm.arrays import lengths_to_offsets, ranges


class TimeMajorLayout:
    """A packed layout that orders items by time step, then by descending sequence length.

    ``values[order]`` converts to this layout and ``values[places]`` restores the original order.
    """

    def __init__(self, lengths: np.ndarray):
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(active_counts)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.places = offsets[ranges(0, lengths)] + np.repeat(length_rank, lengths)
        self.order = np.empty_like(self.places)
        self.order[self.places] = np.arange(len(self.places))
        self._offsets = memoryview(offsets)

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield two slices per time step: the items that have a successor, and their successors."""
        steps = range(len(self._offsets) - 2)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self._offsets[step : step + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each item's state on its sequence's best path. ``transitions[a, b]`` scores the transition from a to b."""
    layout = TimeMajorLayout(lengths)
    path_scores = np.ascontiguousarray(scores[layout.order].T)
    transition_scores = transitions[:, :, None]
    for prev, curr in layout.links():
        best_incoming = (path_scores[:, None, prev] + transition_scores).max(axis=0)
        path_scores[:, curr] += best_incoming - best_incoming[0]
    states = path_scores.argmax(axis=0)
    for prev, curr in layout.links(backwards=True):
        states[prev] = (path_scores[:, prev] + transitions[:, states[curr]]).argmax(
            axis=0
        )
    return states[layout.places]


def viterbi_decode_with_penalty(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode with free self-transitions and a fixed ``penalty`` per state change, in time linear in the state count."""
    layout = TimeMajorLayout(lengths)
    path_scores = np.ascontiguousarray(scores[layout.order].T)
    for prev, curr in layout.links():
        prev_scores = path_scores[:, prev]
        path_scores[:, curr] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    states = path_scores.argmax(axis=0)
    item_indices = np.arange(len(scores))
    keep_state = path_scores >= path_scores.max(axis=0) - penalty
    for prev, curr in layout.links(backwards=True):
        np.copyto(
            states[prev],
            states[curr],
            where=keep_state[states[curr], item_indices[prev]],
        )
    return states[layout.places]
