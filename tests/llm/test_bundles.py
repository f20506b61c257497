import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsekit.llm.arrays import distinct, to_list_array
from lapsekit.llm.bundles import (
    Inbox,
    _encode_varints,
    build_bundles,
    decompress_byte_planes,
    compress_byte_planes,
)

counts = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))


@given(counts, counts)
def test_inbox_decodes_varints_in_sender_order(second, first):
    encoded = _encode_varints(
        to_list_array(
            np.array(second + first, np.int64), np.array([len(second), len(first)])
        )
    )
    inbox = Inbox(pa.table({"target": [0, 0], "sender": [7, -3], "n": encoded}))
    assert inbox["n"].tolist() == first + second
    assert inbox.senders("n").tolist() == [-3] * len(first) + [7] * len(second)


@given(counts)
def test_compression_and_dictionary_encoding_round_trip(values):
    keys = np.array(values, np.int64)
    assert (
        decompress_byte_planes(pa.array(compress_byte_planes(keys)), len(keys)).tolist()
        == values
    )
    unique_keys, inverse_indices = distinct(keys)
    assert (unique_keys.tolist(), unique_keys[inverse_indices].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_responses_are_returned_in_request_order():
    target_shards = np.array([2, 0, 2, 1, 0])
    responses = build_bundles(-1, target_shards, n=np.arange(5)).rename_columns(
        ["sender", "target", "n"]
    )
    assert Inbox(responses.take([2, 0, 1])).answers("n", target_shards).to_pylist() == [
        0,
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(RuntimeError, match="answers are missing"):
        Inbox(responses.slice(1)).answers("n", target_shards)
