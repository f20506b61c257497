"""Configuration shared by all jobs."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

ALL_HISTORY = 0
"""Sentinel lookback for an unbounded window over all earlier days."""

MAX_PERIOD_DAYS = 999

_ACTION_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class ChurnSpec:
    """Defines activity, churn and the features to derive. Invalid settings raise ``ValueError``.

    Attributes:
        actions: All actions used to compute features. The names become column and directory names.
        activity_actions: The actions that make a user active on a day.
        start: Start of the label date range (inclusive).
        end: End of the label date range (exclusive). Events outside the range still count as history or return visits.
        horizon_days: An active day is labelled churned if the user's next one is at least this many days later, or absent.
        lookbacks: Lengths in days of the feature windows, which end before the label date. 0 means all history.
        period_lengths: Lengths in days of the reporting periods.
        mean_actions: The actions whose mean-time outputs are stored; all of them if ``None``.
        observed_through: The last day that the log covers completely, if known.
        compat: Produce legacy feature values: an empty window counts as 1, and timestamps are encoded as the number
            ``yyyyMMddHHmmss`` instead of as seconds.
    """

    actions: tuple[str, ...]
    activity_actions: tuple[str, ...]
    start: date
    end: date
    horizon_days: int = 28
    lookbacks: tuple[int, ...] = (0, 1, 2, 7, 28)
    period_lengths: tuple[int, ...] = (1, 2, 7, 28)
    mean_actions: tuple[str, ...] | None = None
    observed_through: date | None = None
    compat: bool = False

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the date range is reversed: {self.start} to {self.end}")
        if self.horizon_days < 1:
            raise ValueError(
                f"the horizon must be at least 1 day, not {self.horizon_days}"
            )
        if (
            not self.lookbacks
            or min(self.lookbacks) < 0
            or _has_duplicates(self.lookbacks)
        ):
            raise ValueError(
                f"lookbacks must be distinct and not negative: {self.lookbacks}"
            )
        lengths = self.period_lengths
        if (
            not lengths
            or min(lengths) < 1
            or max(lengths) > MAX_PERIOD_DAYS
            or _has_duplicates(lengths)
        ):
            raise ValueError(
                f"period lengths must be distinct and from 1 to {MAX_PERIOD_DAYS}: {lengths}"
            )
        if not all(map(_ACTION_NAME.fullmatch, self.actions)) or _has_duplicates(
            [name.lower() for name in self.actions]
        ):
            raise ValueError(
                f"actions must be distinct names of letters, digits and underscores: {self.actions}"
            )
        if not self.activity_actions:
            raise ValueError("at least one action must count as activity")
        unknown_actions = {*self.activity_actions, *(self.mean_actions or ())} - set(
            self.actions
        )
        if unknown_actions:
            raise ValueError(f"not among the actions: {sorted(unknown_actions)}")

    @property
    def last_day(self) -> date:
        """The last day in the label date range."""
        return self.end - timedelta(days=1)

    @property
    def days(self) -> list[date]:
        """All days in the label date range."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    @property
    def grace(self) -> timedelta:
        """The longest gap between active days that does not count as churn."""
        return timedelta(days=self.horizon_days - 1)

    @property
    def last_observed_day(self) -> date:
        """``observed_through``, for jobs that require it. Raises ``ValueError`` if it is not set."""
        if self.observed_through is None:
            raise ValueError(
                "this job needs observed_through, the last day that the log covers"
            )
        return self.observed_through

    @property
    def last_settled_day(self) -> date:
        """The last day whose churn horizon is fully observed, so its label is final."""
        return self.last_observed_day - self.grace

    def between(self, first_day: date, last_day: date) -> ChurnSpec:
        """Return a copy covering ``first_day`` through ``last_day``, inclusive."""
        return replace(self, start=first_day, end=last_day + timedelta(days=1))

    def settled(self) -> ChurnSpec:
        """Return a copy restricted to the days whose labels are final."""
        end = min(self.end, self.last_settled_day + timedelta(days=1))
        return replace(self, end=max(self.start, end))

    def fingerprint(self, *context: str) -> str:
        """Return a hash of all settings and ``context``, for change detection."""
        payload = json.dumps([asdict(self), context], sort_keys=True, default=str)
        return hashlib.sha256(payload.encode()).hexdigest()[:16]


def _has_duplicates(values) -> bool:
    return len(set(values)) < len(values)


# Action tables and label date range for the web product's churn study.
WEB_PRODUCT = ChurnSpec(
    actions=(
        "eduse",
        "vprice",
        "landan",
        "ed20",
        "ed50",
        "clickpub",
        "custfav",
        "custdom",
        "custsubdom",
        "custfbim",
        "seo",
    ),
    activity_actions=("eduse", "vprice", "landan"),
    mean_actions=("ed20", "ed50"),
    start=date(2014, 1, 1),
    end=date(2014, 7, 20),
    observed_through=date(2014, 7, 31),
)
WEB_PRODUCT_LOGGED_SINCE = date(2013, 10, 1)
WEB_PRODUCT_PLANS = ("free", "starter", "pro", "pro_yearly")
