"""Streaming churn scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date
from lapsekit.models.logistic import score
from lapsekit.operators.activity import filter_activity_events
from lapsekit.operators.features import feature_matrix
from lapsekit.operators.labels import LABEL_KEY
from lapsekit.operators.summary import recent_counts
from lapsekit.plans.ingest import SummaryStore
from lapsekit.session import cached
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import DEFAULT_BUCKETS, by_user
from lapsekit.sources.feed import accepted_rows
from lapsekit.spec import ChurnSpec
from lapsekit.streaming.job import StreamJob


class LiveScores(StreamJob):
    """Maintains ``day, user_id, first_ts, probability`` for the earliest delivered activity per user and day.

    Reads the raw feed and scores it with a count model. Features come from ``history``, a daily summary that must be
    seeded from the action tables and is updated by every batch. A delivery triggers rescoring of its user from the
    event date onward, so the table always matches batch scoring of all data received.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        spec: ChurnSpec,
        model: PipelineModel | None,
        user_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, target, spec, user_buckets)
        self.model = model

    @property
    def history(self) -> SummaryStore:
        return SummaryStore(self.spark, f"{self.target}/history", self.user_buckets)

    @property
    def scores(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.target}/scores", LABEL_KEY, [by_user(self.user_buckets)]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge(batch_df, self.spec)
        events = accepted_rows(batch_df, self.spec.actions)
        rows_to_score = filter_activity_events(events, self.spec).select(
            to_calendar_date().alias("day"), "user_id", F.col("ts").alias("first_ts")
        )
        with cached(
            events.groupBy("user_id").agg(F.min(to_calendar_date()).alias("since"))
        ) as rescore_from:
            affected_users = rescore_from.select("user_id")
            if self.scores.exists():
                stale_scores = (
                    self.scores.read(affected_users)
                    .join(rescore_from, "user_id")
                    .filter("day >= since")
                )
                rows_to_score = rows_to_score.union(
                    stale_scores.select(rows_to_score.columns)
                )
            anchors = rows_to_score.groupBy(*LABEL_KEY).agg(
                F.min("first_ts").alias("first_ts")
            )
            counts = recent_counts(
                self.history.summary.read(affected_users),
                rescore_from,
                max(self.spec.lookbacks),
            )
            scores = score(
                self.model, feature_matrix(counts, self.spec, ["count"], anchors)
            )
            self.scores.upsert(scores.select(*anchors.columns, "probability"), batch_id)

    def read(self) -> DataFrame:
        return self.scores.read()
