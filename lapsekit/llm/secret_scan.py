"""Credential scanning: high-recall rules generate candidates, and a random forest filters out the false positives.

The forest is trained with MLlib on a table of labelled findings. Candidate detection, feature extraction and scoring
then run in one pass over the corpus, without a shuffle, so a secret's value never leaves the task that found it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.forest import Forest, export_forest
from lapsekit.llm.secret_candidates import (
    PREFILTER_PATTERN,
    candidates,
    extract_features,
)
from lapsekit.llm.texts import redact_spans, make_text_udf
from lapsekit.session import cached

CANDIDATES_PER_BATCH = 4096
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, probability: double>>"
)


def _resolve_path_column(docs: DataFrame, path: Column | str | None) -> Column | str:
    if path is not None:
        return path
    return "source" if "source" in docs.columns else F.lit("")


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its predicted probability is at least ``threshold``.

    The ``path`` argument gives each text's source path. It defaults to the ``source`` column, or to an empty string
    if that column is missing.
    """

    forest: Forest
    threshold: float = 0.5

    def _judge(
        self, texts: pa.Array, paths: pa.Array
    ) -> list[list[tuple[str, int, int, float]]]:
        findings = [[] for _ in range(len(texts))]
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist()
        row_candidates = (
            (row, candidate)
            for row in matched_rows
            for candidate in candidates(texts[row].as_py())
        )
        while batch := list(islice(row_candidates, CANDIDATES_PER_BATCH)):
            features = np.array(
                [
                    extract_features(c.value, paths[row].as_py(), c.before, c.after)
                    for row, c in batch
                ]
            )
            for (row, candidate), probability in zip(
                batch, self.forest.probabilities(features), strict=True
            ):
                findings[row].append(
                    (candidate.kind, candidate.start, candidate.end, probability)
                )
        return findings

    def _findings(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
        }
        return pa.array(self._judge(texts, paths), pa.list_(pa.struct(fields)))

    def _redacted(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        return redact_spans(
            texts,
            (
                [span for span in row if span[-1] >= self.threshold]
                for row in self._judge(texts, paths)
            ),
        )

    def findings_in(self, text: Column | str, path: Column | str) -> Column:
        """Return all candidates in a text as ``kind, start, end, probability``, sorted by start.

        Offsets are in code points.
        """
        return make_text_udf(self._findings, FINDINGS_SCHEMA)(text, path)

    def scan(self, docs: DataFrame, path: Column | str | None = None) -> DataFrame:
        """Return ``doc_id, n_candidates, secrets`` for every row, including duplicates.

        A null text or path is treated as empty.
        """
        findings_df = docs.select(
            "doc_id",
            self.findings_in("text", _resolve_path_column(docs, path)).alias(
                "findings"
            ),
        )
        secrets = F.filter(
            "findings", lambda finding: finding["probability"] >= self.threshold
        ).alias("secrets")
        return findings_df.select(
            "doc_id", F.size("findings").cast("long").alias("n_candidates"), secrets
        )

    def redact(self, docs: DataFrame, path: Column | str | None = None) -> DataFrame:
        """Replace each secret in ``text`` with ``[KIND]``, keeping all rows and columns. A null text stays null."""
        redacted_text = make_text_udf(self._redacted, "string")(
            "text", _resolve_path_column(docs, path)
        )
        return docs.withColumn("text", F.coalesce(redacted_text, "text"))


def build_finding_features(findings: DataFrame) -> DataFrame:
    """Convert labelled findings to the ``features, label`` columns that MLlib expects."""

    def extract_batch_features(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([list(map(float, extract_features(*row))) for row in rows])

    features = make_text_udf(extract_batch_features, "array<double>")(
        "value", "path", "before", "after"
    )
    label = F.col("is_secret").cast("double")
    return findings.select(
        array_to_vector(features).alias("features"), label.alias("label")
    )


def fit_scanner(
    findings: DataFrame, num_trees: int = 60, max_depth: int = 10, seed: int = 0
) -> SecretScanner:
    """Train a scanner on labelled ``findings`` with the columns ``value, path, before, after, is_secret``.

    Unlabelled rows are ignored, and other nulls are treated as empty. Raises ``ValueError`` if either class is missing.
    """
    with cached(
        build_finding_features(findings.filter("is_secret IS NOT NULL"))
    ) as training_df:
        if training_df.select("label").distinct().count() < 2:
            raise ValueError(
                "the findings must include both secrets and false positives"
            )
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(training_df)
    return SecretScanner(export_forest(findings.sparkSession, model))
