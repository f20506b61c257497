"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read back as the next stage's ``docs``. Every stage except the last preserves
its input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.contamination import drop_contaminated
from lapsekit.llm.language import fit_language_identifier
from lapsekit.llm.near_duplicates import drop_near_duplicates
from lapsekit.llm.scratch import ScratchTable
from lapsekit.llm.secret_scan import fit_scanner
from lapsekit.llm.starter_labels import generate_labelled_findings
from lapsekit.llm.tokenizer import PieceModel, encode

MIN_LANGUAGE_SCORE = 0.3
"""Low enough to accept clean trilingual text, where the dominant language covers only a third of the letters."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``, and drop texts that are null, have no letters or match no known language.

    If ``lang`` is null in every row, all texts that contain letters are kept.
    """
    return fit_language_identifier(docs).keep_recognised(docs, MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and set ``n_chars`` to the redacted length. No rows are dropped."""
    return (
        fit_scanner(generate_labelled_findings(spark))
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` and the decoded ``text``. Null text is encoded as just the EOS id."""
    return encode(docs, PieceModel(), with_decoded=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each checkpoint once the next one has been written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
