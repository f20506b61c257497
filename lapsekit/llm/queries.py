"""Queries that run each corpus operator on a full table in a data directory, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.contamination import find_contamination
from lapsekit.llm.language import fit_language_identifier
from lapsekit.llm.language_model import score_documents
from lapsekit.llm.licenses import scan_licenses
from lapsekit.llm.near_duplicates import find_duplicate_groups
from lapsekit.llm.personal_data import fit_tagger
from lapsekit.llm.personal_patterns import KINDS
from lapsekit.llm.search import quantize, top_k
from lapsekit.llm.secret_scan import fit_scanner
from lapsekit.llm.sharding import SlotMap
from lapsekit.llm.starter_labels import (
    generate_labelled_findings,
    generate_personal_data_examples,
)
from lapsekit.llm.tokenizer import PieceModel, encode
from lapsekit.session import scratch_folder

SHARDS = 40
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` values."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token and decode it, returning the token count and ID and text digests."""
    return encode(_read_table(spark, data_dir), PieceModel(), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = _read_table(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    return (
        fit_language_identifier(docs.filter(~is_held_out))
        .identify(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            F.col("lang").alias("lang_pred"),
            "score",
            F.size("spans").cast("long").alias("n_spans"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern and predicted PII spans, with counts and a digest of the pattern matches."""
    spans_df = fit_tagger(generate_personal_data_examples(spark)).find(
        _read_table(spark, data_dir)
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        _format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    return find_contamination(
        _read_table(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and Pitman-Yor models trained on 90% of the corpus."""
    return score_documents(
        _read_table(spark, data_dir), training=_assign_fold(10) != 0
    ).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size; ``slot`` is the position within the shard."""
    docs = _read_table(spark, data_dir)
    slot_map = SlotMap(spark, scratch_folder(spark, "slot-map"))
    version = slot_map.rebalance(docs, SHARDS)
    return slot_map.assign(
        docs, F.crc32(F.coalesce("text", F.lit(""))), version
    ).select(
        "doc_id",
        "size",
        F.col("payload").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate credential count and the spans confirmed by the forest classifier."""
    return (
        fit_scanner(generate_labelled_findings(spark))
        .scan(_read_table(spark, data_dir))
        .select(
            "doc_id",
            "n_candidates",
            F.size("secrets").cast("long").alias("n_secrets"),
            _format_spans("secrets").alias("spans"),
            F.coalesce(F.array_max("secrets.probability"), F.lit(0.0)).alias("score"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles and a Jaccard index of at least 0.8."""
    return find_duplicate_groups(_read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors_df = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with match positions and labels for the three most common notices."""
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(_read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten(base_matches["labels"]))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permitted",
    )
