"""The corpus operators with their production settings, each as a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from quillprint.llm.backoff import compute_backoff_scores
from quillprint.llm.decontamination import find_contamination
from quillprint.llm.documents import read_benchmark, read_documents
from quillprint.llm.encoding import encode
from quillprint.llm.language_id import LanguageIdentifier
from quillprint.llm.line_dedup import dedup_lines
from quillprint.llm.near_duplicates import find_near_duplicates
from quillprint.llm.pieces import PieceModel
from quillprint.llm.quality import evaluate_quality
from quillprint.llm.sharding import shuffle_into_shards
from quillprint.llm.token_counts import count_tokens
from quillprint.operators.partitioning import ensure_parallelism

N_SHARDS = 16


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity, and whether its id is the one to keep.

    ``kept`` is determined per id, so duplicate rows share the same value. ``drop_near_duplicates`` keeps only one.
    """
    groups = find_near_duplicates(_load_documents(spark, data_dir)).drop("doc_key")
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document's text."""
    return dedup_lines(_load_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the labels. The rest are marked ``held_out``."""
    identifier = LanguageIdentifier.fit(
        read_documents(spark, data_dir).where(~_is_held_out())
    )
    predictions = identifier.identify(_load_documents(spark, data_dir))
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    return find_contamination(
        _load_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and in SentencePiece tokens."""
    return count_tokens(_load_documents(spark, data_dir), PieceModel.load())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether it passes the base thresholds and the outlier test."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_load_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of the corpus shuffled into 16 shards of equal row count. Null text is treated as empty."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(
        read_documents(spark, data_dir), N_SHARDS, is_file_scan=True
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, and whether they round-trip to the original text."""
    return encode(_load_documents(spark, data_dir), PieceModel.load())


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model built from all other documents."""
    return compute_backoff_scores(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
