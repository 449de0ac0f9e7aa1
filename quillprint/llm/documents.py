"""Readers for the corpus tables and helpers for filtering out rejected documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, xxhash64

from quillprint.operators.joins import broadcast_if_small

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id`` and ``text``) that must not leak into training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def doc_key() -> Column:
    """Return a hash that, together with ``doc_id``, distinguishes documents with null or duplicate ids."""
    return xxhash64("doc_id", "text", isnull("text")).alias("doc_key")


def join_to_documents(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join findings to documents on ``doc_id`` and ``doc_key``, nesting the document columns in a ``doc`` struct."""
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        col("doc_id").alias("own_id"),
        doc_key().alias("own_key"),
    )
    join_condition = col("own_id").eqNullSafe(col("doc_id")) & (
        col("own_key") == col("doc_key")
    )
    return keyed_docs.join(broadcast_if_small(findings), join_condition, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected`` on ``doc_id`` and ``doc_key``, preserving all columns."""
    return join_to_documents(docs, rejected.select("doc_id", "doc_key"), "anti").select(
        "doc.*"
    )
