"""Extract review features and load them into the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lpad
from pyspark.sql.types import StructField, StructType

from quillprint.operators.joins import Measured
from quillprint.operators.loading import validate_mapped_lines
from quillprint.operators.numbering import with_block_offsets
from quillprint.operators.partitioning import sort_by_author, ensure_parallelism
from quillprint.operators.sentiment import Lexicon, compute_review_features
from quillprint.plans.ingest import read_numbered_reviews
from quillprint.plans.loading import filter_loadable_records
from quillprint.schemas import FEATURE_TABLE, SCORED_REVIEW
from quillprint.sources.json_lines import (
    default_paths,
    read_json_lines,
    write_json_lines,
)
from quillprint.sources.lines import read_lines
from quillprint.sources.output import write_parquet
from quillprint.sources.publishing import publish
from quillprint.sources.stored_table import VersionedTable

FEATURE_PATHS = default_paths(FEATURE_TABLE)

_NON_NULL_FEATURE_SCHEMA = StructType(
    [StructField(field.name, field.dataType, nullable=False) for field in FEATURE_TABLE]
)


def extract_features(
    spark: SparkSession,
    reviews_path: str,
    lexicon: Lexicon,
    output_dir: str,
    name: str = "review_features",
    compressed: bool = False,
) -> str:
    """Compute features for a directory of numbered reviews, publish them as JSON lines and return the output path."""
    features = compute_review_features(
        ensure_parallelism(read_numbered_reviews(spark, reviews_path)), lexicon
    )
    return publish(
        spark,
        output_dir,
        name,
        lambda staging_path: write_json_lines(features, staging_path, compressed),
    )


def read_extracted_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature rows published by ``extract_features``."""
    return read_json_lines(spark, path, SCORED_REVIEW)


def feature_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the feature table, creating an empty one if it does not exist.

    NOT NULL constraints are enforced by the loaders, not by the storage layer.
    """
    return VersionedTable.create(
        spark, path, _NON_NULL_FEATURE_SCHEMA, key=["review_id"]
    )


def check_feature_lines(
    lines: DataFrame, paths: tuple[str, ...] = FEATURE_PATHS
) -> DataFrame:
    """Parse and validate JSON lines against the feature table schema, using one JSON path per column."""
    return validate_mapped_lines(lines, _NON_NULL_FEATURE_SCHEMA, paths)


def load_feature_files(
    table: VersionedTable,
    input_dir: str,
    quarantine_dir: str,
    paths: tuple[str, ...] = FEATURE_PATHS,
) -> None:
    """Bulk-load a directory of JSON feature files and rewrite the whole table sorted by author.

    Lines that would introduce a null or a duplicate ID are quarantined. Each loaded row replaces all existing rows
    with the same ID, so the load is idempotent. For small batches, see ``plans.loading``.
    """
    lines = read_lines(
        table.spark, input_dir, lambda raw_lines: check_feature_lines(raw_lines, paths)
    )
    rows = batch = filter_loadable_records(lines.rows, table.key, quarantine_dir)
    if table.version > 0:
        rows = (
            Measured.of(batch.select("review_id"))
            .join_to(table.read(), ["review_id"], "anti")
            .unionByName(batch)
        )
    table.replace(sort_by_author(rows))


def with_merge_outcome(
    merged: DataFrame, pre_merge: DataFrame, batch: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column to a merged table: ``updated``, ``inserted``, or ``kept`` if not in the batch."""
    existing_ids = (
        pre_merge.select("review_id").distinct().withColumn("outcome", lit("updated"))
    )
    outcomes = (
        batch.select("review_id")
        .join(existing_ids, "review_id", "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        Measured.of(outcomes)
        .join_to(merged, ["review_id"], "left")
        .fillna({"outcome": "kept"})
    )


def write_clustered(df: DataFrame, path: str) -> None:
    """Write Parquet files sorted by author, so that min/max statistics let single-author reads skip most data."""
    write_parquet(sort_by_author(df), path)


def describe_author_layout(spark: SparkSession, path: str) -> DataFrame:
    """Return ``n_rows``, ``first_row``, ``last_row`` and ``n_files`` for each author in a Parquet directory."""
    parquet_df = spark.read.schema("reviewer_id string").parquet(path)
    # Left-pad file names so that they still sort correctly when part numbers exceed five digits.
    file_name = lpad("_metadata.file_name", 100, " ").alias("file_name")
    rows = parquet_df.select("reviewer_id", file_name, "_metadata.row_index")
    global_index = col("offset") + col("row_index")
    by_author = with_block_offsets(rows, "file_name", count("*")).groupBy("reviewer_id")
    return by_author.agg(
        count("*").alias("n_rows"),
        F.min(global_index).alias("first_row"),
        F.max(global_index).alias("last_row"),
        count_distinct("offset").alias("n_files"),
    )
