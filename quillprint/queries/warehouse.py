"""Queries for validating incoming data and maintaining the feature and cohort tables."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import dumps
from quillprint.operators.cohort import filter_to_cohort
from quillprint.operators.constraints import find_constraint_violations
from quillprint.plans import features
from quillprint.plans.cohort import export_cohort, create_cohort_table
from quillprint.plans.loading import load_lines
from quillprint.queries.inputs import QueryInputs
from quillprint.schemas import FEATURE_TABLE
from quillprint.sources.catalog import table_name
from quillprint.sources.csv_files import read_csv
from quillprint.sources.tables import read_table
from quillprint.sources.workspace import new_scratch_path, materialize_as_parquet


def audit_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each dump file that ingestion would accept or reject, broken down by rejection reason.

    Returns ``(file_name, status, n_lines, first_line_no)``.
    """
    return dumps.summarize_line_statuses(
        dumps.check_dump_lines(QueryInputs(spark, data_dir).lines("dump_lines"))
    )


def check_feature_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the stored feature table's declared NOT NULL and primary key constraints.

    Returns ``(rule_name, column_name, violations, n_rows)`` for every rule, including those with no violations.
    """
    return find_constraint_violations(
        read_table(spark, data_dir, "stored_features"), key="review_id"
    )


def cluster_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feature table sorted by author, and report each author's row range and file count.

    Returns ``(reviewer_id, n_rows, first_row, last_row, n_files)``, computed from the written files.
    """
    output_path = new_scratch_path(spark, "clustered-features")
    features.write_clustered(
        read_table(spark, data_dir, "stored_features"), output_path
    )
    return features.describe_author_layout(spark, output_path)


def merge_feature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batch into the feature table and return the merged table.

    Returns the columns of ``schemas.FEATURE_TABLE`` plus ``outcome`` (``updated``, ``inserted`` or ``kept``). Rows
    with no matching key in the batch are unchanged.
    """
    output_dir = new_scratch_path(spark, "merged-features")
    table = features.feature_table(spark, f"{output_dir}/table")
    table.append(read_table(spark, data_dir, "stored_features"))
    previous_snapshot = table.read()
    validated_lines = materialize_as_parquet(
        features.check_feature_lines(
            QueryInputs(spark, data_dir).lines("feature_lines")
        )
    )
    batch = load_lines(table, validated_lines, f"{output_dir}/quarantine")
    return features.with_merge_outcome(table.read(), previous_snapshot, batch)


def build_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort table from the feature rows of the 100 most prolific authors with 200 to 10,000 rows.

    Returns the columns of ``schemas.FEATURE_TABLE``. Duplicates and nulls are preserved.
    """
    output_path = new_scratch_path(spark, "cohort")
    return create_cohort_table(
        read_table(spark, data_dir, "stored_features"),
        table_name("cohort", output_path),
        output_path,
    )


def export_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort's feature rows to a single CSV file and read them back.

    The round trip is lossless, so the result matches ``build_cohort_table``.
    """
    output_path = new_scratch_path(spark, "cohort-csv")
    export_cohort(
        filter_to_cohort(read_table(spark, data_dir, "stored_features")), output_path
    )
    return read_csv(spark, output_path, FEATURE_TABLE)
