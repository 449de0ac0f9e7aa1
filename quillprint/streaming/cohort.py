"""Incrementally maintain the cohort table as authors enter and leave the cohort."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quillprint.concurrency import run_concurrently
from quillprint.operators.cohort import (
    DEFAULT_COHORT,
    CohortRule,
    count_reviews_by_author,
    select_authors,
)
from quillprint.operators.edits import compute_updated_totals
from quillprint.operators.joins import Measured
from quillprint.sources.stored_table import VersionedTable
from quillprint.streaming.batches import BatchCommitTracker, start


class CohortTables(NamedTuple):
    """Tables for the review-to-author history, running counts per author, and cohort reviews with those counts."""

    authorship: VersionedTable
    counts: VersionedTable
    cohort: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Open the three tables under ``path``, creating any that do not exist."""

        def open_table(name: str, ddl: str, key: str) -> VersionedTable:
            return VersionedTable.create(
                spark, f"{path}/{name}", StructType.fromDDL(ddl), [key]
            )

        return cls(
            open_table(
                "authorship", "review_id bigint, reviewer_id string", "review_id"
            ),
            open_table(
                "counts", "reviewer_id string, num_of_reviews bigint", "reviewer_id"
            ),
            open_table(
                "cohort",
                "review_id bigint, reviewer_id string, num_of_reviews bigint",
                "review_id",
            ),
        )


def start_cohort_updates(
    reviews_df: DataFrame,
    path: str,
    config: CohortRule = DEFAULT_COHORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the cohort table after each micro-batch with all reviews by the authors ``config`` currently selects."""
    spark = reviews_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = CohortTables.at(spark, path)
        tracker = BatchCommitTracker("cohort", batch_id)

        def append_authorship() -> None:
            if tracker.is_due(tables.authorship):
                tables.authorship.append(
                    batch_df.sortWithinPartitions("reviewer_id"), **tracker.notes
                )

        def upsert_counts() -> None:
            if tracker.is_due(tables.counts):
                counts_df = compute_updated_totals(
                    tables.counts.read(),
                    count_reviews_by_author(batch_df),
                    "reviewer_id",
                )
                tables.counts.merge(counts_df, **tracker.notes)

        run_concurrently(spark, append_authorship, upsert_counts)
        if tracker.is_due(tables.cohort):
            tables.cohort.replace(
                _compute_updated_cohort(tables, batch_df, config), **tracker.notes
            )

    authorship_df = reviews_df.where(col("reviewer_id").isNotNull()).select(
        "review_id", "reviewer_id"
    )
    return start(authorship_df, process_batch, f"{path}/_checkpoint", interval)


def _compute_updated_cohort(
    tables: CohortTables, batch_df: DataFrame, config: CohortRule
) -> DataFrame:
    """Return the cohort's reviews after applying a micro-batch.

    The full history is scanned only when an author enters the cohort; otherwise the previous cohort and the batch
    already contain every required row.
    """
    selected_authors = Measured.of(select_authors(tables.counts.read(), config))
    previous_cohort_df = tables.cohort.read().select(*batch_df.columns)
    previous_authors_df = previous_cohort_df.select("reviewer_id").distinct()
    no_new_authors = selected_authors.table.join(
        previous_authors_df, "reviewer_id", "anti"
    ).isEmpty()
    candidates_df = (
        previous_cohort_df.unionByName(batch_df)
        if no_new_authors
        else tables.authorship.read()
    )
    return selected_authors.join_to(candidates_df, ["reviewer_id"], "inner")
