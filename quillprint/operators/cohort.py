"""Selection of the authors to model: those with enough reviews to train on, but not implausibly many."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, row_number, when

from quillprint.operators.joins import Measured
from quillprint.operators.partitioning import has_few_splits, get_parallelism

_MIN_REVIEWS_PER_TASK = 2_000


@dataclass(frozen=True)
class CohortRule:
    """Selects the top ``max_authors`` authors by review count among those with ``min_reviews`` to ``max_reviews``.

    With an author limit, the cohort never exceeds ``max_authors * max_reviews`` rows, regardless of input size.
    ``max_authors=None`` includes every author whose review count is in range.
    """

    min_reviews: int = 200
    max_reviews: int = 10_000
    max_authors: int | None = 100


DEFAULT_COHORT = CohortRule()


def count_reviews_by_author(df: DataFrame) -> DataFrame:
    """Return ``(reviewer_id, num_of_reviews)`` for every non-null author."""
    non_null_df = df.where(col("reviewer_id").isNotNull())
    return non_null_df.groupBy("reviewer_id").agg(F.count("*").alias("num_of_reviews"))


def with_band(counts: DataFrame, config: CohortRule = DEFAULT_COHORT) -> DataFrame:
    """Add ``band``, indicating whether an author's review count is below, inside or above the configured range."""
    count = col("num_of_reviews")
    band = (
        when(count < config.min_reviews, "below")
        .when(count > config.max_reviews, "above")
        .otherwise("inside")
    )
    return counts.withColumn("band", band)


def select_authors(counts: DataFrame, config: CohortRule = DEFAULT_COHORT) -> DataFrame:
    """Return the selected authors' counts. Authors outside the range are filtered out before the limit is applied."""
    eligible = counts.where(
        col("num_of_reviews").between(config.min_reviews, config.max_reviews)
    )
    if config.max_authors is None:
        return eligible
    return eligible.orderBy(*_author_rank_order()).limit(config.max_authors)


def with_author_rank(authors: DataFrame) -> DataFrame:
    """Add ``place``, the one-based rank by review count, to a bounded list of authors."""
    return authors.withColumn(
        "place", row_number().over(Window.orderBy(*_author_rank_order()))
    )


def filter_to_cohort(df: DataFrame, config: CohortRule = DEFAULT_COHORT) -> DataFrame:
    """Filter to rows by the selected authors. With an author limit, only the counts are shuffled, never the rows."""
    authors = select_authors(count_reviews_by_author(df), config).select("reviewer_id")
    if config.max_authors is None:
        return (
            Measured.of(authors)
            .join_to(df, ["reviewer_id"], "semi")
            .select(*df.columns)
        )
    return df.join(broadcast(authors), "reviewer_id", "semi").select(*df.columns)


def prepare_cohort_reviews(
    reviews: DataFrame, config: CohortRule = DEFAULT_COHORT
) -> DataFrame:
    """Return the cohort's reviews, partitioned for text processing.

    A cohort with an author limit is spread sparsely over the input splits, so it is repartitioned. One without a limit
    may cover much of the input, so it keeps its partitioning unless there are too few splits.
    """
    cohort_reviews = filter_to_cohort(reviews, config)
    n_partitions = get_parallelism(reviews)
    if config.max_authors is not None:
        n_partitions = min(
            n_partitions,
            config.max_authors * config.max_reviews // _MIN_REVIEWS_PER_TASK + 1,
        )
    elif not has_few_splits(reviews):
        return cohort_reviews
    return cohort_reviews.repartition(n_partitions, "review_id")


def _author_rank_order() -> list[Column]:
    return [desc("num_of_reviews"), asc("reviewer_id")]
