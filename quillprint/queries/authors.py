"""Queries for author cohort selection and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import cohort
from quillprint.operators.k_core import compute_k_core
from quillprint.operators.splits import compute_class_distribution
from quillprint.plans.training_table import write_splits
from quillprint.sources.tables import read_table
from quillprint.sources.workspace import new_scratch_path


def reviews_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per author and label each count as below, inside or above the cohort's review count range.

    Returns ``(reviewer_id, num_of_reviews, band)``. Names are compared exactly; anonymous reviews are excluded.
    """
    return cohort.with_band(
        cohort.count_reviews_by_author(read_table(spark, data_dir, "reviews"))
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors to model: the top 100 by review count among those with 200 to 10,000 reviews.

    Returns ``(reviewer_id, num_of_reviews, place)``. ``place`` is a 1-based rank, with ties broken by name ascending.
    """
    return cohort.with_author_rank(
        cohort.select_authors(
            cohort.count_reviews_by_author(read_table(spark, data_dir, "reviews"))
        )
    )


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort: the ID and author of every review written by one of the top authors."""
    return cohort.filter_to_cohort(
        read_table(spark, data_dir, "reviews").select("review_id", "reviewer_id")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort deterministically into about 70% training and 30% test reviews, and write each set separately.

    Returns ``(review_id, reviewer_id, draw, split_name)``. ``draw`` is a hash bucket based only on the review ID.
    """
    return write_splits(
        select_cohort(spark, data_dir), new_scratch_path(spark, "splits")
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort author's review count and share in the training and test sets, to check class balance.

    Returns ``(split_name, reviewer_id, n_reviews, share)``, including rows with a count of 0.
    """
    return compute_class_distribution(select_cohort(spark, data_dir))


def five_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest subset in which every author and every product has at least five reviews.

    Authors and products with fewer reviews provide too little training data. Returns ``(review_id, reviewer_id,
    product_id)``.
    """
    return compute_k_core(
        read_table(spark, data_dir, "reviews").select(
            "review_id", "reviewer_id", "product_id"
        ),
        k=5,
    )
