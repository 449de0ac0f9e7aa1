"""Deterministic train/test splitting of reviews."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, lit, when

from quillprint.functions.numbers import safe_divide, seeded_hash_bucket


@dataclass(frozen=True)
class SplitRule:
    """A split based on a seeded hash of the review ID, so it is stable across repartitioning, retries and new data."""

    train_percent: int = 70
    seed: int = 42

    def draw(self) -> Column:
        """Return the review's hash bucket, from 0 to 99."""
        return seeded_hash_bucket(col("review_id"), self.seed)

    def is_training(self) -> Column:
        """Return whether the review belongs to the training set."""
        return self.draw() < self.train_percent

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into training and test DataFrames."""
        is_training = self.is_training()
        return df.where(is_training), df.where(~is_training)


DEFAULT_SPLIT = SplitRule()


def with_split(df: DataFrame, config: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Add ``draw`` (the hash bucket) and ``split_name`` (``train`` or ``test``)."""
    return df.withColumns(
        {
            "draw": config.draw(),
            "split_name": when(config.is_training(), "train").otherwise("test"),
        }
    )


def compute_class_distribution(
    df: DataFrame, config: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return each author's review count and share in each split, including zero counts."""
    is_training = config.is_training()
    per_author_df = df.groupBy("reviewer_id").agg(
        count_if(is_training).alias("train"), count_if(~is_training).alias("test")
    )
    split_sizes = per_author_df.agg(
        create_map(lit("train"), F.sum("train"), lit("test"), F.sum("test"))
    ).scalar()
    counts_df = per_author_df.unpivot(
        "reviewer_id", ["train", "test"], "split_name", "n_reviews"
    )
    share = safe_divide(col("n_reviews"), split_sizes[col("split_name")])
    return counts_df.select(
        "split_name", "reviewer_id", "n_reviews", share.alias("share")
    )
