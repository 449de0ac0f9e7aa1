"""Queries for profiling the stored features before training."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import profiling, sketches
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.sources.tables import read_table


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null count, range, mean, exact median and standard deviation.

    Returns ``(feature, n_values, n_nulls, min_value, max_value, mean_value, median_value, stddev_value)``.
    """
    return profiling.summarize_features(read_table(spark, data_dir, "stored_features"))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram bin counts for plotting each feature's distribution.

    Returns ``(feature, bin_no, n_values, share)`` for the non-empty bins.
    """
    return profiling.compute_histograms(read_table(spark, data_dir, "stored_features"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features.

    Returns ``(feature_a, feature_b, n_pairs, correlation)`` for all 45 pairs.
    """
    return profiling.compute_correlations(
        ensure_parallelism(read_table(spark, data_dir, "stored_features"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's deciles, for binning and scaling.

    Returns ``(feature, decile, n_values, estimate)``. The rank error is at most 0.04%.
    """
    return sketches.estimate_deciles(
        ensure_parallelism(read_table(spark, data_dir, "stored_features"))
    )


def author_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating, helpfulness and sentiment statistics per author.

    Returns ``reviewer_id``, ``n_rows``, the means of stars, helpful rate, polarity and subjectivity, and
    ``stddev_polarity``.
    """
    return profiling.compute_author_profiles(
        read_table(spark, data_dir, "stored_features")
    )
