"""Descriptive statistics of feature columns, for inspecting the data before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    inline,
    lit,
    posexplode,
    signum,
    spark_partition_id,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from quillprint.functions.columns import to_double_array, string_array
from quillprint.functions.numbers import snap_to_zero
from quillprint.operators.partitioning import get_parallelism
from quillprint.schemas import FEATURES
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

BINS_PER_UNIT = 10


def unpivot_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpivot the feature columns into ``(feature, value)`` rows, dropping nulls."""
    exploded_df = df.select(
        posexplode(to_double_array(features)).alias("position", "value")
    )
    unpivoted_df = exploded_df.select(
        string_array(features)[col("position")].alias("feature"), "value"
    )
    return unpivoted_df.where(col("value").isNotNull())


def compute_exact_medians(values_df: DataFrame) -> DataFrame:
    """Return ``(feature, median_value)`` for ``unpivot_features`` output, using a distributed sort of distinct values.

    Spark's built-in ``median`` holds all distinct values of a feature in one task. This range-partitions them instead,
    uses the partition counts to locate the median, and scans only the partitions that contain it.
    """
    counts_df = values_df.groupBy("feature", "value").agg(count("*").alias("n"))
    partitioned_df = counts_df.repartitionByRange(
        get_parallelism(values_df), "feature", "value"
    )
    ranges_df = materialize(partitioned_df.withColumn("range_no", spark_partition_id()))
    n = col("n")
    n_before = col("before")
    n_values = col("n_values")
    contains_median = (2 * n_before <= n_values) & (2 * (n_before + n) >= n_values)

    window = Window.partitionBy("feature")
    sizes_df = ranges_df.groupBy("feature", "range_no").agg(F.sum(n).alias("n"))
    sizes_df = sizes_df.withColumns(
        {
            "before": _exclusive_running_total(window, "range_no"),
            "n_values": F.sum(n).over(window),
        }
    )
    median_ranges_df = broadcast(sizes_df.where(contains_median).drop("n"))

    local_offset = _exclusive_running_total(
        Window.partitionBy("feature", "range_no"), "value"
    )
    ranked_df = ranges_df.join(median_ranges_df, ["feature", "range_no"]).withColumn(
        "before", n_before + local_offset
    )
    return (
        ranked_df.where(contains_median)
        .groupBy("feature")
        .agg(avg("value").alias("median_value"))
    )


def _exclusive_running_total(window: WindowSpec, order_col: str) -> Column:
    return F.sum("n").over(
        window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n")


def summarize_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's value and null counts, min, max, mean, exact median and sample standard deviation."""

    def build_stats(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_nulls"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )

    stats_df = df.agg(array(*map(build_stats, features)).alias("features")).select(
        inline("features")
    )
    summary_df = stats_df.join(
        broadcast(compute_exact_medians(unpivot_features(df, features))),
        "feature",
        "left",
    )
    stat_cols = ("min_value", "max_value", "mean_value", "median_value", "stddev_value")
    return summary_df.select(
        "feature",
        "n_values",
        "n_nulls",
        *(snap_to_zero(col(c)).alias(c) for c in stat_cols)
    )


def compute_histograms(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``(feature, bin_no, n_values, share)``. The bin width is 1 for star ratings and 0.1 otherwise."""
    scale = when(col("feature") == "stars", 1).otherwise(BINS_PER_UNIT)
    bins = unpivot_features(df, features).groupBy(
        "feature", floor(col("value") * scale).alias("bin_no")
    )
    share = col("n_values") / F.sum("n_values").over(Window.partitionBy("feature"))
    return bins.agg(count("*").alias("n_values")).withColumn("share", share)


def compute_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both features are non-null; null if either is constant."""
    names = sorted(features)
    i = col("i")
    j = col("j")
    a = col("a")
    b = col("b")
    value_pairs_df = (
        df.select(to_double_array(names).alias("cells"))
        .select("cells", posexplode("cells").alias("i", "a"))
        .select(i, a, posexplode("cells").alias("j", "b"))
        .where((i < j) & a.isNotNull() & b.isNotNull())
    )
    # Rounding error can give a constant feature a tiny variance, so detect constants by comparing min and max.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    corr_df = value_pairs_df.groupBy(i, j).agg(
        count("*").alias("n"), when(both_vary, clamped).alias("correlation")
    )

    pairs = [(*first, *second) for first, second in combinations(enumerate(names), 2)]
    feature_pairs_df = create_local_df(
        df.sparkSession, pairs, "i int, feature_a string, j int, feature_b string"
    )
    return feature_pairs_df.join(broadcast(corr_df), ["i", "j"], "left").select(
        "feature_a", "feature_b", coalesce("n", lit(0)).alias("n_pairs"), "correlation"
    )


def compute_author_profiles(df: DataFrame) -> DataFrame:
    """Return the row count and the rating, helpfulness and sentiment statistics for each non-null author."""
    metrics = {
        "mean_stars": avg("stars"),
        "mean_helpful_rate": avg("helpful_rate"),
        "mean_polarity": avg("avg_polarity"),
        "mean_subjectivity": avg("avg_subjectivity"),
        "stddev_polarity": stddev_samp("avg_polarity"),
    }
    by_author = df.where(col("reviewer_id").isNotNull()).groupBy("reviewer_id")
    return by_author.agg(
        count("*").alias("n_rows"),
        *(snap_to_zero(m).alias(name) for name, m in metrics.items())
    )


def summarize_sentiment_by_stars(scored_df: DataFrame) -> DataFrame:
    """Return the total, positive and negative review counts and the mean sentiment for each star rating."""
    polarity = col("avg_polarity")
    by_stars = scored_df.where(col("stars").isNotNull()).groupBy("stars")
    return by_stars.agg(
        count("*").alias("n_reviews"),
        count_if(polarity > 0).alias("n_positive"),
        count_if(polarity < 0).alias("n_negative"),
        snap_to_zero(avg(polarity)).alias("mean_polarity"),
        snap_to_zero(avg("avg_subjectivity")).alias("mean_subjectivity"),
    )


def compute_author_moments(df: DataFrame, feature_array: Column) -> DataFrame:
    """Compute the moments of the non-null values per ``reviewer_id`` and ``position`` in ``feature_array``.

    Returns ``n``, ``mean``, ``variance``, ``lowest`` and ``highest``, plus ``overall_mean`` across all authors.
    """
    values_df = df.select(
        "reviewer_id", posexplode(feature_array).alias("position", "value")
    )
    moments_df = values_df.groupBy("reviewer_id", "position").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    feature_window = Window.partitionBy("position")
    total = F.sum(col("n") * col("mean")).over(feature_window)
    return moments_df.withColumn(
        "overall_mean", try_divide(total, F.sum("n").over(feature_window))
    )


def compute_separability(
    df: DataFrame, feature_array: Column, features: Sequence[str]
) -> DataFrame:
    """Return ``(feature, n_values, author_share)``, the ratio of between-author to total variance for each feature."""
    ss_between = F.sum(col("n") * (col("mean") - col("overall_mean")) ** 2)
    ss_within = F.sum(col("n") * col("variance"))
    share = when(
        F.min("lowest") < F.max("highest"),
        try_divide(ss_between, ss_between + ss_within),
    )
    by_feature = compute_author_moments(df, feature_array).groupBy("position")
    shares_df = by_feature.agg(
        F.sum("n").alias("n_values"), share.alias("author_share")
    )
    return shares_df.select(
        string_array(features)[col("position")].alias("feature"),
        "n_values",
        "author_share",
    )
