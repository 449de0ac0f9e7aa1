"""Helpers for partitioning DataFrames and controlling parallelism."""

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, spark_partition_id


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, i.e. the number of tasks it runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate the tasks needed to process a stored table, which may be far fewer than the shuffle partitions."""
    return max(get_parallelism(df), df.count() // rows_per_task)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() < get_parallelism(df)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive work uses every core. Large scans are not shuffled."""
    return df.repartition(get_parallelism(df)) if has_few_splits(df) else df


def ensure_review_parallelism(df: DataFrame) -> DataFrame:
    """Like ``ensure_parallelism``, but hash-partition by the unique review ID to avoid the sort round-robin needs."""
    return (
        df.repartition(get_parallelism(df), "review_id") if has_few_splits(df) else df
    )


def cogroup_block_pairs(
    left: DataFrame,
    left_key: str,
    n_left: int,
    right: DataFrame,
    right_key: str,
    n_right: int,
) -> PandasCogroupedOps:
    """Hash each side into blocks by a unique key, and cogroup every left/right block pair in its own task."""

    def replicate(
        df: DataFrame,
        key: str,
        n_blocks: int,
        stride: int,
        n_other: int,
        other_stride: int,
    ) -> GroupedData:
        first_tile = pmod(F.hash(key), n_blocks) * stride
        tile_ids = sequence(
            first_tile, first_tile + (n_other - 1) * other_stride, lit(other_stride)
        )
        return (
            df.withColumn("tile", explode(tile_ids))
            .repartitionById(n_left * n_right, "tile")
            .groupBy("tile")
        )

    left_tiles = replicate(left, left_key, n_left, n_right, n_right, 1)
    return left_tiles.cogroup(replicate(right, right_key, n_right, 1, n_left, n_right))


def sort_by_author(df: DataFrame) -> DataFrame:
    """Sort globally by author, allowing a skewed author to span several partitions.

    The review ID splits up an author's rows, and the source partition ID splits up heavily duplicated rows. Unlike a
    random salt, both are deterministic across task retries.
    """
    salted_df = df.withColumn("source_partition", spark_partition_id())
    return salted_df.orderBy("reviewer_id", "review_id", "source_partition").drop(
        "source_partition"
    )
