"""Assign consecutive global row indices without shuffling all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from quillprint.operators.joins import Measured
from quillprint.operators.partitioning import get_parallelism
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

_OFFSET_BYTES = 48


def with_block_offsets(df: DataFrame, block_col: str, size_expr: Column) -> DataFrame:
    """Add ``offset``, the cumulative sum of the aggregate ``size_expr`` over all blocks preceding the row's block.

    A block is a partition or a file, so the driver collects no more rows than there are tasks for Spark to track.
    """
    sizes = sorted(df.groupBy(block_col).agg(size_expr).collect())
    offsets = accumulate((block_size for _, block_size in sizes), initial=0)
    ddl = f"{block_col} {df.schema[block_col].dataType.simpleString()}, offset bigint"
    offsets_df = create_local_df(
        df.sparkSession,
        zip((block_id for block_id, _ in sizes), offsets, strict=False),
        ddl,
    )
    n_bytes = sum(_OFFSET_BYTES + len(str(block_id).encode()) for block_id, _ in sizes)
    return df.join(Measured(offsets_df, n_bytes).hinted(), block_col)


def with_row_index(df: DataFrame, order: str, name: str) -> DataFrame:
    """Add a zero-based row index as column ``name``, ordered by the unique column ``order``."""
    sorted_df = df.repartitionByRange(get_parallelism(df), order).sortWithinPartitions(
        order
    )
    # The ID's low 33 bits are the row index within its partition. Checkpointing pins the sampled range boundaries.
    local_index = monotonically_increasing_id() % 2**33
    indexed_df = materialize(
        sorted_df.withColumns({"range_no": spark_partition_id(), name: local_index})
    )
    with_offsets_df = with_block_offsets(indexed_df, "range_no", count("*"))
    return with_offsets_df.select(*df.columns, (col("offset") + col(name)).alias(name))
