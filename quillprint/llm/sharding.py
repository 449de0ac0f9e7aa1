"""A uniformly random shuffle into shards of exact sizes, using a single exchange (Gustedt, 2003).

The number of rows that each source partition sends to each target is sampled first, from the multivariate
hypergeometric distribution implied by a uniform permutation. Partitions then permute their rows, exchange them, and
permute again. The allocation matrix is never materialized: each task derives its own row of it from the seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    least,
    row_number,
    spark_partition_id,
    struct,
)

from quillprint.functions.columns import quoted
from quillprint.llm.batches import sizes_to_offsets
from quillprint.sources.workspace import materialize_as_parquet

ROWS_PER_TASK = 50_000

_MATRIX_STREAM, _PERMUTATION_STREAM = 0, 1


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    rows_per_task: int = ROWS_PER_TASK,
    is_file_scan: bool = False,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the contiguous zero-based index within the shard. Shard sizes differ by at most one.

    Every permutation is equally likely, and the result is deterministic for a given seed and input partitioning. Each
    shard is built from partitions of at most ``rows_per_task`` rows. The input is read twice, so it is materialized
    first unless ``is_file_scan`` indicates that it is read directly from files.

    Row values are not inspected: nulls, empty or long texts and duplicate rows each get their own slot, and empty
    input yields empty output. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = df.drop("shard", "slot")
    packed = payload.select(struct("*").alias("row"))
    packed = (packed if is_file_scan else materialize_as_parquet(packed)).withColumn(
        "source", spark_partition_id()
    )
    row_counts = dict(packed.groupBy("source").count().collect())
    source_offsets = sizes_to_offsets(
        np.array(
            [
                row_counts.get(source, 0)
                for source in range(max(row_counts, default=0) + 1)
            ]
        )
    )

    # Assign partitions round-robin: partition p belongs to shard p mod n_shards, and the first ones get one extra row.
    total_rows = int(source_offsets[-1])
    n_parts = n_shards * max(1, -(-total_rows // (n_shards * rows_per_task)))
    part_size, n_larger = divmod(total_rows, n_parts)
    part_sizes = part_size + (np.arange(n_parts) < n_larger)

    keyed = packed.select(
        "row",
        "source",
        _assign_shuffle_key(source_offsets, part_sizes, seed).alias("address"),
    )
    shuffled = keyed.select("row", "source", "address.*").repartitionById(
        n_parts, "part"
    )
    index_in_part = (
        row_number().over(Window.partitionBy("part").orderBy("draw", "source")) - 1
    )
    shard = col("part") % n_shards
    parts_before = expr(f"part div {n_shards}")
    n_larger_in_shard = n_larger // n_shards + (shard < n_larger % n_shards).cast(
        "long"
    )
    slot = (
        parts_before * part_size
        + least(parts_before, n_larger_in_shard)
        + index_in_part
    )
    payload_columns = (f"row.{quoted(name)}" for name in payload.columns)
    return shuffled.select(*payload_columns, shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new path, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_allocation_row(
    source: int, source_offsets: np.ndarray, part_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that a source partition sends to each target partition.

    The range of sources is bisected repeatedly, and each step splits the targets' remaining capacity between the two
    halves. Each sample is seeded by the range being bisected, so all tasks agree on it without coordination.
    """
    low = 0
    high = len(source_offsets) - 1
    capacity = part_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, _MATRIX_STREAM, low, high])
        lower_half = sample_hypergeometric(
            rng, capacity, int(source_offsets[middle] - source_offsets[low])
        )
        low, high, capacity = (
            (low, middle, lower_half)
            if source < middle
            else (middle, high, capacity - lower_half)
        )
    return capacity


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items without replacement from a population given as counts per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of approximately the
    right size, which stays uniform when the shortfall is added or the excess is removed in the same way.
    """
    sample = np.zeros_like(population)
    while shortfall := n - int(sample.sum()):
        pool = population - sample if shortfall > 0 else sample
        sample = sample + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / int(pool.sum())
        )
    return sample


def _assign_shuffle_key(
    source_offsets: np.ndarray, part_sizes: np.ndarray, seed: int
) -> Column:
    """Assign each row a target ``part`` by permuting its source partition, and a random sort key ``draw``."""

    def generate_keys(source_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part_ids = None
        for batch in filter(len, source_batches):
            if part_ids is None:
                source = batch[0].as_py()
                rng = np.random.default_rng([seed, _PERMUTATION_STREAM, source])
                counts = sample_allocation_row(source, source_offsets, part_sizes, seed)
                part_ids = rng.permutation(
                    np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                )
            if len(batch) > len(part_ids):
                raise RuntimeError(
                    "an input partition changed between two reads; it is not a file scan"
                )
            sort_keys = rng.integers(2**63, size=len(batch))
            yield pa.StructArray.from_arrays(
                [part_ids[: len(batch)], sort_keys], ["part", "draw"]
            )
            part_ids = part_ids[len(batch) :]

    return arrow_udf(generate_keys, "part int, draw bigint").asNondeterministic()(
        "source"
    )
