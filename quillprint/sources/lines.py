"""Read directories of text files with line numbers.

Spark reads a file as independent blocks, in no particular order, and does not expose line numbers. Each task therefore
numbers the lines it reads, and a per-block offset is then added based on the line counts of the preceding blocks. The
lines are shuffled only if there are too many blocks (over a million) to broadcast the offsets.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from quillprint.operators.joins import Measured
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize_as_parquet

# A row-wise transformation that adds the parsed ``record`` and a rejection ``reason`` (null for accepted lines).
LineValidator = Callable[[DataFrame], DataFrame]

_BYTES_PER_BLOCK_OFFSET = 56


class ValidatedLines(NamedTuple):
    """Lines with ``file_name``, ``line_no`` (1-based within each file), ``line``, ``record`` and ``reason``.

    ``accepted_no`` is a contiguous 0-based index of the accepted lines, ordered by file name and line number.
    """

    rows: DataFrame
    n_lines: int
    n_accepted: int


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under a path with their ``file_name`` and file block. Supports batch and streaming readers."""
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return reader.text(path).select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def list_file_names(lines_df: DataFrame) -> list[str]:
    """Return the ``file_name`` values of a batch scan from its file listing, without reading any data."""
    return [unquote(uri.rpartition("/")[2]) for uri in lines_df.inputFiles()]


def validate_lines(lines_df: DataFrame, validator: LineValidator) -> ValidatedLines:
    """Parse, validate and number the output of ``scan_lines``.

    The parsed lines are materialized as Parquet, so parsing runs once, line numbers stay stable after executor loss,
    and downstream steps benefit from column pruning. One summary row per block is collected to the driver, which
    matches the number of splits Spark already lists to plan the scan.
    """
    # Each ID expression increments only when evaluated, so the second one counts accepted lines only.
    counters = {
        "line_no": monotonically_increasing_id(),
        "accepted_no": when(col("reason").isNull(), monotonically_increasing_id()),
    }
    indexed_df = materialize_as_parquet(validator(lines_df).withColumns(counters))
    block_stats_df = indexed_df.groupBy("file_name", "block_start", "block").agg(
        F.min("line_no").alias("first_line"),
        count("line_no").alias("n_lines"),
        F.min("accepted_no").alias("first_accepted"),
        count("accepted_no").alias("n_accepted"),
    )
    blocks = sorted(block_stats_df.collect())
    offsets_df = create_local_df(
        lines_df.sparkSession,
        _compute_block_offsets(blocks),
        "block bigint, line_shift bigint, accepted_shift bigint",
    )
    numbered_df = indexed_df.join(
        Measured(offsets_df, len(blocks) * _BYTES_PER_BLOCK_OFFSET).hinted(), "block"
    ).select(
        "file_name",
        (col("line_no") + col("line_shift")).alias("line_no"),
        (col("accepted_no") + col("accepted_shift")).alias("accepted_no"),
        "line",
        "record",
        "reason",
    )
    return ValidatedLines(
        numbered_df,
        sum(block.n_lines for block in blocks),
        sum(block.n_accepted for block in blocks),
    )


def read_lines(
    spark: SparkSession, path: str, validator: LineValidator
) -> ValidatedLines:
    """Read, validate and number the lines of all text files under a path."""
    return validate_lines(scan_lines(spark.read, path), validator)


def _compute_block_offsets(blocks: list[Row]) -> Iterator[tuple[int, int, int]]:
    """Yield each block's ID and its ``line_no`` and ``accepted_no`` offsets. Blocks must be in file order."""
    file_name = None
    next_line_no = 1
    next_accepted_no = 0
    for block in blocks:
        if block.file_name != file_name:
            file_name, next_line_no = block.file_name, 1
        elif block.block_start == 0:
            raise ValueError(
                f"two input files are named {file_name!r}, so their order is undefined"
            )
        yield block.block, next_line_no - block.first_line, next_accepted_no - (
            block.first_accepted or 0
        )
        next_line_no += block.n_lines
        next_accepted_no += block.n_accepted
