"""Shared streaming helpers for file sources and exactly-once micro-batch processing.

After a restart, Spark replays the unfinished micro-batch with the same batch ID and rows. To stay idempotent, a job
either overwrites a directory named after the batch or commits the batch ID atomically with its table changes.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.workspace import materialize

BatchHandler = Callable[[DataFrame, int], None]

# Spark ignores files much older than the newest it has seen, such as a backfill, and has no setting for "no limit".
_MAX_FILE_AGE = "365000d"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age. With a batch limit, the oldest are read first."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, triggered every ``interval`` (e.g. ``"1 minute"``).

    Without an interval, the query processes all available data and then stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
    )
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    ).start()


def start_stateful_query(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start``, but for a streaming aggregation: ``handler`` receives the new values of the updated groups.

    Spark commits state as the micro-batch is computed, so each batch is materialized first. This evaluates it fully
    and exactly once, even if the handler reads it twice or not at all.
    """
    return start(
        aggregated_df,
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id),
        checkpoint_path,
        interval,
    )


class BatchCommitTracker:
    """Tracks whether a micro-batch of the named stream has already been committed to a table."""

    def __init__(self, stream_name: str, batch_id: int):
        self._note = f"last_batch_of_{stream_name}"
        self._batch_no = batch_id

    def is_due(self, table: VersionedTable) -> bool:
        """Return whether the batch has yet to be committed to the table."""
        return table.note(self._note, -1) < self._batch_no

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata that marks the batch as applied."""
        return {self._note: self._batch_no}
