"""Streaming jobs that ingest new review dump files and apply edits to stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quillprint.operators.dumps import check_dump_lines
from quillprint.operators.edits import get_latest_edits
from quillprint.plans.ingest import review_table, write_ingested
from quillprint.sources.filesystem import Folder
from quillprint.sources.lines import validate_lines, scan_lines
from quillprint.streaming.batches import (
    BatchCommitTracker,
    start,
    start_stateful_query,
    create_stream_reader,
)


def start_ingest(
    spark: SparkSession, dump_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest dump files as they arrive, writing one ``reviews`` and one ``quarantine`` partition per micro-batch.

    Each committed batch records the next available ID, which the following batch starts from, so a replayed batch
    assigns the same review IDs. A batch processes all pending files in name order: with a per-trigger file limit,
    Spark would select files by modification time and the IDs would depend on batch boundaries.
    """
    output_dir = Folder(spark, output_path)
    Folder(spark, output_dir / "reviews").create()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_dir.exists(f"_next_id/{batch_id}.json"):
            return
        first_id = (
            output_dir.read_json(f"_next_id/{batch_id - 1}.json") if batch_id else 0
        )
        lines = validate_lines(batch_df, check_dump_lines)
        write_ingested(
            lines,
            first_id,
            output_dir / f"reviews/batch={batch_id}",
            output_dir / f"quarantine/batch={batch_id}",
        )
        output_dir.commit_json(f"_next_id/{batch_id}.json", first_id + lines.n_accepted)

    return start(
        scan_lines(create_stream_reader(spark), dump_path),
        ingest_batch,
        output_dir / "_checkpoint",
        interval,
    )


def start_applying_edits(
    edits: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of edits into the review table at ``table_path``.

    The streaming state holds the latest edit of each edited review, including withdrawals. There is no watermark, so
    edits can arrive arbitrarily late without overwriting a newer one.
    """
    spark = edits.sparkSession

    def apply_batch(latest_edits: DataFrame, batch_id: int) -> None:
        table = review_table(spark, table_path)
        commit_tracker = BatchCommitTracker("edits", batch_id)
        if commit_tracker.is_due(table):
            is_withdrawn = col("withdrawn")
            table.merge(
                upserts=latest_edits.where(~is_withdrawn),
                deletes=latest_edits.where(is_withdrawn),
                **commit_tracker.notes,
            )

    return start_stateful_query(
        get_latest_edits(edits),
        apply_batch,
        f"{table_path}/_checkpoints/edits",
        interval,
    )
