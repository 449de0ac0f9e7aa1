"""Incrementally update the feature table and term statistics from a stream of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quillprint.functions.term_counts import TermRule
from quillprint.operators.constraints import validate_scored_reviews
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.operators.sentiment import Lexicon, compute_review_features
from quillprint.operators.terms import term_stats, with_terms
from quillprint.plans.features import feature_table
from quillprint.plans.refresh import open_term_stats_table
from quillprint.schemas import NUMBERED_REVIEW
from quillprint.sources.json_lines import write_json_lines
from quillprint.sources.workspace import materialize
from quillprint.streaming.batches import BatchCommitTracker, start, start_stateful_query

# Sentinel term that tokenization never produces. It is added to every review, so its document frequency equals the
# corpus size.
_GLOBAL_COUNT_KEY = ""


def start_scoring(
    reviews_df: DataFrame, lexicon: Lexicon, path: str, interval: str | None = None
) -> StreamingQuery:
    """Compute features for incoming reviews and append them to the feature table at ``path``.

    Reviews without an author or an integer star rating are written to the table's ``quarantine`` directory instead.
    """
    spark = reviews_df.sparkSession

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = feature_table(spark, path)
        tracker = BatchCommitTracker("scoring", batch_id)
        if tracker.is_due(table):
            scored_df = materialize(
                validate_scored_reviews(
                    compute_review_features(ensure_parallelism(batch_df), lexicon)
                )
            )
            is_valid = col("reason").isNull()
            write_json_lines(
                scored_df.where(~is_valid),
                table.folder / f"quarantine/batch={batch_id}",
            )
            table.append(
                scored_df.where(is_valid).withColumn("stars", col("stars").cast("int")),
                **tracker.notes,
            )

    return start(
        reviews_df.select(*NUMBERED_REVIEW.names),
        score_batch,
        f"{path}/_checkpoints/scoring",
        interval,
    )


def start_term_stats(
    reviews_df: DataFrame, term_rule: TermRule, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain term statistics for all reviews in the stream in a dedicated table; see ``read_term_stats``.

    Each micro-batch upserts only the terms it contains. The corpus size is stored as table metadata, so every IDF
    stays up to date without being rewritten.
    """
    spark = reviews_df.sparkSession
    sentinel = struct(
        lit(_GLOBAL_COUNT_KEY).alias("term"), lit(0).cast("long").alias("n")
    )
    documents_df = with_terms(reviews_df, term_rule).withColumn(
        "terms", array_append("terms", sentinel)
    )

    def upsert_term_stats(updates_df: DataFrame, batch_id: int) -> None:
        table = open_term_stats_table(spark, path)
        tracker = BatchCommitTracker("term_stats", batch_id)
        is_sentinel = col("term") == _GLOBAL_COUNT_KEY
        sentinel_rows = updates_df.where(is_sentinel).collect()
        if sentinel_rows and tracker.is_due(table):
            table.merge(
                updates_df.where(~is_sentinel),
                n_docs=sentinel_rows[0].df,
                **tracker.notes,
            )

    return start_stateful_query(
        term_stats(documents_df),
        upsert_term_stats,
        f"{path}/_checkpoints/term_stats",
        interval,
    )
