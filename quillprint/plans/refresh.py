"""Incrementally update stored features and term statistics after review edits.

Each batch commits its latest edit per review to the table's edit log, atomically with the data. Edits that were
already applied, or are older than an applied edit, are therefore ignored in whichever batch they arrive. The log is
scanned for the affected reviews; the amount of data scored, shuffled and written is proportional to the batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quillprint.concurrency import run_concurrently
from quillprint.functions.term_counts import TermRule
from quillprint.operators.edits import (
    compute_updated_totals,
    get_last_applied_edits,
    build_text_changelog,
    compute_term_stat_deltas,
    get_unapplied_edits,
)
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.operators.sentiment import Lexicon, compute_review_features
from quillprint.operators.terms import term_stats, with_terms
from quillprint.operators.tfidf import plain_idf
from quillprint.schemas import SCORED_REVIEW, TERM_STATS
from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.workspace import materialize

_EDIT_ORDER_COLUMNS = ("review_id", "edited_at", "edit_id")


def store_features(reviews: DataFrame, lexicon: Lexicon, path: str) -> VersionedTable:
    """Initialize a table with the features of all reviews. An already populated table is returned unchanged."""
    table = VersionedTable.create(
        reviews.sparkSession, path, SCORED_REVIEW, key=["review_id"]
    )
    if table.version == 0:
        table.replace(compute_review_features(ensure_parallelism(reviews), lexicon))
    return table


def refresh_features(table: VersionedTable, edits: DataFrame, lexicon: Lexicon) -> None:
    """Upsert features for edited and new reviews and delete those of withdrawn reviews, in a single commit."""
    applied_edits = get_last_applied_edits(
        table.noted_rows("applied_edits", edits.select(*_EDIT_ORDER_COLUMNS).schema),
        edits,
    )
    pending_edits = materialize(get_unapplied_edits(edits, applied_edits))
    if pending_edits.isEmpty():
        return
    table.merge(
        upserts=compute_review_features(
            pending_edits.where(~col("withdrawn")), lexicon
        ),
        deletes=pending_edits.where(col("withdrawn")),
        applied_edits=pending_edits.select(*applied_edits.columns),
    )


def open_term_stats_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the term statistics table, creating an empty one if it does not exist.

    The corpus size is stored in the table's metadata as ``n_docs``.
    """
    return VersionedTable.create(spark, path, TERM_STATS, key=["term"])


def read_term_stats(table: VersionedTable) -> DataFrame:
    """Return ``(term, total, df, n_docs, idf)``.

    ``n_docs`` and ``idf`` change whenever the corpus size does, so they are added on read rather than stored per term.
    """
    n_docs = lit(table.note("n_docs", 0)).cast("long")
    return table.read().withColumns({"n_docs": n_docs, "idf": plain_idf(n_docs)})


def store_term_stats(
    reviews: DataFrame, term_rule: TermRule, path: str
) -> VersionedTable:
    """Initialize a table with the full corpus's term statistics. An already populated table is returned unchanged."""
    table = open_term_stats_table(reviews.sparkSession, path)
    if table.version == 0:
        table.replace(
            term_stats(with_terms(ensure_parallelism(reviews), term_rule)),
            n_docs=reviews.count(),
        )
    return table


def update_term_stats(
    table: VersionedTable, reviews: DataFrame, edits: DataFrame, term_rule: TermRule
) -> None:
    """Subtract the term counts of the edited reviews' old text and add those of their new text.

    ``reviews`` must be the corpus that the table was initialized from.
    """
    edit_log = table.noted_rows(
        "applied_edits",
        edits.select(*_EDIT_ORDER_COLUMNS, "withdrawn", "review_text").schema,
    )
    applied_edits = get_last_applied_edits(edit_log, edits)
    pending_edits = materialize(get_unapplied_edits(edits, applied_edits))
    if pending_edits.isEmpty():
        return
    changelog = materialize(build_text_changelog(reviews, applied_edits, pending_edits))
    updated_stats, n_docs_delta = run_concurrently(
        table.spark,
        lambda: compute_updated_totals(
            table.read(), compute_term_stat_deltas(changelog, term_rule), "term"
        ),
        lambda: changelog.agg(F.sum("sign")).first()[0] or 0,
    )
    table.merge(
        upserts=updated_stats.where(col("df") > 0),
        deletes=updated_stats.where(col("df") == 0),
        n_docs=table.note("n_docs", 0) + n_docs_delta,
        applied_edits=pending_edits.select(*applied_edits.columns),
    )
