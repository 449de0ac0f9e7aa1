"""Resolution of review edits, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from quillprint.functions.term_counts import TermRule
from quillprint.operators.joins import Measured, broadcast_if_small
from quillprint.operators.terms import postings, with_terms
from quillprint.sources.workspace import materialize


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each review, breaking ties by highest edit id. Supports streaming DataFrames.

    Partial aggregation runs within each task first, so a frequently edited review does not cause skew.
    """
    edit = struct(*(name for name in edits.columns if name != "review_id"))
    latest = edits.groupBy("review_id").agg(
        max_by(edit, struct("edited_at", "edit_id")).alias("winner")
    )
    return latest.select("review_id", "winner.*").select(*edits.columns)


def get_last_applied_edits(edit_log: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the last applied edit in ``edit_log`` for each review that appears in ``edits``."""
    if edit_log.isEmpty():
        return edit_log
    edited_ids = broadcast_if_small(edits.select("review_id").distinct())
    return materialize(get_latest_edits(edit_log.join(edited_ids, "review_id", "semi")))


def get_unapplied_edits(edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Return the latest edit for each review, unless the same or a newer edit has already been applied."""
    is_stale = (col("new.review_id") == col("old.review_id")) & (
        struct("new.edited_at", "new.edit_id") <= struct("old.edited_at", "old.edit_id")
    )
    return (
        get_latest_edits(edits)
        .alias("new")
        .join(applied_edits.alias("old"), is_stale, "anti")
    )


def build_text_changelog(
    reviews: DataFrame, applied_edits: DataFrame, new_edits: DataFrame
) -> DataFrame:
    """Return ``review_text`` and ``sign``: -1 for each text that ``new_edits`` removes, +1 for each text it adds.

    The removed text comes from the review's last applied edit, or from ``reviews`` if it has never been edited.
    """
    is_active = ~col("withdrawn")
    edited_ids = broadcast_if_small(new_edits.select("review_id"))
    originals = reviews.join(edited_ids, "review_id", "semi").join(
        applied_edits, "review_id", "anti"
    )
    previous_edits = applied_edits.where(is_active).join(
        edited_ids, "review_id", "semi"
    )
    removed = originals.select("review_text").unionByName(
        previous_edits.select("review_text")
    )
    added = new_edits.where(is_active).select("review_text")
    return removed.withColumn("sign", lit(-1)).unionByName(
        added.withColumn("sign", lit(1))
    )


def compute_term_stat_deltas(changelog: DataFrame, term_rule: TermRule) -> DataFrame:
    """Return ``(term, total, df)`` deltas for a text changelog, omitting terms whose statistics are unchanged."""
    per_term = postings(with_terms(changelog, term_rule), "sign").groupBy("term")
    deltas = per_term.agg(
        F.sum(col("sign") * col("n")).alias("total"), F.sum("sign").alias("df")
    )
    return deltas.where((col("total") != 0) | (col("df") != 0))


def compute_updated_totals(totals: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Return updated totals for the keys in ``deltas``. Totals for all other keys are scanned but not shuffled."""
    sized_deltas = Measured.of(deltas)
    affected_totals = totals.join(sized_deltas.hinted(), key, "semi")
    sums = [F.sum(name).alias(name) for name in totals.columns if name != key]
    return affected_totals.unionByName(sized_deltas.table).groupBy(key).agg(*sums)
