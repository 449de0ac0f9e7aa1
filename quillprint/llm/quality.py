"""Rejecting documents whose text statistics are outliers for their language and source, with built-in functions only.

The texts are read once and never shuffled. All later passes work on a few numbers per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from quillprint.llm.documents import doc_key, exclude_documents
from quillprint.llm.expressions import let_bind
from quillprint.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from quillprint.operators.joins import Measured
from quillprint.sources.workspace import materialize_as_parquet

WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Each statistic, transformed towards a bell shape, and the difference in it that is too small to mean anything. Most
# prose has no symbols or repeats at all, so without these floors a single one would be infinitely far out.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.13,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.025,
}


@dataclass(frozen=True)
class QualityConfig:
    """The base limits, the chance that a normal document is rejected, and the smallest group with its own fit."""

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarm_chance: float = 1e-6
    min_group: int = 50


def compute_text_statistics(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """Per row, ``keep`` and counts over the whole text, all 0 if it is null or blank.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts the words inside
    five-word windows that occur more than once.
    """
    text = coalesce("text", lit(""))
    parts = docs.select(
        *keep,
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    starts = sequence(lit(1), greatest(size("words") - WINDOW_WORDS + 1, lit(1)))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, WINDOW_WORDS))
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": _count_duplicates("lines"),
        "n_repeat_words": when(
            _count_duplicates("windows") > 0,
            _count_words_in_repeated_windows("windows"),
        ).otherwise(0),
    }
    counted = parts.withColumn("windows", windows).withColumns(
        {name: n.cast("long") for name, n in counts.items()}
    )
    return counted.drop("words", "lines", "windows")


def evaluate_quality(
    docs: DataFrame, rule: QualityConfig = QualityConfig()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``doc_key``, the statistics, ``base_failed``, ``distance`` and ``kept``.

    Too short or too repetitive texts, null and empty ones among them, fail the base limits; they take no part in the
    fit and have no distance. All others, of any length and with repeats, are fitted per ``lang`` and ``source``, and
    kept unless their Mahalanobis distance exceeds the chi-squared limit. A group that is too small is judged by the
    fit of its whole language, or else of the corpus; in too small a corpus only the base limits apply. Null is a
    language or source of its own. Equal documents of a group get the same verdict. Other columns are ignored.
    """
    base_failed = (col("n_words") < rule.min_words) | (
        100 * col("n_repeat_words") > rule.max_repeat_percent * col("n_words")
    )
    path = [lit("all"), col("lang").cast("string"), col("source").cast("string")]
    levels = [array(*path[:depth]) for depth in (3, 2, 1)]
    counts = compute_text_statistics(
        docs, "doc_id", doc_key(), array(*map(to_json, levels)).alias("groups")
    )
    features = when(~base_failed & (col("n_words") > 0), array(*map(expr, FEATURES)))
    # Unless the features are stored, a filter on the verdict repeats their formulas in every term of the distance.
    statistics = materialize_as_parquet(
        counts.withColumns({"base_failed": base_failed, "x": features})
    )

    points = statistics.where(isnotnull("x")).select(
        explode("groups").alias("group"), "x"
    )
    large = Measured.of(
        points.groupBy("group").count().where(col("count") >= rule.min_group)
    )
    estimator = RobustCovariance(tuple(FEATURES.values()))
    fits = Measured.of(
        estimator.fit(materialize_as_parquet(large.join_to(points, ["group"], "semi")))
    )

    choices = (
        statistics.select("groups")
        .distinct()
        .select("groups", posexplode("groups").alias("level", "group"))
    )
    nearest = fits.join_to(choices, ["group"], "inner").groupBy(
        col("groups")[0].alias("own")
    )
    nearest = nearest.agg(
        min_by(struct("center", "precision"), "level").alias("fit")
    ).select("own", "fit.*")
    fitted = Measured.of(nearest).join_to(
        statistics.withColumn("own", col("groups")[0]), ["own"], "left"
    )

    limit = chi_squared_quantile(1 - rule.false_alarm_chance, len(FEATURES)) ** 0.5
    measured = fitted.withColumn("distance", sqrt(estimator.squared_distance()))
    kept = ~col("base_failed") & coalesce(col("distance") <= limit, lit(True))
    return measured.withColumn("kept", kept).drop(
        "own", "groups", "x", "center", "precision"
    )


def drop_low_quality(
    docs: DataFrame, rule: QualityConfig = QualityConfig()
) -> DataFrame:
    """The rows, with all their columns, that ``judge_quality`` keeps. Rows equal in id and text go together."""
    return exclude_documents(docs, evaluate_quality(docs, rule).where("NOT kept"))


def _count_duplicates(items: str) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(windows: str) -> Column:
    """Sorting brings equal windows side by side, so that long texts need no quadratic search."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry["window"] == get(ordered, at - 1)["window"]) | (
                entry["window"] == get(ordered, at + 1)["window"]
            )

        places = transform(
            F.filter(ordered, has_twin),
            lambda e: sequence(e["at"], e["at"] + WINDOW_WORDS - 1),
        )
        return size(array_distinct(flatten(places)))

    entries = transform(
        windows, lambda window, at: struct(window.alias("window"), at.alias("at"))
    )
    return let_bind(sort_array(entries), covered)
