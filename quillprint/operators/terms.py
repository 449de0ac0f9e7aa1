"""Tokenize review text into postings and compute corpus-wide term statistics."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    lower,
    split,
    struct,
)

from quillprint.functions.term_counts import TermRule, term_counts
from quillprint.functions.text import (
    MASK_PATTERNS,
    has_digit,
    apply_mask,
    count_mask_matches,
)
from quillprint.operators.joins import TermLookup
from quillprint.sources.workspace import materialize_as_parquet


def corpus_term_rule(stop_words: DataFrame) -> TermRule:
    """Return the term rule for corpus-wide jobs: keep every token that is not on the ``short`` stop list."""
    return TermRule(_collect_stop_words(stop_words, "short"), min_length=1)


def cohort_term_rule(stop_words: DataFrame) -> TermRule:
    """Return the term rule for author models: keep tokens of two or more characters not on the ``long`` stop list."""
    return TermRule(_collect_stop_words(stop_words, "long"), min_length=2)


def _collect_stop_words(stop_words: DataFrame, list_name: str) -> tuple[str, ...]:
    """Collect a stop list to the driver. It is configuration that is serialized with every task."""
    rows = stop_words.where(col("list_name") == list_name).select("word").collect()
    return tuple(sorted({row.word for row in rows}))


def with_terms(reviews: DataFrame, rule: TermRule) -> DataFrame:
    """Add ``terms``, the ``(term, n)`` counts of ``review_text``. Rows with this column are called documents."""
    return reviews.withColumn("terms", term_counts(col("review_text"), rule))


def postings(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``(*keep_cols, term, n)`` row per document and distinct term."""
    # With a non-outer generator, Spark infers a non-empty array filter that would compute the term counts twice.
    return documents.select(*keep_cols, inline_outer("terms")).where(
        col("term").isNotNull()
    )


def postings_with_length(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(*keep_cols, doc_len, term, n)``, where ``doc_len`` is the document's number of term occurrences."""
    doc_len = aggregate(col("terms.n"), lit(0).cast("long"), lambda acc, x: acc + x)
    return postings(documents.withColumn("doc_len", doc_len), *keep_cols, "doc_len")


def term_stats(documents: DataFrame) -> DataFrame:
    """Return ``(term, total, df)``: each term's total count and document frequency."""
    return (
        postings(documents)
        .groupBy("term")
        .agg(F.sum("n").alias("total"), count("*").alias("df"))
    )


class DocumentFrequencies(NamedTuple):
    """Inputs for IDF: a lookup that joins the document frequency ``df`` on ``term``, and the corpus size."""

    lookup: TermLookup
    n_docs: int

    @classmethod
    def of(cls, stats_df: DataFrame, n_docs: int) -> Self:
        """Build document frequencies from the term statistics of a corpus of ``n_docs`` documents."""
        return cls(TermLookup.of(stats_df.select("term", "df"), frequency="df"), n_docs)


def compute_corpus_frequencies(
    reviews: DataFrame, rule: TermRule
) -> tuple[DataFrame, DocumentFrequencies]:
    """Tokenize a corpus once and return the materialized ``(review_id, terms)`` rows and their document frequencies."""
    documents = materialize_as_parquet(
        with_terms(reviews, rule).select("review_id", "terms")
    )
    return documents, DocumentFrequencies.of(term_stats(documents), documents.count())


def compute_mask_usage(reviews: DataFrame) -> DataFrame:
    """Return ``(placeholder, n_matches, n_reviews)`` for each masking rule, counted after applying earlier rules."""
    text = col("review_text")
    words_with_digits = array_join(F.filter(split(lower(text), " "), has_digit), " ")
    counts_df = reviews.where(has_digit(text)).select(
        words_with_digits.alias("review_text")
    )
    for name in MASK_PATTERNS:
        counts_df = counts_df.withColumns(
            {
                name: count_mask_matches(text, name),
                "review_text": apply_mask(text, name),
            }
        )
    totals = [
        struct(
            lit(name).alias("placeholder"),
            coalesce(F.sum(name), lit(0)).alias("n_matches"),
            count_if(col(name) > 0).alias("n_reviews"),
        )
        for name in MASK_PATTERNS
    ]
    return counts_df.agg(array(*totals).alias("totals")).select(inline("totals"))
