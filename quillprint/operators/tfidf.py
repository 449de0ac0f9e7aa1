"""TF-IDF over all terms in a corpus. For a fixed-size vocabulary, see ``vocabulary``.

Two weighting schemes are provided, both of which differ from Spark ML's ``IDF``:

* length-normalized: ``(n / doc_len) * ln(N / (df + 1))``, which may be zero or negative;
* smoothed: ``n * (ln((1 + N) / (1 + df)) + 1)``, L2-normalized per review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    broadcast,
    col,
    collect_list,
    explode_outer,
    inline_outer,
    lit,
    log,
    map_from_arrays,
    posexplode,
    row_number,
    size,
    struct,
    transform,
)

from quillprint.functions.term_scores import JOINED_IDFS_TYPE, term_scores
from quillprint.functions.text import feature_name
from quillprint.operators.terms import DocumentFrequencies, postings_with_length


def plain_idf(n_docs: Column | int) -> Column:
    """Compute the IDF for the length-normalized weighting from the ``df`` column."""
    return log(lit(n_docs) / (col("df") + 1))


def smoothed_idf(n_docs: Column | int) -> Column:
    """Compute the smoothed IDF from the ``df`` column. The result is at least 1."""
    return log((lit(n_docs) + 1) / (col("df") + 1)) + 1


def compute_length_normalized_scores(
    documents: DataFrame, doc_freqs: DocumentFrequencies, *keep_cols: str
) -> DataFrame:
    """Return ``(review_id, *keep_cols, term, score)`` for the terms in ``doc_freqs``.

    The document frequencies may come from a larger corpus than ``documents``.
    """
    postings = doc_freqs.lookup.join(
        postings_with_length(documents, "review_id", *keep_cols)
    )
    score = col("n") / col("doc_len") * plain_idf(doc_freqs.n_docs)
    return postings.select("review_id", *keep_cols, "term", score.alias("score"))


def compute_l2_normalized_scores(
    documents: DataFrame, doc_freqs: DocumentFrequencies, *keep_cols: str
) -> DataFrame:
    """Return ``(review_id, *keep_cols, term, score)`` using the smoothed weighting, L2-normalized per review."""
    scored = with_tfidf_entries(documents, doc_freqs, unit_length=True)
    return scored.select("review_id", *keep_cols, inline_outer("entries")).where(
        col("score").isNotNull()
    )


def with_tfidf_entries(
    documents: DataFrame, doc_freqs: DocumentFrequencies, unit_length: bool
) -> DataFrame:
    """Add ``entries``, an array of ``(term, score)``. The score is null for terms with no document frequency.

    IDFs are looked up per row from a broadcast variable. If the lookup table is too large to broadcast, only the hot
    terms are broadcast, and only occurrences of the remaining terms go through a join.
    """
    lookup = doc_freqs.lookup
    idf = (smoothed_idf if unit_length else plain_idf)(doc_freqs.n_docs).alias("idf")
    if lookup.measured.is_small:
        small_lookup = lookup.table
        rows = documents.withColumn("joined_idfs", lit(None).cast(JOINED_IDFS_TYPE))
    else:
        small_lookup = lookup.hot_terms
        postings = documents.select(
            "review_id", posexplode("terms.term").alias("position", "term")
        )
        matched = lookup.measured.join_to(
            postings.join(broadcast(small_lookup), "term", "anti"), ["term"], "inner"
        )
        joined_idfs = matched.groupBy("review_id").agg(
            collect_list(struct("position", idf)).alias("joined_idfs")
        )
        rows = documents.join(joined_idfs, "review_id", "left")
    broadcast_idfs = documents.sparkSession.sparkContext.broadcast(
        small_lookup.select("term", idf).toArrow()
    )
    scores = term_scores(col("terms"), broadcast_idfs, col("joined_idfs"), unit_length)
    entries = arrays_zip(col("terms.term").alias("term"), scores.alias("score"))
    return rows.withColumn("entries", entries).drop("joined_idfs")


def to_feature_scores(scores: DataFrame) -> DataFrame:
    """Map terms to their feature names and return ``(review_id, feature, score)``."""
    return scores.select(
        "review_id", feature_name(col("term")).alias("feature"), "score"
    )


def build_length_normalized_vectors(
    documents: DataFrame, doc_freqs: DocumentFrequencies
) -> DataFrame:
    """Return ``(review_id, scores)``, with a feature-to-score map for each document that has at least one term."""
    scored = with_tfidf_entries(
        documents.where(size("terms") > 0), doc_freqs, unit_length=False
    )
    scores = map_from_arrays(transform("entries.term", feature_name), "entries.score")
    return scored.select("review_id", scores.alias("scores"))


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode ``(review_id, scores)`` into ``(review_id, feature, score)``. Empty vectors produce no rows."""
    entries = vectors.select(
        "review_id", explode_outer("scores").alias("feature", "score")
    )
    return entries.where(col("feature").isNotNull())


def get_top_terms(scores: DataFrame, top_n: int) -> DataFrame:
    """Return ``(term, place, score_sum)`` for the ``top_n`` terms with the highest total score."""
    # Round so that floating-point differences caused by summation order do not break ties.
    sort_keys = [F.round("score_sum", 6).desc(), asc("term")]
    top_terms = (
        scores.groupBy("term")
        .agg(F.sum("score").alias("score_sum"))
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    return top_terms.select(
        "term",
        row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "score_sum",
    )
