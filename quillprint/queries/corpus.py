"""Queries for text normalisation, term statistics and TF-IDF scores over the full corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, posexplode

from quillprint.functions.numbers import exceeds_threshold
from quillprint.functions.text import normalize, tokenize
from quillprint.operators import sketches, terms, tfidf
from quillprint.operators.feature_selection import (
    compute_qualified_term_stats,
    scale_threshold,
)
from quillprint.plans.refresh import (
    read_term_stats,
    store_term_stats,
    update_term_stats,
)
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.workspace import new_scratch_path


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review's text, mask amounts and numbers, and replace punctuation with spaces.

    Returns ``(review_id, normalized)``; null text becomes an empty string.
    """
    return (
        QueryInputs(spark, data_dir)
        .texts()
        .select("review_id", normalize(col("review_text")).alias("normalized"))
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the normalised texts into the tokens used for term counts, with their positions and a stop word flag.

    Returns ``(review_id, token_no, token, is_stop_word)``.
    """
    indexed_tokens = posexplode(tokenize(col("normalized"))).alias("token_no", "token")
    is_stop_word = col("token").isin(
        list(QueryInputs(spark, data_dir).corpus_terms().stop_words)
    )
    return (
        normalize_text(spark, data_dir)
        .select("review_id", indexed_tokens)
        .withColumn("is_stop_word", is_stop_word)
    )


def placeholder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and matching reviews for each masking rule, to show which rules have the most impact.

    Returns ``(placeholder, n_matches, n_reviews)`` for all eleven rules.
    """
    return terms.compute_mask_usage(QueryInputs(spark, data_dir).texts())


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each term in each review, with the document length and the term's document frequency.

    Returns ``(review_id, term, n, doc_len, df)``. Document length excludes stop words.
    """
    inputs = QueryInputs(spark, data_dir)
    corpus, frequencies = terms.compute_corpus_frequencies(
        inputs.texts(), inputs.corpus_terms()
    )
    postings = frequencies.lookup.join(terms.postings_with_length(corpus, "review_id"))
    return postings.select("review_id", "term", "n", "doc_len", "df")


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's total count and document frequency, along with the number of reviews in the corpus.

    Returns ``(term, total, df, n_docs)``. Reviews without terms count towards ``n_docs``.
    """
    inputs = QueryInputs(spark, data_dir)
    return terms.term_stats(inputs.corpus()).withColumn(
        "n_docs", inputs.table("reviews").agg(count("*")).scalar()
    )


def all_reviews_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed, L2-normalised TF-IDF for all reviews, with no limit on authors or vocabulary.

    Returns ``(review_id, feature, score)`` for each review and distinct term.
    """
    inputs = QueryInputs(spark, data_dir)
    documents, frequencies = terms.compute_corpus_frequencies(
        inputs.texts(), inputs.cohort_terms()
    )
    return tfidf.to_feature_scores(
        tfidf.compute_l2_normalized_scores(documents, frequencies)
    )


def corpus_to_rare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all TF-IDF scores for rare terms that exceed the score threshold in at least one review.

    Returns ``(review_id, feature, score, qualifies)``, where ``qualifies`` flags the scores above the threshold.
    The threshold is scaled to the size of the corpus.
    """
    inputs = QueryInputs(spark, data_dir)
    corpus = inputs.corpus()
    n_docs = inputs.table("reviews").count()
    threshold = scale_threshold(n_docs)
    frequencies = terms.DocumentFrequencies.of(
        compute_qualified_term_stats(corpus, n_docs, threshold), n_docs
    )
    scores = tfidf.compute_length_normalized_scores(corpus, frequencies)
    return tfidf.to_feature_scores(scores).withColumn(
        "qualifies", exceeds_threshold(col("score"), threshold)
    )


def refresh_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply review edits to the stored term statistics and report each change in document frequency.

    Only the edited reviews are recounted. Returns ``(term, total, df, n_docs, df_change)``.
    """
    inputs = QueryInputs(spark, data_dir)
    reviews = inputs.table("reviews")
    term_rule = inputs.corpus_terms()
    table = store_term_stats(reviews, term_rule, new_scratch_path(spark, "term-stats"))
    previous_stats = table.read().select("term", col("df").alias("old_df"))
    update_term_stats(table, reviews, inputs.table("review_edits"), term_rule)
    df_change = col("df") - coalesce("old_df", lit(0))
    joined_stats = read_term_stats(table).join(previous_stats, "term", "left")
    return joined_stats.select(
        "term", "total", "df", "n_docs", df_change.alias("df_change")
    )


def approx_author_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's token count and approximate distinct term count, as a measure of writing style.

    Returns ``(reviewer_id, n_tokens, distinct_terms)``. The estimate's standard error is about 1%.
    """
    return sketches.estimate_vocabulary_sizes(QueryInputs(spark, data_dir).corpus())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up about 0.1% or more of the corpus, as candidates for a vocabulary or stop word list.

    Returns ``(term, estimated_total, n_tokens)``. Estimates undercount by less than 0.01% of ``n_tokens``.
    """
    inputs = QueryInputs(spark, data_dir)
    return sketches.estimate_frequent_terms(inputs.texts(), inputs.corpus_terms())
