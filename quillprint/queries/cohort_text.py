"""Queries for the cohort's corpus, vocabulary, TF-IDF vectors and author style analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from quillprint.concurrency import run_concurrently
from quillprint.functions.columns import string_array
from quillprint.functions.text import normalize
from quillprint.operators import styles, tfidf
from quillprint.operators.cohort import prepare_cohort_reviews
from quillprint.operators.examples import to_wide_format
from quillprint.operators.neighbors import NeighborSearchConfig, find_nearest_neighbors
from quillprint.operators.numbering import with_row_index
from quillprint.operators.splits import DEFAULT_SPLIT
from quillprint.operators.terms import DocumentFrequencies, term_stats, with_terms
from quillprint.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, Vocabulary
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.workspace import materialize, new_scratch_path


def cohort_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's normalised texts with their document-term matrix row index, assigned in review ID order.

    Returns ``(review_id, reviewer_id, corpus_row, normalized)``.
    """
    reviews = (
        QueryInputs(spark, data_dir)
        .table("reviews")
        .select("review_id", "reviewer_id", "review_text")
    )
    indexed_reviews = with_row_index(
        materialize(prepare_cohort_reviews(reviews)),
        order="review_id",
        name="corpus_row",
    )
    return indexed_reviews.withColumn("normalized", normalize(col("review_text"))).drop(
        "review_text"
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's 100 most frequent terms, indexed alphabetically, with their smoothed IDF weights.

    Returns ``(term, feature_no, total, df, idf)``.
    """
    return Vocabulary.fit(QueryInputs(spark, data_dir).cohort_documents()).to_frame(
        spark
    )


def cohort_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF scores for the cohort's reviews over its 100-term vocabulary.

    Returns ``(review_id, feature, score)`` for the non-zero scores.
    """
    documents = QueryInputs(spark, data_dir).cohort_documents()
    return Vocabulary.fit(documents).scores(documents)


def tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort's document-term matrix: a row per review and a ``tfidf_<term>`` column per term, 0 if absent."""
    return to_wide_format(*QueryInputs(spark, data_dir).cohort_vectors())


def held_out_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF scores for the test set using a saved vocabulary fitted only on the training set.

    This prevents test data from leaking into the features. Returns ``(review_id, feature, score)``.
    """
    train_df, test_df = DEFAULT_SPLIT.divide(
        QueryInputs(spark, data_dir).cohort_documents()
    )
    vocabulary_path = new_scratch_path(spark, "vocabulary")
    Vocabulary.fit(train_df).save(spark, vocabulary_path)
    return Vocabulary.load(spark, vocabulary_path).scores(test_df)


def top_scoring_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's top 100 terms by summed TF-IDF, flagging those also in the count-based vocabulary.

    Returns ``(term, place, score_sum, also_by_count)``.
    """
    documents = QueryInputs(spark, data_dir).cohort_documents()
    frequencies, count_vocabulary = run_concurrently(
        spark,
        lambda: DocumentFrequencies.of(term_stats(documents), documents.count()),
        lambda: Vocabulary.fit(documents),
    )
    top_terms = tfidf.get_top_terms(
        tfidf.compute_l2_normalized_scores(documents, frequencies),
        DEFAULT_VOCABULARY_SIZE,
    )
    return top_terms.withColumn(
        "also_by_count",
        array_contains(string_array(count_vocabulary.terms), col("term")),
    )


def author_signature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cohort author's ten most distinctive TF-IDF features.

    Returns ``(reviewer_id, place, feature, author_mean, cohort_mean)``, ranked by the difference of the means.
    """
    return styles.find_signature_terms(*QueryInputs(spark, data_dir).cohort_vectors())


def author_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between cohort author profiles. Similar authors are harder to classify.

    Returns ``(author_a, author_b, similarity)``: at most 4,950 rows, as the cohort has at most 100 authors.
    """
    vectors, _ = QueryInputs(spark, data_dir).cohort_vectors()
    return styles.compute_profile_similarities(
        styles.compute_normalized_profiles(vectors)
    )


def nearest_profile_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test review's author from the most similar training profile, as a nearest-centroid baseline.

    Returns ``(review_id, reviewer_id, predicted_author, similarity)``. The prediction is null if no feature is shared.
    """
    vectors, _ = QueryInputs(spark, data_dir).cohort_vectors()
    train_df, test_df = DEFAULT_SPLIT.divide(vectors)
    return styles.predict_nearest_profile(
        test_df, styles.compute_normalized_profiles(train_df)
    )


def approx_nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours in the cohort for each anonymous review, as evidence of authorship.

    Returns ``(review_id, place, neighbor_id, neighbor_author, similarity)``. Each ``similarity`` is an exact cosine,
    within 5% of the corresponding true nearest neighbour's.
    """
    inputs = QueryInputs(spark, data_dir)
    candidates, vocabulary = inputs.cohort_vectors()
    anonymous_reviews = with_terms(
        inputs.table("reviews").where(col("reviewer_id").isNull()),
        inputs.cohort_terms(),
    )
    return find_nearest_neighbors(
        vocabulary.vectorize(anonymous_reviews),
        candidates,
        len(vocabulary.entries),
        NeighborSearchConfig(),
    )
