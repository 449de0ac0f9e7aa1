"""DuckDB reference SQL for the queries in ``cohort_text``."""

from quillprint.queries.authors_sql import SELECT_COHORT, TOP_AUTHORS, TRAIN_TEST_SPLIT
from quillprint.queries.corpus_sql import MODEL_TERM_COUNTS, NORMALIZE_TEXT

_TRAIN_REVIEWS = f"FROM ({TRAIN_TEST_SPLIT}) WHERE split_name = 'train'"
_TEST_REVIEWS = f"FROM ({TRAIN_TEST_SPLIT}) WHERE split_name = 'test'"


def _build_term_weights_sql(reviews_sql: str, limit: str = "100") -> str:
    return f"""
    SELECT term, sum(n)::BIGINT AS total, count(*) AS df,
           ln((1 + (SELECT count(*) FROM ({reviews_sql}))) / (1 + count(*))) + 1 AS idf
    FROM ({MODEL_TERM_COUNTS}) SEMI JOIN ({reviews_sql}) USING (review_id)
    GROUP BY term ORDER BY total DESC, term LIMIT {limit}
    """


def _build_normalized_tfidf_sql(reviews_sql: str, term_weights_sql: str) -> str:
    return f"""
    SELECT review_id, 'tfidf_' || term AS feature,
           n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY review_id)) AS score
    FROM ({MODEL_TERM_COUNTS}) SEMI JOIN ({reviews_sql}) USING (review_id) JOIN ({term_weights_sql}) USING (term)
    """


COHORT_CORPUS = f"""
SELECT review_id, reviewer_id, row_number() OVER (ORDER BY review_id) - 1 AS corpus_row, normalized
FROM ({SELECT_COHORT}) JOIN ({NORMALIZE_TEXT}) USING (review_id)
"""

TOP_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS feature_no, total, df, idf
FROM ({_build_term_weights_sql(SELECT_COHORT)})
"""

COHORT_TFIDF = _build_normalized_tfidf_sql(SELECT_COHORT, TOP_VOCABULARY)

ANONYMOUS_TFIDF = _build_normalized_tfidf_sql(
    "FROM reviews WHERE reviewer_id IS NULL", TOP_VOCABULARY
)

HELD_OUT_TFIDF = _build_normalized_tfidf_sql(
    _TEST_REVIEWS, _build_term_weights_sql(_TRAIN_REVIEWS)
)

TOP_SCORING_VOCABULARY = f"""
WITH sums AS (
    SELECT feature[7:] AS term, sum(score) AS score_sum
    FROM ({_build_normalized_tfidf_sql(SELECT_COHORT, _build_term_weights_sql(SELECT_COHORT, limit="ALL"))}) GROUP BY ALL
)
SELECT term, row_number() OVER (ORDER BY round(score_sum, 6) DESC, term)::INT AS place, score_sum,
       feature_no IS NOT NULL AS also_by_count
FROM ({TOP_VOCABULARY}) RIGHT JOIN sums USING (term) QUALIFY place <= 100
"""

AUTHOR_SIGNATURE_TERMS = f"""
WITH sums AS (
    SELECT reviewer_id, feature, sum(score) AS total
    FROM ({COHORT_TFIDF}) JOIN reviews USING (review_id) GROUP BY ALL
),
authors AS (SELECT reviewer_id, num_of_reviews, sum(num_of_reviews) OVER () AS cohort_size FROM ({TOP_AUTHORS})),
means AS (
    SELECT reviewer_id, feature, total / num_of_reviews AS author_mean,
           sum(total) OVER (PARTITION BY feature) / cohort_size AS cohort_mean
    FROM sums JOIN authors USING (reviewer_id)
)
SELECT reviewer_id, row_number() OVER by_lead::INT AS place, feature, author_mean, cohort_mean
FROM means WINDOW by_lead AS (PARTITION BY reviewer_id ORDER BY round(author_mean - cohort_mean, 9) DESC, feature)
QUALIFY place <= 10
"""


def _build_normalized_profiles_sql(reviews_sql: str) -> str:
    return f"""
    SELECT reviewer_id AS author, feature,
           sum(score) / sqrt(sum(sum(score) ^ 2) OVER (PARTITION BY reviewer_id)) AS weight
    FROM ({COHORT_TFIDF}) JOIN ({reviews_sql}) USING (review_id) GROUP BY reviewer_id, feature
    """


AUTHOR_SIMILARITY = f"""
WITH profiles AS ({_build_normalized_profiles_sql(SELECT_COHORT)}),
authors AS ({TOP_AUTHORS}),
pairs AS (
    SELECT a.reviewer_id AS author_a, b.reviewer_id AS author_b
    FROM authors a JOIN authors b ON a.reviewer_id < b.reviewer_id
),
cosines AS (
    SELECT a.author AS author_a, b.author AS author_b, sum(a.weight * b.weight) AS cosine
    FROM profiles a JOIN profiles b USING (feature) GROUP BY ALL
)
SELECT author_a, author_b, coalesce(cosine, 0) AS similarity FROM pairs LEFT JOIN cosines USING (author_a, author_b)
"""

NEAREST_PROFILE_ATTRIBUTION = f"""
WITH cosines AS (
    SELECT review_id, author, sum(score * weight) AS cosine
    FROM ({COHORT_TFIDF}) JOIN ({_build_normalized_profiles_sql(_TRAIN_REVIEWS)}) USING (feature) GROUP BY ALL
),
tied AS (FROM cosines QUALIFY max(cosine) OVER (PARTITION BY review_id) - cosine <= 1e-12)
SELECT review_id, reviewer_id, min(author) AS predicted_author, coalesce(max(cosine), 0) AS similarity
FROM ({_TEST_REVIEWS}) LEFT JOIN tied USING (review_id) GROUP BY ALL
"""
