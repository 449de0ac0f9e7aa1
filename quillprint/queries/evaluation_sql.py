"""DuckDB reference SQL for the queries in ``evaluation``."""

_DISTINCT_PREDICTIONS = (
    "SELECT DISTINCT * FROM service_guesses WHERE true_author IS NOT NULL"
)


def build_author_f1_sql(predictions_sql: str, group_cols: str) -> str:
    """Build SQL that computes precision, recall and F1 per true author, grouped by ``group_cols``."""
    return f"""
    WITH guesses AS ({predictions_sql}),
    written AS (
        SELECT {group_cols}, true_author AS author, count(*) AS n_true,
               count(*) FILTER (guessed_author = true_author) AS n_correct
        FROM guesses GROUP BY ALL
    ),
    named AS (SELECT {group_cols}, guessed_author AS author, count(*) AS n_named FROM guesses GROUP BY ALL)
    SELECT {group_cols}, author, n_true, coalesce(n_named, 0) AS n_guessed, n_correct,
           coalesce(n_correct / n_named, 0) AS precision_score, n_correct / n_true AS recall_score,
           if(n_correct = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1
    FROM written LEFT JOIN named USING ({group_cols}, author)
    """


CONFUSION_MATRIX = f"""
SELECT model_name, true_author, guessed_author, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, true_author) AS share
FROM ({_DISTINCT_PREDICTIONS}) GROUP BY model_name, true_author, guessed_author
"""

PER_CLASS_F1 = build_author_f1_sql(_DISTINCT_PREDICTIONS, "model_name")

MACRO_F1 = f"""
SELECT model_name, sum(n_true)::BIGINT AS n_reviews, count(*) AS n_authors, avg(f1) AS macro_f1,
       sum(n_correct) / sum(n_true) AS accuracy
FROM ({PER_CLASS_F1}) GROUP BY model_name
"""

_SHARED_PREDICTIONS = f"""
FROM ({_DISTINCT_PREDICTIONS}) WHERE model_name IN ('sentiment', 'sentiment_tfidf')
QUALIFY count(*) OVER (PARTITION BY review_id, true_author) = 2
"""

COMPARE_FEATURE_SETS = f"""
WITH outcomes AS (
    SELECT review_id, true_author AS author, list(model_name) FILTER (guessed_author = true_author) AS right_models
    FROM ({_SHARED_PREDICTIONS}) GROUP BY ALL
),
scores AS (
    SELECT author, max(f1) FILTER (model_name = 'sentiment') AS f1_sentiment,
           max(f1) FILTER (model_name = 'sentiment_tfidf') AS f1_tfidf
    FROM ({build_author_f1_sql(_SHARED_PREDICTIONS, "model_name")}) GROUP BY author
)
SELECT author, count(*) AS n_reviews, count(*) FILTER (right_models = ['sentiment_tfidf']) AS n_gained,
       count(*) FILTER (right_models = ['sentiment']) AS n_lost, f1_sentiment, f1_tfidf
FROM outcomes JOIN scores USING (author) GROUP BY ALL
"""
