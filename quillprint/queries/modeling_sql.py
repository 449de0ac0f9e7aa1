"""DuckDB reference SQL for the queries in ``modeling`` that do not train a model."""

from quillprint.queries.authors_sql import SELECT_COHORT
from quillprint.queries.cohort_text_sql import COHORT_TFIDF, TOP_VOCABULARY
from quillprint.queries.sentiment_sql import REVIEW_FEATURES
from quillprint.schemas import FEATURES

_TRAINING_CELLS = f"""
SELECT review_id, reviewer_id, unnest(range(2, 12))::INT AS column_no, unnest({list(FEATURES)}) AS feature,
       unnest([{", ".join(FEATURES)}]) AS cell
FROM ({REVIEW_FEATURES}) SEMI JOIN ({SELECT_COHORT}) USING (review_id)
UNION ALL
SELECT review_id, reviewer_id, (12 + feature_no)::INT, feature, coalesce(score, 0)
FROM (SELECT *, unnest(range(100)) AS feature_no FROM ({SELECT_COHORT}))
JOIN (SELECT feature_no, 'tfidf_' || term AS feature FROM ({TOP_VOCABULARY})) USING (feature_no)
LEFT JOIN ({COHORT_TFIDF}) USING (review_id, feature)
"""

BUILD_TRAINING_TABLE = f"FROM ({_TRAINING_CELLS}) WHERE column_no < 12 OR cell <> 0"

FEATURE_SEPARABILITY = f"""
WITH cells AS (
    SELECT feature, cell, avg(cell) OVER (PARTITION BY feature, reviewer_id) AS author_mean
    FROM ({_TRAINING_CELLS})
)
SELECT feature, count(cell) AS n_values,
       if(min(cell) < max(cell), var_pop(author_mean) FILTER (cell IS NOT NULL) / var_pop(cell), NULL) AS author_share
FROM cells GROUP BY feature
"""
