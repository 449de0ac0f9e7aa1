"""DuckDB reference SQL for the queries in ``corpus``."""

from itertools import accumulate

from quillprint.functions.text import MASK_PATTERNS
from quillprint.queries.edits_sql import EDITED_REVIEWS

# SQL expressions for the text before each mask is applied, followed by the fully masked text.
# DuckDB drops the combining dot when lowercasing a dotted capital I, so that character is replaced explicitly.
_STAGES = list(
    accumulate(
        MASK_PATTERNS,
        lambda text_sql, placeholder: f"regexp_replace({text_sql}, '{MASK_PATTERNS[placeholder]}', '{placeholder}', 'g')",
        initial="lower(replace(coalesce(review_text, ''), chr(304), 'i' || chr(775)))",
    )
)

NORMALIZE_TEXT = f"""
SELECT review_id, regexp_replace({_STAGES[-1]}, '[^a-z0-9_]', ' ', 'g') AS normalized FROM reviews
"""

TOKENIZE_WORDS = f"""
WITH split AS (SELECT review_id, regexp_extract_all(normalized, '[^ ]+') AS words FROM ({NORMALIZE_TEXT})),
tokens AS (SELECT review_id, unnest(range(len(words)))::INT AS token_no, unnest(words) AS token FROM split)
SELECT *, token IN (SELECT word FROM stop_words WHERE list_name = 'short') AS is_stop_word FROM tokens
"""

PLACEHOLDER_USAGE = " UNION ALL ".join(
    f"""
    SELECT '{placeholder}' AS placeholder, coalesce(sum(n), 0)::BIGINT AS n_matches,
           count(*) FILTER (n > 0) AS n_reviews
    FROM (SELECT len(regexp_extract_all({text_sql}, '{pattern}')) AS n FROM reviews)
    """
    for (placeholder, pattern), text_sql in zip(
        MASK_PATTERNS.items(), _STAGES, strict=False
    )
)

_TOKENS = f"SELECT review_id, unnest(string_split(normalized, ' ')) AS term FROM ({NORMALIZE_TEXT})"

CORPUS_TERM_COUNTS = f"""
SELECT review_id, term, count(*) AS n FROM ({_TOKENS})
WHERE length(term) >= 1 AND term NOT IN (SELECT word FROM stop_words WHERE list_name = 'short') GROUP BY ALL
"""

MODEL_TERM_COUNTS = f"""
SELECT review_id, term, count(*) AS n FROM ({_TOKENS})
WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words WHERE list_name = 'long') GROUP BY ALL
"""

TERM_POSTINGS = f"""
SELECT review_id, term, n, sum(n) OVER (PARTITION BY review_id)::BIGINT AS doc_len,
       count(*) OVER (PARTITION BY term) AS df
FROM ({CORPUS_TERM_COUNTS})
"""

CORPUS_TERM_STATS = f"""
SELECT term, sum(n)::BIGINT AS total, count(*) AS df, (SELECT count(*) FROM reviews) AS n_docs
FROM ({CORPUS_TERM_COUNTS}) GROUP BY term
"""

LENGTH_RELATIVE_SCORES = f"""
SELECT review_id, 'tfidf_' || term AS feature, n / doc_len * ln((SELECT count(*) FROM reviews) / (df + 1)) AS score
FROM ({TERM_POSTINGS})
"""

ALL_REVIEWS_TFIDF = f"""
WITH weights AS (
    SELECT review_id, term,
           n * (ln((1 + (SELECT count(*) FROM reviews)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS weight
    FROM ({MODEL_TERM_COUNTS})
)
SELECT review_id, 'tfidf_' || term AS feature, weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY review_id)) AS score
FROM weights
"""

CORPUS_TO_RARE_FEATURES = f"""
WITH scores AS (
    SELECT *, score - (SELECT 15 * ln(greatest(count(*), 1) / 2) / ln(41135700 / 2) FROM reviews) > 1e-5 AS qualifies
    FROM ({LENGTH_RELATIVE_SCORES}) WHERE NOT contains(feature, '__')
)
SELECT * FROM scores QUALIFY bool_or(qualifies) OVER (PARTITION BY feature)
"""

REFRESH_TERM_STATS = f"""
SELECT term, edited.total, edited.df, edited.n_docs, edited.df - coalesce(original.df, 0) AS df_change
FROM (WITH reviews AS ({EDITED_REVIEWS}) FROM ({CORPUS_TERM_STATS})) AS edited
LEFT JOIN ({CORPUS_TERM_STATS}) AS original USING (term)
"""

EXACT_AUTHOR_VOCABULARY = f"""
SELECT reviewer_id, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(DISTINCT term) AS distinct_terms
FROM reviews LEFT JOIN ({CORPUS_TERM_COUNTS}) USING (review_id) WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""
