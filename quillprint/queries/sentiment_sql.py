"""DuckDB reference SQL for the queries in ``sentiment``."""

from quillprint.queries.edits_sql import EDITED_REVIEWS

SPLIT_SENTENCES = r"""
WITH cut AS (
    SELECT review_id, regexp_extract_all(review_text, '(?s).*?([.!?][ \t\r]|\n|$)') AS pieces FROM reviews
),
trimmed AS (
    SELECT review_id, list_filter([trim(piece, e' \t\r\n') FOR piece IN pieces], lambda piece: piece <> '') AS pieces
    FROM cut
)
SELECT review_id, unnest(range(len(pieces)))::INT AS sentence_no, unnest(pieces) AS sentence FROM trimmed
"""

SENTENCE_SENTIMENT = f"""
WITH sentences AS (
    SELECT *, regexp_extract_all(lower(replace(sentence, chr(304), 'i' || chr(775))), '[a-z]+(''[a-z]+)?') AS words
    FROM ({SPLIT_SENTENCES})
),
words AS (SELECT review_id, sentence_no, unnest(range(len(words))) AS word_no, unnest(words) AS word FROM sentences),
looked_up AS (
    SELECT *, word IN ('no', 'not', 'never') OR word LIKE '%n''t' AS negates FROM words LEFT JOIN lexicon USING (word)
),
hits AS (
    SELECT review_id, sentence_no, polarity, subjectivity, lag(intensity) OVER sentence AS factor,
           lag(negates) OVER sentence OR (factor IS NOT NULL AND lag(negates, 2) OVER sentence) AS negated
    FROM looked_up WINDOW sentence AS (PARTITION BY review_id, sentence_no ORDER BY word_no)
    QUALIFY polarity IS NOT NULL
),
scores AS (
    SELECT review_id, sentence_no,
           avg(least(greatest(polarity * coalesce(factor, 1), -1), 1) * if(negated, -0.5, 1)) AS polarity,
           avg(least(greatest(coalesce(subjectivity, 0) * coalesce(factor, 1), 0), 1)) AS subjectivity
    FROM hits GROUP BY review_id, sentence_no
)
SELECT review_id, sentence_no, coalesce(polarity, 0) AS polarity, coalesce(subjectivity, 0) AS subjectivity
FROM sentences LEFT JOIN scores USING (review_id, sentence_no)
"""

REVIEW_FEATURES = f"""
WITH scores AS (
    SELECT review_id, sentence_no, coalesce(polarity, 0) AS p, coalesce(subjectivity, 0) AS s
    FROM reviews LEFT JOIN ({SENTENCE_SENTIMENT}) USING (review_id)
),
summary AS (
    SELECT review_id, min(p) AS min_polarity, max(p) AS max_polarity,
           if(abs(avg(p)) <= 1e-12, 0, avg(p)) AS avg_polarity,
           min(s) AS min_subjectivity, max(s) AS max_subjectivity, avg(s) AS avg_subjectivity,
           list_reduce(list(p ORDER BY sentence_no), lambda a, x: if(abs(x) - a > 1e-5, x, a), 0::DOUBLE) AS extreme
    FROM scores GROUP BY review_id
)
SELECT review_id, reviewer_id, min_polarity, coalesce(helpful[1] / nullif(helpful[2], 0), 0) AS helpful_rate,
       avg_subjectivity, max_subjectivity, avg_polarity, stars, abs(extreme) AS magnitude_polarity, max_polarity,
       min_subjectivity, extreme AS max_min_or_max_polarity
FROM reviews JOIN summary USING (review_id)
"""

EXTREME_POLARITY_ABSOLUTE = f"""
WITH strongest AS (
    FROM ({SENTENCE_SENTIMENT})
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY abs(polarity) DESC, sentence_no) = 1
)
SELECT review_id, sentence_no, coalesce(polarity, 0) AS extreme_polarity, abs(extreme_polarity) AS magnitude,
       abs(extreme_polarity - max_min_or_max_polarity) > 1e-5 AS differs
FROM ({REVIEW_FEATURES}) LEFT JOIN strongest USING (review_id)
"""

SENTIMENT_BY_STARS = f"""
SELECT stars, count(*) AS n_reviews, count(*) FILTER (avg_polarity > 0) AS n_positive,
       count(*) FILTER (avg_polarity < 0) AS n_negative, avg(avg_polarity) AS mean_polarity,
       avg(avg_subjectivity) AS mean_subjectivity
FROM ({REVIEW_FEATURES}) WHERE stars IS NOT NULL GROUP BY stars
"""

REFRESH_EDITED_FEATURES = f"WITH reviews AS ({EDITED_REVIEWS}) FROM ({REVIEW_FEATURES})"
