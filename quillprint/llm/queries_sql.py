"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
),
reached AS (SELECT doc_id, doc_id AS target FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON target = a)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS words,
        least(len(words), 10) AS width
    FROM benchmark
),
patterns AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM texts)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM runs JOIN patterns USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

BASE_QUALITY_STATISTICS = f"""
WITH
texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts
),
repeated AS (SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

LEAVE_ONE_OUT_TRIGRAM_SCORES = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents),
tokens AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS w FROM texts),
grams AS (
    SELECT *, lag(w) OVER along AS v, lag(w, 2) OVER along AS u
    FROM tokens WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM grams
),
scored AS (
    SELECT doc_id, c1, least(place, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE 1 END AS given_up,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER along WHEN c2 > 0 THEN c2 / lag(c1) OVER along
            ELSE greatest(c1::DOUBLE, 0.4) / c0 END AS ratio
    FROM counts WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
totals AS (
    SELECT doc_id, count(c1) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
        count(*) FILTER (c1 = 0) AS n_unseen, coalesce(sum(log10(ratio * pow(0.4, given_up))), 0) AS log10_score
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM totals
"""
