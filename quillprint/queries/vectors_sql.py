"""DuckDB reference SQL for the queries in ``vectors``."""

ACCEPTED_VECTOR_LINES = r"""
SELECT review_id, line
FROM (SELECT *, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS review_id FROM vector_lines)
WHERE regexp_full_match(line, '\d+\t *\{( *"\w*" *: *-?\d[-+.eE\d]* *,?)* *\} *')
  AND json_valid(split_part(line, chr(9), 2)) AND review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_name DESC, line_no DESC) = 1
"""

VECTOR_ENTRIES = rf"""
SELECT review_id, unnest(regexp_extract_all(line, '"(\w*)"', 1)) AS feature,
       unnest(regexp_extract_all(line, ': *([-+.eE\d]+)', 1))::DOUBLE AS score
FROM ({ACCEPTED_VECTOR_LINES})
"""

QUALIFIED_VOCABULARY = f"""
SELECT feature, count(*) FILTER (score - 15 > 1e-5) AS n_qualifying, count(*) AS n_vectors, max(score) AS max_score
FROM ({VECTOR_ENTRIES}) WHERE NOT contains(feature, '__') GROUP BY feature HAVING n_qualifying > 0
"""

RESTRICT_TO_VOCABULARY = (
    f"FROM ({VECTOR_ENTRIES}) SEMI JOIN ({QUALIFIED_VOCABULARY}) USING (feature)"
)
