"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from quillprint.schemas import FEATURE_TABLE, FEATURES, JSON_KEYS

DUMP_LINE_STATUS = r"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS j FROM dump_lines)
SELECT file_name, line_no, j,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT list_has_all(json_keys(j), ['reviewerID', 'helpful', 'reviewText', 'overall']) THEN 'missing_key'
            WHEN json_type(j, '$.reviewerID') NOT IN ('VARCHAR', 'NULL')
              OR json_type(j, '$.reviewText') NOT IN ('VARCHAR', 'NULL')
              OR json_type(j, '$.overall') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
              OR NOT regexp_full_match((j -> '$.helpful')::VARCHAR, 'null|\[((null|-?\d{1,9}),?)*\]') THEN 'wrong_type'
            ELSE 'accepted' END AS status
FROM parsed
"""

AUDIT_DUMP_FILES = f"""
SELECT file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no FROM ({DUMP_LINE_STATUS}) GROUP BY ALL
"""

CHECK_FEATURE_CONSTRAINTS = """
SELECT 'not_null' AS rule_name, column_name, n_rows - n_values AS violations, n_rows
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM stored_features)
    ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_values
)
UNION ALL
SELECT 'primary_key', 'review_id', count(review_id) - count(DISTINCT review_id), count(*) FROM stored_features
"""

AUTHOR_ROW_RANGES = """
SELECT reviewer_id, count(*) AS n_rows, min(row_no) AS first_row, max(row_no) AS last_row
FROM (SELECT reviewer_id, row_number() OVER (ORDER BY reviewer_id NULLS FIRST) - 1 AS row_no FROM stored_features)
GROUP BY reviewer_id
"""

_FEATURE_CASTS = ", ".join(
    f"try_cast(j ->> '$.{JSON_KEYS.get(name, name)}' AS DOUBLE) AS {name}"
    for name in FEATURES
)

LOADED_FEATURES = f"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS j FROM feature_lines),
decoded AS (
    SELECT file_name, line_no, try_cast(j ->> '$.reviewId' AS BIGINT) AS review_id,
           if(json_type(j, '$.reviewerId') = 'VARCHAR', j ->> '$.reviewerId', NULL) AS reviewer_id, {_FEATURE_CASTS}
    FROM parsed
),
latest AS (
    SELECT {", ".join(FEATURE_TABLE.names)} FROM decoded WHERE COLUMNS(*) IS NOT NULL AND stars = floor(stars)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * REPLACE (stars::INT AS stars) FROM latest
"""

MERGE_FEATURE_BATCH = f"""
WITH batch AS ({LOADED_FEATURES})
SELECT *, 'kept' AS outcome FROM stored_features ANTI JOIN batch USING (review_id)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_features USING (review_id)
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN stored_features USING (review_id)
"""

COHORT_FEATURE_ROWS = """
WITH chosen AS (
    SELECT reviewer_id FROM stored_features WHERE reviewer_id IS NOT NULL
    GROUP BY reviewer_id HAVING count(*) BETWEEN 200 AND 10000 ORDER BY count(*) DESC, reviewer_id LIMIT 100
)
SELECT * FROM stored_features SEMI JOIN chosen USING (reviewer_id)
"""
