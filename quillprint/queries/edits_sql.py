"""DuckDB reference SQL that applies the latest edit to each review, used to validate the refreshed tables."""

EDITED_REVIEWS = """
WITH winners AS (
    SELECT * FROM review_edits
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT review_id, reviewer_id, helpful, review_text, stars FROM main.reviews ANTI JOIN winners USING (review_id)
UNION ALL
SELECT review_id, reviewer_id, helpful, review_text, stars FROM winners WHERE NOT withdrawn
"""
