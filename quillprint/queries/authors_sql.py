"""DuckDB reference SQL for the queries in ``authors``."""

REVIEWS_PER_AUTHOR = """
SELECT reviewer_id, count(*) AS num_of_reviews,
       CASE WHEN count(*) < 200 THEN 'below' WHEN count(*) <= 10000 THEN 'inside' ELSE 'above' END AS band
FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

TOP_AUTHORS = f"""
SELECT reviewer_id, num_of_reviews, row_number() OVER (ORDER BY num_of_reviews DESC, reviewer_id)::INT AS place
FROM ({REVIEWS_PER_AUTHOR}) WHERE band = 'inside' QUALIFY place <= 100
"""

SELECT_COHORT = f"""
SELECT review_id, reviewer_id FROM reviews SEMI JOIN ({TOP_AUTHORS}) USING (reviewer_id)
"""

TRAIN_TEST_SPLIT = f"""
SELECT review_id, reviewer_id, (('0x' || md5('42:' || review_id)[:8])::BIGINT % 100)::INT AS draw,
       if(draw < 70, 'train', 'test') AS split_name
FROM ({SELECT_COHORT})
"""

TARGET_DISTRIBUTION = f"""
WITH sides AS (SELECT *, unnest(['train', 'test']) AS side FROM ({TRAIN_TEST_SPLIT})),
counted AS (SELECT side, reviewer_id, count(*) FILTER (side = split_name) AS n_reviews FROM sides GROUP BY ALL)
SELECT side AS split_name, reviewer_id, n_reviews,
       n_reviews / greatest(sum(n_reviews) OVER (PARTITION BY side), 1) AS share
FROM counted
"""

FIVE_CORE_REVIEWS = """
WITH RECURSIVE peeled AS (
    SELECT review_id, reviewer_id, product_id, false AS settled
    FROM reviews WHERE reviewer_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT review_id, reviewer_id, product_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY reviewer_id), count(*) OVER (PARTITION BY product_id)) >= 5 AS stays
        FROM peeled WHERE NOT settled
    ) QUALIFY stays
)
SELECT review_id, reviewer_id, product_id FROM peeled WHERE settled
"""
