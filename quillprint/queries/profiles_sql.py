"""DuckDB reference SQL for the queries in ``profiles``."""

from itertools import combinations

from quillprint.schemas import FEATURES

FEATURE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(x) AS n_values, count(*) - count(x) AS n_nulls, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS stddev_value
    FROM (SELECT {name}::DOUBLE AS x FROM stored_features)
    """ for name in FEATURES)

FEATURE_HISTOGRAMS = """
WITH cells AS (UNPIVOT stored_features ON COLUMNS(* EXCLUDE (review_id, reviewer_id)) INTO NAME feature VALUE x)
SELECT feature, floor(if(feature = 'stars', x, x * 10))::BIGINT AS bin_no, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM cells GROUP BY feature, bin_no
"""

FEATURE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_pairs,
           if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM stored_features WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in combinations(sorted(FEATURES), 2))

AUTHOR_FEATURE_PROFILES = """
SELECT reviewer_id, count(*) AS n_rows, avg(stars) AS mean_stars, avg(helpful_rate) AS mean_helpful_rate,
       avg(avg_polarity) AS mean_polarity, avg(avg_subjectivity) AS mean_subjectivity,
       stddev_samp(avg_polarity) AS stddev_polarity
FROM stored_features WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""
