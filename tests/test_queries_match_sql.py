"""Compare every query expressible in SQL with its DuckDB reference query, on both typical and edge-case tables."""

import pytest
from quillprint.operators.examples import unpivot
from quillprint.queries import cohort_text, cohort_text_sql, warehouse, warehouse_sql
from tests.support import assert_matches_sql

# These modules do not read reviews, so for them the dataset with no words in its reviews is equivalent to the empty one.
MODULES_WITHOUT_REVIEWS = ("evaluation", "profiles", "vectors", "warehouse")


def test_tfidf_matrix_contains_cohort_scores_and_zeros_elsewhere(spark, any_tables):
    unpivoted_df = unpivot(
        cohort_text.tfidf_matrix(spark, any_tables),
        ["review_id", "reviewer_id"],
        "score",
    )
    nonzero_scores = unpivoted_df.where("score IS DISTINCT FROM 0").select(
        "review_id", "feature", "score"
    )
    assert_matches_sql(nonzero_scores, cohort_text_sql.COHORT_TFIDF, any_tables)


def test_cluster_by_author_stores_each_author_in_contiguous_rows(spark, any_tables):
    layout = warehouse.cluster_by_author(spark, any_tables)
    assert_matches_sql(
        layout.drop("n_files"), warehouse_sql.AUTHOR_ROW_RANGES, any_tables
    )
