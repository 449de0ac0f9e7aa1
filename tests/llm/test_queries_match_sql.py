"""Test the corpus queries that are expressible in SQL against their DuckDB reference statements."""

import pytest

from quillprint.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_dedup, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.decontamination, queries_sql.BENCHMARK_OVERLAP),
        (queries.lm_scores, queries_sql.LEAVE_ONE_OUT_TRIGRAM_SCORES),
    ],
    ids=["near duplicates", "benchmark overlap", "trigram scores"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    assert_matches_sql(query(spark, sample_tables), statement, sample_tables)
