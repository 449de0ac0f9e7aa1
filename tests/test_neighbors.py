"""Tests for nearest-neighbor search over reviews, using brute-force search as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quillprint.operators.neighbors import (
    NeighborSearchConfig,
    _BlockIndex,
    _n_query_blocks,
    find_nearest_neighbors,
)
from quillprint.operators.terms import with_terms
from quillprint.queries import cohort_text
from quillprint.queries.cohort_text_sql import ANONYMOUS_TFIDF, COHORT_TFIDF
from quillprint.queries.inputs import QueryInputs
from tests.support import fetch_sql_rows

ALL_COSINES = f"""
SELECT query.review_id, candidate.review_id, any_value(reviewer_id), sum(query.score * candidate.score)
FROM ({ANONYMOUS_TFIDF}) AS query JOIN ({COHORT_TFIDF}) AS candidate USING (feature)
JOIN reviews ON reviews.review_id = candidate.review_id GROUP BY query.review_id, candidate.review_id
"""


def assert_near_exact_neighbors(result_df, data_dir, quality):
    ground_truth = defaultdict(dict)
    actual = defaultdict(list)
    for query_id, candidate_id, author, cosine in fetch_sql_rows(data_dir, ALL_COSINES):
        ground_truth[query_id][candidate_id] = (author, cosine)
    for row in sorted(result_df.collect()):
        actual[row.review_id].append(row)

    assert actual.keys() == ground_truth.keys()
    for query_id, neighbors in actual.items():
        top_cosines = sorted(
            (cosine for _, cosine in ground_truth[query_id].values()), reverse=True
        )[:5]
        assert [row.place for row in neighbors] == list(range(1, len(top_cosines) + 1))
        assert len({row.neighbor_id for row in neighbors}) == len(top_cosines)
        for row, exact_cosine in zip(neighbors, top_cosines, strict=True):
            assert (row.neighbor_author, pytest.approx(row.similarity)) == ground_truth[
                query_id
            ][row.neighbor_id]
            assert (
                quality * exact_cosine - 1e-9 <= row.similarity <= exact_cosine + 1e-9
            )


def test_approximate_neighbor_similarity_is_within_five_percent_of_exact(
    spark, any_tables
):
    assert_near_exact_neighbors(
        cohort_text.approx_nearest_reviews(spark, any_tables), any_tables, quality=0.95
    )


def test_full_quality_is_exact_even_when_terms_span_many_blocks(spark, sample_tables):
    inputs = QueryInputs(spark, sample_tables)
    candidates_df, vocabulary = inputs.cohort_vectors()
    anonymous_df = with_terms(
        inputs.table("reviews").where("reviewer_id IS NULL"), inputs.cohort_terms()
    )
    config = NeighborSearchConfig(
        quality=1.0, queries_per_block=3, candidates_per_block=200
    )
    result_df = find_nearest_neighbors(
        vocabulary.vectorize(anonymous_df),
        candidates_df,
        len(vocabulary.entries),
        config,
    )
    assert_near_exact_neighbors(result_df, sample_tables, quality=1.0)


def test_exact_search_over_common_terms_prunes_most_candidates(monkeypatch):
    rng = np.random.default_rng(1)
    scored_counts = []
    original_best_of = _BlockIndex._best_of
    vectors = rng.random((5_020, 40)) * (rng.random((5_020, 40)).argsort(axis=1) < 10)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, candidates = vectors[:20], vectors[20:]
    block = pa.Table.from_pylist(
        [{"indices": np.flatnonzero(row), "values": row[row > 0]} for row in candidates]
    )

    def best_of_spy(index, rows, *query):
        scored_counts.append(len(rows))
        return original_best_of(index, rows, *query)

    monkeypatch.setattr(_BlockIndex, "_best_of", best_of_spy)
    index = _BlockIndex(block, 40, NeighborSearchConfig(quality=1.0))
    for query in queries:
        neighbor_indices, _ = index.nearest(np.flatnonzero(query), query[query > 0])
        assert (
            neighbor_indices.tolist() == np.argsort(-(candidates @ query))[:5].tolist()
        )
    assert sum(scored_counts) < 0.05 * len(queries) * len(candidates)


def test_queries_are_partitioned_across_cores_before_blocks_are_full():
    assert [
        _n_query_blocks(n, 12, NeighborSearchConfig())
        for n in (1, 8_000, 60_000, 2**20)
    ] == [1, 8, 12, 16]
