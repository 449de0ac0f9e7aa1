"""Check exact medians, sketches, evaluation metrics, row indexing and the k-core against plain Python references."""

import random
import statistics
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from quillprint.operators import evaluation, joins, profiling
from quillprint.operators.k_core import compute_k_core
from quillprint.operators.numbering import with_row_index
from quillprint.queries import corpus, corpus_sql, profiles
from quillprint.schemas import FEATURES
from quillprint.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def test_medians_are_exact_across_sample_sizes_and_ties(spark):
    rng = random.Random(6)
    samples = {
        f"{n} of {k}": [float(rng.randrange(k)) for _ in range(n)]
        for n in (1, 2, 5, 6, 500)
        for k in (2, 999)
    }
    values_df = create_local_df(
        spark,
        [(name, x) for name in samples for x in samples[name]],
        "feature string, value double",
    )
    assert dict(collect_sorted_rows(profiling.compute_exact_medians(values_df))) == {
        k: statistics.median(v) for k, v in samples.items()
    }


def test_approx_deciles_are_observed_values_within_rank_error(spark, any_tables):
    estimates = profiles.approx_feature_quantiles(spark, any_tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, d) for name in FEATURES for d in range(1, 10)
    )
    table = pq.read_table(f"{any_tables}/stored_features.parquet")
    for feature, decile, n_values, estimate in estimates:
        values = table[feature].drop_null().sort().to_pylist()
        assert n_values == len(values)
        assert estimate in (values or [None])
        assert bisect_left(values, estimate) <= (decile / 10 + 0.001) * n_values + 1
        assert bisect_right(values, estimate) >= (decile / 10 - 0.001) * n_values - 1


def test_approx_vocabulary_sizes_are_within_tolerance(spark, any_tables):
    exact_counts = {
        author: counts
        for author, *counts in fetch_sql_rows(
            any_tables, corpus_sql.EXACT_AUTHOR_VOCABULARY
        )
    }
    estimates = collect_sorted_rows(corpus.approx_author_vocabulary(spark, any_tables))
    assert len(estimates) == len(exact_counts)
    for author, n_tokens, distinct_terms in estimates:
        assert [
            n_tokens,
            pytest.approx(distinct_terms, rel=0.04, abs=1),
        ] == exact_counts[author]


def test_approx_frequent_terms_finds_all_heavy_hitters_with_bounded_undercount(
    spark, any_tables
):
    exact_counts = {
        term: count
        for term, count, *_ in fetch_sql_rows(any_tables, corpus_sql.CORPUS_TERM_STATS)
    }
    total_tokens = sum(exact_counts.values())
    estimates = collect_sorted_rows(corpus.approx_frequent_terms(spark, any_tables))
    assert {
        term for term, count in exact_counts.items() if count >= 0.001 * total_tokens
    } <= {term for term, *_ in estimates}
    for term, estimate, n_tokens in estimates:
        assert n_tokens == total_tokens
        assert (
            0.0009 * total_tokens
            <= estimate
            <= exact_counts[term]
            <= estimate + 0.0001 * total_tokens
        )


def test_macro_f1_weights_true_authors_equally(spark):
    label_pairs = map(tuple, ["AA", "AA", "AB", "BB", "BA", "CA"])
    outcome_counts = evaluation.count_outcomes_by_author(
        create_local_df(spark, label_pairs, "true_author string, guessed_author string")
    )
    expected = [
        ("A", 3, 4, 2, 0.5, 2 / 3, 4 / 7),
        ("B", 2, 2, 1, 0.5, 0.5, 0.5),
        ("C", 1, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        collect_sorted_rows(evaluation.compute_author_metrics(outcome_counts)), expected
    )
    assert evaluation.compute_macro_metrics(
        outcome_counts
    ).first().macro_f1 == pytest.approx(5 / 14)


@pytest.mark.parametrize("broadcast_bytes", [1, 2**20])
def test_row_index_is_contiguous_across_partitions(
    spark, setting, monkeypatch, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    keys_df = spark.range(5000, numPartitions=7).select(xxhash64("id").alias("key"))
    assert [
        position
        for _, position in collect_sorted_rows(
            with_row_index(keys_df, "key", "position")
        )
    ] == list(range(5000))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_k_core_prunes_until_convergence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    core_edges = [
        ("", "x"),
        ("", "x"),
        ("x", "y"),
        ("x", "x"),
        ("hub", "y"),
        ("hub", "y"),
    ]
    chain_edges = [("hub", "p0")] + [
        (f"a{n}", f"p{n + offset}") for n in range(7) for offset in (0, 1)
    ]
    edges = [
        *core_edges,
        *chain_edges,
        (None, "y"),
        ("hub", None),
        ("y", "hub"),
        ("lone", "pair"),
    ]
    reviews = create_local_df(spark, edges, "reviewer_id string, product_id string")
    assert collect_sorted_rows(compute_k_core(reviews, k=2)) == sorted(core_edges)
