"""Test shard sizes, slot assignment and shuffle uniformity."""

import math
from collections import Counter

import numpy as np
import pytest

from quillprint.llm import queries
from quillprint.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tests.support import collect_sorted_rows, fetch_sql_rows


def expected_round_robin_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize(
    ("n_rows", "rows_per_task"), [(0, 10), (3, 10), (203, 7), (203, 1000)]
)
def test_assigns_unique_contiguous_slots_in_balanced_shards(
    spark, n_rows, rows_per_task
):
    rows = [(None, "long " * 100_000)] + [
        (i % 50, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)]) for i in range(300)
    ]
    docs = corpus(spark, rows[:n_rows])
    sharded = shuffle_into_shards(
        docs.withColumn("slot", docs.text), 5, rows_per_task=rows_per_task
    )
    assert collect_sorted_rows(
        sharded.select("shard", "slot")
    ) == expected_round_robin_positions(n_rows, 5)
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )


def test_order_is_random_reproducible_and_preserved_on_write(spark, tmp_path):
    def shuffle_with_seed(seed):
        return shuffle_into_shards(
            spark.range(4000, numPartitions=5),
            4,
            seed,
            rows_per_task=500,
            is_file_scan=True,
        )

    write_shards(shuffle_with_seed(1), f"{tmp_path}/shards")
    assignments = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("id", "shard", "slot")
    )
    assert (
        assignments
        == collect_sorted_rows(shuffle_with_seed(1))
        != collect_sorted_rows(shuffle_with_seed(2))
    )
    assert np.abs(np.corrcoef(np.transpose(assignments))[0, 1:]).max() < 0.06
    assert np.mean(
        np.diff([shard for _, shard, _ in assignments]) == 0
    ) == pytest.approx(0.25, abs=0.03)


def test_separately_sampled_allocation_rows_have_exact_marginals():
    source_sizes = np.array([5, 0, 3 * 10**10, 17, 10**9])
    target_sizes = np.array([10**10, 10**10 + 22, 11 * 10**9])
    matrix = np.array(
        [
            sample_allocation_row(
                source, np.cumsum([0, *source_sizes]), target_sizes, seed=3
            )
            for source in range(len(source_sizes))
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes.tolist(),
        target_sizes.tolist(),
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([2, 3, 4])
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, category_sizes, 4).tolist())
        for _ in range(10_000)
    )
    assert len(sample_counts) == 11
    for sample, count in sample_counts.items():
        assert count / 10_000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, sample)) / math.comb(9, 4),
            abs=0.015,
        )


def test_manifest_lists_all_sample_documents(spark, sample_tables):
    manifest = queries.sharding(spark, sample_tables).collect()
    sizes = fetch_sql_rows(
        sample_tables, "SELECT doc_id, strlen(text) + 1 FROM documents ORDER BY doc_id"
    )
    assert sorted((row.doc_id, row.size) for row in manifest) == sizes
    assert sorted(
        (row.shard, row.slot) for row in manifest
    ) == expected_round_robin_positions(len(sizes), 16)
