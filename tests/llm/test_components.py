"""Test distributed union-find against a sequential reference implementation."""

import random
from itertools import pairwise

from quillprint.llm.components import ConnectedComponents
from quillprint.operators import joins
from quillprint.sources.tables import create_local_df
from tests.llm.corpora import reference_connected_components
from tests.support import collect_sorted_rows

EDGES_SCHEMA = "a bigint, b bigint"


def collect_component_labels(spark, components, n_nodes):
    return dict(
        collect_sorted_rows(components.label(spark.range(n_nodes).toDF("node")))
    )


def test_labels_match_reference_for_chains_stars_self_loops_and_incremental_edges(
    spark,
):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(60), 60)))
    star = [(199, leaf) for leaf in range(100, 180)]
    edges = [*chain, *star, *star[:5], (70, 70), (80, 81)]
    components = ConnectedComponents.of(
        create_local_df(spark, [*edges, (None, 5)], EDGES_SCHEMA)
    )
    assert collect_component_labels(
        spark, components, 200
    ) == reference_connected_components(range(200), edges)
    merged = components.merged(create_local_df(spark, [(81, 150)], EDGES_SCHEMA))
    assert collect_component_labels(
        spark, merged, 200
    ) == reference_connected_components(range(200), [*edges, (81, 150)])


def test_labels_match_reference_when_forest_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    edges = [(20, leaf) for leaf in range(3, 15)] + [(1, 2)]
    assert collect_component_labels(
        spark, ConnectedComponents.of(create_local_df(spark, edges, EDGES_SCHEMA)), 22
    ) == reference_connected_components(range(22), edges)
