"""Connected components by distributed union-find, using the alternating star steps of Kiveris et al. (2014).

The forest is a table of parent pointers from each node to smaller nodes. Every step uses map-side partial aggregation
and a skew-tolerant join, so a single component may contain any fraction of the nodes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from quillprint.operators.joins import Measured
from quillprint.sources.workspace import materialize_with_metrics

_POINTERS_PER_TASK = 250_000
_POINTER_BYTES = 48


@dataclass(frozen=True)
class ConnectedComponents:
    """A mapping from each non-root node to its ``parent``: the root, or smallest node, of its component."""

    roots: Measured

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Compute components from integer edges ``(a, b)``, ignoring duplicates, self-loops and null endpoints."""
        pointers = edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        )
        while True:
            pointers, [n_pointers] = materialize_with_metrics(
                pointers.where("node != parent"), count("*")
            )
            pointers = pointers.coalesce(n_pointers // _POINTERS_PER_TASK + 1)
            n_bytes = n_pointers * _POINTER_BYTES
            if n_pointers == 0 or _has_converged(pointers):
                return cls(Measured(pointers, n_bytes))
            pointers = _union_parents(
                _compress_paths(pointers, n_bytes), n_bytes
            ).distinct()

    def merged(self, edges: DataFrame) -> Self:
        """Return the components that result from adding ``edges``."""
        return self.of(self.roots.table.toDF("a", "b").unionByName(edges))

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``component`` column with the smallest node reachable from each row's ``node``."""
        joined = self.roots.join_to(df, ["node"], "left")
        return joined.withColumn("component", coalesce("parent", "node")).drop("parent")


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_child").alias("is_child")
    )
    return nodes.where("is_child AND degree > 1").isEmpty()


def _compress_paths(pointers: DataFrame, n_bytes: int) -> DataFrame:
    """Find step: replace each parent with its own smallest parent, if it has one."""
    grandparents = (
        pointers.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = Measured(grandparents, n_bytes).join_to(pointers, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _union_parents(pointers: DataFrame, n_bytes: int) -> DataFrame:
    """Union step: point each node and all its parents to the smallest of those parents."""
    min_parents = pointers.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = Measured(min_parents, n_bytes).join_to(pointers, ["node"], "inner")
    return joined.select(
        explode(array("node", "parent")).alias("node"), col("smallest").alias("parent")
    )
