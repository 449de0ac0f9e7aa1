"""The k-core of the review graph: the largest subset in which every author and product has at least k reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from quillprint.operators.joins import Measured, most_frequent, estimate_row_bytes
from quillprint.sources.workspace import materialize, materialize_as_parquet

_NODE_KEY_COLUMNS = ["is_author", "node"]

# Compact the edge table, dropping edges of pruned nodes, when the total degree falls below this fraction of its value
# at the last compaction.
_SHRINKING_SHARE = 0.6


def compute_k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the reviews that remain after iteratively removing authors and products with fewer than ``k`` reviews."""
    valid_reviews = reviews.where(
        col("reviewer_id").isNotNull() & col("product_id").isNotNull()
    )
    pair_counts = materialize(
        valid_reviews.groupBy("reviewer_id", "product_id").agg(count("*").alias("n"))
    )
    edges = _to_bidirectional_edges(pair_counts)
    degrees = Measured.of(
        edges.groupBy(*_NODE_KEY_COLUMNS).agg(F.sum("n").alias("degree"))
    )
    # Every later node table is a subset of this one, so if it can be broadcast, no join needs the hot keys.
    hot_keys = None if degrees.is_small else most_frequent(degrees.table, "degree")
    core_nodes = _prune_low_degree_nodes(edges, degrees.table, hot_keys, k)

    def filter_to_core(df: DataFrame, key: str, node_filter: Column) -> DataFrame:
        def select_keys(nodes: DataFrame) -> DataFrame:
            return nodes.where(node_filter).select(col("node").alias(key))

        return Measured(select_keys(core_nodes.table), core_nodes.n_bytes).join_to(
            df, [key], "semi", hot_keys and select_keys(hot_keys)
        )

    core_product_reviews = filter_to_core(
        valid_reviews, "product_id", ~col("is_author")
    )
    if not core_nodes.is_small:
        core_product_reviews = materialize_as_parquet(core_product_reviews)
    return filter_to_core(core_product_reviews, "reviewer_id", col("is_author")).select(
        *reviews.columns
    )


def _to_bidirectional_edges(pair_counts: DataFrame) -> DataFrame:
    """Return ``(is_author, node, neighbor, n)`` in both directions. The flag disambiguates author and product ids."""
    is_author = col("is_author")
    author = col("reviewer_id")
    product = col("product_id")
    return pair_counts.withColumn("is_author", explode(lit([True, False]))).select(
        is_author,
        when(is_author, author).otherwise(product).alias("node"),
        when(is_author, product).otherwise(author).alias("neighbor"),
        "n",
    )


def _prune_low_degree_nodes(
    edges: DataFrame, degrees: DataFrame, hot_keys: DataFrame | None, k: int
) -> Measured:
    """Remove nodes with degree below ``k`` and decrement their neighbours' degrees, repeating until convergence.

    Only the decrements are shuffled once they are small enough to broadcast, which happens within a few iterations.
    """
    is_below_k = col("degree") < k
    total_at_compaction = None
    while True:
        size = estimate_row_bytes(degrees)
        n_bytes, pruned_bytes, total = degrees.agg(
            F.sum(size), F.sum(when(is_below_k, size)), F.sum("degree")
        ).first()
        if pruned_bytes is None:
            return Measured(degrees, n_bytes)
        total_at_compaction = total_at_compaction or total
        if total < _SHRINKING_SHARE * total_at_compaction:
            edges = materialize(
                Measured(degrees, n_bytes).join_to(
                    edges, _NODE_KEY_COLUMNS, "semi", hot_keys
                )
            )
            total_at_compaction = total
        pruned_edges = Measured(degrees.where(is_below_k), pruned_bytes).join_to(
            edges, _NODE_KEY_COLUMNS, "semi", hot_keys
        )
        decrements = (
            pruned_edges.groupBy(~col("is_author"), "neighbor")
            .agg(F.sum("n"))
            .toDF(*_NODE_KEY_COLUMNS, "lost")
        )
        decrements = (
            broadcast(decrements)
            if hot_keys is None
            else Measured.of(decrements).hinted()
        )
        remaining = degrees.where(~is_below_k).join(
            decrements, _NODE_KEY_COLUMNS, "left"
        )
        degrees = materialize(
            remaining.selectExpr(
                *_NODE_KEY_COLUMNS, "degree - coalesce(lost, 0) AS degree"
            ).where("degree > 0")
        )
