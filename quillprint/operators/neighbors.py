"""Top-k cosine similarity search over reviews, using an inverted index with a provable approximation bound.

Among candidates that share exactly one term with a query, only the ``k`` with the highest weight for that term can
qualify. Any other candidate's score is bounded by the L2 norm of the query's weights on the first shared term, the
second shared term, and all lower-weighted terms. Term pairs are pruned unless that bound exceeds the current k-th best
similarity. This extends the prefix filter of Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007),
from one shared term to two.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, size

from quillprint.concurrency import run_concurrently
from quillprint.functions.sparse import to_dense_matrix
from quillprint.operators.partitioning import get_parallelism, cogroup_block_pairs
from quillprint.operators.vocabulary import unpack_sparse_vectors
from quillprint.sources.workspace import materialize

_MATCHES_SCHEMA = (
    "review_id bigint, neighbor_id bigint, neighbor_author string, similarity double"
)

# Each task rebuilds its block's index, and fewer queries would not amortize that cost.
_MIN_QUERIES_PER_TASK = 1_000

_QUANTIZATION_LEVELS = 254


@dataclass(frozen=True)
class NeighborSearchConfig:
    """Settings for finding ``k`` neighbors per query.

    Each result is at least ``quality`` times as similar as the true neighbor at the same rank, so ``quality=1`` is an
    exact search. The block sizes bound per-task memory regardless of term skew.
    """

    k: int = 5
    quality: float = 0.95
    queries_per_block: int = 65_536
    candidates_per_block: int = 131_072


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    n_features: int,
    config: NeighborSearchConfig,
) -> DataFrame:
    """Return each query's top-k neighbors as ``(review_id, place, neighbor_id, neighbor_author, similarity)``.

    Both inputs hold vectors from ``Vocabulary.vectorize``.
    """

    def materialize_and_count(vectors: DataFrame) -> tuple[DataFrame, int]:
        # Filter after the checkpoint; otherwise predicate pushdown would compute every vector twice.
        non_empty_df = materialize(vectors).where(size("indices") > 0)
        return non_empty_df, max(non_empty_df.count(), 1)

    def match_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _match_block(query_block, candidate_block, n_features, config)

    query_df = unpack_sparse_vectors(queries).select("review_id", "indices", "values")
    candidate_df = unpack_sparse_vectors(candidates).select(
        "review_id", "reviewer_id", "indices", "values"
    )
    # Duplicate vectors tie for every query, so keep at most k of each.
    duplicate_rank = row_number().over(
        Window.partitionBy("indices", "values").orderBy("review_id")
    )
    pruned_df = candidate_df.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= config.k
    )
    (query_df, n_queries), (pruned_df, n_candidates) = run_concurrently(
        queries.sparkSession,
        lambda: materialize_and_count(query_df),
        lambda: materialize_and_count(pruned_df),
    )
    n_query_blocks = _n_query_blocks(n_queries, get_parallelism(query_df), config)
    n_candidate_blocks = math.ceil(n_candidates / config.candidates_per_block)
    block_pairs = cogroup_block_pairs(
        query_df,
        "review_id",
        n_query_blocks,
        pruned_df,
        "review_id",
        n_candidate_blocks,
    )
    matches_df = block_pairs.applyInArrow(match_block_pair, _MATCHES_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("review_id").orderBy(desc("similarity"), "neighbor_id")
    )
    ranked_df = matches_df.select(
        "review_id", rank.alias("place"), "neighbor_id", "neighbor_author", "similarity"
    )
    return ranked_df.where(col("place") <= config.k)


def _n_query_blocks(n_queries: int, n_cores: int, config: NeighborSearchConfig) -> int:
    """Choose a block count that uses all cores and respects the block size. It does not affect the search results."""
    return max(
        math.ceil(n_queries / config.queries_per_block),
        min(n_cores, n_queries // _MIN_QUERIES_PER_TASK),
    )


class _BlockIndex:
    """Inverted index of a candidate block, storing each term's weights, posting bitmap and top ``k`` candidates.

    Weights are also quantized to one byte, rounding up. These fit in the CPU cache and give an upper bound on a cosine.
    """

    def __init__(
        self, candidates: pa.Table, n_features: int, config: NeighborSearchConfig
    ):
        self.search = config
        self.weights = to_dense_matrix(
            candidates["indices"], candidates["values"], n_features
        )
        self.ceilings = np.zeros((n_features, len(candidates)), np.uint8)
        self.leaders = np.zeros((n_features, min(config.k, len(candidates))), np.int64)
        for term, column in enumerate(map(np.ascontiguousarray, self.weights.T)):
            self.ceilings[term] = np.ceil(column * _QUANTIZATION_LEVELS)
            self.leaders[term] = np.argsort(-column, kind="stable")[: config.k]
        self.holders = np.packbits(self.ceilings > 0, axis=1)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of a query's top-k candidates."""
        order = np.argsort(-weights)
        terms, weights = terms[order], weights[order]
        suffix_norms = np.sqrt(np.cumsum(weights[::-1] ** 2))[::-1]
        top_rows, cosines = self._best_of(
            np.unique(self.leaders[terms]), terms, weights
        )
        seen_bitmap = np.zeros_like(self.holders[0])
        for i, term in enumerate(terms):
            threshold = cosines[-1] if len(cosines) == self.search.k else 0.0
            second_terms = terms[i + 1 :][
                self.search.quality * np.hypot(weights[i], suffix_norms[i + 1 :])
                > threshold
            ]
            if not len(second_terms):
                break
            candidate_bitmap = (
                self.holders[term]
                & np.bitwise_or.reduce(self.holders[second_terms])
                & ~seen_bitmap
            )
            seen_bitmap |= self.holders[term]
            rows = np.flatnonzero(np.unpackbits(candidate_bitmap).view(bool))
            eligible_rows = self._may_reach(threshold, rows, terms[i:], weights[i:])
            if len(eligible_rows):
                top_rows, cosines = self._best_of(
                    np.union1d(top_rows, eligible_rows), terms, weights
                )
        return top_rows, cosines

    def _may_reach(
        self, threshold: float, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the rows whose cosine upper bound may reach both ``threshold`` and the k-th best among ``rows``.

        Assumes the rows share no terms with the query other than ``terms``.
        """
        bounds = (
            weights
            / _QUANTIZATION_LEVELS
            @ np.array([self.ceilings[term].take(rows) for term in terms], np.float64)
        )
        is_eligible = bounds >= threshold - 1e-9
        rows, bounds, k = rows[is_eligible], bounds[is_eligible], self.search.k
        if len(rows) <= k:
            return rows
        return rows[
            bounds
            >= np.partition(bounds, -k)[-k]
            - weights.sum() / _QUANTIZATION_LEVELS
            - 1e-9
        ]

    def _best_of(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.weights[np.ix_(rows, terms)] @ weights
        top_k = np.argsort(-cosines, kind="stable")[
            : min(self.search.k, np.count_nonzero(cosines))
        ]
        return rows[top_k], cosines[top_k]


def _match_block(
    queries: pa.Table,
    candidates: pa.Table,
    n_features: int,
    config: NeighborSearchConfig,
) -> pa.Table:
    index = _BlockIndex(candidates, n_features, config)
    neighbor_rows = np.zeros((len(queries), config.k), np.int64)
    cosines = np.zeros((len(queries), config.k))
    for row, (terms, weights) in enumerate(
        zip(queries["indices"], queries["values"], strict=True)
    ):
        top_rows, similarities = index.nearest(
            terms.values.to_numpy(), weights.values.to_numpy()
        )
        neighbor_rows[row, : len(top_rows)], cosines[row, : len(top_rows)] = (
            top_rows,
            similarities,
        )
    is_match = cosines > 0
    return pa.table(
        {
            "review_id": queries["review_id"].take(np.nonzero(is_match)[0]),
            "neighbor_id": candidates["review_id"].take(neighbor_rows[is_match]),
            "neighbor_author": candidates["reviewer_id"].take(neighbor_rows[is_match]),
            "similarity": cosines[is_match].clip(max=1.0),
        }
    )
