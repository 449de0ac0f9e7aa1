"""Single-pass approximate aggregations whose shuffles stay small regardless of vocabulary or table size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    percentile_approx,
    posexplode,
)

from quillprint.functions.columns import to_double_array
from quillprint.functions.term_counts import TermRule, extract_term_occurrences
from quillprint.operators.partitioning import get_parallelism
from quillprint.schemas import FEATURES
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

# 2**13 HyperLogLog registers give a standard error of about 1.1%. Small sets use little memory and are nearly exact.
HLL_PRECISION = 13


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Return the exact ``n_tokens`` and approximate ``distinct_terms`` count for each non-null author."""
    postings_df = documents.where(col("reviewer_id").isNotNull()).select(
        "reviewer_id", inline_outer("terms")
    )
    return postings_df.groupBy("reviewer_id").agg(
        coalesce(F.sum("n"), lit(0)).alias("n_tokens"),
        hll_sketch_estimate(hll_sketch_agg("term", HLL_PRECISION)).alias(
            "distinct_terms"
        ),
    )


def estimate_frequent_terms(
    reviews: DataFrame, rule: TermRule, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return ``(term, estimated_total, n_tokens)`` for all terms with a relative frequency of at least ``support``.

    Each batch prunes terms whose relative frequency in that batch is below ``error``, so it emits at most ``1 / error``
    term counts and the long tail is never shuffled. Estimates therefore undercount by less than ``error * n_tokens``,
    and no term below ``support - error`` is reported.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, term_ids, terms = extract_term_occurrences(batch["review_text"], rule)
            counts = np.bincount(term_ids)
            frequent_ids = np.flatnonzero(counts >= max(error * len(term_ids), 1))
            yield pa.record_batch(
                {"term": terms.take(frequent_ids), "n": counts[frequent_ids]}
            )
            yield pa.record_batch(
                {"term": pa.nulls(1, pa.string()), "n": [len(term_ids)]}
            )

    counts_df = reviews.select("review_text").mapInArrow(
        count_batches, "term string, n bigint"
    )
    totals_df = materialize(
        counts_df.groupBy("term").agg(F.sum("n").alias("estimated_total"))
    )
    n_tokens = totals_df.where(col("term").isNull()).select("estimated_total").scalar()
    estimates_df = totals_df.where(col("term").isNotNull()).withColumn(
        "n_tokens", n_tokens
    )
    return estimates_df.where(
        col("estimated_total") >= (support - error) * col("n_tokens")
    )


def estimate_deciles(
    df: DataFrame, features: Sequence[str] = FEATURES, rank_error: float = 0.0004
) -> DataFrame:
    """Return ``(feature, decile, n_values, estimate)``, with each rank accurate to within ``rank_error * n_values``."""
    # One sketch per core and feature, rather than one per input split, keeps the final merge small.
    values_df = df.coalesce(get_parallelism(df)).select(
        posexplode(to_double_array(features)).alias("position", "value")
    )
    estimates = percentile_approx(
        "value", [decile / 10 for decile in range(1, 10)], round(1 / rank_error)
    )
    deciles_df = values_df.groupBy("position").agg(
        count("value").alias("n_values"), estimates.alias("estimates")
    )
    grid_rows = [
        (position, name, decile)
        for position, name in enumerate(features)
        for decile in range(1, 10)
    ]
    grid_df = create_local_df(
        df.sparkSession, grid_rows, "position int, feature string, decile int"
    )
    return grid_df.join(broadcast(deciles_df), "position", "left").select(
        "feature",
        "decile",
        coalesce("n_values", lit(0)).alias("n_values"),
        element_at("estimates", col("decile")).alias("estimate"),
    )
