"""Skew-tolerant joins that broadcast a table only after measuring its size.

When a table is too large to broadcast, only its rows matching the other side's hot keys are broadcast. Rows with hot
keys are then joined without a shuffle, and the shuffle of the remaining rows is not skewed.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quillprint.functions.columns import quoted
from quillprint.sources.workspace import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20

# A key outside the top MAX_HOT_KEYS accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a broadcast table."""
    sizes = (
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return sum(sizes, lit(_ROW_OVERHEAD_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        overhead = lit(24).cast("long")
        return coalesce(
            aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            ),
            overhead,
        )
    return 8


@dataclass(frozen=True)
class Measured:
    """One side of a join and its size: ``n_bytes`` is the sum of ``estimate_row_bytes``, or None if it is empty."""

    table: DataFrame
    n_bytes: int | None

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Materialize a table and estimate its size."""
        materialized, [n_bytes] = materialize_with_metrics(
            table, F.sum(estimate_row_bytes(table))
        )
        return cls(materialized, n_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return (self.n_bytes or 0) <= BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small. Use when the other side has no hot keys."""
        return broadcast(self.table) if self.is_small else self.table

    def join_to(
        self,
        df: DataFrame,
        keys: list[str],
        how: str,
        hot_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``df.join(table, keys, how)`` as an inner, left, semi or anti join that tolerates skew in ``df``.

        Unless the table is small, ``df`` is scanned twice, and a third time to compute ``hot_keys`` if not provided.
        """
        if self.is_small:
            return df.join(broadcast(self.table), keys, how)
        if hot_keys is None:
            hot_keys = most_frequent(df.groupBy(*keys).count(), "count")
        hot_df = broadcast(
            hot_keys.select(*(col(key).alias(f"hot_{key}") for key in keys))
        )
        # Use null-safe equality: null keys never match, but they would still all be shuffled to one partition.
        is_hot = [col(key).eqNullSafe(col(f"hot_{key}")) for key in keys]
        hot_joined = df.join(hot_df, is_hot, "semi").join(
            broadcast(self.table.join(hot_df, is_hot, "semi")), keys, how
        )
        return hot_joined.unionByName(
            df.join(hot_df, is_hot, "anti").join(self.table, keys, how)
        )


def most_frequent(counts: DataFrame, frequency: str) -> DataFrame:
    """Return the hot keys from a table of counts, materialized for reuse across joins."""
    return materialize(counts.orderBy(desc(frequency)).limit(MAX_HOT_KEYS))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is small; otherwise joins with it require a shuffle."""
    return Measured.of(table).hinted()


@dataclass(frozen=True)
class TermLookup:
    """A lookup table keyed by ``term`` that includes term frequencies, so hot keys need not be counted at join time."""

    measured: Measured
    hot_terms: DataFrame

    @classmethod
    def of(cls, table: DataFrame, frequency: str) -> Self:
        """Materialize a table and estimate its size. ``frequency`` names the column with each term's occurrence count.

        A term is hot if its frequency exceeds the table's frequency-weighted size divided by the broadcast limit. The
        rows for hot terms are guaranteed to fit within that limit in total, yet they cover most of a corpus.
        """
        row_size = estimate_row_bytes(table)
        df, [n_bytes, weighted_bytes] = materialize_with_metrics(
            table, F.sum(row_size), F.sum(row_size * col(frequency))
        )
        return cls(
            Measured(df, n_bytes),
            df.where(col(frequency) > (weighted_bytes or 0) / BROADCAST_BYTES),
        )

    @property
    def table(self) -> DataFrame:
        """The materialized table."""
        return self.measured.table

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` with the lookup table on ``term``."""
        return self.measured.join_to(df, ["term"], "inner", self.hot_terms)
