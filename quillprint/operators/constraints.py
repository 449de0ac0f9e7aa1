"""NOT NULL and primary-key constraints, which Parquet tables can declare but do not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    inline_outer,
    lit,
    struct,
    when,
    zip_with,
)

from quillprint.functions.columns import quoted, string_array
from quillprint.functions.numbers import try_cast_integer


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that downstream jobs rely on."""


def find_constraint_violations(df: DataFrame, key: str) -> DataFrame:
    """Count nulls per column and duplicate keys, as ``(rule_name, column_name, violations, n_rows)``."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS non_null")
    n_rows = col("n_rows")
    n_keys = df.agg(count_distinct(quoted(key))).scalar()

    def build_result(rule: str, column: Column, violations: Column) -> Column:
        return struct(
            lit(rule).alias("rule_name"),
            column.alias("column_name"),
            violations.alias("violations"),
        )

    nulls = zip_with(
        string_array(df.columns),
        "non_null",
        lambda name, n: build_result("not_null", name, n_rows - n),
    )
    duplicates = build_result(
        "primary_key", lit(key), col("non_null")[df.columns.index(key)] - n_keys
    )
    return counts.withColumn("findings", array_append(nulls, duplicates)).select(
        inline_outer("findings"), n_rows
    )


def validate_constraints(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` if any value is null or the key has duplicates."""
    # Per-column null counts are slow on a wide table, so compute them only to report a failure.
    n_valid_keys = df.dropna().agg(count_distinct(quoted(key))).scalar()
    if (
        df.agg(count("*").alias("n_rows"))
        .where(col("n_rows") != n_valid_keys)
        .isEmpty()
    ):
        return
    failures = (
        find_constraint_violations(df, key).where(col("violations") > 0).collect()
    )
    raise ConstraintError(
        "; ".join(
            f"{r.violations} rows break {r.rule_name} on {r.column_name}"
            for r in failures
        )
    )


def validate_scored_reviews(scored_reviews: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to newly scored reviews; it is null for rows valid for the feature table."""
    reason = when(col("reviewer_id").isNull(), "unusable reviewer_id").when(
        try_cast_integer(col("stars"), "int").isNull(), "unusable stars"
    )
    return scored_reviews.withColumn("reason", reason)
