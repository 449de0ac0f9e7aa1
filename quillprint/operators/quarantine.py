"""Split validated lines into accepted records and quarantined lines.

Inputs have ``file_name``, ``line_no``, ``line``, the parsed ``record`` and a rejection ``reason`` (null if valid).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from quillprint.operators.joins import Measured


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the parsed columns of the valid lines."""
    return validated_df.where(col("reason").isNull()).select("record.*")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, reason, line)`` for each rejected line, so it can be located and fixed."""
    return validated_df.where(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def mark_superseded(
    validated_df: DataFrame, key_fields: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Deduplicate valid lines by key, marking all but the last by file name and line number as superseded.

    Only keys and line positions are shuffled to find duplicates. The duplicate keys are usually few enough to
    broadcast, which avoids shuffling the records. The input is read twice, so it should be materialized.
    """
    key_cols = {
        f"key_{index}": col("record")[name] for index, name in enumerate(key_fields)
    }
    keyed_df = validated_df.withColumns(key_cols)
    reason = col("reason")
    duplicates_df = (
        keyed_df.where(reason.isNull())
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_lines"),
            F.max(struct("file_name", "line_no")).alias("last"),
        )
        .where(col("n_lines") > 1)
        .select(
            *key_cols,
            col("last.file_name").alias("last_file"),
            col("last.line_no").alias("last_line"),
        )
    )
    joined_df = Measured.of(duplicates_df).join_to(keyed_df, list(key_cols), "left")
    is_superseded = (col("file_name") != col("last_file")) | (
        col("line_no") != col("last_line")
    )
    return joined_df.withColumn(
        "reason", coalesce(reason, when(is_superseded, "superseded"))
    ).select(*validated_df.columns)
