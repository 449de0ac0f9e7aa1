"""Parsing and validation of lines from raw review dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    is_variant_null,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from quillprint.functions.strict_json import is_blank, cast_variant, with_parsed_json
from quillprint.schemas import DUMP_KEYS, NUMBERED_REVIEW, RAW_REVIEW

REQUIRED_FIELDS = NUMBERED_REVIEW.fields[1:]


def check_dump_lines(lines: DataFrame) -> DataFrame:
    """Add a ``record`` of the four required fields to each line, and a rejection ``reason`` if it cannot be ingested.

    The reason is the first match among ``blank``, ``malformed``, ``missing_key`` and ``wrong_type``. A JSON null
    counts as present and correctly typed. The raw text of accepted lines is set to null, since downstream steps only
    need the record.
    """
    parsed = _parse_lines(lines, REQUIRED_FIELDS)
    variants = {
        field.name: col("object")[DUMP_KEYS[field.name]] for field in REQUIRED_FIELDS
    }
    missing = [variant.isNull() for variant in variants.values()]
    mistyped = [
        col("record")[name].isNull() & ~is_variant_null(variant)
        for name, variant in variants.items()
    ]
    reason = (
        when(is_blank(col("line")), "blank")
        .when(col("object").isNull(), "malformed")
        .when(greatest(*missing), "missing_key")
        .when(greatest(*mistyped), "wrong_type")
    )
    checked_lines = parsed.select(*lines.columns, "record", reason.alias("reason"))
    return checked_lines.withColumn(
        "line", when(col("reason").isNotNull(), col("line"))
    )


def assign_review_ids(checked_lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert accepted lines to reviews with consecutive ids in dump order."""
    accepted = checked_lines.where(col("reason").isNull())
    return accepted.select(
        (col("accepted_no") + first_id).alias("review_id"), "record.*"
    )


def parse_raw_reviews(lines: DataFrame) -> DataFrame:
    """Parse all nine fields from every line that is a JSON object. Missing or mistyped fields become null."""
    # Use a generator so that each record is parsed once; a plain filter would be pushed down and parse it again.
    records = explode(array(when(col("object").isNotNull(), col("record")))).alias(
        "record"
    )
    return (
        _parse_lines(lines, RAW_REVIEW.fields)
        .select(records)
        .where(col("record").isNotNull())
        .select("record.*")
    )


def summarize_line_statuses(checked_lines: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and status."""
    status = coalesce("reason", lit("accepted")).alias("status")
    return checked_lines.groupBy("file_name", status).agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def _parse_lines(lines: DataFrame, fields: list[StructField]) -> DataFrame:
    """Add ``object``, a struct with one variant per field (null if the key is missing), and the typed ``record``."""
    fields_ddl = ",".join(f"{DUMP_KEYS[field.name]}:variant" for field in fields)
    values = [
        cast_variant(col("object")[DUMP_KEYS[field.name]], field.dataType).alias(
            field.name
        )
        for field in fields
    ]
    return with_parsed_json(lines, col("line"), f"struct<{fields_ddl}>").withColumn(
        "record", struct(*values)
    )
