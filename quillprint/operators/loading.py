"""Parse external JSON Lines into typed columns for bulk loading, using one JSON path per column."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from quillprint.functions.columns import quoted, string_array
from quillprint.functions.strict_json import (
    double_from_text,
    is_blank,
    is_finite,
    cast_variant,
    parse_integer,
    with_parsed_json,
)
from quillprint.sources.json_paths import path_steps

_NUMBER_PATTERN = r"-?[0-9][0-9.]*+(?:[eE][+-]?[0-9]+)?"
_FIRST_INEXACT_INTEGER = 2**53


def validate_mapped_lines(
    lines: DataFrame, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Parse each line into a ``record`` with the given schema, and add a rejection ``reason`` for invalid lines.

    ``paths`` holds one JSON path per column, in column order. A missing path or a JSON null yields null, which is
    valid only for nullable columns. String columns accept only JSON strings. Numeric columns accept finite numbers,
    including quoted ones; integer columns accept ``5.0`` but not ``4.5``.
    """
    if len(paths) != len(schema):
        raise ValueError(f"there are {len(paths)} JSON paths for {len(schema)} columns")
    field_paths = list(zip(schema, map(path_steps, paths), strict=True))
    key_counts = Counter(steps[0] for _, steps in field_paths)
    # JSON keys are case-sensitive but column names are not, so alias the parsed fields by position.
    aliases = {key: f"member_{index}" for index, key in enumerate(key_counts)}
    double_keys = (
        key
        for field, (key, *subpath) in field_paths
        if field.dataType == DoubleType() and not subpath and key_counts[key] == 1
    )
    double_indices = {key: index for index, key in enumerate(double_keys)}

    def with_parsed_fields(
        df: DataFrame, text: Column, double_type: str, output_col: str
    ) -> DataFrame:
        """Parse top-level doubles as ``double_type`` and the rest as variants, which distinguish strings from numbers."""
        types = {
            key: double_type if key in double_indices else "variant" for key in aliases
        }
        source_ddl, aliased_ddl = (
            ",".join(f"{name_fn(key)}:{types[key]}" for key in types)
            for name_fn in (quoted, aliases.get)
        )
        parsed_df = with_parsed_json(df, text, f"struct<{source_ddl}>", output_col)
        return parsed_df.withColumn(
            output_col, col(output_col).cast(f"struct<{aliased_ddl}>")
        )

    # Parsing doubles via strings is slow, so use it only as a fallback for lines that fail the first parse.
    line = col("line")
    first_parse_failed = isnull("first_try")
    parsed_df = with_parsed_fields(lines, line, "double", "first_try")
    parsed_df = with_parsed_fields(
        parsed_df, when(first_parse_failed, line), "string", "second_try"
    )
    values, invalid_flags = [], []
    for field, (key, *subpath) in field_paths:
        primary = col(f"first_try.{aliases[key]}")
        fallback = col(f"second_try.{aliases[key]}")
        if key in double_indices:
            value = get("doubles", double_indices[key])
            is_present = primary.isNotNull() | fallback.isNotNull()
        else:
            variant = _resolve_json_path(coalesce(primary, fallback), subpath)
            value = _convert_value(variant, field.dataType, line)
            is_present = variant.isNotNull() & ~is_variant_null(variant)
        values.append(value.alias(field.name))
        is_null = isnull(f"record.{quoted(field.name)}")
        invalid_flags.append(is_null & is_present if field.nullable else is_null)

    parsed_df = parsed_df.withColumn(
        "doubles", _collect_double_fields([aliases[key] for key in double_indices])
    )
    error_messages = string_array(f"unusable {name}" for name in schema.names)
    field_error = get(error_messages, array_position(array(*invalid_flags), True) - 1)
    reason = (
        when(is_blank(line), "blank")
        .when(first_parse_failed & isnull("second_try"), "malformed")
        .otherwise(field_error)
    )
    return parsed_df.withColumn("record", struct(*values)).select(
        *lines.columns, "record", reason.alias("reason")
    )


def _resolve_json_path(value: Column, steps: list[str | int]) -> Column:
    for step in steps:
        if isinstance(step, int):
            value = get(value.try_cast("array<variant>"), step)
        else:
            value = try_element_at(value.try_cast("map<string,variant>"), lit(step))
    return value


def _convert_value(value: Column, data_type: DataType, line: Column) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(_extract_exact_text(value, line), data_type)
    if data_type == DoubleType():
        number = double_from_text(value.cast("string"))
        return when(is_finite(number), number)
    return cast_variant(value, data_type)


def _extract_exact_text(value: Column, line: Column) -> Column:
    """Return a value as text, recovering large numbers from the raw line to avoid precision loss.

    The parser rounds numbers with an exponent to doubles. If two different literals in the line round to the same
    double, the match is ambiguous and the result is null.
    """
    rounded = value.try_cast("double")
    literals = regexp_extract_all(line, lit(_NUMBER_PATTERN), 0)
    matches = array_distinct(
        F.filter(literals, lambda literal: literal.try_cast("double") == rounded)
    )
    is_rounded = (F.abs(rounded) >= _FIRST_INEXACT_INTEGER) & (
        schema_of_variant(value) == "DOUBLE"
    )
    return when(is_rounded, when(size(matches) == 1, get(matches, 0))).otherwise(
        value.cast("string")
    )


def _collect_double_fields(field_names: list[str]) -> Column:
    """Combine the double fields into one array. Per-column expressions would generate code too large for the JIT."""
    doubles, strings = (
        array(*(f"{attempt}.{name}" for name in field_names))
        for attempt in ("first_try", "second_try")
    )
    numbers = when(isnotnull("first_try"), doubles).otherwise(
        transform(strings, double_from_text)
    )
    return transform(numbers, lambda number: when(is_finite(number), number))
