"""Strict JSON parsing.

Spark's JSON reader is lenient: it coerces numbers to strings, ignores trailing content after the object, and cannot
distinguish a missing key from a null. Validating lines requires all three distinctions. Reading values as variants
preserves type mismatches and missing keys, and ``with_parsed_json`` detects trailing content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    schema_of_variant,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from quillprint.functions.numbers import try_cast_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def with_parsed_json(
    df: DataFrame, text: Column, ddl: str, output_col: str = "object"
) -> DataFrame:
    """Add a column with the text parsed as type ``ddl``, or null unless the text is exactly one valid JSON object.

    The parser stops after the first value. To detect trailing content, the text is parsed as the first member of a
    wrapper object whose second key must equal a sentinel. The sentinel is the text's hash, so the text cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"members":{"object":'), text, lit(',"'), sentinel, lit('":null}}')
    )
    parsed_df = df.withColumn(
        output_col,
        from_json(
            wrapped_json,
            f"members map<string,{ddl}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    members = col(f"{output_col}.members")
    is_object = text.rlike(r"\A[ \t\r\n]*\{") & isnull(f"{output_col}.corrupt")
    return parsed_df.withColumn(
        output_col,
        when(is_object & (get(map_keys(members), 1) == sentinel), members["object"]),
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to string, boolean, double, bigint or ``array<int>``, returning null on a JSON type mismatch."""
    json_type = schema_of_variant(value)
    cast_value = value.try_cast(data_type.simpleString())
    match data_type:
        case StringType():
            is_compatible = json_type == "STRING"
        case BooleanType():
            is_compatible = json_type == "BOOLEAN"
        case LongType():
            is_compatible = json_type == "BIGINT"
        case DoubleType():
            is_compatible = substring_index(json_type, "(", 1).isin(
                "DECIMAL", "BIGINT", "DOUBLE"
            )
        case ArrayType(elementType=IntegerType()):
            is_compatible = json_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & (
                cast_value == value.try_cast("array<bigint>")
            )
        case _:
            raise ValueError(f"cannot decode JSON as {data_type.simpleString()}")
    return when(is_compatible, cast_value)


def double_from_text(text: Column) -> Column:
    """Parse a JSON number as a double, returning null for any other text."""
    return when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integral JSON number as an integer type, returning null for any other text or on overflow."""
    # The decimal cast preserves every digit of a 64-bit id; the double detects fractions below the decimal's scale.
    int_value = try_cast_integer(
        text.try_cast("decimal(38,18)"), data_type.simpleString()
    )
    return when(double_from_text(text) % 1 == 0, int_value)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. JSON has no infinity literal, but ``1e999`` overflows to infinity."""
    return F.abs(number) < float("inf")
