"""Helpers for tables with dynamic schemas. One SQL expression is far cheaper than hundreds of Column calls."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, parse_json, variant_get


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` column, which may be empty."""
    return variant_get(parse_json(lit(json.dumps(list(values)))), "$", "array<string>")


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into a single ``array<double>`` column."""
    return expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")
