"""Bulk-load JSON lines into any versioned table."""

from pyspark.sql import DataFrame

from quillprint.operators.loading import validate_mapped_lines
from quillprint.operators.quarantine import (
    get_accepted_records,
    mark_superseded,
    get_rejected_lines,
)
from quillprint.sources.json_lines import write_json_lines
from quillprint.sources.json_paths import read_paths_file
from quillprint.sources.lines import read_lines
from quillprint.sources.stored_table import VersionedTable


def load_json_files(
    table: VersionedTable, input_dir: str, paths_file: str, quarantine_dir: str
) -> None:
    """Load a directory of JSON lines, mapping the JSON paths in ``paths_file`` to the table's columns by position.

    Column types, NOT NULL constraints and the key come from the table definition. Raises ``ValueError`` before
    reading any data if the paths file is malformed or does not have exactly one path per column.
    """
    paths = read_paths_file(table.spark, paths_file)
    lines = read_lines(
        table.spark,
        input_dir,
        lambda raw_lines: validate_mapped_lines(raw_lines, table.schema, paths),
    )
    load_lines(table, lines.rows, quarantine_dir)


def load_lines(
    table: VersionedTable, validated_lines: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Upsert validated lines on the table's key, or append them if it has no key, and return the loaded rows.

    Only the loaded rows are written, regardless of the table's size.
    """
    batch = filter_loadable_records(validated_lines, table.key, quarantine_dir)
    if table.key:
        table.merge(batch)
    else:
        table.append(batch)
    return batch


def filter_loadable_records(
    validated_lines: DataFrame, key_cols: list[str], quarantine_dir: str
) -> DataFrame:
    """Return the records to load, quarantining invalid lines and all but the last line for each key."""
    if key_cols:
        validated_lines = mark_superseded(validated_lines, key_cols)
    write_json_lines(get_rejected_lines(validated_lines), quarantine_dir)
    return get_accepted_records(validated_lines)
