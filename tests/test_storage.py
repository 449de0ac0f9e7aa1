"""Tests for versioned tables, dataset publishing, CSV I/O and the shared scratch directory."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from quillprint.sources import stored_table
from quillprint.sources.csv_files import read_csv, write_csv
from quillprint.sources.filesystem import Folder
from quillprint.sources.publishing import publish
from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import new_scratch_path, get_scratch_dir
from tests.made_up import EDGE_CASE_AUTHORS
from tests.support import Stopped, collect_sorted_rows, inject_failure_once

KEY_VALUE_SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable.create(
        spark, str(tmp_path / "table"), StructType.fromDDL(KEY_VALUE_SCHEMA), ["id"]
    )


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, KEY_VALUE_SCHEMA)


def reopen_table(table):
    return VersionedTable(table.spark, table.folder.location)


def test_merge_replaces_all_rows_for_matched_keys_and_preserves_others(spark, table):
    table.append(
        make_key_value_df(
            spark, (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d"), (None, "e")
        )
    )
    table.merge(
        make_key_value_df(spark, (1, None), (4, "new")),
        deletes=make_key_value_df(spark, (3, None), (9, None)),
    )
    assert collect_sorted_rows(reopen_table(table).read()) == [
        (1, None),
        (2, "c"),
        (2, "c"),
        (4, "new"),
        (None, "e"),
    ]


def test_random_appends_upserts_and_deletes_match_dict_model(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    rng, expected = random.Random(2), {}
    for step in range(14):
        upsert_key, delete_key = rng.sample(range(5), 2)
        if upsert_key not in expected and step % 2:
            table.append(make_key_value_df(spark, (upsert_key, str(step))))
        else:
            table.merge(
                make_key_value_df(spark, (upsert_key, str(step))),
                deletes=make_key_value_df(spark, (delete_key, None)),
            )
            expected.pop(delete_key, None)
        expected[upsert_key] = str(step)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    table.compact()
    assert collect_sorted_rows(reopen_table(table).read()) == sorted(expected.items())
    assert len(table.unused_folders()) == len(table.folder.names("rows-*")) - 1


def test_compaction_merges_small_folders_without_rewriting_large_one(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    table.append(
        spark.range(100, 20_100).selectExpr("int(id) AS id", "md5(string(id)) AS value")
    )
    large_files = set(table.read().inputFiles())
    for step in range(5):
        table.append(
            make_key_value_df(spark, (step, "row")),
            ledger=make_key_value_df(spark, (step, "entry")),
        )
    data_df = reopen_table(table).read()
    ledger_df = reopen_table(table).noted_rows("ledger", KEY_VALUE_SCHEMA)
    assert (data_df.count(), collect_sorted_rows(ledger_df)) == (
        20_005,
        [(step, "entry") for step in range(5)],
    )
    assert all(
        len({os.path.dirname(file) for file in df.inputFiles()}) <= 3
        for df in (data_df, ledger_df)
    )
    assert large_files <= set(data_df.inputFiles())


def test_data_and_metadata_commit_atomically(spark, table, monkeypatch):
    table.append(
        make_key_value_df(spark, (1, "old")),
        batch=1,
        ledger=make_key_value_df(spark, (1, "x")),
    )
    inject_failure_once(monkeypatch, Folder, "rename", when=lambda *_: True)
    with pytest.raises(Stopped):
        table.replace(
            make_key_value_df(spark, (2, "new")),
            batch=2,
            ledger=make_key_value_df(spark),
        )
    reopened_table = reopen_table(table)
    assert (
        collect_sorted_rows(reopened_table.read()),
        reopened_table.note("batch"),
    ) == ([(1, "old")], 1)
    assert collect_sorted_rows(
        reopened_table.noted_rows("ledger", KEY_VALUE_SCHEMA)
    ) == [(1, "x")]


def test_rejects_write_from_stale_snapshot(spark, table):
    reopen_table(table).append(make_key_value_df(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        table.append(make_key_value_df(spark, (2, "second")))


def test_raises_on_schema_mismatch_or_missing_table(spark, table, tmp_path):
    with pytest.raises(ValueError, match="do not fit"):
        table.append(create_local_df(spark, [("1", "a")], "id string, value string"))
    with pytest.raises(ValueError, match="another schema"):
        VersionedTable.create(
            spark, table.folder.location, StructType.fromDDL("id int"), ["id"]
        )
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "nothing"))


def test_dataset_is_published_only_after_successful_write(spark, tmp_path):
    def fail_after_writing(staging_path):
        make_key_value_df(spark, (2, "partial")).write.parquet(staging_path)
        raise Stopped

    location = publish(
        spark,
        str(tmp_path),
        "pairs",
        make_key_value_df(spark, (1, "first")).write.parquet,
    )
    with pytest.raises(Stopped):
        publish(spark, str(tmp_path), "pairs", fail_after_writing)
    assert collect_sorted_rows(spark.read.parquet(location)) == [(1, "first")]
    assert (
        publish(
            spark,
            str(tmp_path),
            "pairs",
            make_key_value_df(spark, (3, "second")).write.parquet,
        )
        == location
    )
    assert collect_sorted_rows(spark.read.parquet(location)) == [(3, "second")]


def test_publish_failure_between_renames_restores_previous_version(
    spark, tmp_path, monkeypatch
):
    location = publish(
        spark,
        str(tmp_path),
        "pairs",
        make_key_value_df(spark, (1, "first")).write.parquet,
    )
    inject_failure_once(
        monkeypatch,
        Folder,
        "rename",
        when=lambda _, name, __: name.startswith("_drafts"),
    )
    with pytest.raises(Stopped):
        publish(
            spark,
            str(tmp_path),
            "pairs",
            make_key_value_df(spark, (2, "second")).write.parquet,
        )
    assert collect_sorted_rows(spark.read.parquet(location)) == [(1, "first")]

    Folder(spark, str(tmp_path)).rename("pairs", "_outgoing/pairs")
    publish(
        spark,
        str(tmp_path),
        "pairs",
        lambda staging_path: spark.read.parquet(location).write.parquet(staging_path),
    )
    assert collect_sorted_rows(spark.read.parquet(location)) == [
        (1, "first")
    ], "restored before the next edition is written"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(4)
    authors = [
        None,
        *EDGE_CASE_AUTHORS,
        '"',
        '""',
        "\\",
        "#x",
        "\\N",
        " ",
        "\t",
        "\r",
        "\n",
        "﻿",
        "a\x00b",
    ]
    authors += [
        "".join(rng.choices(' ,"\\\r\n\ta#', k=rng.randint(1, 6))) for _ in range(2000)
    ]
    doubles = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3]
    rows = [
        (2**62 + n, author, doubles[n % 5]) for n, author in enumerate(authors)
    ] + [(None, None, None)]
    source_df = create_local_df(
        spark, rows, "review_id bigint, reviewer_id string, stars double"
    )
    write_csv(source_df, str(tmp_path / "csv"))
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "csv"), source_df.schema))
        == rows
    )
    assert read_csv(spark, str(tmp_path / "csv")).dtypes == source_df.dtypes


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
