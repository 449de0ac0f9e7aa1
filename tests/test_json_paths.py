"""Loading JSON lines through a paths file. All lines, good and broken, are made up for the tests."""

import json

import pytest

from quillprint import commands
from quillprint.plans import features
from quillprint.plans.loading import load_json_files
from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.tables import read_table
from tests.made_up import make_feature_line, write_files
from tests.support import assert_same_rows, count_parquet_rows, collect_sorted_rows

TARGET_SCHEMA = (
    "who string NOT NULL, shouted boolean, votes int, price double, weight double"
)
JSON_PATHS = [
    "$['name']",
    "$.NAME",
    "$.helpful[1]",
    "$.price",
    "$.variant['net weight']",
]


def paths_file(tmp_path, paths):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}))
    return f"{tmp_path}/paths.json"


@pytest.fixture
def table(spark, tmp_path):
    commands.create_table(spark, f"{tmp_path}/table", TARGET_SCHEMA)
    return VersionedTable(spark, f"{tmp_path}/table")


def test_keys_nested_fields_and_elements_fill_columns_by_position(
    spark, tmp_path, table
):
    whole = '{"variant": {"net weight": "1.5"}, "helpful": [1, 5.0], "NAME": true, "name": "a", "price": 2}'
    loaded = {
        whole: ("a", True, 5, 2.0, 1.5),
        ' {"name": "", "helpful": [1], "variant": [2], "price": null, "net weight": 3} ': (
            "",
            None,
            None,
            None,
            None,
        ),
        '{"name":"c","helpful":{"1":7},"variant":{"net weight":null},"price":"3"}': (
            "c",
            None,
            None,
            3.0,
            None,
        ),
    }
    rejected = {
        '{"Name": "d"}': "unusable who",
        '{"name": 5}': "unusable who",
        '{"name": "e", "NAME": "true"}': "unusable shouted",
        '{"name": "f", "helpful": [1, 4.5]}': "unusable votes",
        '{"name": "g", "price": "dear"}': "unusable price",
        '{"name": "h", "variant": {"net weight": []}}': "unusable weight",
        '{"name": "i"} x': "malformed",
    }
    files = write_files(
        tmp_path / "files", {"a.json": [*loaded, *rejected], "b.json": [whole]}
    )
    load_json_files(
        table, files, paths_file(tmp_path, JSON_PATHS), f"{tmp_path}/rejected"
    )
    assert_same_rows(
        collect_sorted_rows(table.read()), [*loaded.values(), loaded[whole]]
    )
    assert (
        dict(
            collect_sorted_rows(
                spark.read.json(f"{tmp_path}/rejected").select("line", "reason")
            )
        )
        == rejected
    )


@pytest.mark.parametrize(
    "paths",
    [
        None,
        JSON_PATHS[1:],
        ["name", *JSON_PATHS[1:]],
        ["$..name", *JSON_PATHS[1:]],
        [1, *JSON_PATHS[1:]],
    ],
)
def test_a_bad_paths_file_fails_before_anything_is_loaded(tmp_path, table, paths):
    files = write_files(tmp_path / "files", {"a.json": ['{"name": "a"}']})
    with pytest.raises(ValueError, match="JSON"):
        load_json_files(
            table, files, paths_file(tmp_path, paths), f"{tmp_path}/rejected"
        )
    assert (table.version, (tmp_path / "rejected").exists()) == (0, False)


def test_a_small_batch_of_features_writes_only_its_own_rows(
    spark, tmp_path, sample_tables
):
    before = read_table(spark, sample_tables, "stored_features")
    table = features.feature_table(spark, f"{tmp_path}/t")
    table.append(before)
    files = write_files(
        tmp_path / "files",
        {
            "f.json": [
                make_feature_line(-1),
                make_feature_line(-2),
                make_feature_line(None),
            ]
        },
    )
    load_json_files(
        table,
        files,
        paths_file(tmp_path, features.FEATURE_PATHS),
        f"{tmp_path}/rejected",
    )
    assert (
        count_parquet_rows(tmp_path / "t") == table.read().count() == before.count() + 2
    )


def test_the_feature_loader_takes_a_paths_file(spark, tmp_path):
    files = write_files(
        tmp_path / "files", {"f.json": [make_feature_line(None, ids=[8])]}
    )
    paths = paths_file(tmp_path, ["$.ids[0]", *features.FEATURE_PATHS[1:]])
    commands.load_features(
        spark, files, f"{tmp_path}/table", f"{tmp_path}/rejected", paths
    )
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/table").read().select("review_id")
    ) == [(8,)]
