"""Tests for feature extraction, feature table loading and cohort selection. The feature lines are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, when

from quillprint.operators import cohort, constraints
from quillprint.operators.cohort import CohortRule
from quillprint.plans import features
from quillprint.plans.cohort import export_cohort, create_cohort_table
from quillprint.schemas import FEATURE_TABLE, LEXICON
from quillprint.sources.tables import create_local_df, read_table
from tests.made_up import make_feature_line, write_files
from tests.support import collect_sorted_rows


def test_loader_accepts_only_finite_numbers_that_fit_column_type(spark):
    expected_reasons = {
        make_feature_line(2**63 - 1): None,
        make_feature_line("-7", stars="5.0", helpfulRate="1e-3", reviewerId=""): None,
        make_feature_line(1e3, stars=-(2**31)): None,
        make_feature_line(2**63): "unusable review_id",
        make_feature_line(1.5): "unusable review_id",
        make_feature_line(1e-30): "unusable review_id",
        make_feature_line("9007199254740993.5"): "unusable review_id",
        make_feature_line(" 1"): "unusable review_id",
        make_feature_line("01"): "unusable review_id",
        make_feature_line(1, reviewerId=7): "unusable reviewer_id",
        make_feature_line(1, stars=4.5): "unusable stars",
        make_feature_line(1, stars=2**31): "unusable stars",
        make_feature_line(1, stars=True): "unusable stars",
        make_feature_line(1, helpfulRate=[1]): "unusable helpful_rate",
        make_feature_line(1, helpfulRate="NaN"): "unusable helpful_rate",
        make_feature_line(1, helpfulRate="1e999"): "unusable helpful_rate",
        make_feature_line(1, helpfulRate="1d"): "unusable helpful_rate",
        make_feature_line(1, helpfulRate="1\n"): "unusable helpful_rate",
        make_feature_line(1, helpfulRate=None): "unusable helpful_rate",
        make_feature_line(1).replace(
            "helpfulRate", "helpfulrate"
        ): "unusable helpful_rate",
        make_feature_line(1) + ",": "malformed",
        "5": "malformed",
        "": "blank",
    }
    validated_rows = features.check_feature_lines(
        create_local_df(spark, [(line,) for line in expected_reasons], "line string")
    ).collect()
    assert {row.line: row.reason for row in validated_rows} == expected_reasons
    assert {row.record.review_id for row in validated_rows if row.reason is None} == {
        2**63 - 1,
        -7,
        1000,
    }


def test_large_id_in_scientific_notation_keeps_precision(spark):
    lines_df = create_local_df(
        spark,
        [(make_feature_line("ID").replace('"ID"', "9.007199254740993e15"),)],
        "line string",
    )
    assert (
        features.check_feature_lines(lines_df).first().record.review_id
        == 9007199254740993
    )


def test_json_paths_map_keys_to_columns(spark):
    lines_df = create_local_df(spark, [(make_feature_line(None, id=8),)], "line string")
    assert (
        features.check_feature_lines(lines_df, ("$.id", *features.FEATURE_PATHS[1:]))
        .first()
        .record.review_id
        == 8
    )
    with pytest.raises(ValueError, match="not a JSON path"):
        features.check_feature_lines(
            lines_df, ("$.ids[*]", *features.FEATURE_PATHS[1:])
        )


def test_load_keeps_last_valid_line_per_key_and_is_idempotent(spark, tmp_path):
    lines_by_file = {
        "f9.json": [
            make_feature_line(1, stars=2),
            make_feature_line(1, stars=3),
            make_feature_line(1, stars=4.5),
        ],
        "f10.json": [
            make_feature_line(2),
            make_feature_line(3),
            make_feature_line(1, stars=1),
        ],
    }
    input_dir = write_files(tmp_path / "files", lines_by_file)
    table = features.feature_table(spark, f"{tmp_path}/table")
    for _ in range(2):
        features.load_feature_files(table, input_dir, f"{tmp_path}/rejected")
        assert collect_sorted_rows(table.read().select("review_id", "stars")) == [
            (1, 3),
            (2, 5),
            (3, 5),
        ]
    rejected_rows = collect_sorted_rows(
        spark.read.json(f"{tmp_path}/rejected").select("file_name", "line_no", "reason")
    )
    assert rejected_rows == [
        ("f10.json", 3, "superseded"),
        ("f9.json", 1, "superseded"),
        ("f9.json", 3, "unusable stars"),
    ]


def test_nulls_and_duplicate_keys_violate_constraints(spark):
    df = create_local_df(spark, [(1, ""), (1, "b"), (None, "c")], "id int, name string")
    expected = [
        ("not_null", "id", 1, 3),
        ("not_null", "name", 0, 3),
        ("primary_key", "id", 1, 3),
    ]
    assert (
        collect_sorted_rows(constraints.find_constraint_violations(df, "id"))
        == expected
    )
    with pytest.raises(
        constraints.ConstraintError, match="1 rows break primary_key on id"
    ):
        constraints.validate_constraints(df, "id")


@pytest.mark.parametrize(
    ("max_authors", "expected"), [(2, "BBBBBCCCC"), (None, "BBBBBCCCCDDDDEE")]
)
def test_review_count_filter_applies_before_author_limit(spark, max_authors, expected):
    reviews_df = create_local_df(
        spark,
        [(author,) for author in [*"AAAAAABBBBBDDDDCCCCEEF", *[None] * 5]],
        "reviewer_id string",
    )
    cohort_df = cohort.filter_to_cohort(reviews_df, CohortRule(2, 5, max_authors))
    assert "".join(author for (author,) in collect_sorted_rows(cohort_df)) == expected


def test_clustered_write_splits_duplicate_rows_across_adjacent_files(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    author_col = when(col("id") % 10 < 8, "m").when(col("id") % 10 == 8, "z")
    skewed_df = spark.range(4000, numPartitions=8).select(
        author_col.alias("reviewer_id"), lit(1).alias("review_id")
    )
    features.write_clustered(skewed_df, f"{tmp_path}/sorted")
    hot_author, last_author, null_author = collect_sorted_rows(
        features.describe_author_layout(spark, f"{tmp_path}/sorted")
    )
    assert [null_author[:4], hot_author[:4], last_author[:4]] == [
        (None, 400, 0, 399),
        ("m", 3200, 400, 3599),
        ("z", 400, 3600, 3999),
    ]
    assert hot_author[4] == 4
