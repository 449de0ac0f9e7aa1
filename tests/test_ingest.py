"""Tests for raw dump ingestion. All dump lines, valid and invalid, are synthetic."""

import gzip

import pytest
from pyspark import TaskContext

from quillprint.operators import joins
from quillprint.operators.dumps import check_dump_lines
from quillprint.sources.lines import read_lines
from tests.made_up import EDGE_CASE_TEXTS, make_dump_line, write_files
from tests.support import collect_sorted_rows

REJECTION_CASES = {
    "": "blank",
    " \t": "blank",
    "null": "malformed",
    f"[{make_dump_line()}]": "malformed",
    make_dump_line()[:-1]: "malformed",
    make_dump_line().replace('"', "'"): "malformed",
    make_dump_line() + " x": "malformed",
    make_dump_line() + "}": "malformed",
    make_dump_line() + "}}": "malformed",
    make_dump_line() + ',"more":null': "malformed",
    make_dump_line() + make_dump_line(): "malformed",
    make_dump_line()[:-1] + ",}": "malformed",
    make_dump_line(overall=float("nan")): "malformed",
    make_dump_line(summary="a\tb").replace("\\t", "\t"): "malformed",
    "{}": "missing_key",
    make_dump_line().replace("reviewerID", "reviewerId"): "missing_key",
    '{"reviewerID": 5, "helpful": [], "reviewText": "", "variant": {"overall": 1}}': "missing_key",
    make_dump_line(12): "wrong_type",
    make_dump_line({"a": 1}): "wrong_type",
    make_dump_line(overall="4.0"): "wrong_type",
    make_dump_line(overall=True): "wrong_type",
    make_dump_line(helpful=[1.0, 2]): "wrong_type",
    make_dump_line(helpful=["1", "2"]): "wrong_type",
    make_dump_line(helpful=[2**31, 1]): "wrong_type",
    make_dump_line(helpful=[[1]]): "wrong_type",
    make_dump_line(helpful="[1, 2]"): "wrong_type",
}


def read_quarantined_rows(spark, path):
    return collect_sorted_rows(
        spark.read.json(str(path)).select("file_name", "line_no", "reason", "line")
    )


def test_line_numbers_are_preserved_when_blocks_exceed_broadcast_limit(
    spark, tmp_path, setting, monkeypatch, capsys
):
    setting("spark.sql.files.maxPartitionBytes", 700)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    files = {name: [make_dump_line(f"{name}{n}") for n in range(30)] for name in "ab"}
    lines_df = read_lines(spark, write_files(tmp_path, files), check_dump_lines).rows
    lines_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    expected = list(enumerate(f"{name}{n}" for name in "ab" for n in range(30)))
    assert (
        collect_sorted_rows(lines_df.select("accepted_no", "record.review_text"))
        == expected
    )


def test_line_numbers_are_stable_across_task_retries(spark, tmp_path, setting):
    def fail_midway_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield batch

    def flaky_check(lines_df):
        return check_dump_lines(
            lines_df.mapInArrow(fail_midway_on_first_attempt, lines_df.schema)
        )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    files = {name: [make_dump_line(f"{name}{n}") for n in range(30)] for name in "ab"}
    result = read_lines(spark, write_files(tmp_path, files), flaky_check)
    expected = list(enumerate(f"{name}{n}" for name in "ab" for n in range(30)))
    assert (
        collect_sorted_rows(result.rows.select("accepted_no", "record.review_text"))
        == expected
    )
