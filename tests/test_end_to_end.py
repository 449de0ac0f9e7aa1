"""End-to-end tests of the pipeline, as one resumable job and as individual CLI commands. The dump is synthetic."""

import gzip
import json

import pytest

from quillprint import cli
from quillprint.plans import end_to_end
from quillprint.plans.stages import run_once
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.filesystem import Folder
from quillprint.sources.stored_table import VersionedTable
from tests.made_up import (
    EDGE_CASE_AUTHORS,
    make_dump_line,
    generate_author_reviews,
    write_files,
)
from tests.support import Stopped, inject_failure_once


@pytest.fixture
def dump(tmp_path):
    reviews = generate_author_reviews(EDGE_CASE_AUTHORS[:3], 200)
    lines = [
        make_dump_line(
            r["review_text"], reviewerID=r["reviewer_id"], overall=r["stars"]
        )
        for r in reviews
    ]
    excluded_lines = [
        "oops",
        make_dump_line(reviewerID=None),
        make_dump_line(reviewerID="", overall=4.5),
        make_dump_line(reviewerID="rare"),
    ]
    return write_files(tmp_path / "dump", {"a.json": lines, "b.json": excluded_lines})


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, dump, awkward_tables, tmp_path, monkeypatch
):
    inputs = QueryInputs(spark, awkward_tables)
    args = (spark, dump, inputs.lexicon(), inputs.cohort_terms(), f"{tmp_path}/run")
    inject_failure_once(
        monkeypatch,
        Folder,
        "commit_json",
        when=lambda _, name, content: name.startswith("_stages/load/"),
    )
    with pytest.raises(Stopped):
        end_to_end.identify_authors(*args)
    for completed_job in ("ingest_dump", "extract_features"):
        monkeypatch.delattr(end_to_end, completed_job)

    without_tfidf, with_tfidf = sorted(end_to_end.identify_authors(*args).collect())
    assert (without_tfidf.n_features, without_tfidf.n_authors) == (10, 3)
    assert with_tfidf.n_features > 10
    assert with_tfidf.n_train + with_tfidf.n_test == 600
    assert 0.5 < without_tfidf.macro_f1 < with_tfidf.macro_f1
    counts = json.loads((tmp_path / "run/report.json").read_text())["counts"]
    assert [
        counts[name] for name in ("n_lines", "n_reviews", "n_loaded", "n_cohort")
    ] == [604, 603, 601, 600]

    monkeypatch.delattr(end_to_end, "train_and_evaluate")
    assert sorted(end_to_end.identify_authors(*args).collect()) == [
        without_tfidf,
        with_tfidf,
    ]


def test_empty_cohort_reports_null_scores(spark, awkward_tables, tmp_path):
    inputs = QueryInputs(spark, awkward_tables)
    dump = write_files(tmp_path / "dump", {"a.json": [make_dump_line()]})
    report_df = end_to_end.identify_authors(
        spark, dump, inputs.lexicon(), inputs.cohort_terms(), f"{tmp_path}/run"
    )
    assert [row[1:] for row in report_df.collect()] == [(10, 0, 0, 0, None)] * 2


def test_per_review_outputs_are_complete_and_compressed(
    spark, awkward_tables, tmp_path
):
    lines = [make_dump_line(reviewerID=f"author {n}") for n in range(500)]
    inputs = QueryInputs(spark, awkward_tables)
    dump = write_files(tmp_path / "dump", {"a.json": lines})
    end_to_end.identify_authors(
        spark, dump, inputs.lexicon(), inputs.cohort_terms(), f"{tmp_path}/run"
    )
    for stage in ("ingest/reviews", "features"):
        compressed_parts = [
            part_file.read_bytes()
            for part_file in (tmp_path / "run" / stage).glob("part-*")
        ]
        decompressed = b"".join(map(gzip.decompress, compressed_parts))
        assert sorted(
            json.loads(line)["reviewId"] for line in decompressed.splitlines()
        ) == list(range(500))
        assert sum(map(len, compressed_parts)) < len(decompressed) / 3


def test_stage_reruns_after_partial_overwrite_by_different_input(spark, tmp_path):
    def failing_stage():
        raise Stopped

    folder = Folder(spark, str(tmp_path))
    first_result = run_once(folder, "stage", "input A", lambda: {"run": 1})
    assert run_once(folder, "stage", "input A", failing_stage) == first_result
    with pytest.raises(Stopped):
        run_once(folder, "stage", "input B", failing_stage)
    assert run_once(folder, "stage", "input A", lambda: {"run": 2}).facts == {"run": 2}


@pytest.fixture
def run(spark, dump, awkward_tables, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to the test's temp directory and ``{name}`` to a table path."""
    table_paths = {
        name: f"{awkward_tables}/{name}.parquet"
        for name in ("lexicon", "stop_words", "reviews", "review_edits")
    }

    def run_command(command):
        cli.main(
            [
                arg.replace("@", f"{tmp_path}/").format(
                    **table_paths, data=awkward_tables
                )
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_main_pipeline_commands_run_in_sequence(spark, run):
    assert "n_accepted=603" in run("ingest-dump @dump @ingest")
    run("extract-features @ingest/reviews {lexicon} @shared")
    run("load-features @shared/review_features @features @rejected")
    run("build-cohort @features cli_cohort @cohort --max-authors 2")
    run("export-cohort @cohort @cohort_csv")
    run("build-training-table @cohort_csv @ingest/reviews {stop_words} @training")
    assert spark.table("cli_cohort").count() == 400
    scores = [
        float(run(f"train @training @model {option}").split()[-1])
        for option in ("--without-tfidf", "")
    ]
    assert 0.5 < scores[0] < scores[1]
    run("train-text-model @ingest/reviews {lexicon} {stop_words} @text_model")
    run("attribute @text_model @ingest/reviews {lexicon} cli_predictions @predictions")
    assert spark.table("cli_predictions").count() == 603


def test_full_corpus_pipeline_commands_run_in_sequence(spark, run):
    run("ingest-dump @dump @ingest")
    run("build-vectors @ingest/reviews {stop_words} @vectors")
    run("restrict-vectors @vectors @restricted --threshold 4")
    run("build-dense-table @restricted/vectors cli_dense @dense --threshold 4")
    assert (spark.table("cli_dense").columns, spark.table("cli_dense").count()) == (
        ["tfidf_fine", "reviewId"],
        603,
    )


def test_maintenance_commands(spark, run, tmp_path):
    run("append-delivery @dump @reviews")
    run("watch-edits {data}/review_edits* @reviews")
    count_before_compaction = (
        VersionedTable(spark, f"{tmp_path}/reviews").read().count()
    )
    assert len(run("compact @reviews").split()) == 2
    assert (
        VersionedTable(spark, f"{tmp_path}/reviews").read().count()
        == count_before_compaction
    )
    run("refresh-features {reviews} {review_edits} {lexicon} @features")
    run("refresh-term-stats {reviews} {review_edits} {stop_words} @stats")
    n_reviews = VersionedTable(spark, f"{tmp_path}/features").read().count()
    assert VersionedTable(spark, f"{tmp_path}/stats").note("n_docs") == n_reviews


def test_streaming_commands_process_available_data(spark, run, tmp_path):
    run("watch-dumps @dump @ingest")
    run("train-text-model @ingest/reviews {lexicon} {stop_words} @model")
    run("watch-authors {data}/reviews* @model {lexicon} @predictions")
    run("watch-features {data}/reviews* {lexicon} @features")
    run("watch-terms {data}/reviews* {stop_words} @terms")
    run("watch-cohort {data}/reviews* @authors")
    run("watch-quality {data}/service_guesses* @quality")
    for table in (
        "predictions",
        "features",
        "terms",
        "authors/cohort",
        "quality/daily_scores",
    ):
        assert not VersionedTable(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_analyses_can_be_listed_and_run(run):
    assert "top_authors\n    The authors to model" in run("analyses")
    assert "num_of_reviews" in run("analyse top_authors {data}")
    with pytest.raises(SystemExit, match="no analysis"):
        run("analyse nonsense {data}")
