"""Streaming tests. Input arrives in three parts, and the query fails twice on the second so Spark replays that micro-batch."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, substring, to_date

from quillprint.functions.term_counts import TermRule
from quillprint.operators import evaluation
from quillprint.operators.cohort import CohortRule, filter_to_cohort
from quillprint.plans import refresh
from quillprint.plans.features import feature_table
from quillprint.queries import corpus_sql, sentiment_sql
from quillprint.queries.inputs import QueryInputs
from quillprint.sources import stored_table
from quillprint.sources.filesystem import Folder
from quillprint.sources.tables import TABLE_SCHEMAS
from quillprint.streaming import attribution, cohort, features, reviews
from quillprint.streaming.batches import read_parquet_stream
from tests.made_up import write_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)

THIRTY_DAYS_IN_SECONDS = 30 * 24 * 3600


@pytest.fixture
def inputs(spark, awkward_tables):
    return QueryInputs(spark, awkward_tables)


@pytest.fixture
def run_killed(monkeypatch):
    """Return a runner that fails a query just before its first commit, then just after it, then restarts it to completion."""
    original_commit = Folder.commit_json

    def fail_before_commit(*_):
        raise Stopped

    def fail_after_commit(*args):
        original_commit(*args)
        raise Stopped

    def run(start_query):
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(Folder, "commit_json", failing_commit)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, awkward_tables, tmp_path, run_killed):
    def run(table_name, start_query):
        rows = pq.read_table(f"{awkward_tables}/{table_name}.parquet").to_pylist()
        random.Random(8).shuffle(rows)

        def start():
            return start_query(
                read_parquet_stream(
                    spark, f"{tmp_path}/inbox", TABLE_SCHEMAS[table_name]
                )
            )

        for part in range(3):
            write_rows(tmp_path / f"inbox/{part}.parquet", table_name, rows[part::3])
            if part == 1:
                run_killed(start)
            else:
                start().awaitTermination()

    return run


def test_backfilled_files_are_processed_and_output_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    for review_ids, age_seconds in (
        (range(5), 0),
        (range(5, 8), THIRTY_DAYS_IN_SECONDS),
    ):
        for n in review_ids:
            write_rows(
                tmp_path / f"inbox/{n}.parquet",
                "reviews",
                [{"review_id": n, "review_text": f"all only{n}"}],
            )
            os.utime(tmp_path / f"inbox/{n}.parquet", (0, time.time() - age_seconds))
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["reviews"], files_per_batch=1
        )
        features.start_term_stats(
            stream_df, TermRule(), f"{tmp_path}/table"
        ).awaitTermination()
    stats = refresh.open_term_stats_table(spark, f"{tmp_path}/table").read()
    assert collect_sorted_rows(stats) == [
        ("all", 8, 8),
        *((f"only{n}", 1, 1) for n in range(8)),
    ]
    assert len({os.path.dirname(file) for file in stats.inputFiles()}) <= 4


def test_each_review_is_written_exactly_once_to_table_or_quarantine(
    spark, inputs, tmp_path, replay
):
    location = f"{tmp_path}/table"
    replay(
        "reviews",
        lambda stream_df: features.start_scoring(stream_df, inputs.lexicon(), location),
    )
    features_df = feature_table(spark, location).read()
    valid_predicate = "reviewer_id IS NOT NULL AND stars IN (0, 1, 2, 3, 4, 5)"
    expected_sql = f"SELECT * REPLACE (stars::INT AS stars) FROM ({sentiment_sql.REVIEW_FEATURES}) WHERE {valid_predicate}"
    assert_matches_sql(features_df, expected_sql, inputs.data_dir)
    output_ids = features_df.select("review_id").union(
        spark.read.json(f"{location}/quarantine").select("reviewId")
    )
    assert collect_sorted_rows(output_ids) == collect_sorted_rows(
        inputs.table("reviews").select("review_id")
    )


def test_streaming_term_stats_match_batch_computation(spark, inputs, tmp_path, replay):
    location = f"{tmp_path}/table"
    replay(
        "reviews",
        lambda stream_df: features.start_term_stats(
            stream_df, inputs.corpus_terms(), location
        ),
    )
    stats = refresh.read_term_stats(refresh.open_term_stats_table(spark, location))
    assert_matches_sql(stats.drop("idf"), corpus_sql.CORPUS_TERM_STATS, inputs.data_dir)


def test_cohort_membership_changes_add_or_remove_all_author_reviews(
    spark, tmp_path, run_killed
):
    def start():
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["reviews"]
        )
        return cohort.start_cohort_updates(
            stream_df, f"{tmp_path}/state", CohortRule(2, 4, max_authors=1)
        )

    author_history = []
    for part, (authors, expected_author) in enumerate(
        [("AAB", "A"), (["A", None], "A"), ("BBB", "B"), ("B", "A")]
    ):
        batch = [
            {"review_id": n, "reviewer_id": author}
            for n, author in enumerate(authors, len(author_history))
        ]
        author_history += authors
        write_rows(tmp_path / f"inbox/{part}.parquet", "reviews", batch)
        if part in (1, 2):
            run_killed(start)
        else:
            start().awaitTermination()
        expected = [
            (n, expected_author, author_history.count(expected_author))
            for n, author in enumerate(author_history)
            if author == expected_author
        ]
        assert (
            collect_sorted_rows(
                cohort.CohortTables.at(spark, f"{tmp_path}/state").cohort.read()
            )
            == expected
        )


def test_late_and_duplicate_predictions_are_counted_once_by_event_date(
    spark, inputs, tmp_path, replay
):
    replay(
        "service_guesses",
        lambda stream_df: attribution.start_quality_tracking(
            stream_df, f"{tmp_path}/quality"
        ),
    )
    event_date = to_date(substring(col("scored_at").cast("string"), 1, 10))
    predictions = evaluation.deduplicate_predictions(
        inputs.table("service_guesses")
    ).withColumn("scored_on", event_date)
    group_cols = ("model_name", "scored_on")
    actual_df = attribution.open_daily_score_table(spark, f"{tmp_path}/quality").read()
    expected_df = evaluation.compute_macro_metrics(
        evaluation.count_outcomes_by_author(predictions, *group_cols), *group_cols
    ).select(actual_df.columns)
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))
