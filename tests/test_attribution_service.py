"""Tests for all-author attribution, unknown-author screening and retraining. Incoming reviews are synthetic."""

import json
from collections import defaultdict

import pytest

from quillprint import commands
from quillprint.queries.authors_sql import TOP_AUTHORS
from tests.support import fetch_sql_rows


def assert_same_text_same_prediction(data_dir, predictions):
    text_by_id = dict(
        fetch_sql_rows(data_dir, "SELECT review_id, review_text FROM reviews")
    )
    predictions_by_text = defaultdict(set)
    for review_id, prediction in predictions:
        predictions_by_text[text_by_id[review_id]].add(prediction)
    assert all(
        len(distinct_predictions) == 1
        for distinct_predictions in predictions_by_text.values()
    )


def test_attribute_command_scores_every_review_with_saved_all_authors_model(
    spark, awkward_tables, tmp_path
):
    reviews_path, lexicon_path, stop_words_path = (
        f"{awkward_tables}/{name}.parquet"
        for name in ("reviews", "lexicon", "stop_words")
    )
    commands.train_all_authors(
        spark, reviews_path, lexicon_path, stop_words_path, f"{tmp_path}/model"
    )
    commands.attribute(
        spark,
        f"{tmp_path}/model",
        reviews_path,
        lexicon_path,
        "among_all",
        f"{tmp_path}/predictions",
    )
    assert (
        spark.table("among_all").dropna(subset="predicted_author").count()
        == spark.read.parquet(reviews_path).count()
    )
