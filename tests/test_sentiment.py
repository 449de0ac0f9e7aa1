"""Tests for sentence-level sentiment scores and review-level features."""

import random

import pytest
from pyspark.sql.functions import col

from quillprint.functions.numbers import helpful_rate, running_extreme
from quillprint.operators import sentiment
from quillprint.operators.sentiment import Lexicon
from quillprint.queries.sentiment_sql import SENTENCE_SENTIMENT
from quillprint.schemas import LEXICON, NUMBERED_REVIEW, SENTIMENT_FEATURES
from quillprint.sources.tables import create_local_df
from tests import made_up
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def lexicon(spark):
    return Lexicon.of(create_local_df(spark, made_up.LEXICON, LEXICON))


def make_reviews_df(spark, texts):
    return create_local_df(
        spark,
        [(n, "ann", [1, 4], text, 5.0) for n, text in enumerate(texts)],
        NUMBERED_REVIEW,
    )


def test_intensifiers_and_negations(spark, lexicon):
    cases = {
        "Very good!": (0.75, 0.75),
        "Not good.": (-0.25, 0.5),
        "Not very bad.": (0.375, 0.75),
        "It ISN'T, very, bad": (0.375, 0.75),
        "Not a good one": (0.5, 0.5),
        "Very awful.": (-1.0, 1.0),
        "Good but awful.": (-0.25, 0.75),
        "pretty good": (0.625, 0.75),
        "meh": (-0.125, 0.0),
        "A vague Blue.": (0.0, 0.0),
    }
    scores = collect_sorted_rows(
        sentiment.compute_sentence_sentiment(make_reviews_df(spark, cases), lexicon)
    )
    assert [row[2:] for row in scores] == list(cases.values())


def test_modifiers_do_not_cross_sentence_or_review_boundaries(spark, lexicon):
    scores = collect_sorted_rows(
        sentiment.compute_sentence_sentiment(
            make_reviews_df(spark, ["good, not. Good very", "good very"]), lexicon
        )
    )
    assert scores == [(0, 0, 0.5, 0.5), (0, 1, 0.5, 0.5), (1, 0, 0.5, 0.5)]


def test_sentence_sentiment_matches_sql_on_random_texts(spark, lexicon, tmp_path):
    rng = random.Random(5)
    fragments = [word for word, *_ in made_up.LEXICON] + [
        "not",
        "n't",
        "'",
        ". ",
        "\n",
        "İ",
        " ",
        " ",
        " ",
        ",",
    ]
    texts = made_up.EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=20)) for _ in range(1000)
    ]
    # Lowercase DuckDB's input up front, because DuckDB drops the dot when it lowercases a dotted capital I.
    rows = [
        {"review_id": n, "review_text": text and text.lower()}
        for n, text in enumerate(texts)
    ]
    data_dir = made_up.write_tables(tmp_path, reviews=rows, lexicon=made_up.LEXICON)
    assert_matches_sql(
        sentiment.compute_sentence_sentiment(make_reviews_df(spark, texts), lexicon),
        SENTENCE_SENTIMENT,
        data_dir,
    )


def test_features_include_neutral_sentences_and_are_zero_for_empty_reviews(
    spark, lexicon
):
    reviews = make_reviews_df(spark, ["Pure 1990s. Awful. It arrived.", "", None])
    mixed_row, *empty_rows = sorted(
        sentiment.compute_review_features(reviews, lexicon).collect()
    )
    assert (mixed_row.min_polarity, mixed_row.max_polarity, mixed_row.avg_polarity) == (
        -1.0,
        0.0,
        pytest.approx(-1 / 3),
    )
    assert (
        mixed_row.max_min_or_max_polarity,
        mixed_row.magnitude_polarity,
        mixed_row.helpful_rate,
    ) == (0.0, 0.0, 0.25)
    assert [row[name] for row in empty_rows for name in SENTIMENT_FEATURES] == [
        0.0
    ] * 16


def test_strongest_polarity_breaks_ties_by_earliest_sentence(spark, lexicon):
    actual = collect_sorted_rows(
        sentiment.find_strongest_polarity(
            make_reviews_df(spark, ["Bad. Good.", "Good. Awful.", None]), lexicon
        )
    )
    assert actual == [
        (0, 0, -0.5, 0.5, True),
        (1, 1, -1.0, 1.0, False),
        (2, None, 0.0, 0.0, False),
    ]


def test_running_extreme_depends_on_order(spark):
    cases = [
        ([-0.8, 0.1], 0.1),
        ([-0.8, 0.0], 0.0),
        ([0.5, -0.8], -0.8),
        ([0.5, -0.5], 0.5),
        ([0.3, 0.300005], 0.3),
    ]
    df = create_local_df(
        spark, [*cases, ([], 0.0)], "polarities array<double>, expected double"
    )
    assert df.where(running_extreme(col("polarities")) == col("expected")).count() == 6


def test_helpful_rate_is_zero_for_missing_or_invalid_votes(spark):
    df = create_local_df(
        spark, enumerate(made_up.EDGE_CASE_VOTES), "id int, helpful array<int>"
    )
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            df.select("id", helpful_rate(col("helpful")))
        )
    ]
    assert rates == [0.0, 0.0, 0.0, 0.0, 0.0, 1.5, 0.25, 0.0, 0.0, -0.5]
