"""Tests for both TF-IDF weighting schemes, vocabularies, and sparse and dense vectors. The vector lines are synthetic."""

import json

import pytest

from quillprint.functions.term_counts import TermRule
from quillprint.operators import feature_selection, joins, terms, tfidf
from quillprint.operators.terms import DocumentFrequencies
from quillprint.operators.vocabulary import Vocabulary
from quillprint.plans import training_table
from quillprint.plans.cohort import export_cohort
from quillprint.queries import corpus, corpus_sql
from quillprint.queries.inputs import QueryInputs
from quillprint.schemas import NUMBERED_REVIEW, SCORED_REVIEW
from quillprint.sources.tables import create_local_df
from tests.made_up import write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

FRUIT_TEXTS = ["apple apple pear", "apple plum", "apple pear x", ""]

VECTOR_LINES = [
    '0\t{"tfidf_rare": 16.0, "tfidf_edge": 15.000005}',
    '1\t{"tfidf_rare": 2.0, "tfidf_a__b": 16.0, "tfidf__x": 16.0}',
    '2\t{"tfidf_gone": 16.0}',
    '2\t{"tfidf_low": 1.0}',
]


@pytest.fixture
def fruit(spark):
    return create_local_df(
        spark,
        [
            (review_id, "ann", None, text, 5.0)
            for review_id, text in enumerate(FRUIT_TEXTS)
        ],
        NUMBERED_REVIEW,
    )


def collect_rounded_scores(scores_df):
    return [
        (review_id, name.removeprefix("tfidf_"), round(score, 6))
        for review_id, name, score in collect_sorted_rows(scores_df)
    ]


def test_smoothed_scores_match_with_and_without_fitted_vocabulary(fruit):
    documents = terms.with_terms(fruit, TermRule(min_length=2))
    expected = [
        (0, "apple", 0.850816),
        (0, "pear", 0.525464),
        (1, "apple", 0.538029),
        (1, "plum", 0.842926),
        (2, "apple", 0.629228),
        (2, "pear", 0.777221),
    ]
    frequencies = DocumentFrequencies.of(terms.term_stats(documents), len(FRUIT_TEXTS))
    assert (
        collect_rounded_scores(
            tfidf.to_feature_scores(
                tfidf.compute_l2_normalized_scores(documents, frequencies)
            )
        )
        == expected
    )
    assert (
        collect_rounded_scores(Vocabulary.fit(documents).scores(documents)) == expected
    )


def test_vocabulary_breaks_ties_by_term_and_round_trips_through_save_and_load(
    spark, fruit, tmp_path
):
    documents = terms.with_terms(fruit, TermRule())
    vocabulary = Vocabulary.fit(documents, size=3)
    assert vocabulary.terms == ["apple", "pear", "plum"]
    assert Vocabulary.fit(documents).most_frequent(3) == vocabulary
    vocabulary.save(spark, str(tmp_path))
    assert Vocabulary.load(spark, str(tmp_path)) == vocabulary


@pytest.mark.parametrize("max_bytes", [1, 20_000])
def test_postings_match_sql_when_frequencies_exceed_broadcast_limit(
    spark, sample_tables, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", max_bytes)
    documents = QueryInputs(spark, sample_tables).corpus()
    frequencies = DocumentFrequencies.of(terms.term_stats(documents), documents.count())
    broadcast_rows = frequencies.lookup.hot_terms.collect()
    assert sum(48 + len(row.term) for row in broadcast_rows) <= max_bytes
    postings = frequencies.lookup.join(
        terms.postings_with_length(documents, "review_id")
    )
    postings = postings.select("review_id", "term", "n", "doc_len", "df")
    assert_matches_sql(postings, corpus_sql.TERM_POSTINGS, sample_tables)


@pytest.mark.parametrize("texts", [["a b b"], ["a", "a b"], ["a", "a b", "c", "d e"]])
def test_rare_features_match_sql_on_tiny_corpora_with_negative_scores(
    spark, tmp_path, texts
):
    data_dir = write_tables(
        tmp_path,
        reviews=[{"review_id": n, "review_text": text} for n, text in enumerate(texts)],
    )
    assert_matches_sql(
        corpus.corpus_to_rare_features(spark, data_dir),
        corpus_sql.CORPUS_TO_RARE_FEATURES,
        data_dir,
    )


def test_training_table_is_sorted_by_id_and_keeps_reviews_without_terms(
    spark, fruit, tmp_path
):
    cohort_df = create_local_df(
        spark,
        [(review_id, "ann", *[0.5] * 10) for review_id in (99, 3, 1)],
        SCORED_REVIEW,
    )
    export_cohort(cohort_df, f"{tmp_path}/cohort")
    training_table.write_training_table(
        f"{tmp_path}/cohort", fruit, TermRule(("apple",)), str(tmp_path)
    )
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "table").glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {
        ",".join(["reviewid", *SCORED_REVIEW.names[1:], "tfidf_plum"])
    }
    rows = [line.split(",") for lines in lines_per_file for line in lines[1:]]
    assert [(row[0], row[-1]) for row in rows] == [
        ("1", "1.0"),
        ("3", "0.0"),
        ("99", "0.0"),
    ]


def test_threshold_is_unscaled_at_reference_corpus_size():
    assert feature_selection.scale_threshold(
        feature_selection.THRESHOLD_CORPUS_SIZE
    ) == pytest.approx(15)
