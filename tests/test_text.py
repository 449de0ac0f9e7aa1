"""Tests for text normalization, tokenization, term counts and sentence splitting."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillprint.functions import text
from quillprint.functions.term_counts import (
    TermRule,
    term_counts,
    extract_term_occurrences,
)
from quillprint.operators import terms
from quillprint.schemas import STOP_WORDS
from quillprint.sources.tables import create_local_df
from tests.made_up import EDGE_CASE_TEXTS

NORMALIZATION_CASES = {
    "Only $5": "only moneyplaceholder",
    "$12.99": "moneyplaceholder numberplaceholder",
    "$5k": "moneyplaceholderk",
    "21ST": "orderplaceholder",
    "1984 2009": "yearplaceholder numberplaceholder",
    "1990s": "decadeplaceholder",
    "3yrs, 3 years": "yearcountplaceholder  numberplaceholder years",
    "2wks": "weekcountplaceholder",
    "5m": "monthscountplaceholder",
    "3D": "dayscountplaceholder",
    "5lb 4g": "weightplaceholder weightplaceholder",
    "5lbs 15lbs": "othercountsplaceholder 15lbs",
    "2x4": "othercountsplaceholder4",
    "[1]": " othercountsplaceholder",
    "1,000  ": "numberplaceholder numberplaceholder  ",
    "don't": "don t",
    "café_x": "caf _x",
    "é12": " numberplaceholder",
    "İz \U0001f600": "i z  ",
    "mp3": "mp3",
    None: "",
}

TEXT_FRAGMENTS = [
    *"0129$ .'_[^\n\txsSmdgéİK\U0001f600",
    "th",
    "yrs",
    "oz",
    "the",
    "1984",
]


def evaluate_expression(spark, texts, expression):
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    return [
        row[1] for row in sorted(df.select("id", expression(F.col("text"))).collect())
    ]


def reference_tokenize(raw_text):
    masked = (raw_text or "").lower()
    for placeholder, pattern in text.MASK_PATTERNS.items():
        masked = re.sub(pattern, placeholder, masked, flags=re.ASCII)
    return re.findall(r"\w+", masked, flags=re.ASCII)


def test_normalize_applies_masks_in_order(spark):
    assert evaluate_expression(spark, NORMALIZATION_CASES, text.normalize) == list(
        NORMALIZATION_CASES.values()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_extract_term_occurrences_matches_reference_tokenizer(texts):
    row_indices, term_codes, distinct_terms = extract_term_occurrences(
        pa.array(["sliced off", *texts], pa.string())[1:], TermRule()
    )
    actual = list(
        zip(
            row_indices.tolist(),
            distinct_terms.take(term_codes).to_pylist(),
            strict=True,
        )
    )
    assert actual == [
        (row_index, token)
        for row_index, raw_text in enumerate(texts)
        for token in reference_tokenize(raw_text)
    ]


@pytest.mark.parametrize("min_length", [1, 2])
def test_term_counts_match_builtin_expressions(spark, min_length):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(2000)
    ]
    actual_counts = evaluate_expression(
        spark,
        texts,
        lambda col: term_counts(col, TermRule(("the", "The ", "x"), min_length)),
    )
    token_lists = evaluate_expression(
        spark, texts, lambda col: text.tokenize(text.normalize(col), min_length)
    )
    assert list(map(dict, actual_counts)) == [
        Counter(t for t in tokens if t not in ("the", "x")) for tokens in token_lists
    ]


def test_sentences_split_on_newlines_and_punctuation_followed_by_whitespace(spark):
    cases = {
        "One. Two!\tThree?\rFour": ["One.", "Two!", "Three?", "Four"],
        " a \r\n\n b  c ": ["a", "b  c"],
        "3.5 is ok.Fine... Dr. Who": ["3.5 is ok.Fine...", "Dr.", "Who"],
        "x. y\n\x0b": ["x. y", "\x0b"],
        " \n": [],
    }
    assert evaluate_expression(spark, cases, text.sentences) == list(cases.values())


def test_mask_usage_counts_replacements_and_ignores_literal_placeholders(spark):
    reviews = create_local_df(
        spark,
        [("$12.99 or $3",), ("1990s moneyplaceholder",), (None,)],
        "review_text string",
    )
    usage = {
        row.placeholder: row[1:] for row in terms.compute_mask_usage(reviews).collect()
    }
    expected_matches = {
        "moneyplaceholder": (2, 1),
        "numberplaceholder": (1, 1),
        "decadeplaceholder": (1, 1),
    }
    assert usage == dict.fromkeys(text.MASK_PATTERNS, (0, 0)) | expected_matches


def test_stop_words_are_not_normalized(spark):
    stop_words = create_local_df(
        spark,
        [("a", "short"), ("a", "short"), ("B ", "short"), ("c", "long")],
        STOP_WORDS,
    )
    assert terms.corpus_term_rule(stop_words) == TermRule(("B ", "a"), min_length=1)
    assert terms.cohort_term_rule(stop_words) == TermRule(("c",), min_length=2)
