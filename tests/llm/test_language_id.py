"""Test cross-parsing language identification against a substring-search reference and on held-out documents."""

import math
import random

import pytest

from quillprint.llm import queries
from quillprint.llm.documents import read_documents
from quillprint.llm.language_id import LanguageIdentifier, SamplingConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import collect_sorted_rows


def reference_bits_per_byte(text, sample):
    text = text.lower().encode()
    sample = sample.encode()
    n_phrases = 0
    start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        n_phrases, start = n_phrases + 1, stop
    return n_phrases * math.log2(len(sample) + 256) / len(text)


def test_costs_match_greedy_parsing_reference(spark):
    rng = random.Random(7)
    samples = {
        "latin": generate_text(rng, 300),
        "binary": "".join(rng.choices("aß ", k=900)) + "a" * 700,
    }
    training_rows = [(1, text, lang) for lang, text in samples.items()] * 2
    training_rows += [(2, "zzz", None), (3, None, "x"), (4, "1", "y")]
    identifier = LanguageIdentifier.fit(
        corpus(spark, training_rows), SamplingConfig(excerpt_chars=5_000)
    )
    texts = [
        generate_text(rng, 20_000),
        samples["latin"].upper(),
        "a" * 3_000,
        "".join(rng.choices("aß ", k=777)),
    ]
    rows = [
        *enumerate(
            texts + [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")]
        ),
        (None, "aß"),
        (None, "aß"),
    ]

    results = identifier.identify(corpus(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        text = dict(rows)[row.doc_id]
        if not any(map(str.isalpha, text or "")):
            assert row[1:] == ("und", 0.0, None)
            continue
        (best_cost, best_lang), (second_cost, _) = sorted(
            (reference_bits_per_byte(text, s), lang) for lang, s in samples.items()
        )
        assert row[1:] == (
            best_lang,
            pytest.approx(1 - best_cost / second_cost),
            pytest.approx(best_cost),
        )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = corpus(spark, [(1, "abc", "second"), (2, "abc", "first")])
    empty_df = corpus(spark, [])
    identifier = LanguageIdentifier.fit(docs)
    assert (
        collect_sorted_rows(identifier.identify(docs).select("lang_pred", "score"))
        == [("first", 0.0)] * 2
    )
    assert identifier.identify(empty_df).count() == 0
    assert (
        collect_sorted_rows(
            LanguageIdentifier.fit(empty_df).identify(docs).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )


def test_accuracy_on_held_out_documents(spark, sample_tables):
    rows = (
        queries.language_id(spark, sample_tables)
        .join(read_documents(spark, sample_tables), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.3 < len(held_out) / len(rows) < 0.37
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)
