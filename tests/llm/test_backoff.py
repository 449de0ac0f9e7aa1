"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from quillprint.llm.backoff import compute_backoff_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, words_of
from tests.support import assert_same_rows, collect_sorted_rows


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    log10_score = math.fsum(
        math.log10(score_ngram(tuple(words[max(i - order + 1, 0) : i + 1])))
        for i in range(len(words))
    )
    return len(words), log10_score, 10 ** (-log10_score / len(words)) if words else None


def collect_scores(df):
    return collect_sorted_rows(
        df.select("doc_id", "n_words", "log10_score", "perplexity")
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    lengths = [rng.randint(1, 40) for _ in range(40)] + [30_000]
    texts = [
        " ".join(f"{rng.choice('wW')}{int(rng.paretovariate(0.8))}" for _ in range(n))
        for n in lengths
    ]
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "said twice over"),
        (None, "said twice over"),
    ]


def test_scores_use_leave_one_out_counts(spark, rows):
    counts = count_ngrams([text for _, text in rows], 3)
    expected = [
        (doc_id, *reference_score(text, counts - count_ngrams([text], 3), 3))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_scores(compute_backoff_scores(corpus(spark, rows))), expected
    )


def test_scores_use_counts_from_separate_training_corpus(spark, rows):
    counts = count_ngrams([text for _, text in rows[::2]], 4)
    scores = compute_backoff_scores(
        corpus(spark, rows), corpus(spark, rows[::2]), order=4
    )
    assert_same_rows(
        collect_scores(scores),
        [(doc_id, *reference_score(text, counts, 4)) for doc_id, text in rows],
    )


def test_single_document_has_only_unseen_words_and_empty_corpus_returns_no_rows(spark):
    single_doc_counts = compute_backoff_scores(corpus(spark, [(1, "a a")])).select(
        "n_words", "n_backed_off", "n_unseen"
    )
    assert collect_sorted_rows(single_doc_counts) == [(2, 1, 2)]
    assert compute_backoff_scores(corpus(spark, [])).count() == 0
