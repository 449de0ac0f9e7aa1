"""Test near-duplicate clustering against a brute-force comparison of all shingle set pairs."""

import random

import pytest

from quillprint.llm import queries
from quillprint.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    reference_similarity_clusters,
    words_of,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


@pytest.mark.usefixtures("either_join_plan")
def test_clusters_match_brute_force_for_large_cluster_chain_and_edge_cases(spark):
    rng = random.Random(3)
    original = generate_text(rng, 140)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    distinct_words = generate_text(rng, 104).split()
    large_cluster = [
        replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(120)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(rng, rng.randint(3, 20))}" for _ in range(40)
    ]
    chain = [generate_text(rng, 100)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 1))
    threshold_boundary_texts = [
        " ".join(words)
        for words in (distinct_words, distinct_words[:89], distinct_words[16:])
    ]
    short_texts = ["One two", "one\tTWO ", "two one", "É", "é"]
    texts = [
        *large_cluster,
        *shared_passage_texts,
        *chain,
        *threshold_boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [long_text, replace_random_words(rng, long_text, 50)]
    rng.shuffle(texts)

    clusters = reference_similarity_clusters(dict(enumerate(texts)), shingles, 85)
    expected = [
        (doc_id, len(shingles(text)), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicates(corpus(spark, enumerate(texts))).drop("doc_key")
        )
        == expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, "same text"),
        (7, "same text"),
        (None, "same text"),
        (7, "same id"),
        (None, "no id"),
        (8, None),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (7, "same id"),
        (7, "same text"),
        (8, None),
        (None, "no id"),
    ]


def test_report_gives_duplicate_rows_same_result_per_doc_id(spark, tmp_path):
    rows = [(7, "same text"), (7, "same text"), (9, "same text"), (None, "no id")]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.near_dedup(spark, str(tmp_path))
    assert collect_sorted_rows(report) == [
        (7, 1, 7, True),
        (7, 1, 7, True),
        (9, 1, 7, False),
        (None, 1, None, True),
    ]


def test_min_matches_scales_with_similarity_threshold():
    assert (
        NearDedupConfig().min_matches,
        NearDedupConfig(percent=100).min_matches,
    ) == (85, 128)
    assert NearDedupConfig(percent=80).min_matches < 85
