"""Test Wu-Manber search against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pytest

from quillprint.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)
from quillprint.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(text, items):
    words = reference_tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hits.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hits), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "bytes_per_scan", [2**20, 400], ids=["one scan", "several scans"]
)
def test_hits_spans_and_item_ids_match_brute_force(spark, bytes_per_scan):
    rng = random.Random(6)
    question = generate_text(rng, 30)
    null_id_text = generate_text(rng, 12)
    items = [(n, " ".join(rng.choices("ab", k=n + 2))) for n in range(3, 14)]
    items += [
        (2, question),
        (2, question),
        (100, question),
        (None, null_id_text),
        (20, "345"),
        (21, None),
        (22, "?!"),
    ]
    words = question.split()
    texts = [
        " ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts += [
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "--".join(words[5:15]).upper(),
        null_id_text,
    ]
    texts += [f"{generate_text(rng, 20_000)} {question}"]
    rows = [*enumerate(texts), (None, question), (None, question)]

    contamination_df = find_contamination(
        corpus(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        bytes_per_scan=bytes_per_scan,
    )
    results = contamination_df.collect()
    assert len(results) == len(rows)
    for row in results:
        hits = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, hits, row.item_ids) == reference_search(
            dict(rows)[row.doc_id], items
        )
        assert row.n_hit == len(hits)


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = corpus(
        spark, [(1, "the leak"), (1, "clean"), (None, "a LEAK!"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, create_local_df(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert (
        clean_df.columns,
        collect_sorted_rows(clean_df.select("doc_id", "text")),
    ) == (docs.columns, [(1, "clean"), (None, None)])
    assert (
        drop_contaminated(docs, create_local_df(spark, [], ITEMS_SCHEMA)).count() == 4
    )


def test_shift_table_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(
        rng.integers(1000, size=5000, dtype=np.uint32), np.arange(4990), 10
    )
    assert len(matcher.stops(rng.integers(1000, size=100_000, dtype=np.uint32))) < 2_000
