"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import string

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned, xxhash64

from quillprint.llm import line_dedup, linking
from quillprint.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    reference_similarity_clusters,
)
from tests.support import collect_sorted_rows


def shingles(line):
    line = line.strip(" \t\r\x0b\x0c")
    return {
        line[start : start + 10]
        for start in range(max(len(line) - 9, min(len(line), 1)))
    }


def reference_line_dedup(texts):
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    lines = {
        (doc_id, pos): line
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for pos, line in enumerate(doc_lines)
    }
    clusters = reference_similarity_clusters(lines, shingles, 80)
    for doc_id, doc_lines in enumerate(lines_by_doc):
        kept_lines = [
            line
            for pos, line in enumerate(doc_lines)
            if clusters[doc_id, pos] == (doc_id, pos)
        ]
        yield doc_id, None if texts[doc_id] is None else "\n".join(kept_lines), len(
            doc_lines
        ), len(doc_lines) - len(kept_lines)


def test_keeps_first_line_per_component_matching_brute_force(
    spark, forbid_python_in_tasks, monkeypatch
):
    monkeypatch.setattr(linking, "ROWS_PER_SALT", 8)
    rng = random.Random(4)
    original = generate_text(rng, 70)
    long_line = generate_text(rng, 3_000)
    chinese_line = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(300))
    large_cluster = [
        replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(100)
    ]
    pairs = [
        replace_random_words(rng, line, n_edits)
        for line in [generate_text(rng, 60) for _ in range(15)]
        for n_edits in (0, 1)
    ]
    lines = [
        *large_cluster,
        *pairs,
        *(generate_text(rng, 12) for _ in range(40)),
        *["Read more", " Read more\r", "", " "] * 8,
    ]
    lines += [
        long_line,
        replace_random_words(rng, long_line, 20),
        chinese_line,
        chinese_line[:150] + "é" + chinese_line[151:],
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS * 2
    assert collect_sorted_rows(dedup_lines(corpus(spark, enumerate(texts)))) == list(
        reference_line_dedup(texts)
    )


def test_drops_emptied_documents_and_gives_duplicate_rows_same_result(spark):
    rows = [
        (1, "a\nb\na"),
        (1, "a\nb\na"),
        (2, "b\n\nc"),
        (None, "c"),
        (3, None),
        (4, ""),
        (5, "b\nd"),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        *[(1, "a\nb")] * 2,
        (3, None),
        (4, ""),
        (5, "d"),
        (None, "c"),
    ]


def test_signature_input_packs_all_shingles_into_fewer_rows(spark):
    texts = [(string.ascii_letters + "é中😀")[-length:] for length in range(1, 56)]
    lines = corpus(spark, enumerate(texts)).selectExpr("doc_id AS node", "text AS line")
    full_hashes_by_node = dict(
        lines.select("node", line_dedup._hash_shingles(10, col("line"))).collect()
    )
    packed_rows = line_dedup._hashed_shingles(lines, 10).collect()
    expected = {
        (node, full_hash % 2**64 >> 33)
        for node, hashes in full_hashes_by_node.items()
        for full_hash in hashes
    }
    assert {
        (node, short_hash) for node, _, *hashes in packed_rows for short_hash in hashes
    } == expected
    assert len(packed_rows) < len(expected) / 5


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_band_keys_match_reference_minhash_without_multiplication_overflow_checks(
    spark, setting, capsys, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    setting("spark.sql.adaptive.enabled", "false")
    text = "é中😀" + generate_text(random.Random(9), 200)
    texts = [text[:length] for length in (*range(1, 80), len(text))]
    lines = corpus(spark, enumerate(texts)).selectExpr("doc_id AS node", "text AS line")
    band_keys = line_dedup._compute_band_keys(lines, line_dedup.LineDedupConfig())
    assert spark.conf.get("spark.sql.ansi.enabled") == ansi

    def reference_band_key(band):
        rng = random.Random(band)
        permuted_hashes = [
            shiftrightunsigned("col", 33) * (rng.getrandbits(32) | 1) % 2**32
            for _ in range(3)
        ]
        return xxhash64(lit(band), *map(F.min, permuted_hashes))

    exploded = lines.select("node", explode(line_dedup._hash_shingles(10, col("line"))))
    assert collect_sorted_rows(band_keys.drop("n_copies")) == collect_sorted_rows(
        exploded.groupBy("node").agg(*map(reference_band_key, range(8)))
    )
    band_keys.explain("codegen")
    generated_code = capsys.readouterr().out
    assert "Generated code" in generated_code
    assert generated_code.count("multiplyExact") == 0


def test_band_keys_preserve_upstream_overflow_checks(spark, setting):
    setting("spark.sql.ansi.enabled", "true")
    lines = spark.range(3).selectExpr("id AS node", f"string(id * {2**62}) AS line")
    with pytest.raises(ArithmeticException):
        line_dedup._compute_band_keys(lines, line_dedup.LineDedupConfig()).collect()


def test_duplicate_lines_are_counted_but_hashed_once(spark, monkeypatch, capsys):
    lines = spark.range(0, 600, 1, 4).selectExpr(
        "id % 3 AS node", "repeat(string(id % 3), 100) AS line"
    )
    original_hashed_shingles = line_dedup._hashed_shingles
    input_row_counts = []

    def spy_hashed_shingles(df, width):
        input_row_counts.append(df.count())
        return original_hashed_shingles(df, width)

    monkeypatch.setattr(line_dedup, "_hashed_shingles", spy_hashed_shingles)
    band_keys = line_dedup._compute_band_keys(lines, line_dedup.LineDedupConfig())
    assert collect_sorted_rows(band_keys.select("node", "n_copies")) == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]
    assert input_row_counts == [3]
    band_keys.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_deduplicates_lines_with_invalid_utf8(spark):
    # Synthetic corrupted text.
    line = generate_text(random.Random(10), 40).encode() + b"\xff\xc3 end"
    rows = [(1, line), (2, b"own\n" + line + b"!"), (3, line + b"\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    deduped_df = dedup_lines(docs).withColumn("text", col("text").cast("binary"))
    assert collect_sorted_rows(deduped_df) == [
        (1, line, 1, 0),
        (2, b"own", 2, 1),
        (3, b"", 2, 1),
    ]


def test_lsh_recall_for_pairs_just_above_threshold(spark):
    rng, texts = random.Random(5), []
    while len(texts) < 500:
        pair = [
            line := generate_text(rng, rng.randint(25, 60)),
            replace_random_words(rng, line, 2),
        ]
        a, b = map(shingles, pair)
        if 0.8 <= len(a & b) / len(a | b) < 0.82:
            texts.append("\n".join(pair))
    assert (
        dedup_lines(corpus(spark, enumerate(texts))).where("n_removed = 1").count()
        >= 495
    )


def generate_repetitive_pairs(rng, n_pairs):
    """Yield pairs of synthetic spam lines that repeat the same word or phrase, one a few times and one many times."""
    for _ in range(n_pairs):
        phrase = "".join(rng.choices(string.ascii_lowercase, k=6)) + rng.choice(
            ["", f" {generate_text(rng, 3)}"]
        )
        yield [
            " ".join([phrase] * n_repeats)
            for n_repeats in (rng.randint(4, 30), rng.randint(60, 200))
        ]


def test_equal_shingle_sets_always_match_regardless_of_length_and_offset(spark):
    pairs = list(generate_repetitive_pairs(random.Random(6), 200))
    texts = [
        f"{short}\n{long[doc_id % 3 :]}" for doc_id, (short, long) in enumerate(pairs)
    ]
    expected = [(doc_id, short, 2, 1) for doc_id, (short, _) in enumerate(pairs)]
    assert collect_sorted_rows(dedup_lines(corpus(spark, enumerate(texts)))) == expected


def test_lsh_recall_for_pairs_with_few_distinct_shingles(spark):
    texts = [
        f"{short}\n{long}!"
        for short, long in generate_repetitive_pairs(random.Random(7), 500)
    ]
    assert (
        dedup_lines(corpus(spark, enumerate(texts))).where("n_removed = 1").count()
        >= 495
    )


def test_lsh_recall_for_pairs_differing_in_multibyte_characters(spark):
    rng, texts = random.Random(8), []

    def generate_chinese_text(n_chars):
        return "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(n_chars))

    while len(texts) < 500:
        prefix = generate_text(rng, 70)[:200]
        pair = [
            prefix + generate_chinese_text(n_chars)
            for n_chars in rng.choice([(22, 22), (0, 44)])
        ]
        a, b = map(shingles, pair)
        if 0.8 <= len(a & b) / len(a | b) < 0.82:
            texts.append("\n".join(pair))
    assert (
        dedup_lines(corpus(spark, enumerate(texts))).where("n_removed = 1").count()
        >= 495
    )
