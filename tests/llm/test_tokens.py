"""Tests for token counting, encoding and decoding, using SentencePiece as the reference."""

import os
import random
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quillprint.llm import queries
from quillprint.llm.documents import read_documents
from quillprint.llm.encoding import decode, encode, max_plus_product
from quillprint.llm.lattice import TrieLattice
from quillprint.llm.pieces import DEFAULT_MODEL_FILE, PieceModel
from quillprint.llm.token_counts import count_tokens, aggregate_token_counts
from quillprint.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def read_model_proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
    )


def build_tokenizer_pair(proto):
    return PieceModel(proto), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.fixture(scope="module")
def bpe():
    return build_tokenizer_pair(read_model_proto())


@pytest.fixture(scope="module")
def unigram():
    """Build a unigram model from the BPE vocabulary, with synthetic scores that sum without rounding error."""
    proto, rng = read_model_proto(), random.Random(0)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(500, 4000) / 256
    return build_tokenizer_pair(proto)


def generate_adversarial_texts(model, n_texts):
    """Concatenate random pieces so that neither spaces nor merges align with piece boundaries."""
    rng = random.Random(8)
    pieces = [*model.ids, *[" ", "\n", "𝔘", "e"] * 800]
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(n_texts)
    ]
    return [
        *random_texts,
        " " * 201,
        "a" * 150,
        "=" * 130,
        generate_text(rng, 100).replace(" ", ""),
        "b" * 31,
        "b" * 32,
        "ab" * 32,
    ]


def test_lattice_matches_sentencepiece_bpe(bpe):
    model, reference = bpe
    texts = generate_adversarial_texts(model, 3000)
    lattice = TrieLattice(model, pa.array([" " + text for text in texts]))
    ids, offsets = lattice.token_ids()
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts)
    assert lattice.token_counts().tolist() == np.diff(offsets).tolist()


def test_chunked_encoding_matches_sentencepiece_and_round_trips(spark, bpe):
    model, reference = bpe
    texts = [
        *generate_adversarial_texts(model, 150),
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s><0x41>",
        generate_text(random.Random(9), 4_000),
    ]
    rows = [*enumerate(texts), (None, "twice " * 30), (None, "twice " * 30)]
    decoded_df = decode(encode(corpus(spark, rows), model, chunk_chars=32), model)
    expected = [
        (
            doc_id,
            ids := reference.encode(text or ""),
            len(ids),
            text != "a▁b",
            reference.decode(ids),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(decoded_df), expected)


def test_chunked_unigram_scores_match_viterbi(spark, unigram):
    model, reference = unigram
    texts = generate_adversarial_texts(model, 150)
    encoded = collect_sorted_rows(
        encode(corpus(spark, enumerate(texts)), model, chunk_chars=32)
    )
    assert all(round_trip for *_, round_trip in encoded)
    assert [model.scores[row[1]].sum() for row in encoded] == [
        model.scores[ids].sum() for ids in reference.encode(texts)
    ]


def test_max_plus_product_is_associative():
    rng = random.Random(10)
    entry_exit_pairs = [(a, b) for a in range(3) for b in range(3)]

    def random_matrix():
        return [
            {"entry": i, "exit": j, "score": rng.randrange(10**6), "overhangs": [j]}
            for i, j in entry_exit_pairs
        ]

    a = random_matrix()
    b = random_matrix()
    c = random_matrix()
    assert reduce(max_plus_product, [a, b, c]) == max_plus_product(
        a, max_plus_product(b, c)
    )


def test_decode_handles_null_control_and_invalid_ids(spark, bpe):
    model, _ = bpe
    rows = enumerate(
        [
            None,
            [],
            [1, model.ids[" the"], 2],
            [None, 10**6],
            [int(model.byte_ids[0xC3])],
        ]
    )
    decoded_df = decode(create_local_df(spark, rows, "n int, ids array<int>"), model)
    assert [text for *_, text in collect_sorted_rows(decoded_df)] == [
        None,
        "",
        "the",
        "⁇  ⁇ ",
        "�",
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_token_counts_match_sentencepiece(spark, request, kind):
    model, reference = request.getfixturevalue(kind)
    rows = [
        *enumerate(
            [
                *generate_adversarial_texts(model, 50),
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(11), 1_500),
            ]
        ),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = corpus(spark, rows)
    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(count_tokens(docs_df, model)) == expected
    _, byte_counts, token_counts = zip(*expected, strict=True)
    assert collect_sorted_rows(aggregate_token_counts(docs_df, model, ["lang"])) == [
        (None, len(rows), sum(byte_counts), sum(token_counts))
    ]
    assert count_tokens(corpus(spark, []), model).count() == 0


def test_sample_corpus_tokens_match_sentencepiece(spark, sample_tables, bpe):
    expected = [
        (doc_id, bpe[1].encode(text))
        for doc_id, text, *_ in collect_sorted_rows(
            read_documents(spark, sample_tables)
        )
    ]
    assert collect_sorted_rows(queries.sentencepiece(spark, sample_tables)) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, sample_tables).drop("n_bytes")
    ) == [(doc_id, len(ids)) for doc_id, ids in expected]


def test_rejects_model_with_unsupported_normalization():
    proto = read_model_proto()
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrites its input"):
        PieceModel(proto)
