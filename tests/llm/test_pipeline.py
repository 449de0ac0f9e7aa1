"""Test the corpus pipeline end to end on synthetic documents that each target a specific stage."""

import random

import pytest

import corpus_pipeline
from quillprint.llm.documents import DOCUMENTS_SCHEMA
from quillprint.llm.encoding import decode
from quillprint.llm.pieces import PieceModel
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize_as_parquet
from tests.llm.corpora import corpus, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_QUESTION = generate_text(random.Random(17), 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


@pytest.mark.usefixtures("either_join_plan")
def test_each_stage_drops_only_expected_rows(spark, data_dir):
    rng = random.Random(18)
    footer = generate_text(rng, 12)
    unique_text = generate_text(rng, 50)
    clean_texts = {doc_id: generate_text(rng, 80) for doc_id in range(60)} | {
        60: f"{generate_text(rng, 80)}\n{footer}",
        61: generate_text(rng, 12_000),
    }
    clean_texts[None] = generate_text(rng, 80)
    expected_drops = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, "buy now " * 40),
            (103, generate_text(rng, 80).replace(" ", "### ")),
        ],
        "line_dedup": [(104, clean_texts[0]), (105, footer)],
        "near_dedup": [(106, clean_texts[1].upper()), (2, clean_texts[2])],
        "decontamination": [(107, f"{generate_text(rng, 60)} {BENCHMARK_QUESTION}")],
    }
    rows = [
        *clean_texts.items(),
        (108, f"{unique_text}\n{footer}"),
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    docs = corpus(spark, rows)
    columns = docs.columns
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        for row in expected_drops[name]:
            rows.remove(row)
        assert docs.columns == columns
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            str(doc_id) for doc_id, _ in rows
        ), name

    assert docs.where("n_chars != length(text)").count() == 0
    decoded = decode(encode(spark, docs, data_dir), PieceModel.load())
    assert dict(
        collect_sorted_rows(decoded.select("doc_id", "text"))
    ) == clean_texts | {108: unique_text}


def test_pipeline_handles_empty_corpus(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir)
    assert (encoded.columns, encoded.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )
