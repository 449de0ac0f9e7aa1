"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, when

from quillprint.operators import (
    cohort,
    examples,
    joins,
    partitioning,
    quarantine,
    sentiment,
    terms,
    tfidf,
)
from quillprint.plans.features import check_feature_lines
from quillprint.queries import corpus, corpus_sql
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.lines import read_lines
from tests.made_up import make_feature_line, write_files
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.fixture
def inputs(spark, sample_tables, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return QueryInputs(spark, sample_tables)


def count_plan_nodes(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_build_examples_uses_no_shuffle_and_one_arrow_eval(inputs):
    examples_df = examples.build_examples(
        inputs.table("reviews"), inputs.lexicon(), inputs.cohort_terms()
    )
    assert (
        count_plan_nodes(examples_df, "Exchange"),
        count_plan_nodes(examples_df, "ArrowEvalPython"),
    ) == (0, 1)


def test_explode_does_not_duplicate_udf_evaluation(inputs):
    reviews = inputs.table("reviews")
    postings = terms.postings_with_length(
        terms.with_terms(reviews, inputs.corpus_terms()), "review_id"
    )
    for exploded_df in (
        postings,
        sentiment.compute_sentence_sentiment(reviews, inputs.lexicon()),
    ):
        assert (
            count_plan_nodes(exploded_df, "Exchange"),
            count_plan_nodes(exploded_df, "ArrowEvalPython"),
        ) == (0, 1)
        assert (
            "ReadSchema: struct<review_id:bigint,review_text:string>"
            in get_physical_plan(exploded_df)
        )


@pytest.mark.parametrize(
    "limit", [2**30, 1000], ids=["below the broadcast limit", "above it"]
)
@pytest.mark.parametrize("name", ["term_postings", "all_reviews_tfidf"])
def test_corpus_queries_tokenize_each_text_once(
    spark, awkward_tables, monkeypatch, name, limit
):
    n_tokenized = spark.sparkContext.accumulator(0)
    original_term_counts = terms.term_counts

    @arrow_udf("string")
    def count_input_rows(texts):
        n_tokenized.add(len(texts))
        return texts

    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        terms,
        "term_counts",
        lambda text, rule: original_term_counts(count_input_rows(text), rule),
    )
    assert_matches_sql(
        getattr(corpus, name)(spark, awkward_tables),
        getattr(corpus_sql, name.upper()),
        awkward_tables,
    )
    assert (
        n_tokenized.value == QueryInputs(spark, awkward_tables).table("reviews").count()
    )


def test_normalized_scores_and_sparse_vectors_need_no_shuffle(inputs):
    tfidf_inputs = terms.compute_corpus_frequencies(
        inputs.texts(), inputs.corpus_terms()
    )
    for scores in (
        tfidf.compute_l2_normalized_scores(*tfidf_inputs),
        tfidf.build_length_normalized_vectors(*tfidf_inputs),
    ):
        assert (
            count_plan_nodes(scores, "Exchange"),
            count_plan_nodes(scores, "ArrowEvalPython"),
        ) == (0, 1)


def test_line_numbering_and_duplicate_detection_prune_payload_columns(
    spark, tmp_path, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    for action in (df_class.collect, df_class.checkpoint):
        monkeypatch.setattr(
            df_class,
            action.__name__,
            lambda df, action=action: plans.append(get_physical_plan(df)) or action(df),
        )
    files = write_files(
        tmp_path / "files", {"f.json": [make_feature_line(1), make_feature_line(1)]}
    )
    quarantine.mark_superseded(read_lines(spark, files, check_feature_lines).rows)
    schemas = re.findall(r"ReadSchema: (.*)", "".join(plans))
    assert len(schemas) == 2
    assert not [
        schema for schema in schemas if "line:string" in schema or "polarity" in schema
    ]


def test_filter_to_cohort_shuffles_only_author_counts(inputs):
    cohort_df = cohort.filter_to_cohort(inputs.table("reviews"))
    node_counts = [
        count_plan_nodes(cohort_df, name)
        for name in ("Exchange", "TakeOrderedAndProject", "BroadcastHashJoin")
    ]
    assert node_counts == [1, 1, 1]
    assert "ReadSchema: struct<reviewer_id:string>" in get_physical_plan(cohort_df)


@pytest.mark.parametrize(("limit", "n_broadcasts"), [(2**30, 1), (1000, 0)])
def test_broadcast_if_small_respects_size_limit(
    inputs, monkeypatch, limit, n_broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    reviews = inputs.table("reviews")
    joined_df = reviews.join(
        joins.broadcast_if_small(cohort.count_reviews_by_author(reviews)), "reviewer_id"
    )
    assert count_plan_nodes(joined_df, "BroadcastExchange") == n_broadcasts


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_and_null_keys_cause_no_skew_when_lookup_exceeds_broadcast_limit(
    spark, setting, monkeypatch, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    join_key = when(col("id") % 3 == 0, 4).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(3000, numPartitions=10).withColumn("key", join_key)
    lookup_df = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )

    joined_df = joins.Measured.of(lookup_df).join_to(skewed_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_ensure_parallelism_shuffles_only_with_too_few_partitions(spark):
    assert (
        count_plan_nodes(
            partitioning.ensure_parallelism(spark.range(100, numPartitions=64)),
            "Exchange",
        )
        == 0
    )
    assert (
        count_plan_nodes(
            partitioning.ensure_parallelism(spark.range(100, numPartitions=1)),
            "Exchange",
        )
        == 1
    )
