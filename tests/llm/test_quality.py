"""Test text statistics against plain Python, robust covariance on known distributions, and filtering against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from quillprint.llm import queries
from quillprint.llm.quality import evaluate_quality, compute_text_statistics
from quillprint.llm.queries_sql import BASE_QUALITY_STATISTICS
from quillprint.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from quillprint.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def reference_statistics(text):
    text = (text or "").encode()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in text)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(12)
    fragments = ["a ", "a ", "b ", "A ", "#\n", "\n", "é|\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "w " * 5, "w " * 6, generate_text(rng, 40_000) * 2]
    stats_df = compute_text_statistics(corpus(spark, enumerate(texts)), "doc_id")
    actual = collect_sorted_rows(
        stats_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    assert actual == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_robust_covariance_tolerates_one_third_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    true_params = {
        "tilted": ([5, -2], [[4, 1.8], [1.8, 1]]),
        "circular": ([0, 0], [[1, 0], [0, 1]]),
    }
    rows = []
    for group, (center, covariance) in true_params.items():
        outliers = rng.normal(np.add(center, [-5, 6]), 0.7, (1500, 2))
        rows += [
            (group, x)
            for x in [
                *rng.multivariate_normal(center, covariance, 3000).tolist(),
                *outliers.tolist(),
            ]
        ]
    fits = (
        RobustCovariance([1e-3, 1e-3])
        .fit(create_local_df(spark, rows, "group string, x array<double>"))
        .collect()
    )
    assert len(fits) == 2
    for fit in fits:
        center, covariance = true_params[fit.group]
        estimated_covariance = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        assert fit.center == pytest.approx(center, abs=0.1)
        assert estimated_covariance == pytest.approx(
            np.array(covariance), rel=0.2, abs=0.1
        )
        assert fit.log_det == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])


def test_chi_squared_quantiles_match_published_tables():
    assert [chi_squared_quantile(0.975, dof) for dof in (1, 5)] == pytest.approx(
        [5.024, 12.833], abs=1e-3
    )


def test_outliers_are_detected_per_source(spark, forbid_python_in_tasks):
    rng = random.Random(13)

    def generate_table_text():
        return generate_text(rng, 60).replace(" ", " #")

    inliers = [(0, generate_text(rng, 60), "en", None) for _ in range(150)] + [
        (0, generate_table_text(), "en", "tables") for _ in range(60)
    ]
    outliers = [
        (1, generate_table_text(), "en", None),
        (2, generate_text(rng, 60), "en", "tables"),
    ]
    small_group_rows = [
        (3, generate_table_text(), "en", "rare"),
        (4, generate_text(rng, 60), None, None),
    ] + [(None, generate_text(rng, 9_000))] * 2
    base_rule_failures = [(5, None), (6, ""), (7, "again and again and more " * 9)]
    quality_df = evaluate_quality(
        corpus(spark, inliers + outliers + small_group_rows + base_rule_failures)
    )
    assert Counter(
        collect_sorted_rows(quality_df.select("doc_id", "base_failed", "kept"))
    ) == {
        (0, False, True): 210,
        (4, False, True): 1,
        (None, False, True): 2,
        **{(doc_id, False, False): 1 for doc_id in (1, 2, 3)},
        **{(doc_id, True, False): 1 for doc_id in (5, 6, 7)},
    }


def test_filters_only_low_quality_documents_from_sample_corpus(spark, sample_tables):
    quality_df = queries.quality_rules(spark, sample_tables)
    assert_matches_sql(
        quality_df.drop("kept", "distance"), BASE_QUALITY_STATISTICS, sample_tables
    )
    labeled_df = quality_df.where("NOT base_failed").join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(labeled_df.select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_filter_on_kept_column_does_not_inline_feature_expressions(spark):
    rng = random.Random(19)
    quality_df = evaluate_quality(
        corpus(
            spark,
            [(doc_id, generate_text(rng, 60)) for doc_id in range(60)]
            + [(60, "too short")],
        )
    )
    rejected_df = quality_df.where("NOT kept").select("doc_id")
    assert "ln(" not in get_physical_plan(rejected_df)
    assert collect_sorted_rows(rejected_df) == [(60,)]
