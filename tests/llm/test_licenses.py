"""Test license matching against dense cosine similarity, and license inheritance in a synthetic file tree."""

import math
import random
from collections import Counter

import pytest

from quillprint.llm.license_notices import ALL_RIGHTS_RESERVED, default_templates
from quillprint.llm.licenses import UNRECOGNIZED, scan_licenses
from quillprint.sources.tables import create_local_df
from tests.llm.corpora import corpus, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

TEMPLATES_SCHEMA = "license string, text string"
WRAPPED_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
alpha = beta(gamma, delta, epsilon, zeta, eta, theta, iota, kappa, mu, nu, xi, omicron, pi, rho, sigma, tau)
"""


def make_files_df(spark, rows):
    """Build a files DataFrame from ``(doc_id, text, path)`` rows."""
    return corpus(spark, rows).withColumnRenamed("lang", "path")


@pytest.mark.usefixtures("either_join_plan")
def test_inline_notice_takes_precedence_over_nearest_license_file(spark):
    reserved_and_granted = (
        "All rights reserved.\n\nLicensed under the Apache License, Version 2.0."
    )
    cases = [
        ("a/LICENSE", "Released under the MIT License.", "MIT", None),
        ("a/LICENSE.md", "See the other file.", UNRECOGNIZED, None),
        ("a/main.py", "Das ist mit the license.", "MIT", "a/LICENSE"),
        ("/a//deep/./er/empty.py", "", "MIT", "a/LICENSE"),
        ("a/license.py", None, "MIT", "a/LICENSE"),
        ("a/own.py", WRAPPED_HEADER, "AGPL-3.0", None),
        (
            "a/vendor/COPYING",
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
            None,
        ),
        ("a/vendor/x/lib.c", "int x;", "GPL-2.0", "a/vendor/COPYING"),
        ("a/vendored/lib.c", "int x;", "MIT", "a/LICENSE"),
        ("a/closed/licence.txt", "Ask our lawyers.", UNRECOGNIZED, None),
        ("a/closed/lib.c", "int x;", UNRECOGNIZED, "a/closed/licence.txt"),
        ("b/none.txt", "Nothing to go by.", None, None),
        ("b/both.txt", reserved_and_granted, "Apache-2.0", None),
        (
            "b/long.txt",
            f"{generate_text(random.Random(15), 30_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            None,
        ),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, None),
        (None, None, None, None),
        ("", "", None, None),
    ]
    cases_with_ids = [*enumerate(cases), (None, cases[0]), (None, cases[0])]
    files = make_files_df(
        spark, [(doc_id, text, path) for doc_id, (path, text, *_) in cases_with_ids]
    )
    result_df = scan_licenses(files, default_templates(spark)).drop("cosine")
    assert collect_sorted_rows(result_df) == [
        (doc_id, path, *expected) for doc_id, (path, _, *expected) in cases_with_ids
    ]


def test_best_cosine_similarity_matches_dense_reference(spark):
    rng = random.Random(16)
    vocabulary = generate_text(rng, 14).split()
    templates = [
        (f"L{n}", " ".join(rng.choices(vocabulary[:12], k=6))) for n in range(6)
    ]
    templates.append(("A tie", templates[0][1]))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(200)]
    doc_frequencies = Counter(
        word for _, text in templates for word in set(text.split())
    )

    def to_tfidf_vector(text):
        counts = Counter(text.split())
        weights = [
            math.sqrt(counts[word]) * (math.log(8 / (1 + doc_frequencies[word])) + 1)
            for word in vocabulary
        ]
        return [weight / math.hypot(*weights) for weight in weights]

    def find_best_match(text):
        candidates = (
            (zip(to_tfidf_vector(text), to_tfidf_vector(template), strict=True), name)
            for name, template in templates
        )
        neg_cosine, name = min(
            (-round(sum(a * b for a, b in pairs), 9), name)
            for pairs, name in candidates
        )
        return (name, -neg_cosine) if -neg_cosine >= 0.6 else (None, None)

    templates_df = create_local_df(
        spark, [*templates, templates[1], (None, "x"), ("y", None)], TEMPLATES_SCHEMA
    )
    result_df = scan_licenses(
        make_files_df(spark, enumerate(texts)), templates_df, 0.6
    ).select("doc_id", "license", "cosine")
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)],
    )


def test_handles_no_files_and_no_templates(spark):
    empty_templates = create_local_df(spark, [], TEMPLATES_SCHEMA)
    assert scan_licenses(make_files_df(spark, []), empty_templates).count() == 0
    result_df = scan_licenses(
        make_files_df(spark, [(1, "MIT", "LICENSE"), (2, "x", "src/x")]),
        empty_templates,
    )
    assert collect_sorted_rows(result_df.select("license", "inherited_from")) == [
        (UNRECOGNIZED, "LICENSE"),
        (UNRECOGNIZED, None),
    ]
