"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from quillprint.llm.documents import DOCUMENTS_SCHEMA
from quillprint.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "ÄÖ É İ\x0bK",
    "日本語のテキスト 🙂🙂",
    "a\x00b \r\n c",
    "?!",
    "12 345",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc doc_key own_id own_key kept node line pos col removed count term words lines group groups x center row part "
    "draw ids size start block signature component hits names directory own license n_words n_tokens score is_intact"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words of two to eight letters, separated by spaces."""
    return " ".join(
        "".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    The result has three partitions and extra columns whose names conflict with those the operators use.
    """
    docs = create_local_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_similarity_clusters(
    items: dict, to_set: Callable[..., set], threshold_percent: int
) -> dict:
    """Cluster items by all-pairs Jaccard similarity, mapping each key to the smallest key in its connected component."""
    sets = {key: to_set(item) for key, item in items.items()}
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    )
    return reference_connected_components(items, edges)
