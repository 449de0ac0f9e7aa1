"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Documents with identical shingle sets collapse into one node, which is indexed by its (coordinate, value) pairs. Two
nodes that match in ``t`` of ``k`` coordinates must share one of the ``k - t + 1`` shortest posting lists of each, so
only these prefixes are joined. The long lists are skipped and checked through the signatures of the candidate pairs
instead (Li, Lu and Lu, 2008). Pairs with at least ``t`` collisions are verified against their full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
    zip_with,
)

from quillprint.llm import batches
from quillprint.llm.components import ConnectedComponents
from quillprint.llm.documents import doc_key, join_to_documents, exclude_documents
from quillprint.llm.linking import cluster_by_similarity
from quillprint.operators.joins import Measured, TermLookup, broadcast_if_small
from quillprint.operators.partitioning import estimate_task_count
from quillprint.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

_SHINGLES_PER_STEP = 2**15
_DOCUMENTS_PER_TASK = 20_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and candidate generation settings. Posting lists longer than ``longest_list`` use an exact join."""

    percent: int = 85
    shingle_words: int = 5
    n_coordinates: int = 128
    miss_chance: float = 1e-7
    longest_list: int = 16

    @property
    def min_matches(self) -> int:
        """The highest match threshold with a false negative rate within ``miss_chance`` at ``percent`` similarity."""
        k, p = self.n_coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )


def find_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``rule.percent``.

    Each document is represented by the 64-bit hashes of the distinct word shingles in its full text. A text shorter
    than one shingle counts as a single shingle. Words are split on ASCII whitespace, and only A to Z are lowercased.
    Returns one row per input row with ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept``. Other columns are ignored.

    Exactly one row per group is kept, even among duplicate rows: one with the smallest id, with nulls ordered last.
    Null, empty and blank texts have no shingles, and each forms a singleton group.
    """
    texts = docs.select("doc_id", doc_key(), "text")
    signatures = batches.map_text_batches(
        texts,
        partial(_compute_minhash_signatures, rule),
        "n_shingles bigint, digest string, signature array<bigint>",
    )
    signatures = materialize_as_parquet(
        signatures.withColumn("row_no", monotonically_increasing_id())
    )
    n_tasks = estimate_task_count(signatures, _DOCUMENTS_PER_TASK)

    duplicates = (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row_no"), count("*"))
    )
    duplicates = (
        duplicates.toDF("digest", "node", "n")
        .where("n > 1")
        .drop("n")
        .coalesce(n_tasks)
    )
    rows = (
        Measured.of(duplicates)
        .join_to(signatures, ["digest"], "left")
        .withColumn("node", coalesce("node", "row_no"))
    )
    components = _cluster_nodes(
        docs, rows.where("node = row_no AND n_shingles > 0"), rule, n_tasks
    )

    members = materialize(components.label(rows.drop("signature", "digest")))
    first_rows = members.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "doc_key", "row_no")).alias("first"),
        count("*").alias("n"),
    )
    groups = first_rows.where("n > 1").selectExpr(
        "component", "first.doc_id AS first_id", "first.row_no AS first_row"
    )
    return (
        Measured.of(groups.coalesce(n_tasks))
        .join_to(members, ["component"], "left")
        .selectExpr(
            "doc_id",
            "doc_key",
            "n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
            "coalesce(first_row = row_no, true) AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    grouped = find_near_duplicates(docs, rule).groupBy("doc_id", "doc_key")
    duplicates = grouped.agg(
        bool_or("kept").alias("once"), bool_and("kept").alias("all")
    ).where("NOT `all`")
    duplicates, [n_repeated] = materialize_with_metrics(duplicates, count_if("once"))
    if n_repeated == 0:
        return exclude_documents(docs, duplicates)
    repeated_keys = duplicates.where("once").select("doc_id", "doc_key")
    deduplicated = join_to_documents(docs, repeated_keys, "semi").dropDuplicates(
        ["own_id", "own_key"]
    )
    return exclude_documents(docs, duplicates).union(deduplicated.select("doc.*"))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = batches.split_words(texts)
    sizes = np.diff(words.offsets)
    positions = batches.word_positions(words.offsets)
    is_complete = positions >= np.repeat(np.minimum(sizes, width) - 1, sizes)
    hashes = batches.ngram_hashes(
        words.distinct_hashes()[words.codes], positions, width
    )[is_complete]
    offsets = batches.sizes_to_offsets(is_complete)[words.offsets]
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first_occurrence = (hashes != np.roll(hashes, 1)) | (
        batches.word_positions(offsets) == 0
    )
    return (
        hashes[is_first_occurrence],
        batches.sizes_to_offsets(is_first_occurrence)[offsets],
    )


def _compute_minhash_signatures(rule: NearDedupConfig, texts: pa.Array) -> tuple:
    """Compute MinHash signatures. Each coordinate permutes the hashes with its own odd multiplier and takes the min."""
    hashes, offsets = compute_shingle_sets(texts, rule.shingle_words)
    sizes = np.diff(offsets)
    multipliers = [
        np.uint64(xxhash.xxh3_64_intdigest(b"", seed) | 1)
        for seed in range(rule.n_coordinates)
    ]
    signatures = np.zeros((len(texts), rule.n_coordinates), np.uint64)
    non_empty_rows = np.flatnonzero(sizes)
    for row_slice in batches.slice_by_size(sizes[non_empty_rows], _SHINGLES_PER_STEP):
        rows = non_empty_rows[row_slice]
        chunk, starts = (
            hashes[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        signatures[rows] = np.transpose(
            [
                np.minimum.reduceat(chunk * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    digests = [
        xxhash.xxh3_128_hexdigest(doc_hashes.tobytes())
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    starts = np.arange(len(texts) + 1) * rule.n_coordinates
    return (
        sizes,
        digests,
        batches.to_list_array(signatures.view(np.int64).ravel(), starts),
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, rule: NearDedupConfig, n_tasks: int
) -> ConnectedComponents:
    prefixes = materialize_as_parquet(_build_prefix_postings(nodes, rule, n_tasks))
    is_hot_term = col("count") > rule.longest_list
    pairs = materialize(
        _find_candidate_pairs(prefixes.where(~is_hot_term), nodes, rule, n_tasks)
    )
    node_flags = pairs.select(explode(array("a", "b")), lit(False)).toDF(
        "node", "is_crowded"
    )
    node_flags = node_flags.union(prefixes.where(is_hot_term).select("node", lit(True)))
    candidate_nodes = (
        node_flags.groupBy("node")
        .agg(bool_or("is_crowded").alias("is_crowded"))
        .coalesce(n_tasks)
    )
    candidates = nodes.select("node", "doc_id", "doc_key").join(
        broadcast_if_small(candidate_nodes), "node"
    )
    shingle_sets = materialize_as_parquet(
        _compute_candidate_shingle_sets(docs, candidates, rule).coalesce(n_tasks)
    )
    return cluster_by_similarity(
        pairs, shingle_sets, lambda content: content, rule.percent
    )


def _build_prefix_postings(
    nodes: DataFrame, rule: NearDedupConfig, n_tasks: int
) -> DataFrame:
    """Return each node's postings in its shortest posting lists, with the list length. Singleton lists are omitted."""
    coordinates = nodes.select("node", posexplode("signature"))
    postings = coordinates.select("node", xxhash64("pos", "col").alias("term"))
    term_counts = TermLookup.of(
        postings.groupBy("term").count().where("count > 1").coalesce(n_tasks), "count"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "term")
    )
    ranked = term_counts.join(postings).withColumn("n_left", frequency_rank)
    return (
        ranked.where(col("n_left") >= rule.min_matches).drop("n_left").coalesce(n_tasks)
    )


def _find_candidate_pairs(
    prefixes: DataFrame, nodes: DataFrame, rule: NearDedupConfig, n_tasks: int
) -> DataFrame:
    """Self-join the prefix postings, then count collisions on the full signatures to include the skipped lists."""
    sides = [prefixes.selectExpr("term", f"node AS {side}") for side in "ab"]
    pairs = sides[0].join(sides[1], "term").where("a < b").select("a", "b").distinct()
    signatures = nodes.join(
        broadcast_if_small(prefixes.select("node").distinct().coalesce(n_tasks)),
        "node",
        "semi",
    )
    for side in "ab":
        pairs = pairs.join(
            signatures.selectExpr(f"node AS {side}", f"signature AS signature_{side}"),
            side,
        )
    n_matches = size(
        array_remove(zip_with("signature_a", "signature_b", lambda a, b: a == b), False)
    )
    return pairs.where(n_matches >= rule.min_matches).select("a", "b").coalesce(n_tasks)


def _compute_candidate_shingle_sets(
    docs: DataFrame, candidates: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Recompute shingle sets for the candidates only, which is cheaper than storing them for every document."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = compute_shingle_sets(texts, rule.shingle_words)
        return [batches.to_list_array(hashes.view(np.int64), offsets)]

    texts = join_to_documents(
        docs.select("doc_id", "text"), candidates, "inner"
    ).select("node", "is_crowded", "doc.text")
    return batches.map_text_batches(
        texts.distinct(), shingle_batch, "content array<bigint>"
    )
