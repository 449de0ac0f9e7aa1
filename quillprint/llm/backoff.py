"""Stupid-backoff language-model scores (Brants et al., 2007) as a hash-partitioned join.

For each n-gram order, documents are exploded into n-grams and hash-partitioned. Each partition aggregates its share
of the count table and joins it to its n-grams. The counts are then shuffled back to the documents to compute scores.

Two optimizations keep the shuffled data within a few times the size of the text. First, documents are grouped into
blocks and n-gram counts are pre-aggregated per block, so no word or phrase becomes a hot key. Second, the records that
a block sends to one partition are packed as compressed columns in a single Spark row. The model is never broadcast or
collected.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from quillprint.llm import batches
from quillprint.sources.workspace import materialize_as_parquet

WORDS_PER_PARTITION = 1_000_000

_BLOCKS_SCHEMA = "doc_ids array<bigint>, n_words bigint, offsets binary, codes binary, vocabulary binary"
_NGRAMS_SCHEMA = (
    "partition bigint, block bigint, is_scored boolean, ngrams binary, counts binary"
)
_JOINED_COUNTS_SCHEMA = "block bigint, partition bigint, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unseen bigint, log10_score double"


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    factor: float = 0.4,
) -> DataFrame:
    """Score each document using leave-one-out n-gram counts, or counts from a ``training`` corpus if given.

    Text is split on ASCII whitespace with A-Z lowercased, and n-grams are identified by 64-bit hashes. A word's score
    is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied by ``factor``
    for each word of available context dropped by backoff. An unseen word gets a pseudo-count of ``factor``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unseen``, ``log10_score`` and
    ``perplexity``. Texts are never truncated. Null and empty texts score 0, with null perplexity. Duplicate rows are
    treated as separate documents, so they contribute to each other's counts. Other columns are ignored.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError(
            "the order must be at least 1, and the factor above 0 and at most 1"
        )
    blocks = _tokenize_into_blocks(
        docs.select("doc_id", "text"), is_scored=True, is_counted=training is None
    )
    if training is not None:
        training_texts = training.select(lit(None).alias("doc_id"), "text")
        blocks = blocks.unionByName(
            _tokenize_into_blocks(training_texts, is_scored=False, is_counted=True)
        )
    blocks = materialize_as_parquet(
        blocks.withColumn("block", monotonically_increasing_id())
    )
    n_words, n_counted = blocks.agg(
        F.sum("n_words"), F.sum(when(col("is_counted"), col("n_words")))
    ).first()

    min_partitions = math.ceil((n_words or 1) / WORDS_PER_PARTITION)
    n_partitions = max(
        min_partitions, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    counts_by_width = []
    for width in range(1, order + 1):
        ngrams = blocks.drop("doc_ids").mapInArrow(
            partial(_explode_ngrams, width, n_partitions), _NGRAMS_SCHEMA
        )
        partitioned = ngrams.withColumn(
            "task", col("partition").cast("int")
        ).repartitionById(n_partitions, "task")
        counts = partitioned.groupBy("task").applyInArrow(
            _count_and_join, _JOINED_COUNTS_SCHEMA
        )
        counts_by_width.append(
            materialize_as_parquet(counts).withColumn("width", lit(width))
        )

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], counts, order, factor, n_counted or 0)

    by_block = reduce(DataFrame.unionByName, counts_by_width).groupBy("block")
    scores = (
        blocks.where("is_scored")
        .groupBy("block")
        .cogroup(by_block)
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _tokenize_into_blocks(
    texts: DataFrame, is_scored: bool, is_counted: bool
) -> DataFrame:
    """Tokenize the texts once and pack them into blocks of a few megabytes, one block per row."""

    def tokenize(arrow_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(arrow_batches):
            words = batches.split_words(batch["text"].fill_null(""))
            columns = {
                "offsets": words.offsets,
                "codes": words.codes,
                "vocabulary": words.distinct_hashes(),
            }
            doc_ids = batches.to_list_array(
                batch["doc_id"].cast(pa.int64()), np.array([0, len(batch)])
            )
            compressed = {
                name: [_compress_int64(values)] for name, values in columns.items()
            }
            yield pa.record_batch(
                {"doc_ids": doc_ids, "n_words": [len(words.codes)], **compressed}
            )

    flag_columns = {"is_scored": lit(is_scored), "is_counted": lit(is_counted)}
    return texts.mapInArrow(tokenize, _BLOCKS_SCHEMA).withColumns(flag_columns)


def _read_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document offsets, word hashes and word positions within each document."""
    offsets = _decompress_int64(block["offsets"])
    hashes = _decompress_int64(block["vocabulary"]).view(np.uint64)[
        _decompress_int64(block["codes"])
    ]
    return offsets, hashes, batches.word_positions(offsets)


def _explode_ngrams(
    width: int, n_partitions: int, arrow_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and counts, sorted by hash, with one row per hash-range partition."""
    for batch in arrow_batches:
        for block in batch.to_pylist():
            _, hashes, positions = _read_block(block)
            full_ngrams = batches.ngram_hashes(hashes, positions, width)[
                positions >= width - 1
            ]
            ngrams, counts = np.unique(full_ngrams, return_counts=True)
            if not len(ngrams):
                continue
            partitions, starts = np.unique(
                (ngrams >> 32) * n_partitions >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "partition": partitions.astype(np.int64),
                    "block": np.full(len(starts), block["block"]),
                    "is_scored": np.full(len(starts), block["is_scored"]),
                    "ngrams": [
                        _compress_int64(part) for part in np.split(ngrams, starts[1:])
                    ],
                    "counts": [
                        _compress_int64(part)
                        for part in np.split(counts * block["is_counted"], starts[1:])
                    ],
                }
            )


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and return each scored block's n-gram totals, in input order."""
    columns = {
        name: [_decompress_int64(blob) for blob in rows[name].to_pylist()]
        for name in ("ngrams", "counts")
    }
    _, ngram_ids = np.unique(np.concatenate(columns["ngrams"]), return_inverse=True)
    count_table = np.bincount(ngram_ids, np.concatenate(columns["counts"]))
    totals = np.split(
        count_table[ngram_ids],
        np.cumsum([len(part) for part in columns["ngrams"]])[:-1],
    )
    joined = rows.select(["block", "partition"]).append_column(
        "counts", pa.array(map(_compress_int64, totals), pa.binary())
    )
    return joined.filter(rows["is_scored"])


def _score_block(
    block: dict, joined_counts: pa.Table, order: int, factor: float, n_counted: int
) -> pa.Table:
    offsets, hashes, positions = _read_block(block)
    doc_indices = batches.offsets_to_segment_ids(offsets)
    doc_lengths = np.diff(offsets)
    context_counts = np.maximum(n_counted - doc_lengths * block["is_counted"], 1)[
        doc_indices
    ]
    ratios = factor / context_counts
    matched_widths = np.zeros(len(hashes), np.int64)
    for width in range(1, min(order, doc_lengths.max()) + 1):
        blobs = (
            joined_counts.filter(pc.field("width") == width)
            .sort_by("partition")["counts"]
            .to_pylist()
        )
        ngram_ends = np.flatnonzero(positions >= width - 1)
        _, ngram_ids = np.unique(
            batches.ngram_hashes(hashes, positions, width)[ngram_ends],
            return_inverse=True,
        )
        counts = np.zeros(len(hashes), np.int64)
        counts[ngram_ends] = np.concatenate(
            [_decompress_int64(blob) for blob in blobs]
        )[ngram_ids]
        if block["is_counted"]:
            _, pair_ids, in_doc_counts = np.unique(
                doc_indices[ngram_ends] * len(ngram_ends) + ngram_ids,
                return_inverse=True,
                return_counts=True,
            )
            counts[ngram_ends] -= in_doc_counts[pair_ids]
        is_known = counts > 0
        ratios[is_known], matched_widths[is_known] = (
            counts[is_known] / context_counts[is_known],
            width,
        )
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(positions + 1, order) - np.maximum(matched_widths, 1)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": doc_lengths,
            "n_backed_off": batches.segment_sums(backoff_steps > 0, offsets),
            "n_unseen": batches.segment_sums(matched_widths == 0, offsets),
            "log10_score": batches.segment_sums(
                np.log10(ratios) + backoff_steps * math.log10(factor), offsets
            ),
        }
    )


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_int64(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.tobytes(),
        np.int64,
    )
