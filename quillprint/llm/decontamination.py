"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The patterns are shipped to the executors, so documents are scanned without a shuffle. A benchmark too large for that
is split into shards of bounded size, and the corpus is scanned once per shard.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from quillprint.llm import batches
from quillprint.llm.documents import doc_key, exclude_documents
from quillprint.sources.workspace import materialize_as_parquet

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_SCAN = 16 * 2**20

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 256
_COMPARISON_BATCH_SIZE = 2**18

# Non-alphanumeric ASCII characters are word separators; all other bytes are word characters.
_PUNCTUATION_TO_SPACE = np.array(
    [
        (
            byte
            if byte > 127 or chr(byte) in string.ascii_letters + string.digits
            else ord(" ")
        )
        for byte in range(256)
    ],
    np.uint8,
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item. Shorter items must match in full.

    Matching ignores ASCII case, punctuation and spacing. Returns one row per input row, including duplicates:
    ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (runs of matched words, as
    zero-based word positions with ``stop`` exclusive) and ``item_ids`` (distinct, as sorted strings). Other columns
    are ignored.

    Null and empty texts in either input have no words, and texts are never truncated. An item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(col("text") != "")
        .distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / bytes_per_scan)
    texts = docs.select("doc_id", doc_key(), "text")

    def scan(shard: int) -> DataFrame:
        matcher = _ItemMatcher(
            items.where(pmod(xxhash64("item_id", "text"), n_shards) == shard).toArrow(),
            window,
        )
        return batches.map_text_batches(
            texts,
            matcher.match,
            "n_words bigint, hits array<int>, item_ids array<string>",
        )

    matches = scan(0)
    for shard in range(1, n_shards):
        matches = materialize_as_parquet(_merge_hits(matches, scan(shard)))
    return matches.select(
        "doc_id",
        "doc_key",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        _positions_to_spans(col("hits")).alias("spans"),
        sort_array("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).where("n_hit > 0")
    )


class WuManber:
    """Multi-pattern search for equal-length patterns, each identified by its start offset in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols, self.length = symbols, length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        self.bits = max(16, len(starts).bit_length() + 2)
        max_shift = length - self.block + 1
        self.shifts = np.full(2**self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[
                self._block_hashes(symbols, starts + length - self.block - shift)
            ] = shift
        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = starts[order]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate window positions that the shift table cannot skip.

        The scan is vectorized over many cursors, each covering its own range of the text.
        """
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(text, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start offsets in ``text``, pattern start offsets in ``symbols``)."""
        candidates = self.stops(text)
        keys = self._bucket_keys(text, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in batches.slice_by_size(bucket_sizes, _COMPARISON_BATCH_SIZE):
            text_starts = np.repeat(candidates[batch], bucket_sizes[batch])
            pattern_starts = self.starts[
                batches.concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            windows = sliding_window_view(text, self.length)[text_starts]
            is_match = (
                windows
                == sliding_window_view(self.symbols, self.length)[pattern_starts]
            ).all(axis=1)
            yield text_starts[is_match], pattern_starts[is_match]

    def _block_hashes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + symbols[starts + offset]) * batches.HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build each window's lookup key: the suffix hash selects the bucket and the prefix hash filters within it."""
        suffix_hashes = self._block_hashes(symbols, starts + self.length - self.block)
        return suffix_hashes << self.bits | self._block_hashes(symbols, starts)


class _ItemMatcher:
    """Matcher for the word windows of a set of benchmark items.

    Each window length gets its own search, so short items do not reduce the shift distance for all patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"].combine_chunks())
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        self.id_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        self.vocabulary = words.distinct
        self.item_offsets = words.offsets
        symbols = words.codes.astype(np.uint32)
        sizes = np.diff(words.offsets)
        lengths = np.minimum(sizes, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = batches.concat_ranges(
                words.offsets[:-1][lengths == length],
                sizes[lengths == length] - length + 1,
            )
            self.searches.append(WuManber(symbols, starts, length))

    def match(self, texts: pa.Array) -> tuple:
        """Return each text's word count, matched word positions and matching item ids."""
        words = _tokenize(texts)
        vocab_ids = pc.index_in(words.distinct, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        symbols = vocab_ids.to_numpy().astype(np.uint32)[words.codes]
        row_ids = batches.offsets_to_segment_ids(words.offsets)
        is_hit = np.zeros(len(symbols), bool)
        n_ids = max(len(self.item_ids), 1)
        row_item_keys = np.empty(0, np.int64)
        for search in self.searches:
            for text_starts, pattern_starts in search.occurrences(symbols):
                within_one_text = (
                    row_ids[text_starts] == row_ids[text_starts + search.length - 1]
                )
                text_starts = text_starts[within_one_text]
                pattern_starts = pattern_starts[within_one_text]
                is_hit[text_starts[:, None] + np.arange(search.length)] = True
                id_codes = self.id_codes[
                    np.searchsorted(self.item_offsets, pattern_starts, "right") - 1
                ]
                row_item_keys = np.union1d(
                    row_item_keys,
                    (row_ids[text_starts] * n_ids + id_codes)[id_codes >= 0],
                )
        hits = np.flatnonzero(is_hit)
        return (
            np.diff(words.offsets),
            batches.to_list_array(
                hits - words.offsets[row_ids[hits]],
                np.searchsorted(hits, words.offsets),
            ),
            batches.to_list_array(
                self.item_ids.take(row_item_keys % n_ids),
                np.searchsorted(row_item_keys, np.arange(len(texts) + 1) * n_ids),
            ),
        )


def _tokenize(texts: pa.Array) -> batches.Words:
    data, offsets = batches.to_bytes(texts)
    return batches.split_words(
        batches.from_bytes(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )


def _merge_hits(matches: DataFrame, shard_matches: DataFrame) -> DataFrame:
    new_hits = (
        shard_matches.where(size("hits") > 0)
        .distinct()
        .select(struct("*").alias("more"))
    )
    join_condition = expr("doc_id <=> more.doc_id AND doc_key = more.doc_key")
    merged_columns = {
        name: coalesce(sort_array(array_union(name, f"more.{name}")), name)
        for name in ("hits", "item_ids")
    }
    return (
        matches.join(new_hits, join_condition, "left")
        .withColumns(merged_columns)
        .drop("more")
    )


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )
