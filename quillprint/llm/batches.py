"""Helpers for vectorized text processing within a task, using flat arrays in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20

# Fibonacci hashing constant (2^64 divided by the golden ratio): an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def slice_by_size(sizes: np.ndarray, limit: int = BATCH_BYTES) -> list[slice]:
    """Group consecutive items into slices with a total size of about ``limit``. No item is split or dropped."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values, with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text ``t`` are ``distinct[codes[offsets[t]:offsets[t + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split the texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        codes[is_word],
        encoded.dictionary,
    )


def word_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ngram_hashes(
    word_hashes: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-gram ending at each word. N-grams are shorter at the start of a text."""
    hashes = word_hashes
    for _ in range(width - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[positions == 0] = 0
        prefix_hashes *= HASH_MULTIPLIER
        prefix_hashes ^= prefix_hashes >> np.uint64(29)
        hashes = prefix_hashes * HASH_MULTIPLIER + word_hashes
    return hashes


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Spark's Arrow batches by the byte size of their ``text`` column to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        ):
            yield batch[row_slice]


def map_text_batches(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *input_cols: str
) -> DataFrame:
    """Replace the ``text`` column with the columns of ``schema``, without a shuffle.

    ``compute`` receives a batch of texts, with nulls replaced by empty strings, followed by the ``input_cols`` arrays.
    It must return one array per new column.
    """
    passthrough_schema = df.drop("text", *input_cols).schema
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = passthrough_schema.names
    added_fields = to_arrow_schema(added_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            results = compute(
                batch["text"].fill_null(""), *(batch[name] for name in input_cols)
            )
            columns = {name: batch[name] for name in passthrough_cols}
            for field, values in zip(added_fields, results, strict=True):
                columns[field.name] = pa.array(values, field.type)
            yield pa.record_batch(columns)

    return df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *added_schema])
    )
