"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample. The phrase count, multiplied by
the bits needed to encode an offset into that sample, estimates the cross entropy. The lowest-cost language is selected.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from quillprint.llm import batches

UNDETERMINED = "und"

# These bytes never occur in UTF-8. The separator stops phrases from spanning excerpts; padding fills short segments.
_SEPARATOR, _PADDING = 0xFF, 0xFE

_SLOTS_PER_EXCERPT = 4
_SEGMENT_BYTES = 256
_WARMUP_BYTES = 32
_CACHED_TABLE_BYTES = 192 * 2**20
_AUTOMATA_SCHEMA = "lang string, n_bytes bigint, origins array<bigint>, labels array<bigint>, targets array<bigint>"


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample. Documents, and one excerpt from each, are sampled by a hash of the text.

    If the total across languages reaches ``max_excerpts``, that limit is divided equally among them.
    """

    excerpts_per_language: int = 256
    excerpt_chars: int = 256
    max_excerpts: int = 16_384


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model with one suffix automaton per language, each stored as a row of a DataFrame that can be saved and loaded."""

    automata: DataFrame

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> Self:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicates count once."""
        text = make_valid_utf8("text")
        text_hash = xxhash64("text")
        start = (
            pmod(
                text_hash, greatest(length("text") - config.excerpt_chars + 1, lit(1))
            ).cast("int")
            + 1
        )
        excerpts = labelled_df.where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        ).select(
            col("lang").cast("string"),
            text_hash.alias("draw"),
            substring(text, start, config.excerpt_chars).alias("text"),
        )
        # Pre-aggregate to one excerpt per language and hash bucket to bound the size of each window partition.
        bucket = pmod("draw", _SLOTS_PER_EXCERPT * config.excerpts_per_language)
        candidates = excerpts.groupBy("lang", bucket).agg(
            F.min(struct("draw", "text")).alias("first")
        )
        rank = (
            row_number()
            .over(Window.partitionBy("lang").orderBy("first.draw"))
            .alias("place")
        )
        selected = candidates.select("lang", "first.text", rank).where(
            col("place") <= config.excerpts_per_language
        )
        sample = selected.orderBy("place", "lang").limit(config.max_excerpts)
        return cls(sample.groupBy("lang").applyInArrow(_fit_language, _AUTOMATA_SCHEMA))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every input row, including duplicates.

        The prediction uses only ``text``, which is never truncated. The score, from 0 to 1, is the relative cost margin
        over the second-best language. Ties resolve to the alphabetically first language, with score 0. Null texts and
        texts without letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if the model is empty.
        """
        parser = _CrossParser(self.automata.toArrow().sort_by("lang"))
        texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
        return batches.map_text_batches(
            texts,
            parser.identify,
            "lang_pred string, score double, bits_per_byte double",
        )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. The paths from state 0 are exactly the substrings of ``sample``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _fit_language(excerpts: pa.Table) -> pa.Table:
    sample = bytes([_SEPARATOR]).join(
        sorted(text.encode() for text in pc.utf8_lower(excerpts["text"]).to_pylist())
    )
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(build_suffix_automaton(sample))
        for edge in outgoing.items()
    ]
    columns = dict(
        zip(("origins", "labels", "targets"), zip(*edges, strict=True), strict=True)
    )
    return pa.Table.from_pylist(
        [{"lang": excerpts["lang"][0].as_py(), "n_bytes": len(sample), **columns}]
    )


class _PhraseCounter:
    """A dense transition table. Each entry is twice the next state's row offset, plus 1 if a new phrase starts."""

    def __init__(self, origins: np.ndarray, labels: np.ndarray, targets: np.ndarray):
        alphabet = np.append(np.unique(labels), _PADDING)
        self.columns = np.zeros(256, np.uint8)
        self.columns[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        restart_row = np.ones(width, np.int32)
        restart_row[self.columns[labels[origins == 0]]] = (
            2 * width * targets[origins == 0] + 1
        )
        self.table = np.tile(restart_row, (targets.max() + 1, 1))
        self.table[origins, self.columns[labels]] = 2 * width * targets + (origins == 0)
        self.table[:, -1] = 2 * width * np.arange(len(self.table))

    def count(self, segments: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each segment, with the same result as parsing each text sequentially.

        All segments are parsed in one vectorized pass from speculative start states; mispredicted ones are reparsed.
        """
        symbols = self.columns[segments]
        start_states = np.full(len(is_continuation), -1, np.int32)
        n_phrases = np.zeros(len(is_continuation), np.int32)
        end_states, _ = self._parse(
            symbols[-_WARMUP_BYTES:], np.zeros_like(start_states)
        )
        while True:
            expected_states = np.where(is_continuation, np.roll(end_states, 1), 0)
            stale = np.flatnonzero(expected_states != start_states)
            if not len(stale):
                return n_phrases
            start_states[stale] = expected_states[stale]
            end_states[stale], n_phrases[stale] = self._parse(
                symbols.take(stale, axis=1), start_states[stale]
            )

    def _parse(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros_like(states)
        for symbol_row in symbols:
            entries = self.table.take(states + symbol_row)
            n_phrases += entries & 1
            states = entries >> 1
        return states, n_phrases


class _CrossParser:
    """A parser that is serialized to tasks with the automata's edge lists and caches dense tables up to a size limit."""

    def __init__(self, automata: pa.Table):
        self.automata = automata
        self.counters: dict[int, _PhraseCounter] = {}

    def identify(self, texts: pa.Array) -> tuple:
        n_languages = len(self.automata)
        if not n_languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        data, offsets = batches.to_bytes(pc.utf8_lower(texts))
        sizes = np.diff(offsets)
        segments, segment_offsets = _split_into_segments(data, sizes)
        is_continuation = batches.word_positions(segment_offsets) > 0
        costs = np.empty((n_languages, len(texts)))
        for lang_index, n_bytes in enumerate(self.automata["n_bytes"].to_pylist()):
            n_phrases = batches.segment_sums(
                self._counter(lang_index).count(segments, is_continuation),
                segment_offsets,
            )
            costs[lang_index] = (
                np.maximum(n_phrases, 1)
                * math.log2(n_bytes + 256)
                / np.maximum(sizes, 1)
            )

        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        sorted_costs = np.sort(costs, axis=0)
        scores = (
            1 - sorted_costs[0] / sorted_costs[1]
            if n_languages > 1
            else np.ones(len(texts))
        )
        predictions = self.automata["lang"].combine_chunks().take(costs.argmin(axis=0))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            scores * has_letter,
            pa.array(sorted_costs[0], mask=~has_letter),
        )

    def _counter(self, lang_index: int) -> _PhraseCounter:
        if lang_index in self.counters:
            return self.counters[lang_index]
        edges = (
            self.automata[name][lang_index].values.to_numpy()
            for name in ("origins", "labels", "targets")
        )
        counter = _PhraseCounter(*edges)
        if (
            sum(cached.table.nbytes for cached in (*self.counters.values(), counter))
            <= _CACHED_TABLE_BYTES
        ):
            self.counters[lang_index] = counter
        return counter


def _split_into_segments(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded text segment per column, and the column offsets of each text."""
    n_segments = -(-sizes // _SEGMENT_BYTES)
    run_lengths = np.column_stack([sizes, n_segments * _SEGMENT_BYTES - sizes]).ravel()
    is_text = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    padded = np.full(len(is_text), _PADDING, np.uint8)
    padded[is_text] = data
    return np.ascontiguousarray(
        padded.reshape(-1, _SEGMENT_BYTES).T
    ), batches.sizes_to_offsets(n_segments)
