"""Per-row term counting without a shuffle.

Spark has no expression that counts the occurrences of each array element, so using built-ins means exploding every
token, shuffling and grouping by review. Counting within the Arrow batch avoids the shuffle and is several times faster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quillprint.functions.text import MASK_PATTERNS
from quillprint.functions.words import Words, split_words


@dataclass(frozen=True)
class TermRule:
    """Stop-word and minimum-length filters that select terms from normalized tokens."""

    stop_words: tuple[str, ...] = ()
    min_length: int = 1


def term_counts(text: Column, rule: TermRule) -> Column:
    """Return an array with one ``(term, n)`` entry per distinct term in the raw text, or an empty array for null."""

    def count_terms(texts: pa.Array) -> pa.Array:
        row_indices, codes, terms = extract_term_occurrences(texts, rule)
        stride = max(len(terms), 1)
        row_term_keys, counts = np.unique(
            row_indices * stride + codes, return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [terms.take(row_term_keys % stride), pa.array(counts)], ["term", "n"]
        )
        offsets = np.searchsorted(row_term_keys, np.arange(len(texts) + 1) * stride)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    return arrow_udf(count_terms, "array<struct<term:string,n:bigint>>")(text)


def extract_term_occurrences(texts: pa.Array, rule: TermRule) -> Words:
    """Tokenize a batch of raw texts and return every token occurrence that passes the term filters."""
    tokens = split_words(texts, _normalize_chunks)
    is_stop_word = pc.is_in(tokens.distinct, pa.array(rule.stop_words, pa.string()))
    return tokens.where(
        pc.and_not(
            pc.greater_equal(pc.binary_length(tokens.distinct), rule.min_length),
            is_stop_word,
        )
    )


def _normalize_chunks(chunks: pa.Array) -> pa.Array:
    """Apply the Arrow equivalent of ``text.normalize`` to chunks that are already lowercased."""
    for placeholder, pattern in MASK_PATTERNS.items():
        chunks = pc.replace_substring_regex(chunks, pattern, placeholder)
    return pc.replace_substring_regex(chunks, r"\W", " ")
