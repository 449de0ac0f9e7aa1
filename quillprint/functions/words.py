"""Batch tokenization with Arrow for the two hot paths: term counts and sentence sentiment.

Regular expressions dominate the cost of both. A batch has far fewer distinct tokens than total tokens, so the tokens
are dictionary-encoded, the patterns run on the dictionary only, and the results are gathered by index.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The only two non-ASCII characters whose lowercase form contains an ASCII letter: dotted capital I and the Kelvin sign.
_NON_ASCII_LOWERCASE_MAP = {"\u0130": "i\u0307", "\u212a": "k"}


class Words(NamedTuple):
    """Dictionary-encoded tokens of a batch, in order: token ``i`` is ``distinct[codes[i]]``, from row ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def where(self, dictionary_mask: pa.BooleanArray) -> "Words":
        """Filter the token occurrences using a boolean mask over ``distinct``."""
        token_mask = dictionary_mask.to_numpy(zero_copy_only=False)[self.codes]
        return Words(self.rows[token_mask], self.codes[token_mask], self.distinct)


def split_words(texts: pa.Array, normalize_fn: Callable[[pa.Array], pa.Array]) -> Words:
    """Split texts on whitespace; ``normalize_fn`` converts the lowercased chunks to space-separated ASCII words."""
    chunks = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded_chunks = chunks.flatten().dictionary_encode()
    lowercased = pc.ascii_lower(encoded_chunks.dictionary)
    for upper, lower in _NON_ASCII_LOWERCASE_MAP.items():
        lowercased = pc.replace_substring(lowercased, upper, lower)

    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalize_fn(lowercased))
    )
    encoded_words = words.flatten().dictionary_encode()
    codes = pa.ListArray.from_arrays(words.offsets, encoded_words.indices).take(
        encoded_chunks.indices
    )
    row_indices = pc.list_parent_indices(chunks).take(pc.list_parent_indices(codes))
    tokens = Words(
        row_indices.to_numpy(), codes.flatten().to_numpy(), encoded_words.dictionary
    )
    return tokens.where(pc.not_equal(tokens.distinct, ""))
