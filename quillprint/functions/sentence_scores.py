"""Lexicon-based sentiment scoring of sentences, computed per row without a shuffle.

A word matches if it has a polarity in the lexicon. If the preceding word has an intensity, the match's polarity and
subjectivity are multiplied by it and clamped to their ranges. A negation before the match, or before its intensifier,
flips and halves the polarity. A sentence's scores are the means over its matches, or 0 if there are none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quillprint.functions.text import SENTENCE_END_PATTERN, SENTENCE_PADDING
from quillprint.functions.words import split_words

# Patterns for words and negations, and the multiplier applied to the polarity of a negated word.
WORD_PATTERN = r"[a-z]+(?:'[a-z]+)?"
NEGATION_PATTERN = r"^(no|not|never)$|n't$"
NEGATION_FACTOR = -0.5

SENTENCE_SCORES_TYPE = "struct<polarities:array<double>,subjectivities:array<double>>"


def sentence_scores(text: Column, lexicon: Broadcast[pa.Table]) -> Column:
    """Return a struct of ``polarities`` and ``subjectivities`` arrays, each with one element per sentence."""

    def score_sentences(texts: pa.Array) -> pa.Array:
        segments = pc.split_pattern(
            pc.replace_substring_regex(
                texts.fill_null(""), SENTENCE_END_PATTERN, "\\1\n"
            ),
            "\n",
        )
        is_sentence = pc.not_equal(
            pc.ascii_trim(segments.flatten(), SENTENCE_PADDING), ""
        )
        row_indices = pc.list_parent_indices(segments).filter(is_sentence)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        mean_scores = _compute_mean_scores(
            segments.flatten().filter(is_sentence), lexicon.value
        )
        score_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in mean_scores
        ]
        return pa.StructArray.from_arrays(
            score_arrays, ["polarities", "subjectivities"]
        )

    return arrow_udf(score_sentences, SENTENCE_SCORES_TYPE)(text)


def _compute_mean_scores(sentences: pa.Array, lexicon: pa.Table) -> list[np.ndarray]:
    """Return two arrays: the mean polarity and the mean subjectivity of each sentence."""
    sentence_ids, codes, distinct_words = split_words(sentences, _extract_words)
    entries = lexicon.take(pc.index_in(distinct_words, lexicon["word"]))
    matches = np.flatnonzero(entries["polarity"].is_valid().to_numpy()[codes])

    def is_preceded_by(word_mask: pa.Array, distance: int) -> np.ndarray:
        preceding = np.maximum(matches - distance, 0)
        return (
            (matches >= distance)
            & (sentence_ids[preceding] == sentence_ids[matches])
            & np.asarray(word_mask)[codes[preceding]]
        )

    def lookup_scores(column: str, positions: np.ndarray) -> np.ndarray:
        return entries[column].fill_null(0.0).to_numpy()[codes[positions]]

    is_negation = pc.match_substring_regex(distinct_words, NEGATION_PATTERN)
    is_intensified = is_preceded_by(entries["intensity"].is_valid(), 1)
    is_negated = is_preceded_by(is_negation, 1) | (
        is_intensified & is_preceded_by(is_negation, 2)
    )
    intensity = np.where(is_intensified, lookup_scores("intensity", matches - 1), 1.0)
    polarity = np.clip(
        lookup_scores("polarity", matches) * intensity, -1, 1
    ) * np.where(is_negated, NEGATION_FACTOR, 1.0)
    subjectivity = np.clip(lookup_scores("subjectivity", matches) * intensity, 0, 1)

    match_counts = np.maximum(
        np.bincount(sentence_ids[matches], minlength=len(sentences)), 1
    )
    return [
        np.bincount(sentence_ids[matches], values, len(sentences)) / match_counts
        for values in (polarity, subjectivity)
    ]


def _extract_words(chunks: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(chunks, f"({WORD_PATTERN})|[^a-z]+", "\\1 ")
