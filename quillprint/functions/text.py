"""Normalization, tokenization and sentence splitting for review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

FEATURE_PREFIX = "tfidf_"

# Placeholder tokens and the lowercase patterns they replace, in the order they are applied. Word boundaries are ASCII.
MASK_PATTERNS = {
    "moneyplaceholder": r"\$[0-9]+",
    "orderplaceholder": r"\b[0-9]+(st|nd|rd|th)\b",
    "yearplaceholder": r"\b1[0-9]{3}\b",
    "decadeplaceholder": r"\b[0-9]+s\b",
    "yearcountplaceholder": r"\b[0-9]+(yr|yrs|year|years)\b",
    "weekcountplaceholder": r"\b[0-9]+(w|wk|wks|week|weeks)\b",
    "monthscountplaceholder": r"\b[0-9]+(m|month|months)\b",
    "dayscountplaceholder": r"\b[0-9]+(d|day|days)\b",
    "weightplaceholder": r"\b[0-9]+(t|ton|tons|lb|pound|pounds|kg|g|gram|grams|oz)\b",
    "othercountsplaceholder": r"\b[0-9][A-z]+",
    "numberplaceholder": r"\b[0-9]+\b",
}

# Sentence-ending punctuation followed by whitespace, and the whitespace characters trimmed from each sentence.
SENTENCE_END_PATTERN = r"([.!?])[ \t\r]"
SENTENCE_PADDING = " \t\r"


def _to_java_pattern(placeholder: str) -> str:
    """Rewrite word boundaries as ASCII lookarounds, because Java's treat accented letters as word characters."""
    pattern = MASK_PATTERNS[placeholder]
    if pattern.startswith(r"\b"):
        pattern = r"(?<!\w)" + pattern.removeprefix(r"\b")
    return pattern.replace(r"\b", r"(?!\w)")


def has_digit(text: Column) -> Column:
    """Check whether the text contains a digit, which every mask pattern requires."""
    return text.rlike("[0-9]")


def apply_mask(text: Column, placeholder: str) -> Column:
    """Replace matches of ``MASK_PATTERNS[placeholder]`` in lowercase text with the placeholder."""
    return regexp_replace(text, _to_java_pattern(placeholder), placeholder)


def count_mask_matches(text: Column, placeholder: str) -> Column:
    """Count the replacements that ``apply_mask`` would make."""
    return regexp_count(text, lit(_to_java_pattern(placeholder)))


def normalize(text: Column) -> Column:
    """Lowercase the text, mask amounts and numbers, and replace every non-word character with a space.

    Mentioning prices or years is a useful authorship signal, but the specific values are not. Null is treated as empty.
    No mask pattern spans a space, so the eleven patterns are applied only to the few words that contain a digit.
    """

    def mask_word(word: Column) -> Column:
        masked = word
        for placeholder in MASK_PATTERNS:
            masked = apply_mask(masked, placeholder)
        return when(has_digit(word), masked).otherwise(word)

    lowercased = lower(coalesce(text, lit("")))
    masked_text = array_join(transform(split(lowercased, " "), mask_word), " ")
    return regexp_replace(
        when(has_digit(text), masked_text).otherwise(lowercased), r"[^\w ]", " "
    )


def tokenize(normalized_text: Column, min_length: int = 1) -> Column:
    """Split normalized text into tokens of at least ``min_length`` characters, preserving order."""
    return regexp_extract_all(normalized_text, lit(rf"\w{{{min_length},}}"), 0)


def feature_name(term: Column) -> Column:
    """Return the feature name for a term's TF-IDF score."""
    return concat(lit(FEATURE_PREFIX), term)


def sentences(text: Column) -> Column:
    """Split raw text into trimmed, non-empty sentences, preserving order.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by a space, tab or carriage return.
    """
    segments = split(regexp_replace(text, SENTENCE_END_PATTERN, "$1\n"), "\n")
    return array_remove(
        transform(segments, lambda segment: btrim(segment, lit(SENTENCE_PADDING))), ""
    )
