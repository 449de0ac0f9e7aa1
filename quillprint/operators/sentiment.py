"""Lexicon-based sentence sentiment scoring and aggregated per-review features."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    size,
    transform,
)

from quillprint import schemas
from quillprint.functions.numbers import (
    COMPARISON_TOLERANCE,
    helpful_rate,
    running_extreme,
    snap_to_zero,
)
from quillprint.functions.sentence_scores import sentence_scores
from quillprint.functions.text import sentences


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of ``(word, polarity, subjectivity, intensity)`` whose size is independent of the data volume."""

    table: DataFrame
    entries: Broadcast[pa.Table]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a lexicon, broadcasting the table once for reuse by all scoring calls."""
        return cls(df, df.sparkSession.sparkContext.broadcast(df.toArrow()))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the arrays ``polarities`` and ``subjectivities``, with one element per sentence of ``review_text``."""
        scored_df = reviews.withColumn(
            "scores", sentence_scores(col("review_text"), self.entries)
        )
        return scored_df.select("*", "scores.*").drop("scores")


def explode_sentences(reviews: DataFrame) -> DataFrame:
    """Return ``(review_id, sentence_no, sentence)`` for every sentence, numbered from 0 in text order."""
    return reviews.select(
        "review_id",
        posexplode(sentences(col("review_text"))).alias("sentence_no", "sentence"),
    )


def compute_sentence_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(review_id, sentence_no, polarity, subjectivity)`` for every sentence."""
    pairs = posexplode(arrays_zip("polarities", "subjectivities")).alias(
        "sentence_no", "pair"
    )
    exploded_df = (
        lexicon.score(reviews)
        .select("review_id", pairs)
        .select("review_id", "sentence_no", "pair.*")
    )
    return exploded_df.toDF("review_id", "sentence_no", "polarity", "subjectivity")


def with_review_features(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``helpful_rate`` and the eight sentiment features, which are all 0 for a review without sentences."""
    zero = lit(0.0)
    features = {
        "helpful_rate": helpful_rate(col("helpful")),
        "max_min_or_max_polarity": running_extreme(col("polarities")),
    }
    derived = {"magnitude_polarity": F.abs("max_min_or_max_polarity")}
    for name, array_col in (
        ("polarity", "polarities"),
        ("subjectivity", "subjectivities"),
    ):
        features[f"min_{name}"] = coalesce(array_min(array_col), zero)
        features[f"max_{name}"] = coalesce(array_max(array_col), zero)
        features[f"avg_{name}"] = aggregate(
            array_col, zero, lambda acc, x: acc + x
        ) / greatest(size(array_col), lit(1))
        derived[f"avg_{name}"] = snap_to_zero(col(f"avg_{name}"))
    return (
        lexicon.score(reviews)
        .withColumns(features)
        .withColumns(derived)
        .drop("polarities", "subjectivities")
    )


def compute_review_features(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one feature row per review: ID, author, helpful rate, stars and the eight sentiment features."""
    return with_review_features(reviews, lexicon).select(*schemas.SCORED_REVIEW.names)


def find_strongest_polarity(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find each review's first sentence of maximum absolute polarity, and flag mismatches with ``running_extreme``."""
    magnitudes = transform("polarities", lambda polarity: F.abs(polarity))
    position = (array_position(magnitudes, array_max(magnitudes)) - 1).cast("int")
    scored_df = lexicon.score(reviews).withColumn("sentence_no", position)
    extreme = coalesce(get("polarities", col("sentence_no")), lit(0.0))
    return scored_df.select(
        "review_id",
        "sentence_no",
        extreme.alias("extreme_polarity"),
        F.abs(extreme).alias("magnitude"),
        (
            F.abs(extreme - running_extreme(col("polarities"))) > COMPARISON_TOLERANCE
        ).alias("differs"),
    )
