"""Open-set attribution: reject a prediction when the author is probably an outsider (not in the cohort).

The model is trained with an extra class built from outsiders' reviews, so that generic text does not give any cohort
member a high probability. The confidence threshold is calibrated on held-out outsider reviews.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from quillprint.functions.term_counts import TermRule
from quillprint.models.logistic import TEXT_ONLY, AuthorModel, ModelSettings
from quillprint.operators.cohort import (
    DEFAULT_COHORT,
    CohortRule,
    count_reviews_by_author,
    select_authors,
)
from quillprint.operators.examples import build_examples
from quillprint.operators.numbering import with_row_index
from quillprint.operators.partitioning import get_parallelism
from quillprint.operators.sentiment import Lexicon
from quillprint.operators.splits import DEFAULT_SPLIT
from quillprint.plans.training import train_text_model
from quillprint.sources.filesystem import Folder
from quillprint.sources.workspace import materialize


@dataclass(frozen=True)
class ScreeningRule:
    """Configuration for training and calibrating the screening model.

    ``outsider_share`` is the maximum false acceptance rate on the outsiders' validation reviews. The outsider class is
    trained on at most ``max_outsider_examples`` reviews, sampled by a hash of the review ID.
    """

    outsider_share: float = 0.05
    fitting_percent: int = 56
    max_outsider_examples: int = 10_000
    cohort: CohortRule = DEFAULT_COHORT
    settings: ModelSettings = replace(TEXT_ONLY, regularization=0.01)

    def split_name(self) -> Column:
        """Return each review's split: ``fitting``, ``validation``, ``test``, or ``anonymous`` if it has no author."""
        return (
            when(isnull("reviewer_id"), "anonymous")
            .when(DEFAULT_SPLIT.draw() < self.fitting_percent, "fitting")
            .when(DEFAULT_SPLIT.is_training(), "validation")
            .otherwise("test")
        )


DEFAULT_SCREENING_RULE = ScreeningRule()


def train_screen(
    reviews: DataFrame,
    lexicon: Lexicon,
    term_rule: TermRule,
    model_path: str,
    rule: ScreeningRule = DEFAULT_SCREENING_RULE,
) -> None:
    """Train a text model on the cohort plus an outsider class, and save it with its confidence threshold."""
    spark = reviews.sparkSession
    member_ids = [
        row.reviewer_id
        for row in select_authors(
            count_reviews_by_author(reviews), rule.cohort
        ).collect()
    ]
    # This label sorts after every member ID, so it cannot collide with one.
    outsider_label = f"{max(member_ids, default='')} and anyone else"
    is_member = col("reviewer_id").isin(member_ids)
    train_df = reviews.where(rule.split_name() == "fitting")
    outsider_sample = (
        train_df.where(~is_member)
        .orderBy(xxhash64("review_id"))
        .limit(rule.max_outsider_examples)
    )
    examples = train_df.where(is_member).unionByName(
        outsider_sample.withColumn("reviewer_id", lit(outsider_label))
    )
    train_text_model(
        examples.repartition(get_parallelism(reviews), "review_id"),
        lexicon,
        term_rule,
        model_path,
        rule.settings,
    )

    calibration_df = reviews.where((rule.split_name() == "validation") & ~is_member)
    predictions = _predict_top_candidates(
        AuthorModel.load(spark, model_path), outsider_label, calibration_df, lexicon
    )
    threshold = _compute_confidence_threshold(
        materialize(predictions), rule.outsider_share
    )
    Folder(spark, model_path).write_json(
        "screen.json", {"outsider": outsider_label, "threshold": threshold}
    )


def screen_reviews(model_path: str, reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(review_id, reviewer_id, candidate, confidence, accepted)`` using a model saved by ``train_screen``."""
    spark = reviews.sparkSession
    metadata = Folder(spark, model_path).read_json("screen.json")
    is_accepted = (
        lit(True)
        if metadata["threshold"] is None
        else col("confidence") > metadata["threshold"]
    )
    predictions = _predict_top_candidates(
        AuthorModel.load(spark, model_path), metadata["outsider"], reviews, lexicon
    )
    return predictions.withColumn("accepted", is_accepted)


def _predict_top_candidates(
    model: AuthorModel, outsider_label: str, reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    predictions = model.predict(
        build_examples(reviews, lexicon, TermRule()), never=outsider_label
    )
    return predictions.withColumnsRenamed(
        {"predicted_author": "candidate", "probability": "confidence"}
    )


def _compute_confidence_threshold(
    outsider_predictions: DataFrame, max_accept_rate: float
) -> float | None:
    """Return the confidence exceeded by at most ``max_accept_rate`` of the rows, or None if all may be accepted."""
    n_allowed = math.floor(
        outsider_predictions.count() * Fraction(str(max_accept_rate))
    )
    keyed = outsider_predictions.select(
        "confidence", struct(-col("confidence"), "review_id").alias("surest_first")
    )
    cutoff_row = (
        with_row_index(keyed, "surest_first", "place")
        .where(col("place") == n_allowed)
        .first()
    )
    return cutoff_row.confidence if cutoff_row else None
