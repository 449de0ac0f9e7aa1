"""Queries for sentence splitting, sentiment scoring and sentiment-based review features."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import sentiment
from quillprint.operators.profiling import summarize_sentiment_by_stars
from quillprint.plans.refresh import refresh_features, store_features
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.workspace import new_scratch_path


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's raw text into numbered sentences.

    Returns ``(review_id, sentence_no, sentence)``. Abbreviations are not handled specially.
    """
    return sentiment.explode_sentences(QueryInputs(spark, data_dir).texts())


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon-based polarity and subjectivity for each sentence, applying intensifiers and negation.

    Returns ``(review_id, sentence_no, polarity, subjectivity)``. Both scores are 0 if no word matches the lexicon.
    """
    inputs = QueryInputs(spark, data_dir)
    return sentiment.compute_sentence_sentiment(inputs.texts(), inputs.lexicon())


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's features: star rating, helpful rate and eight sentence sentiment statistics.

    Returns the columns of ``schemas.SCORED_REVIEW``.
    """
    inputs = QueryInputs(spark, data_dir)
    return sentiment.compute_review_features(inputs.texts(), inputs.lexicon())


def extreme_polarity_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each review's sentence polarity with the largest absolute value.

    Returns ``(review_id, sentence_no, extreme_polarity, magnitude, differs)``. ``differs`` flags reviews where the
    order-dependent ``max_min_or_max_polarity`` feature has a different value.
    """
    inputs = QueryInputs(spark, data_dir)
    return sentiment.find_strongest_polarity(inputs.texts(), inputs.lexicon())


def sentiment_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by star rating. If polarity does not increase with the rating, the lexicon is a poor fit.

    Returns ``(stars, n_reviews, n_positive, n_negative, mean_polarity, mean_subjectivity)``.
    """
    return summarize_sentiment_by_stars(review_features(spark, data_dir))


def refresh_edited_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply review edits to the stored features, rescoring only the edited reviews.

    Returns the columns of ``schemas.SCORED_REVIEW`` for every review that is not withdrawn.
    """
    inputs = QueryInputs(spark, data_dir)
    lexicon = inputs.lexicon()
    table = store_features(
        inputs.table("reviews"), lexicon, new_scratch_path(spark, "review-features")
    )
    refresh_features(table, inputs.table("review_edits"), lexicon)
    return table.read()
