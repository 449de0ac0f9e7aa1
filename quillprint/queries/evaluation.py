"""Queries that evaluate an external attribution service's predictions against the true authors."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import evaluation
from quillprint.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted author. Failed predictions are counted in separate cells.

    Returns ``(model_name, true_author, guessed_author, n_reviews, share)`` for the non-empty cells.
    """
    return evaluation.compute_confusion_counts(
        _read_predictions(spark, data_dir), "model_name"
    )


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and true author.

    Returns ``(model_name, author, n_true, n_guessed, n_correct, precision_score, recall_score, f1)``.
    """
    return evaluation.compute_author_metrics(
        _compute_author_counts(spark, data_dir), "model_name"
    )


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and macro F1. Macro F1 is the primary metric and weights all authors equally.

    Returns ``(model_name, n_reviews, n_authors, macro_f1, accuracy)``.
    """
    return evaluation.compute_macro_metrics(
        _compute_author_counts(spark, data_dir), "model_name"
    ).drop("n_correct", "n_failed")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment + TF-IDF model with the sentiment-only baseline per author, on reviews scored by both.

    Returns ``(author, n_reviews, n_gained, n_lost, f1_sentiment, f1_tfidf)``.
    """
    comparison = evaluation.compare_models(
        _read_predictions(spark, data_dir),
        baseline="sentiment",
        challenger="sentiment_tfidf",
    )
    return comparison.withColumnsRenamed(
        {"f1_baseline": "f1_sentiment", "f1_challenger": "f1_tfidf"}
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.deduplicate_predictions(
        read_table(spark, data_dir, "service_guesses").drop("scored_at")
    )


def _compute_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_outcomes_by_author(
        _read_predictions(spark, data_dir), "model_name"
    )
