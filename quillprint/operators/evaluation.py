"""Evaluation metrics for author attribution: confusion counts, per-author F1 and macro F1.

Predictions have the columns ``true_author`` and ``guessed_author``, plus any grouping columns in ``group_cols``.
A null prediction counts as incorrect. Spark ML's multiclass F1 weights authors by support; macro F1 does not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, posexplode

from quillprint.functions.numbers import safe_divide


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct predictions with a known true author. Redelivered predictions are exact duplicates."""
    return predictions.where(col("true_author").isNotNull()).distinct()


def to_evaluation_schema(predictions: DataFrame) -> DataFrame:
    """Rename the output columns of this library's models to the names that this module expects."""
    return predictions.withColumnsRenamed(
        {"reviewer_id": "true_author", "predicted_author": "guessed_author"}
    )


def compute_confusion_counts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the non-zero cells of the confusion matrix, each with its share of the true author's reviews."""
    cells = predictions.groupBy(*group_cols, "true_author", "guessed_author").agg(
        count("*").alias("n_reviews")
    )
    author_total = F.sum("n_reviews").over(
        Window.partitionBy(*group_cols, "true_author")
    )
    return cells.withColumn("share", col("n_reviews") / author_total)


def count_outcomes_by_author(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_true``, ``n_guessed``, ``n_correct`` and ``n_failed`` for every true or predicted author.

    Each prediction is exploded into one row for its true author and one for its predicted author, so a single
    aggregation is enough and streaming DataFrames are supported.
    """
    exploded = predictions.select(
        *group_cols,
        (col("true_author") == col("guessed_author")).alias("is_correct"),
        posexplode(array("true_author", "guessed_author")).alias("role", "author"),
    ).where(col("author").isNotNull())
    is_true_author = col("role") == 0
    return exploded.groupBy(*group_cols, "author").agg(
        count_if(is_true_author).alias("n_true"),
        count_if(~is_true_author).alias("n_guessed"),
        count_if(is_true_author & col("is_correct")).alias("n_correct"),
        count_if(is_true_author & col("is_correct").isNull()).alias("n_failed"),
    )


def compute_author_metrics(outcome_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute precision, recall and F1 for every true author. Undefined metrics are 0."""
    n_true = col("n_true")
    n_predicted = col("n_guessed")
    n_correct = col("n_correct")
    return outcome_counts.where(n_true > 0).select(
        *group_cols,
        "author",
        n_true,
        n_predicted,
        n_correct,
        safe_divide(n_correct, n_predicted).alias("precision_score"),
        safe_divide(n_correct, n_true).alias("recall_score"),
        _f1(n_correct, n_true, n_predicted).alias("f1"),
    )


def compute_macro_metrics(outcome_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute totals, accuracy and ``macro_f1``, the unweighted mean of F1 over the true authors."""
    n_true = col("n_true")
    n_predicted = col("n_guessed")
    n_correct = col("n_correct")
    true_authors = outcome_counts.where(n_true > 0)
    return true_authors.groupBy(*group_cols).agg(
        F.sum(n_true).alias("n_reviews"),
        count("*").alias("n_authors"),
        F.sum(n_correct).alias("n_correct"),
        F.sum("n_failed").alias("n_failed"),
        avg(_f1(n_correct, n_true, n_predicted)).alias("macro_f1"),
        (F.sum(n_correct) / F.sum(n_true)).alias("accuracy"),
    )


def compare_models(predictions: DataFrame, baseline: str, challenger: str) -> DataFrame:
    """Compare the challenger with the baseline per author, on the reviews that both models scored.

    The result has ``author``, ``n_reviews``, ``n_gained``, ``n_lost``, ``f1_baseline`` and ``f1_challenger``.
    """

    def select_model(model_name: str, alias: str) -> DataFrame:
        model_predictions = predictions.where(col("model_name") == model_name)
        return model_predictions.select(
            "review_id", "true_author", col("guessed_author").alias(alias)
        )

    paired = select_model(baseline, "baseline").join(
        select_model(challenger, "challenger"), ["review_id", "true_author"]
    )
    exploded = paired.select(
        col("baseline").eqNullSafe(col("true_author")).alias("baseline_right"),
        col("challenger").eqNullSafe(col("true_author")).alias("challenger_right"),
        posexplode(array("true_author", "baseline", "challenger")).alias(
            "role", "author"
        ),
    )
    is_true, is_baseline_pred, is_challenger_pred = (
        col("role") == role for role in range(3)
    )
    baseline_correct = col("baseline_right")
    challenger_correct = col("challenger_right")
    n_true = count_if(is_true)
    comparison = exploded.groupBy("author").agg(
        n_true.alias("n_reviews"),
        count_if(is_true & challenger_correct & ~baseline_correct).alias("n_gained"),
        count_if(is_true & baseline_correct & ~challenger_correct).alias("n_lost"),
        _f1(
            count_if(is_true & baseline_correct), n_true, count_if(is_baseline_pred)
        ).alias("f1_baseline"),
        _f1(
            count_if(is_true & challenger_correct), n_true, count_if(is_challenger_pred)
        ).alias("f1_challenger"),
    )
    return comparison.where(col("n_reviews") > 0)


def _f1(n_correct: Column, n_true: Column, n_predicted: Column) -> Column:
    return safe_divide(2 * n_correct, n_true + n_predicted)
