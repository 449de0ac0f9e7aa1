"""Retrain the cohort's text model on a new batch of reviews and promote it only if it outperforms the current one."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quillprint.functions.term_counts import TermRule
from quillprint.models.logistic import AuthorModel
from quillprint.models.service import in_service, promote
from quillprint.operators.cohort import (
    DEFAULT_COHORT,
    CohortRule,
    prepare_cohort_reviews,
)
from quillprint.operators.evaluation import (
    count_outcomes_by_author,
    compute_macro_metrics,
)
from quillprint.operators.examples import build_examples
from quillprint.operators.sentiment import Lexicon
from quillprint.operators.splits import DEFAULT_SPLIT
from quillprint.plans.ingest import append_delivery, came_with
from quillprint.plans.training import train_text_model
from quillprint.sources.filesystem import Folder
from quillprint.sources.output import write_and_read
from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.workspace import materialize

MIN_F1_IMPROVEMENT = 1e-9


def retrain(
    table: VersionedTable,
    dump_path: str,
    model_path: str,
    lexicon: Lexicon,
    term_rule: TermRule,
    cohort: CohortRule = DEFAULT_COHORT,
) -> DataFrame:
    """Append a dump idempotently, train a challenger on the new cohort, and promote it if it beats the champion.

    Both models are evaluated on the new cohort's test set. Neither was trained on it, because a review's split is
    determined by its ID. The challenger, the predictions and ``decision.json`` are saved under
    ``<model_path>/successors``. Returns ``(review_id, reviewer_id, delivered, current_guess, new_guess, promoted)``.
    """
    spark = table.spark
    challenger_subdir = f"successors/{uuid.uuid4().hex}"
    challenger_dir = Folder(spark, f"{model_path}/{challenger_subdir}")
    champion = AuthorModel.load(spark, in_service(spark, model_path))
    append_delivery(table, dump_path)
    train_df, test_df = DEFAULT_SPLIT.divide(
        materialize(prepare_cohort_reviews(table.read(), cohort))
    )
    train_text_model(
        train_df, lexicon, term_rule, challenger_dir.location, champion.settings
    )

    examples = materialize(build_examples(test_df, lexicon, term_rule))
    predictions = examples.select(
        "review_id", "reviewer_id", came_with(table, dump_path).alias("delivered")
    )
    models = {
        "current_guess": champion,
        "new_guess": AuthorModel.load(spark, challenger_dir.location),
    }
    for name, model in models.items():
        model_predictions = model.predict(examples).select(
            "review_id", col("predicted_author").alias(name)
        )
        predictions = predictions.join(model_predictions, "review_id", "left")
    predictions = write_and_read(predictions, challenger_dir / "guesses")

    unpivoted = predictions.unpivot(
        col("reviewer_id").alias("true_author"), list(models), "rival", "guessed_author"
    )
    scores = dict(
        compute_macro_metrics(count_outcomes_by_author(unpivoted, "rival"), "rival")
        .select("rival", "macro_f1")
        .collect()
    )
    current_f1, new_f1 = (scores.get(name) for name in models)
    promoted = bool(scores) and new_f1 - current_f1 > MIN_F1_IMPROVEMENT
    challenger_dir.write_json(
        "decision.json",
        {"current_f1": current_f1, "new_f1": new_f1, "promoted": promoted},
    )
    if promoted:
        promote(spark, model_path, challenger_subdir)
    return predictions.withColumn("promoted", lit(promoted))
