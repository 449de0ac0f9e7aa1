"""Streaming author attribution and daily model quality tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quillprint.models.logistic import AuthorModel
from quillprint.models.service import in_service
from quillprint.operators.evaluation import (
    count_outcomes_by_author,
    compute_macro_metrics,
)
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.operators.sentiment import Lexicon
from quillprint.plans.training import attribute, read_training_ids
from quillprint.schemas import NUMBERED_REVIEW
from quillprint.sources.stored_table import VersionedTable
from quillprint.streaming.batches import BatchCommitTracker, start, start_stateful_query

_DAILY_KEY_COLUMNS = ["model_name", "scored_on"]
_PREDICTIONS_SCHEMA = (
    "review_id bigint, reviewer_id string, predicted_author string, probability double"
)
_AUTHOR_COUNTS_SCHEMA = (
    "model_name string, scored_on date, author string, n_true bigint, n_guessed bigint, n_correct bigint, "
    "n_failed bigint"
)
_DAILY_SCORES_SCHEMA = "model_name string, scored_on date, n_reviews bigint, n_correct bigint, n_failed bigint, macro_f1 double"


def open_prediction_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create the prediction table that ``start_attribution`` appends to."""
    return VersionedTable.create(
        spark, path, StructType.fromDDL(_PREDICTIONS_SCHEMA), ["review_id"]
    )


def start_attribution(
    reviews_df: DataFrame,
    model_path: str,
    lexicon: Lexicon,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append predictions from the cohort's deployed text model for incoming reviews not in its training set."""
    spark = reviews_df.sparkSession
    deployed_path = in_service(spark, model_path)
    model = AuthorModel.load(spark, deployed_path)
    training_ids_df = read_training_ids(spark, deployed_path)

    def predict_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_prediction_table(spark, path)
        tracker = BatchCommitTracker("attribution", batch_id)
        if tracker.is_due(table):
            unseen_df = ensure_parallelism(batch_df).join(
                training_ids_df, "review_id", "anti"
            )
            table.append(attribute(model, unseen_df, lexicon), **tracker.notes)

    return start(
        reviews_df.select(*NUMBERED_REVIEW.names),
        predict_batch,
        f"{path}/_checkpoint",
        interval,
    )


def open_daily_score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create the daily score table that ``start_quality_tracking`` maintains under ``path``."""
    return VersionedTable.create(
        spark,
        f"{path}/daily_scores",
        StructType.fromDDL(_DAILY_SCORES_SCHEMA),
        _DAILY_KEY_COLUMNS,
    )


def start_quality_tracking(
    predictions_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's daily macro F1 from predictions that may be duplicated or arrive arbitrarily late.

    Unbounded lateness rules out a watermark, so the deduplication state retains every prediction key. Each micro-batch
    upserts the counts of the affected authors and then recomputes the scores of the affected days.
    """
    spark = predictions_df.sparkSession
    deduplicated_df = predictions_df.where(
        col("true_author").isNotNull()
    ).dropDuplicates(["review_id", "model_name"])
    running_counts_df = count_outcomes_by_author(
        deduplicated_df.withColumn("scored_on", col("scored_at").cast("date")),
        *_DAILY_KEY_COLUMNS,
    )

    def update_daily_scores(updates_df: DataFrame, batch_id: int) -> None:
        counts_table = VersionedTable.create(
            spark,
            f"{path}/tallies",
            StructType.fromDDL(_AUTHOR_COUNTS_SCHEMA),
            [*_DAILY_KEY_COLUMNS, "author"],
        )
        scores_table = open_daily_score_table(spark, path)
        tracker = BatchCommitTracker("quality", batch_id)
        if tracker.is_due(counts_table):
            counts_table.merge(updates_df, **tracker.notes)
        if tracker.is_due(scores_table):
            affected_counts_df = counts_table.read().join(
                updates_df.select(*_DAILY_KEY_COLUMNS).distinct(),
                _DAILY_KEY_COLUMNS,
                "semi",
            )
            scores_table.merge(
                compute_macro_metrics(affected_counts_df, *_DAILY_KEY_COLUMNS),
                **tracker.notes,
            )

    return start_stateful_query(
        running_counts_df, update_daily_scores, f"{path}/_checkpoint", interval
    )
