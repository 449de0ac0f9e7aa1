"""Cross-validation and hyperparameter tuning for the author model.

Spark ML's built-in tuners rank models by weighted F1 and discard predictions. These jobs use macro F1, refit the
vocabulary within each split, and fit models concurrently on a single materialized copy of the examples.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, lit, stddev_samp

from quillprint.concurrency import run_concurrently
from quillprint.models.logistic import SENTIMENT_AND_TFIDF, AuthorModel, ModelSettings
from quillprint.operators import evaluation
from quillprint.operators.splits import DEFAULT_SPLIT, SplitRule
from quillprint.operators.vocabulary import Vocabulary
from quillprint.sources.output import write_and_read, write_parquet
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

DEFAULT_GRID = tuple(
    ModelSettings(vocabulary_size=size, regularization=reg_param, max_passes=max_iter)
    for size, reg_param, max_iter in product((100, 300), (0.0001, 0.01), (10, 30))
)

# Fraction of the training split's buckets held out for validation during tuning.
VALIDATION_FRACTION = 0.2

_TRIALS_SCHEMA = "vocabulary_size int, regularization double, max_passes int, validation_f1 double, chosen boolean, test_f1 double"


def cross_validate(
    examples: DataFrame,
    output_dir: str,
    settings: ModelSettings = SENTIMENT_AND_TFIDF,
    n_folds: int = 5,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold predictions with their ``fold_no``.

    Also writes per-fold metrics to ``fold_scores``, and the mean, standard deviation, minimum and maximum of macro F1
    to ``summary``.
    """
    fold = split.draw() % n_folds

    def predict_fold(fold_no: int) -> DataFrame:
        model = AuthorModel.fit(examples.where(fold != fold_no), settings)
        held_out = examples.where(fold == fold_no)
        predicted = model.predict(held_out)
        if not model.authors:
            predicted = predicted.unionByName(
                held_out.select("review_id", "reviewer_id"), allowMissingColumns=True
            )
        return predicted.withColumn("fold_no", lit(fold_no))

    fold_dfs = run_concurrently(
        examples.sparkSession,
        *(partial(predict_fold, fold_no) for fold_no in range(n_folds)),
    )
    predictions = write_and_read(_union_all(fold_dfs), f"{output_dir}/predictions")
    scores = write_and_read(
        _compute_macro_scores(predictions, "fold_no"), f"{output_dir}/fold_scores"
    )
    summary = scores.agg(
        avg("macro_f1").alias("mean_f1"),
        stddev_samp("macro_f1").alias("stddev_f1"),
        F.min("macro_f1").alias("min_f1"),
        F.max("macro_f1").alias("max_f1"),
    )
    write_parquet(summary, f"{output_dir}/summary")
    return predictions


def tune_hyperparameters(
    examples: DataFrame,
    output_dir: str,
    grid: Sequence[ModelSettings] = DEFAULT_GRID,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Run a grid search on a validation set, then test and save the best model. Returns one row per trial.

    Ties favor the simpler model: smaller vocabulary, then stronger regularization, then fewer iterations. The result
    is empty if the fitting, validation or test set has no reviews.
    """
    spark = examples.sparkSession
    is_training = split.is_training()
    is_fitting = split.draw() < round(split.train_percent * (1 - VALIDATION_FRACTION))
    is_validation = is_training & ~is_fitting
    if not all(
        examples.agg(*map(count_if, (is_fitting, is_validation, ~is_training))).first()
    ):
        return create_local_df(spark, [], _TRIALS_SCHEMA)

    vocab_sizes = sorted({settings.vocabulary_size for settings in grid})
    largest_vocab = Vocabulary.fit(examples.where(is_fitting), vocab_sizes[-1])
    vectors = {
        size: materialize(largest_vocab.most_frequent(size).vectorize(examples))
        for size in vocab_sizes
    }

    def fit_model(settings: ModelSettings) -> AuthorModel:
        size = settings.vocabulary_size
        return AuthorModel.fit(
            vectors[size].where(is_fitting), settings, largest_vocab.most_frequent(size)
        )

    models = run_concurrently(
        spark, *(partial(fit_model, settings) for settings in grid)
    )

    def score_trials(
        trial_ids: Iterable[int], in_split: Column, split_name: str
    ) -> dict[int, float]:
        dfs = [
            _predict_for_trial(
                t, models[t], vectors[grid[t].vocabulary_size].where(in_split)
            )
            for t in trial_ids
        ]
        scores = _compute_macro_scores(
            write_and_read(_union_all(dfs), f"{output_dir}/{split_name}_predictions"),
            "trial",
        )
        # Round so that identical predictions tie regardless of floating-point summation order.
        return {row.trial: round(row.macro_f1, 13) for row in scores.collect()}

    validation_f1 = score_trials(range(len(grid)), is_validation, "validation")

    def ranking_key(trial: int) -> tuple:
        settings = grid[trial]
        return (
            -validation_f1[trial],
            settings.vocabulary_size,
            -settings.regularization,
            settings.max_passes,
        )

    best = min(validation_f1, key=ranking_key)
    test_f1, _ = run_concurrently(
        spark,
        lambda: score_trials([best], ~is_training, "test"),
        lambda: models[best].save(spark, f"{output_dir}/model"),
    )
    trial_rows = [
        (
            s.vocabulary_size,
            s.regularization,
            s.max_passes,
            validation_f1[trial],
            trial == best,
            test_f1.get(trial),
        )
        for trial, s in enumerate(grid)
    ]
    return write_and_read(
        create_local_df(spark, trial_rows, _TRIALS_SCHEMA).coalesce(1),
        f"{output_dir}/trials",
    )


def _predict_for_trial(
    trial: int, model: AuthorModel, examples: DataFrame
) -> DataFrame:
    """Return the model's predictions with columns for the trial number and hyperparameters."""
    param_names = ("vocabulary_size", "regularization", "max_passes")
    param_cols = {name: lit(getattr(model.settings, name)) for name in param_names}
    return model.predict(examples).withColumns({"trial": lit(trial), **param_cols})


def _compute_macro_scores(predictions: DataFrame, group_col: str) -> DataFrame:
    return evaluation.compute_macro_metrics(
        evaluation.count_outcomes_by_author(
            evaluation.to_evaluation_schema(predictions), group_col
        ),
        group_col,
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
