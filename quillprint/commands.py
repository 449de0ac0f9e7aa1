"""CLI commands for the Spark jobs. Each takes only paths and settings, loads its inputs and calls the library."""

import inspect
import textwrap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillprint import queries, schemas
from quillprint.functions.term_counts import TermRule
from quillprint.models.logistic import SENTIMENT_AND_TFIDF, ModelSettings
from quillprint.operators.cohort import (
    DEFAULT_COHORT,
    CohortRule,
    prepare_cohort_reviews,
)
from quillprint.operators.examples import from_wide_format
from quillprint.operators.feature_selection import DEFAULT_THRESHOLD
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.operators.sentiment import Lexicon
from quillprint.operators.splits import DEFAULT_SPLIT
from quillprint.operators.terms import cohort_term_rule, corpus_term_rule
from quillprint.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, Vocabulary
from quillprint.plans import (
    cohort,
    end_to_end,
    features,
    ingest,
    refresh,
    training,
    training_table,
    vectors,
)
from quillprint.plans.loading import load_json_files
from quillprint.plans.retraining import retrain
from quillprint.plans.screening import (
    DEFAULT_SCREENING_RULE,
    ScreeningRule,
    screen_reviews,
    train_screen,
)
from quillprint.sources.json_paths import read_paths_file
from quillprint.sources.output import write_parquet
from quillprint.sources.stored_table import VersionedTable
from quillprint.sources.workspace import materialize
from quillprint.streaming.attribution import start_attribution, start_quality_tracking
from quillprint.streaming.batches import read_parquet_stream
from quillprint.streaming.cohort import start_cohort_updates
from quillprint.streaming.features import start_scoring, start_term_stats
from quillprint.streaming.reviews import start_applying_edits, start_ingest

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def identify_authors(
    spark: SparkSession,
    dump: str,
    lexicon: str,
    stop_words: str,
    output: str,
    min_reviews: int = DEFAULT_COHORT.min_reviews,
    max_reviews: int = DEFAULT_COHORT.max_reviews,
    max_authors: int = DEFAULT_COHORT.max_authors,
) -> None:
    """Run or resume the end-to-end pipeline, from a raw dump to two evaluated author models."""
    cohort_config = CohortRule(min_reviews, max_reviews, max_authors)
    term_rule = _load_cohort_term_rule(spark, stop_words)
    end_to_end.identify_authors(
        spark, dump, _load_lexicon(spark, lexicon), term_rule, output, cohort_config
    ).show()


@command
def ingest_dump(
    spark: SparkSession, dump: str, output: str, strict: bool = False
) -> ingest.LineCounts:
    """Ingest a raw dump and assign review ids. Invalid lines are quarantined, or fail the job in strict mode."""
    return ingest.ingest_dump(spark, dump, output, strict)


@command
def append_delivery(spark: SparkSession, dump: str, table: str) -> ingest.LineCounts:
    """Append new dump files to a review table, skipping files that are already loaded."""
    return ingest.append_delivery(ingest.review_table(spark, table), dump)


@command
def extract_features(
    spark: SparkSession,
    ingested: str,
    lexicon: str,
    shared_folder: str,
    dataset: str = "review_features",
) -> str:
    """Compute and publish features for ingested reviews."""
    return features.extract_features(
        spark, ingested, _load_lexicon(spark, lexicon), shared_folder, dataset
    )


@command
def load_features(
    spark: SparkSession,
    files: str,
    table: str,
    quarantine: str,
    paths_file: str | None = None,
) -> None:
    """Upsert JSON feature files into the feature table by review id, and sort the table by author."""
    json_paths = (
        features.FEATURE_PATHS
        if paths_file is None
        else read_paths_file(spark, paths_file)
    )
    features.load_feature_files(
        features.feature_table(spark, table), files, quarantine, json_paths
    )


@command
def create_table(
    spark: SparkSession, table: str, columns: str, key: str | None = None
) -> None:
    """Create an empty versioned table for load-json."""
    VersionedTable.create(
        spark, table, StructType.fromDDL(columns), key.split(",") if key else []
    )


@command
def load_json(
    spark: SparkSession, files: str, paths_file: str, table: str, quarantine: str
) -> None:
    """Load JSON Lines into a versioned table, writing only the new rows: upsert if it has a key, otherwise append."""
    load_json_files(VersionedTable(spark, table), files, paths_file, quarantine)


@command
def build_cohort(
    spark: SparkSession,
    table: str,
    name: str,
    output: str,
    min_reviews: int = DEFAULT_COHORT.min_reviews,
    max_reviews: int = DEFAULT_COHORT.max_reviews,
    max_authors: int = DEFAULT_COHORT.max_authors,
) -> None:
    """Write the feature rows of the most prolific authors to a catalog table."""
    cohort_config = CohortRule(min_reviews, max_reviews, max_authors)
    cohort.create_cohort_table(
        VersionedTable(spark, table).read(), name, output, cohort_config
    )


@command
def export_cohort(spark: SparkSession, cohort_table: str, output: str) -> None:
    """Export the cohort table at the given path as a single CSV file."""
    cohort.export_cohort(
        spark.read.schema(schemas.FEATURE_TABLE).parquet(cohort_table), output
    )


@command
def build_training_table(
    spark: SparkSession,
    cohort_csv: str,
    reviews: str,
    stop_words: str,
    output: str,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> None:
    """Add TF-IDF columns to an exported cohort."""
    term_rule = _load_cohort_term_rule(spark, stop_words)
    training_table.write_training_table(
        cohort_csv, _read_reviews(spark, reviews), term_rule, output, vocabulary_size
    )


@command
def train(
    spark: SparkSession,
    training_data: str,
    output: str,
    without_tfidf: bool = False,
    regularization: float = SENTIMENT_AND_TFIDF.regularization,
    max_passes: int = SENTIMENT_AND_TFIDF.max_passes,
) -> str:
    """Train and evaluate an author model on the output of build-training-table."""
    training_df, vocabulary = training_table.read_training_table(spark, training_data)
    if without_tfidf:
        vocabulary = Vocabulary()
    settings = ModelSettings(
        schemas.FEATURES, len(vocabulary.entries), regularization, max_passes
    )
    training.train_and_evaluate(
        materialize(from_wide_format(training_df, vocabulary)),
        settings,
        output,
        vocabulary,
    )
    return f"macro F1: {training.read_macro_f1(spark, output)}"


@command
def train_text_model(
    spark: SparkSession, reviews: str, lexicon: str, stop_words: str, output: str
) -> None:
    """Train a text-only model on the cohort's training split."""
    train_df, _ = DEFAULT_SPLIT.divide(
        materialize(prepare_cohort_reviews(_read_reviews(spark, reviews)))
    )
    training.train_text_model(
        train_df,
        _load_lexicon(spark, lexicon),
        _load_cohort_term_rule(spark, stop_words),
        output,
    )


@command
def train_all_authors(
    spark: SparkSession, reviews: str, lexicon: str, stop_words: str, output: str
) -> None:
    """Train a text model on the training split of all authors with at least five reviews."""
    train_df, _ = DEFAULT_SPLIT.divide(
        prepare_cohort_reviews(_read_reviews(spark, reviews), training.ALL_AUTHORS)
    )
    training.train_all_authors_model(
        train_df,
        _load_lexicon(spark, lexicon),
        _load_cohort_term_rule(spark, stop_words),
        output,
    )


@command
def retrain_after_delivery(
    spark: SparkSession,
    dump: str,
    table: str,
    model: str,
    lexicon: str,
    stop_words: str,
) -> str:
    """Append a dump to a review table, retrain the cohort's text model, and promote the new one if it is better."""
    term_rule = _load_cohort_term_rule(spark, stop_words)
    result_row = retrain(
        ingest.review_table(spark, table),
        dump,
        model,
        _load_lexicon(spark, lexicon),
        term_rule,
    ).first()
    return (
        "the new model is in service"
        if result_row and result_row.promoted
        else "the current model stays in service"
    )


@command
def train_screening_model(
    spark: SparkSession,
    reviews: str,
    lexicon: str,
    stop_words: str,
    output: str,
    outsider_share: float = DEFAULT_SCREENING_RULE.outsider_share,
) -> None:
    """Train a cohort text model calibrated to the given false acceptance rate on reviews by non-cohort authors."""
    reviews_df = ensure_parallelism(_read_reviews(spark, reviews))
    term_rule = _load_cohort_term_rule(spark, stop_words)
    train_screen(
        reviews_df,
        _load_lexicon(spark, lexicon),
        term_rule,
        output,
        ScreeningRule(outsider_share),
    )


@command
def screen(
    spark: SparkSession, model: str, reviews: str, lexicon: str, output: str
) -> None:
    """Write each review's predicted cohort author and whether the screening model accepts the prediction."""
    write_parquet(
        screen_reviews(
            model,
            ensure_parallelism(_read_reviews(spark, reviews)),
            _load_lexicon(spark, lexicon),
        ),
        output,
    )


@command
def attribute(
    spark: SparkSession, model: str, reviews: str, lexicon: str, name: str, output: str
) -> None:
    """Predict each review's author with a saved text model and write the predictions to a catalog table."""
    training.score_reviews(
        model,
        ensure_parallelism(_read_reviews(spark, reviews)),
        _load_lexicon(spark, lexicon),
        name,
        output,
    )


@command
def build_vectors(
    spark: SparkSession, ingested: str, stop_words: str, output: str
) -> None:
    """Write a sparse TF-IDF vector for every ingested review."""
    vectors.write_corpus_vectors(
        spark, ingested, _load_corpus_term_rule(spark, stop_words), output
    )


@command
def restrict_vectors(
    spark: SparkSession, files: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Filter sparse vectors to the features that pass the threshold in at least one vector."""
    vectors_df = vectors.load_vectors(spark, files, f"{output}/quarantine")
    vectors.write_restricted_vectors(vectors_df, f"{output}/vectors", threshold)


@command
def build_dense_table(
    spark: SparkSession,
    files: str,
    name: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Load sparse vectors into a catalog table with one column per feature that passes the threshold in any vector."""
    vectors.load_dense_table(spark, files, name, output, threshold)


@command
def refresh_features(
    spark: SparkSession, reviews: str, edits: str, lexicon: str, table: str
) -> None:
    """Apply review edits to the feature table, first backfilling it from all reviews if it is new."""
    sentiment_lexicon = _load_lexicon(spark, lexicon)
    feature_table = refresh.store_features(
        _read_reviews(spark, reviews), sentiment_lexicon, table
    )
    refresh.refresh_features(
        feature_table,
        spark.read.schema(schemas.REVIEW_EDITS).parquet(edits),
        sentiment_lexicon,
    )


@command
def refresh_term_stats(
    spark: SparkSession, reviews: str, edits: str, stop_words: str, table: str
) -> None:
    """Apply review edits to the term statistics table, first backfilling it from all reviews if it is new."""
    reviews_df = _read_reviews(spark, reviews)
    term_rule = _load_corpus_term_rule(spark, stop_words)
    stats_table = refresh.store_term_stats(reviews_df, term_rule, table)
    refresh.update_term_stats(
        stats_table,
        reviews_df,
        spark.read.schema(schemas.REVIEW_EDITS).parquet(edits),
        term_rule,
    )


@command
def compact(spark: SparkSession, table: str) -> str:
    """Compact a versioned table by rewriting it with its merges applied, and list its unreferenced directories."""
    versioned_table = VersionedTable(spark, table)
    versioned_table.compact()
    return "\n".join(versioned_table.unused_folders())


@command
def watch_dumps(
    spark: SparkSession, dump: str, destination: str, interval: str | None = None
) -> None:
    """Ingest dump files as they arrive."""
    start_ingest(spark, dump, destination, interval).awaitTermination()


@command
def watch_edits(
    spark: SparkSession, inbox: str, table: str, interval: str | None = None
) -> None:
    """Apply a stream of edits to a review table."""
    start_applying_edits(
        read_parquet_stream(spark, inbox, schemas.REVIEW_EDITS), table, interval
    ).awaitTermination()


@command
def watch_features(
    spark: SparkSession,
    inbox: str,
    lexicon: str,
    table: str,
    interval: str | None = None,
) -> None:
    """Compute features for a stream of reviews and write them to the feature table."""
    start_scoring(
        _read_review_stream(spark, inbox),
        _load_lexicon(spark, lexicon),
        table,
        interval,
    ).awaitTermination()


@command
def watch_terms(
    spark: SparkSession,
    inbox: str,
    stop_words: str,
    table: str,
    interval: str | None = None,
) -> None:
    """Update term statistics from a stream of reviews."""
    term_rule = _load_corpus_term_rule(spark, stop_words)
    start_term_stats(
        _read_review_stream(spark, inbox), term_rule, table, interval
    ).awaitTermination()


@command
def watch_cohort(
    spark: SparkSession, inbox: str, destination: str, interval: str | None = None
) -> None:
    """Update author counts and the cohort from a stream of reviews."""
    start_cohort_updates(
        _read_review_stream(spark, inbox), destination, interval=interval
    ).awaitTermination()


@command
def watch_authors(
    spark: SparkSession,
    inbox: str,
    model: str,
    lexicon: str,
    table: str,
    interval: str | None = None,
) -> None:
    """Predict authors for a stream of reviews with a saved text model."""
    review_stream = _read_review_stream(spark, inbox)
    start_attribution(
        review_stream, model, _load_lexicon(spark, lexicon), table, interval
    ).awaitTermination()


@command
def watch_quality(
    spark: SparkSession, inbox: str, destination: str, interval: str | None = None
) -> None:
    """Track each model's daily macro F1 from a stream of predictions."""
    start_quality_tracking(
        read_parquet_stream(spark, inbox, schemas.SERVICE_PREDICTIONS),
        destination,
        interval,
    ).awaitTermination()


@command
def analyses(spark: SparkSession) -> str:
    """List the built-in analyses."""
    descriptions = {
        name: inspect.getdoc(query).replace("\n\n", "\n")
        for name, query in queries.by_name().items()
    }
    return "\n".join(
        f"{name}\n{textwrap.indent(text, '    ')}"
        for name, text in sorted(descriptions.items())
    )


@command
def analyse(
    spark: SparkSession, analysis: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in analysis on a directory of tables, and write the result as Parquet or show the first rows."""
    queries_by_name = queries.by_name()
    if analysis not in queries_by_name:
        raise SystemExit(
            f"there is no analysis {analysis!r}; the command 'analyses' lists them"
        )
    result_df = queries_by_name[analysis](spark, data_dir)
    if output is None:
        result_df.show()
    else:
        write_parquet(result_df, output)


def _read_reviews(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.NUMBERED_REVIEW).parquet(path)
    return ingest.read_numbered_reviews(spark, path)


def _read_review_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return read_parquet_stream(spark, inbox, schemas.NUMBERED_REVIEW)


def _load_lexicon(spark: SparkSession, path: str) -> Lexicon:
    return Lexicon.of(spark.read.schema(schemas.LEXICON).parquet(path))


def _load_cohort_term_rule(spark: SparkSession, stop_words: str) -> TermRule:
    return cohort_term_rule(spark.read.schema(schemas.STOP_WORDS).parquet(stop_words))


def _load_corpus_term_rule(spark: SparkSession, stop_words: str) -> TermRule:
    return corpus_term_rule(spark.read.schema(schemas.STOP_WORDS).parquet(stop_words))
