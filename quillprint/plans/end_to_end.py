"""End-to-end pipeline from a raw dump to two evaluated author models, with and without TF-IDF features."""

import hashlib
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_distinct, count_if, xxhash64

from quillprint.concurrency import run_concurrently
from quillprint.functions.term_counts import TermRule
from quillprint.models.logistic import SENTIMENT_AND_TFIDF, SENTIMENT_ONLY
from quillprint.operators.cohort import DEFAULT_COHORT, CohortRule
from quillprint.operators.examples import from_wide_format
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.operators.sentiment import Lexicon
from quillprint.operators.splits import DEFAULT_SPLIT, SplitRule
from quillprint.operators.vocabulary import Vocabulary
from quillprint.plans.cohort import export_cohort, create_cohort_table
from quillprint.plans.features import (
    extract_features,
    feature_table,
    load_feature_files,
)
from quillprint.plans.ingest import ingest_dump, read_numbered_reviews
from quillprint.plans.stages import run_once
from quillprint.plans.training import read_macro_f1, train_and_evaluate
from quillprint.plans.training_table import read_training_table, write_training_table
from quillprint.schemas import FEATURE_TABLE, SCORED_REVIEW
from quillprint.sources.catalog import table_name
from quillprint.sources.csv_files import read_csv
from quillprint.sources.filesystem import Folder
from quillprint.sources.tables import create_local_df
from quillprint.sources.workspace import materialize

MODELS = {"sentiment": SENTIMENT_ONLY, "sentiment_tfidf": SENTIMENT_AND_TFIDF}

_REPORT = "model_name string, n_features int, n_authors bigint, n_train bigint, n_test bigint, macro_f1 double"


class ReconciliationError(RuntimeError):
    """Raised when row counts do not match between two stages."""


def identify_authors(
    spark: SparkSession,
    dump: str,
    lexicon: Lexicon,
    terms: TermRule,
    output: str,
    cohort: CohortRule = DEFAULT_COHORT,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Run all stages and return one row per model with its counts and test score, also saved to ``report.json``.

    Each stage writes its output and quarantined records under ``output`` and reconciles its row count with the
    previous stage. Rerunning with the same ``output`` resumes after the last completed stage, or starts over if the
    dump files, lexicon or configuration have changed. Reviews and features grow with the dump, so they are stored as
    gzipped JSON lines.
    """
    run = _PipelineRun(spark, dump, lexicon, terms, output, cohort, split)
    counts, upstream_id = {}, run.fingerprint()
    for job in (run.ingest, run.score, run.load, run.select, run.export, run.add_tfidf):
        upstream_id, stage_counts = run_once(
            run.folder, job.__name__, upstream_id, partial(job, counts)
        )
        counts |= stage_counts

    fit_jobs = [
        partial(
            run_once, run.folder, f"train_{name}", upstream_id, partial(run.train, name)
        )
        for name in MODELS
    ]
    sizes = {name: counts[name] for name in ("n_authors", "n_train", "n_test")}
    report = [
        {
            "model_name": name,
            "n_features": result.facts["n_features"],
            **sizes,
            "macro_f1": result.facts["macro_f1"],
        }
        for name, result in zip(MODELS, run_concurrently(spark, *fit_jobs), strict=True)
    ]
    run.folder.write_json("report.json", {"models": report, "counts": counts})
    return create_local_df(spark, [tuple(row.values()) for row in report], _REPORT)


@dataclass(frozen=True)
class _PipelineRun:
    """The pipeline stages. Each reads upstream output from storage, takes the counts so far and returns its own."""

    spark: SparkSession
    dump: str
    lexicon: Lexicon
    terms: TermRule
    output: str
    cohort: CohortRule
    split: SplitRule

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.output)

    def fingerprint(self) -> str:
        listing = (
            self.spark.read.format("binaryFile")
            .load(self.dump)
            .select("path", "length", "modificationTime")
        )
        hashes = listing.select(xxhash64("*").alias("hash")).union(
            self.lexicon.table.select(xxhash64("*"))
        )
        input_hash = hashes.agg(bit_xor("hash")).first()[0]
        config = (
            sorted(self.terms.stop_words),
            self.terms.min_length,
            self.cohort,
            self.split,
        )
        return hashlib.sha256(repr((input_hash, config)).encode()).hexdigest()

    def ingest(self, _: dict) -> dict:
        counts = ingest_dump(
            self.spark, self.dump, self.folder / "ingest", compressed=True
        )
        n_written = self._count_lines("ingest/reviews", "ingest/quarantine")
        _reconcile_counts("reviews and quarantined lines", n_written, counts.n_lines)
        return {"n_lines": counts.n_lines, "n_reviews": counts.n_accepted}

    def score(self, counts: dict) -> dict:
        reviews_path = self.folder / "ingest/reviews"
        extract_features(
            self.spark,
            reviews_path,
            self.lexicon,
            self.output,
            "features",
            compressed=True,
        )
        _reconcile_counts(
            "scored reviews", self._count_lines("features"), counts["n_reviews"]
        )
        return {}

    def load(self, counts: dict) -> dict:
        table = feature_table(self.spark, self.folder / "feature_table")
        if table.version > 0:
            table.replace(table.read().limit(0))
        load_feature_files(
            table, self.folder / "features", self.folder / "feature_quarantine"
        )
        n_loaded, n_rejected = run_concurrently(
            self.spark,
            table.read().count,
            lambda: self._count_lines("feature_quarantine"),
        )
        _reconcile_counts(
            "loaded and quarantined feature rows",
            n_loaded + n_rejected,
            counts["n_reviews"],
        )
        return {"n_loaded": n_loaded}

    def select(self, _: dict) -> dict:
        features = feature_table(self.spark, self.folder / "feature_table").read()
        path = self.folder / "cohort"
        cohort = create_cohort_table(
            features, table_name("cohort", path), path, self.cohort
        )
        counts = cohort.agg(
            count("*").alias("n_cohort"),
            count_distinct("reviewer_id").alias("n_authors"),
            count_if(self.split.is_training()).alias("n_train"),
            count_if(~self.split.is_training()).alias("n_test"),
        )
        return counts.first().asDict()

    def export(self, counts: dict) -> dict:
        export_cohort(
            self.spark.read.schema(FEATURE_TABLE).parquet(self.folder / "cohort"),
            self.folder / "cohort_csv",
        )
        _reconcile_counts(
            "exported cohort rows", self._exported_cohort().count(), counts["n_cohort"]
        )
        return {}

    def add_tfidf(self, counts: dict) -> dict:
        reviews = read_numbered_reviews(self.spark, self.folder / "ingest/reviews")
        write_training_table(
            self.folder / "cohort_csv", reviews, self.terms, self.folder / "training"
        )
        table, _ = read_training_table(self.spark, self.folder / "training")
        _reconcile_counts("training rows", table.count(), counts["n_cohort"])
        return {}

    def train(self, model_name: str) -> dict:
        settings = MODELS[model_name]
        model_path = self.folder / f"models/{model_name}"
        if settings.vocabulary_size == 0:
            examples = ensure_parallelism(self._exported_cohort())
            vocabulary = Vocabulary()
        else:
            table, vocabulary = read_training_table(
                self.spark, self.folder / "training"
            )
            examples = from_wide_format(table, vocabulary)
        train_and_evaluate(
            materialize(examples), settings, model_path, vocabulary, self.split
        )
        n_features = len(settings.features) + len(vocabulary.entries)
        return {
            "n_features": n_features,
            "macro_f1": read_macro_f1(self.spark, model_path),
        }

    def _exported_cohort(self) -> DataFrame:
        return read_csv(self.spark, self.folder / "cohort_csv", SCORED_REVIEW)

    def _count_lines(self, *subdirs: str) -> int:
        return self.spark.read.text(
            [self.folder / subdir for subdir in subdirs]
        ).count()


def _reconcile_counts(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise ReconciliationError(f"expected {expected} {description}, found {actual}")
