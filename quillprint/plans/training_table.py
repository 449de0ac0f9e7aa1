"""Read and write training data: the wide table of features and TF-IDF scores, and the train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from quillprint.functions.term_counts import TermRule
from quillprint.operators.examples import to_wide_format
from quillprint.operators.joins import broadcast_if_small
from quillprint.operators.partitioning import get_parallelism
from quillprint.operators.splits import DEFAULT_SPLIT, SplitRule, with_split
from quillprint.operators.terms import with_terms
from quillprint.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, Vocabulary
from quillprint.schemas import SCORED_REVIEW
from quillprint.sources.csv_files import read_csv, write_csv
from quillprint.sources.output import write_and_read
from quillprint.sources.workspace import materialize


def write_training_table(
    cohort_csv: str,
    reviews: DataFrame,
    term_rule: TermRule,
    output_dir: str,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> Vocabulary:
    """Add TF-IDF columns to an exported cohort, joining to ``reviews`` on ``review_id`` for the text.

    Writes CSV files sorted by ID to ``<output_dir>/table`` and saves the fitted vocabulary in ``output_dir``. Reviews
    are filtered by ID during the scan, so only the cohort's texts are shuffled.
    """
    spark = reviews.sparkSession
    n_partitions = get_parallelism(reviews)
    cohort = read_csv(spark, cohort_csv, SCORED_REVIEW)
    cohort_ids = broadcast_if_small(cohort.select("review_id"))
    texts = reviews.select("review_id", "review_text").join(
        cohort_ids, "review_id", "semi"
    )
    cohort_with_text = cohort.repartition(n_partitions, "review_id").join(
        texts, "review_id", "left"
    )
    examples = materialize(with_terms(cohort_with_text, term_rule).drop("review_text"))

    vocabulary = Vocabulary.fit(examples, vocabulary_size)
    sorted_examples = examples.repartitionByRange(
        n_partitions, "review_id"
    ).sortWithinPartitions("review_id")
    write_csv(
        to_wide_format(vocabulary.vectorize(sorted_examples), vocabulary),
        f"{output_dir}/table",
    )
    vocabulary.save(spark, output_dir)
    return vocabulary


def read_training_table(spark: SparkSession, path: str) -> tuple[DataFrame, Vocabulary]:
    """Read the wide table written by ``write_training_table`` and the vocabulary for its TF-IDF columns."""
    vocabulary = Vocabulary.load(spark, path)
    schema = StructType(
        [
            *SCORED_REVIEW,
            *(StructField(name, DoubleType()) for name in vocabulary.features),
        ]
    )
    return read_csv(spark, f"{path}/table", schema), vocabulary


def write_splits(
    df: DataFrame, output_dir: str, split: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Write rows to the Parquet partitions ``split_name=train`` and ``split_name=test``, and read both back."""
    return write_and_read(with_split(df, split), output_dir, partition_by="split_name")
