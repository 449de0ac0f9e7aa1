"""Tests that table size statistics are collected by the same Spark job that materializes the table."""

import uuid
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from quillprint.operators.joins import Measured, TermLookup


@contextmanager
def one_job(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def term_counts(spark):
    """Return a DataFrame with 100 rows of 50 bytes each, in three partitions."""
    return spark.range(100, numPartitions=3).selectExpr(
        "lpad(string(id), 2, '0') AS term", "id AS n"
    )


def test_sized_table_materializes_and_estimates_size_in_one_job(spark):
    with one_job(spark):
        sized_table = Measured.of(term_counts(spark))
    assert (sized_table.n_bytes, sized_table.table.count()) == (5000, 100)
    assert Measured.of(term_counts(spark).where("n < 0")).n_bytes is None
    assert Measured.of(term_counts(spark).limit(0)).n_bytes is None


def test_term_lookup_materializes_and_finds_hot_terms_in_one_job(spark):
    with one_job(spark):
        lookup = TermLookup.of(term_counts(spark), "n")
    assert (lookup.measured.n_bytes, lookup.hot_terms.count()) == (5000, 99)


def test_model_fitted_after_size_estimation_is_serializable(spark):
    training_df = spark.range(20).select(
        array_to_vector(array("id")).alias("features"),
        (col("id") >= 10).cast("int").alias("label"),
    )
    materialized_df = Measured.of(training_df).table
    assert (
        LogisticRegression(maxIter=3)
        .fit(materialized_df)
        .transform(materialized_df)
        .where("prediction = label")
        .count()
        == 20
    )
