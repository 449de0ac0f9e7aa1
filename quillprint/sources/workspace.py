"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quillprint-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of numeric aggregates over all rows, without an extra job."""
    observation_name = f"totals_{uuid.uuid4().hex}"
    observed_df = df.observe(
        observation_name,
        *(metric.alias(f"total_{i}") for i, metric in enumerate(metrics)),
    )
    materialized_df = materialize(observed_df)
    # Avoid ``Observation``: in Spark 4.1 it makes the session unserializable, and with it any fitted logistic model.
    metrics_row = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, [metrics_row.get(i) for i in range(len(metrics))]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, so downstream steps get column pruning and predicate pushdown.

    The write's shuffle files are not needed afterwards, so shuffle cleanup is enabled to release them immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
    return spark.read.schema(df.schema).parquet(path)
