"""Overwrite a job's previous output without deleting unrelated files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quillprint.sources.filesystem import Folder

# Globs for all non-hidden entries, and for the part files and partition directories that Spark writes.
_VISIBLE_FILES_GLOB = "[!_.]*"
_SPARK_OUTPUT_GLOB = "{part-*,[!_.]*=*}"


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but Spark output, so that a mistyped path cannot wipe unrelated data."""
    folder = Folder(spark, path)
    if folder.is_file() or folder.count(_VISIBLE_FILES_GLOB) > folder.count(
        _SPARK_OUTPUT_GLOB
    ):
        raise FileExistsError(
            f"{path} holds something other than earlier output, so it is left alone"
        )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode after checking that the path is safe to overwrite."""
    check_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as Parquet, overwriting any previous output."""
    create_overwrite_writer(df, path).parquet(path, partitionBy=partition_by)


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame with ``write_parquet`` and read it back."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
