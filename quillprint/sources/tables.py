"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint import schemas

TABLE_SCHEMAS = {
    "reviews": schemas.REVIEWS,
    "review_edits": schemas.REVIEW_EDITS,
    "stored_features": schemas.FEATURE_TABLE,
    "service_guesses": schemas.SERVICE_PREDICTIONS,
    "dump_lines": schemas.LINES,
    "feature_lines": schemas.LINES,
    "vector_lines": schemas.LINES,
    "lexicon": schemas.LEXICON,
    "stop_words": schemas.STOP_WORDS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow makes it a local relation that needs no Spark tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
