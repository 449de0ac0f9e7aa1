"""Read and write CSV files with headers, using options that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quillprint.sources.output import create_overwrite_writer

KEY_HEADER = "reviewid"

# RFC 4180 quoting with no whitespace trimming. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with a header, overwriting any previous output."""
    create_overwrite_writer(
        df.withColumnRenamed("review_id", KEY_HEADER), path
    ).options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on a header/schema mismatch or a malformed value.

    If no schema is given, it is inferred, which requires an extra pass over the data.
    """
    # Empty fields are parsed as nullValue. Its default is the empty string, which would also turn "" into null.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True, enforceSchema=False
    )
    if schema is not None:
        fields = [
            StructField(KEY_HEADER, f.dataType) if f.name == "review_id" else f
            for f in schema
        ]
        reader = reader.schema(StructType(fields))
    df = reader.csv(path, inferSchema=schema is None, mode="FAILFAST")
    return df.withColumnRenamed(KEY_HEADER, "review_id")
