"""Predefined analytical queries. Each takes ``(spark, data_dir)``, reads the tables there and returns a DataFrame.

Each module has a matching ``*_sql.py`` with an independent DuckDB SQL implementation; the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillprint.queries import (
    authors,
    cohort_text,
    corpus,
    evaluation,
    profiles,
    sentiment,
    vectors,
    warehouse,
)
