"""Write the cohort's feature rows to a catalog table and export them as CSV."""

from pyspark.sql import DataFrame

from quillprint.operators.cohort import DEFAULT_COHORT, CohortRule, filter_to_cohort
from quillprint.operators.partitioning import sort_by_author
from quillprint.schemas import FEATURE_TABLE
from quillprint.sources.catalog import create_table, fill_table
from quillprint.sources.csv_files import write_csv


def create_cohort_table(
    features: DataFrame, name: str, path: str, config: CohortRule = DEFAULT_COHORT
) -> DataFrame:
    """Create and return the catalog table ``name``, populated with the cohort's feature rows sorted by author."""
    spark = features.sparkSession
    create_table(spark, name, FEATURE_TABLE, path)
    fill_table(
        sort_by_author(filter_to_cohort(features.select(*FEATURE_TABLE.names), config)),
        name,
    )
    return spark.table(name)


def export_cohort(cohort: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a cohort's feature rows as CSV with a header, overwriting any previous export.

    A single file is convenient for spreadsheets and hosted ML services, and the cohort config bounds its size. Only
    the final write runs in a single task. Use ``single_file=False`` for a cohort with no author limit.
    """
    write_csv(cohort.repartition(1) if single_file else cohort, path)
