"""Queries for feature selection on sparse input vectors."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators.feature_selection import compute_qualified_feature_stats
from quillprint.operators.quarantine import get_accepted_records, mark_superseded
from quillprint.operators.tfidf import explode_vectors
from quillprint.plans.vectors import write_restricted_vectors
from quillprint.queries.inputs import QueryInputs
from quillprint.sources.keyed_vectors import check_vector_lines, read_keyed_vectors
from quillprint.sources.workspace import materialize, new_scratch_path


def qualified_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that score above 15 in at least one vector, with qualifying and total vector counts.

    Returns ``(feature, n_qualifying, n_vectors, max_score)``. Invalid and superseded lines are excluded.
    """
    return compute_qualified_feature_stats(_read_vectors(spark, data_dir))


def restrict_to_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the vectors with only the qualified features and return the remaining entries.

    Returns ``(review_id, feature, score)``. A feature that qualifies in any vector is kept in all vectors.
    """
    output_path = new_scratch_path(spark, "restricted-vectors")
    write_restricted_vectors(_read_vectors(spark, data_dir), output_path)
    return explode_vectors(read_keyed_vectors(spark, output_path))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_lines = materialize(
        check_vector_lines(QueryInputs(spark, data_dir).lines("vector_lines")).drop(
            "line"
        )
    )
    return get_accepted_records(mark_superseded(validated_lines))
