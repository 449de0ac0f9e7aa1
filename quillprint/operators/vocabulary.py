"""A fixed-size vocabulary with smoothed IDF weights, fitted once and applied to any reviews without a shuffle."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    count,
    desc,
    flatten,
    inline,
    transform,
    unwrap_udt,
)

from quillprint.functions.columns import string_array
from quillprint.functions.text import FEATURE_PREFIX
from quillprint.operators.terms import term_stats
from quillprint.operators.tfidf import smoothed_idf
from quillprint.sources.filesystem import Folder
from quillprint.sources.tables import create_local_df

DEFAULT_VOCABULARY_SIZE = 100

_FILE_NAME = "vocabulary.json"


class VocabularyEntry(NamedTuple):
    """A term with its total count, document frequency and IDF weight."""

    term: str
    total: int
    df: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary entries sorted by term. An entry's position is its feature index."""

    entries: tuple[VocabularyEntry, ...] = ()

    @classmethod
    def fit(cls, documents: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE) -> Self:
        """Select the ``size`` most frequent terms, breaking ties by ascending term. Empty documents count towards N."""
        if size == 0:
            return cls()
        n_docs = documents.agg(count("*")).scalar()
        stats = term_stats(documents).withColumn("idf", smoothed_idf(n_docs))
        top_terms = stats.orderBy(desc("total"), "term").limit(size).collect()
        return cls(tuple(sorted(VocabularyEntry(*row) for row in top_terms)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a vocabulary from a directory written by ``save``."""
        return cls(
            tuple(
                VocabularyEntry(**entry)
                for entry in Folder(spark, path).read_json(_FILE_NAME)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms and weights to a directory as JSON."""
        Folder(spark, path).write_json(
            _FILE_NAME, [entry._asdict() for entry in self.entries]
        )

    @property
    def terms(self) -> list[str]:
        """The terms, ordered by feature index."""
        return [entry.term for entry in self.entries]

    @property
    def features(self) -> list[str]:
        """The feature names, ordered by feature index."""
        return [FEATURE_PREFIX + entry.term for entry in self.entries]

    def most_frequent(self, size: int) -> Self:
        """Return the vocabulary that ``fit`` would produce for a smaller size, without rescanning the documents."""
        by_count = sorted(self.entries, key=lambda entry: (-entry.total, entry.term))
        return type(self)(tuple(sorted(by_count[:size])))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``(term, feature_no, total, df, idf)``."""
        rows = [
            (entry.term, index, entry.total, entry.df, entry.idf)
            for index, entry in enumerate(self.entries)
        ]
        return create_local_df(
            spark,
            rows,
            "term string, feature_no int, total bigint, df bigint, idf double",
        )

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``tfidf``, an L2-normalized Spark ML vector.

        Documents that contain no vocabulary terms get a zero vector.
        """
        if not self.entries:
            return documents.withColumn(
                "tfidf", array_to_vector(array().cast("array<double>"))
            ).drop("terms")
        tokens = flatten(
            transform(
                "terms", lambda entry: array_repeat(entry.term, entry.n.cast("int"))
            )
        )
        idf = Vectors.dense([entry.idf for entry in self.entries])
        transformed = documents.withColumn("terms", tokens)
        for stage in (
            CountVectorizerModel.from_vocabulary(
                self.terms, inputCol="terms", outputCol="term_counts"
            ),
            ElementwiseProduct(
                scalingVec=idf, inputCol="term_counts", outputCol="term_weights"
            ),
            Normalizer(p=2.0, inputCol="term_weights", outputCol="tfidf"),
        ):
            transformed = stage.transform(transformed)
        return transformed.drop("terms", "term_counts", "term_weights")

    def feature_of(self, feature_index: Column) -> Column:
        """Look up the feature name for a feature index."""
        return string_array(self.features)[feature_index]

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return ``(review_id, feature, score)`` for the non-zero entries of each document's vector."""
        vectors = unpack_sparse_vectors(self.vectorize(documents))
        entries = vectors.select(
            "review_id",
            inline(arrays_zip("indices", "values")).alias("feature_no", "score"),
        )
        return entries.select(
            "review_id", self.feature_of(col("feature_no")).alias("feature"), "score"
        )


def unpack_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Replace the ``tfidf`` column from ``Vocabulary.vectorize`` with the array columns ``indices`` and ``values``."""
    unwrapped = unwrap_udt("tfidf")
    return vectors.withColumns(
        {"indices": unwrapped["indices"], "values": unwrapped["values"]}
    ).drop("tfidf")
