"""Writing style profiles of the cohort's authors, computed as the centroids of their TF-IDF vectors.

The inputs are vectors from ``Vocabulary.vectorize``. The total size of the profiles is bounded by the number of cohort
authors times the vocabulary size, regardless of the number of reviews.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from quillprint.functions.numbers import safe_divide
from quillprint.functions.sparse import to_dense_matrix
from quillprint.operators.profiling import compute_author_moments
from quillprint.operators.vocabulary import Vocabulary, unpack_sparse_vectors

# Cosine similarities within this tolerance of the maximum count as ties.
TIE_TOLERANCE = 1e-12


def compute_normalized_profiles(vectors: DataFrame) -> DataFrame:
    """Return ``(reviewer_id, profile)``: the L2-normalized sum of each author's vectors, or zeros if the norm is 0."""
    scores_df = vectors.select(
        "reviewer_id",
        posexplode_outer(vector_to_array("tfidf")).alias("position", "score"),
    )
    sums_df = scores_df.groupBy("reviewer_id", "position").agg(
        F.sum("score").alias("total")
    )
    total = col("total")
    per_author_df = sums_df.groupBy("reviewer_id").agg(
        sort_array(
            collect_list(when(total.isNotNull(), struct("position", total)))
        ).alias("cells"),
        sqrt(F.sum(total * total)).alias("length"),
    )
    profile = transform("cells", lambda entry: safe_divide(entry.total, col("length")))
    return per_author_df.select("reviewer_id", profile.alias("profile"))


def find_signature_terms(
    vectors: DataFrame, vocabulary: Vocabulary, top_n: int = 10
) -> DataFrame:
    """Return each author's ``top_n`` features, ranked by how much their mean score exceeds the cohort mean."""
    nonzero_df = compute_author_moments(vectors, vector_to_array("tfidf")).where(
        col("highest") > 0
    )
    mean_diff = F.round(col("mean") - col("overall_mean"), 9)
    ranked_df = nonzero_df.select(
        "reviewer_id",
        row_number()
        .over(Window.partitionBy("reviewer_id").orderBy(mean_diff.desc(), "position"))
        .alias("place"),
        vocabulary.feature_of(col("position")).alias("feature"),
        col("mean").alias("author_mean"),
        col("overall_mean").alias("cohort_mean"),
    )
    return ranked_df.where(col("place") <= top_n)


def compute_profile_similarities(profiles: DataFrame) -> DataFrame:
    """Return the upper triangle of the author cosine similarity matrix as ``(author_a, author_b, similarity)``."""
    indexed_df = profiles.withColumn(
        "place", row_number().over(Window.orderBy("reviewer_id"))
    )
    left_df = indexed_df.select(
        col("reviewer_id").alias("author_a"), col("profile").alias("a"), "place"
    )
    prior_indices = explode(sequence(lit(0), col("place") - 1)).alias("place")
    right_df = indexed_df.select(
        col("reviewer_id").alias("author_b"), col("profile").alias("b"), prior_indices
    )
    cosine = least(_dot(col("a"), col("b")), lit(1.0))
    return left_df.join(right_df, "place").select(
        "author_a", "author_b", cosine.alias("similarity")
    )


def predict_nearest_profile(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace ``tfidf`` with the ``predicted_author`` and cosine ``similarity`` of the nearest profile.

    Ties are broken by the smallest author ID. A review that shares no feature with any profile gets a null author.
    """
    nonzero_profiles = sorted(row for row in profiles.collect() if any(row.profile))
    if not nonzero_profiles:
        no_match_cols = {
            "predicted_author": lit(None).cast("string"),
            "similarity": lit(0.0),
        }
        return vectors.drop("tfidf").withColumns(no_match_cols)
    authors = [row.reviewer_id for row in nonzero_profiles]
    matrix = np.array([row.profile for row in nonzero_profiles])

    def predict_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        cosines = to_dense_matrix(indices, values, matrix.shape[1]) @ matrix.T
        max_cosines = cosines.max(axis=1).clip(max=1.0)
        best_indices = pa.array(
            (cosines >= max_cosines[:, None] - TIE_TOLERANCE).argmax(axis=1),
            mask=max_cosines == 0,
        )
        return pa.StructArray.from_arrays(
            [pa.array(authors).take(best_indices), max_cosines], ["author", "cosine"]
        )

    prediction = arrow_udf(predict_batch, "struct<author:string,cosine:double>")(
        "indices", "values"
    )
    predictions_df = unpack_sparse_vectors(vectors).withColumn("match", prediction)
    output_cols = {
        "predicted_author": col("match.author"),
        "similarity": col("match.cosine"),
    }
    return predictions_df.withColumns(output_cols).drop("indices", "values", "match")


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
