"""Selection of features whose score exceeds a threshold in at least one sparse vector.

A length-normalized score approaches its maximum only for a term that is rare in the corpus and makes up nearly an
entire review, so the threshold selects idiosyncratic words.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    zip_with,
)

from quillprint.functions.columns import string_array, string_literal
from quillprint.functions.numbers import exceeds_threshold
from quillprint.functions.text import feature_name
from quillprint.operators.joins import Measured
from quillprint.operators.terms import postings_with_length
from quillprint.operators.tfidf import plain_idf, explode_vectors

# The default threshold, and the number of reviews in the corpus that it was chosen for.
DEFAULT_THRESHOLD = 15.0
THRESHOLD_CORPUS_SIZE = 41_135_700


def scale_threshold(n_docs: int) -> float:
    """Scale the default threshold in proportion to ``ln(N / 2)``, the maximum score for a corpus of N documents."""
    return (
        DEFAULT_THRESHOLD
        * math.log(max(n_docs, 1) / 2)
        / math.log(THRESHOLD_CORPUS_SIZE / 2)
    )


def is_qualifying_entry(feature: Column, score: Column, threshold: float) -> Column:
    """Check whether an entry qualifies its feature. Underscore runs (separators and blanks, not words) never do."""
    return exceeds_threshold(score, threshold) & ~feature.contains("__")


def select_qualified_features(
    vectors: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the distinct ``feature`` names with a qualifying entry. Only qualifying entries are shuffled."""
    entries = explode_vectors(vectors)
    return (
        entries.where(is_qualifying_entry(col("feature"), col("score"), threshold))
        .select("feature")
        .distinct()
    )


def compute_qualified_feature_stats(
    vectors: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(feature, n_qualifying, n_vectors, max_score)`` for the qualified features."""
    per_feature = explode_vectors(vectors).groupBy("feature")
    return per_feature.agg(
        count_if(is_qualifying_entry(col("feature"), col("score"), threshold)).alias(
            "n_qualifying"
        ),
        count("*").alias("n_vectors"),
        F.max("score").alias("max_score"),
    ).where(col("n_qualifying") > 0)


def compute_qualified_term_stats(
    documents: DataFrame, n_docs: int, threshold: float
) -> DataFrame:
    """Return ``(term, df)`` for the terms that would qualify, using one aggregation and without scoring each posting.

    A term's IDF is constant across reviews, so its score is highest where its relative frequency is largest, or
    smallest if the IDF is negative.
    """
    relative_tf = col("n") / col("doc_len")
    per_term = postings_with_length(documents).groupBy("term")
    stats = per_term.agg(
        count("*").alias("df"),
        F.min(relative_tf).alias("least"),
        F.max(relative_tf).alias("most"),
    )
    idf = plain_idf(n_docs)
    max_score = greatest(col("least") * idf, col("most") * idf)
    return stats.where(
        is_qualifying_entry(feature_name(col("term")), max_score, threshold)
    ).select("term", "df")


def filter_vector_entries(vectors: DataFrame, features: DataFrame) -> DataFrame:
    """Keep only the entries listed in ``features``, a table of any size. Vectors with no matches are kept as empty."""
    entries = vectors.select(
        "review_id", posexplode_outer("scores").alias("position", "feature", "score")
    )
    flagged = Measured.of(features.withColumn("wanted", lit(True))).join_to(
        entries, ["feature"], "left"
    )
    filtered = flagged.where(col("wanted") | (coalesce("position", lit(0)) == 0))
    selected_entries = collect_list(when(col("wanted"), struct("feature", "score")))
    return filtered.groupBy("review_id").agg(
        map_from_entries(selected_entries).alias("scores")
    )


def to_dense_json_lines(
    vectors: DataFrame, features: Sequence[str], id_key: str
) -> DataFrame:
    """Serialize each vector to a JSON ``line`` with every feature (0.0 if missing), then the id under ``id_key``.

    The line is built from a single array, so the query plan size does not depend on the number of features.
    """
    # Map lookups are linear scans, so first filter the map, once per row, to the few requested entries.
    feature_literals = ", ".join(map(string_literal, features)) or "NULL"
    selected_scores = expr(
        f"array(map_filter(scores, (feature, score) -> feature IN ({feature_literals})))"
    )
    filtered = vectors.select(
        "review_id", explode_outer(selected_scores).alias("scores")
    )

    def format_field(name: Column, prefix: Column) -> Column:
        return concat(
            prefix, coalesce(try_element_at("scores", name).cast("string"), lit("0.0"))
        )

    fields = zip_with(
        string_array(features),
        string_array(f"{json.dumps(name)}:" for name in features),
        format_field,
    )
    id_field = concat(lit(f"{json.dumps(id_key)}:"), col("review_id").cast("string"))
    return filtered.select(
        concat(lit("{"), concat_ws(",", fields, id_field), lit("}")).alias("line")
    )
