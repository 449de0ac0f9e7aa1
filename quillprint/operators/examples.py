"""Training data for the author models: the cohort's reviews as documents, feature rows or a wide table."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, posexplode

from quillprint.functions.columns import to_double_array, quoted, string_array
from quillprint.functions.term_counts import TermRule
from quillprint.operators.cohort import (
    DEFAULT_COHORT,
    CohortRule,
    prepare_cohort_reviews,
)
from quillprint.operators.sentiment import (
    Lexicon,
    compute_review_features,
    with_review_features,
)
from quillprint.operators.terms import with_terms
from quillprint.operators.vocabulary import Vocabulary
from quillprint.schemas import FEATURES, SCORED_REVIEW
from quillprint.sources.workspace import materialize


def cohort_documents(
    reviews: DataFrame, term_rule: TermRule, cohort: CohortRule = DEFAULT_COHORT
) -> DataFrame:
    """Materialize the cohort's ``(review_id, reviewer_id, terms)`` so that fitting and scoring share one scan."""
    cohort_reviews = prepare_cohort_reviews(
        reviews.select("review_id", "reviewer_id", "review_text"), cohort
    )
    return materialize(with_terms(cohort_reviews, term_rule).drop("review_text"))


def compute_cohort_features(
    reviews: DataFrame, lexicon: Lexicon, cohort: CohortRule = DEFAULT_COHORT
) -> DataFrame:
    """Compute the cohort's feature rows. The cohort filter is applied first, so no other reviews are scored."""
    return compute_review_features(prepare_cohort_reviews(reviews, cohort), lexicon)


def build_examples(
    reviews: DataFrame, lexicon: Lexicon, term_rule: TermRule
) -> DataFrame:
    """Build one example per review, consisting of its feature row and ``terms``."""
    return with_terms(with_review_features(reviews, lexicon), term_rule).select(
        *SCORED_REVIEW.names, "terms"
    )


def build_cohort_examples(
    reviews: DataFrame,
    lexicon: Lexicon,
    term_rule: TermRule,
    cohort: CohortRule = DEFAULT_COHORT,
) -> DataFrame:
    """Build the cohort's examples and materialize them for reuse across training passes."""
    return materialize(
        build_examples(prepare_cohort_reviews(reviews, cohort), lexicon, term_rule)
    )


def assemble_feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Concatenate the given features and the ``tfidf`` scores of a vectorised example into one array."""
    return concat(to_double_array(features), vector_to_array("tfidf"))


def to_wide_format(vectors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``tfidf`` with one column per vocabulary feature."""
    other_cols = [quoted(name) for name in vectors.columns if name != "tfidf"]
    feature_exprs = [
        f"tfidf[{index}] AS {quoted(name)}"
        for index, name in enumerate(vocabulary.features)
    ]
    return vectors.withColumn("tfidf", vector_to_array("tfidf")).selectExpr(
        *other_cols, *feature_exprs
    )


def from_wide_format(wide_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Convert the wide training table back to feature rows with a ``tfidf`` vector."""
    return wide_df.select(
        *SCORED_REVIEW.names,
        array_to_vector(to_double_array(vocabulary.features)).alias("tfidf"),
    )


def unpivot(wide_df: DataFrame, id_cols: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot the non-id columns of a wide numeric table into ``(*id_cols, column_no, feature, value_col)``."""
    features = [name for name in wide_df.columns if name not in id_cols]
    exploded = wide_df.select(
        *id_cols, posexplode(to_double_array(features)).alias("position", value_col)
    )
    position = col("position")
    col_indices = expr(
        f"CAST(array({', '.join(str(wide_df.columns.index(f)) for f in features)}) AS array<int>)"
    )
    return exploded.select(
        *id_cols,
        col_indices[position].alias("column_no"),
        string_array(features)[position].alias("feature"),
        value_col,
    )
