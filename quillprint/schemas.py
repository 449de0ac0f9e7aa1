"""Schemas of the tables and files that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_VOTES = ArrayType(IntegerType())


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_feature_schema(stars: DataType) -> StructType:
    return _build_schema(
        review_id=_LONG,
        reviewer_id=_STRING,
        min_polarity=_DOUBLE,
        helpful_rate=_DOUBLE,
        avg_subjectivity=_DOUBLE,
        max_subjectivity=_DOUBLE,
        avg_polarity=_DOUBLE,
        stars=stars,
        magnitude_polarity=_DOUBLE,
        max_polarity=_DOUBLE,
        min_subjectivity=_DOUBLE,
        max_min_or_max_polarity=_DOUBLE,
    )


RAW_REVIEW = _build_schema(
    reviewer_id=_STRING,
    product_id=_STRING,
    reviewer_name=_STRING,
    helpful=_VOTES,
    review_text=_STRING,
    stars=_DOUBLE,
    summary=_STRING,
    unix_review_time=_LONG,
    review_time=_STRING,
)
REVIEWS = StructType([StructField("review_id", _LONG), *RAW_REVIEW.fields])
NUMBERED_REVIEW = _build_schema(
    review_id=_LONG,
    reviewer_id=_STRING,
    helpful=_VOTES,
    review_text=_STRING,
    stars=_DOUBLE,
)
REVIEW_EDITS = _build_schema(
    edit_id=_LONG,
    review_id=_LONG,
    reviewer_id=_STRING,
    helpful=_VOTES,
    review_text=_STRING,
    stars=_DOUBLE,
    withdrawn=_BOOLEAN,
    edited_at=_TIMESTAMP,
)

# Scoring passes the star rating through unchanged; the feature table only accepts integer ratings.
SCORED_REVIEW = _build_feature_schema(stars=_DOUBLE)
FEATURE_TABLE = _build_feature_schema(stars=_INT)
FEATURES = tuple(FEATURE_TABLE.names[2:])
SENTIMENT_FEATURES = tuple(
    name for name in FEATURES if name not in ("helpful_rate", "stars")
)

LINES = _build_schema(file_name=_STRING, line_no=_LONG, line=_STRING)
SERVICE_PREDICTIONS = _build_schema(
    review_id=_LONG,
    model_name=_STRING,
    true_author=_STRING,
    guessed_author=_STRING,
    scored_at=_TIMESTAMP,
)
LEXICON = _build_schema(
    word=_STRING, polarity=_DOUBLE, subjectivity=_DOUBLE, intensity=_DOUBLE
)
STOP_WORDS = _build_schema(word=_STRING, list_name=_STRING)
TERM_STATS = _build_schema(term=_STRING, total=_LONG, df=_LONG)

# Maps each column name to its JSON key in the raw dumps.
DUMP_KEYS = {
    "reviewer_id": "reviewerID",
    "product_id": "asin",
    "reviewer_name": "reviewerName",
    "helpful": "helpful",
    "review_text": "reviewText",
    "stars": "overall",
    "summary": "summary",
    "unix_review_time": "unixReviewTime",
    "review_time": "reviewTime",
}

# Maps column names to their keys in the JSON Lines files exchanged between jobs, where the two differ.
JSON_KEYS = {
    "review_id": "reviewId",
    "reviewer_id": "reviewerId",
    "review_text": "reviewText",
    "helpful_rate": "helpfulRate",
}
