"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
preserve the input columns. The first stage drops null and empty texts; the other stages pass them through. The
near-duplicate stage keeps one row from each set of duplicate rows. An empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quillprint.llm.decontamination import drop_contaminated
from quillprint.llm.documents import read_benchmark, read_documents
from quillprint.llm.encoding import encode
from quillprint.llm.line_dedup import drop_duplicate_lines
from quillprint.llm.near_duplicates import NearDedupConfig, drop_near_duplicates
from quillprint.llm.pieces import PieceModel
from quillprint.llm.quality import drop_low_quality
from quillprint.operators.partitioning import ensure_parallelism
from quillprint.sources.workspace import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(ensure_parallelism(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute ``n_chars``. Documents left empty are dropped."""
    return drop_duplicate_lines(ensure_parallelism(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(ensure_parallelism(docs), NearDedupConfig(percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(ensure_parallelism(docs), read_benchmark(spark, sf_dir))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, and decode them as a round-trip check."""
    return encode(ensure_parallelism(docs), PieceModel.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
