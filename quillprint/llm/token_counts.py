"""Token counts for a corpus, computed without materializing the tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from quillprint.llm.batches import map_text_batches
from quillprint.llm.lattice import TrieLattice
from quillprint.llm.pieces import PieceModel


def count_tokens(
    docs: DataFrame, model: PieceModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates.

    Each task builds a trie from the distinct pre-tokens in a few megabytes of text, computes forward scores once per
    shared prefix, and sums the counts at the terminal nodes. There is no shuffle, so frequent words cannot cause skew.

    Counts match SentencePiece, excluding BOS and EOS tokens, for texts of any length. Null and empty texts have
    0 bytes and tokens. Ties are broken in favour of the longer final piece. Other columns are ignored.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    texts = docs.select(
        *keep_cols, n_bytes.alias("n_bytes"), model.prepared(col("text")).alias("text")
    )
    return map_text_batches(
        texts,
        lambda batch: [TrieLattice(model, batch).token_counts()],
        "n_tokens bigint",
    )


def aggregate_token_counts(
    docs: DataFrame, model: PieceModel, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents, bytes and tokens per group, for planning a training mixture. Null keys form their own group."""
    totals = (
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return count_tokens(docs, model, group_cols).groupBy(*group_cols).agg(*totals)
