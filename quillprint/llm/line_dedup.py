"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Identical lines map to one graph node. Each node gets a MinHash signature of its character shingles, and nodes that
share an LSH band are compared by exact Jaccard similarity. The first line of each connected component, in corpus
order, is kept. Candidate generation uses 64-bit hashes; line text is read again only for the candidates.
"""

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quillprint.llm.components import ConnectedComponents
from quillprint.llm.documents import doc_key, join_to_documents
from quillprint.llm.expressions import let_bind, wrapping_integers
from quillprint.llm.linking import cluster_by_similarity
from quillprint.operators.joins import Measured, broadcast_if_small
from quillprint.operators.partitioning import estimate_task_count
from quillprint.sources.workspace import materialize_as_parquet

_BLANKS = " \t\r\x0b\x0c"

_LINES_PER_TASK = 100_000

# Updating a signature costs more than hashing a shingle, so batch this many shingles per update.
_ROW_BITS = 5
_SHINGLES_PER_ROW = 2**_ROW_BITS


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and LSH settings. Buckets larger than ``largest_bucket`` use an exact similarity join.

    The default bands give over 99% recall for pairs at 80% similarity, and about 99.99% for pairs at 90%.
    """

    percent: int = 80
    shingle_chars: int = 10
    n_bands: int = 8
    band_rows: int = 3
    largest_bucket: int = 8


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed`` for each input row.

    Lines are split on line feeds, trimmed and compared without truncation. A line shorter than a shingle matches only
    exact duplicates. In each connected component, the line with the smallest ``doc_id`` (nulls first) and position is
    kept. Blank lines are always kept. Null text stays null and has no lines; empty text has one blank line. Rows with
    the same id and text are treated as one document and get the same result. Other columns are ignored.
    """
    return _with_removed_lines(docs.select("doc_id", "text"), config).select(
        "doc.doc_id",
        _deduplicated_text().alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, keeping all columns and dropping rows that become blank."""
    deduplicated = _with_removed_lines(docs, config).select(
        col("doc").withField("text", _deduplicated_text()).alias("doc"),
        isnull("removed").alias("is_intact"),
    )
    return deduplicated.where(
        col("is_intact") | col("doc.text").rlike(f"[^\n{_BLANKS}]")
    ).select("doc.*")


def _with_removed_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each row as the struct ``doc``, with its ``lines`` and the ``removed`` line indices (null if none)."""
    exploded = docs.select("doc_id", doc_key(), "text").select(
        "*", posexplode_outer(split("text", "\n"))
    )
    trimmed = exploded.select(
        "doc_id", "doc_key", "pos", _trim_line(col("col")).alias("line")
    )
    lines = trimmed.where("line != ''").withColumn("node", xxhash64("line"))

    nodes = materialize_as_parquet(_compute_band_keys(lines, config))
    n_tasks = estimate_task_count(nodes, _LINES_PER_TASK)
    banded = nodes.select(
        "node", explode(array(*nodes.drop("node", "n_copies").columns)).alias("bucket")
    )
    buckets = Measured.of(
        banded.groupBy("bucket").count().where("count > 1").coalesce(n_tasks)
    )
    bucket_members = materialize_as_parquet(
        buckets.join_to(banded, ["bucket"], "inner")
    )

    candidates = bucket_members.select("node", "count").union(
        nodes.where("n_copies > 1").select("node", lit(1))
    )
    candidates = Measured.of(
        candidates.groupBy("node").agg(F.max("count").alias("count")).coalesce(n_tasks)
    )
    occurrences = candidates.join_to(lines, ["node"], "inner")
    occurrences = materialize_as_parquet(
        occurrences.withColumn("line", when(col("count") > 1, col("line")))
    )

    clustered = _find_components(bucket_members, occurrences, config, n_tasks).label(
        occurrences.drop("line", "count")
    )
    position = struct("doc_id", "doc_key", "pos")
    first_positions = Measured.of(
        clustered.groupBy("component")
        .agg(F.min(position).alias("first"))
        .coalesce(n_tasks)
    )
    duplicates = first_positions.join_to(clustered, ["component"], "inner").where(
        position > col("first")
    )
    removals = duplicates.groupBy("doc_id", "doc_key").agg(
        collect_set("pos").alias("removed")
    )
    return join_to_documents(docs, removals.coalesce(n_tasks), "left").withColumn(
        "lines", split("doc.text", "\n")
    )


def _trim_line(line: Column) -> Column:
    """Strip leading and trailing whitespace. Trimming scans the whole line, so check both ends first."""
    is_padded = greatest(
        *(check(char) for check in (line.startswith, line.endswith) for char in _BLANKS)
    )
    return when(is_padded, btrim(line, lit(_BLANKS))).otherwise(line)


def _compute_band_keys(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the occurrence count and one LSH key per band for each distinct line.

    All shingles contribute to the signature, so it depends only on the line's shingle set. Each shingle is hashed
    once, and each MinHash function permutes the hashes with its own odd multiplier and takes the minimum. This keeps
    the bands independent even for lines with few distinct shingles.
    """
    # Deduplicate first: shuffling a line is far cheaper than MinHashing it, and signatures then need no extra shuffle.
    distinct_lines = lines.groupBy("node").agg(
        count("*").alias("n_copies"), first("line").alias("line")
    )
    hashed = _hashed_shingles(distinct_lines, config.shingle_chars)
    hash_columns = hashed.drop("node", "n_copies", "start").columns
    # Setting a hash's sign bit flips the sign bit of its product with any odd number, so signed order matches unsigned.
    signed = hashed.selectExpr(
        "node",
        "n_copies",
        *(f"{name} | int({-(2**31)}) AS {name}" for name in hash_columns),
    )

    def min_hash(multiplier: int) -> Column:
        products = ", ".join(f"{name} * int({multiplier})" for name in hash_columns)
        return expr(f"min(least({products})) + {2**31}")

    def band_key(band: int) -> Column:
        rng = random.Random(band)
        multipliers = [rng.getrandbits(32) | 1 for _ in range(config.band_rows)]
        return xxhash64(lit(band), *map(min_hash, multipliers)).alias(f"band_{band}")

    n_copies = F.max("n_copies").alias("n_copies")
    band_keys = [band_key(band) for band in range(config.n_bands)]
    # Products intentionally wrap modulo 2**32. Overflow checks and masking would cost more than the multiplication.
    with wrapping_integers(lines.sparkSession):
        return signed.groupBy("node").agg(n_copies, *band_keys)


def _hashed_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Replace ``line`` with rows of a ``start`` offset and 31-bit shingle hashes, repeating hashes to pad short rows.

    Uses the same shingles as ``_hash_shingles``, but explodes them in generated code because lambdas are interpreted.
    """
    line = col("line")
    start = col("start")
    last = col("last")
    row_bytes = lit(4 * _SHINGLES_PER_ROW)
    # Eliminating nulls and overflow checks, and scaling offsets to the row's span, avoids any per-shingle checks.
    encoded = lines.withColumn("line", coalesce(_encode_utf32(line), lit(b"")))
    with_last_start = encoded.withColumn("last", _last_shingle_start(width, line))
    chunks = with_last_start.withColumn(
        "start", explode(sequence(lit(1), last, row_bytes))
    )
    chunks = chunks.withColumn("span", least(last - start + 4, row_bytes))
    offsets = (
        expr(f"start + ((span * {n} >> {_ROW_BITS}) & -4)")
        for n in range(_SHINGLES_PER_ROW)
    )
    hashes = (
        shiftrightunsigned(_shingle_hash(width, line, offset), 33).cast("int")
        for offset in offsets
    )
    hash_columns = [hash_expr.alias(f"hash_{n}") for n, hash_expr in enumerate(hashes)]
    with wrapping_integers(lines.sparkSession):
        return chunks.select(*lines.drop("line").columns, "start", *hash_columns)


def _find_components(
    bucket_members: DataFrame,
    occurrences: DataFrame,
    config: LineDedupConfig,
    n_tasks: int,
) -> ConnectedComponents:
    is_oversized = col("count") > config.largest_bucket
    contents = occurrences.where("count > 1").select(
        "node", is_oversized.alias("is_crowded"), col("line").alias("content")
    )
    contents = materialize_as_parquet(contents.distinct().coalesce(n_tasks))
    # Skip pairs where both lines are in oversized buckets, since the exact similarity join covers them.
    crowded_nodes = broadcast_if_small(
        contents.where("is_crowded").select("node", "is_crowded")
    )
    small_buckets = bucket_members.where(~is_oversized).join(
        crowded_nodes, "node", "left"
    )
    sides = [
        small_buckets.selectExpr(
            "bucket", f"node AS {side}", f"is_crowded IS NULL AS is_free_{side}"
        )
        for side in "ab"
    ]
    pairs = (
        sides[0]
        .join(sides[1], "bucket")
        .where("a < b AND (is_free_a OR is_free_b)")
        .select("a", "b")
    )
    return cluster_by_similarity(
        pairs, contents, partial(_hash_shingles, config.shingle_chars), config.percent
    )


def _hash_shingles(width: int, line: Column) -> Column:
    """Return the 64-bit hashes of the line's character shingles."""

    def hash_encoded(encoded: Column) -> Column:
        return transform(
            _shingle_starts(width, encoded),
            lambda start: _shingle_hash(width, encoded, start),
        )

    return let_bind(_encode_utf32(line), hash_encoded)


def _encode_utf32(line: Column) -> Column:
    """Encode the line with four bytes per character so that shingles can be sliced in constant time."""
    return encode(line, "UTF-32")


def _shingle_starts(width: int, encoded: Column) -> Column:
    return sequence(lit(1), _last_shingle_start(width, encoded), lit(4))


def _last_shingle_start(width: int, encoded: Column) -> Column:
    return greatest(length(encoded) - 4 * width + 1, lit(1))


def _shingle_hash(width: int, encoded: Column, start: Column) -> Column:
    return xxhash64(substring(encoded, start, 4 * width))


def _deduplicated_text() -> Column:
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated = array_join(
        transform(kept_indices, lambda index: col("lines")[index]), "\n"
    )
    return when(isnull("removed"), col("doc.text")).otherwise(deduplicated)
