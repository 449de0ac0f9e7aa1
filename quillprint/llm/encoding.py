"""SentencePiece encoding and decoding, with encoding implemented as a max-plus parallel scan.

Large documents are split at fixed offsets, regardless of word boundaries, and the chunks are distributed across tasks.
The state at a chunk boundary is the piece containing the last character before it. Each chunk yields a transfer
matrix: the best score from every entry state to every exit state. Max-plus products are associative, so the matrices
are combined in a tree reduction, which gives the best path's state at every boundary. Each chunk is then backtraced
independently. A single-chunk document has one state at each end, so it is backtraced directly, without a shuffle.
"""

from collections import defaultdict
from functools import partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quillprint.llm import batches
from quillprint.llm.lattice import TrieLattice
from quillprint.llm.pieces import PieceModel
from quillprint.sources.workspace import materialize_as_parquet

CHUNK_CHARS = 32_768

_FAN_IN = 256
_MAX_STRING_LENGTH = 2**31

# A sparse matrix. ``overhangs`` holds how far the best path's pieces extend past each chunk boundary it crosses.
_MATRIX_TYPE = (
    "array<struct<entry:bigint,exit:bigint,score:double,overhangs:array<bigint>>>"
)
Matrix = list[dict]


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each document's text as SentencePiece token ids.

    Returns one row per input row, including duplicates: ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match SentencePiece's own output, without BOS and EOS tokens, for any text length and chunk size. The chunk
    size can only affect tie-breaking between unigram paths with exactly equal scores. ``round_trip`` indicates whether
    decoding the ids reproduces the text; it does unless the text contains U+2581, which SentencePiece treats as a
    space. Null and empty texts produce no ids. Other columns are ignored.
    """
    if chunk_chars < 2 * model.max_length:
        raise ValueError(
            f"a chunk must have at least {2 * model.max_length} characters"
        )
    texts = docs.select(
        "doc_id",
        model.prepared(col("text")).alias("text"),
        octet_length("text").alias("size"),
    )
    is_large = coalesce(col("size") >= chunk_chars, lit(False))
    encoded_small = _backtrace(texts.where(~is_large).drop("size"), model)

    chunks = materialize_as_parquet(
        _split_into_chunks(texts.where(is_large), chunk_chars, model.max_length)
    ).repartition("row_no", "chunk_no")
    aligned_chunks = chunks.join(
        _find_best_overhangs(chunks, model, chunk_chars), ["row_no", "chunk_no"]
    ).select(
        "row_no",
        "chunk_no",
        "doc_id",
        expr(
            "substring(text, start + skipped + 1, stop + added - start - skipped)"
        ).alias("text"),
    )
    encoded_large = (
        _backtrace(aligned_chunks, model)
        .groupBy("row_no", "doc_id")
        .agg(
            flatten(_collect_in_chunk_order("ids")).alias("ids"),
            bool_and("round_trip").alias("round_trip"),
        )
    )
    encoded = encoded_small.unionByName(encoded_large.drop("row_no"))
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column, preserving all rows and all other columns.

    A null array decodes to null and an empty array to the empty string. Control ids produce no text, null and
    out-of-vocabulary ids decode to the model's unknown token, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
        )
        return _decode_ids(model, valid_ids, batches.sizes_to_offsets(sizes)).cast(
            pa.binary()
        )

    text = make_valid_utf8(arrow_udf(decode_batch, "binary")("ids").cast("string"))
    without_prefix = regexp_replace(text, r"\A ", "") if model.adds_prefix else text
    return encoded.withColumn("text", when(col("ids").isNotNull(), without_prefix))


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Combine the transfer matrices of two adjacent text spans by max-plus multiplication."""
    right_by_entry, best_cells = defaultdict(list), {}
    for cell in right:
        right_by_entry[cell["entry"]].append(cell)
    for left_cell in left:
        for right_cell in right_by_entry[left_cell["exit"]]:
            key = (left_cell["entry"], right_cell["exit"])
            score = left_cell["score"] + right_cell["score"]
            if key not in best_cells or score > best_cells[key]["score"]:
                overhangs = left_cell["overhangs"] + right_cell["overhangs"]
                best_cells[key] = {
                    "entry": key[0],
                    "exit": key[1],
                    "score": score,
                    "overhangs": overhangs,
                }
    return list(best_cells.values())


def _split_into_chunks(
    large_docs: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one row per chunk. ``text`` overlaps the adjacent chunks; ``start`` and ``stop`` delimit the chunk in it."""
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def add_overlap(part: Column, index: Column) -> Column:
        prefix = coalesce(F.right(get("parts", index - 1), lit(overlap)), lit(""))
        suffix = coalesce(F.left(get("parts", index + 1), lit(overlap)), lit(""))
        return struct(
            index.alias("chunk_no"),
            concat(prefix, part, suffix).alias("text"),
            length(prefix).alias("start"),
            (length(prefix) + length(part)).alias("stop"),
        )

    indexed_docs = large_docs.select(
        monotonically_increasing_id().alias("row_no"), "doc_id", parts.alias("parts")
    )
    return indexed_docs.select(
        "row_no", "doc_id", inline(transform("parts", add_overlap))
    )


def _find_best_overhangs(
    chunks: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Compute each chunk's boundary adjustments along the best path.

    ``skipped`` counts the characters moved to the previous chunk, and ``added`` those taken from the next one.
    """

    def multiply_matrices(factors: pa.Array) -> pa.Array:
        return pa.array(
            [reduce(max_plus_product, row.as_py()) for row in factors],
            factors.type.value_type,
        )

    build_matrices = partial(_build_transfer_matrices, model)
    matrices = batches.map_text_batches(
        chunks.drop("doc_id"), build_matrices, f"matrix {_MATRIX_TYPE}", "start", "stop"
    )
    chars_per_matrix = chunk_chars
    while chars_per_matrix < _MAX_STRING_LENGTH:
        blocks = matrices.groupBy(
            "row_no", expr(f"chunk_no div {_FAN_IN}").alias("block")
        )
        matrices = blocks.agg(
            _collect_in_chunk_order("matrix").alias("factors")
        ).select(
            "row_no",
            col("block").alias("chunk_no"),
            arrow_udf(multiply_matrices, _MATRIX_TYPE)("factors").alias("matrix"),
        )
        chars_per_matrix *= _FAN_IN
    per_chunk_expr = "(added, i) -> named_struct('chunk_no', i, 'skipped', coalesce(get(path, i - 1), 0), 'added', added)"
    paths = matrices.selectExpr("row_no", "explode(matrix.overhangs) AS path")
    return paths.selectExpr("row_no", f"inline(transform(path, {per_chunk_expr}))")


def _collect_in_chunk_order(col_name: str) -> Column:
    return sort_array(collect_list(struct("chunk_no", col_name)))[col_name]


class _BoundaryState(NamedTuple):
    """A candidate piece at a chunk boundary. The start and end of a document each have one state, with no piece."""

    number: int
    start: int
    stop: int
    piece: int | None


def _get_boundary_states(
    model: PieceModel, text: str, boundary: int
) -> list[_BoundaryState]:
    if boundary in (0, len(text)):
        return [_BoundaryState(0, boundary, boundary, None)]
    return [
        _BoundaryState(
            (boundary - start) * model.max_length + stop - boundary,
            start,
            stop,
            model.ids.get(piece, model.unknown_id),
        )
        for start in range(boundary - model.max_length, boundary)
        for stop in range(boundary, min(start + model.max_length, len(text)) + 1)
        if (piece := text[start:stop]) in model.ids or len(piece) == 1
    ]


def _build_transfer_matrices(
    model: PieceModel, texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> list[list[Matrix]]:
    """Build a sparse transfer matrix for each chunk.

    Each cell holds the score of the best path between an entry and an exit piece, plus the score of the exit piece.
    Invalid transitions are omitted.
    """
    chunks = list(
        zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist(), strict=True)
    )
    boundary_states = [
        (
            _get_boundary_states(model, text, start),
            _get_boundary_states(model, text, stop),
        )
        for text, start, stop in chunks
    ]
    spans = [
        (row, *bounds)
        for row, (entries, exits) in enumerate(boundary_states)
        for bounds in product(
            {state.stop for state in entries}, {state.start for state in exits}
        )
    ]
    best_paths = {}
    for batch in batches.slice_by_size(
        np.array([stop - start for _, start, stop in spans])
    ):
        lattice = TrieLattice(
            model,
            pa.array([chunks[row][0][start:stop] for row, start, stop in spans[batch]]),
        )
        ids, offsets = lattice.token_ids()
        for span, score, (begin, end) in zip(
            spans[batch], lattice.best_scores(), pairwise(offsets), strict=True
        ):
            best_paths[span] = (
                (score, ids[begin], ids[end - 1])
                if end > begin
                else (score, None, None)
            )

    def build_matrix(row: int) -> Matrix:
        cells, adjacent_ids = [], []
        for entry_state, exit_state in product(*boundary_states[row]):
            score, first_id, last_id = best_paths[
                row, entry_state.stop, exit_state.start
            ]
            score += 0.0 if exit_state.piece is None else model.scores[exit_state.piece]
            overhangs = [exit_state.stop - chunks[row][2]]
            cells.append(
                {
                    "entry": entry_state.number,
                    "exit": exit_state.number,
                    "score": score,
                    "overhangs": overhangs,
                }
            )
            adjacent_ids.append(
                [
                    model.unknown_id if p is None else p
                    for p in (entry_state.piece, first_id, last_id, exit_state.piece)
                ]
            )
        entry_ids, first_ids, last_ids, exit_ids = np.array(adjacent_ids).T
        is_valid = model.may_follow(entry_ids, first_ids) & model.may_follow(
            last_ids, exit_ids
        )
        return [cells[i] for i in np.flatnonzero(is_valid)]

    return [[build_matrix(row) for row in range(len(chunks))]]


def _backtrace(texts: DataFrame, model: PieceModel) -> DataFrame:
    def encode_and_verify(batch: pa.Array) -> tuple:
        ids, offsets = TrieLattice(model, batch).token_ids()
        return batches.to_list_array(ids, offsets), pc.equal(
            _decode_ids(model, ids, offsets), batch.cast(pa.large_binary())
        )

    return batches.map_text_batches(
        texts, encode_and_verify, "ids array<int>, round_trip boolean"
    )


def _decode_ids(
    model: PieceModel, ids: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    data, piece_offsets = batches.to_bytes(model.surfaces.take(ids))
    return batches.from_bytes(data, piece_offsets[offsets])
