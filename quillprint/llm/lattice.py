"""Viterbi segmentation of a batch of texts, using max-plus dynamic programming over a trie of pre-tokens.

Texts are split into pre-tokens at boundaries that no piece can span, so segmenting each pre-token independently does
not change the result. The distinct pre-tokens are inserted into a trie. A prefix's forward score does not depend on
what follows, so it is computed once per trie node, regardless of how many pre-tokens share it or how often they occur.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillprint.llm import batches
from quillprint.llm.pieces import SPACE_MARKER, PieceModel

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_SIZE_BOUNDARIES = (0x80, 0x800, 0x10000)


class TrieLattice:
    """A lattice that stores the best path to each trie node: its score, token count, last piece and backpointer."""

    def __init__(self, model: PieceModel, texts: pa.Array):
        self.model = model
        self.text_offsets, self.codes, pre_tokens = _pre_tokenize(model, texts)
        data, offsets = batches.to_bytes(pre_tokens)
        n_nodes = len(data) // 4 + 1
        self.scores = np.zeros(n_nodes)
        self.n_tokens = np.zeros(n_nodes, np.int32)
        self.pieces = np.full(n_nodes, model.unknown_id, np.int32)
        self.origins = np.zeros(n_nodes, np.int32)
        self.code_points = np.zeros(n_nodes, np.uint32)
        self.terminals = np.zeros(len(pre_tokens), np.int64)
        self._grow(
            data.view(np.uint32),
            offsets // 4,
            pc.sort_indices(pre_tokens).to_numpy().astype(np.int64),
        )

    def token_counts(self) -> np.ndarray:
        """Return the token count of each text, summed from the counts at the terminal nodes."""
        return batches.segment_sums(
            self.n_tokens[self.terminals][self.codes], self.text_offsets
        )

    def best_scores(self) -> np.ndarray:
        """Return the score of each text's best path."""
        return batches.segment_sums(
            self.scores[self.terminals][self.codes], self.text_offsets
        )

    def token_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets. Each distinct pre-token is backtraced once."""
        sizes = self.n_tokens[self.terminals]
        offsets = batches.sizes_to_offsets(sizes)
        ids = np.empty(offsets[-1], np.int32)
        nodes, starts = self.terminals, offsets[:-1]
        while len(nodes):
            origins = self.origins[nodes]
            positions = starts + self.n_tokens[origins]
            ids[positions] = self.pieces[nodes]
            is_unknown = self.pieces[nodes] == self.model.unknown_id
            unknown_chars = self.code_points[nodes[is_unknown]]
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[
                batches.concat_ranges(positions[is_unknown], _utf8_sizes(unknown_chars))
            ] = self.model.byte_ids[utf8_bytes]
            nodes = origins[origins > 0]
            starts = starts[origins > 0]
        ordered_ids = batches.to_list_array(ids, offsets).take(self.codes)
        return (
            ordered_ids.flatten().to_numpy(),
            ordered_ids.offsets.to_numpy()[self.text_offsets],
        )

    def _grow(
        self, characters: np.ndarray, offsets: np.ndarray, active_ids: np.ndarray
    ) -> None:
        """Build and score the trie level by level. Pre-tokens are sorted, so those that share a node are adjacent."""
        first_node = 1
        cursors = offsets[active_ids]
        parents = np.zeros(len(active_ids), np.int64)
        states = np.zeros(1, np.int64)
        paths = np.zeros((1, self.model.max_length), np.int32)
        while len(active_ids):
            level_chars = characters[cursors]
            is_new = np.ones(len(active_ids), bool)
            is_new[1:] = (parents[1:] != parents[:-1]) | (
                level_chars[1:] != level_chars[:-1]
            )
            states = self.model.advance(states[parents[is_new]], level_chars[is_new])
            ancestors = paths[parents[is_new]]
            nodes = np.arange(first_node, first_node + len(states), dtype=np.int32)
            self.code_points[nodes] = level_chars[is_new]
            self._relax(nodes, ancestors, self.model.endings[states])

            paths = np.column_stack([ancestors[:, 1:], nodes])
            parents = is_new.cumsum() - 1
            cursors = cursors + 1
            has_next = cursors < offsets[active_ids + 1]
            self.terminals[active_ids] = first_node + parents
            active_ids = active_ids[has_next]
            parents = parents[has_next]
            cursors = cursors[has_next]
            first_node += len(nodes)

    def _relax(
        self, nodes: np.ndarray, ancestors: np.ndarray, ending_pieces: np.ndarray
    ) -> None:
        """Run the Viterbi forward step for one trie level, breaking ties by the longest final piece."""
        edges = np.flatnonzero(ending_pieces >= 0)
        origins = ancestors.take(edges)
        pieces = ending_pieces.take(edges)
        is_allowed = self.model.may_follow(self.pieces[origins], pieces)
        path_scores = np.full(ending_pieces.shape, -np.inf)
        path_scores.put(
            edges[is_allowed],
            (self.scores[origins] + self.model.scores[pieces])[is_allowed],
        )
        best_edges = np.arange(len(nodes)) * ending_pieces.shape[
            1
        ] + path_scores.argmax(axis=1)
        origins = ancestors.take(best_edges)
        pieces = ending_pieces.take(best_edges)
        n_added = np.where(
            pieces == self.model.unknown_id, _utf8_sizes(self.code_points[nodes]), 1
        )
        self.scores[nodes], self.n_tokens[nodes] = (
            path_scores.take(best_edges),
            self.n_tokens[origins] + n_added,
        )
        self.pieces[nodes], self.origins[nodes] = pieces, origins


def _pre_tokenize(
    model: PieceModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's pre-token offsets, the dictionary indices, and the distinct pre-tokens in UTF-32."""
    concatenated = (
        batches.to_bytes(texts)[0].tobytes().decode().replace(SPACE_MARKER, " ")
    )
    characters = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    text_starts = batches.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.ones(len(characters) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(characters[:-1], characters[1:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = batches.from_bytes(characters, 4 * boundaries).dictionary_encode()
    return (
        np.searchsorted(boundaries, text_starts),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted(_UTF8_SIZE_BOUNDARIES, code_points, "right")
