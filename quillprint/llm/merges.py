"""Byte-pair encoding (BPE) as a constraint on adjacent pieces, so that a best-path search can reproduce it.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair, encoded in isolation, yields
the same pair (Berglund and van der Merwe, 2023). A lattice restricted to such pairs has one path: the BPE encoding.
"""

import numpy as np

from quillprint.llm.batches import HASH_MULTIPLIER

_CACHE_BITS = 21


class MergeRules:
    """The merge sequence of each piece: the score of every merge, and the first and last symbol before that merge."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self.n_ids = len(scores)
        shape = (self.n_ids, max(map(len, ids)))
        self.next_scores = np.full(shape, -np.inf, np.float32)
        self.firsts = np.tile(
            np.arange(self.n_ids, dtype=np.int32)[:, None], (1, shape[1])
        )
        self.lasts = self.firsts.copy()
        self.can_form = np.ones(self.n_ids, bool)
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist(), strict=True))
        merge_scores = {-1: -np.inf}
        for piece, piece_id in ids.items():
            self._replay(piece, ids, piece_scores)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_scores[
                        ids[piece[:split]] * self.n_ids + ids[piece[split:]]
                    ] = scores[piece_id]
        self.join_keys = np.array(sorted(merge_scores))
        self.join_scores = np.array(
            [merge_scores[key] for key in sorted(merge_scores)], np.float32
        )
        self._answers: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the text of each piece pair as that pair. Recent results are cached per task."""
        if self._answers is None:
            self._answers = np.full(2**_CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self.n_ids + right
        slots = pair_keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(
            64 - _CACHE_BITS
        )
        entries = self._answers[slots]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            entries[is_miss] = (
                new_keys << 1 | self._interleave(*np.divmod(new_keys, self.n_ids))
            )[inverse]
            self._answers[slots[is_miss]] = entries[is_miss]
        return (entries & 1).astype(bool)

    def _replay(
        self, piece: str, ids: dict[str, int], scores: dict[str, float]
    ) -> None:
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece) - 1):
            pair_scores = [
                scores.get(symbols[i] + symbols[i + 1], -np.inf)
                for i in range(len(symbols) - 1)
            ]
            best_score = max(pair_scores)
            if best_score == -np.inf:
                self.can_form[piece_id] = False
                return
            self.next_scores[piece_id, step] = best_score
            self.firsts[piece_id, step], self.lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            i = pair_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _interleave(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (highest score first, then leftmost) and check that none crosses the boundary."""
        is_valid = self.can_form[left] & self.can_form[right]
        pending = np.flatnonzero(is_valid)
        width = self.next_scores.shape[1]
        left = left[pending] * width
        right = right[pending] * width
        while len(pending):
            keys = self.lasts.take(left).astype(
                np.int64
            ) * self.n_ids + self.firsts.take(right)
            slots = np.searchsorted(self.join_keys, keys, "right") - 1
            cross_scores = np.where(
                self.join_keys[slots] == keys, self.join_scores[slots], -np.inf
            )
            left_scores = self.next_scores.take(left)
            right_scores = self.next_scores.take(right)
            crosses_boundary = (cross_scores > left_scores) & (
                cross_scores >= right_scores
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            step_left = left_scores >= right_scores
            pending = pending[is_active]
            left = (left + step_left)[is_active]
            right = (right + ~step_left)[is_active]
        return is_valid
