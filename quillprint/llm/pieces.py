"""Load a SentencePiece model into lookup arrays for piece matching, scoring and adjacency checks."""

import os
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_valid_utf8, when

from quillprint.llm.merges import MergeRules

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, and the penalty it subtracts from the lowest score for out-of-vocabulary characters.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_PAIR_SLOTS = 2**20
_CODE_POINT_BITS = 21


class PieceModel:
    """The vocabulary of a pretrained unigram or BPE model with byte fallback. Training is not supported.

    Pieces are matched by an Aho-Corasick automaton over their prefixes. ``endings[state, k]`` is the id of the piece
    of ``max_length - k`` characters that ends in that state, or -1 if there is none.
    """

    def __init__(self, proto):
        _validate_model_proto(proto)
        piece_types = proto.SentencePiece
        self.adds_prefix = proto.normalizer_spec.add_dummy_prefix
        self.ids: dict[str, int] = {}
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = [b""] * len(proto.pieces)
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(SPACE_MARKER, " ")
                self.ids[piece], surfaces[piece_id] = piece_id, piece.encode()
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self.byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
            elif entry.type == piece_types.UNKNOWN:
                self.unknown_id, surfaces[piece_id] = (
                    piece_id,
                    proto.trainer_spec.unk_surface.encode(),
                )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.scores = np.array([entry.score for entry in proto.pieces])
        self.scores[self.unknown_id] = self.scores.min() - _UNKNOWN_PENALTY
        self.max_length = max(map(len, self.ids))
        is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.merges = MergeRules(self.ids, self.scores) if is_bpe else None
        self._index_pieces()

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file. Defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory."""
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
        model_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        return cls(ModelProto.FromString(model_path.read_bytes()))

    def prepared(self, text: Column) -> Column:
        """Normalize text for the model: null becomes empty, and non-empty text gets the dummy prefix if enabled."""
        prefix = lit(" " if self.adds_prefix else "")
        return when(text != "", concat(prefix, make_valid_utf8(text))).otherwise("")

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each code point pair may be adjacent within a piece. False guarantees a token boundary."""
        return self._joinable[_pair_slots(left, right)]

    def may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return whether each piece may follow the previous one. Only a BPE model's merge order restricts this."""
        return (
            np.ones(len(pieces), bool)
            if self.merges is None
            else self.merges.stay_apart(previous, pieces)
        )

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each automaton state by one character and return the new states."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            keys = states << _CODE_POINT_BITS | code_points[pending]
            slots = np.searchsorted(self._move_keys, keys, "right") - 1
            has_transition = self._move_keys[slots] == keys
            next_states[pending[has_transition]] = self._move_targets[
                slots[has_transition]
            ]
            needs_fallback = ~has_transition & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states

    def _index_pieces(self) -> None:
        prefixes = sorted(
            {piece[:end] for piece in self.ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = sorted(
            (states[text[:-1]] << _CODE_POINT_BITS | ord(text[-1]), states[text])
            for text in prefixes[1:]
        )
        self._move_keys, self._move_targets = np.array(transitions).T.copy()
        self._fallbacks = np.zeros(len(prefixes), np.int64)
        self.endings = np.full((len(prefixes), self.max_length), -1, np.int32)
        self.endings[:, -1] = self.unknown_id
        for prefix in sorted(prefixes[1:], key=len):
            state, suffix = states[prefix], prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            self._fallbacks[state] = states[suffix]
            self.endings[state] = self.endings[states[suffix]]
            if prefix in self.ids:
                self.endings[state, -len(prefix)] = self.ids[prefix]
        pairs = np.array(
            [(ord(text[-2]), ord(text[-1])) for text in prefixes if len(text) > 1],
            np.uint32,
        )
        self._joinable = np.zeros(_PAIR_SLOTS, bool)
        self._joinable[_pair_slots(*pairs.reshape(-1, 2).T)] = True


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(4099) + right) & np.uint32(_PAIR_SLOTS - 1)


def _validate_model_proto(proto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites its input": bool(normalizer.precompiled_charsmap)
        or normalizer.remove_extra_whitespaces,
        "puts spaces at the end of pieces": trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the SentencePiece model {' and '.join(errors)}")
