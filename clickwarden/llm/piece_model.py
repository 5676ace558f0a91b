"""A SentencePiece BPE model stored as lookup tables for vectorized encoding and decoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickwarden.llm.arrays import sizes_to_offsets

SPACE_MARK = "\u2581"

# Sentinel rank for a symbol pair with no merge rule.
NO_PAIR = (1 << 30) - 1

_NORMAL, _UNKNOWN, _CONTROL, _BYTE = map(
    ModelProto.SentencePiece.Type.Value, ("NORMAL", "UNKNOWN", "CONTROL", "BYTE")
)


def _build_code_point_table(values: dict[str, int], default: int) -> np.ndarray:
    """Build a code point lookup table whose last entry is the default for all higher code points."""
    table = np.full(max(map(ord, values), default=0) + 2, default, np.int32)
    table[[ord(character) for character in values]] = list(values.values())
    return table


def _surface_bytes(piece: str, kind: int, unknown_surface: str) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    surface = {_CONTROL: "", _UNKNOWN: unknown_surface}.get(
        kind, piece.replace(SPACE_MARK, " ")
    )
    return surface.encode()


class PieceModel:
    """BPE tables built from ``(piece, score, kind)`` in id order. Higher scores merge first."""

    def __init__(
        self,
        pieces: Sequence[tuple[str, float, int]],
        adds_space: bool,
        unknown_surface: str,
    ):
        texts, scores, kinds = zip(*pieces)
        kinds = np.array(kinds)
        self.adds_space = adds_space
        self.unknown_id = int(np.argmax(kinds == _UNKNOWN))
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        surfaces = [
            _surface_bytes(text, kind, unknown_surface) for text, _, kind in pieces
        ]
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_offsets = sizes_to_offsets([len(surface) for surface in surfaces])
        self.is_control = kinds == _CONTROL
        self.starts_word = np.array([text.startswith(SPACE_MARK) for text in texts])

        vocab = {
            texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(kinds == _NORMAL).tolist()
        }
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        self.merges = {
            (vocab[text[:split]], vocab[text[split:]]): (ranks[piece_id], piece_id)
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        table = sorted(
            ((left << 32) | right, *merge)
            for (left, right), merge in self.merges.items()
        )
        table.append((np.iinfo(np.int64).max, NO_PAIR, 0))
        self._pair_keys, self._pair_ranks, self._pair_ids = np.array(
            table, np.int64
        ).T.copy()

        character_vocab = {
            text: piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._character_ids = _build_code_point_table(character_vocab, self.unknown_id)
        bigrams = {pair for text in vocab for pair in zip(text, text[1:])}
        mergeable_chars = sorted({character for pair in bigrams for character in pair})
        if not character_vocab.keys() >= set(mergeable_chars):
            raise ValueError(
                "the model has pieces with characters that are no pieces themselves"
            )
        codes = {
            character: code for code, character in enumerate(mergeable_chars, start=1)
        }
        self._join_codes = _build_code_point_table(codes, 0)
        self._joins = np.zeros((len(codes) + 1, len(codes) + 1), bool)
        for left, right in bigrams:
            self._joins[codes[left], codes[right]] = True

    def character_ids(self, points: np.ndarray) -> np.ndarray:
        """Return the id of each code point, or the unknown id if it is out of vocabulary."""
        return self._character_ids.take(points, mode="clip")

    def may_join(self, points: np.ndarray) -> np.ndarray:
        """Return whether each character bigram occurs in any piece. False marks a word boundary."""
        codes = self._join_codes.take(points, mode="clip")
        return self._joins.take(codes[:-1] * len(self._joins) + codes[1:])

    def pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank (or ``NO_PAIR``) and merged id for each pair of ids."""
        keys = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self._pair_keys, keys)
        ranks = np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_PAIR
        )
        return ranks, self._pair_ids[indices]


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback. Raise ``ValueError`` for unsupported model settings."""
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "BPE": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "no character normalisation": not normalizer.precompiled_charsmap,
        "white space kept": not normalizer.remove_extra_whitespaces,
        "marked spaces": normalizer.escape_whitespaces,
        "spaces before words": not trainer.treat_whitespace_as_suffix,
        "no user-defined or unused pieces": all(
            piece.type in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for piece in model.pieces
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"{path} is not supported; needed: {', '.join(unmet)}")
    pieces = [(piece.piece, piece.score, piece.type) for piece in model.pieces]
    return PieceModel(pieces, normalizer.add_dummy_prefix, trainer.unk_surface)
