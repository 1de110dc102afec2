"""Array-backed SentencePiece vocabulary: piece weights, surface forms and a byte-level trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

# SentencePiece's whitespace marker, and the text it decodes an unknown character to.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "

_CONTINUATION_BYTES = slice(0x80, 0xC0)

NO_PIECE = -1


class PieceVocabulary:
    """Vocabulary of a ``.model`` file. It is serialized to tasks, so only the driver needs the file.

    A segmentation is sampled in proportion to the product of its piece probabilities, each raised
    to ``sharpness``. Unigram models store these probabilities. BPE models only store frequency
    ranks, which are converted to probabilities using Zipf's law.
    """

    def __init__(self, path: str, sharpness: float = 0.5):
        self._model = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._model)
        surfaces = [b""] * model.vocab_size()
        byte_to_id, normal_ids = {}, []
        for piece_id in range(len(surfaces)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_to_id[surfaces[piece_id][0]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces[piece_id] = _UNKNOWN_SURFACE.encode()
            elif not (model.is_control(piece_id) or model.is_unused(piece_id)):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                normal_ids.append(piece_id)

        self._unknown = model.unk_id()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = self.normaliser().normalize("a").startswith(" ")
        self._steps, self._piece_at = _build_trie({surfaces[i]: i for i in normal_ids})
        self._can_join = _build_byte_adjacency(surfaces[i] for i in normal_ids)

        self.is_one_character = np.zeros(len(surfaces), bool)
        self.is_one_character[normal_ids] = [
            len(surfaces[i].decode()) == 1 for i in normal_ids
        ]
        # Fallback for out-of-vocabulary characters, indexed by first byte: byte pieces or <unk>.
        first_bytes = range(256)
        self.fallback_piece = np.array(
            [byte_to_id.get(b, self._unknown) for b in first_bytes]
        )
        utf8_lengths = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], first_bytes, side="right"
        )
        self.fallback_length = np.where(
            self.fallback_piece == self._unknown, utf8_lengths, 1
        )

        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores == np.round(scores)).all():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_weights = np.full(len(surfaces), sharpness * scores.min())
        self.log_weights[normal_ids] = sharpness * scores

    def normaliser(self) -> SentencePieceNormalizer:
        """Return the model's normaliser without whitespace escaping, to preserve literal U+2581."""
        return SentencePieceNormalizer(
            model_proto=self._model, escape_whitespaces=False
        )

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that every segmentation must split."""
        return ~self._can_join.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Find all pieces that match ``data`` at ``starts``, up to ``max_lengths`` bytes long.

        Yields ``(indices into starts, piece ids, length)`` in order of increasing length. The trie
        traversal is vectorized across all start offsets.
        """
        transitions = pd.Index(self._steps)
        active = np.arange(len(starts), dtype=np.int32)
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            states = (
                transitions.get_indexer(states << 8 | data[starts[active] + length]) + 1
            )
            length += 1
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids != NO_PIECE)
            yield active[matched], piece_ids[matched], length
            remaining = np.flatnonzero((states > 0) & (max_lengths[active] > length))
            active = active[remaining]
            states = states[remaining]

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text. A null list decodes to null.

        Control ids are skipped. Null and out-of-range ids are treated as <unk>, and invalid UTF-8
        is replaced with U+FFFD.
        """
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = np.cumsum([0, *sequences.value_lengths().fill_null(0).to_numpy()])
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            data.removeprefix(dummy_prefix).decode(errors="replace") for data in joined
        ]
        return pc.if_else(sequences.is_valid(), pa.array(texts, pa.string()), None)


def _build_byte_adjacency(surfaces: Iterable[bytes]) -> np.ndarray:
    """Flag byte pairs that can occur in a piece or character, indexed by ``first << 8 | second``."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, _CONTINUATION_BYTES] = True
    for surface in surfaces:
        for pair in pairwise(surface):
            adjacency[pair] = True
    return adjacency.ravel()


def _build_trie(surface_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte-level trie and return its transitions and the piece id of each state.

    Transitions are encoded as ``state << 8 | byte``, and the n-th one leads to state n.
    """
    transitions: dict[int, int] = {}
    terminals = {}
    for surface, piece_id in surface_to_id.items():
        state = 0
        for byte in surface:
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        terminals[state] = piece_id
    piece_ids = [
        terminals.get(state, NO_PIECE) for state in range(len(transitions) + 1)
    ]
    return np.array(list(transitions)), np.array(piece_ids, np.int32)
