"""Build a segmentation lattice for a batch of texts and sample from it without replacement.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top k samples k of
them without replacement. The lattice has too many paths to enumerate, so an A* search perturbs
whole sets of paths: a set's best perturbed score is its log-mass plus one Gumbel sample, truncated
at the score of its parent set, and the path that attains it is an ancestral sample from the set
(Maddison, Tarlow and Minka, "A* Sampling", 2014; Kool, van Hoof and Welling,
"Stochastic Beams and Where to Find Them", 2019).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clipdex.llm.batches import splitmix64
from clipdex.llm.piece_vocabulary import PieceVocabulary

# Sentinel node that follows a word's last piece. As an index it points to an extra trailing entry.
_WORD_END = -1
_NO_EDGE = -1
# Processing is vectorised across words, one array operation per step. Words with more bytes than
# this, such as a long run of one letter, are rare and faster to process individually.
_LONG_WORD = 256


class Sample(NamedTuple):
    """A segmentation with its log-probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """The paths that follow sample ``parent`` up to ``offset`` and then avoid the edges ``taken``.

    ``cost`` is their best perturbed log-probability, negated.
    """

    cost: float
    parent: int
    offset: int
    taken: tuple[int, ...]


class SegmentationLattice:
    """A lattice of all segmentations of normalised texts into pieces.

    A *word* here ends at any boundary that no piece can span, so scripts without spaces also have
    short words. A text's lattice is a chain of word lattices, built once per distinct word. Each
    node is a byte position in a word. Its edges are indexed from ``first_edge[node]``, and each has
    a ``piece``, a ``length`` in bytes, a ``target`` node and a transition log-probability,
    ``log_chance``.
    """

    def __init__(self, texts: Sequence[bytes], vocabulary: PieceVocabulary):
        self._text_bounds = np.cumsum([0, *map(len, texts)])
        data = b"".join(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.breaks(np.frombuffer(data, np.uint8))
        is_boundary[self._text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        occurrences = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        words = occurrences.dictionary_encode()
        self._word_starts = offsets[:-1]
        self._word_lengths = np.diff(offsets).astype(np.int32)
        start_positions, level_starts = self._add_edges(words.dictionary, vocabulary)
        self._word_places = start_positions[words.indices.to_numpy()]
        self._weigh_edges(vocabulary.log_weights[self.piece], level_starts)

    def sample(self, seeds: np.ndarray, count: int) -> list[list[Sample]]:
        """Return up to ``count`` distinct samples per text, determined by the text and its seed."""
        walks = [self._walk(splitmix64(splitmix64(seeds) + i)) for i in range(count)]
        return [
            self._search(
                [walk[start:end] for walk in walks], np.random.default_rng(seed)
            )
            for seed, (start, end) in zip(
                seeds.tolist(), pairwise(self._text_bounds.tolist())
            )
        ]

    def _add_edges(
        self, words: pa.LargeBinaryArray, vocabulary: PieceVocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Index the nodes by distance to the end of their word and add their edges, longest first.

        Returns each word's start position in ``_node_at`` and the first node at each distance.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1).astype(
            np.int32
        )
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        distances = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data), dtype=np.int32
        )
        max_length = distances.max(initial=0)
        positions = np.argsort(
            distances.astype(np.min_scalar_type(max_length)), kind="stable"
        )
        remaining_bytes = distances[positions]
        node_at = np.empty(len(data) + 1, np.int32)
        node_at[positions] = np.arange(len(data))
        self._node_at = node_at[:-1].copy()
        node_at[offsets] = _WORD_END

        edges = list(vocabulary.matches(data, positions, remaining_bytes))[::-1]
        needs_fallback = np.ones(len(data), bool)
        for nodes, pieces, _ in edges:
            needs_fallback[nodes[vocabulary.is_one_character[pieces]]] = False
        fallback_nodes = np.flatnonzero(needs_fallback)
        lead_bytes = data[positions[fallback_nodes]]
        edges.append(
            (
                fallback_nodes,
                vocabulary.fallback_piece[lead_bytes],
                vocabulary.fallback_length[lead_bytes],
            )
        )

        degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in edges]), minlength=len(data)
        )
        self.first_edge = np.concatenate([[0], np.cumsum(degrees)])
        self.piece, self.length, self.target = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        next_slot = self.first_edge.copy()
        for nodes, pieces, length in edges:
            slots = next_slot[nodes]
            next_slot[nodes] = slots + 1
            self.piece[slots], self.length[slots] = pieces, length
            self.target[slots] = node_at[positions[nodes] + length]
        return offsets[:-1], np.searchsorted(
            remaining_bytes, np.arange(1, max_length + 2)
        )

    def _weigh_edges(self, log_weights: np.ndarray, level_starts: np.ndarray) -> None:
        """Compute transition probabilities by summing path weights backwards from word ends."""
        log_totals = np.zeros(len(self.first_edge))
        level_starts = level_starts[: _LONG_WORD + 1]
        for start, end in pairwise(level_starts):
            first_edges = self.first_edge[start:end]
            edges = slice(first_edges[0], self.first_edge[end])
            log_weights[edges] += log_totals[self.target[edges]]
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], first_edges - first_edges[0]
            )
        self._weigh_singly(level_starts[-1], log_weights, log_totals)
        log_weights -= np.repeat(log_totals[:-1], np.diff(self.first_edge))
        self.log_chance = log_weights
        self._chance = np.exp(log_weights)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance[self.first_edge[1:] - 1] = np.inf

    def _weigh_singly(
        self, first_node: int, log_weights: np.ndarray, log_totals: np.ndarray
    ) -> None:
        """Continue the backward pass node by node from ``first_node``, covering only long words."""
        weights, totals, targets = map(
            memoryview, (log_weights, log_totals, self.target)
        )
        for node, (start, end) in enumerate(
            pairwise(memoryview(self.first_edge[first_node:])), first_node
        ):
            scores = [
                weights[edge] + totals[targets[edge]] for edge in range(start, end)
            ]
            max_score = max(scores)
            totals[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )
        edges = slice(self.first_edge[first_node], None)
        log_weights[edges] += log_totals[self.target[edges]]

    def _walk(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one path per text, returning the edge that starts at each byte, if any."""
        walk = np.full(self._text_bounds[-1], _NO_EDGE, np.int32)
        words_per_text = np.diff(np.searchsorted(self._word_starts, self._text_bounds))
        keys = np.repeat(seeds - self._text_bounds[:-1].view(np.uint64), words_per_text)
        for word_idx in np.flatnonzero(self._word_lengths > _LONG_WORD):
            self._walk_long_word(walk, word_idx, keys[word_idx])
        is_short = self._word_lengths <= _LONG_WORD
        nodes = self._node_at[self._word_places[is_short]]
        offsets = self._word_starts[is_short]
        keys = keys[is_short]
        while len(nodes):
            edges = self._choose_edges(nodes, keys + offsets.view(np.uint64))
            walk[offsets] = edges
            active = np.flatnonzero(self.target[edges] != _WORD_END)
            edges, keys = edges[active], keys[active]
            nodes = self.target[edges]
            offsets = offsets[active] + self.length[edges]
        return walk

    def _walk_long_word(self, walk: np.ndarray, word_idx: int, key: np.uint64) -> None:
        """Sample an edge at every byte of the word at once, and keep those on the resulting path."""
        positions = np.arange(self._word_lengths[word_idx], dtype=np.int64)
        nodes = self._node_at[self._word_places[word_idx] + positions]
        offsets = self._word_starts[word_idx] + positions
        edges = self._choose_edges(nodes, key + offsets.view(np.uint64))
        path = np.fromiter(_iter_path_offsets(self.length[edges].tolist()), np.int64)
        walk[offsets[path]] = edges[path]

    def _choose_edges(self, nodes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node, using a random number derived from its key."""
        edges = self.first_edge[nodes]
        residual = (splitmix64(keys) >> 11) * 2.0**-53 - self._chance[edges]
        pending = np.flatnonzero(residual >= 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= self._chance[edges[pending]]
            pending = pending[residual[pending] >= 0]
        return edges

    def _search(
        self, walks: list[np.ndarray], rng: np.random.Generator
    ) -> list[Sample]:
        """Repeatedly pop the best branch, sample a path from it, and split the rest into branches."""
        frontier = [_Branch(-rng.gumbel(), parent=0, offset=0, taken=())]
        samples = []
        for sample_idx, walk in enumerate(walks):
            if not frontier:
                break
            branch = heapq.heappop(frontier)
            if branch.taken:
                walk[: branch.offset] = walks[branch.parent][: branch.offset]
                self._redraw_word(walk, branch, rng)
            offsets = np.flatnonzero(walk != _NO_EDGE)
            edges = walk[offsets]
            log_probs = self.log_chance[edges]
            samples.append((self.piece[edges], float(log_probs.sum())))

            start = np.searchsorted(offsets, branch.offset)
            with np.errstate(divide="ignore"):
                branch_log_probs = np.log(-np.expm1(log_probs[start:]))
            if branch.taken:
                other_edges = self._other_edges((*branch.taken, edges[start]))
                branch_log_probs[0] = np.logaddexp.reduce(self.log_chance[other_edges])
            log_masses = (np.cumsum(log_probs) - log_probs)[start:] + branch_log_probs
            costs = np.log(rng.standard_exponential(len(log_masses))) - log_masses
            # At most this many branches can still be expanded or determine the threshold.
            max_branches = min(len(walks) - sample_idx, len(costs))
            for step in np.argpartition(costs, max_branches - 1)[
                :max_branches
            ].tolist():
                if costs[step] < math.inf:
                    taken = (*(branch.taken if step == 0 else ()), edges[start + step])
                    cost = np.logaddexp(branch.cost, costs[step])
                    heapq.heappush(
                        frontier,
                        _Branch(cost, sample_idx, offsets[start + step], taken),
                    )
        threshold = -frontier[0].cost if frontier else -math.inf
        return [
            Sample(ids, score, _log_inclusion_probability(score - threshold))
            for ids, score in samples
        ]

    def _other_edges(self, taken: tuple[int, ...]) -> list[int]:
        next_node = np.searchsorted(self.first_edge, taken[0], side="right")
        siblings = range(*self.first_edge[next_node - 1 : next_node + 1])
        return [edge for edge in siblings if edge not in taken]

    def _redraw_word(
        self, walk: np.ndarray, branch: _Branch, rng: np.random.Generator
    ) -> None:
        """Resample from an untaken edge until the word ends or the path rejoins ``walk``."""
        offset = branch.offset
        edges = self._other_edges(branch.taken)
        while True:
            edge = max(
                edges, key=lambda candidate: self.log_chance[candidate] + rng.gumbel()
            )
            walk[offset : offset + self.length[edge]] = _NO_EDGE
            walk[offset] = edge
            offset = offset + self.length[edge]
            node = self.target[edge]
            if node == _WORD_END or walk[offset] != _NO_EDGE:
                return
            edges = range(*self.first_edge[node : node + 2])


def _iter_path_offsets(lengths: Sequence[int]) -> Iterator[int]:
    """Yield the offsets visited by starting at 0 and advancing by ``lengths[offset]``."""
    offset = 0
    while offset < len(lengths):
        yield offset
        offset += lengths[offset]


def _log_inclusion_probability(gap: float) -> float:
    """Return the log-probability that a Gumbel located ``gap`` above a threshold exceeds it."""
    if gap < -30:
        return gap
    return math.log(-math.expm1(-math.exp(min(gap, 30))))
