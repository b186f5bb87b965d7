"""Subword lattices for a batch of texts, with forward Viterbi scoring and backward A* for n-best segmentation."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickspark.llm.batches import flatten_binary_array

_START = 256
_NO_PIECE = -1
# UTF-8 character length indexed by leading byte; 0 for continuation bytes and the start marker.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4, 0], [0x80, 0x40, 0x20, 0x10, 0x10, 1])


@dataclass(frozen=True)
class Vocabulary:
    """The byte string and log-probability of each subword piece, indexed by id.

    Only the ids in ``ordinary`` are matched against text. A character without its own piece falls back to
    byte pieces, whose ids are given by ``byte_ids``.
    """

    spellings: Sequence[bytes]
    scores: Sequence[float]
    ordinary: Sequence[int]
    byte_ids: Sequence[int]
    leading_space: bool = True


class Trie:
    """A trie of the ordinary pieces, stored as a byte transition table. State 0 is the dead state and 1 is the root."""

    def __init__(self, vocabulary: Vocabulary):
        piece_to_id = {
            vocabulary.spellings[piece_id]: piece_id for piece_id in vocabulary.ordinary
        }
        prefixes = {piece[:n] for piece in piece_to_id for n in range(1, len(piece))}
        # Number internal states first so that all leaf states can share the last row.
        states = {
            prefix: n
            for n, prefix in enumerate(
                [None, b"", *prefixes, *(piece_to_id.keys() - prefixes)]
            )
        }
        self.last_row = len(prefixes) + 2
        self.moves = np.zeros(
            (self.last_row + 1, _START + 1), np.min_scalar_type(len(states))
        )
        self.piece = np.array(
            [piece_to_id.get(prefix, _NO_PIECE) for prefix in states], np.int32
        )
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for prefix, state in itertools.islice(states.items(), 2, None):
            self.moves[states[prefix[:-1]], prefix[-1]] = state
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # Quantize to multiples of 2 ** -16 so that sums are exact and ties do not depend on summation order.
        self.scores = np.append(
            np.round(np.array(vocabulary.scores) * 2**16) / 2**16, -np.inf
        )

    def unit_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that no piece can span. The units between them are segmented independently."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class Lattice:
    """The concatenated lattices of several units, with precomputed forward scores.

    Unit ``u`` spans nodes ``first[u]`` to ``last[u]``. ``edges[n - 1, node]`` is the ``n``-byte piece that ends
    at the node. ``best`` and ``second`` are the scores of the two best paths from the unit's start to each node.
    """

    def __init__(self, trie: Trie, units: pa.Array):
        data, offsets = flatten_binary_array(units)
        self.scores = trie.scores
        self.first = offsets[:-1] + np.arange(len(units))
        self.last = self.first + np.diff(offsets)
        self.edges = _edges(
            trie, np.insert(data.astype(np.int16), offsets[:-1], _START)
        )
        self._forward()

    def _forward(self) -> None:
        """Run the Viterbi forward pass on all units, byte by byte. Sorting longest first keeps active units a prefix."""
        max_piece_length, n_nodes = self.edges.shape
        self.best, self.second, self.step = (
            np.zeros(n_nodes),
            np.full(n_nodes, -np.inf),
            np.zeros(n_nodes, np.int64),
        )
        lengths = self.last - self.first
        starts = self.first[np.argsort(-lengths)]
        for depth, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1], 1
        ):
            nodes = starts[:n_active] + depth
            unit_indices = np.arange(n_active)
            prev_nodes = nodes - np.arange(1, min(depth, max_piece_length) + 1)[:, None]
            edge_scores = self.scores.take(
                self.edges[: len(prev_nodes)].take(nodes, axis=1)
            )
            path_scores = self.best.take(prev_nodes) + edge_scores
            best_edges = path_scores.argmax(axis=0)
            self.best[nodes], self.step[nodes] = (
                path_scores[best_edges, unit_indices],
                best_edges + 1,
            )
            path_scores[best_edges, unit_indices] = (
                self.second[nodes - best_edges - 1]
                + edge_scores[best_edges, unit_indices]
            )
            self.second[nodes] = path_scores.max(axis=0)

    def best_paths(self) -> pa.Array:
        """Return the piece ids of each unit's best segmentation."""
        on_path = np.zeros(len(self.best), bool)
        nodes = self.last
        while len(nodes := nodes[self.step[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self.step[nodes]
        ends = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(ends, self.first), len(ends))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.edges[self.step[ends] - 1, ends]
        )


class BackwardSearch:
    """Backward A* search over consecutive units, using the forward scores as an exact heuristic."""

    def __init__(self, lattice: Lattice):
        unit_scores = lattice.best[lattice.last]
        node_counts = lattice.last - lattice.first + 1
        self.first = lattice.first.tolist()
        self.last = lattice.last.tolist()
        self.ahead = memoryview(
            lattice.best + np.repeat(np.cumsum(unit_scores) - unit_scores, node_counts)
        )
        self.edges = lattice.edges.T
        self.scores = memoryview(lattice.scores)

    def paths(
        self, first_unit: int, last_unit: int, n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the top ``n_best`` segmentations as (score gap to the best path, piece ids per unit).

        The heuristic is exact, so the queue only needs to keep its top ``n_best`` entries.
        """
        goal = self.first[first_unit]
        end = self.last[last_unit]
        counter = itertools.count()
        # Break ties in favour of the path nearest the goal, so that ties never widen the search.
        queue = [(0.0, end, next(counter), None)]
        while queue:
            score_gap, node, _, tail = queue.pop(0)
            if node == goal:
                yield score_gap, _by_unit(tail)
                n_best -= 1
            else:
                for prev_node, piece_id, score in self._incoming(node) or [
                    (node - 1, _NO_PIECE, 0.0)
                ]:
                    edge_cost = self.ahead[node] - self.ahead[prev_node] - score
                    bisect.insort(
                        queue,
                        (
                            score_gap + edge_cost,
                            prev_node,
                            next(counter),
                            (piece_id, tail),
                        ),
                    )
            del queue[n_best:]

    def _incoming(self, node: int) -> list[tuple[int, int, float]]:
        incoming_edges = enumerate(self.edges[node].tolist(), 1)
        return [
            (node - length, piece_id, self.scores[piece_id])
            for length, piece_id in incoming_edges
            if piece_id != _NO_PIECE
        ]


def _by_unit(tail: tuple | None) -> list[list[int]]:
    units = [[]]
    while tail:
        piece_id, tail = tail
        if piece_id == _NO_PIECE:
            units.append([])
        else:
            units[-1].append(piece_id)
    return units


def _edges(trie: Trie, text: np.ndarray) -> np.ndarray:
    """Build edges by traversing the trie from all characters at once. Unknown characters get one fallback edge per byte."""
    text = np.append(text, _START)
    char_lengths = _CHARACTER_BYTES.take(text)
    starts = np.flatnonzero(char_lengths)
    states = np.ones(len(starts), np.int64)
    in_vocabulary = np.zeros(len(text), bool)
    layers = []
    while len(starts) or not layers:
        ends = starts + len(layers)
        states = trie.moves[np.minimum(states, trie.last_row), text[ends]].astype(
            np.int64
        )
        layers.append(np.full(len(text) - 1, _NO_PIECE, np.int32))
        active = np.flatnonzero(states)
        starts = starts[active]
        ends = ends[active]
        states = states[active]
        layers[-1][ends] = piece_ids = trie.piece[states]
        matched_char_starts = starts[
            (piece_ids != _NO_PIECE) & (char_lengths[starts] == len(layers))
        ]
        in_vocabulary[matched_char_starts[:, None] + np.arange(len(layers))] = True
    fallback_positions = np.flatnonzero(~in_vocabulary & (text != _START))
    layers[0][fallback_positions] = trie.byte_ids[text[fallback_positions]]
    return np.array(layers)
