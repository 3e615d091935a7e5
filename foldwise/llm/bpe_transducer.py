"""Byte-pair encoding as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if no merge would have joined two adjacent tokens
(Berglund, Martens and van der Merwe 2024). A non-deterministic transducer can therefore traverse the token trie, branch
at each possible token boundary, and reject invalid adjacent pairs. It is determinized by the subset construction with
delayed output (Mohri 1997): a state is the set of active hypotheses, and a token is emitted once they all agree on it.
The output delay is bounded by the merges, not by the input. There are too many states to precompute, so each is built
lazily on first use.
"""

from __future__ import annotations

import base64
import marshal
import math
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from foldwise.llm.batches import enumerate_groups, counts_to_offsets

MAX_ARCS = 750_000
SYMBOLS_PER_WINDOW = 2**17

_END_OF_PIECE = 256
_START_STATE = 0
_TRIE_ROOT = 0
_SMALL_BATCH_PIECES = 16
# A hypothesis's pending tokens (completed but not yet emitted), and the trie node of the token being read.
TokenHypothesis = tuple[tuple[int, ...], int]


@dataclass(frozen=True)
class MergeTable:
    """Token bytes by id, and the pair of tokens merged to form each multi-byte token. Lower ids merge first."""

    labels: dict[int, bytes]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def parse(cls, rank_file: bytes) -> MergeTable:
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        return cls.of({base64.b64decode(label): int(rank) for label, rank in lines})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> MergeTable:
        """Recover the merges from ranks, which must cover every byte and build each token from two earlier ones."""
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and a rank of its own for each."
            )
        merge_pairs = {
            rank: _halves(label, ranks)
            for label, rank in ranks.items()
            if len(label) > 1
        }
        return cls({rank: label for label, rank in ranks.items()}, merge_pairs)


def _halves(label: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    parts = [bytes([byte]) for byte in label]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank > ranks[label]:
            raise ValueError(
                f"The token {label!r} is not a merge of two earlier tokens."
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class BpeTransducer:
    """Single-pass BPE encoder. Cached states are cleared once ``max_arcs`` is exceeded, without affecting results.

    Arcs are numbered from 1. The state and a symbol's high bits select a page, and the low bits select the arc in it.
    """

    def __init__(
        self,
        merges: MergeTable,
        max_arcs: int = MAX_ARCS,
        window: int = SYMBOLS_PER_WINDOW,
    ):
        self._halves = merges.halves
        self._merged = {pair: token for token, pair in merges.halves.items()}
        self._trie = _build_trie(merges.labels)
        self._max_arcs, self._window = max_arcs, window
        self._forget()

    @property
    def n_states(self) -> int:
        return len(self._packed_guesses)

    @property
    def longest_delay(self) -> int:
        """The maximum number of pending tokens in any state built so far."""
        return max(
            len(pending)
            for state in range(self.n_states)
            for pending, _ in self._guesses_of(state)
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces of ``data`` delimited by ``offsets``, returning concatenated ids and per-piece offsets."""
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_PIECE)
        ids = [np.zeros(0, np.uint32)]
        ends = [np.zeros(1, np.int64)]
        n_ids = 0
        state = _START_STATE
        for start in range(0, len(symbols), self._window):
            if len(self._output_ends) > self._max_arcs:
                hypotheses = self._guesses_of(state)
                self._forget()
                state = self._state_of(hypotheses)
            window = symbols[start : start + self._window]
            arcs = self._follow(state, window)
            emitted, counts = self._outputs_of(arcs)
            ids.append(emitted)
            ends.append(n_ids + counts_to_offsets(counts)[1:][window == _END_OF_PIECE])
            n_ids = n_ids + len(emitted)
            state = self._targets.item(arcs[-1])
        return np.concatenate(ids), np.concatenate(ends)

    def may_follow(self, left: int, right: int) -> bool:
        """Check if two tokens can be adjacent: undo their merges, latest first, looking for an earlier one across."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # On equal ranks the leftmost merge applies first, which is the one across the token boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _follow(self, state: int, symbols: np.ndarray) -> np.ndarray:
        """Return the arc for each symbol. New pieces begin in the start state, so all can advance in lockstep."""
        arcs = np.empty(len(symbols), np.int32)
        has_next = np.append(symbols[:-1] != _END_OF_PIECE, False)
        positions = np.append(0, np.flatnonzero(~has_next[:-1]) + 1)
        states = np.append(state, np.full(len(positions) - 1, _START_STATE))
        while len(positions) > _SMALL_BATCH_PIECES:
            step_symbols = symbols[positions]
            step_arcs = self._arcs[
                self._pages[states, step_symbols >> 4], step_symbols & 15
            ]
            cache_misses = np.flatnonzero(step_arcs == 0)
            step_arcs[cache_misses] = list(
                map(
                    self._arc,
                    states[cache_misses].tolist(),
                    step_symbols[cache_misses].tolist(),
                )
            )
            arcs[positions] = step_arcs
            is_active = has_next[positions]
            positions = positions[is_active] + 1
            states = self._targets[step_arcs[is_active]]
        for position, state in zip(positions.tolist(), states.tolist()):
            for position in range(
                position, position + has_next[position:].argmin() + 1
            ):
                arcs[position] = arc = self._arc(state, symbols.item(position))
                state = self._targets.item(arc)
        return arcs

    def _outputs_of(self, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated output tokens of the given arcs, and the token count of each arc."""
        ends = np.asarray(self._output_ends)
        starts = ends[arcs - 1]
        counts = ends[arcs] - starts
        arc_indices, positions = enumerate_groups(counts)
        return np.asarray(self._outputs)[starts[arc_indices] + positions], counts

    def _arc(self, state: int, symbol: int) -> int:
        """Return the arc for a state and symbol, building it on first use."""
        if not (page := self._pages.item(state, symbol >> 4)):
            page = self._pages[state, symbol >> 4] = self._n_pages = self._n_pages + 1
        if not (arc := self._arcs.item(page, symbol & 15)):
            arc = self._arcs[page, symbol & 15] = len(self._output_ends)
            self._targets[arc], emitted = self._step(self._guesses_of(state), symbol)
            self._outputs.extend(emitted)
            self._output_ends.append(len(self._outputs))
        return arc

    def _step(
        self, hypotheses: list[TokenHypothesis], symbol: int
    ) -> tuple[int, tuple[int, ...]]:
        """Return the next state and the tokens to emit, which are the common prefix of all hypotheses."""
        if symbol == _END_OF_PIECE:
            return _START_STATE, next(
                pending for pending, node in hypotheses if node == _TRIE_ROOT
            )
        hypotheses = self._advanced(hypotheses, symbol)
        lowest = min(hypotheses)[0]
        highest = max(hypotheses)[0]
        prefix_len = 0
        while prefix_len < len(lowest) and lowest[prefix_len] == highest[prefix_len]:
            prefix_len += 1
        return (
            self._state_of(
                [(pending[prefix_len:], node) for pending, node in hypotheses]
            ),
            lowest[:prefix_len],
        )

    def _advanced(
        self, hypotheses: list[TokenHypothesis], byte: int
    ) -> list[TokenHypothesis]:
        """Advance the hypotheses by one byte. Encodings are unique, so exactly one can complete a token here."""
        in_progress, completed = [], None
        for pending, node in hypotheses:
            if trie_entry := self._trie.get(node + byte):
                child_node, token = trie_entry
                if child_node:
                    in_progress.append((pending, child_node))
                if (
                    not completed
                    and token is not None
                    and (not pending or self.may_follow(pending[-1], token))
                ):
                    completed = (*pending, token)
        return [*in_progress, (completed, _TRIE_ROOT)]

    def _state_of(self, hypotheses: list[TokenHypothesis]) -> int:
        # Marshal version 2 has no back references, so equal hypotheses serialize to identical bytes.
        # The serialized form takes a fifth of the memory.
        serialized = marshal.dumps(hypotheses, 2)
        state = self._states.setdefault(serialized, self.n_states)
        if state == self.n_states:
            self._packed_guesses.append(serialized)
        return state

    def _guesses_of(self, state: int) -> list[TokenHypothesis]:
        return marshal.loads(self._packed_guesses[state])

    def _forget(self) -> None:
        capacity = self._max_arcs + self._window + 2
        self._pages, self._arcs = np.zeros((capacity, 17), np.int32), np.zeros(
            (capacity, 16), np.int32
        )
        self._targets, self._n_pages = np.zeros(capacity, np.int32), 0
        self._outputs, self._output_ends = array("I"), array("i", [0])
        self._states, self._packed_guesses = {}, []
        self._state_of([((), _TRIE_ROOT)])


def _build_trie(
    labels: Mapping[int, bytes],
) -> dict[int, tuple[int | None, int | None]]:
    """Build a trie mapping ``node + byte`` to the child node and the token ending there, each None if absent.

    Node ids are multiples of 256 so that the sum is a unique key.
    """
    label_to_token = {label: token for token, label in labels.items()}
    prefixes = sorted(
        {label[:length] for label in label_to_token for length in range(len(label))}
    )
    prefix_to_node = {prefix: index << 8 for index, prefix in enumerate(prefixes)}
    paths = (path for path in {*prefix_to_node, *label_to_token} if path)
    return {
        prefix_to_node[path[:-1]]
        + path[-1]: (prefix_to_node.get(path), label_to_token.get(path))
        for path in paths
    }
