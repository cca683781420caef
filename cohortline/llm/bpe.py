"""Byte-pair encoding (BPE) implemented as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if no merge crosses the boundary between any two
adjacent tokens (Berglund and van der Merwe, 2023). A non-deterministic transducer can therefore propose token
boundaries and validate each pair. A deterministic state is the set of candidate tokenizations consistent with the
bytes read so far, and a token is emitted once all candidates share it. The required lookahead is bounded by the
vocabulary, regardless of input length.
"""

import base64
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cohortline.llm.arrays import GOLDEN, to_binary_array, from_binary_array
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

N_BYTES = 256
# To bound task memory, the transducer resets between chunks once it has cached this many transitions.
MAX_MOVES = 750_000
SYMBOLS_PER_RUN = 1 << 18

_SINGLE_BYTES = [bytes([byte]) for byte in range(N_BYTES)]
_NO_MERGE_RANK = 1 << 62
# The input alphabet is the 256 byte values plus an end-of-piece marker.
_END, _N_SYMBOLS = N_BYTES, N_BYTES + 1
_SLOT_BITS = 21
_MIN_VECTORIZED_BATCH = 32


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, with the merge pair for every token except the 256 single bytes."""

    tokens: Sequence[bytes]
    halves: Sequence[tuple[int, int] | None]

    @classmethod
    def parse(cls, rank_file: bytes) -> "Vocabulary":
        """Parse a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        ranked = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, rank_file.strip().splitlines())
        )
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError("ranks must count up from 0 without gaps")
        return cls.of([base64.b64decode(token) for _, token in ranked])

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary from tokens in rank order, recovering their merge pairs."""
        if sorted(tokens[:N_BYTES]) != _SINGLE_BYTES:
            raise ValueError("the first 256 tokens must be the single bytes")
        ranks = {token: rank for rank, token in enumerate(tokens[:N_BYTES])}
        vocabulary = cls(tokens, merges := [None] * N_BYTES)
        for token in tokens[N_BYTES:]:
            splits = (
                (ranks.get(token[:i]), ranks.get(token[i:]))
                for i in range(1, len(token))
            )
            pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and vocabulary.stay_apart(*pair, ranks)
                ),
                None,
            )
            if pair is None:
                raise ValueError(
                    f"token {token!r} is not the merge of two tokens of lower rank"
                )
            ranks[token] = len(merges)
            merges.append(pair)
        return vocabulary

    def stay_apart(self, left: int, right: int, ranks: dict[bytes, int]) -> bool:
        """Check whether the concatenated bytes of two tokens encode back to the same pair.

        Undo their merges in reverse order, checking at each step that no earlier merge crosses the boundary.
        """
        tokens = self.tokens
        merges = self.halves
        rank_limit = _NO_MERGE_RANK
        while ranks.get(tokens[left] + tokens[right], _NO_MERGE_RANK) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, merges[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right + 1, merges[right][0]
        return False


class Transducer:
    """BPE encoder for byte strings. Each state represents bytes that have been read but not yet emitted as tokens.

    States and transitions (``moves``) are assigned ids on first use. Transitions are keyed by state and symbol.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._unfinished = {
            token[:i] for token in vocabulary.tokens for i in range(len(token))
        }
        self._start_afresh()

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each piece as packed 32-bit integers."""
        data, offsets = from_binary_array(pieces)
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int16), offsets[1:], _END
        )
        packed = bytearray()
        piece_offsets = [offsets[:1]]
        pending = b""
        for start in range(0, len(symbols), SYMBOLS_PER_RUN):
            if len(self.moves) >= MAX_MOVES:
                self._start_afresh()
            chunk = symbols[start : start + SYMBOLS_PER_RUN]
            path = self._path(self._state(pending), chunk)
            emitted, ends = from_binary_array(
                to_binary_array(
                    bytes(self._outputs), np.array(self._output_offsets)
                ).take(path)
            )
            piece_offsets.append(len(packed) + ends[1:][chunk == _END])
            packed += emitted
            pending = self.states[self._targets[path[-1]]]
        return to_binary_array(bytes(packed), np.concatenate(piece_offsets))

    def _start_afresh(self) -> None:
        self.states, self._state_numbers = [b""], {b"": 0}
        # Maps keys to transition ids, which index the target states and emitted tokens.
        self.moves: dict[int, int] = {}
        self._targets, self._outputs, self._output_offsets = (
            array("q"),
            array("i"),
            array("q", [0]),
        )
        # Direct-mapped cache for vectorised lookups. Each slot holds the latest (key, transition id) hashed to it.
        self._recent = np.full((1 << _SLOT_BITS, 2), -1, np.int32)
        # The tokens each state emits at end of input.
        self._endings: dict[bytes, tuple[int, ...]] = {b"": ()}

    def _path(self, state: int, symbols: np.ndarray) -> np.ndarray:
        """Return the transition id for each symbol.

        Pieces advance as a vectorised batch, with a scalar fallback for the last few long ones.
        """
        path = np.empty(len(symbols), np.int32)
        ends = np.append(np.flatnonzero(symbols[:-1] == _END) + 1, len(symbols))
        positions = np.append(0, ends[:-1])
        states = np.append(state, np.zeros(len(ends) - 1, np.int64))
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            path[positions] = transitions = self._moves_of(
                states * _N_SYMBOLS + symbols[positions]
            )
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = np.frombuffer(self._targets, np.int64)[transitions[active]]
        for start, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist()
        ):
            for position, symbol in enumerate(symbols[start:end].tolist(), start):
                path[position] = transition = self._move(state * _N_SYMBOLS + symbol)
                state = self._targets[transition]
        return path

    def _moves_of(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * np.uint64(GOLDEN) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        cached_keys, transitions = self._recent.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        unique_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        resolved = np.array([*map(self._move, unique_keys.tolist())], np.int32)
        self._recent[slots[misses[first_indices]]] = np.column_stack(
            [unique_keys, resolved]
        )
        transitions[misses] = resolved[inverse]
        return transitions

    def _move(self, key: int) -> int:
        transition = self.moves.get(key)
        if transition is None:
            state, symbol = divmod(key, _N_SYMBOLS)
            emitted, pending = self._step(self.states[state], symbol)
            transition = self.moves[key] = len(self._targets)
            self._targets.append(self._state(pending))
            self._outputs.extend(emitted)
            self._output_offsets.append(len(self._outputs) * self._outputs.itemsize)
        return transition

    def _state(self, pending: bytes) -> int:
        state_id = self._state_numbers.setdefault(pending, len(self.states))
        if state_id == len(self.states):
            self.states.append(pending)
        return state_id

    def _step(self, pending: bytes, symbol: int) -> tuple[tuple[int, ...], bytes]:
        """Consume one symbol and return the common prefix of all candidate tokenizations and the pending bytes."""
        if symbol == _END:
            return self._ending(pending), b""
        buffer = pending + _SINGLE_BYTES[symbol]
        prefixes = self._unfinished
        tokens = self.vocabulary.tokens
        if buffer in prefixes:
            return (), buffer
        emitted = commonprefix(
            [
                self._ending(buffer[:i])
                for i in range(len(buffer) + 1)
                if buffer[i:] in prefixes
            ]
        )
        return emitted, buffer[sum([len(tokens[token]) for token in emitted]) :]

    def _ending(self, state: bytes) -> tuple[int, ...]:
        """Encode ``state`` at end of input by finding the one final token compatible with the preceding encoding."""
        encoding = self._endings.get(state)
        if encoding is None:
            for i in range(len(state)):
                if (token := self._ranks.get(state[i:])) is not None:
                    prefix_tokens = self._ending(state[:i])
                    if not prefix_tokens or self.vocabulary.stay_apart(
                        prefix_tokens[-1], token, self._ranks
                    ):
                        encoding = self._endings[state] = (*prefix_tokens, token)
                        break
        return encoding
