"""Incrementally decode token ids to text, handling UTF-8 characters that span token boundaries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cohortline.llm.arrays import (
    from_binary_array,
    slices_outside_intervals,
    find_true_runs,
)
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Decoder state: the valid range for each remaining byte of the current character.
State = tuple[range, ...]
INITIAL_STATE: State = ()

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Well-formed UTF-8 byte sequences from the Unicode Standard, keyed by leading byte.
_AFTER_FIRST_BYTE: dict[int, State] = {
    **dict.fromkeys(range(0x00, 0x80), INITIAL_STATE),
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_INVALID_BYTE = b"\xff"


class StreamDecoder:
    """Incremental decoder that emits each character as soon as it is complete, buffering at most three bytes.

    Each maximal ill-formed subpart and each out-of-vocabulary id becomes one replacement character.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self._state = INITIAL_STATE
        self._held = bytearray()
        self._tokens = pa.array([*tokens, _INVALID_BYTE], pa.large_binary())
        self._is_whole = np.array(
            [
                *(token.isascii() or self._is_well_formed(token) for token in tokens),
                False,
            ]
        )

    def feed(self, token_ids: Sequence[int] | np.ndarray) -> str:
        """Consume the next tokens and return any newly completed characters."""
        ids = np.asarray(token_ids, np.int64)
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        (data, offsets), is_ill_formed = (
            from_binary_array(self._tokens.take(ids)),
            ~self._is_whole[ids],
        )
        # A well-formed token ends on a character boundary, so a well-formed token right after it needs no validation.
        needs_validation = (
            is_ill_formed | np.append(bool(self._state), is_ill_formed)[:-1]
        )
        starts, ends = (
            offsets[bounds].tolist() for bounds in find_true_runs(needs_validation)
        )
        sanitized_runs = [
            self._step_through(data[start:end]) for start, end in zip(starts, ends)
        ]
        return b"".join(
            valid + sanitized
            for valid, sanitized in zip(
                slices_outside_intervals(data, starts, ends), [*sanitized_runs, b""]
            )
        ).decode()

    def finish(self) -> str:
        """Reset the decoder, returning a replacement character if the stream ended mid-character."""
        tail = REPLACEMENT.decode() if self._state else ""
        self._state, self._held = INITIAL_STATE, bytearray()
        return tail

    def _is_well_formed(self, token: bytes) -> bool:
        sanitized = self._step_through(token)
        return not self.finish() and sanitized == token

    def _step_through(self, data: bytes) -> bytes:
        output = bytearray()
        for byte in data:
            if self._state and byte not in self._state[0]:
                output += self.finish().encode()
            next_state = self._state[1:] if self._state else _AFTER_FIRST_BYTE.get(byte)
            if next_state is None:
                output += REPLACEMENT
                continue
            self._state = next_state
            self._held.append(byte)
            if next_state == INITIAL_STATE:
                output += self._held
                self._held.clear()
        return bytes(output)
