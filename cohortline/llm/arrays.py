"""Vectorised array utilities for runs, intervals, word splitting and rolling hashes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_STIR_1 = 0xBF58476D1CE4E5B9
_STIR_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_STIR_1)
    values = (values ^ (values >> 27)) * np.uint64(_STIR_2)
    return values ^ (values >> 31)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``(group_id, index)`` pairs with ``index < counts[group_id]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def slices_outside_intervals[S: Sequence](
    items: S, starts: Sequence[int], ends: Sequence[int]
) -> list[S]:
    """Return the slices of ``items`` before, between and after the sorted intervals."""
    return [items[start:end] for start, end in zip([0, *ends], [*starts, len(items)])]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and 64-bit offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def from_binary_array(strings: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets of an Arrow binary array. Inverse of ``to_binary_array``."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def rolling_hashes(symbols: np.ndarray, width: int, base: int = GOLDEN) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window of ``width`` symbols: a polynomial in an odd base, modulo 2**64.

    Instead of rolling symbol by symbol, it subtracts prefix sums and divides out each window's power of the base.
    """
    n_windows = max(len(symbols) - width + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.cumprod(np.full(len(symbols), base, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(n_windows, pow(base, -1, 1 << 64), np.uint64))
    return mix64((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers)


@dataclass(frozen=True)
class Words:
    """Word spans in the concatenated bytes of a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], is_word_byte: bytes = NOT_WHITESPACE
    ) -> "Words":
        """Split texts into words using the 256-entry ``is_word_byte`` lookup table, which must exclude line feeds."""
        data = b"\n".join(texts)
        starts, ends = find_true_runs(np.frombuffer(data.translate(is_word_byte), bool))
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, counts_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        group_ids, chunk_indices = expand_counts((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[group_ids]
        byte_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and global first-word index of each sliding window of ``width`` words within a text."""
        text_ids, starts = expand_counts(np.maximum(self.counts - width + 1, 0))
        return text_ids, self.offsets[text_ids] + starts
