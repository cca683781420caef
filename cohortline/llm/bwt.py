"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014): an interleave of the shards' rows sorted by the first h symbols is
refined to cover a longer prefix, preserving the order within each shard. Their algorithm adds one symbol per pass.
This implementation doubles h in each pass by pointer jumping on the successor mapping, and skips rows whose
position is final. The blocks of tied rows from each pass are used to compute longest common prefixes (LCPs).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortline.llm.arrays import duplicate_mask, counts_to_offsets, run_start_mask
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Alphabet: the end-of-shard sentinel, the string separator, then the 256 byte values.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


@dataclass(frozen=True)
class ShardBWT:
    """A shard's BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    preceding: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class MergedBWT:
    """The merged row order of several BWTs, with rows numbered consecutively across shards.

    Level ``i`` holds each row's block id after comparing 2**i symbols, and its successor row 2**i symbols ahead.
    """

    interleave: np.ndarray
    levels: Sequence[tuple[np.ndarray, np.ndarray]]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes for each pair of rows. Exact up to the merge depth."""
        left, right, lcp = left.copy(), right.copy(), np.zeros(len(left), np.int64)
        for level, (blocks, successors) in reversed(list(enumerate(self.levels))):
            tied = np.flatnonzero(blocks[left] == blocks[right])
            lcp[tied] += 1 << level
            left[tied], right[tied] = successors[left[tied]], successors[right[tied]]
        return lcp


def encode_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Encode a shard's strings as one symbol array, delimited by ``SEPARATOR`` and terminated by ``END``."""
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8) + np.uint16(
        FIRST_BYTE
    )
    symbols[counts_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        SEPARATOR
    )
    symbols[-1] = END
    return symbols


def transform(symbols: np.ndarray) -> ShardBWT:
    """Compute a shard's BWT and suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size, depth = len(symbols), _SYMBOLS_PER_KEY
    padded = np.append(symbols, np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(duplicate_mask(is_run_start))
        suffixes, slots = suffixes[tied], slots[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return ShardBWT(symbols[suffix_array - 1], suffix_array)


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Interleave the rows of several BWTs so that they are sorted by at least the first ``depth`` symbols.

    Requires only the BWTs, not the original texts.
    """
    offsets = counts_to_offsets([len(shard) for shard in transforms])
    size = int(offsets[-1])
    # Inverse LF mapping: the k-th row starting with a symbol maps to the row of its k-th occurrence in the BWT.
    successors = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[successors]
    symbol_ranks = np.cumsum(np.bincount(first_symbols) > 0)
    blocks = symbol_ranks[first_symbols] - 1
    n_blocks = int(symbol_ranks[-1])

    rows = np.arange(size)
    slots = np.arange(size)
    interleave = np.empty(size, np.int64)
    levels = [(blocks.astype(np.int32), successors.astype(np.int32))]
    for passes_left in reversed(range(max(depth - 1, 1).bit_length())):
        keys = blocks[rows] * n_blocks + blocks[successors[rows]]
        if passes_left and len(rows) == size and n_blocks**2 < 2**31:
            blocks, n_blocks = keys, n_blocks**2
        else:
            # Keys are already sorted within each shard, so the stable sort only merges these runs.
            order = np.argsort(keys, kind="stable")
            merged = rows[order]
            is_run_start = run_start_mask(keys[order])
            interleave[slots] = merged
            blocks[merged], n_blocks = np.maximum.accumulate(slots * is_run_start), size
            tied = duplicate_mask(is_run_start)
            unresolved = np.empty(len(rows), bool)
            unresolved[order] = tied
            rows = rows[np.flatnonzero(unresolved)]
            slots = slots[np.flatnonzero(tied)]
        successors = successors[successors]
        levels.append((blocks.astype(np.int32), successors.astype(np.int32)))
    return MergedBWT(interleave, levels)
