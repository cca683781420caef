"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortline.llm.arrays import (
    GOLDEN,
    Words,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
    rolling_hashes,
)
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Shingles:
    """64-bit shingle hashes for a batch of texts, in text order. Text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, bodies: Sequence[bytes], width: int) -> "Shingles":
        """Hash every window of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
        words = Words.of(bodies)
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        word_hashes = np.insert(
            words.hashes(),
            np.repeat(words.offsets[1:], padded_counts - words.counts),
            0,
        )
        counts = np.maximum(padded_counts - width + 1, 0)
        text_idx, starts = expand_counts(counts)
        return cls(
            rolling_hashes(word_hashes, width)[
                counts_to_offsets(padded_counts)[text_idx] + starts
            ],
            counts_to_offsets(counts),
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, text index) pairs, sorted by hash."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        text_idx = np.repeat(np.arange(len(self)), np.diff(self.offsets))[order]
        is_distinct = run_start_mask(hashes, text_idx)
        return hashes[is_distinct], text_idx[is_distinct]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text_slice: slice) -> "Shingles":
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        return Shingles(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``n_trees`` tries, each indexing texts by a signature of ``depth`` MinHash values.

    Two texts with Jaccard similarity s share a signature prefix of length d in one tree with probability s**d.
    """

    n_trees: int = 32
    depth: int = 8
    seed: int = 42

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that a pair with this similarity shares a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.n_trees

    def prefix_for(self, similarity: float, target_recall: float) -> int:
        """Return the longest prefix length that reaches ``target_recall`` at the given similarity."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_length) >= target_recall:
                return prefix_length
        raise ValueError(
            f"{self.n_trees} trees cannot reach a recall of {target_recall} at similarity {similarity}"
        )

    def labels(self, shingles: Shingles) -> np.ndarray:
        """Compute MinHash signatures of shape (n_texts, n_trees, depth). Texts without shingles get zeros."""
        nonempty_idx = np.flatnonzero(np.diff(shingles.offsets))
        starts = shingles.offsets[nonempty_idx]
        odd_hashes = shingles.hashes.astype(np.uint32) | np.uint32(1)
        seeds = np.arange(self.n_trees * self.depth, dtype=np.uint64) * np.uint64(
            GOLDEN
        ) + np.uint64(self.seed)
        signatures = np.zeros((len(shingles), len(seeds)), np.uint32)
        for i, multiplier in enumerate(mix64(seeds).astype(np.uint32) | np.uint32(1)):
            signatures[nonempty_idx, i] = np.minimum.reduceat(
                odd_hashes * multiplier, starts
            )
        return signatures.reshape(-1, self.n_trees, self.depth)

    def subtrees(self, signatures: np.ndarray, prefix_length: int) -> np.ndarray:
        """Hash each signature prefix to a 64-bit trie node id, one per text and tree."""
        node_ids = mix64(np.arange(1, self.n_trees + 1, dtype=np.uint64))
        for level in range(prefix_length):
            node_ids = mix64(node_ids + signatures[:, :, level])
        return node_ids.view(np.int64)

    def candidates(self, signatures: np.ndarray, min_prefix_length: int) -> np.ndarray:
        """Return a boolean matrix of the pairs that collide in any tree. Intended for small sets of texts.

        The tries are represented by the sorted signatures and the longest common prefix (LCP) of adjacent entries.
        All are traversed bottom-up together, until every pair has collided or ``min_prefix_length`` is reached.
        """
        n_texts = len(signatures)
        text_idx, tree_idx = np.divmod(np.arange(n_texts * self.n_trees), self.n_trees)
        paths = np.column_stack([tree_idx, signatures.reshape(-1, self.depth)])
        order = np.lexsort(paths.T[::-1])
        lcp = np.append(
            -1,
            np.logical_and.accumulate(
                paths[order[1:]] == paths[order[:-1]], axis=1
            ).sum(axis=1)
            - 1,
        )

        text_bitsets = np.packbits(
            np.eye(n_texts, 64 * -(-n_texts // 64), dtype=bool), axis=1
        ).view(np.uint64)
        leaf_bitsets = text_bitsets[text_idx[order]]
        leaf_to_node = np.empty(len(order), np.int64)
        for prefix_length in range(self.depth, min_prefix_length - 1, -1):
            is_node_start = lcp < prefix_length
            leaf_to_node[order] = np.cumsum(is_node_start) - 1
            node_bitsets = np.bitwise_or.reduceat(
                leaf_bitsets, np.flatnonzero(is_node_start)
            )
            collisions = np.bitwise_or.reduce(
                node_bitsets[leaf_to_node.reshape(n_texts, self.n_trees)], axis=1
            )
            if np.bitwise_count(collisions).sum() == n_texts**2:
                break
        return np.unpackbits(collisions.view(np.uint8), axis=1, count=n_texts).view(
            bool
        )
