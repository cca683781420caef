"""Substring deduplication: removes passages seen earlier in a corpus, using Rabin-Karp hashes of all word windows.

Every window is hashed in two bases. One hash selects a bucket of about a million windows, and the other identifies
the window within that bucket. The collision probability per window is thus about 1e-13, at any corpus size.

Each task first deduplicates within its own block of text, so a very frequent passage is shuffled to its bucket only
once per block. The remaining windows are shuffled in packed form, at about nine bytes each.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    when,
)

from cohortline.llm.arrays import (
    Words,
    duplicate_mask,
    merge_intervals,
    run_start_mask,
    slices_outside_intervals,
    rolling_hashes,
)
from cohortline.llm.corpus import KEY, Corpus
from cohortline.llm.exchange import (
    broadcast_if_small,
    choose_num_partitions,
    checkpoint,
)
from cohortline.llm.tasks import (
    Columns,
    iter_blocks,
    clustered,
    map_partitions,
    iter_text_blocks,
    make_text_udf,
)
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_WINDOW = 20
TEXT_BYTES_PER_BUCKET = 6 << 20
BUCKETS_PER_PARTITION = 4
HASHING_BLOCK_BYTES = 4 << 20

_BUCKET_BASE = 0xD1342543DE82EF95
_STARTS_PER_MASK = 64


def dedup_substrings(
    docs: DataFrame, window: int = DEFAULT_WINDOW, single_spaces: bool = False
) -> DataFrame:
    """Remove from ``text`` every word covered by a run of ``window`` words that also occurs earlier.

    Words are separated by ASCII whitespace. Earlier means a smaller ``doc_id``, or the same id and a smaller word
    index, always in the original input. Identical rows therefore do not deduplicate each other. Null ids sort last.

    Adds ``n_words``, ``n_removed`` and ``removed``: the maximal half-open intervals [``start``, ``end``) of removed
    word indices. Words are removed with their trailing whitespace; with ``single_spaces``, the remaining words are
    joined by one space instead. No rows are dropped. A null text has no words and stays null.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = Corpus(docs)
    stats_by_id = corpus.texts.groupBy("id").agg(
        count("*").alias("n"), F.sum(octet_length("body")).alias("size")
    )
    max_rows_per_id, n_bytes = stats_by_id.selectExpr(
        "nvl(max(n), 0)", "nvl(sum(size), 0)"
    ).first()
    # The text hash (variant) would nearly double the shuffle size per window, and is not needed if ids are unique.
    rows = (
        corpus.rows
        if max_rows_per_id > 1
        else corpus.rows.withColumn("variant", lit(0).cast("long"))
    )
    duplicates = checkpoint(
        _find_repeated_windows(rows.select(corpus.body, *KEY), window, n_bytes)
    )

    schema = "kept BINARY, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>"
    dedup_udf = make_text_udf(
        partial(_remove_repeats, window=window, single_spaces=single_spaces), schema
    )
    deduped = rows.join(broadcast_if_small(duplicates), KEY, "left").withColumn(
        "cut", dedup_udf(corpus.body, "masks")
    )
    return corpus.result(
        deduped,
        text=when(corpus.text.isNotNull(), col("cut.kept").cast("string")),
        **{name: col("cut")[name] for name in ("n_words", "n_removed", "removed")},
    )


def _find_repeated_windows(texts: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Return ``masks`` for each text with duplicates: flattened (chunk, bitmask) pairs, 64 window starts per chunk."""
    n_partitions = choose_num_partitions(
        texts, n_bytes, TEXT_BYTES_PER_BUCKET * BUCKETS_PER_PARTITION
    )
    hash_windows = partial(
        _bucket_windows, window=window, n_buckets=n_partitions * BUCKETS_PER_PARTITION
    )
    packed_windows = map_partitions(
        texts, hash_windows, "bucket LONG, hashes BINARY, places BINARY"
    )
    schema = "id LONG, variant LONG, stretch LONG, bits LONG"
    masks = map_partitions(
        clustered(packed_windows, n_partitions, "bucket"),
        _find_duplicate_occurrences,
        schema,
    )
    merged = masks.groupBy(*KEY, "stretch").agg(bit_or("bits").alias("bits"))
    return merged.groupBy(KEY).agg(
        flatten(collect_list(array("stretch", "bits"))).alias("masks")
    )


def _bucket_windows(
    rows: Iterator[tuple], window: int, n_buckets: int
) -> Iterator[Columns]:
    """Pack each block's windows by bucket. Duplicates within a block go to a negative bucket, without hashes."""
    for block in iter_text_blocks(rows, HASHING_BLOCK_BYTES):
        bodies, ids, variants = zip(*block)
        words = Words.of(bodies)
        word_hashes, (text_idx, starts) = words.hashes(), words.windows(window)
        hashes = rolling_hashes(word_hashes, window)[starts]
        buckets = rolling_hashes(word_hashes, window, _BUCKET_BASE)[starts] % np.uint64(
            n_buckets
        )
        positions = np.stack(
            [
                np.array(ids)[text_idx],
                np.array(variants)[text_idx],
                starts - words.offsets[text_idx],
            ]
        )
        is_duplicate = _is_duplicate(hashes, positions)

        pending = np.flatnonzero(~is_duplicate)
        pending = pending[
            np.argsort(
                buckets[pending].astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
        ]
        groups = np.split(pending, np.flatnonzero(run_start_mask(buckets[pending])))[1:]
        records = [
            (
                int(buckets[group[0]]),
                hashes[group].tobytes(),
                _delta_encode(positions[:, group]),
            )
            for group in groups
        ]
        if is_duplicate.any():
            records.append(
                (
                    -1 - hash(ids) % n_buckets,
                    None,
                    _delta_encode(_to_bitmasks(positions[:, is_duplicate])),
                )
            )
        yield zip(*records)


def _find_duplicate_occurrences(parcels: Iterator[tuple]) -> Iterator[Columns]:
    """Yield bitmasks marking all but the first occurrence of each hash in a bucket."""
    for bucket, records in groupby(parcels, itemgetter(0)):
        if bucket < 0:
            yield from (_delta_decode(masks, 4) for _, _, masks in records)
            continue
        hashes = np.empty(0, np.uint64)
        positions = np.empty((3, 0), np.int64)
        # Only first occurrences are carried between blocks, so a hot key does not increase memory use.
        for block in iter_blocks(
            records, lambda record: len(record[1]) + 256, 2 * TEXT_BYTES_PER_BUCKET
        ):
            hashes = np.concatenate(
                [hashes, *(np.frombuffer(record[1], np.uint64) for record in block)]
            )
            positions = np.hstack(
                [positions, *(_delta_decode(record[2], 3) for record in block)]
            )
            is_duplicate = _is_duplicate(hashes, positions)
            yield _to_bitmasks(positions[:, is_duplicate])
            hashes = hashes[~is_duplicate]
            positions = positions[:, ~is_duplicate]


def _is_duplicate(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at a smaller id, or at the same id and a smaller start."""
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    has_duplicates = duplicate_mask(is_group_start)
    order = order[has_duplicates]
    is_group_start = is_group_start[has_duplicates]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    ids = positions[0, order]
    starts = positions[2, order]
    starts = np.where(
        ids == np.minimum.reduceat(ids, group_starts)[group_ids], starts, math.inf
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order] = starts > np.minimum.reduceat(starts, group_starts)[group_ids]
    return is_duplicate


def _to_bitmasks(positions: np.ndarray) -> np.ndarray:
    """Convert positions to rows of id, variant, chunk and bitmask, merging adjacent entries in the same chunk."""
    ids, variants, starts = positions
    chunks, shifts = np.divmod(starts, _STARTS_PER_MASK)
    run_starts = np.flatnonzero(run_start_mask(ids, variants, chunks))
    return np.stack(
        [
            ids[run_starts],
            variants[run_starts],
            chunks[run_starts],
            np.bitwise_or.reduceat(1 << shifts, run_starts),
        ]
    )


def _delta_encode(columns: np.ndarray) -> bytes:
    """Compress slowly changing integers with delta encoding, byte shuffling and Zstandard."""
    deltas = np.ascontiguousarray(np.diff(columns, axis=1, prepend=0))
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _delta_decode(packed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(
        np.frombuffer(byte_planes.T.tobytes(), np.int64).reshape(n_columns, -1), axis=1
    )


def _remove_repeats(
    bodies: Sequence[bytes],
    masks: Sequence[list[int] | None],
    window: int,
    single_spaces: bool,
) -> Columns:
    results = []
    for body, n_words, mask_pairs in zip(
        bodies, Words.of(bodies).counts.tolist(), masks
    ):
        removed = []
        if mask_pairs:
            bits = np.unpackbits(
                np.array(mask_pairs[1::2], "<i8").view(np.uint8), bitorder="little"
            )
            pair_idx, shifts = np.nonzero(bits.reshape(-1, _STARTS_PER_MASK))
            window_starts = (
                np.array(mask_pairs[::2])[pair_idx] * _STARTS_PER_MASK + shifts
            )
            starts, ends = merge_intervals(window_starts, window_starts + window)
            removed = list(zip(starts.tolist(), ends.tolist()))
            word_starts = np.append(Words.of([body]).starts, len(body))
            body = b"".join(
                slices_outside_intervals(body, word_starts[starts], word_starts[ends])
            )
        deduped_body = b" ".join(body.split()) if single_spaces else body
        results.append(
            (deduped_body, n_words, sum(end - start for start, end in removed), removed)
        )
    return zip(*results)
