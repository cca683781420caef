"""Exact substring deduplication: remove long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

Spark first co-locates all suffixes that could match, with no false negatives:

1. Each window of ``min_length`` bytes is anchored at its minimizer, the shorter substring with the smallest hash,
   so identical windows have the same anchor. Consecutive windows that share an anchor form a chunk.
2. Chunks whose anchor occurs only once contain no repeats and are dropped. The rest are deduplicated and counted.
3. Chunks are shuffled by anchor. Those with an anchor too frequent for one task are recursively re-chunked with
   longer anchors, up to the point where the anchor is the whole window.

Each task then distributes its chunks round-robin across shards, computes the BWT of each shard, and merges the
results. Adjacent suffixes in the merged order are repeats if their common prefix covers a whole window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from cohortline.execution import input_bytes
from cohortline.llm.arrays import (
    expand_counts,
    merge_intervals,
    counts_to_offsets,
    run_start_mask,
    slices_outside_intervals,
    rolling_hashes,
    find_true_runs,
)
from cohortline.llm.bwt import merge, encode_symbols, transform
from cohortline.llm.corpus import KEY, Corpus
from cohortline.llm.exchange import (
    broadcast_if_small,
    salted_join,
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

DEFAULT_MIN_LENGTH = 400
SHARD_BYTES = 32 << 10
MERGE_BYTES = 128 << 10
# Maximum estimated size of one anchor's chunks before they are re-chunked.
MAX_ANCHOR_BYTES = 2 << 20

_CHUNKING_BLOCK_BYTES = 64 << 10
_STORED_BYTES_PER_PARTITION = 4 << 20
_NARROWING = 16
_CHUNK_KEY = ["anchor", "content"]
_POSITION_MASK = np.uint64(2**32 - 1)


def dedup_suffixes(docs: DataFrame, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text and those in duplicate rows. Matches never
    span texts and do not depend on ids, which may be null. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal
    byte intervals ``[start, end)``) and ``kept_bytes``. If an interval boundary splits a character, the whole
    character is dropped from ``text``. All rows are preserved. A null text has zero bytes and stays null.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    corpus = Corpus(docs)
    texts = corpus.texts.filter(octet_length("body") >= min_length).withColumn(
        "copies", lit(1)
    )
    with_repeats = corpus.beside(
        checkpoint(_find_repeats(texts, min_length, reach=math.ceil(0.75 * min_length)))
    )

    schema = "kept BINARY, text STRING, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>"
    has_repeats = col("starts").isNotNull()
    deduped = make_text_udf(partial(_remove_repeats, length=min_length), schema)(
        when(has_repeats, corpus.body), "starts", "stops"
    )
    return corpus.result(
        with_repeats.withColumn("cut", deduped),
        text=coalesce("cut.text", corpus.text),
        n_bytes=octet_length(corpus.body).cast("long"),
        n_removed=col("cut.n_removed"),
        removed=col("cut.removed"),
        kept_bytes=coalesce("cut.kept", corpus.body),
    )


def _find_repeats(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the maximal runs of repeated windows per affected text, as ``starts`` and exclusive ``stops``.

    Each row represents ``copies`` identical texts. ``reach`` is the number of candidate anchors per window.
    """
    schema = "id LONG, variant LONG, copies LONG, start INT, size INT, n_anchors INT, anchor LONG, content LONG"
    chunk_fn = partial(_chunk_texts, length=length, reach=reach)
    chunks = checkpoint(
        map_partitions(texts.select("body", *KEY, "copies"), chunk_fn, schema)
    )
    anchor_counts = chunks.groupBy("anchor").agg(
        count("*").alias("n_pieces"), expr("sum(copies * n_anchors) AS seen")
    )
    repeated_anchors = checkpoint(anchor_counts.filter("seen > 1").drop("seen"))
    candidates = checkpoint(
        salted_join(
            chunks.drop("n_anchors"),
            repeated_anchors,
            ["anchor"],
            "id",
            count="n_pieces",
        )
    )

    distinct_chunks = _fetch_distinct_chunks(candidates, texts)
    is_skewed = (col("n_pieces") * (length + 2 * reach) > MAX_ANCHOR_BYTES) & lit(
        reach > 1
    )
    n_partitions = choose_num_partitions(
        distinct_chunks, input_bytes(distinct_chunks), _STORED_BYTES_PER_PARTITION
    )
    partitioned = clustered(
        distinct_chunks.filter(~is_skewed).select("body", *_CHUNK_KEY, "copies"),
        n_partitions,
        "anchor",
    )
    find_repeats_fn = partial(_find_repeats_in_chunks, length=length)
    repeats = map_partitions(
        partitioned, find_repeats_fn, "anchor LONG, content LONG, first LONG, stop LONG"
    )
    if not distinct_chunks.filter(is_skewed).isEmpty():
        skewed_texts = distinct_chunks.filter(is_skewed).selectExpr(
            "anchor AS id", "content AS variant", "copies", "body"
        )
        skewed_repeats = _find_repeats(
            skewed_texts, length, max(reach // _NARROWING, 1)
        )
        repeats = repeats.union(
            skewed_repeats.select(*KEY, inline(arrays_zip("starts", "stops")))
        )

    occurrences = salted_join(
        candidates.select(*KEY, *_CHUNK_KEY, "start"),
        checkpoint(repeats),
        _CHUNK_KEY,
        "id",
    )
    boundaries = occurrences.groupBy(KEY).agg(
        expr("collect_set(start + first) AS a"), expr("collect_set(start + stop) AS b")
    )
    # Chunks never share a window, so adjacent runs can be merged by dropping boundaries that are both start and stop.
    return boundaries.selectExpr(
        *KEY,
        "sort_array(array_except(a, b)) AS starts",
        "sort_array(array_except(b, a)) AS stops"
    )


def _fetch_distinct_chunks(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its total ``copies`` and its bytes, read from its first occurrence."""
    first_occurrences = candidates.groupBy(*_CHUNK_KEY, "n_pieces").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*KEY, "start", "size")).alias("place"),
    )
    locations = broadcast_if_small(
        first_occurrences.select(*_CHUNK_KEY, "n_pieces", "copies", "place.*")
    )
    joined = texts.drop("copies").join(locations, KEY)
    body = expr("substring(body, start + 1, size) AS body")
    return checkpoint(joined.select(*_CHUNK_KEY, "n_pieces", "copies", body).distinct())


def _chunk_texts(rows: Iterator[tuple], length: int, reach: int) -> Iterator[Columns]:
    segments = (
        (
            body[offset : offset + _CHUNKING_BLOCK_BYTES + length - 1],
            *key_and_copies,
            offset,
        )
        for body, *key_and_copies in rows
        for offset in range(0, len(body) - length + 1, _CHUNKING_BLOCK_BYTES)
    )
    chunked_blocks = (
        _chunk_block(block, length, reach)
        for block in iter_text_blocks(segments, _CHUNKING_BLOCK_BYTES)
    )
    return map(
        np.hstack, iter_blocks(chunked_blocks, lambda columns: columns.nbytes, 1 << 20)
    )


def _chunk_block(block: Sequence[tuple], length: int, reach: int) -> np.ndarray:
    bodies, *columns = zip(*block)
    data = b"".join(bodies)
    offsets = counts_to_offsets([len(body) for body in bodies])
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), length - reach + 1)
    minimizers = _sliding_min(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64), reach
    )

    # Find runs of windows that lie within one text and share a minimizer position.
    stops = offsets[1:] - length + 1
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), offsets[:-1], stops]
        )
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < stops[text_idx]
    text_idx, starts, ends = (
        text_idx[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
    )
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    # Periodic text has the same anchor at many positions. Merge those runs into chunks of bounded size.
    is_start = run_start_mask(text_idx, anchors, (starts - offsets[text_idx]) // reach)
    n_anchors = np.diff(np.flatnonzero(is_start), append=len(is_start))
    text_idx, starts, ends = (
        text_idx[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)] + length - 1,
    )
    digests = [
        xxhash.xxh3_64_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    ids, variants, copies, segment_offsets = np.array(columns)[:, text_idx]
    starts_in_text = segment_offsets + starts - offsets[text_idx]
    content_hashes = np.frombuffer(b"".join(digests), np.int64)
    return np.stack(
        [
            ids,
            variants,
            copies,
            starts_in_text,
            ends - starts,
            n_anchors,
            anchors[is_start],
            content_hashes,
        ]
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeats_in_chunks(pieces: Iterator[tuple], length: int) -> Iterator[Columns]:
    by_anchor = (list(group) for _, group in groupby(pieces, itemgetter(1)))
    for groups in iter_blocks(
        by_anchor, lambda group: sum(len(chunk[0]) for chunk in group), MERGE_BYTES
    ):
        batch = list(chain.from_iterable(groups))
        n_shards = min(
            len(batch), max(2, sum(len(chunk[0]) for chunk in batch) // SHARD_BYTES)
        )
        shards = [batch[shard_idx::n_shards] for shard_idx in range(n_shards)]
        _, anchors, content_hashes, copies = zip(*chain.from_iterable(shards))
        bodies = [[chunk[0] for chunk in shard] for shard in shards]
        chunk_idx, starts, stops = find_repeated_windows(
            bodies, np.array(copies), length
        )
        yield np.array(anchors)[chunk_idx], np.array(content_hashes)[
            chunk_idx
        ], starts, stops


def find_repeated_windows(
    shards: Sequence[Sequence[bytes]], copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and exclusive stop of each run of repeated windows in ``shards``.

    Strings are indexed consecutively across shards, and ``copies`` gives the occurrence count of each.
    """
    transforms = [transform(encode_symbols(strings)) for strings in shards]
    merged = merge([shard.preceding for shard in transforms], length)
    shard_offsets = counts_to_offsets([len(shard.positions) for shard in transforms])
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(transforms, shard_offsets)]
    )

    sizes = np.array([len(string) for strings in shards for string in strings])
    offsets = counts_to_offsets(sizes + 1)
    weights = np.zeros(len(positions), np.int64)
    string_idx, starts = expand_counts(np.maximum(sizes - length + 1, 0))
    weights[offsets[string_idx] + starts] = copies[string_idx]
    windows = merged.interleave[np.flatnonzero(weights[positions[merged.interleave]])]

    group_ids = np.zeros(len(windows), np.int64)
    np.cumsum(
        merged.common_prefixes(windows[:-1], windows[1:]) < length, out=group_ids[1:]
    )
    window_positions = positions[windows]
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[window_positions] = (
        np.bincount(group_ids, weights[window_positions])[group_ids] > 1
    )
    starts, ends = find_true_runs(is_repeated)
    string_idx = np.searchsorted(offsets, starts, side="right") - 1
    return string_idx, starts - offsets[string_idx], ends - offsets[string_idx]


def _remove_repeats(*bodies_and_runs: Sequence, length: int) -> Columns:
    def remove_runs(
        body: bytes | None, run_starts: list[int] | None, run_stops: list[int] | None
    ) -> tuple:
        if body is None:
            return None, None, 0, []
        starts, ends = (
            bounds.tolist()
            for bounds in merge_intervals(
                np.array(run_starts), np.array(run_stops) + length - 1
            )
        )
        remaining_parts = slices_outside_intervals(body, starts, ends)
        text = "".join(part.decode(errors="ignore") for part in remaining_parts)
        return (
            b"".join(remaining_parts),
            text,
            sum(ends) - sum(starts),
            list(zip(starts, ends)),
        )

    return zip(*map(remove_runs, *bodies_and_runs))
