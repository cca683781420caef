"""Length-bucketed sequence batching, with bucket boundaries that minimise padding.

Spark computes a histogram of sequence lengths. As no sequence exceeds ``max_length``, the histogram is small at any
corpus size, and dynamic programming over it gives the optimal boundaries. The sequences of each bucket are then
numbered in a seeded random order, without sorting a whole bucket in one task, and split into batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortline.llm.arrays import Words, counts_to_offsets
from cohortline.llm.corpus import Corpus
from cohortline.llm.exchange import broadcast_if_small, checkpoint
from cohortline.llm.tasks import Columns, make_text_udf
from cohortline.operators.batches import register_pickle_by_value
from cohortline.operators.ranking import get_bucket_count

register_pickle_by_value(__name__)

_LANE_KEY = ["bucket", "lane"]


@dataclass(frozen=True)
class PackingConfig:
    """Settings for batching sequences of up to ``max_length`` tokens in at most ``n_buckets`` length buckets.

    A batch holds as many sequences of one bucket as fit in ``token_budget`` after padding to the bucket boundary.
    """

    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 32_768
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                "packing needs a bucket, and a positive max_length within the token budget"
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the bucket upper bounds that minimise padding, given ascending lengths and their counts.

    ``cost[j]`` is the minimum token count, including padding, for the first j lengths. The optimal start of the last
    bucket is non-decreasing in j, so divide and conquer computes each DP layer in O(n log n).
    """
    n_lengths = len(lengths)
    cum_counts = counts_to_offsets(counts)
    cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(n_buckets, n_lengths) - 1):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, n_lengths, 0, n_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start + 1, end))
                candidate_costs = (
                    cost[starts]
                    + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
                )
                next_cost[end], best_start[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += (low, end - 1, min_start, best_start[end]), (
                    end + 1,
                    high,
                    best_start[end],
                    max_start,
                )
        cost = next_cost
        backpointers.append(best_start)
    ends = [n_lengths]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def pack_texts(docs: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Batch texts, treating words separated by ASCII whitespace as tokens. Returns one row per sequence.

    A long text is split into sequences, numbered by ``part``, whose ``text`` values concatenate to the original. Each
    row has ``doc_id``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and its ``slot`` in the batch. Batch
    ids are consecutive from 0, and only the last batch of a bucket may be partial. A text that is null or has no
    tokens yields one row without a batch. Duplicate rows and null ids get no special handling, and other columns are
    dropped.
    """
    corpus = Corpus(docs)
    split_udf = make_text_udf(
        partial(_find_split_offsets, max_length=config.max_length),
        "n_tokens LONG, cuts ARRAY<INT>",
    )
    with_offsets = corpus.rows.select(
        corpus.doc_id.alias("doc_id"),
        corpus.body.alias("body"),
        split_udf(corpus.body).alias("m"),
    )
    parts_expr = "transform(slice(m.cuts, 2, size(m.cuts)), (stop, i) -> substring(body, m.cuts[i] + 1, stop - m.cuts[i]))"
    sequences = with_offsets.selectExpr(
        "doc_id", "m.n_tokens", f"posexplode({parts_expr}) AS (part, text)"
    ).selectExpr(
        "doc_id",
        "part",
        "string(text) AS text",
        f"least(n_tokens - part * {config.max_length}L, {config.max_length}) AS n_tokens",
    )
    return _assign_batches(sequences, config)


def pack_tokens(
    encoded: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Batch the ``token_ids`` of documents using the same rules as ``pack_texts``. Returns one row per batch.

    ``input_ids`` is the batch's token matrix, with ``padded_length`` columns. ``doc_ids``, ``parts`` and ``lengths``
    describe its rows. Documents with null or empty ``token_ids`` are dropped.
    """
    max_length = config.max_length
    parts_expr = f"transform(sequence(1, size(token_ids), {max_length}), first -> slice(token_ids, first, {max_length}))"
    sequences = encoded.filter("size(token_ids) > 0").selectExpr(
        "doc_id", f"posexplode({parts_expr}) AS (part, tokens)"
    )
    # Checkpoint because the tokens may come straight from the encoder, which would otherwise run twice.
    batched = _assign_batches(
        checkpoint(sequences.withColumn("n_tokens", size("tokens").cast("long"))),
        config,
    )
    padded = concat(
        "tokens", array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    ).alias("tokens")
    batch_rows = sort_array(
        collect_list(struct("slot", "doc_id", "part", "n_tokens", padded))
    ).alias("rows")
    return (
        batched.groupBy("batch_id", "bucket", "padded_length")
        .agg(batch_rows)
        .selectExpr(
            "batch_id",
            "bucket",
            "padded_length",
            "rows.doc_id AS doc_ids",
            "rows.part AS parts",
            "rows.n_tokens AS lengths",
            "rows.tokens AS input_ids",
        )
    )


def _assign_batches(sequences: DataFrame, config: PackingConfig) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to sequences that have an ``n_tokens`` column.

    The input is scanned twice: once for the length histogram, and once to shuffle by bucket and ``lane`` (a salt).
    """
    # Each salt value covers a range of the random sort key, so the order does not depend on the number of salts.
    salt = expr(f"shiftright(shiftright(draw, 32) * {get_bucket_count(sequences)}, 32)")
    salted = sequences.withColumn(
        "draw", xxhash64(lit(config.seed), *sequences.columns)
    ).withColumn("lane", salt)
    histogram = checkpoint(salted.groupBy("n_tokens", "lane").count()).filter(
        "n_tokens > 0"
    )
    lengths, counts = (
        np.array(sorted(histogram.groupBy("n_tokens").sum("count").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    boundaries = optimal_boundaries(lengths, counts, config.n_buckets)
    batch_sizes = config.token_budget // boundaries
    bucket_sizes = np.diff(
        counts_to_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_offsets = counts_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return get(lit(values.tolist()).cast("array<long>"), col("bucket"))

    n_exceeded = size(
        F.filter(
            lit(boundaries.tolist()).cast("array<long>"),
            lambda bound: bound < col("n_tokens"),
        )
    )
    bucket = when(col("n_tokens") > 0, n_exceeded)
    salt_counts = (
        histogram.withColumn("bucket", bucket)
        .groupBy(_LANE_KEY)
        .agg(F.sum("count").alias("n"))
    )
    offsets = checkpoint(
        salt_counts.selectExpr(
            *_LANE_KEY,
            "sum(n) OVER (PARTITION BY bucket ORDER BY lane) - n AS first_place",
        )
    )
    with_offsets = salted.withColumn("bucket", bucket).join(
        broadcast_if_small(offsets), _LANE_KEY, "left"
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(_LANE_KEY).orderBy("draw", "doc_id", "part")
        )
        - 1
    )
    position = col("place")
    batch_size = lookup_by_bucket(batch_sizes)
    return with_offsets.withColumn("place", col("first_place") + local_rank).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets) + call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def _find_split_offsets(bodies: Sequence[bytes], max_length: int) -> Columns:
    """Return each text's word count and the byte offsets of its sequence boundaries."""
    words = Words.of(bodies)
    text_starts = counts_to_offsets([len(body) + 1 for body in bodies])
    split_offsets = [
        [
            0,
            *(
                words.starts[first_word + max_length : end_word : max_length]
                - text_start
            ).tolist(),
            len(body),
        ]
        for body, text_start, first_word, end_word in zip(
            bodies, text_starts, words.offsets, words.offsets[1:]
        )
    ]
    return words.counts, split_offsets
