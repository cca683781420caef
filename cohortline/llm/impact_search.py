"""Exact top-k inner-product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

Each shard groups the non-zero components of its vectors into segments: posting lists of rows with the same quantised
impact in one dimension. Impacts are rounded away from zero, so a segment's score contribution is an upper bound. A
query accumulates segments by descending contribution until the bounds narrow down the top-k candidates, then
rescores only those.

Spark pairs every bounded query block with every bounded shard and merges the per-shard top-k results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from cohortline.llm.arrays import expand_counts, run_start_mask
from cohortline.llm.exchange import checkpoint
from cohortline.llm.tasks import arrow_schema, as_batch
from cohortline.operators.batches import as_lists, register_pickle_by_value

register_pickle_by_value(__name__)

COMPONENTS_PER_SHARD = 1 << 19
COMPONENTS_PER_QUERY_BLOCK = 1 << 20
IMPACT_LEVELS = 32

# A query checks for early termination after reading these fractions of its segments.
_EARLY_STOP_FRACTIONS = (0.25, 0.75, 1.0)
# Bounds are summed as doubles. This margin exceeds any rounding error.
_ROUNDING_MARGIN = 1 + 1e-9
# Tiles (shard and query block pairs) are hash partitioned, so extra partitions make two less likely to share a task.
_PARTITIONS_PER_TILE = 8
_INDEX_ARRAY_COLUMNS = (
    "ids",
    "components",
    "dimensions",
    "impacts",
    "firsts",
    "postings",
)
_INDEX_SCHEMA = "shard LONG, " + ", ".join(
    f"{name} ARRAY<LONG>" for name in _INDEX_ARRAY_COLUMNS
)
_HITS_SCHEMA = "query_no LONG, query_id LONG, vec_id LONG, score LONG"


@dataclass(frozen=True)
class Shard:
    """An index shard: its vectors, plus each segment's dimension, signed impact, size and posting list."""

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    segments: Sequence[np.ndarray]

    @classmethod
    def of(cls, arrays: Sequence[np.ndarray]) -> "Shard":
        """Create a shard from the output of ``build_shard_arrays``."""
        ids, components, dimensions, impacts, offsets, postings = arrays
        vectors = components.reshape(len(ids), -1)
        sizes = np.diff(offsets, append=len(postings))
        return cls(
            ids,
            vectors,
            dimensions,
            impacts.astype(float),
            sizes,
            np.split(postings, offsets[1:]),
        )

    def possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return candidate rows guaranteed to include the eligible top ``k`` and ties, and the count of postings read.

        A row's score is bounded by its accumulated contributions plus the largest unread contribution per dimension.
        Traversal stops once rescoring the rows that can reach a known k-th score is cheaper than reading the rest.
        """
        if eligible.sum() <= 4 * k:
            return np.flatnonzero(eligible), 0
        contributions = query[self.dimensions] * self.impacts
        positive_segments = np.flatnonzero(contributions > 0)
        order = positive_segments[np.argsort(-contributions[positive_segments])]
        accumulators = np.where(eligible, 0.0, -np.inf)
        n_read = 0
        for fraction in _EARLY_STOP_FRACTIONS:
            batch, n_read = order[n_read : math.ceil(fraction * len(order))], math.ceil(
                fraction * len(order)
            )
            if len(batch):
                rows = np.concatenate(
                    [self.segments[segment] for segment in batch.tolist()]
                )
                accumulators += np.bincount(
                    rows,
                    np.repeat(contributions[batch], self.sizes[batch]),
                    len(accumulators),
                )
            unread = order[n_read:]
            max_unread = np.zeros(len(query))
            np.maximum.at(max_unread, self.dimensions[unread], contributions[unread])
            top_rows = np.argpartition(accumulators, -4 * k)[-4 * k :]
            kth_score = np.sort(self.vectors[top_rows] @ query)[-k]
            candidates = np.flatnonzero(
                (accumulators + max_unread.sum()) * _ROUNDING_MARGIN >= kth_score
            )
            if (len(candidates) - k) * len(query) <= self.sizes[unread].sum():
                break
        return candidates, int(self.sizes[order[:n_read]].sum())

    def top(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` eligible rows, breaking ties by ascending id."""
        candidates, _ = self.possible_members(query, k, eligible)
        ids = self.ids[candidates]
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def build_shard_arrays(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build the flat arrays that store one shard, in ``_INDEX_ARRAY_COLUMNS`` order."""
    step = max(1, -(-int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS))
    rows, dimensions = np.nonzero(vectors)
    values = vectors[rows, dimensions]
    impacts = np.sign(values) * -(-np.abs(values) // step) * step
    order = np.lexsort((-impacts, dimensions))
    offsets = np.flatnonzero(run_start_mask(dimensions[order], impacts[order]))
    return (
        ids,
        vectors.ravel(),
        dimensions[order[offsets]],
        impacts[order[offsets]],
        offsets,
        rows[order],
    )


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each component x of ``embedding`` to the integer floor(scale * x).

    Drops rows with a null id or embedding, a null or non-finite component, or a scaled L2 norm of 2**31 or more,
    which could overflow a score. Other columns are dropped.
    """
    scaled_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale} * double(x)) AS x",
    )
    valid_df = scaled_df.filter(
        "vec_id IS NOT NULL AND aggregate(x, 0D, (total, y) -> total + y * y) < pow(2, 62)"
    )
    return valid_df.selectExpr("vec_id", "transform(x, y -> floor(y)) AS vector")


def build_index(vectors: DataFrame) -> DataFrame:
    """Index quantised vectors, with one row per shard. The result can be written as Parquet and searched later."""
    vectors = _with_unique_ids(vectors, "row_no")
    n_shards = _n_groups(vectors, COMPONENTS_PER_SHARD)
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        arrays = build_shard_arrays(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
        )
        return pa.table(
            as_batch(
                [[shard_key[0].as_py()], *(as_lists(array[None]) for array in arrays)],
                schema,
            )
        )

    sharded_df = vectors.withColumn("shard", pmod(xxhash64("row_no"), lit(n_shards)))
    return checkpoint(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, exclude_own_id: bool = False
) -> DataFrame:
    """Return each quantised query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. If there are fewer than ``k`` candidates, all are returned. Shorter
    vectors are zero-padded. Duplicate rows are separate candidates, and each query row is ranked independently.
    """
    if k < 1:
        raise ValueError("k must be positive")
    cores = index.sparkSession.sparkContext.defaultParallelism
    queries = _with_unique_ids(queries, "query_no")
    n_shards = index.selectExpr("nvl(max(shard), 0) + 1").first()[0]
    n_blocks = max(
        _n_groups(queries, COMPONENTS_PER_QUERY_BLOCK), math.ceil(2 * cores / n_shards)
    )
    schema = arrow_schema(_HITS_SCHEMA)

    def search_tile(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = []
        if shard_table.num_rows and query_block.num_rows:
            shard = Shard.of(
                [
                    shard_table[name][0].values.to_numpy()
                    for name in _INDEX_ARRAY_COLUMNS
                ]
            )
            vectors = _to_padded_matrix(query_block["vector"], shard.vectors.shape[1])[
                :, : shard.vectors.shape[1]
            ]
            for query_no, query_id, query in zip(
                query_block["query_no"].to_pylist(),
                query_block["vec_id"].to_pylist(),
                vectors,
            ):
                ids, scores = shard.top(
                    query, k, (shard.ids != query_id) | (not exclude_own_id)
                )
                hits += [
                    (query_no, query_id, *hit)
                    for hit in zip(ids.tolist(), scores.tolist())
                ]
        return pa.table(as_batch(zip(*hits), schema))

    shards = index.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1}L)) AS block")
    blocks = queries.selectExpr(
        "*",
        f"pmod(xxhash64(query_no), {n_blocks}) AS block",
        f"explode(sequence(0L, {n_shards - 1}L)) AS shard",
    )
    n_partitions = min(_PARTITIONS_PER_TILE * n_shards * n_blocks, 64 * cores)
    tiles = [
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (shards, blocks)
    ]
    hits = tiles[0].cogroup(tiles[1]).applyInArrow(search_tile, _HITS_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _with_unique_ids(vectors: DataFrame, name: str) -> DataFrame:
    """Add a unique row id column, checkpointed so the ids stay stable across task retries."""
    return checkpoint(
        vectors.select("vec_id", "vector", monotonically_increasing_id().alias(name))
    )


def _n_groups(vectors: DataFrame, components_per_group: int) -> int:
    n_components = vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    return max(1, math.ceil(n_components / components_per_group))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    list_array = vectors.combine_chunks()
    widths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), widths.max(initial=min_width)), np.int64)
    matrix[expand_counts(widths)] = list_array.flatten().to_numpy()
    return matrix
