"""Compute feature matrix statistics by aggregating Arrow batches with NumPy on the executors."""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Maximum number of partial aggregates merged by a single process.
FAN_IN = 64

_PARTIAL_SCHEMA = "partial BINARY"
_BYTES_PER_BLOCK = 1 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions with each job, so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def aggregate_batches[T](
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    fan_in: int = FAN_IN,
) -> T | None:
    """Summarise each Arrow batch of a materialized ``df`` and tree-aggregate the summaries on the executors.

    A summary's size must not grow with the row count. Returns None for empty input.
    """

    def merge_and_pickle(summaries: Iterator[T]) -> Iterator[pa.RecordBatch]:
        for first in summaries:
            yield pa.record_batch(
                {"partial": [cloudpickle.dumps(reduce(merge, summaries, first))]}
            )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_pickle(
            pickle.loads(partial.as_buffer())
            for batch in batches
            for partial in batch["partial"]
        )

    partials_df = df.mapInArrow(
        lambda batches: merge_and_pickle(map(summarize, batches)), _PARTIAL_SCHEMA
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partials, _PARTIAL_SCHEMA
        )
    final_partials = [pickle.loads(row.partial) for row in partials_df.collect()]
    return reduce(merge, final_partials) if final_partials else None


def pack_batches(df: DataFrame) -> DataFrame:
    """Serialize rows into Arrow IPC blocks. Caching the result avoids per-value conversion on every pass."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_block = 1 + len(batch) // (1 + batch.nbytes // _BYTES_PER_BLOCK)
            for offset in range(0, len(batch), rows_per_block):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch.slice(offset, rows_per_block))
                yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize, "block BINARY")


def aggregate_packed[T](
    packed_df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
) -> T | None:
    """Run ``aggregate_batches`` over the rows serialized in the cached output of ``pack_batches``."""

    def summarize_blocks(blocks: pa.RecordBatch) -> T:
        batches = (
            pa.ipc.open_stream(block.as_py()).read_next_batch()
            for block in blocks["block"]
        )
        return reduce(merge, map(summarize, batches))

    return aggregate_batches(packed_df, summarize_blocks, merge)


def double_array(exprs: Sequence[str]) -> str:
    """Build a SQL expression for an array of doubles, which ``as_matrix`` can read inside a task."""
    return f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)"


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1.0 / (1.0 + np.exp(np.minimum(-log_odds, 700.0)))
