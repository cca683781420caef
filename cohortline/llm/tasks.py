"""Helpers for running NumPy code on size-bounded blocks of rows in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Target size of a text block, chosen so that its working arrays fit in a CPU core's cache.
BLOCK_BYTES = 1 << 19
_ROWS_PER_CONVERSION = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch of rows in columnar form: lists, NumPy arrays or Arrow arrays, in schema order.
Columns = Sequence[Sequence]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert columns to an Arrow record batch. Empty input, such as ``zip(*[])``, produces an empty batch."""
    columns = list(columns) or [[]] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_rows(batches: Iterable[Sequence[pa.Array]]) -> Iterator[tuple]:
    """Yield row tuples from columnar batches, converting one small slice to Python at a time."""
    for columns in batches:
        for offset in range(0, len(columns[0]), _ROWS_PER_CONVERSION):
            yield from zip(
                *(
                    column.slice(offset, _ROWS_PER_CONVERSION).to_pylist()
                    for column in columns
                )
            )


def iter_blocks[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into blocks, yielding each as soon as its total size reaches ``target_size``."""
    block, block_size = [], 0
    for item in items:
        block.append(item)
        block_size += size_fn(item)
        if block_size >= target_size:
            yield block
            block, block_size = [], 0
    if block:
        yield block


def iter_text_blocks(
    rows: Iterable[tuple], target_size: int = BLOCK_BYTES
) -> Iterator[list[tuple]]:
    """Group rows into blocks sized by the text in their first field, plus an overhead so empty texts also count."""
    return iter_blocks(rows, lambda row: len(row[0] or b"") + 64, target_size)


def make_text_udf(
    func: Callable[..., Columns], output_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in ``output_ddl``.

    The UDF's first argument must be text as bytes. ``func`` receives a block of values per argument and returns one
    column per output field. Columns not passed to the UDF never leave the JVM.
    """
    _limit_arrow_batch_size()
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_text_blocks(iter_rows([columns])):
                yield as_batch(func(*zip(*block)), schema).to_struct_array()

    return arrow_udf(process_batches, StructType.fromDDL(output_ddl))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Columns]], output_ddl: str
) -> DataFrame:
    """Stream the rows of each partition through ``func``, which yields zero or more columnar output blocks."""
    _limit_arrow_batch_size()
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_rows(batch.columns for batch in batches)):
            yield as_batch(columns, schema)

    return df.mapInArrow(process_partition, output_ddl)


def clustered(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys`` so that rows with equal keys are contiguous within one partition."""
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size unless already set. Spark's default allows high off-heap memory use on text."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "3m")
