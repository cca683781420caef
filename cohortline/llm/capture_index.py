"""Build a global index of archived captures, ordered by URL key and time, with an external merge sort.

Each task sorts its captures in bounded runs and splits them at shared range bounds. Spark shuffles the slices by
key range, and a loser tree merges them. Bounds may fall within a URL, so a skewed URL or host with a third of all
captures spans many ranges; per-range offsets keep its numbering continuous.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    pmod,
    unix_micros,
    xxhash64,
)

from cohortline.llm.arrays import counts_to_offsets, run_start_mask
from cohortline.llm.exchange import choose_num_partitions, checkpoint
from cohortline.llm.loser_tree import merge_runs
from cohortline.llm.tasks import (
    Columns,
    arrow_schema,
    as_batch,
    iter_blocks,
    make_text_udf,
)
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 100_000
# These two limit what is collected to the driver: a sample of keys, and three numbers per range.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
# A sort key is the URL key plus a fixed-size suffix: a zero byte, the timestamp, and two tie-breaking hashes.
_SUFFIX_BYTES = 25
_SLICES_SCHEMA = "key_range LONG, n_captures LONG, n_continued LONG, captures BINARY"
_ADDED_COLUMNS = ("url_key", "position", "capture_no", "sort_key")


def url_key(url: str) -> str:
    """The sort-friendly form of a URL, such as ``org,example)/a?x=1&y=2`` for ``https://www.Example.org/a?y=2&x=1``.

    Case, scheme, user, a leading ``www``, default ports, the order of parameters and the fragment don't count.
    """
    host, port, path, query = _URL.fullmatch(
        url.strip().lower().replace("\0", "%00")
    ).groups()
    reversed_host = ",".join(reversed(host.rstrip(".").removeprefix("www.").split(".")))
    port_suffix = f":{port}" if port not in (None, "", "80", "443") else ""
    return f"{reversed_host}{port_suffix}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_captures(captures: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``, dropping payloads. Adds or replaces three columns.

    ``position`` is the 0-based global row number by ``url_key`` and ``captured_at``, and ``capture_no`` is the
    1-based row number within a key. Null URLs get an empty key, and null timestamps sort first. Ties are broken by
    a hash of the record id, then of its archive and offset. Duplicate rows are kept.
    """
    sort_cols = (
        unix_micros("captured_at"),
        xxhash64("record_id"),
        xxhash64("archive", "offset"),
    )
    key_struct = make_text_udf(_build_keys, "url_key STRING, sort_key BINARY")(
        col("url").cast("binary"), *sort_cols
    )
    keyed_df = checkpoint(
        captures.drop("payload", *_ADDED_COLUMNS).withColumns(
            {name: key_struct[name] for name in ("url_key", "sort_key")}
        )
    )
    sc = captures.sparkSession.sparkContext
    range_bounds = sc.broadcast(_compute_range_bounds(keyed_df))
    schema = arrow_schema(_SLICES_SCHEMA)

    def sort_and_split_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in iter_blocks(batches, len, CAPTURES_PER_RUN):
            yield as_batch(
                zip(
                    *_slices(
                        pa.Table.from_batches(run).sort_by("sort_key"),
                        range_bounds.value,
                    )
                ),
                schema,
            )

    slices = checkpoint(keyed_df.mapInArrow(sort_and_split_runs, _SLICES_SCHEMA))
    range_offsets = sc.broadcast(_carried(slices, range_bounds.value))
    output_ddl = (
        keyed_df.drop("sort_key")
        .selectExpr("*", "0L AS position", "0L AS capture_no")
        .schema.toDDL()
    )
    output_schema = arrow_schema(output_ddl)

    def merge_range(key_range: tuple, range_slices: pa.Table) -> pa.Table:
        runs = [
            pa.ipc.open_stream(run.as_buffer()).read_all()
            for run in range_slices["captures"]
        ]
        return _merge_capture_runs(
            runs, *range_offsets.value[key_range[0].as_py()]
        ).cast(output_schema)

    return (
        slices.repartition(len(range_bounds.value) + 1, "key_range")
        .groupBy("key_range")
        .applyInArrow(merge_range, output_ddl)
    )


def capture_histories(index: DataFrame) -> DataFrame:
    """Aggregate an index by URL key: first position, capture and version counts, time range and latest digest."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        max_by("payload_digest", "position").alias("latest_digest"),
    )


def _build_keys(
    urls: Sequence[bytes | None], *numbers: Sequence[int | None]
) -> Columns:
    keys = [url_key(url.decode(errors="replace")) if url else "" for url in urls]
    suffixes = (
        b"".join((0 if n is None else n + 2**63).to_bytes(8) for n in row)
        for row in zip(*numbers)
    )
    return keys, [key.encode() + b"\0" + suffix for key, suffix in zip(keys, suffixes)]


def _compute_range_bounds(keyed_df: DataFrame) -> list[bytes]:
    """Sample sort keys to pick the lower bound of each range after the first. Bounds only affect load balancing."""
    n_ranges = min(
        choose_num_partitions(keyed_df, keyed_df.count(), CAPTURES_PER_RANGE),
        MAX_RANGES,
    )
    hashed_df = keyed_df.select("sort_key", xxhash64("sort_key").alias("draw"))
    sample = hashed_df.groupBy(pmod("draw", lit(n_ranges * SAMPLES_PER_RANGE))).agg(
        min_by("sort_key", "draw")
    )
    keys = sorted(bytes(row[1]) for row in sample.collect())
    step = max(1, math.ceil(len(keys) / n_ranges))
    return keys[step::step]


def _slices(run: pa.Table, range_bounds: Sequence[bytes]) -> Iterator[tuple]:
    """Split a sorted run by key range, counting the captures that share a URL key with the next range's bound."""
    keys, start = run["sort_key"].to_pylist(), 0
    while start < len(keys):
        key_range = bisect_right(range_bounds, keys[start])
        end = len(keys)
        n_continued = 0
        if key_range < len(range_bounds):
            end = bisect_left(keys, range_bounds[key_range], start)
            n_continued = end - bisect_left(
                keys, range_bounds[key_range][:-_SUFFIX_BYTES], start, end
            )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, run.schema) as stream:
            stream.write_table(run[start:end])
        yield key_range, end - start, n_continued, sink.getvalue().to_pybytes()
        start = end


def _carried(
    slices: DataFrame, range_bounds: Sequence[bytes]
) -> list[tuple[int, int, bytes]]:
    """Return each range's ``position`` offset, the ``capture_no`` offset of its boundary URL key, and that key."""
    totals = {
        row[0]: row[1:]
        for row in slices.groupBy("key_range")
        .sum("n_captures", "n_continued")
        .collect()
    }
    range_offsets = [(0, 0, b"")]
    for key_range, bound in enumerate(range_bounds):
        row_offset, url_offset, boundary_url = range_offsets[-1]
        n_captures, n_continued = totals.get(key_range, (0, 0))
        next_url = bound[:-_SUFFIX_BYTES]
        range_offsets.append(
            (
                row_offset + n_captures,
                n_continued + (url_offset if next_url == boundary_url else 0),
                next_url,
            )
        )
    return range_offsets


def _merge_capture_runs(
    runs: Sequence[pa.Table], row_offset: int, url_offset: int, boundary_url: bytes
) -> pa.Table:
    cursors = counts_to_offsets([run.num_rows for run in runs]).tolist()
    order = []
    for _, run in merge_runs([run["sort_key"].to_pylist() for run in runs]):
        order.append(cursors[run])
        cursors[run] += 1
    captures = pa.concat_tables(runs).drop_columns("sort_key").take(order)
    keys = captures["url_key"].to_numpy()
    indices = np.arange(len(order))
    capture_nos = (
        indices
        - np.maximum.accumulate(indices * run_start_mask(keys))
        + 1
        + url_offset * (keys == boundary_url.decode())
    )
    return captures.append_column("position", [indices + row_offset]).append_column(
        "capture_no", [capture_nos]
    )
