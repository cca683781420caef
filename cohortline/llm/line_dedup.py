"""Remove boilerplate lines using an index that supports incremental document inserts and deletes.

The index keeps an exact reference count for every long line. Its sharded cuckoo filters contain only the lines whose
count meets the threshold: a line is inserted when its count reaches it and deleted when the count drops below it.
Cleaning probes the filters first, so the many rare lines skip the join with the counts, and verifies each hit exactly.

Lines are identified by a 128-bit hash of their key. Updates append only the changes; ``save`` compacts them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    when,
)

from cohortline.execution import input_bytes
from cohortline.llm.arrays import run_start_mask
from cohortline.llm.corpus import KEY, MIN_ID, Corpus
from cohortline.llm.cuckoo import CuckooFilter
from cohortline.llm.exchange import broadcast_if_small, salted_join, checkpoint
from cohortline.llm.tasks import (
    Columns,
    arrow_schema,
    map_partitions,
    iter_text_blocks,
    make_text_udf,
)
from cohortline.operators.batches import register_pickle_by_value
from cohortline.sources.filesystem import read_json_document, write_json_document

register_pickle_by_value(__name__)

DEFAULT_SHARDS = 64
INPUT_BYTES_PER_SHARD = 256 << 20
# Filters up to this total size are broadcast. Above it, the line hashes are shuffled by shard instead.
MAX_BROADCAST_BYTES = 16 << 20
PROBES_PER_GROUP = 1 << 20

_LINE_HASH_KEY = ["high", "low"]
_FILTERS_SCHEMA = "shard LONG, slots BINARY"
_TABLE_SCHEMAS = {
    "references": "high LONG, low LONG, id LONG, change LONG",
    "counts": "high LONG, low LONG, n_docs LONG, keeper LONG, version INT",
    "filters": _FILTERS_SCHEMA,
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SCAN_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class LineRules:
    """Boilerplate detection settings. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased.

    A key of at least ``min_chars`` code points is boilerplate if it occurs in at least ``min_docs`` documents.
    """

    min_chars: int = 40
    min_docs: int = 5
    shards: int = DEFAULT_SHARDS

    def __post_init__(self):
        if self.min_docs < 1 or self.shards < 1:
            raise ValueError("min_docs and shards must be positive")


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. ``insert`` and ``delete`` return a new snapshot.

    ``references`` is a changelog of document-to-line references added (+1) or removed (-1). ``counts`` has a line's
    document count and largest document id, with one row per version that changed them. ``filters`` has one row
    per shard. Rows that share a ``doc_id`` count as one document, and a null id sorts below all other ids.
    """

    rules: LineRules
    version: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules = LineRules()) -> "LineIndex":
        """Create an empty index."""
        return cls(
            rules,
            0,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by ``save``."""
        tables = [
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        ]
        return cls(
            LineRules(**read_json_document(spark, f"{path}/rules.json")), 0, *tables
        )

    def save(self, path: str) -> None:
        """Write a compacted snapshot to a new directory. The rules file is written last and marks it as complete."""
        _sum_reference_changes(self.references).write.parquet(f"{path}/references")
        self.line_counts().withColumn("version", lit(0)).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        write_json_document(
            self.filters.sparkSession, f"{path}/rules.json", asdict(self.rules)
        )

    def line_counts(self) -> DataFrame:
        """Return each indexed line's hash (``high``, ``low``), ``n_docs`` and largest document id (``keeper``)."""
        return _latest(self.counts).filter("n_docs > 0")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents. An already indexed document is replaced, so the operation is idempotent."""
        corpus = Corpus(docs, MIN_ID)
        new_references = (
            self._lines(corpus)
            .select(*_LINE_HASH_KEY, "id")
            .distinct()
            .withColumn("change", lit(1).cast("long"))
        )
        return self._after(
            new_references.unionByName(self._released(corpus.rows.select("id")))
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        ids = doc_ids.select(
            coalesce(col("doc_id").cast("long"), lit(MIN_ID)).alias("id")
        )
        return self._after(self._released(ids))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop each boilerplate line from ``text``, except in the indexed document with the largest id that contains it.

        Adds ``n_lines``, counted before dropping, and ``n_dropped``. Every row is kept, even if all its lines are
        dropped. A null or empty text counts as one empty line and is left unchanged.
        """
        corpus = Corpus(docs, MIN_ID)
        lines, candidate_hashes = self._probed(corpus)
        candidate_counts = _latest(
            self.counts.join(
                broadcast_if_small(candidate_hashes), _LINE_HASH_KEY, "left_semi"
            )
        )
        boilerplate = checkpoint(
            candidate_counts.filter(col("n_docs") >= self.rules.min_docs)
        )
        lines_to_drop = salted_join(lines, boilerplate, _LINE_HASH_KEY, "id").filter(
            "id != keeper"
        )
        rows = corpus.beside(
            checkpoint(
                lines_to_drop.groupBy(KEY).agg(collect_set("line_no").alias("dropped"))
            )
        )
        has_dropped_lines = col("dropped").isNotNull()
        cleaned_body = make_text_udf(_remove_lines, "kept BINARY")(
            when(has_dropped_lines, corpus.body), "dropped"
        )["kept"]
        n_newlines = octet_length(corpus.text) - octet_length(
            F.replace(corpus.text, lit("\n"))
        )
        return corpus.result(
            rows,
            text=when(has_dropped_lines, cleaned_body.cast("string")).otherwise(
                corpus.text
            ),
            n_lines=coalesce(n_newlines, lit(0)).cast("long") + 1,
            n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
        )

    @property
    def _shard(self) -> Column:
        return pmod("high", lit(self.rules.shards)).alias("shard")

    def _lines(self, corpus: Corpus, filters: Broadcast | None = None) -> DataFrame:
        hash_lines = partial(_hash_long_lines, rules=self.rules, filters=filters)
        schema = "high LONG, low LONG, id LONG, variant LONG, line_no INT"
        return map_partitions(corpus.texts.select("body", *KEY), hash_lines, schema)

    def _released(self, ids: DataFrame) -> DataFrame:
        return self.references.join(ids.distinct(), "id", "left_semi").withColumn(
            "change", -col("change")
        )

    def _after(self, changes: DataFrame) -> "LineIndex":
        """Apply the given reference changes and return the new snapshot."""
        net_changes = checkpoint(_sum_reference_changes(changes))
        references = self.references.unionByName(net_changes)
        line_deltas = net_changes.groupBy(_LINE_HASH_KEY).agg(
            F.sum("change").alias("change"),
            expr("max(IF(change > 0, id, NULL)) AS last_taker"),
            expr("max(IF(change < 0, id, NULL)) AS last_leaver"),
        )
        previous_counts = _latest(
            self.counts.join(
                broadcast_if_small(line_deltas.select(_LINE_HASH_KEY)),
                _LINE_HASH_KEY,
                "left_semi",
            )
        )
        changed_counts = checkpoint(
            line_deltas.join(previous_counts, _LINE_HASH_KEY, "left").selectExpr(
                *_LINE_HASH_KEY,
                "nvl(n_docs, 0) AS n_before",
                "nvl(n_docs, 0) + change AS n_docs",
                "IF(keeper = last_leaver, NULL, greatest(keeper, last_taker)) AS keeper",
            )
        )
        counts = (
            _reassign_keepers(changed_counts, references)
            .drop("n_before")
            .withColumn("version", lit(self.version + 1))
        )
        updated_index = replace(
            self,
            version=self.version + 1,
            references=references,
            counts=self.counts.unionByName(counts),
        )
        return replace(updated_index, filters=updated_index._refiltered(changed_counts))

    def _refiltered(self, changed_counts: DataFrame) -> DataFrame:
        """Return the filters updated for lines that crossed the threshold, rebuilding any that overflow from the counts."""
        is_frequent = col("n_docs") >= self.rules.min_docs

        def apply_updates(lines: DataFrame, filters: DataFrame) -> DataFrame:
            updates_by_shard = lines.select(
                self._shard, "low", is_frequent.alias("enters")
            ).groupBy("shard")
            update_filter = _make_filter_updater(arrow_schema(_FILTERS_SCHEMA))
            return updates_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
                update_filter, _FILTERS_SCHEMA
            )

        filters = checkpoint(
            apply_updates(
                changed_counts.filter(
                    is_frequent != (col("n_before") >= self.rules.min_docs)
                ),
                self.filters,
            )
        )
        overflowed_shards = filters.filter("slots IS NULL").select("shard")
        if overflowed_shards.isEmpty():
            return filters
        frequent_lines = (
            self.line_counts().filter(is_frequent).withColumn("shard", self._shard)
        )
        rebuilt_filters = apply_updates(
            frequent_lines.join(broadcast(overflowed_shards), "shard", "left_semi"),
            self.filters.limit(0),
        )
        return checkpoint(
            filters.filter("slots IS NOT NULL").unionByName(rebuilt_filters)
        )

    def _probed(self, corpus: Corpus) -> tuple[DataFrame, DataFrame]:
        """Return a superset of the corpus's boilerplate lines, and the distinct hashes that pass the filters."""
        if (
            self.filters.agg(F.sum(octet_length("slots"))).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES:
            filters_by_shard = {
                shard: bytes(slots) for shard, slots in self.filters.collect()
            }
            lines = checkpoint(
                self._lines(
                    corpus,
                    self.filters.sparkSession.sparkContext.broadcast(filters_by_shard),
                )
            )
            return lines, lines.select(_LINE_HASH_KEY).distinct()
        lines = checkpoint(self._lines(corpus))
        n_salts = lines.count() // (self.rules.shards * PROBES_PER_GROUP) + 1
        probes = (
            lines.select(_LINE_HASH_KEY)
            .distinct()
            .select("*", self._shard, expr(f"pmod(low, {n_salts}) AS lane"))
        )
        replicated_filters = self.filters.selectExpr(
            "*", f"explode(sequence(0L, {n_salts - 1}L)) AS lane"
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return lines, checkpoint(
            cogrouped.applyInArrow(_filter_probes, "high LONG, low LONG")
        )


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Index a corpus and remove its boilerplate lines in one call. See ``LineIndex.clean`` for the output."""
    rules = LineRules(
        min_chars,
        min_docs,
        max(DEFAULT_SHARDS, input_bytes(docs) // INPUT_BYTES_PER_SHARD),
    )
    return LineIndex.empty(docs.sparkSession, rules).insert(docs).clean(docs)


def _sum_reference_changes(references: DataFrame) -> DataFrame:
    return (
        references.groupBy(*_LINE_HASH_KEY, "id")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _latest(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_LINE_HASH_KEY).agg(
        *(max_by(name, "version").alias(name) for name in ("n_docs", "keeper"))
    )


def _reassign_keepers(counts: DataFrame, references: DataFrame) -> DataFrame:
    """For each line that lost its ``keeper``, assign the largest document id that still references the line."""
    is_orphaned = expr("keeper IS NULL AND n_docs > 0")
    if counts.filter(is_orphaned).isEmpty():
        return counts
    orphaned_lines = checkpoint(counts.filter(is_orphaned).drop("keeper"))
    active_references = _sum_reference_changes(
        salted_join(references, orphaned_lines, _LINE_HASH_KEY, "id", count="n_docs")
    )
    new_keepers = active_references.groupBy(_LINE_HASH_KEY).agg(
        F.max("id").alias("keeper")
    )
    return counts.filter(~is_orphaned).unionByName(
        checkpoint(orphaned_lines.join(new_keepers, _LINE_HASH_KEY))
    )


def _hash_long_lines(
    rows: Iterator[tuple], rules: LineRules, filters: Broadcast | None
) -> Iterator[Columns]:
    """Yield the hash and location of each line whose key has at least ``min_chars`` and passes ``filters``, if given."""
    for block in iter_text_blocks(rows, _SCAN_BLOCK_BYTES):
        hashes, locations = bytearray(), []
        for body, doc_id, variant in block:
            for line_no, key in enumerate(map(bytes.strip, body.lower().split(b"\n"))):
                if (
                    len(key) >= 4 * rules.min_chars
                    or len(key.translate(None, _CONTINUATION_BYTES)) >= rules.min_chars
                ):
                    hashes += xxhash.xxh3_128_digest(key)
                    locations += doc_id, variant, line_no
        lines = np.hstack(
            [
                np.frombuffer(hashes, "<i8").reshape(-1, 2),
                np.array(locations, np.int64).reshape(-1, 3),
            ]
        )
        if filters is not None:
            lines = lines[
                _probe_filters(lines[:, 0] % rules.shards, lines[:, 1], filters.value)
            ]
        yield lines.T


def _probe_filters(
    shards: np.ndarray, keys: np.ndarray, filters: dict[int, bytes]
) -> np.ndarray:
    hit_mask = np.zeros(len(keys), bool)
    order = np.argsort(shards)
    for indices in np.split(order, np.flatnonzero(run_start_mask(shards[order])))[1:]:
        if slots := filters.get(shards[indices[0]]):
            hit_mask[indices] = CuckooFilter(np.frombuffer(slots, "<u2")).contains(
                keys[indices]
            )
    return hit_mask


def _filter_probes(probes: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not probes.num_rows:
        return probes.select(_LINE_HASH_KEY).slice(0, 0)
    cuckoo_filter = CuckooFilter.from_bytes(filters["slots"][0].as_py())
    return probes.select(_LINE_HASH_KEY).filter(
        cuckoo_filter.contains(probes["low"].to_numpy())
    )


def _make_filter_updater(
    schema: pa.Schema,
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def update_filter(
        shard_key: tuple, updates: pa.Table, filters: pa.Table
    ) -> pa.Table:
        keys = updates["low"].to_numpy()
        is_insert = updates["enters"].to_numpy()
        if filters.num_rows:
            cuckoo_filter = CuckooFilter.from_bytes(filters["slots"][0].as_py())
            cuckoo_filter.delete(keys[~is_insert])
            slots = (
                cuckoo_filter.to_bytes()
                if cuckoo_filter.insert(keys[is_insert])
                else None
            )
        else:
            slots = CuckooFilter.holding(keys).to_bytes()
        return pa.table([[shard_key[0].as_py()], [slots]], schema=schema)

    return update_filter


def _remove_lines(
    bodies: Sequence[bytes | None], dropped: Sequence[list[int] | None]
) -> Columns:
    def drop_lines(body: bytes, line_numbers: set[int]) -> bytes:
        return b"\n".join(
            line
            for line_no, line in enumerate(body.split(b"\n"))
            if line_no not in line_numbers
        )

    return [
        [
            drop_lines(body, set(line_numbers)) if line_numbers else None
            for body, line_numbers in zip(bodies, dropped)
        ]
    ]
