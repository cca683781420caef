"""Jaccard similarity self-join over word shingles, and the near-duplicate classes derived from it.

Texts with identical words are deduplicated first. Spark then groups the rest by their prefix in each trie of an LSH
forest, and splits texts that share a subtree into bounded-size blocks. Only blocks with a common subtree are compared;
such a block pair is a tile. A task searches the tries of a tile, verifies each candidate pair on the full texts, and
emits one row per text: its link count and a representative of its class. Pairs are never materialized as rows.

A large group would need a tile for every pair of its blocks, so a linear-cost pre-pass resolves most of it first,
and resolved texts are not compared with each other again. When links are counted, that pass finds cliques: texts so
close to one consensus that any two must be linked. When only classes are needed, it compares adjacent blocks in a ring.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from cohortline.llm.arrays import duplicate_mask, counts_to_offsets, run_start_mask
from cohortline.llm.components import connected_components
from cohortline.llm.corpus import KEY, MAX_ID, Corpus
from cohortline.llm.exchange import (
    broadcast_if_small,
    salted_join,
    choose_num_partitions,
    bloom_filter_join,
    checkpoint,
)
from cohortline.llm.lsh_forest import LSHForest, Shingles
from cohortline.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    clustered,
    map_partitions,
    make_text_udf,
)
from cohortline.operators.batches import as_lists, register_pickle_by_value

register_pickle_by_value(__name__)

# A block holds about this many shingles or this many texts, whichever comes first.
SHINGLES_PER_BLOCK = 1 << 19
TEXTS_PER_BLOCK = 1024
# For groups with at most this many blocks, the ring pre-pass would barely reduce the tile count.
LARGE_GROUP_BLOCKS = 4

_TEXT_HASH_KEY = ["high", "low"]
_TILE_KEY = ["first_block", "second_block"]
_SHINGLES_PER_PARTITION = 4 << 20
_SHINGLES_PER_SLAB = 1 << 15
_WORDS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Match settings: two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and not normalized. Every link is
    verified. Recall is at least ``target_recall`` for pairs at the threshold, and higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()

    @property
    def shortest_prefix(self) -> int:
        """The shortest trie prefix that must be searched to reach the target recall."""
        return self.forest.prefix_for(self.threshold, self.target_recall)

    def sign(self, bodies: Sequence[bytes]) -> Columns:
        """Return each text's signature: both halves of a hash of its words, its shingle count, and its subtree per trie."""
        shingles = Shingles.of(bodies, self.shingle_words)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                np.split(shingles.hashes, shingles.offsets[1:-1]),
            )
        )
        subtrees = self.forest.subtrees(
            self.forest.labels(shingles), self.shortest_prefix
        )
        return (
            *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
            np.diff(shingles.offsets),
            as_lists(subtrees),
        )

    def verify(self, rows: Iterator[tuple]) -> Iterator[Columns]:
        """Verify each tile's candidate pairs and yield every newly linked text with its linked document count and root.

        Texts that are already known to be in the same component are not compared.
        """
        rows_by_tile = (list(tile) for _, tile in groupby(rows, itemgetter(1, 2)))
        for tiles in iter_blocks(
            rows_by_tile, lambda tile: sum(len(row[0]) for row in tile), BLOCK_BYTES
        ):
            bodies, *columns = zip(*chain.from_iterable(tiles))
            (
                first_blocks,
                second_blocks,
                block_ids,
                component_ids,
                text_ids,
                copy_counts,
            ) = np.array(columns)
            shingles = Shingles.of(bodies, self.shingle_words)
            labels = self.forest.labels(shingles)
            tile_offsets = counts_to_offsets([len(tile) for tile in tiles])
            n_links = np.zeros(len(bodies), np.int64)
            roots = text_ids.copy()
            for tile in map(slice, tile_offsets[:-1], tile_offsets[1:]):
                pair_mask = np.triu(
                    self.forest.candidates(labels[tile], self.shortest_prefix), 1
                )
                pair_mask &= component_ids[tile, None] != component_ids[tile]
                if first_blocks[tile.start] != second_blocks[tile.start]:
                    pair_mask &= block_ids[tile, None] != block_ids[tile]
                left, right = np.nonzero(pair_mask)
                pair_mask[left, right] = (
                    jaccard(shingles[tile], left, right) >= self.threshold
                )
                adjacency = pair_mask | pair_mask.T
                n_links[tile], roots[tile] = adjacency @ copy_counts[
                    tile
                ], _min_component_labels(adjacency, text_ids[tile])
            yield text_ids[n_links > 0], n_links[n_links > 0], roots[n_links > 0]

    def cores(self, rows: Iterator[tuple]) -> Iterator[Columns]:
        """Yield each text in its block's ``core`` with its copy count and both halves of the consensus hash."""
        for _, block in groupby(rows, itemgetter(1)):
            bodies, *_, text_ids, copy_counts = zip(*block)
            consensus, core_mask = core(
                Shingles.of(bodies, self.shingle_words), self.threshold
            )
            consensus_hash = np.frombuffer(xxhash.xxh3_128_digest(consensus), np.int64)
            yield *np.array([text_ids, copy_counts])[:, core_mask], *(
                np.full(core_mask.sum(), half) for half in consensus_hash
            )


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each row of ``docs``.

    ``n_links`` counts the other rows linked to the row, including exact copies and duplicate rows. A class is a
    connected component of the link graph, identified by its smallest id, which is null only if all its ids are null.
    A text shorter than a shingle counts as one shingle. A text that is null or has no words has no links.
    """
    classes = _assign_classes(Corpus(docs), similarity, count_links=True)
    class_id = when(col("first.id") != MAX_ID, col("first.id")).otherwise(col("doc_id"))
    return classes.select("doc_id", class_id.alias("class_id"), "n_links", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each class of ``near_duplicate_classes``, preserving all columns.

    If that row has duplicates, each task emits at most one copy, and one of those is kept.
    """
    corpus = Corpus(docs)
    linked_rows = _assign_classes(corpus, similarity, count_links=False).filter(
        "class_size > 1"
    )
    key_counts = linked_rows.groupBy(
        *KEY, (struct(*KEY) == col("first")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT stays OR count > 1"))
    deduplicated = bloom_filter_join(corpus.rows, duplicate_keys, KEY, anti=True)
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        row_number = F.row_number().over(Window.partitionBy(KEY).orderBy(KEY))
        ranked_duplicates = corpus.beside(
            checkpoint(retained_keys), "left_semi"
        ).withColumn("twin_no", row_number)
        deduplicated = deduplicated.unionByName(
            ranked_duplicates.filter("twin_no = 1").drop("twin_no")
        )
    return corpus.result(deduplicated)


def jaccard(shingles: Shingles, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of text pairs, using bitsets over the shingles found in at least two texts."""
    n_texts, (hashes, text_indices) = len(shingles), shingles.postings()
    is_run_start = run_start_mask(hashes)
    sizes = np.bincount(text_indices, minlength=n_texts)
    is_shared = duplicate_mask(is_run_start)
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros(len(left), np.int64)
    for slab in np.split(
        np.arange(len(columns)),
        np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_SLAB)),
    )[1:]:
        word_indices, shifts = np.divmod(columns[slab] % _SHINGLES_PER_SLAB, 64)
        bitsets = np.zeros((n_texts, word_indices[-1] + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            text_indices[slab] * bitsets.shape[1] + word_indices,
            np.uint64(1) << shifts.astype(np.uint64),
        )
        batch_size = _WORDS_PER_STEP // bitsets.shape[1]
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            intersection_sizes[batch] += np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1, dtype=np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def core(shingles: Shingles, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the consensus (the shingles found in a majority of the texts) and a mask of the texts close to it.

    Two texts that together lack m of its n shingles and add e others have a similarity of at least (n - m) / (n + e).
    A text is close if it deviates by at most half of what the threshold allows. It is then linked to every other text
    that is close to the same consensus, regardless of block.
    """
    hashes, text_indices = shingles.postings()
    run_starts = np.flatnonzero(run_start_mask(hashes))
    doc_freqs = np.diff(run_starts, append=len(hashes))
    is_majority = 2 * doc_freqs > len(shingles)
    consensus = hashes[run_starts[is_majority]]
    n_shared = np.bincount(
        text_indices[np.repeat(is_majority, doc_freqs)], minlength=len(shingles)
    )
    n_missing = len(consensus) - n_shared
    n_extra = np.bincount(text_indices, minlength=len(shingles)) - n_shared
    return (
        consensus,
        (len(consensus) - 2 * n_missing) / (len(consensus) + 2 * n_extra) >= threshold,
    )


def _min_component_labels(adjacency: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum of ``numbers`` over its connected component."""
    labels = numbers.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(numbers):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = numbers[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _assign_classes(
    corpus: Corpus, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``class_size``, smallest key in its class (``first``) and optional ``n_links``."""
    signature_udf = make_text_udf(
        similarity.sign, "high LONG, low LONG, size LONG, subtrees ARRAY<LONG>"
    )
    signatures = corpus.rows.select(
        *KEY,
        corpus.doc_id.alias("doc_id"),
        signature_udf(corpus.body).alias("signature"),
    )
    signatures = checkpoint(signatures.select(*KEY, "doc_id", "signature.*"))
    by_text_hash = signatures.filter("size > 0").groupBy(*_TEXT_HASH_KEY, "size")
    distinct_texts = by_text_hash.agg(
        count("*").alias("copies"),
        F.min(struct(*KEY)).alias("own"),
        any_value("subtrees").alias("subtrees"),
    )
    texts = checkpoint(
        distinct_texts.withColumn("text_no", monotonically_increasing_id())
    )

    link_stats = _find_links(corpus, similarity, texts, count_links)
    components = _find_components(link_stats)
    link_counts = link_stats.groupBy("text_no").agg(F.sum("n_near").alias("n_near"))
    duplicate_texts = texts.join(
        broadcast_if_small(link_counts), "text_no", "left"
    ).filter("copies > 1 OR n_near > 0")
    linked_texts = checkpoint(
        duplicate_texts.join(
            broadcast_if_small(components), "text_no", "left"
        ).selectExpr(
            *_TEXT_HASH_KEY,
            "own",
            "copies",
            "copies - 1 + nvl(n_near, 0) AS n_links",
            "nvl(component, text_no) AS component",
        )
    )
    classes = linked_texts.groupBy("component").agg(
        F.min("own").alias("first"),
        F.sum("copies").alias("class_size"),
        count("*").alias("n_texts"),
    )
    assignments = checkpoint(
        salted_join(
            linked_texts.drop("own"),
            checkpoint(classes),
            ["component"],
            "low",
            count="n_texts",
        )
    )
    return salted_join(
        signatures.drop("size", "subtrees"), assignments, _TEXT_HASH_KEY, "id", "left"
    ).selectExpr(
        *KEY,
        "doc_id",
        "nvl(first, struct(id, variant)) AS first",
        "nvl(class_size, 1) AS class_size",
        *(["nvl(n_links, 0) AS n_links"] if count_links else []),
    )


def _find_links(
    corpus: Corpus, similarity: Similarity, texts: DataFrame, count_links: bool
) -> DataFrame:
    """Return link stats covering each link once if ``count_links``, otherwise enough links to give the same classes."""
    text_subtrees = texts.select("text_no", explode("subtrees").alias("subtree"))
    subtree_stats = text_subtrees.groupBy("subtree").agg(
        count("*").alias("n_texts"), F.min("text_no").alias("leader")
    )
    members = checkpoint(
        salted_join(
            text_subtrees,
            checkpoint(subtree_stats.filter("n_texts > 1")),
            ["subtree"],
            "text_no",
            count="n_texts",
        )
    )
    groups = _assign_groups(members, texts)
    text_blocks = _assign_blocks(groups)
    large_groups = text_blocks.filter(col("n_blocks") > LARGE_GROUP_BLOCKS)
    if large_groups.isEmpty():
        return _verify_candidates(
            corpus,
            similarity,
            _find_candidate_blocks(members, members, text_blocks),
            text_blocks,
        )

    if count_links:
        prepass_links = _find_clique_links(corpus, similarity, large_groups)
        components = prepass_links.selectExpr("text_no", "root AS component")
    else:
        ring_candidates = large_groups.select(
            "text_no",
            explode(
                array(_block_at_offset(-1), _block_at_offset(0), _block_at_offset(1))
            ).alias("other"),
        )
        prepass_links = _verify_candidates(
            corpus, similarity, ring_candidates, large_groups
        )
        components = _find_components(prepass_links)
    # Put unresolved texts in separate blocks, so a group's resolved texts have few blocks left to compare against.
    text_blocks = _assign_blocks(
        _with_dominant_component(groups, components, "leader").withColumn(
            "leader", xxhash64("leader", "settled")
        )
    )
    members = _with_dominant_component(members, components, "subtree")
    unresolved = members.filter("NOT settled")
    candidates = _find_candidate_blocks(unresolved, members, text_blocks).union(
        _find_candidate_blocks(members.filter("settled"), unresolved, text_blocks)
    )
    return prepass_links.union(
        _verify_candidates(corpus, similarity, candidates, text_blocks)
    )


def _find_clique_links(
    corpus: Corpus, similarity: Similarity, text_blocks: DataFrame
) -> DataFrame:
    """Return link stats for texts close to the same consensus. Each text is shuffled once, to its own block."""
    tiles = _build_tiles(
        corpus, text_blocks.selectExpr("text_no", "block AS other"), text_blocks
    )
    cores = checkpoint(
        map_partitions(
            tiles, similarity.cores, "text_no LONG, copies LONG, high LONG, low LONG"
        )
    )
    cliques = cores.groupBy(_TEXT_HASH_KEY).agg(
        F.sum("copies").alias("n_docs"),
        F.min("text_no").alias("root"),
        count("*").alias("n_texts"),
    )
    members = salted_join(
        cores,
        checkpoint(cliques.filter("n_texts > 1")),
        _TEXT_HASH_KEY,
        "text_no",
        count="n_texts",
    )
    return checkpoint(
        members.selectExpr("text_no", "n_docs - copies AS n_near", "root")
    )


def _find_components(link_stats: DataFrame) -> DataFrame:
    return connected_components(
        link_stats.selectExpr("text_no AS a", "root AS b")
    ).toDF("text_no", "component")


def _with_dominant_component(
    df: DataFrame, components: DataFrame, key: str
) -> DataFrame:
    """Set each row's ``component``, and flag it as ``settled`` if that is the most common component for its ``key``."""
    df = df.drop("component")
    joined = df.join(broadcast_if_small(components), "text_no", "left")
    with_component = joined.withColumn("component", coalesce("component", "text_no"))
    sizes_by_key = with_component.groupBy(key, "component").count().groupBy(key)
    dominant = checkpoint(
        sizes_by_key.agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("n_rows"),
        )
    )
    with_dominant = salted_join(
        with_component, dominant, [key], "text_no", count="n_rows"
    )
    return checkpoint(
        with_dominant.selectExpr(
            *df.columns, "component", "component = largest AS settled"
        )
    )


def _find_candidate_blocks(
    queries: DataFrame, targets: DataFrame, text_blocks: DataFrame
) -> DataFrame:
    """Pair each query text with every block (``other``) containing a target text that shares a subtree with it."""
    target_blocks = targets.join(
        broadcast_if_small(text_blocks.select("text_no", "block")), "text_no"
    )
    subtree_blocks = checkpoint(
        target_blocks.select("subtree", col("block").alias("other")).distinct()
    )
    return salted_join(
        queries.select("text_no", "subtree"), subtree_blocks, ["subtree"], "text_no"
    ).select("text_no", "other")


def _verify_candidates(
    corpus: Corpus,
    similarity: Similarity,
    candidates: DataFrame,
    text_blocks: DataFrame,
) -> DataFrame:
    """Run ``Similarity.verify`` on the tiles built from ``candidates`` and checkpoint the resulting link stats."""
    return checkpoint(
        map_partitions(
            _build_tiles(corpus, candidates, text_blocks),
            similarity.verify,
            "text_no LONG, n_near LONG, root LONG",
        )
    )


def _build_tiles(
    corpus: Corpus, candidates: DataFrame, text_blocks: DataFrame
) -> DataFrame:
    """Replicate each text once per candidate block and partition the rows by tile."""
    candidate_blocks = (
        candidates.distinct()
        .groupBy("text_no")
        .agg(collect_list("other").alias("others"))
    )
    candidate_texts = checkpoint(
        candidate_blocks.join(broadcast_if_small(text_blocks), "text_no").drop(
            "leader", "n_blocks"
        )
    )

    n_shingles = candidate_texts.selectExpr(
        "nvl(sum(size * array_size(others)), 0)"
    ).first()[0]
    with_body = bloom_filter_join(corpus.texts, candidate_texts, KEY).dropDuplicates(
        ["text_no"]
    )
    tile_rows = with_body.withColumn("other", explode("others")).selectExpr(
        "body",
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block",
        "block",
        "component",
        "text_no",
        "copies",
    )
    return clustered(
        tile_rows,
        choose_num_partitions(tile_rows, n_shingles, _SHINGLES_PER_PARTITION),
        *_TILE_KEY,
    )


def _assign_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each text that shares a subtree a group ``leader`` and an initial singleton ``component``.

    The choice of leader does not affect the links found. Using the smallest ``text_no`` within two hops puts most
    near-duplicate groups in a single block, so their texts are shuffled only once.
    """

    def get_min_leaders(df: DataFrame) -> DataFrame:
        return df.groupBy("text_no").agg(F.min("leader").alias("leader"))

    text_subtrees = members.drop("leader")
    with_leader = text_subtrees.join(
        broadcast_if_small(get_min_leaders(members)), "text_no"
    )
    subtree_leaders = checkpoint(
        with_leader.groupBy("subtree", "n_texts").agg(F.min("leader").alias("leader"))
    )
    text_leaders = get_min_leaders(
        salted_join(
            text_subtrees.drop("n_texts"),
            subtree_leaders,
            ["subtree"],
            "text_no",
            count="n_texts",
        )
    )
    text_metadata = texts.selectExpr(
        "text_no", "own.*", "size", "copies", "text_no AS component"
    )
    return checkpoint(text_metadata.join(broadcast_if_small(text_leaders), "text_no"))


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Hash-partition the texts of each group into ``n_blocks`` blocks of bounded size."""
    effective_size = greatest(
        "size", lit(math.ceil(SHINGLES_PER_BLOCK / TEXTS_PER_BLOCK))
    )
    block_counts = groups.groupBy("leader").agg(
        ceil(F.sum(effective_size) / SHINGLES_PER_BLOCK).alias("n_blocks"),
        count("*").alias("n_texts"),
    )
    with_counts = salted_join(
        groups,
        checkpoint(block_counts.filter("n_blocks > 1")),
        ["leader"],
        "text_no",
        "left",
        count="n_texts",
    )
    text_blocks = with_counts.fillna({"n_blocks": 1}).withColumn(
        "block", _block_at_offset(0)
    )
    return checkpoint(
        text_blocks.select(
            "text_no",
            *KEY,
            "size",
            "copies",
            "component",
            "leader",
            "n_blocks",
            "block",
        )
    )


def _block_at_offset(offset: int) -> Column:
    """Return the id of the block ``offset`` positions after a text's own block, wrapping around within its group."""
    return expr(
        f"xxhash64(leader, pmod(pmod(xxhash64(text_no), n_blocks) + {offset}, n_blocks))"
    )
