"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Equal sets are one record from the start. A tree
sends each record down by minwise tokens: the record's smallest shingle under the hash
function of that level. Nodes with one record end there, nodes of at most ``leaf``
records are compared exhaustively, larger ones branch again. Two records of similarity s
share a node of depth d with probability s**d, so TREES independent trees miss a pair at
the threshold with a probability of about (1 - s)**TREES, since nearly all nodes are
small at the first level.

Inside a node, minhash signatures rule out hopeless pairs and the full sets confirm the
others. Records already connected are not compared again, so a node gives fewer links
than it has records.

A node that stays large at the last level holds near copies of one text. It is dealt into
blocks that share some of its records, which connects them; records that are still apart
then meet every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.groups import chunk, whole_groups
from playledger.llm.words import Words, blocks, mix, ranges
from playledger.operators.components import connected_components
from playledger.session import materialize

SHINGLE = 5
PERCENT = 85
TREES = 10
DEPTH = 3
LEAF = 2000
#: Records of a crowded node that all its blocks share.
SHARED = 50
#: Signature agreement below the threshold at which a pair is still checked on full sets.
SLACK = 0.27

SIGNATURES = "doc_id long, n_shingles long, content long, mins array<long>"


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the limits of each text.

    A text of fewer than SHINGLE words has its whole sequence as its one shingle.
    """
    at, hashes = words.windows(SHINGLE)
    counts = words.counts()
    sizes = np.maximum(counts - SHINGLE + 1, 0)
    short = np.flatnonzero((counts > 0) & (sizes == 0))
    if len(short):
        one = ranges(words.hashes, "word", words.first[short], words.first[short + 1])
        hashes = np.insert(hashes, np.cumsum(sizes)[short], one)
        sizes[short] = 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[lo:hi].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][sizes > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, hash of the whole set, and the minwise token of every tree and level."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                sets, first = shingle_sets(Words(part.column(1), lower=True))
                sizes = np.diff(first)
                some = sizes > 0
                content = np.zeros(hi - lo, dtype=np.uint64)
                mins = np.zeros((hi - lo, len(factors)), dtype=np.uint64)
                if some.any():
                    starts = first[:-1][some]
                    content[some] = np.add.reduceat(mix(sets), starts)
                    for k, factor in enumerate(factors):
                        mins[some, k] = np.minimum.reduceat(mix_once(sets, factor), starts)
                limits = np.arange(hi - lo + 1, dtype=np.int32) * len(factors)
                yield pa.record_batch(
                    [part.column(0), pa.array(sizes), pa.array(content.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(limits), pa.array(mins.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "content", "mins"])

    return docs.select("doc_id", "text").mapInArrow(run, SIGNATURES)


def mix_once(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A cheap hash function of values that are hashes already."""
    x = x * factor
    x ^= x >> np.uint64(32)
    return x


def tree_nodes(records: DataFrame, leaf: int) -> tuple[DataFrame, DataFrame]:
    """(node, doc_id) of the nodes to compare, and of those still larger at the last level."""
    keys = []
    for tree in range(TREES):
        path, levels = F.lit(tree), []
        for level in range(DEPTH):
            path = F.xxhash64(path, F.col("mins")[tree * DEPTH + level])
            levels.append(path)
        keys.append(F.array(*levels))
    rows = records.select("doc_id", F.explode(F.array(*keys)).alias("path"))
    leaves = []
    for level in range(DEPTH):
        rows = rows.withColumn("node", F.col("path")[level])
        sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        rows = materialize(rows.join(sizes, "node"), "nodes")
        leaves.append(rows.where(F.col("n") <= leaf).select("node", "doc_id"))
        rows = rows.where(F.col("n") > leaf)
        if rows.isEmpty():
            break
        if level + 1 < DEPTH:
            rows = rows.drop("n", "node")
    found = leaves[0]
    for more in leaves[1:]:
        found = found.union(more)
    return found, rows.select("node", "doc_id", "n")


def _agree(mins: np.ndarray, sizes: np.ndarray, a: np.ndarray | int, b: np.ndarray, share: float,
           percent: int) -> np.ndarray:
    """Pairs whose signatures and set sizes leave the threshold within reach."""
    fit = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    return fit & (np.count_nonzero(mins[a] == mins[b], axis=-1) >= share * mins.shape[1])


def plausible(nodes: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """The rows of (node, doc_id, apart) that have a possible partner in their node.

    ``apart`` tells components found so far from each other; only pairs across them count.
    """
    share = percent / 100 - SLACK

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches):
            apart = table["apart"].to_numpy()
            sizes = table["n_shingles"].to_numpy()
            mins = chunk(table["mins"]).flatten().to_numpy().astype(np.uint32).reshape(len(sizes), -1)
            keep = np.zeros(len(sizes), dtype=bool)
            end = np.repeat(limits[1:], np.diff(limits))
            small = np.repeat(np.diff(limits) <= 8, np.diff(limits))
            for step in range(1, 8):
                a = np.flatnonzero(small[:-step] & (np.arange(len(sizes) - step) + step < end[:-step]))
                b = a + step
                good = _agree(mins, sizes, a, b, share, percent) & (apart[a] != apart[b])
                keep[a[good]] = keep[b[good]] = True
            for lo, hi in zip(limits[:-1], limits[1:], strict=True):
                for a in range(lo, hi if hi - lo > 8 else lo):
                    b = np.arange(a + 1, hi)
                    b = b[(apart[b] != apart[a]) & ~(keep[b] & keep[a])]
                    good = b[_agree(mins, sizes, a, b, share, percent)]
                    keep[good] = True
                    keep[a] |= len(good) > 0
            yield pa.record_batch([chunk(c).filter(pa.array(keep)) for c in table.select(["node", "doc_id", "apart"])],
                                  names=["node", "doc_id", "apart"])

    rows = nodes.join(records.select("doc_id", "n_shingles", "mins"), "doc_id")
    return (rows.select("node", "doc_id", "apart", "n_shingles", "mins").repartition("node")
            .sortWithinPartitions("node").mapInArrow(run, "node long, doc_id long, apart long"))


def link_node(sets: np.ndarray, first: np.ndarray, apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the records of a node as far as the full sets allow.

    Every pair that is not connected already is checked, and at most one link for each
    record is returned.
    """
    group = np.unique(apart, return_inverse=True)[1]
    sizes, links = np.diff(first), []
    for a in range(len(sizes) - 1):
        others = np.flatnonzero(group != group[a])
        others = others[others > a]
        fit = 100 * np.minimum(sizes[others], sizes[a]) >= percent * np.maximum(sizes[others], sizes[a])
        others = others[fit]
        if not len(others):
            continue
        own = sets[first[a]:first[a + 1]]
        chosen = np.concatenate([sets[first[b]:first[b + 1]] for b in others])
        at = np.minimum(np.searchsorted(own, chosen), len(own) - 1)
        both = np.add.reduceat((own[at] == chosen).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        for b in others[100 * both >= percent * (sizes[a] + sizes[others] - both)]:
            if group[a] != group[b]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def confirm(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) inside the nodes, confirmed on the full sets of shingles."""
    same = nodes.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    once = same.groupBy("n", "who").agg(F.min("node").alias("node")).select("node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches):
            ids, apart, texts = table["doc_id"].to_numpy(), table["apart"].to_numpy(), chunk(table["text"])
            a, b = [], []
            for lo, hi in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
                sets, first = shingle_sets(Words(texts.slice(lo, hi - lo), lower=True))
                for i, k in link_node(sets, first, apart[lo:hi], percent):
                    a.append(ids[lo + i])
                    b.append(ids[lo + k])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = nodes.join(once, "node", "left_semi").join(docs.select("doc_id", "text"), "doc_id")
    return (rows.select("node", "doc_id", "apart", "text").repartition("node").sortWithinPartitions("node")
            .mapInArrow(run, "a long, b long"))


def _blocks_with_shared(crowded: DataFrame, leaf: int) -> DataFrame:
    """Blocks of at most about ``leaf`` records of each crowded node, some records in all of them."""
    n_blocks = F.ceil(F.col("n") / leaf)
    chance = F.pmod(F.xxhash64("node", "doc_id"), F.col("n"))
    own = F.array(F.pmod(F.xxhash64("doc_id", "node"), n_blocks))
    where = F.when(chance < SHARED, F.sequence(F.lit(0).cast("long"), n_blocks - 1)).otherwise(own)
    return crowded.select(F.explode(where).alias("block"), "node", "doc_id").select(
        F.xxhash64("node", "block").alias("node"), "doc_id")


def _rest_with_blocks(crowded: DataFrame, found: DataFrame, leaf: int) -> DataFrame:
    """Cells in which every record outside its node's main component meets every block."""
    rows = (crowded.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("apart", F.coalesce("component", "doc_id")).drop("component"))
    main = (rows.groupBy("node", "apart").agg(F.count("*").alias("size"))
            .groupBy("node").agg(F.max(F.struct("size", "apart"))["apart"].alias("main"), F.sum("size").alias("all"),
                                 (F.sum("size") - F.max("size")).alias("rest")).where("rest > 0"))
    rows = rows.join(main, "node")
    n_blocks, n_parts = F.ceil(F.col("all") / leaf), F.ceil(F.col("rest") / leaf)
    block, part = F.pmod(F.xxhash64("doc_id"), n_blocks), F.pmod(F.xxhash64("doc_id", F.lit(1)), n_parts)

    def cells(a, b):
        return F.transform(F.sequence(F.lit(0).cast("long"), b - 1), a)

    as_member = cells(lambda p: F.struct(block.alias("block"), p.alias("part")), n_parts)
    as_rest = cells(lambda k: F.struct(k.alias("block"), part.alias("part")), n_blocks)
    where = F.when(F.col("apart") == F.col("main"), as_member).otherwise(
        F.array_distinct(F.concat(as_member, as_rest)))
    return rows.select("node", "doc_id", "apart", F.explode(where).alias("cell")).select(
        F.xxhash64("node", "cell").alias("node"), "doc_id", "apart")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, leaf: int = LEAF) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    ``component_id`` is the smallest doc_id that links lead to. Texts without words have
    no shingles and stay alone. Equal texts share a component. Rows that repeat a doc_id
    are one document; an empty table gives no rows; other columns are ignored.
    """
    signed = materialize(signatures(docs), "signatures")
    some = signed.where("n_shingles > 0")
    records = materialize(some.groupBy("content", "n_shingles").agg(
        F.min(F.struct("doc_id", "mins")).alias("r")).select("content", "n_shingles", "r.*"), "records")
    nodes, crowded = tree_nodes(records, leaf)
    alone = F.col("doc_id").alias("apart")
    hot = not crowded.isEmpty()
    if hot:
        nodes = nodes.union(_blocks_with_shared(crowded, leaf))
    chosen = materialize(plausible(nodes.select("node", "doc_id", alone), records, percent), "plausible")
    links = materialize(confirm(chosen, docs, percent), "confirmed")
    found = connected_components(links)
    if hot:
        cells = _rest_with_blocks(crowded, found, leaf)
        chosen = materialize(plausible(cells, records, percent), "plausible")
        found = connected_components(links.union(confirm(chosen, docs, percent)))
    leaders = (records.select("content", "n_shingles", "doc_id")
               .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("content", "n_shingles", F.coalesce("component", "doc_id").alias("leader")))
    component = F.coalesce(F.col("leader"), F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "content").join(leaders, ["content", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The first document of each group, with all columns."""
    extra = materialize(near_duplicate_groups(docs, percent).where("not kept").select("doc_id"), "extra")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
