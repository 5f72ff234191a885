"""Documents linked by the Jaccard similarity of their n-gram sets: an exact join by prefix trees.

Every link at or above the threshold counts; there is no chance of a miss. Equal sets are
one record from the start. The records that can't have a partner leave in two steps, each
of which keeps every record that has one:

1. A record of n shingles with a partner misses at most n - percent * n of them in it. Of
   the shingles whose hash is below a limit, all but so many must occur in another record.
2. For the records left, the same holds for all their shingles, now counted exactly.

Ordered by these counts, the rarest first, partners share one of the first n - percent * n
+ 1 shingles. Records connected by such shingles are a family. The sets of a family are
stored as a prefix tree and joined there (``prefix_trees``). Rare shingles come first, so a
passage that very many documents share makes no family.

A family too large for one tree is dealt into blocks that have some records in common,
which connects the near copies in it. The records that are still apart then meet every
block of the family.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.groups import chunk, whole_groups
from playledger.llm.near_duplicates import shingle_sets
from playledger.llm.prefix_trees import linked_sets
from playledger.llm.words import Words, blocks, mix
from playledger.operators.components import connected_components
from playledger.session import materialize

#: Shared shingles, in percent of the union, from which two documents are linked.
PERCENT = 80
#: Share of all shingles, chosen by hash, that the first step looks at.
SAMPLE = 0.3
#: Records of one prefix tree.
LEAF = 500
#: Records of a large family that all its blocks have in common, about.
SHARED = 20


def _needed(percent: int) -> Column:
    """The least number of shingles that a record shares with a partner."""
    return F.ceil(F.col("n_shingles") * percent / 100).cast("long")


def _low(sets: np.ndarray) -> np.ndarray:
    return mix(sets) < np.uint64(int(SAMPLE * 2**64))


def _per_block(docs: DataFrame, schema: str, make) -> DataFrame:
    """Rows that ``make(doc_ids, sets, limits)`` gives for blocks of texts."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                sets, first = shingle_sets(Words(part.column(1), lower=True))
                yield pa.record_batch([pa.array(x) for x in make(part.column(0).to_numpy(), sets, first)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _contents(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set, 0 for an empty one."""
    content = np.zeros(len(first) - 1, dtype=np.uint64)
    some = np.diff(first) > 0
    if some.any():
        content[some] = np.add.reduceat(mix(sets), first[:-1][some])
    return content.view(np.int64)


def record_sizes(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, a hash of the set, and how many shingles have a low hash."""
    def make(ids, sets, first):
        low = np.concatenate([[0], np.cumsum(_low(sets))])
        return ids, np.diff(first), _contents(sets, first), np.diff(low[first])

    return _per_block(docs, "doc_id long, n_shingles long, content long, n_low long", make)


def possible_records(docs: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """The records of which enough low shingles occur in another record."""
    def make(ids, sets, first):
        low = _low(sets)
        return sets[low].view(np.int64), np.repeat(_contents(sets, first), np.diff(first))[low]

    every = Window.partitionBy("shingle")
    shared = (_per_block(docs, "shingle long, content long", make)
              .select("*", (F.min("content").over(every) < F.max("content").over(every)).alias("shared"))
              .where("shared").groupBy("content").agg(F.countDistinct("shingle").alias("n_shared")))
    return (records.join(shared, "content", "left")
            .where(F.coalesce("n_shared", F.lit(0)) >= F.col("n_low") - F.col("n_shingles") + _needed(percent))
            .select("doc_id"))


def shared_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Per document its shingles that other documents have, the rarest first, where they are enough."""
    def make(ids, sets, first):
        sizes = np.diff(first)
        return np.repeat(ids, sizes), np.repeat(sizes, sizes), sets.view(np.int64)

    rows = _per_block(docs, "doc_id long, n_shingles long, shingle long", make)
    return (rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")
            .groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("s"))
            .select("doc_id", "n_shingles", F.col("s.shingle").alias("shingles"))
            .where(F.size("shingles") >= _needed(percent)))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``family`` of the records that rare shingles connect."""
    # The shingles that no other record has are the rarest of all, and already left out.
    first = (F.size("shingles") - _needed(percent) + 1).cast("int")
    rare = sets.select("doc_id", F.explode(F.slice("shingles", F.lit(1), first)).alias("shingle"))
    least = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    edges = rare.join(least, "shingle").select(F.col("doc_id").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def tree_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the records of each cell; those of the same ``apart`` are connected already."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches):
            ids, apart, sizes = (table[c].to_numpy() for c in ("doc_id", "apart", "n_shingles"))
            lists = chunk(table["shingles"])
            values, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            links = []
            for lo, hi in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
                found = linked_sets(values[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo], sizes[lo:hi], apart[lo:hi],
                                    percent)
                links += [(ids[lo + a], ids[lo + b]) for a, b in found]
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (cells.join(sets, "doc_id").select("cell", "doc_id", "apart", "n_shingles", "shingles")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long"))


def _numbers(n: Column) -> Column:
    """0 to n - 1."""
    return F.sequence(F.lit(0).cast("long"), n - 1)


def first_cells(members: DataFrame, leaf: int) -> DataFrame:
    """Cells of a family's records: all in one, or blocks that have some records in common."""
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    n_blocks = F.ceil(F.col("size") / leaf)
    in_all = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("size")) < SHARED
    own = F.array(F.pmod(F.xxhash64("doc_id"), n_blocks))
    return (members.join(sizes, "family")
            .select("family", "doc_id", F.explode(F.when(in_all, _numbers(n_blocks)).otherwise(own)).alias("block"))
            .select(F.xxhash64("family", "block").alias("cell"), "doc_id", F.col("doc_id").alias("apart")))


def rest_cells(members: DataFrame, found: DataFrame, leaf: int) -> DataFrame:
    """Cells in which each record outside its large family's main component meets all others."""
    rows = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("family", "doc_id", F.coalesce("component", "doc_id").alias("apart")))
    large = (rows.groupBy("family", "apart").agg(F.count("*").alias("n"))
             .groupBy("family").agg(F.max_by("apart", F.struct("n", "apart")).alias("main"),
                                    F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("rest"))
             .where((F.col("size") > leaf) & (F.col("rest") > 0)))
    n_blocks, n_parts = F.ceil(2 * F.col("size") / leaf), F.ceil(2 * F.col("rest") / leaf)
    block, part = F.pmod(F.xxhash64("doc_id"), n_blocks), F.pmod(F.xxhash64(F.lit(2), "doc_id"), n_parts)
    with_parts = F.transform(_numbers(n_parts), lambda p: F.struct(block.alias("block"), p.alias("part")))
    with_blocks = F.transform(_numbers(n_blocks), lambda b: F.struct(b.alias("block"), part.alias("part")))
    where = F.when(F.col("apart") == F.col("main"), with_parts).otherwise(F.array_union(with_parts, with_blocks))
    return (rows.join(large, "family").select("family", "doc_id", "apart", F.explode(where).alias("at"))
            .select(F.xxhash64("family", "at").alias("cell"), "doc_id", "apart"))


def link_by_ngrams(docs: DataFrame, percent: int = PERCENT, leaf: int = LEAF) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    A text is the set of its runs of five words, A-Z in lower case; a shorter text is one
    run. A null text, or one without words, has no shingles and stays alone. Equal texts
    are linked. A row that repeats a doc_id with its text is returned as often as it
    occurs. An empty table gives no rows; other columns are ignored.
    """
    signed = materialize(record_sizes(docs), "sizes")
    records = materialize(signed.where("n_shingles > 0").groupBy("content", "n_shingles", "n_low")
                          .agg(F.min("doc_id").alias("doc_id")), "records")
    possible = docs.join(possible_records(docs, records, percent), "doc_id", "left_semi")
    sets = materialize(shared_sets(possible, percent), "sets")
    members = materialize(families(sets, percent), "families")
    links = materialize(tree_links(first_cells(members, leaf), sets, percent), "links")
    found = connected_components(links)
    rest = materialize(rest_cells(members, found, leaf), "rest")
    if not rest.isEmpty():
        found = connected_components(links.union(tree_links(rest, sets, percent)))
    leaders = (records.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("content", "n_shingles", F.coalesce("component", "doc_id").alias("leader")))
    return (signed.join(leaders, ["content", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("component_id")))


def corpus_ngram_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of five words."""
    return link_by_ngrams(spark.read.parquet(f"{data_dir}/documents.parquet"))
