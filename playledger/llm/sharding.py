"""Shard assignment by a weighted hash tree of regions, racks and shards.

Each row descends from region to rack to shard. At every level each child draws
``-ln(u) / weight`` from a hash of the row's key and the child's place, and the
smallest draw wins, so a child gets rows in proportion to its weight. A draw
depends on nothing but key, place and weight: when weights change, rows move only
into subtrees that grew or out of subtrees that shrank.

New capacity opens a region of its own, so one more shard takes rows only into
itself and no row moves between the older shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights of the shards, by region and rack.
Tree = list[list[list[float]]]
BASE_TREE: Tree = [[[1.0] * 4] * 3] * 2
GROWN_TREE: Tree = [*BASE_TREE, [[1.0]]]


def _draw(key: Column, level: int, place: list[Column], weight: Column) -> Column:
    """Exponential draw of one child; 53 hash bits give a uniform number in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *place), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def _choose(key: Column, level: int, above: list[Column], weights: Column) -> Column:
    """Index of the child with the smallest draw, given the children's weights."""
    draws = F.transform(weights, lambda w, i: F.struct(_draw(key, level, [*above, i], w).alias("draw"),
                                                       i.alias("child")))
    return F.array_min(draws)["child"]


def _nested(values) -> Column:
    return F.array(*map(_nested, values)) if isinstance(values, list) else F.lit(float(values))


def place(docs: DataFrame, key: str, tree: Tree, out: str) -> DataFrame:
    """Add the shard number (counted over the tree from left to right) as ``out``."""
    region, rack = f"{out}_region", f"{out}_rack"
    firsts, n = [], 0
    for racks in tree:
        firsts.append([])
        for shards in racks:
            firsts[-1].append(float(n))
            n += len(shards)
    k = F.col(key)
    by_region = _nested([sum(map(sum, racks)) for racks in tree])
    by_rack = F.get(_nested([[sum(shards) for shards in racks] for racks in tree]), F.col(region))
    by_shard = F.get(F.get(_nested(tree), F.col(region)), F.col(rack))
    docs = docs.withColumn(region, _choose(k, 0, [], by_region))
    docs = docs.withColumn(rack, _choose(k, 1, [F.col(region)], by_rack))
    leaf = _choose(k, 2, [F.col(region), F.col(rack)], by_shard)
    first = F.get(F.get(_nested(firsts), F.col(region)), F.col(rack))
    return docs.withColumn(out, (first + leaf).cast("int")).drop(region, rack)


def slots(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    A shard is numbered in blocks of hashed rows: rank within the block plus the
    sizes of the blocks before it. No task has to hold a whole shard.
    """
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), order[0]), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(shard, "_block").agg(F.count("*").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size"))
    rank = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (rows.withColumn("_rank", rank).join(sizes, [shard, "_block"])
            .withColumn("slot", F.col("_before") + F.col("_rank") - 1)
            .drop("_block", "_rank", "_before"))


def assign_shards(docs: DataFrame, tree: Tree = BASE_TREE, grown: Tree = GROWN_TREE) -> DataFrame:
    """Place documents in the shards of ``tree``, and of ``grown`` for comparison.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard,
    slot and grown_shard. A null text counts as empty; rows that repeat a doc_id
    share its shard and get slots of their own; an empty table gives no rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    rows = place(place(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    rows = slots(rows, "shard", ["doc_id", "text_crc32", "size"])
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards, with the shard each would have after adding one."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
