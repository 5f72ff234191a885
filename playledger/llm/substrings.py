"""Removal of long passages that an earlier document already has.

A window is LENGTH consecutive words. Each window is filed under the run of ANCHOR
words in it with the smallest hash, so equal windows are filed alike wherever they
stand, and neighbours mostly share an anchor. Windows in a row with one anchor make a
passage. Only passages whose anchor occurs in several documents go on.

Equal passages are reduced to their earliest document before any text moves. The rest
is dealt out by anchor into shards of bounded size. Each shard builds an FM-index of the
passages that have a later document beside them, and streams those of later documents
through it. Where their matching statistics reach LENGTH words of an earlier document, the
interval is reported. Anchors that stand in very many different passages are avoided
when windows are filed again, so a phrase that everyone uses cannot fill a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.fm_index import FMIndex
from playledger.llm.groups import chunk, whole_groups
from playledger.llm.words import Words, blocks, ranges, spans
from playledger.session import materialize

LENGTH = 50
ANCHOR = 25
#: Words of one index, roughly; decides the number of shards.
INDEX_WORDS = 1 << 19
#: Different passages from which an anchor is avoided.
CROWDED = 30_000
#: A key with more than this share of all passages is dealt to SPREAD tasks.
HOT_SHARE = 1e-3
SPREAD = 64
_PLACE = np.uint64((1 << 28) - 1)

PASSAGES = "doc_id long, anchor long, content long, start int, windows int"
FOUND = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("skip", pa.int32()), ("found", pa.int32())])


def _passages(words: Words, length: int, anchor: int, avoid: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, number of windows and anchor hash of each passage."""
    at, grams = words.windows(anchor)
    rank = np.full(len(words) + length, np.iinfo(np.uint64).max, dtype=np.uint64)
    value = grams >> np.uint64(1)
    if len(avoid):
        value[np.isin(grams.view(np.int64), avoid)] |= np.uint64(1 << 63)
    rank[at] = (value & ~_PLACE) | at.astype(np.uint64)
    least, width, span = rank, 1, length - anchor + 1
    while 2 * width <= span:
        least = np.minimum(least[:len(least) - width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    left = words.first[1:] - length + 1
    start = spans(words.first[:-1], np.maximum(left, words.first[:-1]))
    place = (least[start] & _PLACE).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    first = np.flatnonzero(new)
    full = np.zeros(len(words) + 1, dtype=np.uint64)
    full[at] = grams
    return start[first], np.diff(np.append(first, len(start))), full[place[first]]


def cut_passages(docs: DataFrame, length: int, anchor: int, avoid: np.ndarray) -> DataFrame:
    """All passages of all texts, without their words."""
    shared = docs.sparkSession.sparkContext.broadcast(avoid)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi in blocks(batch.column(1)):
                words = Words(batch.column(1).slice(lo, hi - lo))
                start, n, key = _passages(words, length, anchor, shared.value)
                row = np.searchsorted(words.first, start, side="right") - 1
                content = ranges(words.hashes, "word", start, start + n + length - 1)
                yield pa.record_batch(
                    [pa.array(ids[lo + row]), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array((start - words.first[row]).astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["doc_id", "anchor", "content", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(run, PASSAGES)


def join_spread(passages: DataFrame, keyed: DataFrame, counts: DataFrame, key: list[str],
                how: str = "inner") -> DataFrame:
    """Join passages with rows that are unique by ``key``.

    ``counts`` is a stored table with the number of passages, ``n``, of each key. Those of a very
    common key are dealt to several tasks by their document. At most 1 / HOT_SHARE keys can
    be that common, so their list is small however large the corpus.
    """
    least = max(SPREAD, HOT_SHARE * (counts.agg(F.sum("n")).first()[0] or 0))
    hot = [r[0] for r in counts.where(F.col("n") > least).select(key[-1]).collect()]
    common = F.col(key[-1]).isin(hot)
    part = F.when(common, F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = F.when(common, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return (passages.withColumn("part", part)
            .join(keyed.withColumn("part", F.explode(parts)), [*key, "part"], how).drop("part"))


def shared_passages(docs: DataFrame, length: int, anchor: int, crowded: int) -> DataFrame:
    """Passages whose anchor occurs in several documents, stored.

    Files windows again, at most twice, while some anchor stands in more than
    ``crowded`` different passages. Such anchors are few: their number is at most that
    of all passages divided by ``crowded``.
    """
    avoid = np.zeros(0, dtype=np.int64)
    for last in (False, False, True):
        cut = cut_passages(docs, length, anchor, avoid)
        known = materialize(cut.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                                      F.count("*").alias("n"))
                            .where("a < b").select("anchor", "n"), "shared-anchors")
        found = materialize(join_spread(cut, known.select("anchor"), known, ["anchor"], "left_semi"), "passages")
        if last:
            break
        different = (found.select("anchor", "content").distinct()
                     .groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowded))
        more = np.array([r["anchor"] for r in different.select("anchor").collect()], dtype=np.int64)
        if not len(more):
            break
        avoid = np.union1d(avoid, more)
    return found


def _texts(docs: DataFrame, chosen: DataFrame, length: int, shards: int) -> DataFrame:
    """The chosen passages with their words, from the documents that hold them."""
    wanted = chosen.groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "windows", "anchor", "content", "indexed", "streamed")).alias("p"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                words, lists = Words(part.column(1)), part.column(2)
                owner = np.repeat(np.arange(hi - lo), np.diff(np.asarray(lists.offsets)))
                start, windows, anchor, content, indexed, streamed = lists.flatten().flatten()
                begin = words.first[owner] + start.to_numpy()
                end = np.minimum(begin + windows.to_numpy() + length - 1, words.first[owner + 1])
                size = end - begin
                good = size >= length
                raw = words.hashes[spans(begin[good], end[good])].view(np.int64)
                limits = np.concatenate([[0], np.cumsum(size[good])]).astype(np.int32)
                keep = pa.array(good)
                anchor = anchor.filter(keep)
                yield pa.record_batch(
                    [pa.array((anchor.to_numpy() % shards).astype(np.int32)), part.column(0).take(pa.array(owner[good])),
                     anchor, content.filter(keep), indexed.filter(keep), streamed.filter(keep),
                     pa.ListArray.from_arrays(pa.array(limits), pa.array(raw))],
                    names=["shard", "doc_id", "anchor", "content", "indexed", "streamed", "words"])

    schema = ("shard int, doc_id long, anchor long, content long, indexed boolean, streamed boolean, "
              "words array<long>")
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(run, schema)


def _hashes(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some passages in a row, and the first word of each."""
    lists = chunk(passages["words"])
    sizes = np.asarray(lists.value_lengths())
    return lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def search_shard(passages: pa.Table, length: int) -> pa.RecordBatch:
    """Where the streamed passages agree with ``length`` words or more of an earlier document."""
    earlier, later = (passages.filter(passages[role]).combine_chunks() for role in ("indexed", "streamed"))
    if not len(earlier) or not len(later):
        return pa.RecordBatch.from_pylist([], FOUND)
    index = FMIndex(*_hashes(earlier), earlier["doc_id"].to_numpy(), length)
    hashes, first = _hashes(later)
    matched, doc = index.match(hashes, first)
    owner = np.repeat(np.arange(len(later)), np.diff(first))
    edge = np.flatnonzero((matched >= length) & (doc < later["doc_id"].to_numpy()[owner]))
    new = np.ones(len(edge), dtype=bool)
    new[1:] = (np.diff(edge) > 1) | (owner[edge[1:]] != owner[edge[:-1]])
    begin, size = edge[new], np.diff(np.append(np.flatnonzero(new), len(edge)))
    row = owner[begin]
    rows = pa.array(row)
    return pa.record_batch([chunk(later["anchor"]).take(rows), chunk(later["content"]).take(rows),
                            pa.array((begin - first[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                           schema=FOUND)


def search_shards(passages: DataFrame, length: int) -> DataFrame:
    """Index the earlier passages of every shard and stream the later ones through the index."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches):
            for lo, hi in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
                yield search_shard(table.slice(lo, hi - lo), length)

    return (passages.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "anchor long, content long, skip int, found int"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                   index_words: int = INDEX_WORDS, crowded: int = CROWDED) -> DataFrame:
    """doc_id and ``spans``, a list of (start, size) in words, of what repeats.

    A word is in a span if some window over it also starts in a document with a
    smaller doc_id. Documents without such a word are left out.
    """
    passages = shared_passages(docs, length, anchor, crowded)
    key = ["anchor", "content"]
    beside = Window.partitionBy("anchor")
    kinds = materialize(
        passages.groupBy(*key).agg(F.min(F.struct("doc_id", "start", "windows")).alias("r"), F.count("*").alias("n"))
        .select(*key, "n", "r.*")
        .withColumns({"indexed": F.col("doc_id") < F.max("doc_id").over(beside),
                      "streamed": F.col("doc_id") > F.min("doc_id").over(beside)}), "kinds")
    chosen = kinds.where("indexed OR streamed")
    total = chosen.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    found = search_shards(_texts(docs, chosen, length, 1 + total // index_words), length)
    found = found.groupBy(*key).agg(F.collect_list(F.struct("skip", "found")).alias("runs"))
    first = kinds.select(*key, "n", F.col("doc_id").alias("first_doc"))
    first = first.join(found, key, "left").where("n > 1 OR runs IS NOT NULL").drop("n")
    rows = join_spread(passages, first, kinds, key)
    whole = F.array(F.struct(F.lit(0).alias("skip"), F.col("windows").alias("found")))
    rows = rows.select("doc_id", "start", F.explode(
        F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("runs"))).alias("run"))
    return rows.groupBy("doc_id").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("run.skip")).alias("start"),
        (F.col("run.found") + length - 1).alias("size"))).alias("spans"))


def _removed(words: Words, lists: pa.ListArray) -> np.ndarray:
    """Which words the spans of their rows cover; spans end with the text."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    if sizes.sum():
        owner = np.repeat(np.arange(len(sizes)), sizes)
        start, size = lists.flatten().flatten()
        begin = np.minimum(words.first[owner] + start.to_numpy(), words.first[owner + 1])
        end = np.minimum(begin + size.to_numpy(), words.first[owner + 1])
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def digest_kept(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the hash of the kept words joined by one space."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                words = Words(part.column(1))
                keep = ~_removed(words, part.column(2))
                start, size = words.start[keep], words.end[keep] - words.start[keep] + 1
                joined = np.append(words.data, np.uint8(0x20))[spans(start, start + size)]
                joined[np.cumsum(size) - 1] = 0x20
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                limit = np.concatenate([[0], np.cumsum(size)])[kept]
                raw = memoryview(joined)
                sums = [hashlib.sha256(raw[a:max(a, b - 1)]).hexdigest()
                        for a, b in zip(limit[:-1].tolist(), limit[1:].tolist(), strict=True)]
                n = words.counts()
                yield pa.record_batch([part.column(0), pa.array(n), pa.array(n - np.diff(kept)), pa.array(sums)],
                                      names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return (docs.select("doc_id", "text").join(repeats, "doc_id", "left")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without the words that repeat an earlier document.

    What stays keeps its own white space. A document that loses all its words stays
    as an empty text; a null text stays null. ``n_chars``, if present, follows the text. Other
    columns stay as they are, whatever their names; an empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                words = Words(part.column(1))
                gone = _removed(words, part.column(2))
                change = np.zeros(len(words.data) + 1, dtype=np.int8)
                following = np.append(words.start[1:], len(words.data))
                following[words.first[1:][words.counts() > 0] - 1] = words.offsets[1:][words.counts() > 0]
                change[words.start[gone]] += 1
                change[following[gone]] -= 1
                keep = np.cumsum(change[:-1], dtype=np.int8) == 0
                limit = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
                text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(limit.astype(np.int64)),
                                                        pa.py_buffer(words.data[keep]))
                yield pa.record_batch([part.column(0), text.cast(pa.string())], names=["doc_id", "_kept"])

    repeats = repeated_spans(docs, length)
    changed = (docs.select("doc_id", "text").join(repeats, "doc_id")
               .mapInArrow(run, "doc_id long, _kept string").dropDuplicates(["doc_id"]))
    name = "kept" + "_" * max(map(len, docs.columns))  # longer than any other column's
    changed = changed.withColumnRenamed("_kept", name)
    text = F.coalesce(F.col(name), F.col("text"))
    columns = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.join(changed, "doc_id", "left").withColumns(columns).select(*docs.columns)


def corpus_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are cut.

    A null text has no words. Rows that repeat a doc_id count as one document. Other columns
    are ignored; an empty table gives no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digest_kept(docs, repeated_spans(docs))
