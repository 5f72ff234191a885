"""Documents that repeat benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units after a number turn into typed
placeholders, other words into lower case without edge punctuation. A capitalised word that
opens a sentence may be a name or not, so its windows are taken both ways. Windows of template
tokens are joined by hash between documents and benchmark items. For every place in a
document where an item's windows stand together, the values behind the placeholders are
paired: a question with new parameters replaces each old value by one new value throughout,
so pairs that do not form such a mapping speak against the match. One consistent occurrence
is enough, whatever variants of the item the document holds besides.

An item shorter than a window is one window, and documents are searched for windows of that
width too. An item with too few words for a template is found where all its tokens stand in
a row unchanged, however few they are.

Documents send only windows that some item has. The set of these hashes is broadcast up to
BROADCAST_WINDOWS of them; a larger benchmark is joined by a shuffle of all windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.words import LOWER, Words, blocks, hash_strings, mix, ranges, spans
from playledger.session import materialize

WINDOW = 8
#: Words that a window must have besides placeholders.
LITERALS = 5
#: Words that must remain when those that open a sentence are taken as names.
LITERALS_NAMED = 3
#: Share of an item's windows that a document must have.
COVERAGE = 0.5
#: Share of the placeholder values that must map one to one.
CONSISTENT = 0.8
BROADCAST_WINDOWS = 4_000_000
UNITS = """
    mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs oz ounce ounces ton tons
    ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day
    days week weeks month months year years percent degrees dollars euros pounds cents usd eur mph kmh
""".split()
#: Words that are no names, with a capital or not.
FUNCTION_WORDS = """
    a an the this that these those i you he she it we they my your his her its our their who whom whose which what
    when where why how if is are was were do does did can could would should has have had there here in on at by for
    from of to with and or but so then as after before while during each every all some no not one
""".split()

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_END = np.zeros(256, dtype=bool)
_END[list(b".!?:")] = True
_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)

SCHEMA = "id long, at int, window long, kinds array<int>, values array<long>, n_windows int, exact boolean"
MATCHES = ("doc_id long, item_id long, n_shared int, n_windows int, coverage double, consistency double, "
           "n_changed int")


class Templates:
    """Template tokens of some texts: placeholder kind (0 for a word), value and owner.

    ``kinds`` takes capitalised words that open a sentence as words, ``named`` as names,
    and ``plain`` has no placeholders.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data = words.data
        upper = (data >= 0x41) & (data <= 0x5A)
        low = LOWER[data]
        accent = np.flatnonzero(data[:-1] == 0xC3) + 1 if len(data) else np.zeros(0, dtype=np.int64)
        accent = accent[(data[accent] >= 0x80) & (data[accent] <= 0x9E) & (data[accent] != 0x97)]
        low[accent] += 0x20
        upper[accent - 1] = True
        solid = np.flatnonzero(_ALNUM[data])
        first = np.searchsorted(solid, words.start)
        last = np.searchsorted(solid, words.end) - 1
        keep = last >= first
        start, end = solid[first[keep]], solid[last[keep]] + 1
        digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
        capitals = np.concatenate([[0], np.cumsum(upper)])
        row = words.row()[keep]
        raw_start, raw_end = words.start[keep], words.end[keep]
        opening = np.ones(len(start), dtype=bool)
        opening[1:] = ((row[1:] != row[:-1]) | _END[data[raw_end[:-1] - 1]] | (data[raw_start[1:] - 1] == 0x0A))
        self.values = ranges(low.astype(np.uint64) + np.uint64(1), "byte", start, end)
        number = digits[end] > digits[start]
        capital = upper[start] & ~number & (capitals[end] - capitals[start] == 1)
        capital &= ~np.isin(self.values, hash_strings(FUNCTION_WORDS))
        name = capital & ~opening
        unit = np.zeros(len(start), dtype=bool)
        unit[1:] = number[:-1] & (row[1:] == row[:-1]) & np.isin(self.values[1:], hash_strings(UNITS))
        self.kinds = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0)).astype(np.uint64)
        self.named = np.where(capital & (self.kinds == 0), _NAME, self.kinds)
        self.plain = np.zeros_like(self.kinds)
        self.row = row
        self.first = np.searchsorted(row, np.arange(len(texts) + 1))

    def windows(self, kinds: np.ndarray, words: int, width: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First token, size and hash of each window of ``width`` tokens with enough words.

        By default the width is WINDOW, or all of a shorter text. Tokens count by their
        ``kinds``, and those of kind 0 by their value.
        """
        sizes = np.full(len(self.first) - 1, width) if width else np.clip(np.diff(self.first), 1, WINDOW)
        at = spans(self.first[:-1], np.maximum(self.first[1:] - sizes + 1, self.first[:-1]))
        size = sizes[self.row[at]]
        literal = np.concatenate([[0], np.cumsum(kinds == 0)])
        good = literal[at + size] - literal[at] >= words
        at, size = at[good], size[good]
        return at, size, ranges(np.where(kinds > 0, kinds, self.values), "word", at, at + size)

    def opened(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether a window has a word that may be a name, so that ``named`` reads it otherwise."""
        doubt = np.concatenate([[0], np.cumsum(self.named != self.kinds)])
        return doubt[at + size] > doubt[at]

    def rows(self, ids: pa.Array, kinds: np.ndarray, at: np.ndarray, size: np.ndarray, window: np.ndarray,
             n: np.ndarray, exact: bool) -> pa.RecordBatch:
        """Windows as rows of SCHEMA; ``ids`` and ``n`` have one value for each text."""
        limits = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        tokens, row = spans(at, at + size), self.row[at]
        return pa.record_batch(
            [ids.take(pa.array(row)), pa.array((at - self.first[row]).astype(np.int32)), pa.array(window.view(np.int64)),
             pa.ListArray.from_arrays(limits, pa.array(kinds[tokens].astype(np.int32))),
             pa.ListArray.from_arrays(limits, pa.array(self.values[tokens].view(np.int64))),
             pa.array(n[row].astype(np.int32)), pa.array(np.full(len(at), exact))],
            names=["id", "at", "window", "kinds", "values", "n_windows", "exact"])


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items; exact ones for items that have none with enough words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                ids, t = batch.column(0).slice(lo, hi - lo), Templates(batch.column(1).slice(lo, hi - lo))
                at, size, window = t.windows(t.kinds, LITERALS)
                n = np.bincount(t.row[at], minlength=hi - lo)
                yield t.rows(ids, t.kinds, at, size, window, n, False)
                both = t.windows(t.named, LITERALS_NAMED)
                new = np.isin(both[0], at) & t.opened(both[0], both[1])
                yield t.rows(ids, t.named, *(x[new] for x in both), n, False)
                at, size, window = t.windows(t.plain, 0)
                bare = n[t.row[at]] == 0
                n = np.bincount(t.row[at], minlength=hi - lo)
                yield t.rows(ids, t.plain, at[bare], size[bare], window[bare], n, True)

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_windows(docs: DataFrame, sorts: list[tuple[int, bool]], known: np.ndarray | None) -> DataFrame:
    """The windows of all documents, or those whose hash is among ``known``.

    ``sorts`` says which windows the items have: their widths, and whether they are exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        if known is not None:
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[known.view(np.uint64) >> np.uint64(42)] = True
        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                ids, t = batch.column(0).slice(lo, hi - lo), Templates(batch.column(1).slice(lo, hi - lo))
                none = np.zeros(hi - lo, dtype=np.int32)
                for kinds, width, exact in [(k, w, e) for w, e in sorts for k in ([t.plain] if e else [t.kinds, t.named])]:
                    at, size, window = t.windows(kinds, 0 if exact else LITERALS_NAMED, width)
                    if known is not None:
                        some = np.flatnonzero(maybe[window >> np.uint64(42)])
                        some = some[np.isin(window[some].view(np.int64), known)]
                        at, size, window = at[some], size[some], window[some]
                    if kinds is t.named:
                        new = t.opened(at, size)
                        at, size, window = at[new], size[new], window[new]
                    yield t.rows(ids, kinds, at, size, window, none, exact)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def _groups(at: np.ndarray, place: np.ndarray, n_windows: int, least: float) -> Iterator[np.ndarray]:
    """Hits that may be one occurrence of an item: all of them, and those around each offset.

    A hit is a window ``at`` of the item found at ``place`` of the document. Around an offset,
    each window counts where it stands nearest, so words put in or left out do no harm.
    """
    yield np.arange(len(at))
    offset = place - at
    order = np.argsort(offset, kind="stable")
    offsets, reach = np.unique(offset), n_windows // 2
    low = np.searchsorted(offset[order], offsets - reach)
    high = np.searchsorted(offset[order], offsets + reach, side="right")
    for k in np.flatnonzero(high - low >= least):
        near = order[low[k]:high[k]]
        near = near[np.lexsort((offset[near], np.abs(offset[near] - offsets[k]), at[near]))]
        new = np.ones(len(near), dtype=bool)
        new[1:] = at[near[1:]] != at[near[:-1]]
        yield near[offset[near] == offset[near[new]][np.cumsum(new) - 1]]


def _best(at: np.ndarray, place: np.ndarray, pairs: list[np.ndarray], n_windows: int, exact: bool,
          coverage: float, consistent: float) -> tuple[int, float, int] | None:
    """Shared windows, consistency and changed values of the best occurrence that is good enough."""
    if exact:
        whole = np.unique(np.stack([place - at, at]), axis=1)[0]
        return (n_windows, 1.0, 0) if np.unique(whole, return_counts=True)[1].max() == n_windows else None
    best = None
    first, old, new = pairs
    for hits in _groups(at, place, n_windows, coverage * n_windows):
        shared = len(np.unique(at[hits]))
        if shared / n_windows < coverage:
            continue
        p = spans(first[hits], first[hits + 1])
        both = set(zip(old[p].tolist(), new[p].tolist(), strict=True))
        mapped = min(len({a for a, _ in both}), len({b for _, b in both})) / len(both) if both else 1.0
        found = shared, mapped, -sum(a != b for a, b in both)
        if mapped >= consistent and (best is None or found > best):
            best = found
            if best == (n_windows, 1.0, 0):
                break
    return best and (best[0], best[1], -best[2])


def _occurrences(hits: DataFrame, coverage: float, consistent: float) -> DataFrame:
    """The best occurrence of each item in each document, where one is good enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(3)).to_numpy())])
            at, place, pairs = batch.column(3).flatten().flatten()
            at, place = at.to_numpy(), place.to_numpy()
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))])
            old, new = (x.to_numpy() for x in pairs.flatten().flatten())
            rows, found = [], []
            for i, (n, exact) in enumerate(zip(batch.column(2).to_pylist(), batch.column(4).to_pylist(), strict=True)):
                a, b = limits[i], limits[i + 1]
                best = _best(at[a:b], place[a:b], [first[a:b + 1], old, new], n, exact, coverage, consistent)
                if best:
                    rows.append(i)
                    found.append((best[0], n, best[0] / n, best[1], best[2]))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([kept.column(0), kept.column(1), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int32()), strict=True))],
                names=MATCHES.replace(",", "").split()[::2])

    return hits.mapInArrow(run, MATCHES)


def possible_pairs(found: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """doc_id and item_id where the document has one of the item's rarest windows.

    An item of n windows that needs k of them has a match among any n - k + 1. The rarest
    are taken, so a phrase that many items and documents share pairs none of them.
    """
    counts = found.groupBy("window").agg(F.count("*").alias("n"))
    places = (items.select("item_id", "at", "window", "n_windows").distinct().join(counts, "window", "left")
              .groupBy("item_id", "at", "n_windows").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("n", "at"))
    enough = F.greatest(F.ceil(F.col("n_windows") * coverage), F.lit(1))
    rare = places.withColumn("rank", rank).where(F.col("rank") <= F.col("n_windows") - enough + 1)
    rare = items.join(rare.select("item_id", "at"), ["item_id", "at"]).select("item_id", "window").distinct()
    return found.select("doc_id", "window").join(rare, "window").select("doc_id", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      consistent: float = CONSISTENT) -> DataFrame:
    """Contaminated documents: doc_id, item_id and how well they match.

    Returns one row for each document and item where an occurrence has at least ``coverage``
    of the item's windows with consistent placeholder values, and describes the best one:
    n_shared and n_windows (windows of the item), coverage, consistency and n_changed
    (placeholders with another value than in the item; above 0 for a question with new
    parameters). Null and empty texts match
    nothing. Rows that repeat a doc_id are one document; rows that repeat an item_id are
    one item; other columns are ignored.
    """
    items = materialize(item_windows(benchmark), "benchmark")
    sorts = [tuple(r) for r in items.select(F.size("values"), "exact").distinct().collect()]
    keys = items.select("window").distinct()
    known = None
    if keys.count() <= BROADCAST_WINDOWS:
        known = np.array([r["window"] for r in keys.toLocalIterator()], dtype=np.int64)
    found = document_windows(docs, sorts, known).select(
        F.col("id").alias("doc_id"), F.col("at").alias("place"), "window", F.col("values").alias("new"))
    found = materialize(found, "document-windows")
    items = items.withColumnRenamed("id", "item_id")
    # One row for each pair's windows, found from the pair: never all items that share a phrase.
    both = (possible_pairs(found, items, coverage).join(items, "item_id").join(found, ["doc_id", "window"]))
    pairs = F.filter(F.arrays_zip("kinds", F.col("values").alias("old"), "new"), lambda p: p["kinds"] > 0)
    pairs = F.transform(pairs, lambda p: F.struct(p["old"].alias("old"), p["new"].alias("new")))
    hits = both.groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.collect_set(F.struct("at", "place", pairs.alias("pairs"))).alias("hits"),
        F.max("exact").alias("exact"))
    return _occurrences(hits, coverage, consistent)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = materialize(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def corpus_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
