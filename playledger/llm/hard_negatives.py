"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors are held dimension by dimension in blocks. For each anchor a block's dimensions are
read in the order of the anchor's largest components. What the dimensions not yet read can
add to a score lies between bounds known from their least and greatest values, so more and
more rows drop out, and the last ones get their exact scores.

All anchors meet all rows: every block receives its rows and then a stream of the anchors.
No task holds more than one block and one batch of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.vectors import integer_vectors
from playledger.session import materialize

#: A component becomes floor(SCALE * component); from TOO_LARGE on, scores might not fit a long.
SCALE = 256
TOO_LARGE = 2.0**16
POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of the positive's: hard, but not so close that it may be a positive itself.
LOWEST = 30
HIGHEST = 90
#: Rows of one block, at most about; small tables make BLOCKS smaller ones.
BLOCK_ROWS = 1 << 16
BLOCKS = 64
#: Dimensions read before rows are dropped again.
STEP = 8

Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """The rows of a block, one array for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, first = np.unique(ids, return_index=True)
        self.labels = labels[first]
        self.columns = np.ascontiguousarray(x[first].T)
        self.least, self.greatest = self.columns.min(1), self.columns.max(1)

    def scores(self, anchor: np.ndarray, wanted: np.ndarray, reach: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """Rows still wanted after all dimensions, and their inner products with the anchor.

        ``reach(low, high)`` tells from the bounds of the scores which rows may still count.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.greatest], axis=0)[:, order]
        rest = np.hstack([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), dtype=np.int64)])
        rows = np.flatnonzero(wanted)
        score = np.zeros(len(rows), dtype=np.int64)
        for at in range(0, len(order), STEP):
            for d in order[at:at + STEP]:
                score += anchor[d] * self.columns[d][rows]
            low, high = rest[:, min(at + STEP, len(order))]
            near = reach(score + low, score + high)
            rows, score = rows[near], score[near]
        return rows, score

    def best(self, rows: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k highest, smaller ids first among equals."""
        top = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[top]], score[top]


def kth(values: np.ndarray, k: int) -> int:
    """The k-th greatest value, or less than any score if there are fewer."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else -(1 << 63)


def window(positive_score: int, lowest: int, highest: int) -> tuple[int, int]:
    """The least and greatest score of a negative."""
    return -(-lowest * positive_score // 100), highest * positive_score // 100


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Columns, pa.RecordBatch]]:
    """Each block's columns with the anchors that follow its rows, a batch at a time."""
    block, parts, columns = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)])
        cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if lo == hi:
                continue
            part = batch.slice(lo, hi - lo)
            if keys[0, lo] != block:
                block, parts, columns = keys[0, lo], [], None
            if not keys[1, lo]:
                parts.append((part.column(2).to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4))))
            elif parts or columns is not None:
                if columns is None:
                    columns, parts = Columns(*map(np.concatenate, zip(*parts, strict=True))), []
                yield columns, part


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def scan(vectors: DataFrame, anchors: DataFrame, n_blocks: int, find: Callable, schema: str) -> DataFrame:
    """What ``find(columns, anchor_id, label, x, positives)`` yields for each block and anchor."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, part in _segments(batches):
            found = [row for anchor_id, label, x, positives in zip(
                part.column(2).to_pylist(), part.column(3).to_pylist(), _matrix(part.column(4)),
                part.column(5).to_pylist(), strict=True) for row in find(columns, anchor_id, label, x, positives)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] if found else
                                  [pa.array([], pa.int64())] * len(names), names=names)

    own = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"), F.lit(False).alias("is_anchor"),
                         "vec_id", "label", "x", F.lit(None).cast("array<struct<vec_id:long,score:long>>").alias("positives"))
    every = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
                           F.lit(True).alias("is_anchor"), "vec_id", "label", "x", "positives")
    return (own.union(every).repartition("block").sortWithinPartitions("block", "is_anchor")
            .mapInArrow(run, schema))


def _ranked(rows: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The first k rows of each group, numbered by falling score and rising id."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def find_positives(vectors: DataFrame, anchors: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """``anchor_id``, ``vec_id`` and ``score`` of each anchor's k best other rows of its label."""
    def find(columns, anchor_id, label, x, _):
        def reach(low, high):
            return high >= kth(low, k)

        rows, score = columns.scores(x, (columns.labels == label) & (columns.ids != anchor_id), reach)
        for vec_id, s in zip(*columns.best(rows, score, k), strict=True):
            yield anchor_id, vec_id, s

    none = anchors.withColumn("positives", F.lit(None).cast("array<struct<vec_id:long,score:long>>"))
    found = scan(vectors, none, n_blocks, find, "anchor_id long, vec_id long, score long")
    return _ranked(found, ["anchor_id"], "score", "vec_id", k).drop("rank")


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, n_positives: int = POSITIVES,
                        n_negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in the score window.

    Both tables have vec_id, label and embedding; ``anchors`` are some of the rows. A
    score is the inner product of the whole numbers floor(256 * component). Columns:
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    Rows without a label or a usable vector take no part. Rows that repeat a vec_id are one
    vector. Equal scores are ordered by vec_id. An anchor without another row of its label, or
    without a row in the window, gives no rows, and so does an empty table.
    """
    def usable(rows):
        return integer_vectors(rows.where("label IS NOT NULL"), SCALE, 0, TOO_LARGE).select("vec_id", "label", "x")

    vectors = materialize(usable(embeddings), "vectors")
    anchors = vectors.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").dropDuplicates(["vec_id"])
    n = vectors.count()
    n_blocks = max(-(-n // BLOCK_ROWS), min(BLOCKS, -(-n // 1024)), 1)
    positives = find_positives(vectors, anchors, n_blocks, n_positives)
    known = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    with_positives = materialize(anchors.join(known, "vec_id"), "anchors")

    def find(columns, anchor_id, label, x, positives):
        windows = [window(p["score"], lowest, highest) for p in positives]

        def reach(low, high):
            near = np.zeros(len(low), dtype=bool)
            for least, most in set(windows):
                inside = low[(low >= least) & (high <= most)]
                near |= (high >= max(least, kth(inside, n_negatives))) & (low <= most)
            return near

        rows, score = columns.scores(x, columns.labels != label, reach)
        for p, (least, most) in zip(positives, windows, strict=True):
            fits = (score >= least) & (score <= most)
            for vec_id, s in zip(*columns.best(rows[fits], score[fits], n_negatives), strict=True):
                yield anchor_id, p["vec_id"], vec_id, p["score"], s

    found = scan(vectors, with_positives, n_blocks, find,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
