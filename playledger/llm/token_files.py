"""Token ids of a corpus in compressed files that can be searched as they are.

A file holds the ids of consecutive documents as a wavelet matrix over the ids that
occur in it, next to the documents' numbers and lengths. It gives any document's ids,
counts an id, or finds its occurrences without a second index.

Documents are dealt out in ranges of doc_id. A task encodes its range in order and
emits a file whenever FILE_TOKENS ids have gathered, so its memory does not depend on
the size of the corpus. Files are rows of a Parquet table in shared storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.pieces import PieceCache
from playledger.llm.token_counts import load_tokenizer, read_tokenizer
from playledger.llm.wavelet import BitPlane, WaveletMatrix
from playledger.llm.words import LOWER, Words, blocks, ranges, spans
from playledger.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FILE_TOKENS = 1 << 20
FILE_SCHEMA = "part int, part_offset long, first_doc long, n_tokens long, file binary"
_MAGIC = b"WVTK0001"


def pack_file(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: header, then ids present, doc_ids, lengths and bit planes, compressed."""
    present = np.flatnonzero(np.bincount(ids, minlength=1)).astype(np.uint16)
    code = np.zeros(int(present[-1]) + 1 if len(present) else 1, dtype=np.uint16)
    code[present] = np.arange(len(present))
    levels = max(1, int(len(present) - 1).bit_length())
    parts = [present, doc_ids.astype("<i8"), sizes.astype("<i8"), *WaveletMatrix.pack(code[ids], levels)]
    head = np.array([len(present), len(doc_ids), len(ids), levels], dtype="<i8").tobytes()
    body = b"".join(x.tobytes() for x in parts)
    return _MAGIC + head + np.int64(len(body)).tobytes() + pa.compress(body, "zstd", asbytes=True)


class TokenFile:
    """Reader of one file; ids are stored as their rank among the ids present."""

    def __init__(self, raw: bytes):
        if raw[:8] != _MAGIC:
            raise ValueError("not a token file")
        present, docs, self.size, levels, length = np.frombuffer(raw, "<i8", 5, 8).tolist()
        body = pa.decompress(raw[48:], length, "zstd", asbytes=True)
        self.present = np.frombuffer(body, np.uint16, present)
        at = 2 * present
        self.doc_ids = np.frombuffer(body, "<i8", docs, at)
        self.sizes = np.frombuffer(body, "<i8", docs, at + 8 * docs)
        at, step = at + 16 * docs, -(-self.size // 8)
        self.packed = [np.frombuffer(body, np.uint8, step, at + i * step) for i in range(levels)]
        self._matrix = None

    @property
    def matrix(self) -> WaveletMatrix:
        if self._matrix is None:
            self._matrix = WaveletMatrix([BitPlane(p, self.size) for p in self.packed], self.size)
        return self._matrix

    def ids(self) -> np.ndarray:
        """All ids in order."""
        return self.present[WaveletMatrix.unpack(self.packed, self.size)]

    def access(self, at) -> np.ndarray:
        """The ids at some positions."""
        return self.present[self.matrix.access(np.asarray(at, dtype=np.int64))]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id in a range of positions."""
        code = self._code(token)
        if code is None:
            return 0
        at = np.array([start, self.size if end is None else end], dtype=np.int64)
        a, b = self.matrix.rank(np.array([code, code]), at)
        return int(b - a)

    def locate(self, token: int) -> np.ndarray:
        """Every position of an id, ascending."""
        n = self.count(token)
        return self.matrix.select(self._code(token), np.arange(n)) if n else np.zeros(0, dtype=np.int64)

    def _code(self, token: int) -> int | None:
        i = int(np.searchsorted(self.present, token))
        return i if i < len(self.present) and self.present[i] == token else None


class Encoder:
    """Ids of Arrow columns of texts for a tokenizer that drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.cache = PieceCache(self._encode)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        return sizes, np.fromiter((i for x in found for i in x), dtype=np.uint16, count=int(sizes.sum()))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Spans of the pieces to look up, the first piece of each text, and the bytes.

        The tokenizer lowers case and parts letters from a full stop or comma itself.
        Doing so first leaves fewer different pieces. A block that may hold a special
        token's string keeps its case, since only the exact string is special.
        """
        words = Words(texts)
        data = words.data
        marked = len(data) > 1 and np.any((data[1:] == 0x7C) & (data[:-1] == 0x3C))
        data = data if marked else LOWER[data]
        stop = np.flatnonzero((data[1:] == 0x2E) | (data[1:] == 0x2C)) + 1
        letter = data[stop - 1] | 0x20
        stop = stop[(letter >= 0x61) & (letter <= 0x7A)]
        stop = stop[~np.isin(stop, words.offsets)]
        start = np.sort(np.concatenate([words.start, stop]), kind="stable")
        end = np.sort(np.concatenate([words.end, stop]), kind="stable")
        return start, end, np.searchsorted(start, words.offsets), data

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row, END_ID after each text."""
        start, end, first, data = self._cut(texts)
        raw = data.tobytes()
        keys = ranges(data.astype(np.uint64) + np.uint64(1), "byte", start, end)
        numbers = self.cache.lookup(keys, lambda at: [
            raw[a:b].decode() for a, b in zip(start[at], end[at], strict=True)])
        start, size = self.cache.start[numbers], self.cache.size[numbers].astype(np.int64)
        total = np.zeros(len(size) + 1, dtype=np.int64)
        np.cumsum(size, out=total[1:])
        sizes = total[first[1:]] - total[first[:-1]] + 1
        out = np.full(int(sizes.sum()), END_ID, dtype=np.uint16)
        inside = np.ones(len(out), dtype=bool)
        inside[np.cumsum(sizes) - 1] = False
        out[inside] = self.cache.ids[spans(start, start + size)]
        return sizes, out


_encoders: dict[int, Encoder] = {}


def write_files(docs: DataFrame, definition: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts in doc_id order into files; returns the stored table of files.

    ``part`` numbers the ranges of doc_id in ascending order and ``part_offset``
    counts the ids before a file inside its range.
    """
    from pyspark import TaskContext

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        part, offset, held, waiting = TaskContext.get().partitionId(), 0, [], 0

        def emit() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([offset]),
                                    pa.array([int(doc_ids[0])]), pa.array([len(ids)]),
                                    pa.array([pack_file(doc_ids, sizes, ids)], pa.binary())],
                                   names=["part", "part_offset", "first_doc", "n_tokens", "file"])

        for batch in batches:
            for lo, hi in blocks(batch.column(1)):
                sizes, ids = _encoders[key].encode(batch.column(1).slice(lo, hi - lo))
                held.append((batch.column(0).slice(lo, hi - lo).to_numpy(zero_copy_only=False), sizes, ids))
                waiting += len(ids)
                if waiting >= file_tokens:
                    yield emit()
                    offset, held, waiting = offset + waiting, [], 0
        if held:
            yield emit()

    ordered = (docs.select("doc_id", "text").repartitionByRange(n, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInArrow(run, FILE_SCHEMA), "token-files")


def read_files(files: DataFrame) -> DataFrame:
    """Per document, from the files alone: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The sums over ranges run on
    one row per range.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(raw.as_py())
                ids = file.ids().astype("<u4")
                end = np.cumsum(file.sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(end - file.sizes, end, strict=True)]
                yield pa.record_batch([pa.array(file.doc_ids), pa.array(start + end - file.sizes),
                                       pa.array(file.sizes), pa.array(crc, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.join(F.broadcast(parts), "part")
            .select((F.col("part_start") + F.col("part_offset")).alias("start"), "file")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and read every document back from them.

    A null or empty text has the end id alone. Rows that repeat a doc_id follow each
    other in the order of their texts; an empty table gives no rows.
    """
    files = write_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        read_tokenizer(TOKENIZER_FILE, tokenizer_dir))
    return read_files(files)
