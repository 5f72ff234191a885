"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Encoding starts from characters and merges the best-scored pair that the vocabulary holds,
again and again. With dropout, a candidate merge is skipped when a hash of the seed, the document,
the word's position in it and the merge's place in the word falls below the dropout rate.
So every occurrence of a word is cut by chances of its own, while any run with the same
seed gives the same ids. Every cut decodes to the same text.

Words are merged side by side in numpy, one merge each per round; very long ones go through
a heap. What a word becomes depends only on which of its possible merges are skipped, so a
worker keeps the cuts it has met by word and skipped merges.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playledger.llm.pieces import HashTable, PieceCache
from playledger.llm.words import blocks, buffers, mix, ranges, spans

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 11
SPACE_MARK = "▁"
#: Longer words are merged one by one.
LONG = 48
#: Characters up to which words are merged side by side; longer ones go through an agenda one by one.
SIDE_BY_SIDE = 1024
#: Words whose merges are drawn at once.
DRAWN = 1 << 14

SCHEMA = "doc_id long, n_tokens long, ids array<int>, lossless boolean"


class Vocabulary:
    """Characters, pairs and bytes of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.bytes = np.zeros(256, dtype=np.int64)
        pieces, content = {}, [b""] * n
        for i in range(n):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                content[i] = bytes([value])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                pieces[piece] = i
                content[i] = piece.replace(SPACE_MARK, " ").encode()
        self.rank = np.unique([-sp.get_score(i) for i in range(n)], return_inverse=True)[1]
        self.char = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        self.char[0x20] = pieces[SPACE_MARK]
        self.char[ord(SPACE_MARK)] = -1  # a literal mark is written as bytes, so it is no space
        self.pairs: dict[tuple[int, int], int] = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                a, b = pieces.get(piece[:k]), pieces.get(piece[k:])
                if a is not None and b is not None:
                    self.pairs[a, b] = i
        self.table = HashTable(1 << 20)
        keys = np.array([(a << 20) | b for a, b in self.pairs], dtype=np.uint64)
        self.table.add(mix(keys), np.fromiter(self.pairs.values(), dtype=np.int32))
        self.content = np.frombuffer(b"".join(content), dtype=np.uint8)
        self.end = np.cumsum([len(c) for c in content])
        self.start = self.end - [len(c) for c in content]


def merge_place(left, middle, right) -> np.ndarray:
    """Hash of the merge of characters [left, middle) and [middle, right)."""
    return mix((np.asarray(left, np.uint64) << np.uint64(42)) ^ (np.asarray(middle, np.uint64) << np.uint64(21))
               ^ np.asarray(right, np.uint64))


def skipped(keys, places: np.ndarray, rate: float) -> np.ndarray:
    """Whether the merges at some places are dropped in the words' occurrences with these keys."""
    return (mix(np.asarray(keys, np.uint64) ^ places) >> np.uint64(11)) < np.uint64(int(rate * (1 << 53)))


def possible_merges(vocab: Vocabulary, ids: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of merges that can come up in each word, and the hashes of their places.

    ``ids`` are the characters' pieces of all words in a row.
    """
    begin = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(ids))
    left, room = at - begin[owner], (begin + length)[owner] - at
    pieces = {1: ids}  # by width, the piece that starts at each character
    owners, places = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    width = 2
    while width <= 2 * max(pieces):
        whole = np.full(len(ids), -1, dtype=np.int64)
        fits = np.flatnonzero(room >= width)
        for k in range(1, width):
            if k not in pieces or width - k not in pieces:
                continue
            a = fits[pieces[k][fits] >= 0]
            a = a[pieces[width - k][a + k] >= 0]
            merged = vocab.table.find(mix((pieces[k][a].astype(np.uint64) << np.uint64(20))
                                          | pieces[width - k][a + k].astype(np.uint64)))
            a, merged = a[merged >= 0], merged[merged >= 0]
            whole[a] = merged
            owners.append(owner[a])
            places.append(merge_place(left[a], left[a] + k, left[a] + width))
        if (whole >= 0).any():
            pieces[width] = whole
        width += 1
    owner = np.concatenate(owners)
    return np.bincount(owner, minlength=len(length)), np.concatenate(places)[np.argsort(owner, kind="stable")]


def merge_one(vocab: Vocabulary, symbols: list[int], key: int, rate: float) -> tuple[list[int], list[int]]:
    """Merge one word through an agenda; returns its symbols and where each starts."""
    n = len(symbols)
    ids, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int]] = []

    def offer(a: int) -> None:
        b = after[a] if a >= 0 else n
        merged = vocab.pairs.get((ids[a], ids[b])) if b < n else None
        if merged is not None and not (rate and skipped([key], merge_place([a], [b], [after[b]]), rate)[0]):
            heapq.heappush(agenda, (int(vocab.rank[merged]), a, b, after[b]))

    for a in range(n):
        offer(a)
    while agenda:
        _, a, b, end = heapq.heappop(agenda)
        if ids[a] == -2 or b >= n or after[a] != b or ids[b] == -2 or after[b] != end:
            continue
        ids[a], ids[b] = vocab.pairs[ids[a], ids[b]], -2
        after[a] = end
        if end < n:
            before[end] = a
        offer(before[a])
        offer(a)
    left = [i for i in range(n) if ids[i] != -2]
    return [ids[i] for i in left], left


def merge_many(vocab: Vocabulary, ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, begin: np.ndarray,
               rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge many short words side by side.

    ``ids`` are the characters' pieces, ``owner`` their word, ``begin`` each word's first
    character. Returns the pieces left and the character at which each starts.
    """
    at = np.arange(len(ids))
    done_ids, done_at = [], []
    stop = np.append(begin[1:], len(ids))
    while len(ids):
        same = owner[1:] == owner[:-1]
        a = np.flatnonzero(same & (ids[1:] >= 0) & (ids[:-1] >= 0))
        merged = vocab.table.find(mix((ids[a].astype(np.uint64) << np.uint64(20)) | ids[a + 1].astype(np.uint64)))
        a, merged = a[merged >= 0], merged[merged >= 0]
        if rate:
            first = begin[owner[a]]
            last = np.append(at, 0)[np.minimum(a + 2, len(ids))]
            last = np.where((a + 2 < len(ids)) & (np.append(owner, -1)[np.minimum(a + 2, len(ids))] == owner[a]),
                            last, stop[owner[a]])
            keep = ~skipped(keys[owner[a]], merge_place(at[a] - first, at[a + 1] - first, last - first), rate)
            a, merged = a[keep], merged[keep]
        active = np.zeros(len(begin), dtype=bool)
        active[owner[a]] = True
        live = active[owner]
        if not live.all():
            done_ids.append(ids[~live])
            done_at.append(at[~live])
        if not len(a):
            break
        new = np.ones(len(a), dtype=bool)
        new[1:] = owner[a[1:]] != owner[a[:-1]]
        order = (vocab.rank[merged].astype(np.int64) << 32) | np.arange(len(a))
        best = np.minimum.reduceat(order, np.flatnonzero(new)) & 0xFFFFFFFF
        ids = ids.copy()
        ids[a[best]] = merged[best]
        live[a[best] + 1] = False
        ids, owner, at = ids[live], owner[live], at[live]
    order = np.argsort(np.concatenate(done_at), kind="stable") if done_at else np.zeros(0, dtype=np.int64)
    return (np.concatenate(done_ids)[order], np.concatenate(done_at)[order]) if done_at else (ids, at)


class PieceEncoder:
    """Encodes and decodes Arrow columns of texts; lives as long as its worker."""

    def __init__(self, model: bytes, rate: float = DROPOUT, seed: int = SEED):
        self.vocab = Vocabulary(model)
        self.rate, self.seed = rate, seed
        self.cache = PieceCache(self._merge, limit=1 << 20)
        self.merges = PieceCache(self._possible, limit=1 << 18, dtype=np.uint64)

    def _possible(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        return possible_merges(self.vocab, self.vocab.char[points].astype(np.int64), length)

    def _drawn(self, words: np.ndarray, keys: np.ndarray, content: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Hash of each word with the merges that its occurrence skips."""
        out = np.empty_like(words)
        for lo in range(0, len(words), DRAWN):
            part = words[lo:lo + DRAWN]
            numbers = self.merges.lookup(part, lambda at, lo=lo: content(lo + at))
            first, size = self.merges.start[numbers], self.merges.size[numbers].astype(np.int64)
            places = self.merges.ids[spans(first, first + size)]
            places = places * skipped(np.repeat(keys[lo:lo + DRAWN], size), places, self.rate)
            total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(places)])
            end = np.cumsum(size)
            out[lo:lo + DRAWN] = mix(part ^ (total[end] - total[end - size]))
        return out

    def _merge(self, words: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of words given with the dropout keys of an occurrence."""
        points = np.frombuffer("".join(w for w, _ in words).encode("utf-32-le"), dtype=np.uint32)
        length = np.fromiter((len(w) for w, _ in words), dtype=np.int64, count=len(words))
        keys = np.fromiter((k for _, k in words), dtype=np.uint64, count=len(words))
        begin = np.cumsum(length) - length
        chars = self.vocab.char[points].astype(np.int64)
        short = length <= SIDE_BY_SIDE
        picked = spans(begin[short], begin[short] + length[short])
        owner = np.repeat(np.arange(int(short.sum())), length[short])
        inner = np.cumsum(length[short]) - length[short]
        ids, at = merge_many(self.vocab, chars[picked], owner, keys[short], inner, self.rate)
        all_ids, all_at = [ids], [picked[at]]
        for w in np.flatnonzero(~short):
            one, where = merge_one(self.vocab, chars[begin[w]:begin[w] + length[w]].tolist(), int(keys[w]), self.rate)
            all_ids.append(np.array(one, dtype=np.int64))
            all_at.append(begin[w] + np.array(where, dtype=np.int64))
        ids, at = np.concatenate(all_ids), np.concatenate(all_at)
        order = np.argsort(at, kind="stable")
        ids, at = ids[order], at[order]
        sizes = np.ones(len(ids), dtype=np.int64)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            raw = [chr(points[i]).encode() for i in at[unknown]]
            sizes[unknown] = [len(r) for r in raw]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = self.vocab.bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        word = np.searchsorted(begin, at, side="right") - 1
        return np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64), ids.astype(np.uint16)

    def encode(self, texts: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row; ``docs`` are the documents' ids."""
        data, offsets = buffers(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64), np.zeros(0, dtype=np.uint16)
        control = (data >= 0x09) & (data <= 0x0D)
        space = data == 0x20
        new = control.copy()
        new[1:] |= control[:-1] | (space[1:] & ~space[:-1])
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(data))
        row = np.searchsorted(offsets, start, side="right") - 1
        leading = start == offsets[row]
        words = mix(ranges(data.astype(np.uint64) + np.uint64(1), "byte", start, end) ^ leading.astype(np.uint64))
        position = np.arange(len(start)) - np.searchsorted(start, offsets)[row]
        keys = mix(mix(docs.astype(np.uint64) + (np.uint64(self.seed) << np.uint64(32)))[row] + position.astype(np.uint64))
        raw = data.tobytes()

        def content(at: np.ndarray) -> list[str]:
            return [" " * first + raw[a:b].decode() for first, a, b in zip(
                leading[at].tolist(), start[at].tolist(), end[at].tolist(), strict=True)]

        if self.rate:
            short = np.flatnonzero(end - start < LONG)
            drawn = mix(words ^ keys)
            drawn[short] = self._drawn(words[short], keys[short], lambda at: content(short[at]))
            words = drawn
        numbers = self.cache.lookup(words, lambda at: list(zip(content(at), keys[at].tolist(), strict=True)))
        first, size = self.cache.start[numbers], self.cache.size[numbers].astype(np.int64)
        sizes = np.bincount(row, weights=size, minlength=len(texts)).astype(np.int64)
        return sizes, self.cache.ids[spans(first, first + size)]

    def decode(self, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts in a row and their offsets; the leading space mark is dropped."""
        v = self.vocab
        first = np.cumsum(sizes) - sizes
        begin = v.start[ids]
        begin[first[sizes > 0]] += 1
        width = v.end[ids] - begin
        total = np.concatenate([[0], np.cumsum(width)])
        return v.content[spans(begin, begin + width)], total[np.append(first, len(ids))]


_encoders: dict[tuple, PieceEncoder] = {}


def encode_documents(docs: DataFrame, model: bytes, rate: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """doc_id, n_tokens, ids and lossless (the ids decode to the text) for every document.

    A null or empty text has no ids. Repeated rows get equal ids; an empty table gives no
    rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(shared.value), rate, seed)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = PieceEncoder(shared.value, rate, seed)
        encoder = _encoders[key]
        for batch in batches:
            doc = batch.column(0).fill_null(-1).to_numpy().astype(np.uint64)
            for lo, hi in blocks(batch.column(1)):
                texts = batch.column(1).slice(lo, hi - lo)
                sizes, ids = encoder.encode(texts, doc[lo:hi])
                data, offsets = buffers(texts)
                back, limits = encoder.decode(sizes, ids)
                same = np.diff(offsets) == np.diff(limits)
                if len(back) == len(data):
                    wrong = np.searchsorted(offsets, np.flatnonzero(back != data), side="right") - 1
                    same[wrong] = False
                else:
                    same &= [back[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(
                        limits[:-1], limits[1:], offsets[:-1], offsets[1:], strict=True)]
                first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(sizes),
                                       pa.ListArray.from_arrays(pa.array(first), pa.array(ids.astype(np.int32))),
                                       pa.array(same)], names=["doc_id", "n_tokens", "ids", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def read_model(name: str = MODEL_FILE, folder: str | None = None) -> bytes:
    """A SentencePiece model file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def corpus_sentence_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of all documents with merge-dropout, each checked to decode to its text."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            read_model(folder=tokenizer_dir))
