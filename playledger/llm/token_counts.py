"""Token counts of whole texts from a two-tier table of pre-token lengths.

The first tier is broadcast: the lengths of the pre-tokens that the tokenizer's own
vocabulary holds, its most frequent ones, in a compact hash table whose size the
vocabulary bounds. The second is a cache in each Python worker for all others, filled
by encoding each of them once. Pre-tokens never leave the task that reads them.

Texts with a special token's string or with white space outside ASCII are encoded
whole, since there a cut at white space may not be one of the tokenizer's.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from playledger.llm.pieces import HashTable, PieceCache
from playledger.llm.words import Words, blocks, hash_strings

OVER_LIMIT = 512
TOKENIZER_FILE = "byte_bpe_50k.json"
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

#: First bytes of the white-space characters outside 0x09 to 0x0D and 0x20.
_ODD_FIRST = np.zeros(256, dtype=bool)
_ODD_FIRST[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_ODD = {chr(c).encode() for c in (0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, one per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def encode_sizes(tokenizer, texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)),
                       dtype=np.int32, count=len(texts))


def frequent_lengths(tokenizer) -> HashTable:
    """Lengths in tokens of the vocabulary's entries that are whole pre-tokens."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    whole = sorted({x for x in entries if x.strip() and "�" not in x and x not in special
                    and not any(c.isspace() for c in x[1:]) and (x[0] == " " or not x[0].isspace())})
    table = HashTable(1 << 17)
    keys, at = np.unique(hash_strings(whole), return_index=True)
    table.add(keys, encode_sizes(tokenizer, whole)[at])
    return table


def _cut(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the pieces between cuts, in any order.

    A word takes the one space before it. What is left of a gap is a piece, but its
    last character stands alone when it is no space and a word follows.
    """
    data, start, end = words.data, words.start, words.end
    text_start = np.zeros(len(data) + 1, dtype=bool)
    text_start[words.offsets] = True
    spaced = np.zeros(len(start), dtype=bool)
    inner = ~text_start[start]
    spaced[inner] = data[start[inner] - 1] == 0x20
    begin = start - spaced
    gap_start, gap_end = words.offsets[words.row()], begin
    follows = np.ones(len(start), dtype=bool)
    follows[words.first[:-1][words.counts() > 0]] = False
    gap_start[follows] = end[np.flatnonzero(follows) - 1]
    full = gap_end > gap_start
    alone = full & ~spaced
    last = words.offsets[:-1].copy()
    some = words.counts() > 0
    last[some] = end[words.first[1:][some] - 1]
    tail = words.offsets[1:] > last
    rest = full & (gap_end - alone > gap_start)
    return (np.concatenate([begin, gap_start[rest], gap_end[alone] - 1, last[tail]]),
            np.concatenate([end, (gap_end - alone)[rest], gap_end[alone], words.offsets[1:][tail]]))


def _odd_rows(words: Words, special: list[bytes]) -> np.ndarray:
    """Texts to encode whole: special strings or white space outside ASCII."""
    data = words.data
    at = [i for i in np.flatnonzero(_ODD_FIRST[data])
          if data[i:i + 1].tobytes() in _ODD or data[i:i + 2].tobytes() in _ODD
          or data[i:i + 3].tobytes() in _ODD] if _odd_possible(data) else []
    for x in special:
        first = np.flatnonzero((data[:-1] == x[0]) & (data[1:] == x[1])) if len(data) > 1 else []
        at += [i for i in first if data[i:i + len(x)].tobytes() == x]
    return np.unique(np.searchsorted(words.offsets, np.array(at, dtype=np.int64), side="right") - 1)


def _odd_possible(data: np.ndarray) -> bool:
    """Whether any two-byte start of odd white space occurs."""
    first = np.flatnonzero(_ODD_FIRST[data])
    if not len(first):
        return False
    second = data[np.minimum(first + 1, len(data) - 1)]
    a = data[first]
    return bool(np.any((a < 0x20) | ((a == 0xC2) & ((second == 0x85) | (second == 0xA0)))
                       | ((a == 0xE1) & (second == 0x9A)) | ((a == 0xE2) & ((second == 0x80) | (second == 0x81)))
                       | ((a == 0xE3) & (second == 0x80))))


class Counter:
    """Counts tokens of Arrow columns of texts; lives as long as its worker."""

    def __init__(self, definition: str, frequent: HashTable):
        self.tokenizer = load_tokenizer(definition)
        self.frequent = frequent
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = PieceCache(self._encode)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_sizes(self.tokenizer, pieces), np.zeros(0, dtype=np.uint16)

    def count(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts), dtype=np.int64)
        for lo, hi in blocks(texts):
            part = texts.slice(lo, hi - lo)
            words = Words(part)
            start, end = _cut(words)
            keys = words.hash_spans(start, end)
            sizes = self.frequent.find(keys)
            rest = np.flatnonzero(sizes < 0)
            raw = words.data.tobytes()
            numbers = self.cache.lookup(keys[rest], lambda at: [
                raw[a:b].decode() for a, b in zip(start[rest[at]], end[rest[at]], strict=True)])
            sizes[rest] = self.cache.size[numbers]
            owner = np.searchsorted(words.offsets, start, side="right") - 1
            out[lo:hi] = np.bincount(owner, weights=sizes, minlength=hi - lo).astype(np.int64)
            odd = _odd_rows(words, self.special)
            if len(odd):
                out[lo + odd] = encode_sizes(self.tokenizer, [words.text(r).decode() for r in odd])
        return out


_counters: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, definition: str, limit: int = OVER_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per row.

    ``definition`` is the JSON text of a byte-level tokenizer. A null or empty text
    has no bytes and no tokens. Repeated rows are counted one by one; an empty table
    gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(load_tokenizer(definition))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(*shared.value)
        for batch in batches:
            n = pa.array(_counters[key].count(batch.column(1)))
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, n, pc.greater(n, limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def corpus_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the byte-level tokenizer."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        read_tokenizer(TOKENIZER_FILE, tokenizer_dir))
