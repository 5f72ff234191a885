r"""Chat transcripts with marked turns and a loss mask, assembled column by column.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>`` with a line
break. Inside roles and texts a backslash is doubled and the two marks become ``\o`` and
``\c``, so no text can forge a turn and every text can be read back.

A batch of turns is laid out at once: the lengths of all segments give their offsets by a
running sum, and marks, roles and texts are copied to those offsets in one buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.groups import chunk, whole_groups
from playledger.llm.words import buffers, spans

OPEN, CLOSE = "<turn>", "</turn>\n"
ESCAPES = [("\\", "\\\\"), ("<turn>", "\\o"), ("</turn>", "\\c")]
LINE = ("\n", "\\n")
PLAIN = {"\\": "\\", "o": "<turn>", "c": "</turn>", "n": "\n"}
TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)
LEARNED_ROLE = "assistant"
#: Stands for a conversation whose id is null while rows are grouped.
_NO_ID = -(1 << 63)


def escape(texts: pa.Array, role: bool = False) -> pa.Array:
    texts = pc.fill_null(texts, "")
    for plain, written in [*ESCAPES, *([LINE] if role else [])]:
        texts = pc.replace_substring(texts, plain, written)
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: PLAIN[m[1]], text, flags=re.DOTALL)


def assemble(segments: list[pa.Array | bytes], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Write the segments of each row one after the other.

    A segment is a column of strings or bytes that all rows have. Returns the buffer and
    the offset of every segment, by row, with the total length as last column's end.
    """
    columns = [s if isinstance(s, bytes) else buffers(s) for s in segments]
    sizes = np.stack([np.full(rows, len(c)) if isinstance(c, bytes) else np.diff(c[1]) for c in columns], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    out = np.empty(int(ends[-1, -1]) if rows else 0, dtype=np.uint8)
    for k, column in enumerate(columns):
        if isinstance(column, bytes):
            out[starts[:, k, None] + np.arange(len(column))] = np.frombuffer(column, np.uint8)
        else:
            out[spans(starts[:, k], ends[:, k])] = column[0]
    return out, starts


def format_conversations(turns: DataFrame, learned: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, n_turns, formatted and loss_spans for each conversation.

    ``loss_spans`` holds the (start, end) byte offsets in ``formatted`` of every text of
    the learned role, without marks. Turns stand in the order of ``turn``, ties in that of
    role and text; repeated rows are turns of their own. A null role or text counts as
    empty; rows without a conv_id are one conversation; an empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches):
            roles, texts = chunk(table["role"]), chunk(table["text"])
            out, starts = assemble([OPEN.encode(), escape(roles, role=True), b"\n", escape(texts), CLOSE.encode()],
                                   len(table))
            begin = np.append(starts[:, 0], len(out))[limits]
            formatted = pa.LargeStringArray.from_buffers(len(limits) - 1, pa.py_buffer(begin.astype(np.int64)),
                                                         pa.py_buffer(out)).cast(pa.string())
            own = np.flatnonzero(pc.fill_null(pc.equal(roles, learned), False).to_numpy(zero_copy_only=False))
            group = np.searchsorted(limits, own, side="right") - 1
            span = pa.StructArray.from_arrays([pa.array(starts[own, 3] - begin[group]),
                                               pa.array(starts[own, 4] - begin[group])], names=["start", "end"])
            first = np.searchsorted(group, np.arange(len(limits))).astype(np.int32)
            yield pa.record_batch([chunk(table["key"]).take(pa.array(limits[:-1])), pa.array(np.diff(limits)),
                                   formatted, pa.ListArray.from_arrays(pa.array(first), span)],
                                  names=["key", "n_turns", "formatted", "loss_spans"])

    rows = turns.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("key"), "turn", "role", "text")
    out = (rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
           .mapInArrow(run, "key long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"))
    return out.select(F.when(F.col("key") != _NO_ID, F.col("key")).alias("conv_id"),
                      "n_turns", "formatted", "loss_spans")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digest_formatted(conversations: DataFrame) -> DataFrame:
    """Counts and hashes of turns and learned texts, read back from the formatted column."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                text = formatted.as_py()
                raw, turns = text.encode(), read_turns(text)
                learned = "".join(unescape(raw[s["start"]:s["end"]].decode()) for s in loss)
                rows.append((len(turns), _sha("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learned), _sha(learned), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
