"""Arrow batches regrouped so that rows of one key stay together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with their limits, from batches sorted by a key column.

    Rows r of group g are those from ``limits[g]`` up to ``limits[g + 1]``. Only the last
    group of a batch waits for the next batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        new = np.flatnonzero(np.diff(keys)) + 1
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield _limits(held, key)
            held = []
        if len(new):
            yield _limits([*held, batch.slice(0, int(new[-1]))], key)
            held = [batch.slice(int(new[-1]))]
        else:
            held.append(batch)
    if held:
        yield _limits(held, key)


def _limits(parts: list[pa.RecordBatch], key: int) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])


def chunk(column: pa.ChunkedArray) -> pa.Array:
    """The one array of a combined column."""
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)
