"""Which fields and JSON types the pages really hold, also those that nothing reads.

No schema is given, so a field that the source adds or changes shows up by itself.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "list", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def value_types(body: str) -> Counter:
    """How often each (path, type) occurs in a document; nothing if it isn't exactly one valid document.

    A path has the member names joined by '.', with '[]' for each list entered.
    """
    try:
        # Numbers only count, however long they are.
        left = [("", json.loads(body, parse_constant=_no_constant, parse_int=float))]
    except ValueError:
        return Counter()
    found: Counter = Counter()
    while left:
        path, value = left.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", v) for v in value]
    return found


def field_profile(pages: DataFrame) -> DataFrame:
    """path, type, occurrences, runs, first_date and last_date over all bodies; a page stored twice counts once."""
    schema = "run_id string, run_date date, page int, path string, type string, n long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [value_types(body) for body in batch.column(3).to_pylist()]
            row = pa.array([i for i, f in enumerate(found) for _ in f], pa.int32())
            pairs = [p for f in found for p in f]
            yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), batch.column(2).take(row),
                                   pa.array([p for p, _ in pairs], pa.string()), pa.array([t for _, t in pairs], pa.string()),
                                   pa.array([n for f in found for n in f.values()], pa.int64())],
                                  names=["run_id", "run_date", "page", "path", "type", "n"])

    each = pages.select("run_id", "run_date", F.col("page").cast("int"), "body").mapInArrow(run, schema)
    return (each.dropDuplicates(["run_id", "page", "path", "type"]).groupBy("path", "type")
            .agg(F.sum("n").alias("occurrences"), F.count_distinct("run_id").alias("runs"),
                 F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date")))
