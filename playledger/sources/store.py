"""Persisting the model as Parquet folders.

Parquet folders cannot be updated in place, and a table being read cannot be
overwritten, so:

- dimensions are written as numbered versions: a whole table (``artist/full/v=000001``)
  or only the rows that a load added or changed (``artist/changes/v=000002``). Readers take
  the newest whole table and the changes since, up to the newest version that is complete
  for all three dimensions. After COMPACT_AFTER changes a load also writes whole tables;
- the play fact is append-only, partitioned by year, and the chart fact is
  append-only, partitioned by snapshot date.

A load writes dimensions first and facts last. A load stopped in between is
recovered by replaying it: dimension merges are idempotent and fact appends
skip keys already present.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.functions.time import epoch_to_ts
from playledger.model import SCHEMAS, Model, conform, empty_table

DIMS = {"artist": "artist_id", "track": "track_id", "hour": "hour_id"}
COMPACT_AFTER = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI, which names the same place in every task."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().toString()


def has_folder(spark: SparkSession, root: str, name: str) -> Column:
    """Whether ``root`` has the folder that column ``name`` gives; asked for each row, so no folder is listed."""
    uri = _full_path(spark, root)

    @F.pandas_udf("boolean")
    def exists(names: pd.Series) -> pd.Series:
        store, path = FileSystem.from_uri(uri)
        found = store.get_file_info([f"{path}/{n}" for n in names])
        return pd.Series([f.type == FileType.Directory for f in found], dtype=bool)

    return exists(name)


def write_documents(docs: DataFrame, root: str) -> None:
    """Store each document (folder, name, value) as the file ``root/<folder>/<name>``, ending with a newline.

    Tasks write below a staging folder. A folder moves to its place in one step once all its
    files are there, so no reader sees half of it; one that is in place already is refused.
    """
    target = _full_path(docs.sparkSession, root)
    staging = f"_staging-{uuid.uuid4().hex[:12]}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(target)
        made = set()
        for b in batches:
            for folder, name, value in zip(*(b[c] for c in ("folder", "name", "value")), strict=True):
                folder = f"{path}/{staging}/{folder}"
                if folder not in made:
                    store.create_dir(folder)
                    made.add(folder)
                with store.open_output_stream(f"{folder}/{name}") as f:
                    f.write((value.as_py() or b"") + b"\n")
            yield b.select(["folder"])

    def publish(rows: Iterable[Row]) -> None:
        store, path = FileSystem.from_uri(target)
        for r in rows:
            old, new = f"{path}/{staging}/{r['folder']}", f"{path}/{r['folder']}"
            waits, there = (f.type != FileType.NotFound for f in store.get_file_info([old, new]))
            if waits and there:
                raise FileExistsError(f"{new} is there already")
            if waits:  # else an earlier attempt of this task moved it
                store.move(old, new)

    # Copies of a document meet in one task, which writes the same file again.
    rows = docs.select("folder", "name", F.col("value").cast("binary").alias("value")).repartition("folder", "name")
    rows.mapInArrow(write, "folder string").write.format("noop").mode("overwrite").save()
    docs.select("folder").distinct().foreachPartition(publish)


def publish_in_order(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each written folder (from, to) to its place, its files dated later than those before.

    Nothing moves if a place is taken.
    """
    fs, _ = _fs(spark, moves[0][1]) if moves else (None, None)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    taken = [new for _, new in moves if fs.exists(path(new))]
    if taken:
        raise FileExistsError(f"there already: {', '.join(taken)}")
    start = int(time.time() * 1000)
    for i, (old, new) in enumerate(moves):
        for f in fs.listStatus(path(old)):
            fs.setTimes(f.getPath(), start + i, -1)
        if not fs.rename(path(old), path(new)):
            raise OSError(f"{old} could not be moved to {new}")


class ModelStore:
    """The model's folders below one root (a shared, cluster-visible path).

    ``counts`` are aggregates to take of all plays while they are written. ``counted`` has
    their sums, or None if the store held plays before, which then must be read to be counted.
    """

    def __init__(self, spark: SparkSession, root: str, counts: dict[str, Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.counts = counts or {}
        known = self.counts and not path_exists(spark, f"{self.root}/play")
        self.counted = dict.fromkeys(self.counts, 0) if known else None

    def _versions(self, name: str, kind: str) -> set[int]:
        folder = f"{self.root}/{name}/{kind}"
        return {int(d[2:]) for d in list_dirs(self.spark, folder)
                if d.startswith("v=") and path_exists(self.spark, f"{folder}/{d}/_SUCCESS")}

    def _complete(self, kind: str) -> set[int]:
        return set.intersection(*[self._versions(n, kind) for n in DIMS])

    def version(self) -> int | None:
        """Newest version complete for all dimensions, or None for an empty store."""
        return max(self._complete("full") | self._complete("changes"), default=None)

    def _read_dim(self, name: str, full: int | None, changes: list[int]) -> DataFrame:
        read, key, folder = self.spark.read.schema(SCHEMAS[name]), DIMS[name], f"{self.root}/{name}"
        rows = read.parquet(f"{folder}/full/v={full:06d}") if full else empty_table(self.spark, name)
        if not changes:
            return rows
        versioned = self.spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("v", T.IntegerType())]))
        latest = (versioned.option("basePath", f"{folder}/changes")
                  .parquet(*[f"{folder}/changes/v={v:06d}" for v in changes])
                  .groupBy(key).agg(F.max_by(F.struct(*rows.columns), "v").alias("r")).select("r.*"))
        return rows.join(latest.select(key), key, "left_anti").select(*rows.columns).unionByName(latest)

    def read(self) -> Model:
        spark = self.spark
        full = max(self._complete("full"), default=None)
        changes = sorted(v for v in self._complete("changes") if v > (full or 0))
        dims = {n: self._read_dim(n, full, changes) for n in DIMS}
        play_schema = T.StructType([*SCHEMAS["play"].fields, T.StructField("year", T.IntegerType())])
        # The play fact keeps its year partition column so that filters on it
        # prune whole folders (see operators.merge.append_plays).
        play = (spark.read.schema(play_schema).parquet(f"{self.root}/play")
                .select(*[F.col(f.name) for f in play_schema.fields])
                if path_exists(spark, f"{self.root}/play") else empty_table(spark, "play"))
        chart = (conform(spark.read.schema(SCHEMAS["chart"]).parquet(f"{self.root}/chart"), "chart")
                 if path_exists(spark, f"{self.root}/chart") else empty_table(spark, "chart"))
        return Model(play=play, chart=chart, **dims)

    def _write(self, kind: str, tables: dict[str, DataFrame]) -> int:
        v = (self.version() or 0) + 1
        for name, df in tables.items():
            conform(df, name).write.mode("overwrite").parquet(f"{self.root}/{name}/{kind}/v={v:06d}")
        return v

    def write_dims(self, artist: DataFrame, track: DataFrame, hour: DataFrame) -> int:
        """Write whole dimensions as a new version (never over the one being read)."""
        return self._write("full", {"artist": artist, "track": track, "hour": hour})

    def write_changes(self, changed: Model) -> None:
        """Add the new and changed rows of a load: members first, plays last."""
        v = self._write("changes", {n: getattr(changed, n) for n in DIMS})
        if v - max(self._complete("full"), default=0) > COMPACT_AFTER:
            m = self.read()
            self.write_dims(m.artist, m.track, m.hour)
        self.append_plays(changed.play)

    def append_plays(self, plays: DataFrame) -> None:
        rows, seen = conform(plays, "play"), Observation()
        if self.counted is not None:
            rows = rows.observe(seen, *[c.alias(name) for name, c in self.counts.items()])
        (rows.withColumn("year", F.year(epoch_to_ts("uts")))
         .write.mode("append").partitionBy("year").parquet(f"{self.root}/play"))
        if self.counted is not None:
            self.counted = {name: n + seen.get[name] for name, n in self.counted.items()}

    def append_chart(self, rows: DataFrame) -> None:
        conform(rows, "chart").repartition("snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(f"{self.root}/chart")

    def write(self, m: Model) -> None:
        """Persist a whole model in an empty store: dimensions first, facts last.

        A store that already holds a model is refused, since its facts would be
        appended a second time.
        """
        if self.version() is not None:
            raise FileExistsError(f"{self.root} already holds a model")
        self.write_dims(m.artist, m.track, m.hour)
        self.append_plays(m.play)
        if m.chart is not None:
            self.append_chart(m.chart)
