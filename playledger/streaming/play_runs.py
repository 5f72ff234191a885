"""Daily play runs as a file stream merged into the model, restart-safe."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.functions.time import epoch_to_ts
from playledger.model import SCHEMAS
from playledger.operators import merge as M
from playledger.operators import normalize as N
from playledger.operators.sequence import with_arrival_number
from playledger.operators.texts import MODEL_TEXTS
from playledger.session import many_folders
from playledger.sources.landing import documents, parse_landed, run_names
from playledger.sources.store import ModelStore, path_exists

log = logging.getLogger(__name__)


def landed_page_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """A stream of landed page documents (content, _path), oldest files first."""
    return documents(spark.readStream, landing_root)


def merge_landed_batch(store: ModelStore, landing_root: str):
    """foreachBatch function: merge one micro-batch of landed pages into the model.

    Runs are cleaned (a run with an unreadable page yields nothing), ordered
    by (run_date, run_id, page, position), and merged without a mark filter:
    new artist and track keys inserted, blank mbids and albums filled by the
    first non-blank value, plays added when their (uts, track) is new.
    Dimensions are written before facts; a replay of the batch is idempotent. Only
    members that the batch names are written.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        pages = parse_landed(batch, run_names(batch.sparkSession, landing_root))
        clean, failed = N.clean_and_failed(pages, MODEL_TEXTS)
        for run in failed.collect():
            log.warning("daily run %s left out: %d unreadable pages", run["run_id"], run["bad_pages"])
        if clean.isEmpty():
            return
        rows = with_arrival_number(clean, ["run_date", "run_id"], "page", "pos")
        store.write_changes(M.play_changes(store.read(), rows))
    return run


def process_landed_runs(spark: SparkSession, landing_root: str, store: ModelStore, checkpoint: str) -> None:
    """Process every run landed since the last call, then stop."""
    with many_folders(spark):
        q = (landed_page_stream(spark, landing_root).writeStream
             .foreachBatch(merge_landed_batch(store, landing_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()


def run_stages(pages: DataFrame, stages: int) -> DataFrame:
    """Runs of ``pages`` split into ``stages`` consecutive groups in run order.

    One row per run (run_id, stage); the window sees one row per run.
    """
    runs = pages.select("run_date", "run_id").distinct()
    return runs.select("run_id", F.ntile(stages).over(Window.orderBy("run_date", "run_id")).alias("stage"))


def play_event_stream(spark: SparkSession, store: ModelStore) -> DataFrame:
    """A stream of the play fact's appended files."""
    schema = SCHEMAS["play"]
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet").parquet(f"{store.root}/play"))


def update_monthly_counts(spark: SparkSession, store: ModelStore, counts_root: str, checkpoint: str) -> None:
    """Fold every play appended since the last call into the running counts.

    There is a count for each (year, month of UTC uts, lower-case artist). A batch adds its
    plays to the counts of the batches before it and writes only those that it changed, below
    its own number, so a repeated batch replaces its own rows. A play's artist never changes,
    and dimensions are written before facts, so the dimensions read at the start resolve
    every play there is. Plays are counted by number; only the counts meet the names.
    """
    m, ts, key = store.read(), epoch_to_ts("uts"), ["year", "month", "artist_key"]
    artists = m.artist.select("artist_id", business_key("name").alias("artist_key"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = (batch.select(F.year(ts).alias("year"), F.month(ts).alias("month"), "track_id")
               .join(m.track.select("track_id", "artist_id"), "track_id")
               .groupBy("year", "month", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
               .join(artists, "artist_id").groupBy(*key).agg(F.sum("plays").alias("added")))
        before = latest_counts(spark, counts_root, batch_id)
        (new.join(before, key, "left").select(*key, (F.col("added") + F.coalesce("plays", F.lit(0))).alias("plays"))
         .write.mode("overwrite").parquet(f"{counts_root}/batch={batch_id}"))

    q = (play_event_stream(spark, store).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_counts(spark: SparkSession, counts_root: str, before: int | None = None) -> DataFrame:
    """The newest count of each year, month and artist, or the newest from batches before number ``before``."""
    schema = "year int, month int, artist_key string, plays bigint"
    if before == 0 or not path_exists(spark, counts_root):
        return spark.createDataFrame([], schema)
    counts = spark.read.schema(f"{schema}, batch bigint").parquet(counts_root)
    if before is not None:
        counts = counts.where(F.col("batch") < before)
    return counts.groupBy("year", "month", "artist_key").agg(F.max_by("plays", "batch").alias("plays"))
