"""Streaming jobs over the input tables: landed runs are replayed into a
landing area in stages, and the stream is stopped and restarted between
stages, as a scheduler would run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.keys import blank_to_null, business_key
from playledger.functions.time import epoch_to_ts
from playledger.operators.analytics import top_per_group
from playledger.plans.loads import build_backfill, play_rows
from playledger.session import scratch_dir
from playledger.sources.landing import land_pages
from playledger.sources.tables import read_table
from playledger.streaming import chart_runs as CR
from playledger.streaming import play_runs as PR


def _stream_plays(spark: SparkSession, data_dir: str, stages: int, with_counts: bool):
    work = scratch_dir(spark, "play-stream")
    store, _ = build_backfill(spark, data_dir, f"{work}/model")
    pages = read_table(spark, data_dir, "daily_pages")
    staged = PR.run_stages(pages, stages)
    counts_root = f"{work}/monthly_counts"
    if with_counts:
        PR.update_monthly_counts(spark, store, counts_root, f"{work}/_counts_checkpoint")
    for k in range(1, stages + 1):
        stage_pages = pages.join(staged.where(F.col("stage") == k), "run_id", "left_semi")
        land_pages(stage_pages, f"{work}/landing")
        PR.process_landed_runs(spark, f"{work}/landing", store, f"{work}/_play_checkpoint")
        if with_counts:
            PR.update_monthly_counts(spark, store, counts_root, f"{work}/_counts_checkpoint")
    return store, counts_root


def stream_play_runs(spark: SparkSession, data_dir: str, stages: int = 3) -> DataFrame:
    """The model after streaming every daily run on top of the backfill.

    Runs land in ``stages`` groups; the stream restarts between groups and
    picks up only the new runs. One row per play: uts, artist, track, album,
    artist_mbid (NULL when blank).
    """
    store, _ = _stream_plays(spark, data_dir, stages, with_counts=False)
    m = store.read()
    return play_rows(m).select("uts", "artist", "track", blank_to_null(F.col("album")).alias("album"),
                               blank_to_null(F.col("artist_mbid")).alias("artist_mbid"))


def stream_monthly_artist_counts(spark: SparkSession, data_dir: str, stages: int = 3) -> DataFrame:
    """Running monthly play counts per lower-case artist, kept current as runs stream in."""
    _, counts_root = _stream_plays(spark, data_dir, stages, with_counts=True)
    return PR.latest_counts(spark, counts_root).select("year", "month", "artist_key", "plays")


def top_artist_by_month_from_history(spark: SparkSession, data_dir: str, stages: int = 3) -> DataFrame:
    """Most-played artist per UTC month computed from the raw archive and daily pages."""
    store, _ = _stream_plays(spark, data_dir, stages, with_counts=False)
    m = store.read()
    rows = play_rows(m)
    ts = epoch_to_ts("uts")
    counts = (rows.groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
                           business_key("artist").alias("akey"))
              .agg(F.first("artist").alias("artist"), F.count(F.lit(1)).cast("bigint").alias("plays")))
    return top_per_group(counts, ["year", "month"], [F.col("plays").desc(), F.col("akey").asc()], 1) \
        .select("year", "month", "artist", "plays")


def stream_chart_runs(spark: SparkSession, data_dir: str, stages: int = 3) -> DataFrame:
    """Chart positions loaded by streaming collection runs in arrival order, one per micro-batch.

    The runs land in ``stages`` groups and the stream restarts between them.
    """
    work = scratch_dir(spark, "chart-stream")
    top = read_table(spark, data_dir, "top_lists")
    runs = top.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    staged = runs.select("run_id", F.ntile(stages).over(Window.orderBy("fetched_at", "run_id")).alias("stage"))
    for k in range(1, stages + 1):
        CR.land_chart_runs(top.join(staged.where(F.col("stage") == k), "run_id", "left_semi"), f"{work}/landing")
        CR.process_chart_runs(spark, f"{work}/landing", top.schema, f"{work}/chart", f"{work}/_checkpoint")
    return CR.read_positions(spark, f"{work}/chart").select(
        "snapshot_date", "time_range", "kind", "position", "artist", "track")
