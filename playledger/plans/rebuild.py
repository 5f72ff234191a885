"""The whole model from every raw landing: archive, daily runs, charts and library."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import blank_to_null
from playledger.model import empty_model
from playledger.operators import charts as C
from playledger.operators import merge as M
from playledger.operators import normalize as N
from playledger.operators import quality as Q
from playledger.plans.charts import (
    AUDIT_AS_OF,
    SYNC_LIBRARY_FLAGS_SQL,
    chart_items_of,
    chart_model,
    latest_collection,
)
from playledger.plans.cleaning import CLEAN_ARCHIVE_SQL_BODY, CLEAN_DAILY_SQL_BODY
from playledger.plans.loads import all_plays
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize, scratch_dir
from playledger.sources.store import ModelStore
from playledger.sources.tables import read_table

log = logging.getLogger(__name__)


def rebuild_model(spark: SparkSession, data_dir: str, root: str) -> ModelStore:
    """Build and audit a model in an empty store at ``root``; the same input gives the same tables.

    Plays are merged first, the archive before the daily runs, then the charts
    and library run by run. A daily run with an unreadable page is left out
    and logged, as are failed checks.
    """
    pages = read_table(spark, data_dir, "daily_pages")
    for run in N.failed_runs(pages).collect():
        log.warning("daily run %s left out: %d unreadable pages", run["run_id"], run["bad_pages"])
    plays = all_plays(spark, data_dir)
    top, saved = read_table(spark, data_dir, "top_lists"), read_table(spark, data_dir, "saved_pages")
    m, new_plays = M.merge_play_batch(empty_model(spark), plays)
    m, new_charts = chart_model(m, materialize(C.collection_feed(top, saved), "collections"))
    track = C.sync_library(m.track, m.artist, C.last_library(C.library_items(saved), saved))
    store = ModelStore(spark, root)
    store.write(m.with_(track=track, play=new_plays, chart=new_charts))

    final = store.read()
    latest = latest_collection(top)
    for checks in (Q.play_checks(plays, final, AUDIT_AS_OF),
                   Q.chart_checks(chart_items_of(top, latest), final, latest)):
        for row in Q.run_checks(checks).where("NOT passed").collect():
            log.warning("check %s failed: %s", row["check"], row["value"])
    return store


def full_rebuild_from_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The track catalogue of a model rebuilt from all raw input, with plays, ids and library state."""
    m = rebuild_model(spark, data_dir, root or scratch_dir(spark, "rebuild")).read()
    counts = m.play.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    artists = m.artist.select("artist_id", F.col("name").alias("artist"))
    return m.track.join(artists, "artist_id").join(counts, "track_id", "left").select(
        F.col("name").alias("track"), "artist", blank_to_null("album").alias("album"), "ext_track_id", "in_library",
        "library_added_at", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))


FULL_REBUILD_FROM_RAW_SQL = f"""
WITH r AS (
  SELECT 0 AS stage, NULL::DATE AS day, '' AS run, 0 AS feed, 0 AS span, '' AS other, 0 AS page, seq AS pos,
         track, artist, album, NULL AS ext, uts FROM ({CLEAN_ARCHIVE_SQL_BODY})
  UNION ALL SELECT 1, run_date, run_id, 0, 0, '', page, pos, track, artist, album, NULL, uts FROM ({CLEAN_DAILY_SQL_BODY})
  UNION ALL SELECT 2, collected_on, run_id, CASE kind WHEN 'artists' THEN 0 ELSE 1 END,
         coalesce(list_position(['short_term', 'medium_term', 'long_term'], time_range), 4), time_range, 0, i,
         CASE kind WHEN 'tracks' THEN items[i].name END,
         CASE kind WHEN 'tracks' THEN items[i].artists[1].name ELSE items[i].name END, items[i].album.name,
         CASE kind WHEN 'tracks' THEN items[i].id END, NULL FROM top_lists, range(1, len(items) + 1) g(i)
  UNION ALL SELECT 2, collected_on, run_id, 2, 0, '', page, i, items[i].track.name, items[i].track.artists[1].name,
         NULL, items[i].track.id, NULL FROM saved_pages, range(1, len(items) + 1) g(i)),
n AS (SELECT *, row_number() OVER (ORDER BY stage, day, run, feed, span, other, page, pos) AS o,
             {duck_lower('track')} AS t, {duck_lower('artist')} AS a FROM r WHERE artist IS NOT NULL),
names AS (SELECT a, arg_min(artist, o) AS artist FROM n GROUP BY a),
tracks AS (SELECT t, a, arg_min(track, o) AS track, arg_min(album, o) FILTER (WHERE album <> '') AS album,
                  arg_max(ext, o) AS ext_track_id, count(DISTINCT uts) AS plays FROM n WHERE t IS NOT NULL GROUP BY t, a),
saved AS (SELECT {duck_lower('track')} AS t, {duck_lower('artist')} AS a, in_library, library_added_at
          FROM ({SYNC_LIBRARY_FLAGS_SQL}))
SELECT track, artist, album, ext_track_id, coalesce(in_library, false) AS in_library, library_added_at, plays
FROM tracks JOIN names USING (a) LEFT JOIN saved USING (t, a)
"""
