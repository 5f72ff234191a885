"""Chart and library jobs: flattening, snapshot appends, enrichment, library
flags, the weekly chart load and the load audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.model import Model, read_warehouse
from playledger.operators import charts as C
from playledger.operators import merge as M
from playledger.operators import quality as Q
from playledger.operators.sequence import with_arrival_seq
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize, scratch_dir
from playledger.sources.collections import collection_documents, land_collections, read_collections
from playledger.sources.tables import read_table

AUDIT_AS_OF = dt.datetime(2026, 7, 1)


def flatten_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist chart documents as one row per position."""
    return C.flatten_top_artists(read_table(spark, data_dir, "top_lists")).drop("fetched_at")


FLATTEN_TOP_ARTISTS_SQL = """
SELECT run_id, collected_on, time_range, CAST(i AS INTEGER) AS position,
       items[i].name AS artist, items[i].id AS ext_artist_id
FROM top_lists, range(1, len(items) + 1) t(i)
WHERE kind = 'artists'
"""


def flatten_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track chart documents as one row per position, first credited artist only."""
    return C.flatten_top_tracks(read_table(spark, data_dir, "top_lists")).drop("fetched_at")


FLATTEN_TOP_TRACKS_SQL = """
SELECT run_id, collected_on, time_range, CAST(i AS INTEGER) AS position,
       items[i].name AS track, items[i].album.name AS album, items[i].id AS ext_track_id,
       items[i].artists[1].name AS artist, items[i].artists[1].id AS ext_artist_id
FROM top_lists, range(1, len(items) + 1) t(i)
WHERE kind = 'tracks'
"""


def flatten_saved_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-library pages as one row per saved item."""
    return C.flatten_saved_tracks(read_table(spark, data_dir, "saved_pages"))


FLATTEN_SAVED_TRACKS_SQL = """
SELECT run_id, collected_on, page, CAST(i - 1 AS INTEGER) AS idx,
       items[i].track.name AS track, items[i].track.artists[1].name AS artist,
       items[i].track.id AS ext_track_id,
       try_strptime(regexp_replace(items[i].added_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', ''),
                    '%Y-%m-%dT%H:%M:%S') AS added_at
FROM saved_pages, range(1, len(items) + 1) t(i)
"""


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(C.chart_feed(read_table(spark, data_dir, "top_lists")))


def append_chart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart positions per collection date; a later same-date run cannot replace one."""
    return C.chart_positions(C.chart_rows(read_table(spark, data_dir, "top_lists"))).drop("track_artist")


_DUCK_FEED = """
  SELECT collected_on, run_id, time_range, kind, position, artist, track, ext_artist_id,
         album, ext_track_id,
         row_number() OVER (ORDER BY collected_on, run_id, feed, rr, position) AS ord
  FROM (
    SELECT collected_on, run_id, time_range, 'artist' AS kind, CAST(i AS INTEGER) AS position,
           items[i].name AS artist, CAST(NULL AS VARCHAR) AS track, items[i].id AS ext_artist_id,
           CAST(NULL AS VARCHAR) AS album, CAST(NULL AS VARCHAR) AS ext_track_id, 0 AS feed,
           CASE time_range WHEN 'short_term' THEN 0 WHEN 'medium_term' THEN 1 ELSE 2 END AS rr
    FROM top_lists, range(1, len(items) + 1) t(i) WHERE kind = 'artists'
    UNION ALL
    SELECT collected_on, run_id, time_range, 'track', CAST(i AS INTEGER),
           items[i].artists[1].name, items[i].name, items[i].artists[1].id,
           items[i].album.name, items[i].id, 1,
           CASE time_range WHEN 'short_term' THEN 0 WHEN 'medium_term' THEN 1 ELSE 2 END
    FROM top_lists, range(1, len(items) + 1) t(i) WHERE kind = 'tracks')"""

APPEND_CHART_SNAPSHOT_SQL = f"""
WITH f AS ({_DUCK_FEED})
SELECT collected_on AS snapshot_date, time_range, kind, position,
       CASE WHEN kind = 'artist' THEN arg_min_null(artist, ord) END AS artist,
       CASE WHEN kind = 'track' THEN arg_min_null(track, ord) END AS track
FROM f GROUP BY collected_on, time_range, kind, position
"""


def artist_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's chart career per range: weeks charted, best position, first and last dates."""
    pos = C.chart_positions(C.chart_rows(read_table(spark, data_dir, "top_lists"))).where(F.col("kind") == "artist") \
        .where(F.col("artist").isNotNull())
    return (pos.groupBy(business_key("artist").alias("akey"), "time_range")
            .agg(F.min_by("artist", F.struct("snapshot_date", "position")).alias("artist"),
                 F.count_distinct("snapshot_date").alias("weeks"),
                 F.min("position").alias("best"),
                 F.min("snapshot_date").alias("first_seen"),
                 F.max("snapshot_date").alias("last_seen"))
            .select("artist", "time_range", F.col("weeks").cast("bigint"), F.col("best").cast("int"),
                    "first_seen", "last_seen"))


ARTIST_CHART_HISTORY_SQL = f"""
WITH f AS ({_DUCK_FEED}),
p AS (SELECT collected_on AS snapshot_date, time_range, position, arg_min_null(artist, ord) AS artist
      FROM f WHERE kind = 'artist' GROUP BY collected_on, time_range, position)
SELECT arg_min(artist, (snapshot_date, position)) AS artist, time_range,
       count(DISTINCT snapshot_date) AS weeks, min(position) AS best,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM p WHERE artist IS NOT NULL GROUP BY {duck_lower('artist')}, time_range
"""


def enrich_artists_from_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart artists merged into the older warehouse: inserts and last non-null external ids."""
    enriched = C.enrich_artists(read_table(spark, data_dir, "wh_artist"), _feed(spark, data_dir))
    return enriched.select("name", "ext_artist_id")


ENRICH_ARTISTS_FROM_CHARTS_SQL = f"""
WITH f AS ({_DUCK_FEED}),
cur AS (SELECT {duck_lower('name')} AS akey, arg_min_null(name, artist_id) AS name,
               arg_min_null(ext_artist_id, artist_id) AS ext FROM wh_artist GROUP BY 1),
b AS (SELECT {duck_lower('artist')} AS akey, arg_min_null(artist, ord) AS b_name,
             arg_max_null(ext_artist_id, ord) FILTER (WHERE ext_artist_id IS NOT NULL) AS b_ext
      FROM f WHERE artist IS NOT NULL GROUP BY 1)
SELECT coalesce(cur.name, b.b_name) AS name, coalesce(b.b_ext, cur.ext) AS ext_artist_id
FROM cur FULL JOIN b USING (akey)
"""


def enrich_tracks_from_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted tracks merged into the older warehouse: inserts, last non-null id, first non-blank album."""
    feed = _feed(spark, data_dir)
    current = read_table(spark, data_dir, "wh_artist")
    artist = C.enrich_artists(current, feed)
    track = C.enrich_tracks(read_table(spark, data_dir, "wh_track"), artist, feed)
    # Every stored artist row keeps its name (case variants included); new
    # artists come from the enrichment.
    names = current.select("artist_id", "name").unionByName(
        artist.join(current.select("artist_id"), "artist_id", "left_anti").select("artist_id", "name"))
    return (track.join(names.withColumnRenamed("name", "artist"), "artist_id", "left")
            .select("track_id", F.col("name").alias("track"), "artist", "album", "ext_track_id"))


ENRICH_TRACKS_FROM_CHARTS_SQL = f"""
WITH f AS ({_DUCK_FEED}),
ca AS (SELECT {duck_lower('name')} AS akey, min(artist_id) AS artist_id FROM wh_artist GROUP BY 1),
na AS (SELECT {duck_lower('artist')} AS akey, min(ord) AS o, arg_min_null(artist, ord) AS name
       FROM f WHERE artist IS NOT NULL GROUP BY 1),
ids AS (SELECT akey, coalesce(ca.artist_id, (SELECT max(artist_id) FROM wh_artist) + na.o) AS artist_id,
               na.name AS new_name, ca.artist_id IS NULL AS is_new
        FROM ca FULL JOIN na USING (akey)),
r AS (SELECT {duck_lower('track')} AS tkey, {duck_lower('artist')} AS akey, track, album, ext_track_id, ord
      FROM f WHERE kind = 'track' AND track IS NOT NULL AND artist IS NOT NULL),
b AS (SELECT r.tkey, ids.artist_id, arg_min_null(r.track, r.ord) AS b_name,
             arg_min_null(r.album, r.ord) FILTER (WHERE coalesce(r.album, '') <> '') AS b_album,
             arg_max_null(r.ext_track_id, r.ord) FILTER (WHERE r.ext_track_id IS NOT NULL) AS b_ext,
             min(r.ord) AS b_ord
      FROM r JOIN ids USING (akey) GROUP BY r.tkey, ids.artist_id),
cur AS (SELECT *, {duck_lower('name')} AS tkey FROM wh_track),
names AS (SELECT artist_id, name FROM wh_artist
          UNION ALL SELECT artist_id, new_name FROM ids WHERE is_new)
SELECT coalesce(cur.track_id, (SELECT max(track_id) FROM wh_track) + b.b_ord) AS track_id,
       coalesce(cur.name, b.b_name) AS track, names.name AS artist,
       coalesce(nullif(cur.album, ''), nullif(b.b_album, '')) AS album,
       coalesce(b.b_ext, cur.ext_track_id) AS ext_track_id
FROM cur FULL JOIN b ON cur.tkey = b.tkey AND cur.artist_id = b.artist_id
LEFT JOIN names ON names.artist_id = coalesce(cur.artist_id, b.artist_id)
"""


def update_only_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retired chart load: exact-name matches only; unknown artists get NULL keys."""
    rows = C.flatten_top_artists(read_table(spark, data_dir, "top_lists"))
    ids = (read_table(spark, data_dir, "wh_artist").groupBy("name")
           .agg(F.min("artist_id").alias("artist_id")).withColumnRenamed("name", "artist"))
    return rows.join(ids, "artist", "left").select("run_id", "time_range", "position", "artist", "artist_id")


UPDATE_ONLY_ENRICHMENT_SQL = """
SELECT r.run_id, r.time_range, CAST(i AS INTEGER) AS position, r.items[i].name AS artist,
       (SELECT min(a.artist_id) FROM wh_artist a WHERE a.name = r.items[i].name) AS artist_id
FROM top_lists r, range(1, len(r.items) + 1) t(i)
WHERE r.kind = 'artists'
"""


def library_model(m: Model, saved_pages: DataFrame) -> Model:
    """Insert library tracks (and their artists) into the model, then sync the flags."""
    items = library_items_seq(saved_pages)
    batch = items.select(F.col("track"), F.col("artist"), F.lit(None).cast("string").alias("artist_mbid"),
                         F.lit(None).cast("string").alias("album"), "seq")
    artist = materialize(M.upsert_artists(m.artist, batch), "artists")
    track = materialize(M.upsert_tracks(m.track, artist, batch), "tracks")
    track = C.sync_library(track, artist, C.last_library(items, saved_pages))
    return m.with_(artist=artist, track=track)


def library_items_seq(saved_pages: DataFrame) -> DataFrame:
    items = C.library_items(saved_pages)
    return materialize(with_arrival_seq(items, ["collected_on", "run_id"], "page", "idx"))


def sync_library_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library flags after applying every library run to the backfilled model."""
    from playledger.plans.loads import backfilled
    out = library_model(backfilled(spark, data_dir), read_table(spark, data_dir, "saved_pages"))
    return (out.track.join(out.artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select(F.col("name").alias("track"), "artist", "in_library", "library_added_at"))


def _sync_library_sql() -> str:
    from playledger.plans.loads import _duck_clean_archive, _duck_model
    return f"""
WITH {_duck_model(_duck_clean_archive())},
li AS (SELECT collected_on, run_id, page, CAST(i - 1 AS INTEGER) AS idx,
              items[i].track.name AS track, items[i].track.artists[1].name AS artist,
              try_strptime(regexp_replace(items[i].added_at, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', ''),
                           '%Y-%m-%dT%H:%M:%S') AS added_at
       FROM saved_pages, range(1, len(items) + 1) g(i)),
l AS (SELECT *, {duck_lower('track')} AS tkey, {duck_lower('artist')} AS akey FROM li
      WHERE track IS NOT NULL AND artist IS NOT NULL),
lastrun AS (SELECT collected_on, run_id FROM saved_pages ORDER BY collected_on DESC, run_id DESC LIMIT 1),
s AS (SELECT tkey, akey, arg_max_null(added_at, (page, idx)) AS added_at FROM l
      WHERE (collected_on, run_id) IN (SELECT (collected_on, run_id) FROM lastrun) GROUP BY 1, 2),
ln AS (SELECT tkey, akey, arg_min_null(track, (collected_on, run_id, page, idx)) AS name FROM l GROUP BY 1, 2),
la AS (SELECT akey, arg_min_null(artist, (collected_on, run_id, page, idx)) AS name FROM l GROUP BY 1),
keys AS (SELECT tkey, akey FROM t UNION SELECT tkey, akey FROM ln)
SELECT coalesce(t.name, ln.name) AS track, coalesce(a.name, la.name) AS artist,
       s.tkey IS NOT NULL AS in_library, s.added_at AS library_added_at
FROM keys LEFT JOIN t USING (tkey, akey) LEFT JOIN ln USING (tkey, akey)
LEFT JOIN a USING (akey) LEFT JOIN la USING (akey) LEFT JOIN s USING (tkey, akey)
"""


SYNC_LIBRARY_FLAGS_SQL = _sync_library_sql()


def read_collection_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every chart and library page as a JSON document and read the documents back, one row per item.

    Each run gets a folder of its own; a run that ``root`` already has is
    refused and nothing is written.
    """
    root = root or scratch_dir(spark, "collections")
    land_collections(spark, collection_documents(read_table(spark, data_dir, "top_lists"),
                                                 read_table(spark, data_dir, "saved_pages")), root)
    return read_collections(spark, root)


READ_COLLECTION_DOCUMENTS_SQL = """
SELECT run_id, 'top_' || kind || '_' || time_range || '.json' AS document, CAST(i - 1 AS INTEGER) AS idx,
       CASE WHEN kind = 'tracks' THEN items[i].name END AS title, items[i].album.name AS album,
       CASE WHEN kind = 'tracks' THEN items[i].artists[1].name ELSE items[i].name END AS artist,
       CASE WHEN kind = 'tracks' THEN items[i].id END AS ext_track_id,
       CASE WHEN kind = 'tracks' THEN items[i].artists[1].id ELSE items[i].id END AS ext_artist_id,
       CAST(NULL AS VARCHAR) AS added_at
FROM top_lists, range(1, len(items) + 1) t(i)
UNION ALL
SELECT run_id, printf('saved_tracks_%04d.json', page), CAST(i - 1 AS INTEGER), items[i].track.name, NULL,
       items[i].track.artists[1].name, items[i].track.id, NULL, items[i].added_at
FROM saved_pages, range(1, len(items) + 1) t(i)
"""


def chart_model(m: Model, feed: DataFrame) -> tuple[Model, DataFrame]:
    """Enrich artists and tracks from the chart feed and append new chart positions.

    Returns the model (chart fact included) and the appended chart rows.
    """
    artist = materialize(C.enrich_artists(m.artist, feed), "artists")
    track = materialize(C.enrich_tracks(m.track, artist, feed), "tracks")
    charts = feed.where(F.col("kind") != "library")
    rows = C.chart_fact_rows(C.chart_positions(charts), artist, track)
    new = C.append_chart(m.chart, rows)
    return m.with_(artist=artist, track=track, chart=m.chart.unionByName(new)), new


def weekly_chart_load(spark: SparkSession, data_dir: str, root: str | None = None,
                      fail_on_audit: bool = False) -> DataFrame:
    """All collection runs applied to the backfilled model, then the chart audit.

    Charts are flattened and appended per collection date, artists and tracks
    enriched from charts and library in the order of the runs, library flags synced to the last library run. Returns the audit
    report; ``fail_on_audit`` raises naming every failed check.
    """
    from playledger.plans.loads import build_backfill
    store, m = build_backfill(spark, data_dir, root)
    top = read_table(spark, data_dir, "top_lists")
    saved = read_table(spark, data_dir, "saved_pages")
    feed = materialize(C.collection_feed(top, saved))
    m2, new_rows = chart_model(m, feed)
    track = C.sync_library(m2.track, m2.artist, C.last_library(C.library_items(saved), saved))
    m3 = m2.with_(track=track)
    new_rows = materialize(new_rows)
    store.write_dims(m3.artist, m3.track, m3.hour)
    store.append_chart(new_rows)
    final = store.read()
    latest = top.agg(F.max("collected_on")).first()[0]
    clean_rows = chart_items_of(top, latest)
    report = Q.run_checks(Q.chart_checks(clean_rows, final, latest))
    if fail_on_audit:
        Q.enforce(report)
    return report


def latest_collection(top: DataFrame):
    return top.agg(F.max("collected_on")).first()[0]


def chart_items_of(top: DataFrame, d) -> DataFrame:
    docs = top.where(F.col("collected_on") == F.lit(d))
    return docs.select(F.explode("items").alias("item"))


def chart_row_gap(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """Clean chart rows minus stored chart rows for one date (default: latest collection)."""
    top = read_table(spark, data_dir, "top_lists")
    d = snapshot_date or latest_collection(top)
    return Q.chart_row_gap(chart_items_of(top, d), read_table(spark, data_dir, "wh_chart"), d)


CHART_ROW_GAP_SQL = """
WITH d AS (SELECT max(collected_on) AS d FROM top_lists)
SELECT (SELECT d FROM d) AS snapshot_date,
       (SELECT coalesce(sum(len(items)), 0) FROM top_lists WHERE collected_on = (SELECT d FROM d))
     - (SELECT count(*) FROM wh_chart WHERE snapshot_date = (SELECT d FROM d)) AS value
"""


def audit_chart_load(spark: SparkSession, data_dir: str, fail_on_audit: bool = False) -> DataFrame:
    """Chart checks on the warehouse, every one evaluated; optionally fail naming all non-zero."""
    top = read_table(spark, data_dir, "top_lists")
    d = latest_collection(top)
    m = read_warehouse(spark, data_dir)
    report = Q.run_checks(Q.chart_checks(chart_items_of(top, d), m, d))
    if fail_on_audit:
        Q.enforce(report)
    return report


_DUCK_GROUP_COUNTS = f"""
UNION ALL SELECT 'duplicate_artist_groups', count(*) FROM
  (SELECT 1 FROM wh_artist GROUP BY {duck_lower('name')} HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_track_groups', count(*) FROM
  (SELECT 1 FROM wh_track GROUP BY artist_id, {duck_lower('name')} HAVING count(*) > 1)"""

AUDIT_CHART_LOAD_SQL = f"""
SELECT "check", value, value = 0 AS passed FROM (
SELECT 'chart_row_gap' AS "check", value FROM ({CHART_ROW_GAP_SQL})
UNION ALL SELECT 'null_chart_keys', count(*) FILTER (WHERE (kind = 'track' AND track_id IS NULL)
                                                   OR (kind = 'artist' AND artist_id IS NULL)) FROM wh_chart
{_DUCK_GROUP_COUNTS})
"""


def unloaded_clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean archive rows whose epoch never reached the warehouse play fact."""
    from playledger.plans.loads import archive_clean
    return Q.unloaded_plays(archive_clean(spark, data_dir, reuse=False), read_table(spark, data_dir, "wh_play"))


def audit_play_load(spark: SparkSession, data_dir: str, fail_on_audit: bool = False) -> DataFrame:
    """Play checks on the warehouse, every one evaluated; optionally fail naming all non-zero."""
    from playledger.plans.loads import archive_clean
    m = read_warehouse(spark, data_dir)
    report = Q.run_checks(Q.play_checks(archive_clean(spark, data_dir, reuse=False), m, AUDIT_AS_OF))
    if fail_on_audit:
        Q.enforce(report)
    return report


def _unloaded_sql() -> str:
    from playledger.plans.cleaning import CLEAN_ARCHIVE_SQL_BODY
    return f"""
SELECT count(*) AS value FROM ({CLEAN_ARCHIVE_SQL_BODY}) c
WHERE NOT EXISTS (SELECT 1 FROM wh_play p WHERE p.uts = c.uts)"""


UNLOADED_CLEAN_PLAYS_SQL = _unloaded_sql()

AUDIT_PLAY_LOAD_SQL = f"""
SELECT "check", value, value = 0 AS passed FROM (
SELECT 'unloaded_clean_plays' AS "check", value FROM ({UNLOADED_CLEAN_PLAYS_SQL})
UNION ALL SELECT 'null_play_keys', count(*) FILTER (WHERE track_id IS NULL OR hour_id IS NULL) FROM wh_play
UNION ALL SELECT 'future_plays', count(*) FILTER (WHERE uts > 1782864000) FROM wh_play
{_DUCK_GROUP_COUNTS})
"""
