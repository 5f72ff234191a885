"""Consolidating and repairing the older warehouse.

The older warehouse keyed names by exact spelling and let blanks overwrite
values. These jobs merge case-variant artists and tracks into survivors and
fill blank attributes from the oldest raw values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.model import Model, read_warehouse
from playledger.operators import consolidate as K
from playledger.operators import merge as M
from playledger.operators import normalize as N
from playledger.operators import quality as Q
from playledger.operators import repair as R
from playledger.plans.cleaning import read_play_archive
from playledger.plans.loads import AUDIT_AS_OF, all_plays
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize, scratch_dir
from playledger.sources.store import ModelStore

log = logging.getLogger(__name__)


def artist_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of case-variant artist groups with plays and the elected survivor."""
    m = read_warehouse(spark, data_dir)
    return K.artist_survivors(m.artist, m.track, m.play)


_DUCK_ARTIST_PLAYS = f"""
  SELECT a.artist_id, a.name, count(p.track_id) AS plays, {duck_lower('a.name')} AS akey
  FROM wh_artist a LEFT JOIN wh_track t ON t.artist_id = a.artist_id
  LEFT JOIN wh_play p ON p.track_id = t.track_id
  GROUP BY a.artist_id, a.name"""

ARTIST_SURVIVORS_SQL = f"""
WITH c AS ({_DUCK_ARTIST_PLAYS}),
g AS (SELECT akey, arg_min(artist_id, (-plays, artist_id)) AS survivor_id, count(*) AS n
      FROM c GROUP BY akey)
SELECT c.artist_id, c.name, c.plays, g.survivor_id FROM c JOIN g USING (akey) WHERE g.n > 1
"""


def merge_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists after folding case variants, with the number of tracks now pointing to each."""
    m = read_warehouse(spark, data_dir)
    artist, track, _ = K.merge_artists(m.artist, m.track, m.play, m.chart)
    tracks = track.groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"))
    return (artist.join(tracks, "artist_id", "left")
            .select("artist_id", "name", "mbid", "ext_artist_id",
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


MERGE_ARTISTS_SQL = f"""
WITH c AS ({_DUCK_ARTIST_PLAYS}),
r AS (SELECT c.*, a.mbid, a.ext_artist_id,
             first_value(c.artist_id) OVER (PARTITION BY akey ORDER BY plays DESC, c.artist_id) AS survivor_id
      FROM c JOIN wh_artist a USING (artist_id)),
e AS (SELECT survivor_id, arg_min(ext_artist_id, (-plays, artist_id)) FILTER (WHERE ext_artist_id IS NOT NULL) AS ext
      FROM r GROUP BY survivor_id),
t AS (SELECT r.survivor_id, count(*) AS tracks FROM wh_track t JOIN r ON t.artist_id = r.artist_id
      GROUP BY r.survivor_id)
SELECT r.artist_id, r.name, r.mbid, coalesce(r.ext_artist_id, e.ext) AS ext_artist_id,
       coalesce(t.tracks, 0) AS tracks
FROM r JOIN e USING (survivor_id) LEFT JOIN t USING (survivor_id)
WHERE r.artist_id = r.survivor_id
"""


def merge_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks after the artist merge and both track passes, with their plays."""
    m = read_warehouse(spark, data_dir)
    _, track, chart = K.merge_artists(m.artist, m.track, m.play, m.chart)
    track, play, _ = K.merge_tracks(materialize(track), m.play, chart)
    return (track.join(K.track_play_counts(play), "track_id", "left")
            .withColumn("plays", F.coalesce(F.col("plays"), F.lit(0)).cast("bigint")))


def repoint_play_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play keys rewritten to surviving tracks; colliding loser plays dropped."""
    m = read_warehouse(spark, data_dir)
    mapping = K.track_mapping_one_pass(m.artist, m.track, m.play)
    moved = (m.play.join(mapping, "track_id", "left")
             .select("uts", F.coalesce(F.col("survivor_id"), F.col("track_id")).alias("track_id")))
    return moved.distinct()


REPOINT_PLAY_FACTS_SQL = f"""
WITH a AS ({_DUCK_ARTIST_PLAYS}),
am AS (SELECT artist_id, first_value(artist_id) OVER (PARTITION BY akey ORDER BY plays DESC, artist_id) AS sid FROM a),
tp AS (SELECT track_id, count(*) AS plays FROM wh_play GROUP BY track_id),
t AS (SELECT t.track_id, coalesce(am.sid, t.artist_id) AS g, {duck_lower('t.name')} AS tkey,
             coalesce(tp.plays, 0) AS plays
      FROM wh_track t LEFT JOIN am ON am.artist_id = t.artist_id LEFT JOIN tp ON tp.track_id = t.track_id),
tm AS (SELECT track_id, first_value(track_id) OVER (PARTITION BY g, tkey ORDER BY plays DESC, track_id) AS sid FROM t)
SELECT DISTINCT p.uts, coalesce(tm.sid, p.track_id) AS track_id
FROM wh_play p LEFT JOIN tm ON tm.track_id = p.track_id
"""


def migrate_case_variants(m: Model) -> Model:
    """The whole case-insensitive migration: artists, then namesake and case-variant tracks."""
    artist, track, chart = K.merge_artists(m.artist, m.track, m.play, m.chart)
    artist, track = materialize(artist), materialize(track)
    track, play, chart = K.merge_tracks(track, m.play, chart)
    return m.with_(artist=artist, track=track, play=play, chart=chart)


def case_insensitive_migration(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Migrate the older warehouse to case-insensitive keys and report the result.

    The migrated model is written to ``root`` (a fresh folder by default).
    One row per item: rows before and after for each table, and the
    remaining duplicate groups (zero after the migration).
    """
    m = read_warehouse(spark, data_dir)
    store = ModelStore(spark, root or scratch_dir(spark, "migrated"))
    out = migrate_case_variants(m)
    store.write(out.with_(play=out.play.select("uts", "track_id", "hour_id")))
    done = store.read()
    parts = {}
    for t in ("artist", "track", "play", "chart"):
        parts[t] = Q.combine_scalars({
            "b": getattr(m, t).agg(F.count(F.lit(1)).alias("before")),
            "a": getattr(done, t).agg(F.count(F.lit(1)).alias("after"))})
    dup_a = Q.duplicate_group_count(Q.duplicate_artist_groups(done.artist)).withColumnRenamed("value", "after")
    dup_t = Q.duplicate_group_count(Q.duplicate_track_groups(done.track)).withColumnRenamed("value", "after")
    before_a = Q.duplicate_group_count(Q.duplicate_artist_groups(m.artist)).withColumnRenamed("value", "before")
    before_t = Q.duplicate_group_count(Q.duplicate_track_groups(m.track)).withColumnRenamed("value", "before")
    parts["duplicate_artist_groups"] = Q.combine_scalars({"b": before_a, "a": dup_a})
    parts["duplicate_track_groups"] = Q.combine_scalars({"b": before_t, "a": dup_t})
    rows = None
    for item, df in parts.items():
        r = df.select(F.lit(item).alias("item"), F.col("before").cast("bigint"), F.col("after").cast("bigint"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def _dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = N.with_epoch(read_play_archive(spark, data_dir)).where(F.col("undated_reason").isNull())
    src = F.when(F.col("source") == "archive", F.lit(0)).otherwise(F.lit(1))
    return recs.withColumn("ord", F.struct(src.alias("s"), "run_id", "page", "pos"))


def recovery_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest non-blank mbid per artist and album per (artist, title), over all raw history."""
    return R.recovery_candidates(_dated_records(spark, data_dir))


def _recovery_sql() -> str:
    from playledger.plans.cleaning import READ_PLAY_ARCHIVE_SQL, _DUCK_EPOCH
    return f"""
WITH r AS (SELECT *, {_DUCK_EPOCH} AS uts, CASE source WHEN 'archive' THEN 0 ELSE 1 END AS s
           FROM ({READ_PLAY_ARCHIVE_SQL}) WHERE NOT now_playing),
d AS (SELECT * FROM r WHERE uts IS NOT NULL AND coalesce(artist, '') <> '')
SELECT 'artist' AS level, artist, CAST(NULL AS VARCHAR) AS track,
       arg_min(artist_mbid, (uts, s, run_id, page, pos)) AS value
FROM d WHERE coalesce(artist_mbid, '') <> '' GROUP BY artist
UNION ALL
SELECT 'track', artist, title, arg_min(album, (uts, s, run_id, page, pos))
FROM d WHERE coalesce(title, '') <> '' AND coalesce(album, '') <> '' GROUP BY artist, title"""


RECOVERY_CANDIDATES_SQL = _recovery_sql()

REPAIR_DIMENSIONS_SQL = f"""
WITH c AS ({RECOVERY_CANDIDATES_SQL}),
ca AS (SELECT artist, value FROM c WHERE level = 'artist'),
ct AS (SELECT artist, track, value FROM c WHERE level = 'track')
SELECT 'artist' AS level, a.artist_id AS id, a.mbid AS value_before,
       CASE WHEN coalesce(a.mbid, '') = '' AND ca.value IS NOT NULL THEN ca.value ELSE a.mbid END AS value_after
FROM wh_artist a LEFT JOIN ca ON ca.artist = a.name
UNION ALL
SELECT 'track', t.track_id, t.album,
       CASE WHEN coalesce(t.album, '') = '' AND ct.value IS NOT NULL THEN ct.value ELSE t.album END
FROM wh_track t LEFT JOIN wh_artist a ON a.artist_id = t.artist_id
LEFT JOIN ct ON ct.artist = a.name AND ct.track = t.name
"""


def _repair_dry_run_sql() -> str:
    from playledger.plans.warehouse import BLANK_DIMENSION_ROWS_SQL
    return f"""
WITH p AS ({REPAIR_DIMENSIONS_SQL}), b AS ({BLANK_DIMENSION_ROWS_SQL})
SELECT l.level,
       (SELECT count(*) FROM b WHERE b.level = l.level) AS blank,
       (SELECT count(*) FROM b WHERE b.level = l.level AND EXISTS (
           SELECT 1 FROM p WHERE p.level = b.level AND p.id = b.id
             AND coalesce(p.value_before, '') = '' AND coalesce(p.value_after, '') <> '')) AS recoverable
FROM (VALUES ('artist'), ('track')) l(level)"""


REPAIR_DRY_RUN_SQL = _repair_dry_run_sql()


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(recovery_candidates(spark, data_dir))


def repair_dimensions(spark: SparkSession, data_dir: str, apply_to: str | None = None) -> DataFrame:
    """Plan (and optionally apply) the repair of blank artist mbids and track albums.

    Dry run by default: returns the before/after plan. With ``apply_to``, the
    repaired dimensions are written there as a new model version.
    """
    m = read_warehouse(spark, data_dir)
    plan = R.repair_plan(m.artist, m.track, _candidates(spark, data_dir))
    for row in R.preview_repairs(plan):
        log.info("repair %s %s: %r -> %r", row["level"], row["id"], row["value_before"], row["value_after"])
    if apply_to:
        artist, track = R.apply_repairs(m.artist, m.track, materialize(plan))
        ModelStore(spark, apply_to).write_dims(artist, track, m.hour)
    return plan


def repair_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many blank attributes raw history could repair, per level."""
    m = read_warehouse(spark, data_dir)
    blanks = R.blank_rows(m.artist, m.track)
    plan = R.repair_plan(m.artist, m.track, _candidates(spark, data_dir))
    fixed = plan.where(F.col("value_after").isNotNull() & (F.coalesce(F.col("value_before"), F.lit("")) == "")
                       & (F.col("value_after") != F.coalesce(F.col("value_before"), F.lit(""))))
    b = blanks.groupBy("level").agg(F.count(F.lit(1)).alias("blank"))
    r = (blanks.join(fixed.select("level", "id"), ["level", "id"], "left_semi")
         .groupBy("level").agg(F.count(F.lit(1)).alias("recoverable")))
    levels = blanks.sparkSession.createDataFrame([("artist",), ("track",)], "level string")
    return (levels.join(b, "level", "left").join(r, "level", "left")
            .select("level", F.coalesce(F.col("blank"), F.lit(0)).cast("bigint").alias("blank"),
                    F.coalesce(F.col("recoverable"), F.lit(0)).cast("bigint").alias("recoverable")))


def load_into_migrated_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Carry the older warehouse on: migrate it, then merge all raw play history into it.

    Stored ids and names stay. One row per track with its plays and how many of them the
    warehouse lacked. Failed checks are logged; a second load would add nothing.
    """
    store = ModelStore(spark, root or scratch_dir(spark, "carried-on"))
    before = migrate_case_variants(read_warehouse(spark, data_dir))
    store.write(before.with_(play=before.play.select("uts", "track_id", "hour_id")))
    plays = all_plays(spark, data_dir)
    new = M.play_changes(store.read(), plays)
    store.write_changes(new)
    m = store.read()
    for row in Q.run_checks(Q.play_checks(plays, m, AUDIT_AS_OF)).where("NOT passed").collect():
        log.warning("check %s failed: %s", row["check"], row["value"])
    counts = m.play.groupBy("track_id").agg(F.count_distinct("uts").alias("plays"))
    added = new.play.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays_added"))
    return (m.track.join(m.artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .join(counts, "track_id", "left").join(added, "track_id", "left")
            .select(F.col("name").alias("track"), "artist", M.blank_to_null(F.col("album")).alias("album"),
                    F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
                    F.coalesce("plays_added", F.lit(0)).cast("bigint").alias("plays_added")))
