"""Listening questions and simple counts over the warehouse tables.

Each job reads the wh_* tables below ``data_dir``. The SQL constants beside
them state the same results in DuckDB SQL over views named like the tables;
the tests compare both.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.time import epoch_of, epoch_to_ts, calendar_parts, ts_to_epoch, window_start_epoch
from playledger.model import read_warehouse
from playledger.operators import analytics as A
from playledger.plans.sqltext import duck_lower

log = logging.getLogger(__name__)

CHART_AS_OF = dt.datetime(2026, 1, 1)
AUDIT_AS_OF = dt.datetime(2026, 7, 1)

_MONTHLY_COUNTS_SQL = """
  SELECT h.year, h.month, a.name AS artist, count(*) AS plays
  FROM wh_play p
  JOIN wh_track t ON p.track_id = t.track_id
  JOIN wh_artist a ON t.artist_id = a.artist_id
  JOIN wh_hour h ON p.hour_id = h.hour_id
  GROUP BY h.year, h.month, a.name
"""


def top_artist_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played artist of each month (case variants count separately)."""
    return A.top_artist_by_month(read_warehouse(spark, data_dir))


TOP_ARTIST_BY_MONTH_SQL = f"""
WITH c AS ({_MONTHLY_COUNTS_SQL})
SELECT year, month, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY plays DESC, {duck_lower('artist')}, artist) AS rn
  FROM c) WHERE rn = 1
"""


def monthly_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts per year, month and stored artist name."""
    return A.monthly_artist_plays(read_warehouse(spark, data_dir))


MONTHLY_ARTIST_PLAYS_SQL = f"SELECT year, month, artist, plays FROM ({_MONTHLY_COUNTS_SQL})"


def monthly_top_k_artists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most-played artists of each month, ranked."""
    return A.monthly_top_k_artists(read_warehouse(spark, data_dir), k)


MONTHLY_TOP_K_ARTISTS_SQL = f"""
WITH c AS ({_MONTHLY_COUNTS_SQL})
SELECT year, month, CAST(rn AS INTEGER) AS rank, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY plays DESC, {duck_lower('artist')}, artist) AS rn
  FROM c) WHERE rn <= 5
"""


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday (Monday 0) and hour of day."""
    return A.plays_by_weekday_hour(read_warehouse(spark, data_dir))


PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT h.weekday, h.hour, count(*) AS plays
FROM wh_play p JOIN wh_hour h ON p.hour_id = h.hour_id
GROUP BY h.weekday, h.hour
"""


def top_tracks(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most-played tracks with their artist."""
    return A.top_tracks(read_warehouse(spark, data_dir), k)


TOP_TRACKS_SQL = f"""
WITH c AS (SELECT track_id, count(*) AS plays FROM wh_play GROUP BY track_id),
n AS (
  SELECT c.track_id, t.name AS track, a.name AS artist, c.plays
  FROM c LEFT JOIN wh_track t ON c.track_id = t.track_id
  LEFT JOIN wh_artist a ON t.artist_id = a.artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, {duck_lower('track')} NULLS LAST, track_id) AS INTEGER) AS rank,
       track_id, track, artist, plays
FROM n ORDER BY plays DESC, {duck_lower('track')} NULLS LAST, track_id LIMIT 50
"""


def played_not_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played tracks that are not in the saved library."""
    return A.played_not_saved(read_warehouse(spark, data_dir))


PLAYED_NOT_SAVED_SQL = """
SELECT t.track_id, t.name AS track, count(*) AS plays
FROM wh_track t JOIN wh_play p ON p.track_id = t.track_id
WHERE t.in_library IS NOT TRUE
GROUP BY t.track_id, t.name
"""


def charted_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted tracks without any play, with how many snapshots charted them."""
    return A.charted_never_played(read_warehouse(spark, data_dir))


CHARTED_NEVER_PLAYED_SQL = """
SELECT c.track_id, t.name AS track, count(DISTINCT c.snapshot_date) AS snapshots
FROM wh_chart c LEFT JOIN wh_track t ON c.track_id = t.track_id
WHERE c.kind = 'track' AND c.track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_play p WHERE p.track_id = c.track_id)
GROUP BY c.track_id, t.name
"""


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position change of charted members between consecutive snapshots."""
    return A.chart_movement(read_warehouse(spark, data_dir))


CHART_MOVEMENT_SQL = """
WITH r AS (
  SELECT kind, time_range, snapshot_date, position,
         CASE WHEN kind = 'artist' THEN artist_id WHEN kind = 'track' THEN track_id END AS member
  FROM wh_chart),
d AS (
  SELECT kind, time_range, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY kind, time_range ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT kind, time_range, snapshot_date FROM wh_chart)),
p AS (SELECT kind, time_range, snapshot_date, member, min(position) AS prev_position
      FROM r WHERE member IS NOT NULL GROUP BY ALL)
SELECT r.kind, r.time_range, r.snapshot_date, r.member, r.position,
       p.prev_position, CAST(p.prev_position - r.position AS INTEGER) AS change
FROM r JOIN d USING (kind, time_range, snapshot_date)
LEFT JOIN p ON p.kind = r.kind AND p.time_range = r.time_range
  AND p.snapshot_date = d.prev_date AND p.member = r.member
WHERE r.member IS NOT NULL
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows at the greatest snapshot date of the whole chart table."""
    m = read_warehouse(spark, data_dir)
    return A.latest_snapshot(m.chart).select(
        "snapshot_date", "time_range", "kind", "position", "track_id", "artist_id")


LATEST_SNAPSHOT_SQL = """
SELECT snapshot_date, time_range, kind, position, track_id, artist_id FROM wh_chart
WHERE snapshot_date = (SELECT max(snapshot_date) FROM wh_chart)
"""


def artist_plays_in_window(spark: SparkSession, data_dir: str, as_of=CHART_AS_OF) -> DataFrame:
    """Plays per artist since each chart range's window start, no upper bound."""
    return A.artist_plays_in_windows(read_warehouse(spark, data_dir), as_of)


ARTIST_PLAYS_IN_WINDOW_SQL = "\nUNION ALL\n".join(f"""
SELECT '{r}' AS time_range, a.artist_id, a.name AS artist, count(*) AS plays
FROM wh_play p JOIN wh_track t ON p.track_id = t.track_id
JOIN wh_artist a ON t.artist_id = a.artist_id
WHERE p.uts >= {window_start_epoch(CHART_AS_OF, r)}
GROUP BY a.artist_id, a.name""" for r in ("short_term", "medium_term", "long_term"))


def _window_counts_sql(time_range: str) -> str:
    return f"""
  SELECT a.artist_id, a.name AS artist, count(*) AS plays
  FROM wh_play p JOIN wh_track t ON p.track_id = t.track_id
  JOIN wh_artist a ON t.artist_id = a.artist_id
  WHERE p.uts >= {window_start_epoch(CHART_AS_OF, time_range)}
  GROUP BY a.artist_id, a.name"""


def _chart_slice_sql(time_range: str, top_n: int | None) -> str:
    cut = f" AND position <= {top_n}" if top_n is not None else ""
    return f"""
  SELECT artist_id, position FROM wh_chart
  WHERE kind = 'artist' AND time_range = '{time_range}' AND artist_id IS NOT NULL{cut}
    AND snapshot_date = (SELECT max(snapshot_date) FROM wh_chart)"""


def chart_vs_plays(spark: SparkSession, data_dir: str, as_of=CHART_AS_OF,
                   time_range: str = "short_term", top_n: int = 20) -> DataFrame:
    """Latest artist chart's top positions beside window play counts and rank."""
    return A.chart_vs_plays(read_warehouse(spark, data_dir), as_of, time_range, top_n)


CHART_VS_PLAYS_SQL = f"""
WITH c AS ({_window_counts_sql('short_term')}),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, {duck_lower('artist')}, artist_id) AS play_rank FROM c),
s AS ({_chart_slice_sql('short_term', 20)})
SELECT a.name AS artist, s.position, r.play_rank, r.plays, r.play_rank - s.position AS rank_gap
FROM s LEFT JOIN wh_artist a ON a.artist_id = s.artist_id
LEFT JOIN r ON r.artist_id = s.artist_id
"""


def chart_disagreement(spark: SparkSession, data_dir: str, as_of=CHART_AS_OF,
                       time_range: str = "short_term") -> DataFrame:
    """Chart-only, plays-only and shared artists of the latest chart and the window."""
    return A.chart_disagreement(read_warehouse(spark, data_dir), as_of, time_range)


def _disagreement_sql(time_range: str, with_range: bool) -> str:
    lead = f"'{time_range}' AS time_range, " if with_range else ""
    return f"""
SELECT {lead}CASE WHEN s.position IS NOT NULL AND c.plays IS NOT NULL THEN 'both'
            WHEN s.position IS NOT NULL THEN 'chart only' ELSE 'plays only' END AS region,
       a.name AS artist, s.position, c.plays
FROM ({_chart_slice_sql(time_range, None)}) s
FULL JOIN ({_window_counts_sql(time_range)}) c ON s.artist_id = c.artist_id
LEFT JOIN wh_artist a ON a.artist_id = coalesce(s.artist_id, c.artist_id)"""


CHART_DISAGREEMENT_SQL = _disagreement_sql("short_term", False) + \
    "\nORDER BY position ASC NULLS LAST, plays DESC NULLS LAST"


def chart_disagreement_all_ranges(spark: SparkSession, data_dir: str, as_of=CHART_AS_OF) -> DataFrame:
    """The chart versus plays comparison for all three ranges."""
    return A.chart_disagreement_all_ranges(read_warehouse(spark, data_dir), as_of)


CHART_DISAGREEMENT_ALL_RANGES_SQL = "\nUNION ALL\n".join(
    _disagreement_sql(r, True) for r in ("short_term", "medium_term", "long_term"))


def epoch_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play epochs as UTC timestamps and calendar parts, and back to epochs."""
    play = read_warehouse(spark, data_dir).play
    ts = epoch_to_ts("uts")
    parts = calendar_parts(ts)
    return play.select("play_id", ts.alias("played_at"),
                       *[c.alias(k) for k, c in parts.items()],
                       ts_to_epoch(ts).alias("back"))


EPOCH_TO_CALENDAR_SQL = """
SELECT play_id, make_timestamp(uts * 1000000)::TIMESTAMP AS played_at,
       CAST(make_timestamp(uts * 1000000) AS DATE) AS date,
       CAST(hour(make_timestamp(uts * 1000000)) AS INTEGER) AS hour,
       CAST(year(make_timestamp(uts * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(uts * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(uts * 1000000)) AS INTEGER) AS day,
       CAST(isodow(make_timestamp(uts * 1000000)) - 1 AS INTEGER) AS weekday,
       uts AS back
FROM wh_play
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest loaded play epoch; NULL for an empty fact."""
    return read_warehouse(spark, data_dir).play.agg(F.max("uts").cast("bigint").alias("mark"))


HIGH_WATER_MARK_SQL = "SELECT max(uts) AS mark FROM wh_play"


def future_plays(spark: SparkSession, data_dir: str, as_of=AUDIT_AS_OF) -> DataFrame:
    """Plays dated strictly after the audit time."""
    from playledger.operators.quality import future_plays as check
    return check(read_warehouse(spark, data_dir).play, as_of)


FUTURE_PLAYS_SQL = f"SELECT count(*) FILTER (WHERE uts > {epoch_of(AUDIT_AS_OF)}) AS value FROM wh_play"


def null_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play facts missing their track or hour key."""
    from playledger.operators.quality import null_play_keys as check
    return check(read_warehouse(spark, data_dir).play)


NULL_PLAY_KEYS_SQL = "SELECT count(*) FILTER (WHERE track_id IS NULL OR hour_id IS NULL) AS value FROM wh_play"


def null_chart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows missing the key their kind requires."""
    from playledger.operators.quality import null_chart_keys as check
    return check(read_warehouse(spark, data_dir).chart)


NULL_CHART_KEYS_SQL = """
SELECT count(*) FILTER (WHERE (kind = 'track' AND track_id IS NULL)
                           OR (kind = 'artist' AND artist_id IS NULL)) AS value
FROM wh_chart
"""


def library_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True, false and NULL library flags in one pass."""
    from playledger.operators.quality import flag_counts
    return flag_counts(read_warehouse(spark, data_dir).track)


LIBRARY_FLAG_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE in_library) AS n_true,
       count(*) FILTER (WHERE NOT in_library) AS n_false,
       count(*) FILTER (WHERE in_library IS NULL) AS n_null
FROM wh_track
"""


def duplicate_artist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names occurring more than once when case is ignored."""
    from playledger.operators.quality import duplicate_artist_groups as groups
    return groups(read_warehouse(spark, data_dir).artist)


DUPLICATE_ARTIST_GROUPS_SQL = f"""
SELECT {duck_lower('name')} AS key, count(*) AS members, list_sort(list(artist_id)) AS ids
FROM wh_artist GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks repeated under one artist id when case is ignored."""
    from playledger.operators.quality import duplicate_track_groups as groups
    return groups(read_warehouse(spark, data_dir).track)


DUPLICATE_TRACK_GROUPS_SQL = f"""
SELECT artist_id, {duck_lower('name')} AS key, count(*) AS members, list_sort(list(track_id)) AS ids
FROM wh_track GROUP BY 1, 2 HAVING count(*) > 1
"""


def member_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist, zero for artists never played."""
    from playledger.operators.consolidate import artist_play_counts
    m = read_warehouse(spark, data_dir)
    return artist_play_counts(m.artist, m.track, m.play).select("artist_id", "plays")


MEMBER_PLAY_COUNTS_SQL = """
SELECT a.artist_id, count(p.track_id) AS plays
FROM wh_artist a LEFT JOIN wh_track t ON t.artist_id = a.artist_id
LEFT JOIN wh_play p ON p.track_id = t.track_id
GROUP BY a.artist_id
"""


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse's declared keys, one row per rule."""
    from playledger.operators.quality import constraint_violations
    return constraint_violations(read_warehouse(spark, data_dir))


WAREHOUSE_CONSTRAINT_CHECK_SQL = """
SELECT 'track_orphan_artist' AS rule, count(*) AS violations FROM wh_track t
  WHERE NOT EXISTS (SELECT 1 FROM wh_artist a WHERE a.artist_id = t.artist_id)
UNION ALL SELECT 'play_orphan_track', count(*) FROM wh_play p
  WHERE NOT EXISTS (SELECT 1 FROM wh_track t WHERE t.track_id = p.track_id)
UNION ALL SELECT 'play_orphan_hour', count(*) FROM wh_play p
  WHERE p.hour_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_hour h WHERE h.hour_id = p.hour_id)
UNION ALL SELECT 'chart_orphan_track', count(*) FROM wh_chart c
  WHERE c.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_track t WHERE t.track_id = c.track_id)
UNION ALL SELECT 'chart_orphan_artist', count(*) FROM wh_chart c
  WHERE c.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_artist a WHERE a.artist_id = c.artist_id)
UNION ALL SELECT 'play_repeated_key', coalesce(sum(n - 1), 0) FROM
  (SELECT count(*) AS n FROM wh_play GROUP BY uts, track_id)
UNION ALL SELECT 'chart_repeated_key', coalesce(sum(n - 1), 0) FROM
  (SELECT count(*) AS n FROM wh_chart GROUP BY snapshot_date, time_range, kind, position)
UNION ALL SELECT 'hour_repeated_key', coalesce(sum(n - 1), 0) FROM
  (SELECT count(*) AS n FROM wh_hour GROUP BY date, hour)
UNION ALL SELECT 'null_library_flag', count(*) FROM wh_track WHERE in_library IS NULL
"""


def blank_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists without mbid and tracks without album (NULL or empty)."""
    from playledger.operators.repair import blank_rows
    m = read_warehouse(spark, data_dir)
    return blank_rows(m.artist, m.track)


BLANK_DIMENSION_ROWS_SQL = """
SELECT 'artist' AS level, artist_id AS id, name AS artist, CAST(NULL AS VARCHAR) AS track
FROM wh_artist WHERE coalesce(mbid, '') = ''
UNION ALL
SELECT 'track', t.track_id, a.name, t.name
FROM wh_track t JOIN wh_artist a ON a.artist_id = t.artist_id
WHERE coalesce(t.album, '') = ''
"""


def library_flag_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-state library flag: NULL flags become false (counts reported before/after)."""
    from playledger.operators.quality import default_flag, flag_counts
    track = read_warehouse(spark, data_dir).track
    migrated = default_flag(track).select("track_id", "in_library", "library_added_at")
    before, after = flag_counts(track).first(), flag_counts(migrated).first()
    log.info("library flags before: %s; after: %s", before.asDict(), after.asDict())
    return migrated


LIBRARY_FLAG_MIGRATION_SQL = """
SELECT track_id, coalesce(in_library, false) AS in_library, library_added_at FROM wh_track
"""


def discoveries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and tracks heard for the first time in each month (case-insensitive)."""
    return A.discoveries_by_month(read_warehouse(spark, data_dir))


DISCOVERIES_BY_MONTH_SQL = f"""
WITH p AS (
  SELECT h.year * 100 + h.month AS ym, {duck_lower('a.name')} AS akey, {duck_lower('t.name')} AS tkey
  FROM wh_play p JOIN wh_track t ON p.track_id = t.track_id
  JOIN wh_artist a ON t.artist_id = a.artist_id
  JOIN wh_hour h ON p.hour_id = h.hour_id),
fa AS (SELECT ym, count(*) AS n FROM (SELECT akey, min(ym) AS ym FROM p GROUP BY akey) GROUP BY ym),
ft AS (SELECT ym, count(*) AS n FROM (SELECT tkey, akey, min(ym) AS ym FROM p GROUP BY tkey, akey) GROUP BY ym)
SELECT CAST(ft.ym // 100 AS INTEGER) AS year, CAST(ft.ym % 100 AS INTEGER) AS month,
       coalesce(fa.n, 0) AS new_artists, ft.n AS new_tracks
FROM ft LEFT JOIN fa USING (ym)
"""
