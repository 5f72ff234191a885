"""What changed over time: tastes, the saved library, and what landed of each run."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.functions.time import epoch_of, epoch_to_ts
from playledger.model import read_warehouse
from playledger.operators.analytics import chart_agreement, monthly_artist_plays
from playledger.operators.charts import flatten_saved_tracks, last_library, library_items
from playledger.operators.merge import track_keys
from playledger.plans.charts import SYNC_LIBRARY_FLAGS_SQL
from playledger.plans.loads import STREAM_PLAY_RUNS_SQL, full_history, numbered_plays
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize
from playledger.sources.pages import parse_page_bodies
from playledger.sources.tables import read_table

log = logging.getLogger(__name__)


def taste_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of a year's plays beside the share of the year before.

    An artist dropped in a year has a row with no plays. ``share_before`` is NULL where
    the year before has no plays at all.
    """
    plays = (monthly_artist_plays(read_warehouse(spark, data_dir))
             .groupBy("year", business_key("artist").alias("artist_key")).agg(F.sum("plays").alias("plays")))
    plays = materialize(plays, "yearly-plays")
    years = plays.groupBy("year").agg(F.sum("plays").alias("total"))
    share = plays.join(years, "year").select("year", "artist_key", "plays", (F.col("plays") / F.col("total")).alias("share"))
    before = share.select((F.col("year") + 1).alias("year"), "artist_key", F.col("share").alias("share_before"))
    known = years.select((F.col("year") + 1).alias("year"), F.lit(0.0).alias("none_before"))
    return (share.join(before, ["year", "artist_key"], "full").join(years.select("year"), "year", "left_semi")
            .join(known, "year", "left")
            .select("year", "artist_key", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
                    F.coalesce("share", F.lit(0.0)).alias("share"),
                    F.coalesce("share_before", "none_before").alias("share_before")))


TASTE_CHANGE_BY_YEAR_SQL = f"""
WITH p AS (SELECT h.year, {duck_lower('a.name')} AS k, count(*) AS n FROM wh_play p
           JOIN wh_track t ON p.track_id = t.track_id JOIN wh_artist a ON t.artist_id = a.artist_id
           JOIN wh_hour h ON p.hour_id = h.hour_id GROUP BY 1, 2),
y AS (SELECT year, sum(n) AS total FROM p GROUP BY 1),
keys AS (SELECT year, k FROM p UNION SELECT year + 1, k FROM p WHERE year + 1 IN (SELECT year FROM y))
SELECT keys.year, keys.k AS artist_key, CAST(coalesce(p.n, 0) AS BIGINT) AS plays, coalesce(p.n, 0) / y.total AS share,
       CASE WHEN b.total IS NOT NULL THEN coalesce(q.n, 0) / b.total END AS share_before
FROM keys JOIN y ON y.year = keys.year LEFT JOIN y b ON b.year = keys.year - 1
LEFT JOIN p ON p.year = keys.year AND p.k = keys.k LEFT JOIN p q ON q.year = keys.year - 1 AND q.k = keys.k
"""


def library_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stay of a track in the saved library, from collection to collection."""
    pages = read_table(spark, data_dir, "saved_pages")
    # One row per collection run, so the window over all of them stays small.
    runs = (pages.groupBy("run_id").agg(F.min("collected_on").alias("collected_on"))
            .withColumn("no", F.row_number().over(Window.orderBy("collected_on", "run_id"))))
    held = (flatten_saved_tracks(pages).where("track IS NOT NULL AND artist IS NOT NULL")
            .select("run_id", business_key("track").alias("track_key"), business_key("artist").alias("artist_key"))
            .distinct().join(runs.select("run_id", "no"), "run_id"))
    key = ["track_key", "artist_key"]
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("no"))
    stays = (held.withColumn("stay", F.col("no") - rank).groupBy(*key, "stay")
             .agg(F.min("no").alias("no"), (F.max("no") + 1).alias("next"), F.count("*").alias("collections")))
    later = runs.select(F.col("no").alias("next"), F.col("collected_on").alias("gone_on"))
    return stays.join(runs, "no").join(later, "next", "left").select(
        *key, F.col("run_id").alias("first_run"), F.col("collected_on").alias("saved_on"), "gone_on", "collections")


LIBRARY_MEMBERSHIP_HISTORY_SQL = f"""
WITH r AS (SELECT run_id, d, row_number() OVER (ORDER BY d, run_id) AS no
           FROM (SELECT run_id, min(collected_on) AS d FROM saved_pages GROUP BY 1)),
i AS (SELECT run_id, items[k].track.name AS t, items[k].track.artists[1].name AS a
      FROM saved_pages, range(1, len(items) + 1) g(k)),
h AS (SELECT DISTINCT {duck_lower('t')} AS t, {duck_lower('a')} AS a, no FROM i JOIN r USING (run_id)
      WHERE t IS NOT NULL AND a IS NOT NULL),
s AS (SELECT t, a, min(no) AS lo, max(no) AS hi, count(*) AS n
      FROM (SELECT *, no - row_number() OVER (PARTITION BY t, a ORDER BY no) AS stay FROM h) GROUP BY t, a, stay)
SELECT t AS track_key, a AS artist_key, f.run_id AS first_run, f.d AS saved_on, g.d AS gone_on, n AS collections
FROM s JOIN r f ON f.no = lo LEFT JOIN r g ON g.no = hi + 1
"""


def landed_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily run, the pages to fetch again and whether all its records landed.

    A page is bad if it is unreadable or missing. Incomplete runs are logged by name.
    """
    parsed = parse_page_bodies(read_table(spark, data_dir, "daily_pages"))
    pages = parsed.select("run_id", "run_date", "page", "readable", "stated_pages", "stated_records",
                          F.size("records").alias("n")).groupBy("run_id", "page").agg(
        F.min("run_date").alias("run_date"), F.max("readable").alias("readable"), F.max("n").alias("n"),
        F.max("stated_pages").alias("stated_pages"), F.max("stated_records").alias("stated_records"))
    runs = pages.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"), F.max("stated_pages").alias("expected_pages"),
        F.max("stated_records").alias("expected_records"), F.sum("n").cast("bigint").alias("records"),
        F.collect_set(F.when(~F.col("readable"), F.col("page"))).alias("unreadable"),
        F.collect_set("page").alias("present"))
    due = F.when(F.col("expected_pages") >= 1, F.sequence(F.lit(1), F.col("expected_pages"))).otherwise(
        F.array().cast("array<int>"))
    bad = F.array_sort(F.array_union("unreadable", F.array_except(due, "present")))
    runs = runs.withColumn("bad_pages", bad)
    whole = (F.size("bad_pages") == 0) & F.coalesce(F.col("records") == F.col("expected_records"), F.lit(False))
    runs = materialize(runs.select("run_id", "run_date", "expected_pages", "expected_records", "records", "bad_pages",
                                   whole.alias("complete")), "run-completeness")
    partial = [r["run_id"] for r in runs.where("NOT complete").select("run_id").orderBy("run_id").collect()]
    if partial:
        log.warning("daily runs landed incomplete: %s", ", ".join(partial))
    return runs


LANDED_RUN_COMPLETENESS_SQL = """
WITH p AS (SELECT DISTINCT run_id, run_date, page, CASE WHEN json_valid(body) THEN body END AS b FROM daily_pages),
q AS (SELECT run_id, run_date, page, json_extract(b, '$.recenttracks') IS NOT NULL AS ok,
             json_extract(b, '$.recenttracks.track') AS t,
             CAST(json_extract_string(b, '$.recenttracks."@attr".totalPages') AS INTEGER) AS tp,
             CAST(json_extract_string(b, '$.recenttracks."@attr".total') AS BIGINT) AS tr FROM p),
r AS (SELECT run_id, min(run_date) AS run_date, max(tp) AS expected_pages, max(tr) AS expected_records,
             CAST(sum(CASE json_type(t) WHEN 'ARRAY' THEN json_array_length(t) WHEN 'OBJECT' THEN 1 ELSE 0 END) AS BIGINT)
               AS records, list(page) FILTER (WHERE ok) AS good, list(page) FILTER (WHERE NOT ok) AS broken
      FROM q GROUP BY run_id),
s AS (SELECT *, list_sort(list_distinct(list_concat(coalesce(broken, []), list_filter(
               range(1, coalesce(expected_pages, 0) + 1), lambda x: NOT list_contains(coalesce(good, []), x))))) AS bad FROM r)
SELECT run_id, run_date, expected_pages, expected_records, coalesce(records, 0) AS records,
       CAST(bad AS INTEGER[]) AS bad_pages, len(bad) = 0 AND coalesce(records = expected_records, false) AS complete FROM s
"""


def chart_agreement_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored artist chart agrees with the plays of the window before it."""
    return chart_agreement(read_warehouse(spark, data_dir))


CHART_AGREEMENT_BY_SNAPSHOT_SQL = f"""
WITH c AS (SELECT DISTINCT snapshot_date AS d, time_range AS r, artist_id AS a FROM wh_chart
           WHERE kind = 'artist' AND artist_id IS NOT NULL
             AND time_range IN ('short_term', 'medium_term', 'long_term')),
s AS (SELECT d, r, count(*) AS n, epoch(d) AS hi, epoch(CASE r WHEN 'short_term' THEN d - INTERVAL 28 DAY
             WHEN 'medium_term' THEN d - INTERVAL 6 MONTH ELSE d - INTERVAL 12 MONTH END) AS lo FROM c GROUP BY d, r),
p AS (SELECT uts, a.artist_id AS a, {duck_lower('a.name')} AS k FROM wh_play
      JOIN wh_track t USING (track_id) JOIN wh_artist a ON a.artist_id = t.artist_id),
w AS (SELECT d, r, n, a, row_number() OVER (PARTITION BY d, r ORDER BY count(*) DESC, k, a) AS place
      FROM s JOIN p ON uts >= lo AND uts < hi GROUP BY d, r, n, a, k)
SELECT d AS snapshot_date, r AS time_range, count(*) AS charted, count(place) AS played,
       count(*) FILTER (WHERE place <= n) AS in_top
FROM c LEFT JOIN w USING (d, r, a) GROUP BY d, r
"""


def listening_sessions(spark: SparkSession, data_dir: str, pause: int = 1800) -> DataFrame:
    """Sittings of the whole play history: plays at most ``pause`` seconds after the one before."""
    plays = numbered_plays(full_history(spark, data_dir)).withColumnsRenamed({"track_id": "tkey", "artist_id": "akey"})
    return sessions(materialize(plays, "plays"), pause)


def sessions(plays: DataFrame, pause: int) -> DataFrame:
    """started_at, ended_at, plays, tracks and artists per session of plays (uts, tkey, akey; keys or ids).

    Plays are ordered day by day. A day needs only the last play and the last session start
    of the days before it, which one row for each day passes on.
    """
    days = Window.partitionBy("day").orderBy("uts")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    times = plays.select("uts", F.floor(F.col("uts") / 86400).alias("day")).distinct()
    last = times.groupBy("day").agg(F.max("uts").alias("last")).select("day", F.max("last").over(earlier).alias("before"))
    times = times.join(last, "day").withColumn("before", F.coalesce(F.lag("uts").over(days), "before"))
    opens = F.when(F.coalesce(F.col("uts") - F.col("before") > pause, F.lit(True)), F.col("uts"))
    times = materialize(times.select("day", "uts", F.max(opens).over(days).alias("start")), "session-starts")
    carried = times.groupBy("day").agg(F.max("start").alias("s")).select("day", F.max("s").over(earlier).alias("carried"))
    starts = times.join(carried, "day").select("uts", F.coalesce("start", "carried").alias("start"))
    return plays.join(starts, "uts").groupBy("start").agg(
        F.max("uts").alias("end"), F.count(F.lit(1)).alias("plays"), F.count_distinct("tkey", "akey").alias("tracks"),
        F.count_distinct("akey").alias("artists")).select(
        epoch_to_ts("start").alias("started_at"), epoch_to_ts("end").alias("ended_at"), "plays", "tracks", "artists")


LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a FROM ({STREAM_PLAY_RUNS_SQL})),
u AS (SELECT DISTINCT uts FROM p),
g AS (SELECT uts, uts - lag(uts) OVER (ORDER BY uts) <= 1800 AS goes_on FROM u),
s AS (SELECT uts, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (ORDER BY uts) AS s FROM g)
SELECT make_timestamp(min(uts) * 1000000) AS started_at, make_timestamp(max(uts) * 1000000) AS ended_at,
       count(*) AS plays, count(DISTINCT (t, a)) AS tracks, count(DISTINCT a) AS artists
FROM p JOIN s USING (uts) GROUP BY s
"""


def saved_tracks_in_use(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Plays of each track in the saved library before and since it was saved, and the last one up to ``as_of``."""
    saved = read_table(spark, data_dir, "saved_pages")
    library = last_library(library_items(saved), saved)
    m = full_history(spark, data_dir)
    library = materialize(library.join(track_keys(m), ["tkey", "akey"], "left"), "saved-tracks")
    # Only plays of saved tracks go on, with the track as a number.
    plays = m.play.where(F.col("uts") <= epoch_of(as_of)).join(library.select("track_id"), "track_id", "left_semi")
    rows = library.join(plays.select("track_id", epoch_to_ts("uts").alias("at")), "track_id", "left")
    dated = F.col("added_at").isNotNull()
    return rows.groupBy("tkey", "akey", "added_at").agg(
        F.when(dated, F.count_if(F.col("at") < F.col("added_at"))).alias("plays_before"),
        F.when(dated, F.count_if(F.col("at") >= F.col("added_at"))).alias("plays_since"),
        F.max("at").alias("last_played")).withColumnsRenamed(
        {"tkey": "track_key", "akey": "artist_key", "added_at": "library_added_at"})


SAVED_TRACKS_IN_USE_SQL = f"""
WITH l AS (SELECT {duck_lower('track')} AS t, {duck_lower('artist')} AS a, library_added_at AS d
           FROM ({SYNC_LIBRARY_FLAGS_SQL}) WHERE in_library),
h AS (SELECT make_timestamp(uts * 1000000) AS p, {duck_lower('track')} AS t, {duck_lower('artist')} AS a
      FROM ({STREAM_PLAY_RUNS_SQL}) WHERE uts <= 1782864000)
SELECT t AS track_key, a AS artist_key, d AS library_added_at,
       CASE WHEN d IS NOT NULL THEN count(*) FILTER (WHERE p < d) END AS plays_before,
       CASE WHEN d IS NOT NULL THEN count(*) FILTER (WHERE p >= d) END AS plays_since, max(p) AS last_played
FROM l LEFT JOIN h USING (t, a) GROUP BY t, a, d
"""
