"""Building and updating the model from the archive and the daily runs.

``backfill_load`` loads the whole archive into an empty model. The daily runs
are then merged on top, either with the load-position (mark) filter of the
scheduled load (``incremental_play_load``) or without it (replays, streams).
Models are persisted below the session's checkpoint folder unless a root is
given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.model import Model
from playledger.operators import merge as M
from playledger.operators import normalize as N
from playledger.operators import quality as Q
from playledger.operators.sequence import with_arrival_number
from playledger.operators.texts import MODEL_TEXTS, coded_archive
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize, scratch_dir
from playledger.sources.store import ModelStore
from playledger.sources.tables import read_table

log = logging.getLogger(__name__)

AUDIT_AS_OF = dt.datetime(2026, 7, 1)


def archive_clean(spark: SparkSession, data_dir: str, reuse: bool = True,
                  numbered: bool = False, texts: list[str] = MODEL_TEXTS) -> DataFrame:
    """The clean archive of ``scrobble_log``, ordered by ``seq``, with the ``texts`` that the model takes.

    ``seq`` is the arrival-order struct, or a number that grows with it if ``numbered``. With ``reuse`` (for plans that read it several times, like the
    model's dimensions and facts) it is materialised once in the checkpoint
    folder; otherwise it stays a lazy plan.
    """
    log_df = read_table(spark, data_dir, "scrobble_log")
    clean = (N.clean_records(with_arrival_number(N.archive_records(log_df), ["run_id"], "page", "pos"), texts) if numbered
             else N.clean_archive(log_df, False, texts)).drop("played_at")
    return materialize(clean) if reuse else clean


def daily_batch(daily_pages: DataFrame) -> DataFrame:
    """Clean rows of all daily runs with ``seq`` in (run_date, run_id, page, pos) order."""
    clean = N.clean_daily(daily_pages, MODEL_TEXTS)
    return with_arrival_number(clean, ["run_date", "run_id"], "page", "pos")


def backfilled(spark: SparkSession, data_dir: str, reuse_plays: bool = False) -> Model:
    """The backfilled model held in the checkpoint folder (not persisted as a store).

    For jobs that merge more input on top of it: each dimension is computed once. So are the
    plays with ``reuse_plays``, for jobs that read them several times.
    """
    m = M.backfill_model(coded_archive(read_table(spark, data_dir, "scrobble_log")))
    return m.with_(play=materialize(m.play, "plays")) if reuse_plays else m


def full_history(spark: SparkSession, data_dir: str) -> Model:
    """The model of all plays: the backfilled archive with every daily run merged into it, late plays too."""
    return M.merge_play_batch(backfilled(spark, data_dir, reuse_plays=True), daily_batch(read_table(spark, data_dir, "daily_pages")))[0]


def all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the archive and then of all daily runs, with one ``seq`` over both."""
    archive = archive_clean(spark, data_dir, numbered=True)
    daily = daily_batch(read_table(spark, data_dir, "daily_pages")).withColumn("seq", F.col("seq") + M.max_id(archive, "seq"))
    return archive.unionByName(daily.select(*archive.columns))


def first_run_batch(daily_pages: DataFrame) -> DataFrame:
    """Clean rows of the first daily run (by run date, then run id), ordered by ``seq``."""
    first = (daily_pages.select("run_date", "run_id").distinct()
             .orderBy("run_date", "run_id").limit(1))
    return daily_batch(daily_pages.join(first, ["run_date", "run_id"], "left_semi"))


def first_run_with_plays(daily_pages: DataFrame) -> DataFrame:
    """Clean rows of the first daily run that has any; empty and failed runs are passed over."""
    batch = daily_batch(daily_pages)
    first = batch.agg(F.min(F.struct("run_date", "run_id")).alias("r")).select("r.*")
    return batch.join(first, ["run_date", "run_id"], "left_semi")


def play_rows(m: Model) -> DataFrame:
    """Plays of a model with stored names: uts, artist, track, album, artist_mbid, hour_id."""
    # Members are joined first, so that plays move once and without their names.
    members = m.track.select("track_id", F.col("name").alias("track"), "album", "artist_id").join(
        m.artist.select("artist_id", F.col("name").alias("artist"), F.col("mbid").alias("artist_mbid")), "artist_id")
    return m.play.join(members, "track_id")


def numbered_plays(m: Model) -> DataFrame:
    """Plays of a model with the numbers of their members: uts, track_id, artist_id."""
    return m.play.join(m.track.select("track_id", "artist_id"), "track_id").select("uts", "track_id", "artist_id")


def build_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[ModelStore, Model]:
    """Load the archive into the model stored at ``root`` (or in a fresh folder).

    A model that is there already keeps what it has and gets what is missing, so a load
    that stopped anywhere is finished by starting it again.
    """
    store = ModelStore(spark, root or scratch_dir(spark, "model"), Q.play_fact_counts(AUDIT_AS_OF))
    missing = M.backfill_missing(store.read(), coded_archive(read_table(spark, data_dir, "scrobble_log")))
    if store.version() is None:
        store.write_dims(missing.artist, missing.track, missing.hour)
        store.append_plays(missing.play)
    else:
        store.write_changes(missing)
    return store, store.read()


def backfill_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole archive into an empty model; returns one row per loaded play.

    Writes the artist, track and hour dimensions, appends the play fact and
    logs the load totals. A stopped load is finished by a second call with its ``root``.
    """
    store, m = build_backfill(spark, data_dir, root)
    totals = Q.combine_scalars({t: getattr(m, t).agg(F.count(F.lit(1)).alias(t))
                                for t in ("artist", "track", "hour", "play")}).first()
    log.info("backfill loaded into %s: %s", store.root, totals.asDict())
    rows = play_rows(m).join(m.hour.select("hour_id", "date", "hour"), "hour_id", "left")
    return rows.select("uts", "artist", "track", "album", "artist_mbid", "date", "hour")


def insert_new_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist keys of the archive missing from the older warehouse (insert-only)."""
    cands = M.first_rows(archive_clean(spark, data_dir, reuse=False)).where(F.col("level") == "artist")
    return M.insert_new_keys(read_table(spark, data_dir, "wh_artist"), cands.select("name", "mbid"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing artists keep their ids; new archive artist keys get fresh 64-bit ids.

    New ids follow the largest existing one in the order of the keys' first clean rows:
    distinct, non-null and the same on every rerun.
    """
    current = read_table(spark, data_dir, "wh_artist").select("artist_id", "name")
    new = M.missing_artists(current, archive_clean(spark, data_dir, reuse=False))
    return current.unionByName(new.select("artist_id", "name"))


def last_write_wins_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retired policy: each artist key takes its last row, blanks included."""
    return M.last_write_wins(archive_clean(spark, data_dir, reuse=False))


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily runs, in order, merged into the older warehouse's artists."""
    current = M.reduce_artist_dim(read_table(spark, data_dir, "wh_artist"))
    batch = daily_batch(read_table(spark, data_dir, "daily_pages"))
    return M.upsert_artists(current, batch).select("name", "mbid")


def upsert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first daily run merged into the backfilled track dimension."""
    m = backfilled(spark, data_dir)
    batch = first_run_batch(read_table(spark, data_dir, "daily_pages"))
    artist = materialize(M.upsert_artists(m.artist, batch), "artists")
    track = M.upsert_tracks(m.track, artist, batch)
    return (track.join(artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select(F.col("name").alias("track"), "artist", M.blank_to_null(F.col("album")).alias("album")))


def append_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of all daily runs that the backfilled fact lacks, with stored names."""
    m = backfilled(spark, data_dir)
    batch = daily_batch(read_table(spark, data_dir, "daily_pages"))
    return play_rows(M.play_changes(m, batch)).select("uts", "track", "artist")


def plays_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean plays strictly newer than the archive's greatest plausible epoch.

    An epoch later than the archive's last fetch is junk and never becomes the mark.
    """
    archive = read_table(spark, data_dir, "scrobble_log")
    fetched = archive.agg(F.max(F.unix_seconds(F.col("fetched_at").cast("timestamp")))).first()[0]
    dated = N.dated_filled(N.archive_records(archive))
    mark = dated.where(F.col("uts") <= F.lit(fetched)).agg(F.max("uts")).first()[0]
    if mark is None:
        raise ValueError("the archive has no dated play; load the backfill first")
    daily = N.clean_daily(read_table(spark, data_dir, "daily_pages"))
    return daily.where(F.col("uts") > F.lit(mark)).select("run_id", "uts", "track", "artist")


def resolve_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean archive rows with warehouse artist and track ids; misses flagged."""
    clean = M.keyed(archive_clean(spark, data_dir, reuse=False, texts=["track", "artist"]))
    artist = read_table(spark, data_dir, "wh_artist").select("artist_id", business_key("name").alias("akey"))
    a_ids = artist.groupBy("akey").agg(F.min("artist_id").alias("artist_id"))
    t = (read_table(spark, data_dir, "wh_track")
         .select("track_id", "artist_id", business_key("name").alias("tkey"))
         .join(artist.withColumnRenamed("artist_id", "artist_id"), "artist_id")
         .groupBy("tkey", "akey").agg(F.min("track_id").alias("track_id")))
    return (clean.join(a_ids, "akey", "left").join(t, ["tkey", "akey"], "left")
            .select("uts", "track", "artist", "artist_id", "track_id",
                    F.col("track_id").isNotNull().alias("resolved")))


def run_marks(m: Model, batch: DataFrame, fetched: DataFrame | None = None) -> DataFrame:
    """The load position of each run date (run_date, mark) when the dates load in order.

    A date loads plays newer than its mark: the greatest epoch that the model then holds and
    that isn't later than the date's own fetch. ``fetched`` has ``run_date`` and ``fetched``
    (epoch seconds); without it no epoch is too late. A date may be fetched after its
    successors, whose marks then don't rise with it.

    The fetch times cut time into intervals. Of all plays that arrived with a date and lie in
    one interval, only the greatest epoch matters: if it isn't above the date's mark, none
    of them was loaded. This table of greatest epochs, a few rows for each date, is all that
    reaches the driver.
    """
    if fetched is None:
        fetched = batch.select("run_date", F.lit(1 << 62).alias("fetched")).distinct()
    dates = sorted((r["run_date"], r["fetched"]) for r in fetched.collect())
    limits = sorted({limit for _, limit in dates})
    spark = batch.sparkSession
    arrived = m.play.select("uts", F.lit(None).cast("date").alias("run_date")).unionByName(batch.select("uts", "run_date"))
    greatest: dict[dt.date | None, dict[int, int]] = {}
    for r in (arrived.join(_intervals(spark, limits), F.floor(F.col("uts") / 86400) == F.col("day"), "left")
              .withColumn("interval", _interval(limits)).where("interval IS NOT NULL")
              .groupBy("run_date", "interval").agg(F.max("uts").alias("uts")).collect()):
        greatest.setdefault(r["run_date"], {})[r["interval"]] = r["uts"]
    held, marks = greatest.get(None, {}), []
    for date, limit in dates:
        mark = max((uts for uts in held.values() if uts <= limit), default=None)
        if mark is None:
            raise ValueError("the play fact offers no mark; load the archive first")
        marks.append((date, mark))
        for interval, uts in greatest.get(date, {}).items():
            if uts > mark:
                held[interval] = max(uts, held.get(interval, uts))
    return spark.createDataFrame(marks, "run_date date, mark long")


def _intervals(spark: SparkSession, limits: list[int]) -> DataFrame:
    """For each day from the first limit to the last, how many limits lie before it, and those in it."""
    by_day: dict[int, list[int]] = {}
    for limit in limits:
        by_day.setdefault(limit // 86400, []).append(limit)
    days, seen = [], 0
    for day in range(min(by_day), max(by_day) + 1) if by_day else ():
        days.append((day, seen, by_day.get(day, [])))
        seen += len(days[-1][2])
    return spark.createDataFrame(days, "day long, seen int, limits array<long>")


def _interval(limits: list[int]) -> Column:
    """How many limits lie before a play; NULL after the last one."""
    inside = F.col("seen") + F.size(F.filter("limits", lambda x: x < F.col("uts")))
    first_day = limits[0] // 86400 if limits else 0
    return F.when(F.col("uts") < first_day * 86400, 0).when(inside < len(limits), inside)


def mark_filtered_runs(m: Model, batch: DataFrame, fetched: DataFrame | None = None) -> DataFrame:
    """The rows of a sequence of run dates that the scheduled load takes (see :func:`run_marks`)."""
    return batch.join(run_marks(m, batch, fetched), "run_date").where(F.col("uts") > F.col("mark")).drop("mark")


def fetch_times(pages: DataFrame) -> DataFrame:
    """When each run date was fetched first (run_date, fetched in epoch seconds)."""
    return pages.groupBy("run_date").agg(
        F.min(F.unix_seconds(F.col("fetched_at").cast("timestamp"))).alias("fetched"))


def plays_lost_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that the scheduled load leaves out for good, since newer ones had moved its mark.

    A play counts as loaded if the archive or any run brought it in. The rest
    are given with the first run that delivered them and the mark of that run.
    """
    m = backfilled(spark, data_dir, reuse_plays=True)
    pages = read_table(spark, data_dir, "daily_pages")
    daily = daily_batch(pages)
    marks = run_marks(m, daily, fetch_times(pages))
    key = ["uts", "tkey", "akey"]
    delivered = M.keyed(daily).join(marks, "run_date").groupBy(*key).agg(
        F.min(F.struct("run_date", "run_id", "mark")).alias("first"), F.min("mark").alias("lowest"))
    return M.missing_plays(m, delivered.where(F.col("uts") <= F.col("lowest"))).select(
        "uts", F.col("tkey").alias("track_key"), F.col("akey").alias("artist_key"), "first.run_id",
        F.col("first.mark").alias("newest_loaded"))


def daily_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run date its mark and how many plays were delivered, newer than the mark, and new to the model.

    Shows where the scheduled load leaves plays out. A date without plays has a row, too.
    """
    m = backfilled(spark, data_dir, reuse_plays=True)
    pages = read_table(spark, data_dir, "daily_pages")
    daily = daily_batch(pages)
    marks = materialize(run_marks(m, daily, fetch_times(pages)), "marks")
    rows = M.keyed(daily).join(marks, "run_date").select("run_date", "uts", "tkey", "akey",
                                                         (F.col("uts") > F.col("mark")).alias("newer"))
    counts = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("delivered"), F.count_if("newer").alias("newer"))
    key = ["uts", "tkey", "akey"]
    added = (M.missing_plays(m, rows.where("newer").groupBy(*key).agg(F.min("run_date").alias("run_date")))
             .groupBy("run_date").agg(F.count(F.lit(1)).alias("added")))
    return marks.join(counts, "run_date", "left").join(added, "run_date", "left").select(
        "run_date", "mark", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("delivered", "newer", "added")])


def incremental_play_load(spark: SparkSession, data_dir: str, root: str | None = None,
                          fail_on_audit: bool = False) -> DataFrame:
    """Backfill, then the daily runs in date order with the mark filter, then audit.

    Returns every play of the final model with its stored names. The audit undoes nothing:
    failed checks are logged, or raised together when ``fail_on_audit``. What can be counted
    while plays are written isn't counted again.
    """
    store, m = build_backfill(spark, data_dir, root)
    pages = read_table(spark, data_dir, "daily_pages")
    batch = materialize(mark_filtered_runs(m, daily_batch(pages), fetch_times(pages)))
    store.write_changes(M.play_changes(m, batch))
    final = store.read()
    report = Q.run_checks(Q.play_checks(batch, final, AUDIT_AS_OF, store.counted))
    if fail_on_audit:
        Q.enforce(report)
    failed = [r["check"] for r in report.where("NOT passed").collect()]
    if failed:
        log.warning("failed checks: %s", ", ".join(failed))
    return play_rows(final).select("uts", "artist", "track", M.blank_to_null(F.col("album")).alias("album"),
                                   M.blank_to_null(F.col("artist_mbid")).alias("artist_mbid"))


def land_raw_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every daily page unchanged, one folder per run, and read the documents back.

    A run already landed in ``root`` is refused and nothing is written.
    """
    from playledger.sources.landing import land_pages, read_landed
    root = root or scratch_dir(spark, "landing")
    land_pages(read_table(spark, data_dir, "daily_pages"), root)
    return read_landed(spark, root).select("run_id", "page", "body")


def replay_run(store: ModelStore, batch: DataFrame) -> None:
    """Merge one run into a stored model without the mark filter (idempotent).

    Members are written first; then only plays whose (uts, track) is not
    stored yet are appended, so a replay after a stop completes the load and
    a second replay changes nothing.
    """
    store.write_changes(M.play_changes(store.read(), batch))


def restart_play_load_after_stop(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recover from a daily load stopped after its dimensions and part of its plays.

    The first daily run with plays (by run date, then run id) is loaded on top of the
    backfill but stopped after writing its dimensions and the earlier half of
    its new plays; it is then replayed without the mark filter. Returns the
    model's plays (uts, artist, track).
    """
    store, m = build_backfill(spark, data_dir, root)
    run = first_run_with_plays(read_table(spark, data_dir, "daily_pages"))
    # The stopped load: dimensions written, then only a prefix of the new plays.
    new = M.play_changes(m, run)
    half = new.play.agg(F.percentile_approx("uts", 0.5)).first()[0] or 0
    store.write_changes(new.with_(play=new.play.where(F.col("uts") <= half)))
    replay_run(store, run)
    return play_rows(store.read()).select("uts", "artist", "track")


def _duck_model(clean_sql: str) -> str:
    """DuckDB CTEs of the backfilled model: k (keyed clean rows), a, t, p."""
    from playledger.plans.sqltext import duck_lower as dl
    return f"""
  k AS (SELECT *, {dl('artist')} AS akey, {dl('track')} AS tkey FROM ({clean_sql})),
  a AS (SELECT akey, arg_min_null(artist, seq) AS name, arg_min_null(artist_mbid, seq) AS mbid,
               min(seq) AS artist_id FROM k GROUP BY akey),
  t AS (SELECT tkey, akey, arg_min_null(track, seq) AS name, arg_min_null(album, seq) AS album,
               min(seq) AS track_id FROM k GROUP BY tkey, akey),
  p AS (SELECT DISTINCT uts, tkey, akey FROM k)"""


def _duck_clean_archive() -> str:
    from playledger.plans.cleaning import CLEAN_ARCHIVE_SQL_BODY
    return CLEAN_ARCHIVE_SQL_BODY


def _duck_clean_daily() -> str:
    from playledger.plans.cleaning import CLEAN_DAILY_SQL_BODY
    return CLEAN_DAILY_SQL_BODY


BACKFILL_LOAD_SQL = f"""
WITH {_duck_model(_duck_clean_archive())}
SELECT p.uts, a.name AS artist, t.name AS track, t.album, a.mbid AS artist_mbid,
       CAST(make_timestamp(p.uts * 1000000) AS DATE) AS date,
       CAST(hour(make_timestamp(p.uts * 1000000)) AS INTEGER) AS hour
FROM p JOIN t USING (tkey, akey) JOIN a USING (akey)
"""

INSERT_NEW_DIMENSION_KEYS_SQL = f"""
WITH {_duck_model(_duck_clean_archive())}
SELECT a.name, a.mbid FROM a
WHERE a.akey NOT IN (SELECT {duck_lower('name')} FROM wh_artist)
"""

LAST_WRITE_WINS_MERGE_SQL = f"""
WITH {_duck_model(_duck_clean_archive())}
SELECT arg_max_null(artist, seq) AS name, arg_max_null(artist_mbid, seq) AS mbid FROM k GROUP BY akey
"""

RESOLVE_BUSINESS_KEYS_SQL = f"""
WITH c AS ({_duck_clean_archive()}),
a AS (SELECT {duck_lower('name')} AS akey, min(artist_id) AS artist_id FROM wh_artist GROUP BY 1),
t AS (SELECT {duck_lower('t.name')} AS tkey, {duck_lower('a.name')} AS akey, min(t.track_id) AS track_id
      FROM wh_track t JOIN wh_artist a ON a.artist_id = t.artist_id GROUP BY 1, 2)
SELECT c.uts, c.track, c.artist, a.artist_id, t.track_id, t.track_id IS NOT NULL AS resolved
FROM c LEFT JOIN a ON a.akey = {duck_lower('c.artist')}
LEFT JOIN t ON t.akey = {duck_lower('c.artist')} AND t.tkey = {duck_lower('c.track')}
"""

PLAYS_AFTER_MARK_SQL = f"""
SELECT run_id, uts, track, artist FROM ({_duck_clean_daily()})
WHERE uts > (SELECT max(uts) FROM ({_duck_clean_archive()})
             WHERE uts <= (SELECT epoch(max(fetched_at)) FROM scrobble_log))
"""

_DUCK_FIRST_RUN = f"""
  SELECT * FROM ({_duck_clean_daily()})
  WHERE run_id = (SELECT run_id FROM daily_pages ORDER BY run_date, run_id LIMIT 1)"""

_DUCK_FIRST_RUN_WITH_PLAYS = f"""
  SELECT * FROM ({_duck_clean_daily()})
  WHERE run_id = (SELECT run_id FROM ({_duck_clean_daily()}) ORDER BY run_date, run_id LIMIT 1)"""

UPSERT_ARTISTS_SQL = f"""
WITH cur AS (SELECT {duck_lower('name')} AS akey, arg_min_null(name, artist_id) AS name,
                    arg_min_null(mbid, artist_id) AS mbid FROM wh_artist GROUP BY 1),
b AS (SELECT {duck_lower('artist')} AS akey, arg_min_null(artist, (run_date, run_id, page, pos)) AS b_name,
             arg_min_null(artist_mbid, (run_date, run_id, page, pos)) FILTER (WHERE coalesce(artist_mbid, '') <> '') AS b_mbid
      FROM ({_duck_clean_daily()}) GROUP BY 1)
SELECT coalesce(cur.name, b.b_name) AS name, coalesce(nullif(cur.mbid, ''), nullif(b.b_mbid, '')) AS mbid
FROM cur FULL JOIN b USING (akey)
"""

UPSERT_TRACKS_SQL = f"""
WITH {_duck_model(_duck_clean_archive())},
b AS (SELECT {duck_lower('track')} AS tkey, {duck_lower('artist')} AS akey,
             arg_min_null(track, (page, pos)) AS b_name, arg_min_null(artist, (page, pos)) AS b_artist,
             arg_min_null(album, (page, pos)) FILTER (WHERE coalesce(album, '') <> '') AS b_album
      FROM ({_DUCK_FIRST_RUN}) GROUP BY 1, 2)
SELECT coalesce(t.name, b.b_name) AS track,
       coalesce(a.name, (SELECT arg_min_null(artist, (page, pos)) FROM ({_DUCK_FIRST_RUN}) f
                         WHERE {duck_lower('f.artist')} = coalesce(t.akey, b.akey))) AS artist,
       coalesce(nullif(t.album, ''), nullif(b.b_album, '')) AS album
FROM t FULL JOIN b USING (tkey, akey) LEFT JOIN a ON a.akey = coalesce(t.akey, b.akey)
"""

APPEND_NEW_PLAYS_SQL = f"""
WITH {_duck_model(_duck_clean_archive())},
d AS (SELECT *, {duck_lower('artist')} AS akey, {duck_lower('track')} AS tkey FROM ({_duck_clean_daily()})),
dn AS (SELECT tkey, akey, arg_min_null(track, (run_date, run_id, page, pos)) AS name FROM d GROUP BY 1, 2),
an AS (SELECT akey, arg_min_null(artist, (run_date, run_id, page, pos)) AS name FROM d GROUP BY 1),
np AS (SELECT DISTINCT uts, tkey, akey FROM d EXCEPT SELECT uts, tkey, akey FROM p)
SELECT np.uts, coalesce(t.name, dn.name) AS track, coalesce(a.name, an.name) AS artist
FROM np LEFT JOIN t USING (tkey, akey) LEFT JOIN dn USING (tkey, akey)
LEFT JOIN a USING (akey) LEFT JOIN an USING (akey)
"""


def _duck_streamed_model(daily_sql: str) -> str:
    """DuckDB CTEs of the backfilled model with ``daily_sql`` rows merged in order.

    Adds: d (keyed daily rows), ma (artists: akey, name, mbid), mt (tracks:
    tkey, akey, name, album), mp (plays: uts, tkey, akey).
    """
    return f"""{_duck_model(_duck_clean_archive())},
  d AS (SELECT *, {duck_lower('artist')} AS akey, {duck_lower('track')} AS tkey FROM ({daily_sql})),
  da AS (SELECT akey, arg_min_null(artist, (run_date, run_id, page, pos)) AS name,
                arg_min_null(artist_mbid, (run_date, run_id, page, pos))
                  FILTER (WHERE coalesce(artist_mbid, '') <> '') AS mbid
         FROM d GROUP BY akey),
  dt AS (SELECT tkey, akey, arg_min_null(track, (run_date, run_id, page, pos)) AS name,
                arg_min_null(album, (run_date, run_id, page, pos))
                  FILTER (WHERE coalesce(album, '') <> '') AS album
         FROM d GROUP BY tkey, akey),
  ma AS (SELECT akey, coalesce(a.name, da.name) AS name, coalesce(nullif(a.mbid, ''), nullif(da.mbid, '')) AS mbid
         FROM a FULL JOIN da USING (akey)),
  mt AS (SELECT tkey, akey, coalesce(t.name, dt.name) AS name,
                coalesce(nullif(t.album, ''), nullif(dt.album, '')) AS album
         FROM t FULL JOIN dt USING (tkey, akey)),
  mp AS (SELECT uts, tkey, akey FROM p UNION SELECT uts, tkey, akey FROM d)"""


STREAM_PLAY_RUNS_SQL = f"""
WITH {_duck_streamed_model(_duck_clean_daily())}
SELECT mp.uts, ma.name AS artist, mt.name AS track, mt.album, ma.mbid AS artist_mbid
FROM mp JOIN mt USING (tkey, akey) JOIN ma USING (akey)
"""

STREAM_MONTHLY_ARTIST_COUNTS_SQL = f"""
WITH {_duck_streamed_model(_duck_clean_daily())}
SELECT CAST(year(make_timestamp(uts * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(uts * 1000000)) AS INTEGER) AS month,
       akey AS artist_key, count(*) AS plays
FROM mp GROUP BY 1, 2, 3
"""

TOP_ARTIST_BY_MONTH_FROM_HISTORY_SQL = f"""
WITH {_duck_streamed_model(_duck_clean_daily())},
c AS (SELECT CAST(year(make_timestamp(uts * 1000000)) AS INTEGER) AS year,
             CAST(month(make_timestamp(uts * 1000000)) AS INTEGER) AS month, akey, count(*) AS plays
      FROM mp GROUP BY 1, 2, 3)
SELECT year, month, ma.name AS artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, akey) AS rn FROM c) r
JOIN ma USING (akey) WHERE rn = 1
"""

RESTART_PLAY_LOAD_AFTER_STOP_SQL = f"""
WITH {_duck_streamed_model(_DUCK_FIRST_RUN_WITH_PLAYS)}
SELECT mp.uts, ma.name AS artist, mt.name AS track
FROM mp JOIN mt USING (tkey, akey) JOIN ma USING (akey)
"""

# DuckDB CTEs: c (clean daily rows) and k (the mark of each run date).
_DUCK_MARKS = f"""c AS ({_duck_clean_daily()}),
  f AS (SELECT run_date, epoch(min(fetched_at)) AS fetched FROM daily_pages GROUP BY 1),
  u AS (SELECT uts, DATE '0001-01-01' AS since FROM ({_duck_clean_archive()}) UNION ALL SELECT uts, run_date FROM c),
  k AS (SELECT f.run_date, max(u.uts) AS mark FROM f JOIN u ON u.since < f.run_date AND u.uts <= f.fetched GROUP BY 1)"""

_DUCK_ABOVE_MARKS = f"""
  WITH {_DUCK_MARKS}
  SELECT c.* FROM c JOIN k USING (run_date) WHERE c.uts > k.mark"""

DAILY_LOAD_LEDGER_SQL = f"""
WITH {_DUCK_MARKS},
n AS (SELECT c.*, {duck_lower('track')} AS t, {duck_lower('artist')} AS a, uts > mark AS newer FROM c JOIN k USING (run_date)),
g AS (SELECT run_date, count(*) AS delivered, count(*) FILTER (WHERE newer) AS newer FROM n GROUP BY 1),
held AS (SELECT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a FROM ({_duck_clean_archive()})),
b AS (SELECT uts, t, a, min(run_date) AS run_date FROM n WHERE newer GROUP BY 1, 2, 3),
s AS (SELECT run_date, count(*) AS added FROM b ANTI JOIN held USING (uts, t, a) GROUP BY 1)
SELECT run_date, mark, coalesce(delivered, 0) AS delivered, coalesce(newer, 0) AS newer, coalesce(added, 0) AS added
FROM k LEFT JOIN g USING (run_date) LEFT JOIN s USING (run_date)
"""

PLAYS_LOST_TO_MARK_SQL = f"""
WITH {_DUCK_MARKS},
held AS (SELECT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a
         FROM (SELECT uts, track, artist FROM ({_duck_clean_archive()})
               UNION ALL SELECT uts, track, artist FROM c JOIN k USING (run_date) WHERE uts > mark)),
d AS (SELECT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a,
             arg_min(run_id, (run_date, run_id)) AS run_id, min(run_date) AS run_date FROM c GROUP BY 1, 2, 3)
SELECT uts, t AS track_key, a AS artist_key, run_id, CAST(mark AS BIGINT) AS newest_loaded
FROM d JOIN k USING (run_date) WHERE NOT EXISTS (
  SELECT 1 FROM held WHERE held.uts = d.uts AND held.t = d.t AND held.a = d.a)
"""

INCREMENTAL_PLAY_LOAD_SQL = f"""
WITH {_duck_streamed_model(_DUCK_ABOVE_MARKS)}
SELECT mp.uts, ma.name AS artist, mt.name AS track, nullif(mt.album, '') AS album, nullif(ma.mbid, '') AS artist_mbid
FROM mp JOIN mt USING (tkey, akey) JOIN ma USING (akey)
"""

LAND_RAW_PAGES_SQL = "SELECT DISTINCT run_id, page, body FROM daily_pages"


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a backfill: pages, records, undated, clean rows and model sizes."""
    log_df = read_table(spark, data_dir, "scrobble_log")
    recs = N.with_epoch(N.archive_records(log_df))
    raw = recs.agg(F.count_distinct("run_id", "page").alias("pages"),
                   F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("undated_reason").isNotNull()).alias("undated"))
    clean = coded_archive(log_df)
    m = M.backfill_model(clean)
    sizes = [clean.rows.agg(F.count(F.lit(1)).alias("clean"))] + [
        getattr(m, t).agg(F.count(F.lit(1)).alias(n))
        for t, n in (("artist", "artists"), ("track", "tracks"), ("hour", "hours"), ("play", "facts"))]
    parts = {"raw": raw, **{f"s{i}": df for i, df in enumerate(sizes)}}
    return Q.combine_scalars(parts).select(*[F.col(c).cast("bigint") for c in
                                           ("pages", "records", "undated", "clean", "artists",
                                            "tracks", "hours", "facts")])


def _load_summary_sql() -> str:
    from playledger.plans.cleaning import _DUCK_ARCHIVE_WITH_SOURCE, _DUCK_REASON
    return f"""
WITH {_duck_model(_duck_clean_archive())},
r AS (SELECT {_DUCK_REASON} AS reason, run_id, page FROM ({_DUCK_ARCHIVE_WITH_SOURCE}))
SELECT (SELECT count(*) FROM (SELECT DISTINCT run_id, page FROM r)) AS pages,
       (SELECT count(*) FROM r) AS records,
       (SELECT count(*) FROM r WHERE reason IS NOT NULL) AS undated,
       (SELECT count(*) FROM k) AS clean,
       (SELECT count(*) FROM a) AS artists,
       (SELECT count(*) FROM t) AS tracks,
       (SELECT count(DISTINCT uts // 3600) FROM k) AS hours,
       (SELECT count(*) FROM p) AS facts"""


LOAD_SUMMARY_SQL = _load_summary_sql()
