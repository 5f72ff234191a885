"""Listening questions over the dimensional model.

Big facts are reduced before they meet the dimensions: plays are counted per
(hour, track) or per track first, so joins see one row per group instead of
one row per play. Ties are always broken explicitly (lower-cased name, then
name or id) so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.functions.time import RANGE_ORDER, window_start_date, window_start_epoch
from playledger.model import Model
from playledger.session import materialize


def monthly_track_counts(m: Model) -> DataFrame:
    """Plays per (year, month, track_id), for plays whose hour exists.

    The hour dimension grows with the calendar only (one row per hour), so the
    join is map-side once adaptive execution sees its size; the plays then
    collapse to one row per track and month before meeting the track table.
    """
    return (m.play.join(m.hour.select("hour_id", "year", "month"), "hour_id")
            .groupBy("year", "month", "track_id").agg(F.count(F.lit(1)).alias("plays")))


def monthly_artist_plays(m: Model) -> DataFrame:
    """Plays per (year, month, artist name as stored); case variants separate.

    Plays need their track, artist and hour to count.
    """
    counts = monthly_track_counts(m)
    return (counts.join(m.track.select("track_id", "artist_id"), "track_id")
            .join(m.artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .groupBy("year", "month", "artist")
            .agg(F.sum("plays").cast("bigint").alias("plays")))


def top_per_group(df: DataFrame, by: list[str], order: list, k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (row_number, no ties).

    Spark plans this as a per-group limit before the window shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def _artist_order():
    return [F.col("plays").desc(), business_key("artist").asc(), F.col("artist").asc()]


def top_artist_by_month(m: Model) -> DataFrame:
    """Most-played artist of each month; ties to the smaller lower-cased name."""
    return (top_per_group(monthly_artist_plays(m), ["year", "month"], _artist_order(), 1)
            .select("year", "month", "artist", "plays").orderBy("year", "month"))


def monthly_top_k_artists(m: Model, k: int = 5) -> DataFrame:
    """The k most-played artists of each month, ranked 1..k."""
    return (top_per_group(monthly_artist_plays(m), ["year", "month"], _artist_order(), k, "rank")
            .select("year", "month", F.col("rank").cast("int"), "artist", "plays"))


def plays_by_weekday_hour(m: Model) -> DataFrame:
    """Listening profile: plays per (weekday, hour) over plays with a known hour."""
    per_hour = m.play.where(F.col("hour_id").isNotNull()).groupBy("hour_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    return (per_hour.join(m.hour.select("hour_id", "weekday", "hour"), "hour_id")
            .groupBy("weekday", "hour").agg(F.sum("plays").cast("bigint").alias("plays")))


def track_plays(m: Model) -> DataFrame:
    """Plays per track_id of the play fact."""
    return m.play.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))


def top_tracks(m: Model, k: int = 50) -> DataFrame:
    """The k most-played tracks; ties by lower-cased title, then track_id.

    Orphan tracks count with a NULL title and artist. ``orderBy().limit()``
    runs as a per-partition top-k followed by a k-row merge, and only those k
    rows meet the artists.
    """
    order = [F.col("plays").desc(), business_key("track").asc_nulls_last(), F.col("track_id").asc()]
    top = (track_plays(m)
           .join(m.track.select("track_id", F.col("name").alias("track"), "artist_id"), "track_id", "left")
           .orderBy(*order).limit(k))
    named = top.join(m.artist.select("artist_id", F.col("name").alias("artist")), "artist_id", "left")
    # The k rows are numbered in one small partition.
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "track_id", "track", "artist", F.col("plays").cast("bigint").alias("plays"))


def played_not_saved(m: Model) -> DataFrame:
    """Played tracks whose library flag is not true (false or NULL)."""
    unsaved = m.track.where(~F.coalesce(F.col("in_library"), F.lit(False))) \
        .select("track_id", F.col("name").alias("track"))
    return unsaved.join(track_plays(m), "track_id").select(
        "track_id", "track", F.col("plays").cast("bigint"))


def charted_never_played(m: Model) -> DataFrame:
    """Charted tracks with no play, with the number of snapshots charting them."""
    charted = m.chart.where((F.col("kind") == "track") & F.col("track_id").isNotNull())
    never = charted.join(m.play.select("track_id").distinct(), "track_id", "left_anti")
    per = never.groupBy("track_id").agg(F.count_distinct("snapshot_date").alias("snapshots"))
    return per.join(m.track.select("track_id", F.col("name").alias("track")), "track_id", "left") \
        .select("track_id", "track", F.col("snapshots").cast("bigint"))


def chart_member(kind_col: str = "kind"):
    return F.when(F.col(kind_col) == "artist", F.col("artist_id")) \
        .when(F.col(kind_col) == "track", F.col("track_id"))


def chart_movement(m: Model) -> DataFrame:
    """Position change of each member since the previous snapshot of its chart.

    The previous snapshot is the previous collection date of the same kind and
    range; a member absent there gets a NULL previous position.
    """
    rows = m.chart.withColumn("member", chart_member()).where(F.col("member").isNotNull()) \
        .select("kind", "time_range", "snapshot_date", "member", "position")
    dates = m.chart.select("kind", "time_range", "snapshot_date").distinct()
    w = Window.partitionBy("kind", "time_range").orderBy("snapshot_date")
    dates = dates.withColumn("prev_date", F.lag("snapshot_date").over(w))
    prev = rows.groupBy("kind", "time_range", "snapshot_date", "member") \
        .agg(F.min("position").alias("prev_position")) \
        .withColumnRenamed("snapshot_date", "prev_date")
    out = (rows.join(dates, ["kind", "time_range", "snapshot_date"])
           .join(prev, ["kind", "time_range", "prev_date", "member"], "left"))
    return out.select("kind", "time_range", "snapshot_date", "member", "position",
                      F.col("prev_position").cast("int"),
                      (F.col("prev_position") - F.col("position")).cast("int").alias("change"))


def latest_snapshot(chart: DataFrame) -> DataFrame:
    """Chart rows at the greatest snapshot date of the whole table."""
    latest = chart.agg(F.max("snapshot_date").alias("snapshot_date"))
    return chart.join(latest, "snapshot_date", "left_semi")


def artist_plays_in_windows(m: Model, as_of, ranges=tuple(RANGE_ORDER)) -> DataFrame:
    """Plays per artist since each range's window start (no upper bound).

    One scan of the play fact: per-track conditional counts for all ranges at
    once, then the per-range rows are unpivoted.
    """
    starts = {r: window_start_epoch(as_of, r) for r in ranges}
    lo = min(starts.values())
    per_track = (m.play.where(F.col("uts") >= lo).groupBy("track_id")
                 .agg(*[F.count_if(F.col("uts") >= s).alias(r) for r, s in starts.items()]))
    per_artist = (per_track.join(m.track.select("track_id", "artist_id"), "track_id")
                  .groupBy("artist_id").agg(*[F.sum(r).alias(r) for r in ranges]))
    stack = ", ".join(f"'{r}', `{r}`" for r in ranges)
    long = per_artist.selectExpr("artist_id", f"stack({len(ranges)}, {stack}) as (time_range, plays)")
    return (long.where(F.col("plays") > 0)
            .join(m.artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("time_range", "artist_id", "artist", F.col("plays").cast("bigint")))


def _chart_slice(m: Model, time_range: str, top_n: int | None) -> DataFrame:
    latest = latest_snapshot(m.chart)
    s = latest.where((F.col("kind") == "artist") & (F.col("time_range") == time_range)
                     & F.col("artist_id").isNotNull())
    if top_n is not None:
        s = s.where(F.col("position") <= top_n)
    return s.select("artist_id", "position")


def _window_counts(m: Model, as_of, time_range: str) -> DataFrame:
    start = window_start_epoch(as_of, time_range)
    per_track = m.play.where(F.col("uts") >= start).groupBy("track_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    return (per_track.join(m.track.select("track_id", "artist_id"), "track_id")
            .groupBy("artist_id").agg(F.sum("plays").cast("bigint").alias("plays"))
            .join(m.artist.select("artist_id", F.col("name").alias("artist")), "artist_id"))


def play_rank_of(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Play rank (1 = most plays; ties by lower name then id) of ``wanted`` artists.

    rank = 1 + artists with more plays + artists with equal plays ordered
    before. The first term comes from a table of distinct play counts, the
    second from an equi-join on the play count, so no window sorts all artists.
    """
    by_plays = counts.groupBy("plays").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("plays").desc())
    ahead_more = by_plays.withColumn(
        "_more", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select("plays", "_more")
    me = wanted.join(counts, "artist_id").select(
        "artist_id", "plays", business_key("artist").alias("_lk"))
    peers = counts.select(F.col("artist_id").alias("_pid"), "plays",
                          business_key("artist").alias("_plk"))
    tie = (me.join(peers, "plays")
           .where((F.col("_plk") < F.col("_lk"))
                  | ((F.col("_plk") == F.col("_lk")) & (F.col("_pid") < F.col("artist_id"))))
           .groupBy("artist_id").agg(F.count(F.lit(1)).alias("_tie")))
    return (me.join(ahead_more, "plays").join(tie, "artist_id", "left")
            .select("artist_id", (F.lit(1) + F.col("_more") + F.coalesce(F.col("_tie"), F.lit(0)))
                    .cast("bigint").alias("play_rank")))


def chart_vs_plays(m: Model, as_of, time_range: str = "short_term", top_n: int = 20) -> DataFrame:
    """Latest artist chart (top ``top_n``) beside play counts and play rank.

    Unplayed chart artists keep their row with NULL plays, rank and gap.
    """
    # One row per played artist, read three times below: computed once.
    counts = materialize(_window_counts(m, as_of, time_range))
    chart = _chart_slice(m, time_range, top_n)
    ranks = play_rank_of(counts, chart.select("artist_id").distinct())
    names = m.artist.select("artist_id", F.col("name").alias("artist"))
    out = (chart.join(names, "artist_id", "left")
           .join(counts.select("artist_id", "plays"), "artist_id", "left")
           .join(ranks, "artist_id", "left"))
    return out.select("artist", F.col("position").cast("int"), "play_rank", "plays",
                      (F.col("play_rank") - F.col("position")).cast("bigint").alias("rank_gap")) \
        .orderBy("position")


def chart_disagreement_all_ranges(m: Model, as_of, ranges=tuple(RANGE_ORDER)) -> DataFrame:
    """Full outer comparison of the latest artist charts and window play counts, by range.

    Region is 'both', 'chart only' or 'plays only'. All ranges share one scan
    of the play fact.
    """
    counts = artist_plays_in_windows(m, as_of, ranges).select("time_range", "artist_id", "plays")
    chart = latest_snapshot(m.chart).where(
        (F.col("kind") == "artist") & F.col("time_range").isin(*ranges) & F.col("artist_id").isNotNull()) \
        .select("time_range", "artist_id", "position")
    both = chart.join(counts, ["time_range", "artist_id"], "full")
    names = m.artist.select("artist_id", F.col("name").alias("artist"))
    region = (F.when(F.col("position").isNotNull() & F.col("plays").isNotNull(), F.lit("both"))
              .when(F.col("position").isNotNull(), F.lit("chart only"))
              .otherwise(F.lit("plays only")))
    return both.join(names, "artist_id", "left").select(
        "time_range", region.alias("region"), "artist", F.col("position").cast("int"), F.col("plays").cast("bigint"))


def chart_disagreement(m: Model, as_of, time_range: str = "short_term") -> DataFrame:
    """One range of the comparison, by position, then plays descending, NULLs last in both."""
    return (chart_disagreement_all_ranges(m, as_of, (time_range,)).drop("time_range")
            .orderBy(F.col("position").asc_nulls_last(), F.col("plays").desc_nulls_last()))


def chart_agreement(m: Model) -> DataFrame:
    """Per artist chart, how many of its artists were played, and were among the most played.

    A chart of n artists is held against the n most-played artists of the window that
    ends where its snapshot date begins. Its plays are the difference of the artist's running
    totals at both ends, so a day with plays costs the same however many windows cover it.
    """
    charts = (m.chart.where((F.col("kind") == "artist") & F.col("artist_id").isNotNull()
                            & F.col("time_range").isin(*RANGE_ORDER))
              .select("snapshot_date", "time_range", "artist_id").distinct())
    charts = materialize(charts, "artist-charts")
    sizes = charts.groupBy("snapshot_date", "time_range").agg(F.count(F.lit(1)).alias("charted"))
    longest = sizes.agg(F.max("charted")).first()[0] or 0
    artists = m.artist.select("artist_id", business_key("name").alias("akey"))
    daily = (m.play.groupBy("track_id", F.floor(F.col("uts") / 86400).alias("day")).agg(F.count(F.lit(1)).alias("n"))
             .join(m.track.select("track_id", "artist_id"), "track_id")
             .groupBy("artist_id", "day").agg(F.sum("n").alias("n")).join(artists, "artist_id"))
    # An artist's total up to each day; it holds until the artist's next day with plays.
    days = Window.partitionBy("artist_id").orderBy("day")
    totals = materialize(daily.select("artist_id", "akey", "day", F.sum("n").over(days).alias("total"),
                                      F.lead("day", 1, 1 << 40).over(days).alias("next")), "running-totals")
    # Both ends of a window look totals up: the plays in it are the difference.
    ends = sizes.select("snapshot_date", "time_range", "charted", F.inline(F.array(
        F.struct(F.unix_date("snapshot_date").alias("edge"), F.lit(1).alias("sign")),
        F.struct(F.unix_date(window_start_date("snapshot_date", "time_range")).alias("edge"), F.lit(-1).alias("sign")))))
    at = [r["edge"] for r in ends.select("edge").distinct().collect()]
    inside = F.filter(F.lit(at) if at else F.array().cast("array<int>"), lambda e: (e > F.col("day")) & (e <= F.col("next")))
    known = totals.select("artist_id", "akey", "total", F.explode(inside).alias("edge"))
    played = (known.join(ends, "edge").groupBy("snapshot_date", "time_range", "charted", "artist_id", "akey")
              .agg(F.sum(F.col("sign") * F.col("total")).alias("plays")).where("plays > 0"))
    played = materialize(played, "window-plays")
    # Cut by the longest chart first: Spark then keeps that many rows a task before the shuffle.
    top = top_per_group(played, ["snapshot_date", "time_range"], [F.col("plays").desc(), F.col("akey"), F.col("artist_id")],
                        longest, "rank").where(F.col("rank") <= F.col("charted"))
    key = ["snapshot_date", "time_range", "artist_id"]
    hits = (charts.join(played.select(*key, F.lit(1).alias("p")), key, "left")
            .join(top.select(*key, F.lit(1).alias("t")), key, "left"))
    return hits.groupBy("snapshot_date", "time_range").agg(
        F.count(F.lit(1)).alias("charted"), F.count("p").alias("played"), F.count("t").alias("in_top"))


def as_of_default() -> dt.datetime:
    return dt.datetime(2026, 1, 1)


def discoveries_by_month(m: Model) -> DataFrame:
    """How taste moves: artists and tracks heard for the first time in each month.

    Identity is case-insensitive (lower artist name; lower title and artist).
    Plays need their track, artist and hour, as in the monthly counts. One row
    per month with at least one discovery: year, month, new_artists,
    new_tracks. Each member's first month is an ordered aggregate, so no
    member's plays are ever gathered in one place.
    """
    per = (monthly_track_counts(m)
           .join(m.track.select("track_id", business_key("name").alias("tkey"), "artist_id"), "track_id")
           .join(m.artist.select("artist_id", business_key("name").alias("akey")), "artist_id")
           .withColumn("ym", F.col("year") * 100 + F.col("month")))
    first_a = per.groupBy("akey").agg(F.min("ym").alias("ym")).groupBy("ym") \
        .agg(F.count(F.lit(1)).alias("new_artists"))
    first_t = per.groupBy("tkey", "akey").agg(F.min("ym").alias("ym")).groupBy("ym") \
        .agg(F.count(F.lit(1)).alias("new_tracks"))
    out = first_t.join(first_a, "ym", "left")
    return out.select((F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month"),
                      F.coalesce(F.col("new_artists"), F.lit(0)).cast("bigint").alias("new_artists"),
                      F.col("new_tracks").cast("bigint").alias("new_tracks"))
