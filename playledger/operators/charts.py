"""Ranked charts and the saved library.

Chart documents hold ``items`` in rank order (position = index + 1). Artist
charts name artists; track charts name tracks crediting one or more artists,
of which only the first is kept. Library pages list saved items, newest
first.

Order matters for the merges: collection runs apply by (collected_on,
run_id); within a run the feeds run artists, then tracks, then library; and
ranges run short, medium, long (not alphabetical).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import blank_to_null, business_key, first_nonblank
from playledger.functions.time import RANGE_ORDER, parse_added_at
from playledger.operators.merge import max_id
from playledger.operators.sequence import with_arrival_seq

FEED_ORDER = {"artists": 0, "tracks": 1, "library": 2}


def range_rank(c: str = "time_range") -> Column:
    """Position of a chart range in feed order (short, medium, long, then any other)."""
    out = F.lit(len(RANGE_ORDER))
    for i, r in reversed(list(enumerate(RANGE_ORDER))):
        out = F.when(F.col(c) == r, F.lit(i)).otherwise(out)
    return out


def flatten_top_artists(top_lists: DataFrame) -> DataFrame:
    """One row per artist chart position: run, date, range, position, name, id."""
    docs = top_lists.where(F.col("kind") == "artists")
    x = docs.select("run_id", "collected_on", "fetched_at", "time_range",
                    F.posexplode("items").alias("i", "item"))
    return x.select("run_id", "collected_on", "fetched_at", "time_range",
                    (F.col("i") + 1).cast("int").alias("position"),
                    F.col("item.name").alias("artist"), F.col("item.id").alias("ext_artist_id"))


def flatten_top_tracks(top_lists: DataFrame) -> DataFrame:
    """One row per track chart position, crediting the first listed artist.

    An item with no artists keeps its row with a NULL artist.
    """
    docs = top_lists.where(F.col("kind") == "tracks")
    x = docs.select("run_id", "collected_on", "fetched_at", "time_range",
                    F.posexplode("items").alias("i", "item"))
    first = F.get(F.col("item.artists"), 0)
    return x.select("run_id", "collected_on", "fetched_at", "time_range",
                    (F.col("i") + 1).cast("int").alias("position"),
                    F.col("item.name").alias("track"), F.col("item.album.name").alias("album"),
                    F.col("item.id").alias("ext_track_id"),
                    first["name"].alias("artist"), first["id"].alias("ext_artist_id"))


def flatten_saved_tracks(saved_pages: DataFrame) -> DataFrame:
    """One row per saved item (repeats across pages kept), with its first artist."""
    x = saved_pages.select("run_id", "collected_on", "page", F.posexplode("items").alias("idx", "item"))
    tr = F.col("item.track")
    return x.select("run_id", "collected_on", "page", F.col("idx").cast("int"),
                    tr["name"].alias("track"), F.get(tr["artists"], 0)["name"].alias("artist"),
                    tr["id"].alias("ext_track_id"),
                    parse_added_at(F.col("item.added_at")).alias("added_at"))


def chart_feed(top_lists: DataFrame) -> DataFrame:
    """Both chart kinds as one feed (see :func:`chart_rows`), ranked in feed order.

    ``ord`` is the row's 1-based rank in (collected_on, run_id, feed, range,
    position) order.
    """
    return _in_feed_order(chart_rows(top_lists).withColumn("page", F.lit(1)))


def chart_rows(top_lists: DataFrame) -> DataFrame:
    """Both chart kinds as rows of one shape.

    Columns: run_id, collected_on, fetched_at, time_range, kind ('artist' or
    'track'), position, artist (artist name; for tracks the first credited
    artist), track, album, ext_artist_id, ext_track_id, and ``ord``: the run
    as a sortable struct, which is all that the first run of a date needs.
    """
    a = flatten_top_artists(top_lists).select(
        "run_id", "collected_on", "fetched_at", "time_range", F.lit("artist").alias("kind"), "position",
        "artist", F.lit(None).cast("string").alias("track"), F.lit(None).cast("string").alias("album"),
        "ext_artist_id", F.lit(None).cast("string").alias("ext_track_id"), F.lit(0).alias("feed"))
    t = flatten_top_tracks(top_lists).select(
        "run_id", "collected_on", "fetched_at", "time_range", F.lit("track").alias("kind"), "position",
        "artist", "track", "album", "ext_artist_id", "ext_track_id", F.lit(1).alias("feed"))
    return a.unionByName(t).withColumn("ord", F.struct("collected_on", "run_id"))


def _in_feed_order(rows: DataFrame) -> DataFrame:
    """Set ``ord``: rank by run, feed, range, page and position.

    Ranges outside the listed three follow them by name, so each keeps its rows.
    """
    other = F.when(F.col("time_range").isin(*RANGE_ORDER), F.lit("")).otherwise(F.coalesce("time_range", F.lit("")))
    rows = rows.withColumn("range_no", range_rank()).withColumn("other_range", other)
    order = ["collected_on", "run_id", "feed", "range_no", "other_range"]
    return (with_arrival_seq(rows.drop("ord"), order, "page", "position").withColumnRenamed("seq", "ord")
            .drop("range_no", "other_range"))


def collection_feed(top_lists: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Charts and saved library as one feed, run by run: artists, tracks, then library.

    Library rows have the kind 'library' and no range; they carry track ids too.
    """
    charts = chart_rows(top_lists).withColumn("page", F.lit(1))
    saved = flatten_saved_tracks(saved_pages).select(
        "run_id", "collected_on", F.lit("library").alias("kind"), (F.col("idx") + 1).alias("position"),
        "page", "artist", "track", "ext_track_id", F.lit(FEED_ORDER["library"]).alias("feed"))
    return _in_feed_order(charts.unionByName(saved, allowMissingColumns=True))


def chart_positions(feed: DataFrame) -> DataFrame:
    """One row per (snapshot_date, range, kind, position) from the first run of the date.

    A later run collected on the same date cannot replace a stored position.
    """
    firsts = (feed.groupBy(F.col("collected_on").alias("snapshot_date"), "time_range", "kind", "position")
              .agg(F.min_by(F.struct("artist", "track"), "ord").alias("f")))
    return firsts.select("snapshot_date", "time_range", "kind", "position",
                         F.when(F.col("kind") == "artist", F.col("f.artist")).alias("artist"),
                         F.when(F.col("kind") == "track", F.col("f.track")).alias("track"),
                         F.when(F.col("kind") == "track", F.col("f.artist")).alias("track_artist"))


def enrich_artists(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert chart-only artists; each key's external id becomes the last non-null one seen.

    ``current`` is reduced to one row per key (smallest id). Names never change.
    """
    from playledger.operators.merge import reduce_artist_dim
    base = max_id(current, "artist_id")
    rows = feed.where(F.col("artist").isNotNull()).withColumn("akey", business_key("artist"))
    b = (rows.groupBy("akey")
         .agg(F.min_by("artist", "ord").alias("b_name"),
              F.max_by("ext_artist_id", F.when(F.col("ext_artist_id").isNotNull(), F.col("ord"))).alias("b_ext"),
              F.min("ord").alias("b_ord")))
    cur = reduce_artist_dim(current).withColumn("akey", business_key("name"))
    j = cur.join(b, "akey", "full")
    return j.select(
        F.coalesce(F.col("artist_id"), F.lit(base) + F.col("b_ord")).cast("bigint").alias("artist_id"),
        F.coalesce(F.col("name"), F.col("b_name")).alias("name"),
        F.col("mbid"),
        F.coalesce(F.col("b_ext"), F.col("ext_artist_id")).alias("ext_artist_id"),
    )


def enrich_tracks(current: DataFrame, artist: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert charted tracks and apply chart data to the track dimension.

    Key: (lower title, artist id of the first credited artist, resolved by
    lower name in the enriched ``artist``). The external id becomes the last
    non-null one seen, but a stored non-blank album stays and a blank one is
    filled by the first non-blank chart album. Names never change.
    """
    from playledger.operators.merge import reduce_artist_dim
    base = max_id(current, "track_id")
    ids = reduce_artist_dim(artist).select(business_key("name").alias("akey"), "artist_id")
    rows = (feed.where((F.col("kind") != "artist") & F.col("track").isNotNull() & F.col("artist").isNotNull())
            .withColumn("akey", business_key("artist")).withColumn("tkey", business_key("track")))
    b = (rows.groupBy("tkey", "akey")
         .agg(F.min_by("track", "ord").alias("b_name"),
              F.min_by("album", F.when(blank_to_null(F.col("album")).isNotNull(), F.col("ord"))).alias("b_album"),
              F.max_by("ext_track_id", F.when(F.col("ext_track_id").isNotNull(), F.col("ord"))).alias("b_ext"),
              F.min("ord").alias("b_ord"))
         .join(ids, "akey").drop("akey"))
    cur = current.withColumn("tkey", business_key("name"))
    j = cur.join(b, ["tkey", "artist_id"], "full")
    return j.select(
        F.coalesce(F.col("track_id"), F.lit(base) + F.col("b_ord")).cast("bigint").alias("track_id"),
        F.coalesce(F.col("name"), F.col("b_name")).alias("name"),
        first_nonblank(F.col("album"), F.col("b_album")).alias("album"),
        "artist_id",
        F.coalesce(F.col("b_ext"), F.col("ext_track_id")).alias("ext_track_id"),
        F.when(F.col("track_id").isNull(), F.lit(False)).otherwise(F.col("in_library")).alias("in_library"),
        "library_added_at",
    )


def chart_fact_rows(positions: DataFrame, artist: DataFrame, track: DataFrame) -> DataFrame:
    """Chart positions with their foreign key: artist_id for artist rows, track_id for track rows.

    Keys resolve case-insensitively; an unresolved row keeps a NULL key, which
    the null-key check reports.
    """
    from playledger.operators.merge import reduce_artist_dim
    a_ids = reduce_artist_dim(artist).select(business_key("name").alias("akey"), "artist_id")
    t_ids = (track.groupBy(business_key("name").alias("tkey"), "artist_id")
             .agg(F.min("track_id").alias("track_id")))
    p = (positions
         .withColumn("akey", business_key(F.when(F.col("kind") == "artist", F.col("artist"))
                                          .otherwise(F.col("track_artist"))))
         .withColumn("tkey", business_key("track")))
    p = p.join(a_ids, "akey", "left").join(t_ids, ["tkey", "artist_id"], "left")
    return p.select("snapshot_date", "time_range", "kind", "position",
                    F.when(F.col("kind") == "track", F.col("track_id")).alias("track_id"),
                    F.when(F.col("kind") == "artist", F.col("artist_id")).alias("artist_id"))


def append_chart(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Chart rows whose (snapshot_date, range, kind, position) is not stored yet."""
    return rows.join(fact.select("snapshot_date", "time_range", "kind", "position"),
                     ["snapshot_date", "time_range", "kind", "position"], "left_anti")


def library_items(saved_pages: DataFrame) -> DataFrame:
    """Saved items with their key, in (collected_on, run_id, page, idx) order.

    Items with a NULL track or no artist are skipped.
    """
    x = flatten_saved_tracks(saved_pages).where(F.col("track").isNotNull() & F.col("artist").isNotNull())
    return (x.withColumn("tkey", business_key("track")).withColumn("akey", business_key("artist"))
            .withColumn("ord", F.struct("collected_on", "run_id", "page", "idx")))


def last_library(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Saved keys of the last library run, with the added time of each key's last item.

    ``runs`` lists the library runs (collected_on, run_id); the last one
    decides even when it holds no usable item.
    """
    last_run = (runs.select("collected_on", "run_id").distinct()
                .orderBy(F.col("collected_on").desc(), F.col("run_id").desc()).limit(1))
    return (items.join(last_run, ["collected_on", "run_id"], "left_semi")
            .groupBy("tkey", "akey").agg(F.max_by("added_at", "ord").alias("added_at")))


def sync_library(track: DataFrame, artist: DataFrame, saved: DataFrame) -> DataFrame:
    """Flag exactly the tracks of the latest library; the others revert.

    ``saved`` is (tkey, akey, added_at) of one library run. Tracks keep their
    other columns; the flag is never NULL and the date is NULL when unsaved.
    """
    from playledger.operators.merge import reduce_artist_dim
    ids = reduce_artist_dim(artist).select(business_key("name").alias("akey"), "artist_id")
    s = saved.join(ids, "akey").select(F.col("tkey").alias("_tk"), F.col("artist_id").alias("_aid"),
                                       F.col("added_at").alias("_added"), F.lit(True).alias("_hit"))
    t = track.join(s, (business_key(track["name"]) == F.col("_tk")) & (track["artist_id"] == F.col("_aid")), "left")
    return t.select(*[c for c in track.columns if c not in ("in_library", "library_added_at")],
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("in_library"),
                    F.when(F.col("_hit"), F.col("_added")).alias("library_added_at"))
