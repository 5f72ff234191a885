"""Consolidating case-variant members of an older warehouse.

The older warehouse keyed names by exact spelling, so one artist can exist as
'Name', 'NAME' and 'name', and one title likewise under one artist. Members
of a case-variant group fold into a survivor: the most-played member, then
the smallest id. Plays and chart rows are repointed to survivors; plays that
would then collide on (epoch, track) keep one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def track_play_counts(play: DataFrame) -> DataFrame:
    return play.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))


def artist_play_counts(artist: DataFrame, track: DataFrame, play: DataFrame) -> DataFrame:
    """Plays per artist row through its tracks; 0 for artists never played."""
    per_artist = (track_play_counts(play).join(track.select("track_id", "artist_id"), "track_id")
                  .groupBy("artist_id").agg(F.sum("plays").alias("plays")))
    return (artist.join(per_artist, "artist_id", "left")
            .withColumn("plays", F.coalesce(F.col("plays"), F.lit(0)).cast("bigint")))


def _rank_key(plays: str = "plays", id_col: str = "id"):
    """Survivor order: most plays first, then the smallest id."""
    return F.struct(F.negative(F.col(plays)).alias("p"), F.col(id_col).alias("i"))


def elect_survivors(members: DataFrame, group_cols: list, id_col: str, plays_col: str = "plays") -> DataFrame:
    """Add ``survivor_id``: the group's most-played member, ties to the smallest id.

    ``members`` has one row per member with its play count; singleton groups
    elect themselves.
    """
    ranked = members.withColumn("_rk", F.struct(F.negative(F.col(plays_col)).alias("p"),
                                                F.col(id_col).alias("i")))
    surv = ranked.groupBy(*group_cols).agg(F.min_by(F.col(id_col), F.col("_rk")).alias("survivor_id"),
                                           F.count(F.lit(1)).alias("_members"))
    return ranked.join(surv, group_cols).drop("_rk")


def artist_survivors(artist: DataFrame, track: DataFrame, play: DataFrame) -> DataFrame:
    """Members of case-variant artist groups (two or more) with plays and survivor."""
    counts = artist_play_counts(artist, track, play).withColumn("akey", F.lower("name"))
    out = elect_survivors(counts, ["akey"], "artist_id")
    return out.where(F.col("_members") > 1).select("artist_id", "name", "plays", "survivor_id")


def artist_mapping(artist: DataFrame, track: DataFrame, play: DataFrame) -> DataFrame:
    """artist_id -> survivor_id for every artist row (itself when alone)."""
    counts = artist_play_counts(artist, track, play).withColumn("akey", F.lower("name"))
    return elect_survivors(counts, ["akey"], "artist_id").select(
        "artist_id", "survivor_id", "plays")


def merge_artists(artist: DataFrame, track: DataFrame, play: DataFrame, chart: DataFrame):
    """Fold case-variant artists into survivors.

    The survivor keeps its own name and mbid; a missing external id is taken
    from the first member (in survivor order) that has one. Tracks and chart
    rows are repointed; losers disappear. Returns (artist, track, chart).
    """
    mapping = artist_mapping(artist, track, play)
    full = artist.join(mapping, "artist_id")
    ext = (full.groupBy("survivor_id")
           .agg(F.min_by("ext_artist_id", F.when(F.col("ext_artist_id").isNotNull(),
                                                 _rank_key("plays", "artist_id"))).alias("_ext")))
    survivors = (full.where(F.col("artist_id") == F.col("survivor_id"))
                 .join(ext, "survivor_id")
                 .select("artist_id", "name", "mbid",
                         F.coalesce(F.col("ext_artist_id"), F.col("_ext")).alias("ext_artist_id")))
    amap = mapping.select(F.col("artist_id").alias("_old"), F.col("survivor_id").alias("_new"))
    new_track = (track.join(amap, track["artist_id"] == amap["_old"], "left")
                 .withColumn("artist_id", F.coalesce(F.col("_new"), F.col("artist_id")))
                 .drop("_old", "_new"))
    new_chart = (chart.join(amap, chart["artist_id"] == amap["_old"], "left")
                 .withColumn("artist_id", F.coalesce(F.col("_new"), F.col("artist_id")))
                 .drop("_old", "_new"))
    return survivors, new_track, new_chart


def _fold_tracks(track: DataFrame, play: DataFrame, group_cols: list):
    """One track-merge pass over groups of ``group_cols``; returns (track, mapping)."""
    counts = (track.join(track_play_counts(play), "track_id", "left")
              .withColumn("plays", F.coalesce(F.col("plays"), F.lit(0))))
    elected = elect_survivors(counts.withColumn("tkey", F.lower("name")), group_cols, "track_id")
    order = _rank_key("plays", "track_id")
    # Survivor's own value first (it ranks first), then losers in survivor order;
    # plain COALESCE semantics: only NULL is missing, '' and false are values.
    fills = (elected.groupBy("survivor_id")
             .agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
                    for c in ("ext_track_id", "album", "in_library", "library_added_at")]))
    survivors = (elected.where(F.col("track_id") == F.col("survivor_id"))
                 .select("track_id", "name", "artist_id", "survivor_id")
                 .join(fills, "survivor_id")
                 .select("track_id", "name", "album", "artist_id", "ext_track_id",
                         "in_library", "library_added_at"))
    mapping = elected.select("track_id", "survivor_id")
    return survivors, mapping


def repoint_plays(play: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rewrite play track keys to survivors; plays colliding on (uts, track) keep one.

    Plays of surviving tracks pass through untouched; only loser plays are
    rewritten, and they are dropped where the survivor (or another loser)
    already has a play at that second.
    """
    losers = mapping.where(F.col("track_id") != F.col("survivor_id"))
    keep = play.join(losers.select("track_id"), "track_id", "left_anti")
    moved = (play.join(losers, "track_id")
             .withColumn("track_id", F.col("survivor_id")).drop("survivor_id"))
    if "play_id" in play.columns:
        moved = moved.groupBy("uts", "track_id").agg(
            F.min_by(F.struct(*[c for c in play.columns if c not in ("uts", "track_id")]), "play_id").alias("r")
        ).select("uts", "track_id", "r.*")
    else:
        moved = moved.dropDuplicates(["uts", "track_id"])
    # Only plays of tracks that receive others can collide.
    receiving = keep.join(losers.select(F.col("survivor_id").alias("track_id")).distinct(), "track_id", "left_semi")
    moved = moved.join(receiving.select("uts", "track_id"), ["uts", "track_id"], "left_anti")
    return keep.unionByName(moved.select(*play.columns))


def repoint_chart_tracks(chart: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.select(F.col("track_id").alias("_old"), F.col("survivor_id").alias("_new"))
    return (chart.join(m, chart["track_id"] == m["_old"], "left")
            .withColumn("track_id", F.coalesce(F.col("_new"), F.col("track_id"))).drop("_old", "_new"))


def merge_tracks(track: DataFrame, play: DataFrame, chart: DataFrame):
    """Fold tracks after the artist merge: exact namesakes first, then case variants.

    Each pass recounts plays on the repointed fact, so pooled plays can change
    the survivor of the second pass. Returns (track, play, chart).
    """
    from playledger.session import materialize
    t1, m1 = _fold_tracks(track, play, ["artist_id", "name"])
    m1 = materialize(m1)
    t1 = materialize(t1)
    p1, c1 = repoint_plays(play, m1), repoint_chart_tracks(chart, m1)
    p1 = materialize(p1)
    t2, m2 = _fold_tracks(t1, p1, ["artist_id", "tkey"])
    m2 = materialize(m2)
    return t2, repoint_plays(p1, m2), repoint_chart_tracks(c1, m2)


def track_mapping_one_pass(artist: DataFrame, track: DataFrame, play: DataFrame) -> DataFrame:
    """track_id -> survivor in one pass: groups of (surviving artist, lower title).

    Tracks of an artist id without an artist row group under that id.
    """
    amap = artist_mapping(artist, track, play).select(
        F.col("artist_id"), F.col("survivor_id").alias("_aid"))
    t = (track.join(amap, "artist_id", "left")
         .withColumn("_group_artist", F.coalesce(F.col("_aid"), F.col("artist_id")))
         .join(track_play_counts(play), "track_id", "left")
         .withColumn("plays", F.coalesce(F.col("plays"), F.lit(0)))
         .withColumn("tkey", F.lower("name")))
    return elect_survivors(t, ["_group_artist", "tkey"], "track_id").select("track_id", "survivor_id")
