"""Repair of blank dimension attributes from raw history.

Artists without an mbid and tracks without an album are matched (by exact
artist name, and exact title for tracks) to the oldest non-blank value in the
raw records. Only blanks are filled; populated values are never touched, so a
second run changes nothing more. Dry run (a plan and counts) is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import is_blank


def blank_rows(artist: DataFrame, track: DataFrame) -> DataFrame:
    """Artists with NULL or '' mbid and tracks (of existing artists) without album."""
    a = artist.where(is_blank("mbid")).select(
        F.lit("artist").alias("level"), F.col("artist_id").alias("id"),
        F.col("name").alias("artist"), F.lit(None).cast("string").alias("track"))
    t = (track.where(is_blank("album")).select("track_id", "artist_id", F.col("name").alias("track"))
         .join(artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
         .select(F.lit("track").alias("level"), F.col("track_id").alias("id"), "artist", "track"))
    return a.unionByName(t)


def recovery_candidates(records: DataFrame) -> DataFrame:
    """Oldest non-blank mbid per artist and album per (artist, title), from raw records.

    ``records`` are raw records with ``uts`` (dated only) and an ``ord``
    struct giving read order for ties. Names match exactly (no case folding).
    Columns: level, artist, track (NULL for artists), value.
    """
    r = records.where(~is_blank("artist"))
    order = F.struct("uts", "ord")
    a = (r.where(~is_blank("artist_mbid")).groupBy("artist")
         .agg(F.min_by("artist_mbid", order).alias("value"))
         .select(F.lit("artist").alias("level"), "artist", F.lit(None).cast("string").alias("track"), "value"))
    t = (r.where(~is_blank("title") & ~is_blank("album")).groupBy("artist", "title")
         .agg(F.min_by("album", order).alias("value"))
         .select(F.lit("track").alias("level"), "artist", F.col("title").alias("track"), "value"))
    return a.unionByName(t)


def repair_plan(artist: DataFrame, track: DataFrame, candidates: DataFrame) -> DataFrame:
    """Before and after values of every artist mbid and track album.

    A value is replaced only when it is NULL or '' and a candidate exists.
    Columns: level, id, value_before, value_after.
    """
    ca = candidates.where(F.col("level") == "artist").select(F.col("artist").alias("name"), F.col("value").alias("_c"))
    ct = candidates.where(F.col("level") == "track").select(
        F.col("artist").alias("_an"), F.col("track").alias("name"), F.col("value").alias("_c"))
    a = (artist.join(ca, "name", "left")
         .select(F.lit("artist").alias("level"), F.col("artist_id").alias("id"),
                 F.col("mbid").alias("value_before"),
                 F.when(is_blank("mbid") & F.col("_c").isNotNull(), F.col("_c")).otherwise(F.col("mbid"))
                 .alias("value_after")))
    names = artist.select("artist_id", F.col("name").alias("_an"))
    t = (track.join(names, "artist_id", "left").join(ct, ["_an", "name"], "left")
         .select(F.lit("track").alias("level"), F.col("track_id").alias("id"),
                 F.col("album").alias("value_before"),
                 F.when(is_blank("album") & F.col("_c").isNotNull(), F.col("_c")).otherwise(F.col("album"))
                 .alias("value_after")))
    return a.unionByName(t)


def apply_repairs(artist: DataFrame, track: DataFrame, plan: DataFrame):
    """Dimensions with the plan's values written in (only blanks change)."""
    pa = plan.where(F.col("level") == "artist").select(F.col("id").alias("artist_id"), F.col("value_after").alias("_v"))
    pt = plan.where(F.col("level") == "track").select(F.col("id").alias("track_id"), F.col("value_after").alias("_v"))
    a = artist.join(pa, "artist_id", "left").withColumn(
        "mbid", F.when(is_blank("mbid"), F.coalesce(F.col("_v"), F.col("mbid"))).otherwise(F.col("mbid"))).drop("_v")
    t = track.join(pt, "track_id", "left").withColumn(
        "album", F.when(is_blank("album"), F.coalesce(F.col("_v"), F.col("album"))).otherwise(F.col("album"))).drop("_v")
    return a.select(*artist.columns), t.select(*track.columns)


def preview_repairs(plan: DataFrame, n: int = 5) -> list:
    """The first ``n`` changes of a plan (by level and id), for a dry-run report."""
    changed = plan.where(F.coalesce(F.col("value_before"), F.lit("")) != F.coalesce(F.col("value_after"), F.lit("")))
    return changed.orderBy("level", "id").limit(n).collect()
