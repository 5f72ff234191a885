"""Artists that spelling keeps apart although the sources' ids say they are one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import business_key, is_blank
from playledger.operators.components import connected_components
from playledger.operators.merge import track_keys
from playledger.operators.sequence import gathered
from playledger.plans.cleaning import READ_PLAY_ARCHIVE_SQL, read_play_archive
from playledger.plans.loads import STREAM_PLAY_RUNS_SQL, full_history
from playledger.plans.sqltext import duck_lower
from playledger.session import materialize
from playledger.sources.tables import read_table

log = logging.getLogger(__name__)


def named_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist key with every id it occurs with: artist_key, source, id (NULL if none)."""
    plays = read_play_archive(spark, data_dir).select(
        F.col("artist").alias("name"), F.lit("catalogue").alias("source"), F.col("artist_mbid").alias("id"))
    items = read_table(spark, data_dir, "top_lists").select("kind", F.explode("items").alias("item"))
    charted = items.where("kind = 'artists'").select("item.name", F.lit("charts").alias("source"), "item.id")
    credited = (items.where("kind = 'tracks'").select(F.explode("item.artists").alias("a"))
                .select("a.name", F.lit("charts").alias("source"), "a.id"))
    rows = plays.unionByName(charted).unionByName(credited).where(~is_blank("name"))
    return rows.select(business_key("name").alias("artist_key"), "source",
                       F.when(~is_blank("id"), F.col("id")).alias("id")).distinct()


def link_artists_by_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist key with its group: keys joined by shared ids, however long the chain.

    An id links its keys through the smallest of them, so an id with very many
    spellings needs no list of pairs. An unlinked key is a group of one.
    """
    found = materialize(named_ids(spark, data_dir), "artist-ids")
    first = found.where("id IS NOT NULL").groupBy("source", "id").agg(F.min("artist_key").alias("b"))
    edges = found.join(first, ["source", "id"]).select(F.col("artist_key").alias("a"), "b")
    groups = connected_components(edges).select(F.col("node").alias("artist_key"), "component")
    keys = found.select("artist_key").distinct().join(groups, "artist_key", "left").select(
        "artist_key", F.coalesce("component", "artist_key").alias("group_key"))
    sizes = keys.groupBy("group_key").agg(F.count(F.lit(1)).alias("members"))
    return keys.join(sizes, "group_key").select("artist_key", "group_key", "members")


LINK_ARTISTS_BY_SHARED_IDS_SQL = f"""
WITH RECURSIVE i AS (SELECT kind, unnest(items) AS x FROM top_lists),
c AS (SELECT unnest(x.artists) AS y FROM i WHERE kind = 'tracks'),
r AS (SELECT artist AS n, 'm' || nullif(artist_mbid, '') AS id FROM ({READ_PLAY_ARCHIVE_SQL})
      UNION SELECT x.name, 'e' || nullif(x.id, '') FROM i WHERE kind = 'artists'
      UNION SELECT y.name, 'e' || nullif(y.id, '') FROM c),
k AS (SELECT DISTINCT {duck_lower('n')} AS k, id FROM r WHERE n <> ''),
e AS (SELECT DISTINCT p.k AS a, q.k AS b FROM k p JOIN k q USING (id)),
w AS (SELECT DISTINCT k AS a, k AS b FROM k UNION SELECT w.a, e.b FROM w JOIN e ON w.b = e.a)
SELECT a AS artist_key, min(b) AS group_key, count(*) AS members FROM w GROUP BY a
"""


def merged_artists(plays: DataFrame, groups: DataFrame) -> DataFrame:
    """``artist_key`` and ``survivor`` of every played artist: its group's member with most plays.

    ``plays`` has a row for each play with its ``akey``; ties go to the smallest key.
    """
    counts = plays.groupBy(F.col("akey").alias("artist_key")).agg(F.count(F.lit(1)).alias("plays"))
    members = materialize(counts.join(groups, "artist_key", "left").select(
        "artist_key", F.coalesce("group_key", "artist_key").alias("group_key"), "plays"), "played-artists")
    first = members.groupBy("group_key").agg(
        F.min_by("artist_key", F.struct(-F.col("plays"), "artist_key")).alias("survivor"))
    return members.join(first, "group_key").select("artist_key", "survivor")


def consolidate_linked_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and plays after artists that shared ids link became one, whatever their spelling.

    Tracks of a group with the same lower-case title become one; plays of it at the same
    second count once. ``spellings`` tells under how many artist keys it was played. Every
    merged key is logged with the artist that it went into.
    """
    m = full_history(spark, data_dir)
    tracks = materialize(track_keys(m), "track-keys")
    plays = materialize(m.play.select("uts", "track_id"), "plays")
    into = materialize(merged_artists(plays.join(tracks, "track_id"), link_artists_by_shared_ids(spark, data_dir)), "survivors")
    for row in into.where("artist_key <> survivor").orderBy("survivor", "artist_key").toLocalIterator():
        log.info("artist %r merged into %r", row["artist_key"], row["survivor"])
    # Each merged track goes by the least number of its tracks, so plays are counted without names.
    members = materialize(tracks.join(into, F.col("akey") == F.col("artist_key")).select("track_id", "tkey", "akey", "survivor"), "members")
    merged = materialize(members.groupBy("survivor", "tkey").agg(
        F.min("track_id").alias("merged_id"), F.count_distinct("akey").alias("spellings")), "merged-tracks")
    ids = members.join(merged, ["survivor", "tkey"]).select("track_id", "merged_id")
    seconds = gathered(plays.join(ids, "track_id").select("merged_id", "uts"), "merged_id", "uts").distinct()
    return (seconds.groupBy("merged_id").agg(F.count(F.lit(1)).alias("plays")).join(merged, "merged_id")
            .select(F.col("survivor").alias("artist_key"), F.col("tkey").alias("track_key"), "plays", "spellings"))


CONSOLIDATE_LINKED_ARTISTS_SQL = f"""
WITH p AS (SELECT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a FROM ({STREAM_PLAY_RUNS_SQL})),
l AS ({LINK_ARTISTS_BY_SHARED_IDS_SQL}),
c AS (SELECT a, coalesce(group_key, a) AS g, count(*) AS n FROM p LEFT JOIN l ON l.artist_key = a GROUP BY 1, 2),
s AS (SELECT g, arg_min(a, (-n, a)) AS artist_key FROM c GROUP BY g)
SELECT artist_key, t AS track_key, count(DISTINCT uts) AS plays, count(DISTINCT a) AS spellings
FROM p JOIN c USING (a) JOIN s USING (g) GROUP BY 1, 2
"""
