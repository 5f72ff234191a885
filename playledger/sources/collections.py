"""Chart and library collections as JSON documents, one folder per run.

``root/<run>/top_<kind>_<range>.json`` holds a ranked chart and
``root/<run>/saved_tracks_<page>.json`` a page of the saved library. Each is an
object whose list ``items`` holds the entries in order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.session import many_folders
from playledger.sources.landing import RunAlreadyLanded
from playledger.sources.store import has_folder, write_documents

log = logging.getLogger(__name__)

_NAMED = "id: string, name: string"
ITEM_SCHEMA = (f"struct<{_NAMED}, album: struct<name: string>, artists: array<struct<{_NAMED}>>, added_at: string, "
               f"track: struct<{_NAMED}, album: struct<name: string>, artists: array<struct<{_NAMED}>>>>")


def collection_documents(top_lists: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """One JSON document per chart and library page: run_id, document (its file name), value."""
    body = F.to_json(F.struct(F.coalesce("items", F.array()).alias("items"))).alias("value")
    charts = top_lists.select("run_id", F.format_string("top_%s_%s.json", "kind", "time_range").alias("document"), body)
    saved = saved_pages.select("run_id", F.format_string("saved_tracks_%04d.json", "page").alias("document"), body)
    return charts.unionByName(saved)


def land_collections(spark: SparkSession, documents: DataFrame, root: str) -> None:
    """Write the documents of new runs; a run that ``root`` already has is refused."""
    taken = documents.select("run_id").distinct().where(has_folder(spark, root, "run_id")).orderBy("run_id").collect()
    if taken:
        raise RunAlreadyLanded([r["run_id"] for r in taken], root)
    write_documents(documents.select(F.col("run_id").alias("folder"), F.col("document").alias("name"), "value"), root)


def _path_part(depth: int):
    """The part of a file's path ``depth`` from its end, with its escapes decoded."""
    part = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -depth)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def read_collections(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every landed document; what a document lacks is NULL.

    Columns: run_id, document, idx (0-based), title, album, artist (of a track,
    the first credited), ext_track_id, ext_artist_id, added_at. A run with an
    unreadable document yields no rows and is logged by name.
    """
    with many_folders(spark):
        files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    docs = files.select(
        _path_part(2).alias("run_id"), _path_part(1).alias("document"),
        F.from_json("value", f"items array<{ITEM_SCHEMA}>, _unparsed string",
                    {"columnNameOfCorruptRecord": "_unparsed"}).alias("d"))
    unreadable = F.col("d._unparsed").isNotNull() | F.col("d.items").isNull()
    failed = docs.where(unreadable).select("run_id", "document").collect()
    for row in failed:
        log.error("collection run %s failed: %s is unreadable", row["run_id"], row["document"])
    if failed:
        docs = docs.where(~F.col("run_id").isin(sorted({row["run_id"] for row in failed})))
    rows = docs.select("run_id", "document", F.posexplode("d.items").alias("idx", "item"))
    # A library page wraps each track; a chart lists tracks or artists themselves.
    saved, artists = F.col("document").startswith("saved_tracks_"), F.col("document").startswith("top_artists_")
    track = F.when(saved, F.col("item.track")).when(~artists, F.struct("item.id", "item.name", "item.album", "item.artists"))
    rows = rows.withColumn("track", track)
    artist = F.when(artists, F.struct("item.id", "item.name")).otherwise(F.get("track.artists", F.lit(0)))
    return rows.withColumn("artist", artist).select(
        "run_id", "document", "idx", F.col("track.name").alias("title"), F.col("track.album.name").alias("album"),
        F.col("artist.name").alias("artist"), F.col("track.id").alias("ext_track_id"),
        F.col("artist.id").alias("ext_artist_id"), "item.added_at")
