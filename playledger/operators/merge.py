"""Keyed merges of clean rows into the model, with per-column survivorship.

Every merge is set-based: reduce the batch to one row per business key with
ordered aggregates (``min_by``/``max_by`` on the arrival order, filtered to
non-blank values where the policy asks), outer-join it to the current table
once, and resolve each column by its policy:

==============  ================  ======================  =====================
attribute       play loads        bulk (backfill) load    chart loads
==============  ================  ======================  =====================
name            first seen        first row               first seen
artist mbid     first non-blank   first row, even blank   untouched
album           first non-blank   first row, even blank   first non-blank
external ids    untouched         untouched               last non-null
==============  ================  ======================  =====================

Artist key = lower(name); track key = (lower(title), artist). Ordered
aggregates combine map-side, so an artist holding a large share of the rows
never lands whole in one task.

New members get ``artist_id``/``track_id`` = (largest existing id) + (arrival
sequence of the member's first row in the batch): distinct, deterministic for
the same input, and no global sort is needed. Existing ids never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.functions.keys import blank_to_null, business_key, first_nonblank
from playledger.functions.time import calendar_parts, epoch_to_ts
from playledger.model import Model, conform, empty_model
from playledger.operators.sequence import gathered, with_arrival_seq
from playledger.operators.texts import CodedPlays, coded_plays
from playledger.session import materialize


def keyed(rows: DataFrame, track: str = "track", artist: str = "artist") -> DataFrame:
    """Add ``akey`` (lower artist) and ``tkey`` (lower title)."""
    return rows.withColumn("akey", business_key(artist)).withColumn("tkey", business_key(track))


def max_id(df: DataFrame, col: str) -> int:
    """Largest id of a table (0 when empty); one scalar reaches the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v or 0)


def first_nonblank_by(value: str, order: str) -> Column:
    """The value with the smallest order among non-blank values (NULL if none)."""
    return F.min_by(F.col(value), F.when(blank_to_null(F.col(value)).isNotNull(), F.col(order)))


def last_nonnull_by(value: str, order: str) -> Column:
    """The value with the largest order among non-NULL values."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


# --- bulk (backfill) load -------------------------------------------------

def first_rows(clean: DataFrame) -> DataFrame:
    """First clean row per artist key and per track key, blanks kept.

    Columns: level ('artist' or 'track'), name, artist (the artist key for
    tracks), mbid (artists), album (tracks).
    """
    k = keyed(clean)
    a = k.groupBy("akey").agg(F.min_by(F.struct("artist", "artist_mbid"), "seq").alias("f"))
    t = k.groupBy("tkey", "akey").agg(F.min_by(F.struct("track", "album"), "seq").alias("f"))
    none = F.lit(None).cast("string")
    return (a.select(F.lit("artist").alias("level"), F.col("f.artist").alias("name"), none.alias("artist"),
                     F.col("f.artist_mbid").alias("mbid"), none.alias("album"))
            .unionByName(t.select(F.lit("track").alias("level"), F.col("f.track").alias("name"),
                                  F.col("akey").alias("artist"), none.alias("mbid"),
                                  F.col("f.album").alias("album"))))


def hour_id_of(uts) -> Column:
    """Hour surrogate key: whole hours since the epoch (unique per date and hour)."""
    u = F.col(uts) if isinstance(uts, str) else uts
    return F.floor(u / F.lit(3600)).cast("bigint")


def hours_from_ids(hour_ids: DataFrame) -> DataFrame:
    """Hour dimension rows for a DataFrame of ``hour_id`` values."""
    ts = epoch_to_ts(F.col("hour_id") * 3600)
    parts = calendar_parts(ts)
    return hour_ids.select("hour_id", *[c.alias(k) for k, c in parts.items()])


def observed_hours(clean: DataFrame) -> DataFrame:
    """One hour row per distinct (date, hour) of the plays; not a dense calendar."""
    return hours_from_ids(clean.select(hour_id_of("uts").alias("hour_id")).distinct())


def _ids_by_first_row(df: DataFrame, first: str) -> DataFrame:
    """Add ``_id`` from each member's first-row order ``first``.

    A numeric order is the id itself. A (run_id, page, pos) struct is ranked
    among the members only (dense ids by first appearance), which is far
    smaller than ranking every record.
    """
    if not isinstance(df.schema[first].dataType, StructType):
        return df.withColumn("_id", F.col(first).cast("bigint"))
    flat = df.select("*", F.col(f"{first}.run_id").alias("_r"), F.col(f"{first}.page").alias("_p"),
                     F.col(f"{first}.pos").alias("_q"))
    return with_arrival_seq(flat, ["_r"], "_p", "_q").withColumnRenamed("seq", "_id").drop("_r", "_p", "_q")


def backfill_model(clean: DataFrame | CodedPlays) -> Model:
    """Whole-history load into an empty model with insert-only dimensions.

    Each key's first row (in ``seq`` order) supplies its name and mbid or
    album, blanks included. Plays are the distinct (uts, track) pairs, so case
    variants of a title at one second collapse. Ids follow the members' first
    appearance.
    """
    plays = clean if isinstance(clean, CodedPlays) else coded_plays(clean)
    return backfill_missing(empty_model(plays.rows.sparkSession), plays)


def missing_artists(artist: DataFrame, clean: DataFrame) -> DataFrame:
    """New artist rows, with ``akey``, for the keys that ``artist`` lacks, numbered on from its largest id."""
    first = keyed(clean).groupBy("akey").agg(F.min_by(F.struct("artist", "artist_mbid"), "seq").alias("f"),
                                             F.min("seq").alias("_first"))
    new = first.join(artist.select(business_key("name").alias("akey")), "akey", "left_anti")
    return _ids_by_first_row(new, "_first").select(
        (F.col("_id") + max_id(artist, "artist_id")).alias("artist_id"), F.col("f.artist").alias("name"),
        F.col("f.artist_mbid").alias("mbid"), F.lit(None).cast("string").alias("ext_artist_id"), "akey")


def backfill_missing(m: Model, clean: CodedPlays) -> Model:
    """What a whole-history load adds to a model that holds all, some or none of it.

    Stored members keep their ids and values. The result has only new rows; their ids
    follow the stored ones. Members come from the different texts, each with its first row.
    """
    k = keyed(clean.texts)
    artist = materialize(missing_artists(m.artist, clean.texts), "artists")
    stored = m.artist.select(business_key("name").alias("akey"), "artist_id")
    ids = stored.unionByName(artist.select("akey", "artist_id"))
    stored_tracks = m.track.select(business_key("name").alias("tkey"), "artist_id", "track_id")
    first_t = (k.groupBy("tkey", "akey").agg(F.min_by(F.struct("track", "album"), "seq").alias("f"),
                                             F.min("seq").alias("_first"))
               .join(ids, "akey").join(stored_tracks, ["tkey", "artist_id"], "left_anti"))
    track = (_ids_by_first_row(first_t, "_first")
             .select((F.col("_id") + max_id(m.track, "track_id")).alias("track_id"), F.col("f.track").alias("name"),
                     F.col("f.album").alias("album"), "artist_id",
                     F.lit(None).cast("string").alias("ext_track_id"),
                     F.lit(False).alias("in_library"),
                     F.lit(None).cast("timestamp_ntz").alias("library_added_at"), "tkey"))
    track = materialize(track, "tracks")
    tracks = (stored_tracks.unionByName(track.select("tkey", "artist_id", "track_id")).join(ids, "artist_id")
              .select("tkey", "akey", "track_id"))
    ids_of_texts = materialize(k.select("text", "tkey", "akey").join(tracks, ["tkey", "akey"]).select("text", "track_id"), "text-ids")
    plays = (gathered(clean.rows.join(ids_of_texts, "text").select("uts", "track_id"), "uts", "track_id").distinct()
             .select("uts", "track_id", hour_id_of("uts").alias("hour_id"))
             .join(m.play.select("uts", "track_id"), ["uts", "track_id"], "left_anti"))
    hour = observed_hours(clean.rows).join(m.hour.select("hour_id"), "hour_id", "left_anti")
    return Model(artist=conform(artist, "artist"), track=conform(track, "track"),
                 hour=conform(hour, "hour"), play=conform(plays, "play"), chart=m.chart.limit(0))


def insert_new_keys(current_artist: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate artists whose key is absent from the current dimension.

    Existing rows are neither output nor enriched (bulk insert-only policy).
    """
    cur = current_artist.select(business_key("name").alias("akey"))
    return (candidates.withColumn("akey", business_key("name"))
            .join(cur, "akey", "left_anti").drop("akey"))


def last_write_wins(clean: DataFrame) -> DataFrame:
    """Retired policy: each artist key takes its last row's name and mbid, blanks included."""
    k = keyed(clean)
    return (k.groupBy("akey").agg(F.max_by(F.struct("artist", "artist_mbid"), "seq").alias("l"))
            .select(F.col("l.artist").alias("name"), F.col("l.artist_mbid").alias("mbid")))


# --- incremental (play) loads ---------------------------------------------

def reduce_artist_dim(artist: DataFrame) -> DataFrame:
    """One row per artist key: the row with the smallest id."""
    return (artist.groupBy(business_key("name").alias("akey"))
            .agg(F.min_by(F.struct(*artist.columns), "artist_id").alias("r"))
            .select("r.*"))


def upsert_artists(current: DataFrame, batch: DataFrame, order: str = "seq",
                   base_id: int | None = None) -> DataFrame:
    """Merge batch rows (artist, artist_mbid, ``order``) into the artist dimension.

    New keys are inserted with their first spelling; stored names never
    change; a blank stored mbid is filled by the first non-blank batch mbid.
    Blank mbids are stored as NULL.
    """
    base = max_id(current, "artist_id") if base_id is None else base_id
    b = (batch.withColumn("akey", business_key("artist")).groupBy("akey")
         .agg(F.min_by("artist", order).alias("b_name"),
              first_nonblank_by("artist_mbid", order).alias("b_mbid"),
              F.min(order).alias("b_seq")))
    cur = current.withColumn("akey", business_key("name"))
    j = cur.join(b, "akey", "full")
    return j.select(
        F.coalesce(F.col("artist_id"), (F.lit(base) + F.col("b_seq"))).cast("bigint").alias("artist_id"),
        F.coalesce(F.col("name"), F.col("b_name")).alias("name"),
        first_nonblank(F.col("mbid"), F.col("b_mbid")).alias("mbid"),
        F.col("ext_artist_id"),
    )


def upsert_tracks(current: DataFrame, artist: DataFrame, batch: DataFrame, order: str = "seq",
                  base_id: int | None = None) -> DataFrame:
    """Merge batch rows (track, artist, album, ``order``) into the track dimension.

    The key is (lower title, artist id) with the artist resolved by its key in
    the (already merged) artist dimension. First spelling stays; a blank
    stored album is filled by the first non-blank batch album.
    """
    base = max_id(current, "track_id") if base_id is None else base_id
    ids = reduce_artist_dim(artist).select(business_key("name").alias("akey"), "artist_id")
    b = (keyed(batch).groupBy("tkey", "akey")
         .agg(F.min_by("track", order).alias("b_name"),
              first_nonblank_by("album", order).alias("b_album"),
              F.min(order).alias("b_seq"))
         .join(ids, "akey"))
    cur = current.withColumn("tkey", business_key("name"))
    j = cur.join(b.drop("akey"), ["tkey", "artist_id"], "full")
    return j.select(
        F.coalesce(F.col("track_id"), (F.lit(base) + F.col("b_seq"))).cast("bigint").alias("track_id"),
        F.coalesce(F.col("name"), F.col("b_name")).alias("name"),
        first_nonblank(F.col("album"), F.col("b_album")).alias("album"),
        "artist_id",
        F.col("ext_track_id"),
        F.when(F.col("track_id").isNull(), F.lit(False)).otherwise(F.col("in_library")).alias("in_library"),
        F.col("library_added_at"),
    )


def resolve_plays(batch: CodedPlays, artist: DataFrame, track: DataFrame, hour: DataFrame) -> DataFrame:
    """The batch's plays with their track and hour ids (case-insensitive name keys).

    Only the different texts meet the names. Rows whose keys do not resolve are dropped.
    """
    ids = reduce_artist_dim(artist).select(business_key("name").alias("akey"), "artist_id")
    tids = (track.groupBy(business_key("name").alias("tkey"), "artist_id")
            .agg(F.min("track_id").alias("track_id")))
    texts = materialize(keyed(batch.texts).select("text", "tkey", "akey").join(ids, "akey")
                        .join(tids, ["tkey", "artist_id"]).select("text", "track_id"), "text-ids")
    parts = calendar_parts(epoch_to_ts("uts"))
    return (gathered(batch.rows.join(texts, "text").select("uts", "track_id"), "uts", "track_id").distinct()
            .withColumn("date", parts["date"]).withColumn("hour", parts["hour"])
            .join(hour.select("date", "hour", "hour_id"), ["date", "hour"], "left")
            .select("uts", "track_id", "hour_id"))


def plays_near(fact: DataFrame, plays: DataFrame) -> DataFrame:
    """The parts of the play fact around the epochs of ``plays``.

    For each year with plays that is the range from the first to the last of them. A single
    far-off epoch thus opens its own year and no more.
    """
    ranges = (plays.groupBy(F.year(epoch_to_ts("uts")).alias("year"))
              .agg(F.min("uts").alias("first"), F.max("uts").alias("last")).collect())
    near = F.lit(False)
    for r in ranges:
        within = F.col("uts").between(r["first"], r["last"])
        # A stored fact is partitioned by year.
        near |= (F.col("year") == r["year"]) & within if "year" in fact.columns else within
    return fact.where(near)


def append_plays(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows of ``resolved`` whose (uts, track_id) is not in the fact yet, each once."""
    key = ["uts", "track_id"]
    # The join has brought equal keys together, so that its result moves no more.
    return (gathered(resolved.select(*key, "hour_id"), *key)
            .join(plays_near(fact, resolved).select(*key), key, "left_anti").dropDuplicates(key))


def track_keys(m: Model) -> DataFrame:
    """The tracks of a model with the keys of their names: track_id, tkey, akey."""
    artist = m.artist.select("artist_id", business_key("name").alias("akey"))
    tracks = m.track.select("track_id", "artist_id", business_key("name").alias("tkey"))
    return tracks.join(artist, "artist_id").select("track_id", "tkey", "akey")


def missing_plays(m: Model, plays: DataFrame) -> DataFrame:
    """Those of ``plays`` (uts, tkey, akey and more) that the model lacks.

    Their names are looked up among the members, so the model's plays are compared as numbers.
    """
    found = materialize(plays.join(track_keys(m), ["tkey", "akey"], "left"), "looked-up")
    key = ["uts", "track_id"]
    return found.join(plays_near(m.play, found).select(*key), key, "left_anti").drop("track_id")


def play_changes(m: Model, batch: DataFrame) -> Model:
    """What a batch of clean play rows changes: the members it names, as merged, and its new hours and plays.

    Only members that the batch names are read into the merge and stored again, so the work
    and the rows written follow the batch, not the model. The tables are computed once.
    """
    plays = coded_plays(batch)
    named = keyed(plays.texts).select("tkey", "akey").distinct()
    current = m.artist.withColumn("akey", business_key("name")).join(named, "akey", "left_semi").drop("akey")
    base = max_id(m.artist, "artist_id")
    artist = materialize(conform(upsert_artists(current, plays.texts, base_id=base), "artist"), "artists")
    ids = artist.select(business_key("name").alias("akey"), "artist_id")
    current = (m.track.withColumn("tkey", business_key("name"))
               .join(named.join(ids, "akey"), ["tkey", "artist_id"], "left_semi").drop("tkey"))
    base = max_id(m.track, "track_id")
    track = materialize(conform(upsert_tracks(current, artist, plays.texts, base_id=base), "track"), "tracks")
    hour = materialize(conform(observed_hours(plays.rows).join(m.hour, ["date", "hour"], "left_anti"), "hour"), "hours")
    resolved = materialize(resolve_plays(plays, artist, track, m.hour.unionByName(hour)), "resolved-plays")
    play = materialize(conform(append_plays(m.play, resolved), "play"), "new-plays")
    return Model(artist=artist, track=track, hour=hour, play=play, chart=m.chart.limit(0))


def with_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """A dimension with its changed rows in place of the old ones."""
    return rows.join(changes.select(key), key, "left_anti").select(*changes.columns).unionByName(changes)


def merge_play_batch(m: Model, batch: DataFrame) -> tuple[Model, DataFrame]:
    """Merge one batch of clean play rows; returns (the merged model, new play rows)."""
    new = play_changes(m, batch)
    return m.with_(artist=with_changes(m.artist, new.artist, "artist_id"),
                   track=with_changes(m.track, new.track, "track_id"), hour=m.hour.unionByName(new.hour),
                   play=m.play.unionByName(new.play, allowMissingColumns=True)), new.play
