"""Merge policies: first spelling, first non-blank, last non-null, replays and split batches."""

from pyspark.sql import functions as F

from playledger.model import empty_model
from playledger.operators import charts as C
from playledger.operators import merge as M
from playledger.operators import normalize as N
from tests.helpers import archive_rows


def batch(spark, rows):
    """Clean play rows (track, artist, album, artist_mbid, uts, seq)."""
    return spark.createDataFrame(rows, "track string, artist string, album string, artist_mbid string, "
                                       "uts long, seq long")


def test_incremental_keeps_first_nonblank_mbid(spark):
    b = batch(spark, [("t", "Echo", "", "", 10, 1), ("t", "ECHO", "", "a", 11, 2), ("t", "echo", "", "b", 12, 3)])
    m = empty_model(spark)
    a = M.upsert_artists(m.artist, b).collect()
    assert [(r.name, r.mbid) for r in a] == [("Echo", "a")]


def test_backfill_keeps_first_row_even_blank(spark):
    rows = [("b", 1, 0, "t", "Echo", "10", "", ""), ("b", 1, 1, "u", "ECHO", "11", "", "a"),
            ("b", 1, 2, "v", "echo", "12", "", "b")]
    m = M.backfill_model(N.clean_archive(archive_rows(spark, rows)))
    assert [(r.name, r.mbid) for r in m.artist.collect()] == [("Echo", "")]
    assert m.track.count() == 3 and m.play.count() == 3


def test_case_variants_of_title_collapse_to_one_fact(spark):
    rows = [("b", 1, 0, "Echo", "X", "10", "", ""), ("b", 1, 1, "ECHO", "X", "10", "", "")]
    clean = N.clean_archive(archive_rows(spark, rows))
    assert clean.count() == 2
    m = M.backfill_model(clean)
    assert m.track.count() == 1 and m.play.count() == 1


def test_replay_and_split_batches(spark):
    rows = [("Song", "Echo", "", "", 100, 1), ("song", "ECHO", "Al", "m1", 101, 2),
            ("Other", "Nova", "", "", 102, 3), ("Song", "Echo", "", "m2", 100, 4)]
    b = batch(spark, rows)
    m0 = empty_model(spark)
    once, _ = M.merge_play_batch(m0, b)

    def snap(m):
        return (sorted((r.name, r.mbid) for r in m.artist.collect()),
                sorted((r.name, r.album) for r in m.track.collect()),
                sorted(r.uts for r in m.play.collect()))
    first = snap(once)
    twice, new = M.merge_play_batch(once, b)
    assert new.count() == 0 and snap(twice) == first
    m1, _ = M.merge_play_batch(m0, b.where(F.col("seq") <= 2))
    m2, _ = M.merge_play_batch(m1, b.where(F.col("seq") > 2))
    assert snap(m2) == first
    assert first[0] == [("Echo", "m1"), ("Nova", None)]


def test_chart_ids_last_nonnull_and_album_first_nonblank(spark):
    top = spark.createDataFrame([
        ("r1", "2026-01-05", "2026-01-05 07:00:00", "tracks", "short_term",
         [("x", "Song", ("",), [("ax", "Echo")]), ("y", "Other", ("A2", ), [])]),
        ("r2", "2026-01-12", "2026-01-12 07:00:00", "tracks", "short_term",
         [("y2", "SONG", ("A1",), [("ay", "ECHO")]), (None, "Song", ("A3",), [("az", "Echo")])]),
    ], "run_id string, collected_on string, fetched_at string, kind string, time_range string, "
       "items array<struct<id string, name string, album struct<name string>, "
       "artists array<struct<id string, name string>>>>")
    top = top.withColumn("collected_on", F.to_date("collected_on"))
    feed = C.chart_feed(top)
    m = empty_model(spark)
    artist = C.enrich_artists(m.artist, feed)
    track = C.enrich_tracks(m.track, artist, feed)
    assert [(r.name, r.ext_artist_id) for r in artist.collect()] == [("Echo", "az")]
    assert [(r.name, r.album, r.ext_track_id) for r in track.collect()] == [("Song", "A1", "y2")]
    pos = C.chart_positions(feed).where("kind = 'track'").orderBy("snapshot_date", "position").collect()
    assert [(p.position, p.track) for p in pos] == [(1, "Song"), (2, "Other"), (1, "SONG"), (2, "Song")]


def test_same_day_second_run_cannot_replace_positions(spark):
    top = spark.createDataFrame([
        ("r1", "artists", "short_term", [("a", "First", None, None)]),
        ("r2", "artists", "short_term", [("b", "Second", None, None)]),
    ], "run_id string, kind string, time_range string, items array<struct<id string, name string, "
       "album struct<name string>, artists array<struct<id string, name string>>>>")
    top = top.withColumn("collected_on", F.to_date(F.lit("2026-01-05"))).withColumn("fetched_at", F.current_timestamp())
    pos = C.chart_positions(C.chart_feed(top)).collect()
    assert [(p.position, p.artist) for p in pos] == [(1, "First")]


def test_library_removal_reverts_flag(spark):
    m = empty_model(spark)
    artist = spark.createDataFrame([(1, "Echo", None, None)], m.artist.schema)
    track = spark.createDataFrame([(10, "Song", None, 1, None, True, None), (11, "Gone", None, 1, None, True, None)],
                                  m.track.schema)
    saved = spark.createDataFrame([("song", "echo", None)], "tkey string, akey string, added_at timestamp_ntz")
    out = {r.name: (r.in_library, r.library_added_at) for r in C.sync_library(track, artist, saved).collect()}
    assert out == {"Song": (True, None), "Gone": (False, None)}


def test_assigned_ids_are_distinct_and_keep_existing(spark):
    m = empty_model(spark)
    cur = spark.createDataFrame([(5, "Old", None, None)], m.artist.schema)
    b = batch(spark, [("t", "New", "", "", 1, 1), ("t", "Other", "", "", 2, 2), ("t", "OLD", "", "", 3, 3)])
    ids = {r.name: r.artist_id for r in M.upsert_artists(cur, b).collect()}
    assert ids["Old"] == 5 and len(set(ids.values())) == 3 and min(ids["New"], ids["Other"]) > 5
