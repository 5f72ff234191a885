"""Rows that earlier loads could lose: odd page bodies, unlisted ranges, library ids, repeated writes."""

import datetime as dt

import pytest

from playledger.functions.time import epoch_status, parse_epoch
from playledger.operators import charts as C
from playledger.plans import consolidation
from playledger.sources import store
from playledger.sources.landing import RunAlreadyLanded, land_pages, read_landed

DAY = dt.date(2026, 1, 5)
LISTS = ("run_id string, collected_on date, fetched_at timestamp, kind string, time_range string, "
         "items array<struct<id: string, name: string, album: struct<name: string>, "
         "artists: array<struct<id: string, name: string>>>>")
SAVED = ("run_id string, collected_on date, page int, items array<struct<added_at: string, track: struct<"
         "id: string, name: string, artists: array<struct<name: string>>>>>")


def test_bodies_come_back_byte_for_byte(spark, tmp_path):
    bodies = ["a\nb", "a\n", "a\n\n", "", "\r\n", "plain"]
    rows = [("r1", DAY, i, b) for i, b in enumerate(bodies)]
    land_pages(spark.createDataFrame(rows, "run_id string, run_date date, page int, body string"), str(tmp_path / "l"))
    assert {r.page: r.body for r in read_landed(spark, str(tmp_path / "l")).collect()} == dict(enumerate(bodies))


def test_runs_land_under_any_name(spark, tmp_path):
    root, schema = str(tmp_path / "l"), "run_id string, run_date date, page int, body string"
    names = ["2026-01-05T06:00:00+00:00", "2026-01-05T06%3A00%3A00+00%3A00", "a b", "a+b", "A b", "x/../y", "ночь " * 40, "_r", ""]
    pages = spark.createDataFrame([(n, DAY, p, f"{i} {p}") for i, n in enumerate(names) for p in (1, 12)], schema)
    land_pages(pages, root)
    want = {(n, p): f"{i} {p}" for i, n in enumerate(names) for p in (1, 12)}
    assert {(r.run_id, r.page): r.body for r in read_landed(spark, root).collect()} == want
    assert [r.body for r in read_landed(spark, root, "a+b").orderBy("page").collect()] == ["3 1", "3 12"]
    assert read_landed(spark, root, "unknown").count() == 0
    assert {f.name for f in (tmp_path / "l").glob("*/*.json")} == {"1.json", "12.json"}
    offered = spark.createDataFrame([(n, DAY, 1, "other") for n in ("new", "a b", names[1])], schema)
    with pytest.raises(RunAlreadyLanded) as refused:
        land_pages(offered, root)
    assert refused.value.runs == [names[1], "a b"]
    assert {(r.run_id, r.page): r.body for r in read_landed(spark, root).collect()} == want


def test_epoch_takes_digits_only(spark):
    df = spark.createDataFrame([("1603188238\n",), ("1603188238",)], "t string")
    assert [tuple(r) for r in df.select(epoch_status("t"), parse_epoch("t")).collect()] == [
        ("not_integer", None), ("ok", 1603188238)]


def _track(id_, name, artist):
    return (id_, name, (None,), [(None, artist)])


def test_unlisted_ranges_keep_their_rows(spark):
    items = [_track("x", f"t{i}", "a") for i in range(3)]
    lists = spark.createDataFrame([("r", DAY, None, "tracks", r, items) for r in ("weekly", "short_term", "all")], LISTS)
    feed = C.chart_feed(lists).orderBy("ord").collect()
    assert [r.time_range for r in feed] == ["short_term"] * 3 + ["all"] * 3 + ["weekly"] * 3
    assert [r.ord for r in feed] == list(range(1, 10))


def test_last_track_id_may_come_from_the_library(spark):
    lists = spark.createDataFrame(
        [(r, DAY, None, "tracks", "short_term", [_track(i, n, "Ann")]) for r, i, n in
         (("r1", "one", "Song"), ("r2", None, "SONG"))], LISTS)
    saved = spark.createDataFrame([("r1", DAY, 1, [("2026-01-01T00:00:00Z", ("two", "song", [("Ann",)]))])], SAVED)
    artist = spark.createDataFrame([(1, "Ann", None, None)],
                                   "artist_id long, name string, mbid string, ext_artist_id string")
    track = spark.createDataFrame([], "track_id long, name string, album string, artist_id long, ext_track_id string, "
                                      "in_library boolean, library_added_at timestamp_ntz")
    out = C.enrich_tracks(track, artist, C.collection_feed(lists, saved)).collect()
    assert [(r.name, r.ext_track_id) for r in out] == [("Song", "two")]


def test_migration_refuses_a_store_in_use(spark, small_dir, tmp_path):
    root = str(tmp_path / "model")
    consolidation.case_insensitive_migration(spark, small_dir, root)
    plays = spark.read.parquet(f"{root}/play").count()
    with pytest.raises(FileExistsError):
        consolidation.case_insensitive_migration(spark, small_dir, root)
    assert spark.read.parquet(f"{root}/play").count() == plays


def test_many_runs_land_without_work_on_the_driver(spark, tmp_path, monkeypatch):
    calls = []
    seen = store._fs
    monkeypatch.setattr(store, "_fs", lambda *a: calls.append(a) or seen(*a))
    pages = spark.range(600).selectExpr("concat('r', id % 300) AS run_id", "date'2026-01-05' AS run_date",
                                        "CAST(id AS int) AS page", "concat('body ', id) AS body")
    land_pages(pages.unionByName(pages), str(tmp_path / "l"))  # each page twice
    assert {(r.run_id, r.page, r.body) for r in read_landed(spark, str(tmp_path / "l")).collect()} == {
        (f"r{i % 300}", i, f"body {i}") for i in range(600)}
    assert len(calls) < 20
