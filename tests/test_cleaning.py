"""Cleaning play pages: list or lone-object tracks, undated records, dedup, blanks."""

import datetime as dt

from playledger.operators import normalize as N
from tests.helpers import archive_rows, page_body, pages_df, record


def clean_pages(spark, bodies):
    rows = [("2026-01-02-000", "2026-01-02", i + 1, b) for i, b in enumerate(bodies)]
    return N.clean_daily(pages_df(spark, rows)).orderBy("page", "pos").collect()


def test_lone_object_is_one_record(spark):
    out = clean_pages(spark, [page_body(record("A", 1600000000))])
    assert [(r.track, r.uts) for r in out] == [("A", 1600000000)]


def test_list_of_two_is_two_records(spark):
    out = clean_pages(spark, [page_body([record("A", 1600000000), record("B", 1600000100)])])
    assert sorted(r.track for r in out) == ["A", "B"]


def test_now_playing_is_dropped(spark):
    out = clean_pages(spark, [page_body([record("Now", None, now_playing=True), record("A", 1600000000)])])
    assert [r.track for r in out] == ["A"]


def test_same_title_same_second_once(spark):
    out = clean_pages(spark, [page_body([record("A", 1600000000), record("A", 1600000000)])])
    assert len(out) == 1


def test_same_title_two_seconds_twice(spark):
    out = clean_pages(spark, [page_body([record("A", 1600000000), record("A", 1600000001)])])
    assert len(out) == 2


def test_missing_album_everywhere_becomes_blank(spark):
    out = clean_pages(spark, [page_body([record("A", 1600000000, album=None)])])
    assert out[0].album == ""


def test_only_now_playing_gives_nothing(spark):
    assert clean_pages(spark, [page_body(record("Now", None, now_playing=True))]) == []


def test_epoch_is_utc_wall_clock(spark):
    out = clean_pages(spark, [page_body(record("A", 1603188238))])
    assert out[0].played_at == dt.datetime(2020, 10, 20, 10, 3, 58)


def test_empty_track_list_and_unreadable_run(spark):
    good = page_body([])
    bad = page_body([record("A", 1600000000)])[:-5]  # truncated on purpose
    rows = [("r1", "2026-01-01", 1, good), ("r2", "2026-01-02", 1, bad),
            ("r2", "2026-01-02", 2, page_body(record("B", 1600000001)))]
    pages = pages_df(spark, rows)
    assert N.clean_daily(pages).count() == 0
    assert [r.run_id for r in N.failed_runs(pages).collect()] == ["r2"]


def test_second_artist_same_title_and_second_is_dropped(spark):
    out = clean_pages(spark, [page_body([record("A", 1600000000, artist="X"),
                                         record("A", 1600000000, artist="Y")])])
    assert [(r.track, r.artist) for r in out] == [("A", "X")]


def test_case_variants_of_title_both_kept(spark):
    out = clean_pages(spark, [page_body([record("Echo", 1600000000), record("ECHO", 1600000000)])])
    assert sorted(r.track for r in out) == ["ECHO", "Echo"]


def test_page_stored_twice_counts_once(spark):
    b = page_body([record("A", 1600000000)])
    rows = [("r1", "2026-01-01", 1, b), ("r1", "2026-01-01", 1, b)]
    assert N.clean_daily(pages_df(spark, rows)).count() == 1


def test_archive_junk_epochs_and_seq(spark):
    rows = [
        ("b1", 1, 0, "Now", "X", None, "", ""),
        ("b1", 1, 1, "A", "X", "1600000000", "al", ""),
        ("b1", 1, 2, "B", "X", "1.6e9", "", ""),
        ("b1", 1, 3, "C", "X", "253402300800", "", ""),
        ("b1", 2, 0, "A", "Y", "1600000000", "", ""),   # page shift repeat: dropped
        ("b1", 2, 1, None, "Z", "00001600000005", None, None),
    ]
    out = N.clean_archive(archive_rows(spark, rows)).orderBy("seq").collect()
    assert [(r.track, r.artist, r.uts, r.seq) for r in out] == [
        ("A", "X", 1600000000, 2), ("", "Z", 1600000005, 6)]
    assert out[1].album == "" and out[1].artist_mbid == ""


def test_texts_left_out_do_not_move_with_the_records(spark):
    rows = archive_rows(spark, [("r", 1, 1, "Song", "Ann", "1603188238", "One", "m"), ("r", 1, 0, "Song", "Bob", "1603188238", "Two", "n")])
    out = N.clean_archive(rows, with_seq=False, texts=["track", "artist"])
    assert [(r.track, r.artist, r.uts) for r in out.collect()] == [("Song", "Bob", 1603188238)]
    grouped = [x for x in out._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in x]
    assert grouped and not any("album" in x or "mbid" in x for x in grouped)
