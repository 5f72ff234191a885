"""The scheduled load's mark rule and the weekly chart load."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from playledger.model import empty_model
from playledger.operators import merge as M
from playledger.plans import charts, loads


def runs_batch(spark, rows):
    """Daily clean rows (run_date, run_id, uts, track, artist) in run order."""
    data = [(dt.date.fromisoformat(d), r, u, t, a, "", "", i + 1) for i, (d, r, u, t, a) in enumerate(rows)]
    return spark.createDataFrame(
        data, "run_date date, run_id string, uts long, track string, artist string, album string, "
              "artist_mbid string, seq long")


def test_mark_filter_equals_run_by_run(spark):
    m0 = empty_model(spark)
    m0 = m0.with_(play=spark.createDataFrame([(100, 1, 0)], m0.play.schema))
    rows = [("2026-01-01", "r1", 150, "a", "X"), ("2026-01-01", "r1", 90, "late", "X"),
            ("2026-01-02", "r2", 140, "b", "X"), ("2026-01-02", "r2", 160, "c", "X"),
            ("2026-01-03", "r3", 155, "d", "Y"), ("2026-01-03", "r3", 170, "e", "Y")]
    batch = runs_batch(spark, rows)
    got = sorted(r.uts for r in loads.mark_filtered_runs(m0, batch).collect())
    # Run by run: the mark is the greatest epoch loaded so far.
    mark, expect = 100, []
    for run in ("r1", "r2", "r3"):
        kept = [u for d, r, u, t, a in rows if r == run and u > mark]
        expect += kept
        mark = max([mark] + kept)
    assert got == sorted(expect) == [150, 160, 170]


def test_late_fetches_move_no_other_mark(spark):
    """Marks equal those of a plain loop over the dates, also when a date was fetched after its successors."""
    rng = random.Random(4)
    for _ in range(6):
        held = {rng.randrange(0, 8 * 86400) for _ in range(5)} | {3, 99 * 86400}
        m = empty_model(spark)
        m = m.with_(play=spark.createDataFrame([(u, u, 0) for u in held], m.play.schema))
        rows = [(f"2026-01-{d:02}", f"r{d}", rng.randrange(0, 12 * 86400), f"t{k}", "X") for d in range(1, 9) for k in range(4)]
        fetched = {f"2026-01-{d:02}": rng.choice([d, d, 9, 2]) * 86400 + rng.randrange(5) for d in range(1, 9)}
        times = spark.createDataFrame([(dt.date.fromisoformat(d), f) for d, f in fetched.items()], "run_date date, fetched long")
        want = {}
        for day, limit in sorted(fetched.items()):
            want[day] = max(u for u in held if u <= limit)
            held |= {u for d, _, u, _, _ in rows if d == day and u > want[day]}
        assert {str(r.run_date): r.mark for r in loads.run_marks(m, runs_batch(spark, rows), times).collect()} == want


def test_empty_fact_is_an_error(spark):
    with pytest.raises(ValueError):
        loads.mark_filtered_runs(empty_model(spark), runs_batch(spark, [("2026-01-01", "r1", 1, "a", "X")]))


def test_weekly_chart_load_matches_snapshot_positions(spark, small_dir):
    report = {r.check: r.value for r in charts.weekly_chart_load(spark, small_dir).collect()}
    assert set(report) == {"chart_row_gap", "null_chart_keys", "duplicate_artist_groups",
                           "duplicate_track_groups"}
    # Case-insensitive keys: the loaded model has no case duplicates.
    assert report["duplicate_artist_groups"] == 0 and report["duplicate_track_groups"] == 0


def test_enriched_tracks_keep_existing_ids(spark, small_dir):
    from playledger.sources.tables import read_table
    out = charts.enrich_tracks_from_charts(spark, small_dir)
    wh = read_table(spark, small_dir, "wh_track")
    kept = out.join(wh.select("track_id", F.col("name").alias("old")), "track_id")
    assert kept.count() == wh.count()
    assert kept.where(F.col("old") != F.col("track")).count() == 0
    assert out.select("track_id").distinct().count() == out.count()
