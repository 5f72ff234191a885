"""Checks are zero on a clean model and non-zero on corrupted input; all are reported."""

import datetime as dt

import pytest

from playledger.model import empty_model
from playledger.operators import quality as Q


def model(spark, artists, tracks, plays, chart=()):
    m = empty_model(spark)
    return m.with_(artist=spark.createDataFrame(artists, m.artist.schema),
                   track=spark.createDataFrame(tracks, m.track.schema),
                   play=spark.createDataFrame(plays, m.play.schema),
                   chart=spark.createDataFrame(list(chart), m.chart.schema))


def clean(spark, uts):
    return spark.createDataFrame([(u,) for u in uts], "uts long")


def test_clean_model_passes(spark):
    m = model(spark, [(1, "Echo", None, None)], [(10, "Song", None, 1, None, False, None)], [(100, 10, 0)])
    rep = Q.run_checks(Q.play_checks(clean(spark, [100]), m, dt.datetime(2026, 7, 1)))
    assert all(r.passed for r in rep.collect())
    assert Q.enforce(rep)


def test_corrupted_model_fails_naming_every_check(spark):
    m = model(spark,
              [(1, "Echo", None, None), (2, "ECHO", None, None)],
              [(10, "Song", None, 1, None, False, None), (11, "SONG", None, 1, None, None, None)],
              [(100, 10, None), (99999999999, 11, 5)],
              [(dt.date(2026, 1, 5), "short_term", "artist", 1, None, None)])
    rep = Q.run_checks(Q.play_checks(clean(spark, [100, 200, 200]), m, dt.datetime(2026, 7, 1)))
    values = {r.check: r.value for r in rep.collect()}
    assert values == {"unloaded_clean_plays": 2, "null_play_keys": 1, "future_plays": 1,
                      "duplicate_artist_groups": 1, "duplicate_track_groups": 1}
    with pytest.raises(Q.AuditFailure) as e:
        Q.enforce(rep)
    assert set(e.value.failed) == set(values)
    assert Q.null_chart_keys(m.chart).first().value == 1
    viol = {r.rule: r.violations for r in Q.constraint_violations(m).collect()}
    assert viol["null_library_flag"] == 1 and viol["play_orphan_hour"] == 1


def test_chart_row_gap_may_be_negative(spark):
    m = model(spark, [], [], [], [(dt.date(2026, 1, 5), "short_term", "artist", p, None, 1) for p in (1, 2, 3)])
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    r = Q.chart_row_gap(rows, m.chart, dt.date(2026, 1, 5)).first()
    assert r.value == -1


def test_every_constraint_rule_fires(spark):
    d = dt.date(2026, 1, 5)
    m = model(spark,
              [(1, "Echo", None, None)],
              [(10, "Song", None, 1, None, False, None), (11, "Lost", None, 9, None, None, None)],
              [(100, 10, 0), (100, 10, 0), (101, 99, 0), (102, 10, 7)],
              [(d, "short_term", "track", 1, 12, None), (d, "short_term", "track", 1, 10, None),
               (d, "short_term", "artist", 2, None, 8)])
    m = m.with_(hour=spark.createDataFrame([(0, d, 1, 2026, 1, 5, 0), (1, d, 1, 2026, 1, 5, 0)], m.hour.schema))
    viol = {r.rule: r.violations for r in Q.constraint_violations(m).collect()}
    assert viol == {"track_orphan_artist": 1, "play_orphan_track": 1, "play_orphan_hour": 1,
                    "chart_orphan_track": 1, "chart_orphan_artist": 1, "play_repeated_key": 1,
                    "chart_repeated_key": 1, "hour_repeated_key": 1, "null_library_flag": 1}
