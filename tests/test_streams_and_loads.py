"""Landing, streaming and load laws: round trips, restarts and batch equivalence."""

import tempfile

import pytest
from pyspark.sql import functions as F

from playledger.operators import merge as M
from playledger.plans import charts, loads
from playledger.sources.landing import RunAlreadyLanded, land_pages, read_landed
from playledger.sources.store import ModelStore
from playledger.sources.tables import read_table
from playledger.streaming import jobs as J
from tests.helpers import bag


def test_landing_round_trip_and_refusal(spark, small_dir):
    pages = read_table(spark, small_dir, "daily_pages")
    root = tempfile.mkdtemp(prefix="landing-test-", dir="/tmp") + "/area"
    land_pages(pages, root)
    back = read_landed(spark, root).select("run_id", "page", "body")
    assert bag(back.collect()) == bag(pages.select("run_id", "page", "body").distinct().collect())
    with pytest.raises(RunAlreadyLanded):
        land_pages(pages.limit(1), root)
    again = loads.land_raw_pages(spark, small_dir)
    assert bag(again.collect()) == bag(back.collect())


def test_chart_stream_equals_batch(spark, small_dir):
    streamed = J.stream_chart_runs(spark, small_dir, stages=2)
    batch = charts.append_chart_snapshot(spark, small_dir)
    assert bag(streamed.collect()) == bag(batch.collect())


def test_play_stream_equals_one_batch_and_restarts(spark, odd_dir):
    two = J.stream_play_runs(spark, odd_dir, stages=2).collect()
    three = J.stream_play_runs(spark, odd_dir, stages=3).collect()
    m = M.backfill_model(loads.archive_clean(spark, odd_dir))
    merged, _ = M.merge_play_batch(m, loads.daily_batch(read_table(spark, odd_dir, "daily_pages")))
    one = loads.play_rows(merged).select(
        "uts", "artist", "track", M.blank_to_null(F.col("album")).alias("album"),
        M.blank_to_null(F.col("artist_mbid")).alias("artist_mbid")).collect()
    assert bag(two) == bag(three) == bag(one)
    keys = [(r.uts, r.artist.lower(), r.track.lower()) for r in one]
    assert len(keys) == len(set(keys))


def test_monthly_stream_counts_match_plays(spark, small_dir):
    counts = J.stream_monthly_artist_counts(spark, small_dir, stages=2)
    plays = J.stream_play_runs(spark, small_dir, stages=1)
    total = counts.agg(F.sum("plays")).first()[0]
    assert total == plays.count()
    assert counts.groupBy("year", "month", "artist_key").count().where("count > 1").count() == 0


def test_restart_after_stop_equals_single_load(spark, small_dir):
    root = tempfile.mkdtemp(prefix="restart-test-", dir="/tmp") + "/model"
    restarted = loads.restart_play_load_after_stop(spark, small_dir, root).collect()
    pairs = [(r.uts, r.track.lower(), r.artist.lower()) for r in restarted]
    assert len(pairs) == len(set(pairs))
    m = M.backfill_model(loads.archive_clean(spark, small_dir))
    run = loads.first_run_with_plays(read_table(spark, small_dir, "daily_pages"))
    once, _ = M.merge_play_batch(m, run)
    expect = loads.play_rows(once).select("uts", "artist", "track").collect()
    assert bag(restarted) == bag(expect)
    # A second replay changes nothing.
    store = ModelStore(spark, root)
    loads.replay_run(store, run)
    again = loads.play_rows(store.read()).select("uts", "artist", "track").collect()
    assert bag(again) == bag(expect)
