"""Repair fills only blanks, from the oldest non-blank raw value, and is idempotent."""

from pyspark.sql import functions as F

from playledger.model import empty_model
from playledger.operators import repair as R


def test_oldest_value_fills_blank_only(spark):
    recs = spark.createDataFrame([
        ("Echo", "b", "Song", "AlB", 20, ("archive", 1)),
        ("Echo", "a", "Song", "AlA", 10, ("daily", 1)),
        ("Echo", "", "Song", "", 5, ("archive", 0)),
        ("Nova", "n", "Hit", "H", 30, ("archive", 2)),
    ], "artist string, artist_mbid string, title string, album string, uts long, ord struct<s string, i int>")
    cands = R.recovery_candidates(recs)
    got = sorted((r.level, r.artist, r.track, r.value) for r in cands.collect())
    assert got == [("artist", "Echo", None, "a"), ("artist", "Nova", None, "n"),
                   ("track", "Echo", "Song", "AlA"), ("track", "Nova", "Hit", "H")]
    m = empty_model(spark)
    artist = spark.createDataFrame([(1, "Echo", "", None), (2, "Nova", "keep", None)], m.artist.schema)
    track = spark.createDataFrame([(10, "Song", None, 1, None, False, None)], m.track.schema)
    plan = R.repair_plan(artist, track, cands)
    after = {(r.level, r.id): r.value_after for r in plan.collect()}
    assert after == {("artist", 1): "a", ("artist", 2): "keep", ("track", 10): "AlA"}
    a2, t2 = R.apply_repairs(artist, track, plan)
    plan2 = R.repair_plan(a2, t2, cands)
    assert plan2.where(F.coalesce(F.col("value_before"), F.lit("")) != F.col("value_after")).count() == 0
