"""Sessions, fields of raw pages, resumed loads, stored changes and the warehouse that is carried on, on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.operators import merge as M
from playledger.operators import normalize as N
from playledger.plans import consolidation, history, loads
from playledger.plans.sqltext import duck_lower
from playledger.sources.fields import field_profile
from playledger.sources.store import ModelStore
from tests.helpers import archive_rows, bag, duck, pages_df

DAY = 86400


def test_sessions_cross_days_and_end_after_a_pause(spark):
    times = [0, 1800, 3601, 3601, DAY - 5, DAY + 10, 5 * DAY, 5 * DAY + 1801]
    plays = spark.createDataFrame([(u, f"t{i % 3}", "a") for i, u in enumerate(times)], "uts long, tkey string, akey string")
    rows = history.sessions(plays, 1800).orderBy("started_at").collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [((r.started_at - epoch).total_seconds(), (r.ended_at - epoch).total_seconds(), r.plays, r.tracks) for r in rows] == [
        (0, 1800, 2, 2), (3601, 3601, 2, 2), (DAY - 5, DAY + 10, 2, 2), (5 * DAY, 5 * DAY, 1, 1), (5 * DAY + 1801, 5 * DAY + 1801, 1, 1)]


def test_field_profile_names_every_path(spark):
    rows = [("r1", "2026-01-01", 1, '{"a": [1, 2.5, {"b": null}], "A": true, "a.b": {}}'),
            ("r1", "2026-01-01", 1, '{"a": [1, 2.5, {"b": null}], "A": true, "a.b": {}}'),
            ("r2", "2026-01-03", 1, '{"a": "x"}'), ("r3", "2026-01-04", 1, '{"a": 1} {"a": 1}'), ("r3", "2026-01-04", 2, '{"a": NaN}'),
            ("r3", "2026-01-04", 3, "")]
    found = {(r.path, r.type): (r.occurrences, r.runs, str(r.first_date), str(r.last_date))
             for r in field_profile(pages_df(spark, rows)).collect()}
    one = (1, 1, "2026-01-01", "2026-01-01")
    assert found == {("", "object"): (2, 2, "2026-01-01", "2026-01-03"), ("a", "list"): one, ("a[]", "number"): (2, *one[1:]),
                     ("a[]", "object"): one, ("a[].b", "null"): one, ("A", "boolean"): one, ("a.b", "object"): one,
                     ("a", "string"): (1, 1, "2026-01-03", "2026-01-03")}


@pytest.mark.parametrize("stop", ["nothing", "dimensions", "some plays"])
def test_backfill_resumes_wherever_it_stopped(spark, tmp_path, stop):
    rows = [("r", 1, i, f"Song {i % 7}", f"Artist {i % 3}", str(1000 + i), "", "") for i in range(30)]
    archive_rows(spark, rows).write.parquet(str(tmp_path / "scrobble_log.parquet"))
    whole = M.backfill_model(N.clean_archive(archive_rows(spark, rows)))
    root = str(tmp_path / "model")
    if stop != "nothing":
        store = ModelStore(spark, root)
        store.write_dims(whole.artist, whole.track, whole.hour)
        if stop == "some plays":
            store.append_plays(whole.play.where("uts < 1010"))
    want = bag(loads.play_rows(whole).collect())
    for _ in range(2):
        m = loads.build_backfill(spark, str(tmp_path), root)[1]
        assert bag(loads.play_rows(m).select(loads.play_rows(whole).columns).collect()) == want
        assert bag(m.track.collect()) == bag(whole.track.collect())


def test_a_batch_writes_the_members_that_it_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playledger.sources.store.COMPACT_AFTER", 2)
    rows = [("r", 1, i, f"Song {i}", f"Artist {i}", str(1000 + i), "", "") for i in range(50)]
    store = ModelStore(spark, str(tmp_path / "model"))
    store.write(M.backfill_model(N.clean_archive(archive_rows(spark, rows))))
    for k in range(4):
        batch = spark.createDataFrame([(5000 + k, "SONG 3", "artist 3", f"album {k}", "id", 1), (6000 + k, f"new {k}", "Artist 9", "", "", 2)],
                                      "uts long, track string, artist string, album string, artist_mbid string, seq long")
        store.write_changes(M.play_changes(store.read(), batch))
    assert spark.read.parquet(str(tmp_path / "model/track/changes/v=000002")).count() == 2
    assert (tmp_path / "model/track/full").exists() and len(list((tmp_path / "model/track/full").iterdir())) == 2
    m = store.read()
    assert m.artist.count() == 50 and m.track.count() == 54 and m.play.count() == 58
    assert [(r.name, r.album) for r in m.track.where("name ILIKE 'song 3'").collect()] == [("Song 3", "album 0")]
    assert m.artist.where("mbid = 'id'").count() == 1


def test_carried_on_warehouse_holds_the_plays_of_both(spark, small_dir):
    rows = consolidation.load_into_migrated_warehouse(spark, small_dir)
    got = rows.select(business_key("track"), business_key("artist"), "plays", "plays_added").collect()
    sql = f"""
    WITH t AS (SELECT track_id, {duck_lower('t.name')} AS t, {duck_lower('a.name')} AS a FROM wh_track t JOIN wh_artist a USING (artist_id)),
    w AS (SELECT DISTINCT uts, t, a FROM wh_play JOIN t USING (track_id)),
    s AS (SELECT DISTINCT uts, {duck_lower('track')} AS t, {duck_lower('artist')} AS a FROM ({loads.STREAM_PLAY_RUNS_SQL})),
    k AS (SELECT t, a FROM t UNION SELECT t, a FROM s),
    p AS (SELECT t, a, count(*) AS n, count(*) FILTER (WHERE new) AS added FROM (
            SELECT *, false AS new FROM w UNION ALL SELECT *, true FROM (SELECT * FROM s EXCEPT SELECT * FROM w)) GROUP BY t, a)
    SELECT t, a, coalesce(n, 0), coalesce(added, 0) FROM k LEFT JOIN p USING (t, a)"""
    assert bag(got) == bag(duck(small_dir).execute(sql).fetchall())
    assert rows.where(F.col("album") == "").count() == 0
