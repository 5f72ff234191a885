"""Collection documents, streamed chart runs, rebuilds, linked artists, and audits that stop a job."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playledger.operators.components import connected_components
from playledger.operators.quality import AuditFailure
from playledger.plans import charts, identity, loads, rebuild
from playledger.sources.collections import collection_documents, land_collections, read_collections
from playledger.sources.landing import RunAlreadyLanded
from playledger.sources.tables import read_table
from playledger.streaming import chart_runs as CR
from playledger.streaming import jobs
from tests.helpers import bag

DAY = dt.date(2026, 1, 5)
LISTS = ("run_id string, collected_on date, fetched_at timestamp, kind string, time_range string, "
         "items array<struct<id: string, name: string, album: struct<name: string>, "
         "artists: array<struct<id: string, name: string>>>>")
SAVED = ("run_id string, collected_on date, page int, items array<struct<added_at: string, track: struct<"
         "id: string, name: string, artists: array<struct<name: string>>>>>")


def _lists(spark, rows):
    at = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(run, DAY, at + dt.timedelta(hours=i), kind, span, items)
                                  for i, (run, kind, span, items) in enumerate(rows)], LISTS)


def test_collection_documents_keep_odd_items(spark, tmp_path):
    odd = 'say "hi"\n\\ é % +'
    lists = _lists(spark, [("run 1+%", "tracks", "short_term", [("t", odd, None, []), (None, None, None, None)]),
                           ("run 1+%", "artists", "all", [("a", odd, None, None)])])
    saved = spark.createDataFrame([("s", DAY, 7, [("2026-01-01", ("x", "song", [("Ann",), ("Bob",)])), (None, None)])], SAVED)
    root = str(tmp_path / "c")
    docs = collection_documents(lists, saved)
    land_collections(spark, docs, root)
    assert json.loads((tmp_path / "c" / "s" / "saved_tracks_0007.json").read_text())["items"][0]["track"]["id"] == "x"
    assert bag(read_collections(spark, root).collect()) == bag([
        ("run 1+%", "top_tracks_short_term.json", 0, odd, None, None, "t", None, None),
        ("run 1+%", "top_tracks_short_term.json", 1, None, None, None, None, None, None),
        ("run 1+%", "top_artists_all.json", 0, None, None, odd, None, "a", None),
        ("s", "saved_tracks_0007.json", 0, "song", None, "Ann", "x", None, "2026-01-01"),
        ("s", "saved_tracks_0007.json", 1, None, None, None, None, None, None)])
    with pytest.raises(RunAlreadyLanded):
        land_collections(spark, docs, root)


def test_unreadable_document_fails_its_run_only(spark, tmp_path, caplog):
    lists = _lists(spark, [(run, "artists", span, [("a", "Ann", None, None)])
                           for run in ("bad", "good") for span in ("short_term", "long_term")])
    docs = collection_documents(lists, spark.createDataFrame([], SAVED))
    # Deliberately cut short for the test.
    cut = F.when((F.col("run_id") == "bad") & F.col("document").contains("short"), F.lit('{"items": [{'))
    land_collections(spark, docs.withColumn("value", F.coalesce(cut, "value")), str(tmp_path / "c"))
    assert [r.run_id for r in read_collections(spark, str(tmp_path / "c")).collect()] == ["good", "good"]
    assert "bad" in caplog.text


def test_chart_stream_takes_each_run_once(spark, tmp_path):
    lists = _lists(spark, [(run, "artists", "short_term", [(None, name, None, None) for name in names])
                           for run, names in (("z", ["Ann"]), ("b", ["Bob", "Cat"]), ("a", ["Dan", "Eve", "Fay"]))])
    root, fact, mark = (str(tmp_path / n) for n in ("landing", "chart", "checkpoint"))

    def load(runs):
        CR.land_chart_runs(lists.where(F.col("run_id").isin(runs)), root)
        CR.process_chart_runs(spark, root, lists.schema, fact, mark)
        CR.process_chart_runs(spark, root, lists.schema, fact, mark)
        return sorted((r.position, r.artist) for r in spark.read.parquet(fact).collect())

    # The run fetched first keeps its position, and a restart repeats no run.
    assert load(["z"]) == [(1, "Ann")]
    assert load(["a", "b"]) == [(1, "Ann"), (2, "Cat"), (3, "Fay")]
    assert len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 3


def test_refused_chart_runs_leave_nothing_behind(spark, tmp_path):
    lists = _lists(spark, [(run, "artists", "short_term", []) for run in ("z", "b", "a")])
    root = tmp_path / "landing"
    CR.land_chart_runs(lists.where("run_id = 'a'"), str(root))
    with pytest.raises(FileExistsError):
        CR.land_chart_runs(lists, str(root))
    assert [p.name for p in root.iterdir() if p.name[0] not in "._"] == ["a"]
    CR.land_chart_runs(lists.where("run_id <> 'a'"), str(root))
    dated = {next((root / run).glob("*.parquet")).stat().st_mtime: run for run in "azb"}
    assert [dated[t] for t in sorted(dated)] == ["a", "z", "b"]


def test_rebuild_gives_the_same_tables_again(spark, small_dir, tmp_path):
    one, two = (rebuild.rebuild_model(spark, small_dir, str(tmp_path / n)).read() for n in "ab")
    for table in ("artist", "track", "hour", "play", "chart"):
        assert bag(getattr(one, table).collect()) == bag(getattr(two, table).collect()), table
    assert one.chart.count() and one.play.count()
    with pytest.raises(FileExistsError):
        rebuild.rebuild_model(spark, small_dir, str(tmp_path / "a"))


def test_links_carry_over_long_chains(spark):
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)] + [("x", "y"), ("q", "q")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert got == {f"n{i:02d}": "n00" for i in range(41)} | {"x": "x", "y": "x"}


def test_every_artist_key_has_one_group(spark, odd_dir):
    rows = identity.link_artists_by_shared_ids(spark, odd_dir).collect()
    assert len({r.artist_key for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.group_key] = sizes.get(r.group_key, 0) + 1
    assert all(r.members == sizes[r.group_key] and r.group_key <= r.artist_key for r in rows)


def test_lost_plays_are_what_the_stream_has_more(spark, odd_dir):
    lost = loads.plays_lost_to_mark(spark, odd_dir).collect()
    assert lost and all(r.uts <= r.newest_loaded for r in lost)

    def keys(df):
        return {(r.uts, r.t, r.a) for r in df.select("uts", F.lower("track").alias("t"), F.lower("artist").alias("a")).collect()}

    kept = keys(loads.incremental_play_load(spark, odd_dir))
    gone = {(r.uts, r.track_key, r.artist_key) for r in lost}
    assert not kept & gone and kept | gone == keys(jobs.stream_play_runs(spark, odd_dir, stages=1))


def test_surrogate_keys_keep_old_ids_and_add_new_ones(spark, odd_dir):
    rows = loads.assign_surrogate_keys(spark, odd_dir).collect()
    old = {r.artist_id: r.name for r in read_table(spark, odd_dir, "wh_artist").collect()}
    ids = {r.artist_id: r.name for r in rows}
    assert len(ids) == len(rows) and None not in ids and old.items() <= ids.items()
    clean = loads.archive_clean(spark, odd_dir).select(F.lower("artist")).distinct().collect()
    assert {r[0] for r in clean} <= {n.lower() for n in ids.values()}
    assert min(set(ids) - set(old), default=1 << 62) > max(old)


@pytest.mark.parametrize("audit", [charts.audit_play_load, charts.audit_chart_load])
def test_failing_audit_names_every_check(spark, odd_dir, audit):
    failed = [r.check for r in audit(spark, odd_dir).where("NOT passed").collect()]
    assert failed
    with pytest.raises(AuditFailure) as error:
        audit(spark, odd_dir, fail_on_audit=True)
    assert all(name in str(error.value) for name in failed)
