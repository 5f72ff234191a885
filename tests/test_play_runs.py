"""The play streams: pages are parsed once, and running counts are kept without a state store."""

from playledger.operators import normalize as N
from playledger.operators.merge import backfill_model
from playledger.operators.texts import coded_archive
from playledger.sources.landing import documents, land_pages
from playledger.sources.store import ModelStore, list_dirs
from playledger.streaming import play_runs as PR
from tests.helpers import archive_rows, page_body, pages_df, record


def stored_model(spark, root):
    store = ModelStore(spark, root)
    store.write(backfill_model(coded_archive(archive_rows(
        spark, [("a", 1, i, "Song", artist, uts, "", "") for i, (artist, uts) in enumerate([("Echo", "10"), ("ECHO", "20"), ("Other", "30")])]))))
    return store


def test_pages_of_a_batch_are_parsed_once(spark, tmp_path, monkeypatch, caplog):
    store, landing = stored_model(spark, f"{tmp_path}/model"), f"{tmp_path}/landing"
    # Made up for the test: the second run has two bodies that break off.
    land_pages(pages_df(spark, [("r1", "2026-01-01", 1, page_body([record("Tune", 40)])),
                                ("r2", "2026-01-02", 1, page_body([record("Lost", 50)])),
                                ("r2", "2026-01-02", 2, '{"recenttracks'), ("r2", "2026-01-02", 3, "{")]), landing)
    parsed, parse = [], N.parse_page_bodies
    monkeypatch.setattr(N, "parse_page_bodies", lambda pages: parsed.append(1) or parse(pages))
    PR.merge_landed_batch(store, landing)(documents(spark.read, landing), 0)
    assert len(parsed) == 1
    assert sorted(r["uts"] for r in store.read().play.collect()) == [10, 20, 30, 40]
    assert "r2 left out: 2 unreadable pages" in caplog.text


def test_running_counts_add_up_over_batches_without_a_state_store(spark, tmp_path):
    store, counts, checkpoint = stored_model(spark, f"{tmp_path}/model"), f"{tmp_path}/counts", f"{tmp_path}/checkpoint"
    PR.update_monthly_counts(spark, store, counts, checkpoint)
    echo = store.read().play.where("uts = 10")
    store.append_plays(echo.selectExpr("uts + 1 AS uts", "track_id", "hour_id"))
    PR.update_monthly_counts(spark, store, counts, checkpoint)
    rows = PR.latest_counts(spark, counts).collect()
    assert sorted(map(tuple, rows)) == [(1970, 1, "echo", 3), (1970, 1, "other", 1)]
    # The second batch wrote only the count that it changed.
    assert [tuple(r) for r in spark.read.parquet(f"{counts}/batch=1").collect()] == [(1970, 1, "echo", 3)]
    assert "state" not in list_dirs(spark, checkpoint)
