"""Plays with their texts apart: numbers in arrival order, and the first row per epoch and title."""

from playledger.operators import texts
from playledger.operators.merge import backfill_model, missing_plays
from playledger.operators.normalize import archive_records
from playledger.operators.sequence import gathered, with_arrival_number
from playledger.operators.texts import coded_archive
from tests.helpers import archive_rows


def test_plays_move_as_numbers_and_keep_their_first_row(spark):
    rows = [("b", 1, 0, "Song", "Late", "10", "", ""), ("a", 9, 3, "Song", "Echo", "10", "", ""),
            ("a", 9, 1, "SONG", "Echo", "10", "", ""), ("a", 2, 7, "Song", "Echo", "11", "", ""),
            ("a", 2, 8, "Song", "Echo", None, "", "")]
    log = archive_rows(spark, rows)
    numbered = with_arrival_number(archive_records(log), ["run_id"], "page", "pos").orderBy("seq").collect()
    assert [(r.run_id, r.page, r.pos) for r in numbered] == sorted(r[:3] for r in rows) and numbered[0].seq >= 1

    plays = coded_archive(log)
    assert {f.simpleString().split(":")[1] for f in plays.rows.schema} == {"bigint"}
    got = plays.rows.drop("seq").join(plays.texts, "text").select("uts", "track", "artist").collect()
    assert sorted(map(tuple, got)) == [(10, "SONG", "Echo"), (10, "Song", "Echo"), (11, "Song", "Echo")]


def test_model_lacks_unknown_names_and_seconds_and_compares_the_rest_by_number(spark):
    rows = [("a", 1, i, title, "Echo", uts, "", "") for i, (title, uts) in enumerate([("Song", "10"), ("Tune", "4000")])]
    m = backfill_model(coded_archive(archive_rows(spark, rows)))
    asked = spark.createDataFrame([(10, "song", "echo", 1), (10, "tune", "echo", 2), (4000, "tune", "echo", 3), (10, "song", "other", 4)],
                                  "uts long, tkey string, akey string, no int")
    lacking = missing_plays(m, asked)
    assert sorted(r["no"] for r in lacking.collect()) == [2, 4]
    last_join = [line for line in lacking._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line][0]
    assert "uts" in last_join and "track_id" in last_join and "key" not in last_join


def test_rows_with_keys_that_hardly_repeat_move_once_and_before_they_are_grouped(spark):
    rows = spark.range(100).selectExpr("id AS uts", "id % 7 AS title")
    plan = gathered(rows, "uts", "title").groupBy("uts", "title").count()._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line]
    assert ["Exchange" in line for line in lines] == [False, False, True]


def test_texts_move_without_their_numbers(spark, monkeypatch):
    plans, store = {}, texts.materialize

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(texts, "materialize", noted)
    coded_archive(archive_rows(spark, [("a", 1, 1, "Song", "Echo", "10", "", "")]))
    before_distinct = plans["texts"].partition("Aggregate")[2].partition("\n")[2]
    assert before_distinct and "xxhash64" not in before_distinct
