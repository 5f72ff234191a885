"""Scalar helpers: epochs, calendar parts, windows, added-at text, keys."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from playledger.functions import (
    business_key, calendar_parts, epoch_status, epoch_to_ts, first_nonblank, parse_added_at,
    parse_epoch, ts_to_epoch, window_start_epoch,
)
from playledger.plans.sqltext import duck_lower


def test_epoch_parsing(spark):
    vals = ["1603188238", "", "1.6e9", "NaN", "-1", "16O3", "253402300799", "253402300800", "0001", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [(r.s, r.e) for r in df.select(epoch_status("t").alias("s"), parse_epoch("t").alias("e")).collect()]
    assert got == [("ok", 1603188238), ("not_integer", None), ("not_integer", None), ("not_integer", None),
                   ("not_integer", None), ("not_integer", None), ("ok", 253402300799),
                   ("out_of_range", None), ("ok", 1), ("no_date", None)]


def test_calendar_and_round_trip_in_any_zone(spark):
    df = spark.createDataFrame([(1603188238,), (0,), (253402300799,)], "u long")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        ts = epoch_to_ts("u")
        parts = calendar_parts(ts)
        r = df.select(ts.alias("ts"), ts_to_epoch(ts).alias("b"), parts["weekday"].alias("w"),
                      parts["hour"].alias("h")).collect()
        assert r[0].ts == dt.datetime(2020, 10, 20, 10, 3, 58)
        assert [x.b for x in r] == [1603188238, 0, 253402300799]
        assert [x.w for x in r] == [1, 3, 4]  # Tuesday, Thursday, Friday (Monday = 0)
        assert r[0].h == 10
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_windows():
    as_of = "2026-01-01 00:00:00"
    assert window_start_epoch(as_of, "short_term") == 1767225600 - 28 * 86400
    assert window_start_epoch(as_of, "medium_term") == int(dt.datetime(2025, 7, 1).timestamp()) \
        - int(dt.datetime(1970, 1, 1).timestamp())
    assert window_start_epoch("2026-03-31 00:00:00", "medium_term") == \
        window_start_epoch("2025-09-30 00:00:00", "short_term") + 28 * 86400


def test_added_at_ignores_zone_suffix(spark):
    df = spark.createDataFrame([("2026-06-07T12:35:34Z",), ("2026-06-07T12:35:34+00:00",), ("junk",)], "a string")
    got = [r[0] for r in df.select(parse_added_at("a")).collect()]
    assert got == [dt.datetime(2026, 6, 7, 12, 35, 34)] * 2 + [None]


def test_keys_and_blanks(spark):
    df = spark.createDataFrame([("Abc ", None, "x"), ("ΔΕΘΑΛΙΣ", "", "y"), ("İstanbul", "", None)],
                               "n string, a string, b string")
    r = df.select(business_key("n").alias("k"), first_nonblank("a", "b").alias("f")).collect()
    assert [x.k for x in r] == ["abc ", "δεθαλις", "i̇stanbul"]
    assert [x.f for x in r] == ["x", "y", None]


def test_duckdb_lower_matches_spark(spark):
    names = ["ΔΕΘΑΛΙΣ", "ΣΑ ΒΑΣ", "İzmir", "Éa", "ΟΔΌΣ", "plain"]
    con = duckdb.connect()
    duck = [con.execute("SELECT " + duck_lower("?"), [n]).fetchall()[0][0] for n in names]
    sp = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
          .select(F.lower("n")).collect()]
    assert duck == sp


def _python_status(t):
    if t is None:
        return "no_date"
    if not t or any(c not in "0123456789" for c in t):
        return "not_integer"
    return "ok" if int(t) <= 253402300799 else "out_of_range"


def test_epoch_status_against_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.one_of(st.none(), st.text(alphabet="0123456789", max_size=15),
                      st.text(alphabet="0123456789.e-+ O", max_size=12), st.text(max_size=6))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=60))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(epoch_status("t")).collect()]
        assert got == [_python_status(v) for v in values]

    check()
