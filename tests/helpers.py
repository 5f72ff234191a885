"""Small builders shared by the tests."""

from __future__ import annotations

import json
import math

import duckdb
from pyspark.sql import types as T

TABLES = ["scrobble_log", "daily_pages", "top_lists", "saved_pages", "wh_artist", "wh_track",
          "wh_hour", "wh_play", "wh_chart"]

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("artist", T.StructType([T.StructField("text", T.StringType()),
                                          T.StructField("mbid", T.StringType())])),
    T.StructField("album", T.StructType([T.StructField("text", T.StringType())])),
    T.StructField("date", T.StructType([T.StructField("uts", T.StringType()),
                                        T.StructField("text", T.StringType())])),
    T.StructField("attr", T.StructType([T.StructField("nowplaying", T.StringType())])),
])


def record(name, uts, artist="Echo", album="", mbid="", artist_mbid="", now_playing=False):
    """One API play record (a dict as the API sends it); uts None means no date."""
    r = {"artist": {"mbid": artist_mbid, "#text": artist}, "mbid": mbid, "name": name, "url": "u"}
    if album is not None:
        r["album"] = {"mbid": "", "#text": album}
    if uts is not None:
        r["date"] = {"uts": str(uts), "#text": "d"}
    if now_playing:
        r["@attr"] = {"nowplaying": "true"}
    return r


def page_body(tracks):
    """A page body; ``tracks`` may be a list or one record (sent as a lone object)."""
    return json.dumps({"recenttracks": {"track": tracks, "@attr": {"user": "u", "page": "1",
                                                                   "perPage": "200", "totalPages": "1",
                                                                   "total": "1"}}})


def archive_rows(spark, rows):
    """scrobble_log rows from tuples (run_id, page, pos, name, artist, uts_text, album, artist_mbid)."""
    out = []
    for run_id, page, pos, name, artist, uts, album, amb in rows:
        out.append((run_id, page, pos, None, name, "", (artist, amb),
                    None if album is None else (album,),
                    None if uts is None else (uts, "d"), None))
    return spark.createDataFrame(out, ARCHIVE_SCHEMA)


def pages_df(spark, rows):
    """daily_pages rows from tuples (run_id, run_date, page, body)."""
    import datetime as dt
    data = [(r, dt.date.fromisoformat(d), p, dt.datetime(2026, 1, 1), b) for r, d, p, b in rows]
    return spark.createDataFrame(
        data, "run_id string, run_date date, page int, fetched_at timestamp_ntz, body string")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_as_sql(df, con, sql):
    """Compare a DataFrame with SQL as bags of rows, and column names."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    ref = cur.fetchall()
    got = df.collect()
    assert cols == df.columns, (cols, df.columns)
    a, b = bag(got), bag(ref)
    assert a == b, (len(a), len(b), list(set(a) - set(b))[:3], list(set(b) - set(a))[:3])
