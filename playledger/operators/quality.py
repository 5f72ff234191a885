"""Data-quality checks. Each check yields one count that must be zero.

``run_checks`` evaluates every check in one plan (a union of one-row
aggregates) and returns a report; ``enforce`` fails naming every non-zero
check, never just the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import business_key
from playledger.functions.time import epoch_of
from playledger.model import Model


class AuditFailure(RuntimeError):
    """Raised when one or more checks are non-zero; names all of them."""

    def __init__(self, failed: dict[str, int]):
        self.failed = failed
        super().__init__("checks failed: " + ", ".join(f"{k}={v}" for k, v in failed.items()))


def _value(df: DataFrame, expr) -> DataFrame:
    return df.agg(expr.cast("bigint").alias("value"))


def unloaded_plays(clean: DataFrame, play: DataFrame) -> DataFrame:
    """Clean rows whose epoch is absent from the play fact (epoch only; repeats count)."""
    missing = clean.select("uts").join(play.select("uts"), "uts", "left_anti")
    return _value(missing, F.count(F.lit(1)))


def _null_keys() -> Column:
    return F.count_if(F.col("track_id").isNull() | F.col("hour_id").isNull())


def play_fact_counts(as_of) -> dict[str, Column]:
    """The checks that look at each play by itself, as aggregates over the play fact."""
    return {"null_play_keys": _null_keys(), "future_plays": F.count_if(F.col("uts") > F.lit(epoch_of(as_of)))}


def null_play_keys(play: DataFrame) -> DataFrame:
    """Play rows with a NULL track or hour key."""
    return _value(play, _null_keys())


def future_plays(play: DataFrame, as_of) -> DataFrame:
    """Plays with an epoch strictly after ``as_of``."""
    return _value(play, play_fact_counts(as_of)["future_plays"])


def duplicate_artist_groups(artist: DataFrame) -> DataFrame:
    """Groups of artists whose names are equal when case is ignored."""
    return (artist.groupBy(business_key("name").alias("key"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sort_array(F.collect_list("artist_id")).alias("ids"))
            .where(F.col("members") > 1))


def duplicate_track_groups(track: DataFrame) -> DataFrame:
    """Groups of tracks of one artist id whose titles are equal ignoring case."""
    return (track.groupBy("artist_id", business_key("name").alias("key"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sort_array(F.collect_list("track_id")).alias("ids"))
            .where(F.col("members") > 1))


def duplicate_group_count(groups: DataFrame) -> DataFrame:
    """The check value of a duplicate-groups listing: the number of groups."""
    return _value(groups, F.count(F.lit(1)))


def null_chart_keys(chart: DataFrame) -> DataFrame:
    """Chart rows missing the key their kind requires."""
    missing = (((F.col("kind") == "track") & F.col("track_id").isNull())
               | ((F.col("kind") == "artist") & F.col("artist_id").isNull()))
    return _value(chart, F.count_if(missing))


def chart_row_gap(clean_rows: DataFrame, chart: DataFrame, snapshot_date) -> DataFrame:
    """Clean chart rows minus stored chart rows for one date; may be negative.

    One row: snapshot_date, value. Both sides are one-row aggregates.
    """
    d = F.lit(snapshot_date).cast("date")
    clean_n = clean_rows.agg(F.count(F.lit(1)).alias("c"))
    stored_n = chart.where(F.col("snapshot_date") == d).agg(F.count(F.lit(1)).alias("s"))
    both = clean_n.unionByName(stored_n.select(F.negative(F.col("s")).alias("c")))
    return both.agg(d.alias("snapshot_date"), F.sum("c").cast("bigint").alias("value"))


def flag_counts(track: DataFrame) -> DataFrame:
    """True, false and NULL library flags in one pass."""
    f = F.col("in_library")
    return track.agg(F.count_if(f).cast("bigint").alias("n_true"),
                     F.count_if(~f).cast("bigint").alias("n_false"),
                     F.count_if(f.isNull()).cast("bigint").alias("n_null"))


def default_flag(track: DataFrame) -> DataFrame:
    """NULL library flags become false; other columns unchanged."""
    return track.withColumn("in_library", F.coalesce(F.col("in_library"), F.lit(False)))


def _anti_count(left: DataFrame, right: DataFrame, lkey: str, rkey: str, non_null: bool) -> DataFrame:
    l = left.select(F.col(lkey).alias("_k"))
    if non_null:
        l = l.where(F.col("_k").isNotNull())
    r = right.select(F.col(rkey).alias("_k"))
    # One row per key meets the other side, however many facts share it.
    per = l.groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
    return _value(per.join(r, "_k", "left_anti"), F.coalesce(F.sum("n"), F.lit(0)))


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _value(per, F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))


def constraint_violations(m: Model) -> DataFrame:
    """Orphan keys, repeated keys and NULL flags, one row per rule."""
    rules = {
        "track_orphan_artist": _anti_count(m.track, m.artist, "artist_id", "artist_id", False),
        "play_orphan_track": _anti_count(m.play, m.track, "track_id", "track_id", False),
        "play_orphan_hour": _anti_count(m.play, m.hour, "hour_id", "hour_id", True),
        "chart_orphan_track": _anti_count(m.chart, m.track, "track_id", "track_id", True),
        "chart_orphan_artist": _anti_count(m.chart, m.artist, "artist_id", "artist_id", True),
        "play_repeated_key": _repeats(m.play, ["uts", "track_id"]),
        "chart_repeated_key": _repeats(m.chart, ["snapshot_date", "time_range", "kind", "position"]),
        "hour_repeated_key": _repeats(m.hour, ["date", "hour"]),
        "null_library_flag": _value(m.track, F.count_if(F.col("in_library").isNull())),
    }
    return _union_named(rules, "rule", "violations")


def _union_named(parts: dict[str, DataFrame], name_col: str, value_col: str) -> DataFrame:
    """One row for each part's ``value``; a part with other columns gives a row for each of them."""
    out = None
    for name, df in parts.items():
        names = {"value": name} if df.columns == ["value"] else {c: c for c in df.columns}
        pairs = [F.struct(F.lit(n).alias(name_col), F.col(c).cast("bigint").alias(value_col)) for c, n in names.items()]
        row = df.select(F.inline(F.array(*pairs)))
        out = row if out is None else out.unionByName(row)
    return out


def combine_scalars(parts: dict[str, DataFrame]) -> DataFrame:
    """Put one-row numeric aggregates side by side in one row, without a join.

    Every part is melted to (name, value) rows, the rows are unioned and one
    global aggregate pivots them back into columns.
    """
    long = None
    names = []
    for df in parts.values():
        names.extend(df.columns)
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in df.columns)
        row = df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (_name, _value)")
        long = row if long is None else long.unionByName(row)
    return long.agg(*[F.max(F.when(F.col("_name") == c, F.col("_value"))).alias(c) for c in names])


def run_checks(checks: dict[str, DataFrame]) -> DataFrame:
    """Report of every check: (check, value, passed = value is 0)."""
    rep = _union_named(checks, "check", "value")
    return rep.withColumn("passed", F.coalesce(F.col("value") == 0, F.lit(False)))


def enforce(report: DataFrame) -> list[tuple[str, int]]:
    """Collect a (small, one row per check) report; raise naming all failures."""
    rows = [(r["check"], r["value"]) for r in report.collect()]
    failed = {k: v for k, v in rows if v != 0}
    if failed:
        raise AuditFailure(failed)
    return rows


def play_checks(clean: DataFrame, m: Model, as_of: dt.datetime, counted: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """The play-load checks, in reporting order.

    ``counted`` has the values of :func:`play_fact_counts` if the load took them while it
    wrote the plays; otherwise one scan of the fact gives both.
    """
    if counted is None:
        facts = m.play.agg(*[c.alias(name) for name, c in play_fact_counts(as_of).items()])
    else:
        facts = m.play.sparkSession.createDataFrame([tuple(counted.values())], [*counted])
    return {
        "unloaded_clean_plays": unloaded_plays(clean, m.play),
        "play_fact": facts,
        "duplicate_artist_groups": duplicate_group_count(duplicate_artist_groups(m.artist)),
        "duplicate_track_groups": duplicate_group_count(duplicate_track_groups(m.track)),
    }


def chart_checks(clean_rows: DataFrame, m: Model, snapshot_date) -> dict[str, DataFrame]:
    """The chart-load checks, in reporting order."""
    return {
        "chart_row_gap": chart_row_gap(clean_rows, m.chart, snapshot_date).select("value"),
        "null_chart_keys": null_chart_keys(m.chart),
        "duplicate_artist_groups": duplicate_group_count(duplicate_artist_groups(m.artist)),
        "duplicate_track_groups": duplicate_group_count(duplicate_track_groups(m.track)),
    }
