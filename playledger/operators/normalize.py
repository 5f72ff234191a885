"""From raw play records to the clean play table.

Raw records come from two places: the archive table, one row per record as the
API sent it, and daily pages, one JSON body per page. Both are flattened to the
same raw-record shape, then cleaned: blanks filled with '', undated records
dropped, and the first record per (epoch, exact title) kept in arrival order.
Artist is not part of that key, so a second artist at the same second is a
duplicate; title case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.time import epoch_status, epoch_to_ts, parse_epoch
from playledger.operators.sequence import with_arrival_seq
from playledger.session import materialize
from playledger.sources.pages import (
    explode_page_records,
    flat_record_columns,
    parse_page_bodies,
)

TEXT_COLS = ["track", "artist", "album", "track_mbid", "artist_mbid"]
RAW_COLS = ["title", "track_mbid", "artist", "artist_mbid", "album", "uts_text", "now_playing"]


def archive_records(scrobble_log: DataFrame) -> DataFrame:
    """Flat raw records of the archive table (every stored row, copies kept)."""
    return scrobble_log.select(
        F.lit("archive").alias("source"),
        "run_id", "page", "pos",
        F.col("name").alias("title"),
        F.col("mbid").alias("track_mbid"),
        F.col("artist.text").alias("artist"),
        F.col("artist.mbid").alias("artist_mbid"),
        F.col("album.text").alias("album"),
        F.col("date.uts").alias("uts_text"),
        F.coalesce(F.col("attr.nowplaying") == "true", F.lit(False)).alias("now_playing"),
    )


def daily_records(daily_pages: DataFrame, unreadable: bool = False) -> DataFrame:
    """Flat raw records of readable daily pages, copies kept; ``pos`` is the 0-based index.

    Unreadable bodies yield nothing (see :func:`unreadable_pages`), or with ``unreadable``
    one row without a record, told apart by a column ``readable``.
    """
    parsed = parse_page_bodies(daily_pages)
    keep = ["run_id", "run_date", "page", *(["readable"] if unreadable else [])]
    rec = explode_page_records(parsed if unreadable else parsed.where("readable"), keep, unreadable)
    flat = flat_record_columns("rec")
    return rec.select(F.lit("daily").alias("source"), *keep,
                      F.col("idx").alias("pos"),
                      *[flat[c].alias(c) for c in RAW_COLS])


def unreadable_pages(daily_pages: DataFrame) -> DataFrame:
    """Daily pages whose body is not valid JSON, copies kept."""
    return parse_page_bodies(daily_pages).where(~F.col("readable")).drop("records", "readable")


def with_epoch(records: DataFrame) -> DataFrame:
    """Add ``uts`` (NULL when undated) and ``undated_reason`` (NULL when dated)."""
    status = epoch_status(F.col("uts_text"))
    reason = (F.when(F.col("now_playing"), F.lit("now_playing"))
              .when(status != "ok", status))
    return (records
            .withColumn("undated_reason", reason)
            .withColumn("uts", F.when(reason.isNull(), parse_epoch(F.col("uts_text")))))


def dated_filled(records: DataFrame, or_if: str = "false") -> DataFrame:
    """Dated records, and those that meet ``or_if``, with clean column names and blanks as ''."""
    e = with_epoch(records).where(F.col("undated_reason").isNull() | F.expr(or_if))
    rename = {"title": "track"}
    cols = []
    for c in e.columns:
        if c in ("undated_reason", "uts_text", "now_playing"):
            continue
        name = rename.get(c, c)
        if name in TEXT_COLS:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(name))
        else:
            cols.append(F.col(c).alias(name))
    return e.select(*cols)


def keep_first(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The first row per key by ``order``, as a partial (map-side) aggregate.

    The least struct of order and values keeps whole rows, and the order only once; unlike
    ``dropDuplicates`` the survivor is defined, and unlike a window the hot keys combine map-side.
    """
    first = F.min(F.struct(*[F.col(v) for v in order], *[F.col(v) for v in values])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in [*values, *order]])


def clean_archive(scrobble_log: DataFrame, with_seq: bool = True, texts: list[str] = TEXT_COLS) -> DataFrame:
    """The clean play table of the archive, with ``seq`` in arrival order.

    Columns: track, artist, album, track_mbid, artist_mbid, uts, played_at, seq.
    ``seq`` is the record's 1-based rank over all archive rows. Jobs that only
    need the order (first or last row per key) pass ``with_seq=False`` and get
    ``seq`` as the sortable struct (run_id, page, pos) instead, which skips the
    rank computation over the whole archive. ``texts`` are the text columns to keep,
    ``track`` among them: each one more moves with every record.
    """
    recs = archive_records(scrobble_log)
    if with_seq:
        recs = with_arrival_seq(recs, ["run_id"], "page", "pos")
    else:
        recs = recs.withColumn("seq", F.struct("run_id", "page", "pos"))
    return clean_records(recs, texts)


def clean_records(recs: DataFrame, texts: list[str] = TEXT_COLS) -> DataFrame:
    """Dated records, the first by ``seq`` for each epoch and exact title."""
    kept = keep_first(dated_filled(recs), ["uts", "track"], ["seq"], [c for c in texts if c != "track"])
    return kept.select(*texts, "uts", epoch_to_ts("uts").alias("played_at"), "seq")


def failed_runs(daily_pages: DataFrame) -> DataFrame:
    """Runs holding at least one unreadable page: (run_id, run_date, bad_pages)."""
    bad = unreadable_pages(daily_pages).select("run_id", "run_date", "page").distinct()
    return (bad.groupBy("run_id", "run_date")
            .agg(F.count(F.lit(1)).alias("bad_pages")))


def clean_daily(daily_pages: DataFrame, texts: list[str] = TEXT_COLS) -> DataFrame:
    """Clean play rows of each daily run, deduplicated within the run.

    A run with an unreadable page fails as a whole and yields no rows (see
    :func:`failed_runs`); other runs continue. Columns: run_id, run_date,
    track, artist, album, track_mbid, artist_mbid, uts, played_at, page, pos; of the
    text columns only ``texts``, ``track`` among them.
    The order within a run is (page, pos).
    """
    return clean_and_failed(daily_pages, texts)[0]


def clean_and_failed(daily_pages: DataFrame, texts: list[str] = TEXT_COLS) -> tuple[DataFrame, DataFrame]:
    """What :func:`clean_daily` and :func:`failed_runs` give, from one reading of the pages.

    Page bodies are parsed once, where they are read: copies of a page and failed runs go
    once only clean rows are left.
    """
    rows = dated_filled(daily_records(daily_pages, unreadable=True), or_if="NOT readable")
    # Each unreadable page stays as one row without an epoch.
    rows = rows.withColumn("bad_page", F.when(~F.col("readable"), F.col("page")))
    kept = materialize(keep_first(rows, ["run_id", "uts", "track", "bad_page"], ["page", "pos"],
                                  ["run_date", *[c for c in texts if c != "track"], "readable"]), "daily-clean")
    bad = kept.where("NOT readable")
    failed = F.broadcast(bad.select(F.col("run_id").alias("failed")).distinct())
    clean = kept.where("readable").join(failed, F.col("run_id").eqNullSafe(F.col("failed")), "left_anti").select(
        "run_id", "run_date", *texts, "uts", epoch_to_ts("uts").alias("played_at"), "page", "pos")
    return clean, bad.groupBy("run_id", "run_date").agg(F.count(F.lit(1)).alias("bad_pages"))
