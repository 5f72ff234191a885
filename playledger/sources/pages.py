"""Parsing raw API pages of play records.

A page body is ``{"recenttracks": {"track": ..., "@attr": {...}}}``. The
``track`` field is a list of records, a lone object when the page holds one
record, or ``[]``. Bodies that are not valid JSON (for example truncated ones) are
flagged instead of being half-read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One play record as the API sends it (all numbers as strings).
TRACK_RECORD_SCHEMA = T.StructType([
    T.StructField("artist", T.StructType([
        T.StructField("mbid", T.StringType()),
        T.StructField("#text", T.StringType()),
    ])),
    T.StructField("mbid", T.StringType()),
    T.StructField("album", T.StructType([
        T.StructField("mbid", T.StringType()),
        T.StructField("#text", T.StringType()),
    ])),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.StructType([
        T.StructField("uts", T.StringType()),
        T.StructField("#text", T.StringType()),
    ])),
    T.StructField("@attr", T.StructType([
        T.StructField("nowplaying", T.StringType()),
    ])),
])

_RECORD = TRACK_RECORD_SCHEMA.simpleString().replace("#text", "`#text`").replace("@attr", "`@attr`")
# The page envelope; ``track`` is a list of records or a lone one.
_PAGE = "struct<track: variant, `@attr`: struct<totalPages: string, total: string>>"


def _records_of(track: Column) -> Column:
    """The records of a page's ``track`` field: a list, a lone object or none."""
    listed = F.try_variant_get(track, "$", "array<variant>")
    one = F.when(F.try_variant_get(track, "$", _RECORD).isNotNull(), F.array(track))
    return F.transform(F.coalesce(listed, one, F.array().cast("array<variant>")),
                       lambda x: F.try_variant_get(x, "$", _RECORD))


def parse_page_bodies(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``readable`` (one valid JSON page) and ``records`` (array of play records).

    ``stated_pages`` and ``stated_records`` are the run's totals as the page gives them.

    Unreadable bodies get ``readable = false`` and an empty record list, so they
    can be counted apart and never yield rows. An object that names a field twice is
    unreadable. Each body is parsed once, into a VARIANT that all columns are read from.
    """
    # As the one element of a list, a body with anything after its document is malformed.
    docs = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    # Exploding a list of one keeps the optimizer from parsing again for every column.
    parsed = pages.select("*", F.explode(F.array(docs)).alias("_docs"))
    only = F.try_variant_get("_docs", "$[1]", "variant").isNull()
    parsed = parsed.withColumn("_page", F.when(only, F.try_variant_get("_docs", "$[0].recenttracks", _PAGE)))
    return (parsed
            .withColumn("readable", F.col("_page").isNotNull())
            .withColumn("stated_pages", F.col("_page.@attr.totalPages").try_cast("int"))
            .withColumn("stated_records", F.col("_page.@attr.total").try_cast("bigint"))
            .withColumn("records", _records_of(F.col("_page.track")))
            .drop("_docs", "_page"))


def explode_page_records(parsed: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per record, with its 0-based index ``idx``; ``outer`` gives pages without records a row, too."""
    return parsed.select(*keep, (F.posexplode_outer if outer else F.posexplode)("records").alias("idx", "rec"))


def flat_record_columns(rec: str = "rec") -> dict[str, Column]:
    """The flat raw-record columns of an exploded page record."""
    r = F.col(rec)
    return {
        "title": r["name"],
        "track_mbid": r["mbid"],
        "artist": r["artist"]["#text"],
        "artist_mbid": r["artist"]["mbid"],
        "album": r["album"]["#text"],
        "uts_text": r["date"]["uts"],
        "now_playing": F.coalesce(r["@attr"]["nowplaying"] == "true", F.lit(False)),
    }
