"""The dimensional model: artist, track and hour dimensions, play and chart facts.

A play reaches its artist only through its track. A chart row fills exactly one
foreign key, chosen by its kind ('artist' or 'track').

Column layout (shared by the older warehouse tables and models built here):

- artist: artist_id, name, mbid, ext_artist_id; key lower(name)
- track: track_id, name, album, artist_id, ext_track_id, in_library,
  library_added_at; key (lower(name), artist_id)
- hour: hour_id, date, hour, year, month, day, weekday (Monday = 0)
- play: uts, track_id, hour_id; key (uts, track_id)
- chart: snapshot_date, time_range, kind, position, track_id, artist_id
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.sources.tables import read_table

ARTIST_SCHEMA = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("ext_artist_id", T.StringType()),
])
TRACK_SCHEMA = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("ext_track_id", T.StringType()),
    T.StructField("in_library", T.BooleanType()),
    T.StructField("library_added_at", T.TimestampNTZType()),
])
HOUR_SCHEMA = T.StructType([
    T.StructField("hour_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
PLAY_SCHEMA = T.StructType([
    T.StructField("uts", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("hour_id", T.LongType()),
])
CHART_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("time_range", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
])

SCHEMAS = {"artist": ARTIST_SCHEMA, "track": TRACK_SCHEMA, "hour": HOUR_SCHEMA,
           "play": PLAY_SCHEMA, "chart": CHART_SCHEMA}


@dataclass(frozen=True)
class Model:
    artist: DataFrame
    track: DataFrame
    hour: DataFrame
    play: DataFrame
    chart: DataFrame

    def with_(self, **kw) -> "Model":
        return replace(self, **kw)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table without rows, known as such to the optimizer, which then drops joins with it."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    return spark.range(1).select(*columns).where(F.lit(False))


def empty_model(spark: SparkSession) -> Model:
    return Model(**{name: empty_table(spark, name) for name in SCHEMAS})


def read_warehouse(spark: SparkSession, data_dir: str) -> Model:
    """The older warehouse tables (wh_artist, wh_track, wh_hour, wh_play, wh_chart)."""
    t = {k: read_table(spark, data_dir, f"wh_{k}") for k in SCHEMAS}
    return Model(**t)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a table onto the model's columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
