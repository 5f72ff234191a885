"""Plays with their texts kept apart, so that they move between machines as a few numbers.

A history has far fewer different texts than plays. Each combination of title, artist, album
and artist mbid gets a number, a hash of it; its texts stand once in a table of their own.
Numbers are also what hash aggregation can keep in place, so no table of plays is sorted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.normalize import archive_records, dated_filled
from playledger.operators.sequence import gathered, with_arrival_number
from playledger.session import materialize

MODEL_TEXTS = ["track", "artist", "album", "artist_mbid"]


@dataclass(frozen=True)
class CodedPlays:
    """``rows`` (uts, text, seq) and ``texts`` (text, the texts, and the ``seq`` of the first row with them)."""

    rows: DataFrame
    texts: DataFrame


def coded_plays(clean: DataFrame, first_only: bool = False) -> CodedPlays:
    """Dated rows (uts, seq and the texts) with their texts apart.

    With ``first_only`` the first row per epoch and exact title is kept, for which ``seq``
    must be a number. Should two texts ever share a hash, all are numbered anew.
    """
    for salt in count():
        codes = [F.xxhash64(F.lit(salt), "track").alias("title"), F.xxhash64(F.lit(salt), *MODEL_TEXTS).alias("text")]
        coded = clean.select("uts", "seq", *codes)
        # Coded only once they are distinct: hashes don't compress when they move.
        texts = materialize(clean.select(*MODEL_TEXTS).distinct().select(*codes, *MODEL_TEXTS), "texts")
        if texts.agg((F.count_distinct("text") == F.count(F.lit(1)))
                     & (F.count_distinct("title") == F.count_distinct("track"))).first()[0]:
            break
    rows = coded.select("uts", "text", "seq")
    if first_only:
        rows = gathered(coded.select("uts", "title", "text", "seq"), "uts", "title").groupBy("uts", "title").agg(
            F.min_by("text", "seq").alias("text"), F.min("seq").alias("seq")).drop("title")
    rows = materialize(rows, "coded-plays")
    first = rows.groupBy("text").agg(F.min("seq").alias("seq"))
    return CodedPlays(rows, materialize(texts.drop("title").join(first, "text"), "played-texts"))


def coded_archive(scrobble_log: DataFrame) -> CodedPlays:
    """The clean archive (see :func:`normalize.clean_archive`) with its texts apart."""
    return coded_plays(dated_filled(with_arrival_number(archive_records(scrobble_log), ["run_id"], "page", "pos")), first_only=True)
