"""Embeddings as vectors of whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(embeddings: DataFrame, scale: int, shift: int, limit: float) -> DataFrame:
    """The rows with a usable vector, and in ``x`` floor(scale * component) + shift for each component.

    Null and empty vectors, and those that hold a null, a non-finite number or one of
    ``limit`` or more, are left out. So are vectors of another length than most (the longest
    of equally frequent lengths): they have no place in the same space.
    """
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    rows = embeddings.where(F.coalesce((F.size("embedding") > 0) & fits, F.lit(False)))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0)).withColumn(
        "x", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift))
