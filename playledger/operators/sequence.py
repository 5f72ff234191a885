"""Arrival order as a 1-based sequence number.

Records arrive as (run, page, position). Several results need the rank of a
record in that order over the whole input, which a plain
``row_number().over(Window.orderBy(...))`` would compute by moving every row
into one partition. Here only row counts per page are added up, level by level,
and joined back as one small row per page; within its page a record is ranked
by position:

    seq = rows in earlier runs + rows in earlier blocks of the run
          + rows in earlier pages of the block + rank in the page

Identical copies of a record share a sequence number (the rank of the first
copy), which is what "first record in arrival order" needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.session import materialize

_BEFORE = (Window.unboundedPreceding, -1)


def _prefix(total: str, w: Window):
    return F.coalesce(F.sum(total).over(w.rowsBetween(*_BEFORE)), F.lit(0)).cast("bigint")


def page_offsets(df: DataFrame, run_cols: list[str], page_col: str, block_size: int = 1024) -> DataFrame:
    """One row per (run, page) with ``_before`` = rows of ``df`` in earlier pages and runs."""
    page_n = (df.groupBy(*run_cols, page_col).agg(F.count(F.lit(1)).alias("_pn"))
              .withColumn("_blk", F.floor(F.col(page_col) / F.lit(block_size))))
    w_blk = Window.partitionBy(*run_cols, "_blk").orderBy(page_col)
    page_n = page_n.withColumn("_in_blk", _prefix("_pn", w_blk))

    blk_n = page_n.groupBy(*run_cols, "_blk").agg(F.sum("_pn").alias("_bn"))
    w_run = Window.partitionBy(*run_cols).orderBy("_blk")
    blk_n = blk_n.withColumn("_in_run", _prefix("_bn", w_run))

    # One row per run: the only unpartitioned window, bounded by the run count.
    run_n = blk_n.groupBy(*run_cols).agg(F.sum("_bn").alias("_rn"))
    w_all = Window.orderBy(*run_cols)
    run_n = run_n.withColumn("_before_run", _prefix("_rn", w_all)).drop("_rn")

    blk_off = (blk_n.join(run_n, run_cols)
               .select(*run_cols, "_blk", (F.col("_before_run") + F.col("_in_run")).alias("_boff")))
    return (page_n.join(blk_off, [*run_cols, "_blk"])
            .select(*run_cols, page_col, (F.col("_boff") + F.col("_in_blk")).alias("_before")))


def with_arrival_seq(df: DataFrame, run_cols: list[str], page_col: str, pos_col: str,
                     block_size: int = 1024) -> DataFrame:
    """``df`` with a ``seq`` column: its 1-based rank in (run, page, pos) order."""
    in_page = F.rank().over(Window.partitionBy(*run_cols, page_col).orderBy(pos_col))
    return (df.withColumn("_in_page", in_page)
            .join(page_offsets(df, run_cols, page_col, block_size), [*run_cols, page_col])
            .withColumn("seq", (F.col("_before") + F.col("_in_page")).cast("bigint"))
            .drop("_before", "_in_page"))


def with_arrival_number(df: DataFrame, run_cols: list[str], page_col: str, pos_col: str) -> DataFrame:
    """``df`` with a ``seq`` column that grows in (run, page, pos) order, from 1 and with gaps.

    Each run gets as many numbers as its pages and positions span, so only one row per run is
    needed to number a record where it is. Copies of a record share a number.
    """
    page, pos = F.col(page_col).cast("bigint"), F.col(pos_col).cast("bigint")
    runs = df.groupBy(*run_cols).agg(
        F.min(page).alias("_page"), (F.max(page) - F.min(page) + 1).alias("_pages"),
        F.min(pos).alias("_pos"), (F.max(pos) - F.min(pos) + 1).alias("_width"))
    runs = runs.withColumn("_size", F.col("_pages") * F.col("_width")).withColumn("_before", _prefix("_size", Window.orderBy(*run_cols)))
    # Once stored, its size is known, and a small table spares the records a shuffle.
    runs = materialize(runs.drop("_size", "_pages"), "runs")
    number = F.col("_before") + (page - F.col("_page")) * F.col("_width") + pos - F.col("_pos") + 1
    return df.join(runs, run_cols).withColumn("seq", number).drop("_before", "_page", "_pos", "_width")


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of a key in one task, for a grouping by keys that hardly repeat.

    Spark otherwise groups the rows where they are first. With nearly as many groups as rows
    that saves no traffic, and a table of them that outgrows a task's memory goes to disk.
    """
    return df.repartition(*keys)
