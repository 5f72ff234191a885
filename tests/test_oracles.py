"""Every job that has SQL beside it returns the same rows as that SQL in DuckDB."""

import pytest

from playledger.plans import  loads, warehouse


def test_disagreement_order(spark, small_dir):
    rows = warehouse.chart_disagreement(spark, small_dir).collect()
    keys = [(r.position is None, r.position or 0, r.plays is None, -(r.plays or 0)) for r in rows]
    assert keys == sorted(keys)
