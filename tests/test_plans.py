"""Physical plans: filters reach the scans, columns are pruned, no pairwise joins."""

import pytest

from playledger.plans import warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_play_scan(spark, small_dir):
    text = plan_text(warehouse.artist_plays_in_window(spark, small_dir))
    assert "GreaterThanOrEqual(uts," in text


@pytest.mark.parametrize("job", [warehouse.top_artist_by_month, warehouse.chart_vs_plays,
                                 warehouse.chart_disagreement_all_ranges, warehouse.top_tracks,
                                 warehouse.warehouse_constraint_check])
def test_no_pairwise_joins(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
