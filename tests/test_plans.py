"""Physical plans: no Python evaluation or pair products, pruned scans, pushed
filters, bounded top-k."""

import contextlib
import io

import pytest

from reelrank.plans import (catalog_jobs, feed_jobs
                            )


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(catalog_jobs.top_rated_titles(spark, small_dir))
    assert "GreaterThan(members,1000)" in plan
    assert "ReadSchema: struct<anime_id:bigint,title:string,score:double,members:bigint>" in plan


def test_global_top_k_is_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(catalog_jobs.top_by_audience(spark, small_dir))


def test_per_window_top_k_limits_before_shuffle(spark, small_dir):
    plan = plan_of(feed_jobs.trending_answer(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<time:timestamp,anime_id:string,received_at:timestamp>" in plan


def test_feed_counts_aggregate_before_shuffle(spark, small_dir):
    plan = plan_of(feed_jobs.window_counts(spark, small_dir))
    assert plan.index("HashAggregate") < plan.rindex("Exchange")
    assert "partial_count" in plan
