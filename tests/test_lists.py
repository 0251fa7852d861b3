"""Recommendation lists: exact search, their quality, similar titles and the updatable store."""

import math

import numpy as np
import pytest
from reelrank.plans import model_jobs
from reelrank.session import work_path
from reelrank.sources.list_store import ListStore
from reelrank.sources.tables import read_table


def test_quality_report_of_the_tables(spark, small_dir):
    rows = {r.model: r for r in model_jobs.ranking_quality_report(spark, small_dir).collect()}
    assert set(rows) == {"als", "popular"} and rows["als"].viewers == rows["popular"].viewers > 0
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in ("precision", "recall", "ndcg", "coverage"))


def test_store_rewrites_only_parts_with_changes(spark):
    kind = "user_id bigint, recommendations array<struct<anime_id:int,rating:float>>"
    store = ListStore(spark, "lists_of_test", work_path(spark, "list_store"), buckets=8)
    store.create(spark.createDataFrame([(n, [(n, 1.0)]) for n in range(40)] + [(40, None), (41, [])], kind))
    files = {f for f in spark.table("lists_of_test").inputFiles()}
    assert store.replace(spark.createDataFrame([(3, [(7, 2.0)]), (99, [])], kind)) <= 2
    assert len(files - set(spark.table("lists_of_test").inputFiles())) <= 2
    rows = {r.user_id: (r.recommendations, r.version) for r in store.read().collect()}
    assert len(rows) == 43 and rows[3] == ([(7, 2.0)], 2) and rows[99] == ([], 2)
    assert rows[40] == (None, 1) and rows[41] == ([], 1) and rows[5] == ([(5, 1.0)], 1)
    asked = spark.createDataFrame([(3,), (5,)], "user_id bigint").hint("shuffle_merge")
    plan = asked.join(store.read().hint("merge"), "user_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_update_changes_only_recently_edited_accounts(spark, small_dir):
    before = {r.user_id: r.recommendations for r in read_table(spark, small_dir, "saved_recs").collect()}
    after = model_jobs.changed_viewer_list_update(spark, small_dir).collect()
    assert len(after) == len({r.user_id for r in after}) and before.keys() <= {r.user_id for r in after}
    assert {r.version for r in after} == {1, 2}
    assert all(r.recommendations == before[r.user_id] for r in after if r.version == 1)
    assert all(len(r.recommendations) == 10 for r in after if r.version == 2)
