"""Hand-computed cases for the cleaning, encoding, profiling and serving rules."""

import datetime as dt
import math
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reelrank.functions.parsing import number, split_tags, whole_number
from reelrank.operators import catalog as cat
from reelrank.operators import features as fx
from reelrank.operators import models as md
from reelrank.operators import profiling as prof
from reelrank.operators import ratings as rt
from tests.builders import table


def _col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_whole_number(spark):
    vals = ["7.0", "5060.0", "100", "7.5", "x", " 12 ", "120.0", "", "N/A", "nan", None]
    got = [r[0] for r in _col(spark, vals).select(whole_number("v")).collect()]
    assert got == [7, 5060, 100, None, None, 12, 120, None, None, None, None]


def test_number(spark):
    got = [r[0] for r in _col(spark, ["7.0", " 8", "abc", None, "-1"]).select(number("v")).collect()]
    assert got == [7.0, 8.0, None, None, -1.0]


def test_split_tags(spark):
    got = [r[0] for r in _col(spark, ["Road Trip, Drama", None, "Slice of Life, Drama"])
           .select(split_tags("v")).collect()]
    assert got == [["RoadTrip", "Drama"], [""], ["SliceofLife", "Drama"]]


@pytest.mark.parametrize("rule,kept", [("positive", [1.0, 10.0]), ("nonzero", [-1.0, 1.0, 10.0])])
def test_rating_rules(spark, rule, kept):
    df = _col(spark, ["-1", "0", "1", "10", "11", "abc", None]).select(number("v").alias("s"))
    got = sorted(r[0] for r in df.where(rt.real_score("s", rule)).collect())
    assert got == kept


def test_current_entries_merge_edits(spark):
    rows = [
        # a later edit supersedes an earlier line
        {"username": "ann", "anime_id": "1.0", "my_score": "5", "my_last_updated": "100"},
        {"username": "ann", "anime_id": "1", "my_score": "9", "my_last_updated": "200"},
        # a newer unrated line hides an older rated one
        {"username": "bob", "anime_id": "2", "my_score": "8", "my_last_updated": "100"},
        {"username": "bob", "anime_id": "2", "my_score": "0", "my_last_updated": "300"},
        # same edit time: the higher score wins; exact repeats count once
        {"username": "cy", "anime_id": "3", "my_score": "6", "my_last_updated": "50"},
        {"username": "cy", "anime_id": "3", "my_score": "7", "my_last_updated": "50"},
        {"username": "cy", "anime_id": "3", "my_score": "7", "my_last_updated": "50"},
        # names are case-sensitive
        {"username": "Cy", "anime_id": "3", "my_score": "2", "my_last_updated": "50"},
        # no user or no title: not an entry
        {"username": None, "anime_id": "3", "my_score": "7", "my_last_updated": "50"},
        {"username": "dee", "anime_id": "", "my_score": "7", "my_last_updated": "50"},
    ]
    ratings = rt.ratings(table(spark, "list_entries", rows))
    got = sorted((r.username, r.anime_id, r.my_score) for r in ratings.collect())
    assert got == [("Cy", 3, 2.0), ("ann", 1, 9.0), ("cy", 3, 7.0)]
    stamp = ratings.where("username = 'ann'").first().last_updated
    assert stamp == dt.datetime(1970, 1, 1, 0, 3, 20)


def test_quarantine_first_reason(spark):
    rows = [{"username": None, "anime_id": "x", "my_score": "abc", "my_last_updated": "1"},
            {"username": "a", "anime_id": "N/A", "my_score": "abc", "my_last_updated": "1"},
            {"username": "a", "anime_id": "4", "my_score": "abc", "my_last_updated": "1"},
            {"username": "a", "anime_id": "4", "my_score": "11", "my_last_updated": "1"},
            {"username": "a", "anime_id": "4", "my_score": "-1", "my_last_updated": "1"},
            {"username": "a", "anime_id": "4", "my_score": "0", "my_last_updated": "1"},
            {"username": "a", "anime_id": "4", "my_score": "11", "my_last_updated": "1"}]
    got = sorted(r.reason for r in rt.quarantined_lines(table(spark, "list_entries", rows)).collect())
    assert got == ["bad_score", "bad_title", "no_user", "out_of_range", "out_of_range",
                   "out_of_range"]


def test_hash_split_is_fixed_by_pair(spark):
    df = spark.createDataFrame([("u1", 10), ("u2", 20)], "username string, anime_id bigint")
    first = {(r.username, r.split) for r in rt.hash_split(df).collect()}
    again = {(r.username, r.split) for r in rt.hash_split(df.repartition(7)).collect()}
    assert first == again


def test_blocked_filter(spark):
    series = table(spark, "series", [{"anime_id": 1, "title": "a", "genre": "Drama, Gore"},
                                     {"anime_id": 2, "title": "b", "genre": "GORE"},
                                     {"anime_id": 3, "title": "c", "genre": None},
                                     {"anime_id": 3, "title": "c", "genre": None}])
    got = sorted(r.anime_id for r in cat.blocked_genre_filter(series, ["Gore"]).collect())
    assert got == [2, 3]


def test_catalog_cards(spark):
    series = table(spark, "series", [
        {"anime_id": 1, "title": "It&#039;s Jo&#039;s", "image_url": None, "related": "[]",
         "genre": None},
        {"anime_id": 2, "title": "a" * 21, "image_url": "https://media.oldcdn.invalid/x.jpg",
         "related": "{'x': 1}", "genre": "Drama, Action, Horror"},
        {"anime_id": 3, "title": "b" * 22, "image_url": "", "related": None, "genre": ", Action"}])
    got = {r.anime_id: r for r in cat.catalog_cards(series).collect()}
    assert got[1].card_title == "It's Jo's"
    assert got[1].image == "https://img.cdn.invalid/images/default.jpg"
    assert got[1].link == "https://site.invalid/" and got[1].tag1 == "Comedy"
    assert got[2].card_title == "a" * 21 and got[2].image == "https://img.cdn.invalid/x.jpg"
    assert got[2].link == "https://site.invalid/title/2"
    assert (got[2].tag1, got[2].tag2) == ("Drama", "Action")
    assert got[3].card_title == "b" * 21 + "..." and got[3].tag1 == "Comedy"
    assert got[3].tag2 == "Action"


def test_one_hot_drops_last(spark):
    titles = table(spark, "series", [{"anime_id": i, "title": "t", "type": v}
                                     for i, v in enumerate(["b", "a", "c", "c"])])
    idx = {r.value: r.idx for r in fx.category_index(titles, ["type"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    hot = {r.anime_id: (r.size, r.hot) for r in fx.one_hot_positions(titles, ["type"]).collect()}
    assert hot == {0: (2, None), 1: (2, 1), 2: (2, 0), 3: (2, 0)}


def test_item_profile_layout(spark):
    base = {"source": "s", "status": "st", "rating": "r", "episodes": "3", "score": 7.0,
            "scored_by": 1, "popularity": 2, "members": 3, "favorites": 4}
    series = table(spark, "series", [
        {**base, "anime_id": 1, "title": "x", "type": "TV", "genre": "Drama, Drama, Action"},
        {**base, "anime_id": 2, "title": "y", "type": "TV", "genre": "Action"},
        {**base, "anime_id": 3, "title": "z", "type": "OVA", "genre": None},
        {**base, "anime_id": 4, "title": "w", "type": None, "genre": "Action"}])
    got = {r.anime_id: list(r.f) for r in fx.item_profiles(series)
           .select("anime_id", fx.as_array("features").alias("f")).collect()}
    # type block (TV=0, OVA dropped), single-valued blocks are empty, then the
    # six counters, then tags by occurrences: Action 2, Drama 2, '' 1.
    assert sorted(got) == [1, 2, 3]
    assert got[1] == [1.0, 3.0, 7.0, 1.0, 2.0, 3.0, 4.0, 1.0, 2.0, 0.0]
    assert got[3] == [0.0, 3.0, 7.0, 1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 1.0]


def test_numeric_histogram_edges(spark):
    vals = spark.createDataFrame([("x", v) for v in [0.0, 4.0, 5.0, 10.0, None]]
                                 + [("k", 3.0), ("k", 3.0)], "column string, value double")
    got = {(r.column, r.bin): (r.lower, r.upper, r["count"])
           for r in prof.numeric_histogram(vals, 2).collect()}
    assert got == {("x", 1): (0.0, 5.0, 2), ("x", 2): (5.0, 10.0, 2), ("k", 1): (3.0, 3.0, 2)}


def test_correlation_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (None, 9.0, 2.0), (4.0, 4.0, 2.0)],
                               "a double, b double, c double")
    got = {(r.x, r.y): (r.n, r.r) for r in prof.correlation_matrix(df, ["a", "b", "c"], "t").collect()}
    assert got[("a", "b")][0] == 3 and math.isclose(got[("a", "b")][1], 0.928571, abs_tol=1e-6)
    assert got[("a", "c")] == (3, None) and got[("b", "c")] == (4, None)


def test_active_indices_sparse_and_dense(spark):
    df = spark.createDataFrame([(Vectors.sparse(4, [1, 3], [2.0, 5.0]),),
                                (Vectors.dense([0.0, 2.0, 0.0, 5.0]),)], ["v"])
    got = [r[0] for r in df.select(fx.active_indices(fx.as_array("v"))).collect()]
    assert got == [[1, 3], [1, 3]]


def test_mean_baselines_and_rmse(spark):
    train = spark.createDataFrame([(1, 10, 8.0), (1, 20, 4.0), (2, 10, 10.0), (2, 30, 6.0)],
                                  "user_id long, anime_id long, my_score double")
    held = spark.createDataFrame([(1, 30, 5.0), (2, 40, 9.0), (3, 10, 7.0)],
                                 "user_id long, anime_id long, my_score double")
    item = md.mean_baseline(train, held, "anime_id")
    user = md.mean_baseline(train, held, "user_id")
    assert sorted((r.user_id, r.prediction) for r in item.collect()) == [(1, 6.0), (2, 7.0), (3, 9.0)]
    assert sorted((r.user_id, r.prediction) for r in user.collect()) == [(1, 6.0), (2, 8.0), (3, 7.0)]
    assert math.isclose(md.rmse(item).first().rmse, 1.732051, abs_tol=1e-6)
    assert math.isclose(md.rmse(user).first().rmse, 0.816497, abs_tol=1e-6)


def test_blend_weights_and_fill(spark):
    df = spark.createDataFrame([(6.0, 6.0, 7.0, 5.0, 8.0), (float("nan"), None, 7.0, 7.0, 7.0)],
                               "p0 double, p1 double, p2 double, p3 double, p4 double")
    got = [r.prediction for r in md.blend(df, F.lit(7.0)).collect()]
    assert math.isclose(got[0], 7.2) and math.isclose(got[1], 7.0)


def test_every_title_may_have_its_own_category(spark):
    n = 300
    series = table(spark, "series", [
        {"anime_id": i, "title": "x", "type": "TV", "source": "s", "status": "st", "rating": "r", "airing": True,
         "aired": f"{{'from': '1998-04-03', 'to': '{i:04d}'}}", "duration": "1 hr.", "episodes": "3", "score": 7.0,
         "popularity": 2, "members": 3, "favorites": 4, "genre": "Drama"} for i in range(n)])
    got = {r.anime_id: r.features for r in fx.cleaned_item_profiles(series).collect()}
    # one place per text but the last, then eight numbers
    assert {f["size"] for f in got.values()} == {n - 1 + 8}
    assert [f.indices[0] for _, f in sorted(got.items())] == list(range(n))


def test_checkpoint_root_and_work_paths(spark):
    from reelrank.session import checkpoint_root, work_path

    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root + "/reelrank/job/")


def test_job_table_and_command_line(capsys):
    from reelrank.__main__ import main
    from reelrank.jobs import all_jobs

    jobs = all_jobs()
    assert "trending_answer" in jobs and "rating_model_report" in jobs and len(jobs) >= 60
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs)


def test_viewer_activity_uses_latest_edits(spark):
    line = {"username": "ann", "my_last_updated": "10", "my_rewatching": "0"}
    entries = table(spark, "list_entries", [
        {**line, "anime_id": "1", "my_score": "8"},
        {**line, "anime_id": "1.0", "my_score": "0", "my_last_updated": "20", "my_rewatching": "1"},
        {**line, "anime_id": "2", "my_score": "6"}, {**line, "anime_id": "3", "my_score": "9"},
        {**line, "anime_id": "3", "my_score": "9", "my_rewatching": "1"}])
    viewers = table(spark, "viewers", [{"user_id": 1, "username": "ann"}, {"user_id": 2, "username": "ann"},
                                       {"user_id": 3, "username": "Ann"}])
    got = sorted(tuple(r) for r in rt.viewer_activity(entries, viewers).collect())
    assert got == [(u, "ann", 3, 2, 7.5, 2 / 3) for u in (1, 2)]
