"""Jobs without exact SQL, checked against brute force computed here."""

import math
from collections import defaultdict

import numpy as np

from reelrank.operators import features as fx
from reelrank.plans import audit_jobs, feature_jobs, model_jobs, profiling_jobs
from tests.builders import table
from tests.compare import duck_connection

RATINGS_SQL = r"""
WITH lines AS (
  SELECT username, TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS aid,
         TRY_CAST(trim(my_score) AS DOUBLE) AS score,
         TRY_CAST(trim(my_last_updated) AS DOUBLE) AS upd FROM list_entries),
cur AS (SELECT username, aid, score FROM lines WHERE username IS NOT NULL AND aid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY username, aid
                                   ORDER BY upd DESC NULLS LAST, score DESC NULLS LAST) = 1)
SELECT aid, score FROM cur WHERE score > 0 AND score <= 10
"""


def test_audience_estimate_within_bounds(spark, odd_dir):
    got = {r.anime_id: r.viewers for r in audit_jobs.approx_title_audience(spark, odd_dir).collect()}
    exact = dict(duck_connection(odd_dir).sql(r"""
        SELECT TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS aid,
               count(DISTINCT username)
        FROM list_entries WHERE username IS NOT NULL
          AND TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) IS NOT NULL
        GROUP BY aid""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, odd_dir):
    got = {r.anime_id: r for r in audit_jobs.approx_rating_quantiles(spark, odd_dir).collect()}
    scores = defaultdict(list)
    for aid, s in duck_connection(odd_dir).sql(RATINGS_SQL).fetchall():
        scores[aid].append(s)
    assert set(got) == set(scores)
    for aid, vals in scores.items():
        vals.sort()
        n = len(vals)
        row = got[aid]
        assert row.ratings == n
        slack = max(1.0, 0.01 * n)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            assert est in vals
            # ranks (1-based) at which the estimate occurs in the sorted list
            lo = vals.index(est) + 1
            hi = n - vals[::-1].index(est)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_training_frame_concatenates_vectors(spark, small_dir):
    frame = {(r.user_id, r.anime_id): list(r.features)
             for r in feature_jobs.assemble_training_frame(spark, small_dir).collect()}
    users = {r.user_id: (r.username, list(r.features))
             for r in feature_jobs.build_user_profiles(spark, small_dir).collect()}
    items = {r.anime_id: list(r.features)
             for r in feature_jobs.build_item_profiles(spark, small_dir).collect()}
    split = {(r.username, r.anime_id): r.split
             for r in model_jobs._split_ratings(spark, small_dir).collect()}
    want = {}
    for (name, aid) in split:
        for uid, (uname, uvec) in users.items():
            if uname == name and aid in items:
                want[(uid, aid)] = uvec + items[aid]
    assert frame == want


def test_blend_is_formula_over_exact_means(spark, small_dir):
    rows = model_jobs.blend_predictions(spark, small_dir).collect()
    assert rows
    frame = feature_jobs.assemble_training_frame(spark, small_dir).collect()
    train = [r for r in frame if r.split == "train"]
    g = np.mean([r.my_score for r in train])
    by_item, by_user = defaultdict(list), defaultdict(list)
    for r in train:
        by_item[r.anime_id].append(r.my_score)
        by_user[r.user_id].append(r.my_score)
    for r in rows:
        assert math.isclose(r.p0, np.mean(by_item[r.anime_id]) if r.anime_id in by_item else g)
        assert math.isclose(r.p1, np.mean(by_user[r.user_id]) if r.user_id in by_user else g)
        formula = 0.1 * (r.p0 + r.p1 + r.p2 + r.p3) + 0.6 * r.p4
        assert math.isclose(r.prediction, formula, rel_tol=1e-12)
        assert r.split in ("validation", "test")


def test_cleaned_item_layout(spark):
    base = {"source": "s", "status": "st", "rating": "r", "episodes": "3", "score": 7.0,
            "popularity": 2, "members": 3, "favorites": 4, "genre": "Drama"}
    series = table(spark, "series", [
        {**base, "anime_id": 1, "title": "x", "type": "TV", "airing": True,
         "aired": "{'from': '1998-04-03', 'to': None}", "duration": "1 hr. 5 min."},
        {**base, "anime_id": 2, "title": "y", "type": "TV", "airing": False,
         "aired": "{'from': '2001-01-01', 'to': None}", "duration": "24 min. per ep."},
        {**base, "anime_id": 3, "title": "z", "type": "TV", "airing": False,
         "aired": "{'from': '2001-01-01', 'to': None}", "duration": "Unknown"}])
    got = {}
    for r in fx.cleaned_item_profiles(series).collect():
        places = dict(zip(r.features.indices, r.features["values"]))
        got[r.anime_id] = [places.get(i, 0.0) for i in range(r.features["size"])]
    # Title 3 has no duration and is left out, and encoders are learned over
    # the kept titles: airing ties 1-1, so "false"=0 and "true" is dropped;
    # aired ties 1-1, so the 1998 text=0 and the 2001 text is dropped.  Then
    # episodes, score, popularity, members, favorites, the Drama count,
    # duration minutes and first-aired year.
    assert got == {1: [0.0, 1.0, 3.0, 7.0, 2.0, 3.0, 4.0, 1.0, 65.0, 1998.0],
                   2: [1.0, 0.0, 3.0, 7.0, 2.0, 3.0, 4.0, 1.0, 24.0, 2001.0]}


def test_profile_report_sizes_match_row_counts(spark, small_dir):
    report = profiling_jobs.profile_tables(spark, small_dir)
    sizes = {r.subject: r.value for r in report.where("section = 'sizes'").collect()}
    counts = {r.name: float(r.rows) for r in profiling_jobs.row_counts(spark, small_dir).collect()}
    assert sizes == counts
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"sizes", "summary", "type_shares", "top_genres", "categories",
                        "histogram", "grid", "correlation"}
