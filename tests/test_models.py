"""Invariants of the fitted models (quality itself is checked on planted data)."""

import math

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reelrank.operators import features as fx
from reelrank.operators import models as md
from reelrank.operators.joined_least_squares import fit_joined
from reelrank.plans import feature_jobs, model_jobs


def _ratings_by_account(spark, tables_dir):
    return model_jobs._ratings_by_account(spark, tables_dir)


def test_als_prediction_is_factor_dot_product(spark, small_dir):
    ratings = _ratings_by_account(spark, small_dir)
    model = md.fit_als(ratings.where("split = 'train'"))
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    held = ratings.where("split != 'train'").select("user_id", "anime_id")
    scored = md.als_predict(model, held).collect()
    assert scored
    for r in scored:
        dot = float(users[r.user_id] @ items[r.anime_id])
        assert math.isclose(r.prediction, dot, rel_tol=1e-5, abs_tol=1e-5)
    kept = {(r.user_id, r.anime_id) for r in scored}
    for r in held.collect():
        seen = r.user_id in users and r.anime_id in items
        assert ((r.user_id, r.anime_id) in kept) == seen


def test_factor_sides_are_train_ids(spark, small_dir):
    factors = model_jobs.als_fit_factors(spark, small_dir)
    train = _ratings_by_account(spark, small_dir).where("split = 'train'")
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    items = {r[0] for r in train.select("anime_id").distinct().collect()}
    got = factors.collect()
    assert {r.id for r in got if r.side == "user"} == users
    assert {r.id for r in got if r.side == "item"} == items
    assert all(len(r.factors) == 25 for r in got)


def test_int_ids_fail_clearly(spark):
    df = spark.createDataFrame([(2 ** 40, 1, 5.0)], "user_id long, anime_id long, my_score double")
    try:
        md.int_ids(df).collect()
    except Exception as e:
        assert "does not fit in 32 bits" in str(e)
    else:
        raise AssertionError("an id over 32 bits must fail")


def test_recommendation_lists(spark, small_dir):
    recs = model_jobs.recommend_all_users(spark, small_dir).collect()
    rated = _ratings_by_account(spark, small_dir, )
    titles = {r[0] for r in rated.select("anime_id").distinct().collect()}
    users = {r[0] for r in rated.select("user_id").distinct().collect()}
    assert {r.user_id for r in recs} == users
    for r in recs:
        ids = [e.anime_id for e in r.recommendations]
        scores = [e.rating for e in r.recommendations]
        assert len(ids) == min(10, len(titles)) and len(set(ids)) == len(ids)
        assert scores == sorted(scores, reverse=True)
        assert set(ids) <= titles


def test_forest_within_label_range_and_repeatable(spark, small_dir):
    frame = model_jobs._frame(spark, small_dir)
    train = frame.where("split = 'train'")
    lo, hi = train.agg(F.min("my_score"), F.max("my_score")).first()
    first = md.fit_forest(train).transform(frame).select("user_id", "anime_id", "prediction")
    second = md.fit_forest(train).transform(frame).select("user_id", "anime_id", "prediction")
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    assert all(lo - 1e-9 <= p <= hi + 1e-9 for _, _, p in a)


def test_linear_beats_train_mean_on_train(spark, small_dir):
    frame = model_jobs._frame(spark, small_dir)
    train = frame.where("split = 'train'")
    fitted = md.fit_linear(train)
    model_rmse = md.rmse(md.linear_predict(fitted, train)).first().rmse
    mean_rmse = md.rmse(train.withColumn("prediction", md.mean_of(train))).first().rmse
    assert model_rmse <= mean_rmse + 1e-9


def test_tuner_chooses_lowest(spark, small_dir):
    got = model_jobs.als_grid_tune(spark, small_dir).collect()
    assert len(got) == 2 and sum(r.chosen for r in got) == 1
    best = min(got, key=lambda r: r.rmse)
    assert best.chosen


def test_model_store_round_trip(spark, small_dir):
    got = model_jobs.model_store_round_trip(spark, small_dir).collect()
    assert got and all(r.before == r.after for r in got)


def test_report_rows_fixed_by_split(spark, small_dir):
    report = {(r.model, r.split): r for r in model_jobs.rating_model_report(spark, small_dir).collect()}
    assert set(report) == {("item_mean", "validation"), ("user_mean", "validation"),
                           ("forest", "validation"), ("linear", "validation"),
                           ("als", "validation"), ("blend", "validation"), ("blend", "test")}
    frame = feature_jobs.assemble_training_frame(spark, small_dir)
    n_val = frame.where("split = 'validation'").count()
    for m in ("item_mean", "user_mean", "forest", "linear"):
        assert report[(m, "validation")].rows == n_val
    known = frame.where("split = 'train'")
    for split in ("validation", "test"):
        rows = frame.where(f"split = '{split}'")
        n = (rows.join(known, "user_id", "left_semi").join(known, "anime_id", "left_semi")).count()
        assert report[("blend", split)].rows == n
    assert report[("als", "validation")].rows == report[("blend", "validation")].rows


def test_joined_least_squares_equal_a_fit_on_joined_rows(spark):
    r = np.random.default_rng(5)
    users, items = r.normal(size=(40, 3)) * [1, 100, 1e4], np.hstack([r.normal(size=(30, 4)), np.ones((30, 1))])
    pairs = [(u, t, float(users[u] @ [1, .01, 1e-4] + items[t, 0] + r.normal())) for u in range(40) for t in range(30)
             if r.random() < 0.4]
    x = np.array([np.concatenate([[1], users[u], items[t]]) for u, t, _ in pairs])
    scale = np.abs(x).max(0)
    want = (x / scale) @ np.linalg.lstsq(x / scale, np.array([y for *_, y in pairs]), rcond=None)[0]

    def table(vectors, key):
        return spark.createDataFrame([(n, Vectors.dense(v)) for n, v in enumerate(vectors)], [key, "features"])

    ratings = spark.createDataFrame(pairs, "user_id bigint, anime_id bigint, my_score double")
    sides = table(users, "user_id"), table(items, "anime_id")
    got = {(p.user_id, p.anime_id): p.prediction for p in fit_joined(ratings, *sides).predict(ratings, *sides).collect()}
    assert np.allclose([got[u, t] for u, t, _ in pairs], want, atol=1e-8)


def test_stored_models_score_as_before(spark, small_dir):
    rows = model_jobs.score_from_stored_models(spark, small_dir).collect()
    frame = feature_jobs.assemble_training_frame(spark, small_dir)
    assert len(rows) == frame.where("split <> 'train'").count()
    assert all(abs(x.fitted - x.prediction) < 1e-9 for x in rows)
    train = frame.where("split = 'train'")
    means = {x.anime_id: x[1] for x in train.groupBy("anime_id").avg("my_score").collect()}
    overall = train.agg({"my_score": "avg"}).first()[0]
    assert all(abs(x.p0 - means.get(x.anime_id, overall)) < 1e-9 for x in rows)
    assert all(abs(x.prediction - (x.p0 + x.p1 + x.p2 + x.p3) * 0.1 - 0.6 * x.p4) < 1e-9 for x in rows)


def test_factor_blocks_do_not_follow_shuffle_partitions(spark):
    """More blocks mean that every iteration sends the same factors more often."""
    ratings = spark.createDataFrame([(u, t, float(u * t % 10 + 1)) for u in range(40) for t in range(20)],
                                    "user_id long, anime_id long, my_score double")
    before, blocks = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (8, 30):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            model = md.fit_als(ratings, max_iter=1)
            blocks.append([side.rdd.getNumPartitions() for side in (model.userFactors, model.itemFactors)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert blocks[0] == blocks[1] == list(md.FACTOR_BLOCKS)


def test_frame_deals_a_popular_title_to_all_tasks(spark):
    ratings = spark.range(400).selectExpr("concat('v', id) AS username", "7L AS anime_id", "5.0D AS my_score")
    users = spark.createDataFrame([(i, f"v{i}", Vectors.dense([float(i)])) for i in range(400)],
                                  ["user_id", "username", "features"])
    items = spark.createDataFrame([(7, Vectors.dense([1.0, 2.0]))], ["anime_id", "features"])
    rows = fx.training_frame(ratings, users, items, tasks=4)
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()) < 200
    assert ({(r.user_id, tuple(r.features)) for r in rows.collect()}
            == {(r.user_id, tuple(r.features)) for r in fx.training_frame(ratings, users, items).collect()})


def test_factor_model_reads_its_ratings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(60).selectExpr("id % 6 AS user_id", "id div 6 AS anime_id", "1.0D + id % 9 AS my_score")
    md.fit_als(rows.mapInArrow(counted, rows.schema), rank=2, max_iter=2)
    assert read.value == 60
