"""Rating-model jobs: baselines, forest, linear, factor model, blend, report."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import number
from reelrank.operators import features as fx
from reelrank.operators import models as md
from reelrank.operators import ratings as rt
from reelrank.operators.catalog import distinct_titles
from reelrank.operators.joined_least_squares import fit_joined
from reelrank.operators.list_quality import list_quality, popular_unseen
from reelrank.operators.similar_titles import also_liked
from reelrank.operators.top_items import best_items
from reelrank.plans.sql_common import RATINGS, SPLIT, TITLES, with_ctes
from reelrank.session import reliable_checkpoint, work_path
from reelrank.sources.list_store import ListStore
from reelrank.sources.model_bundle import RatingModels
from reelrank.sources.stores import read_parquet, report
from reelrank.sources.tables import read_table

RECS_SCHEMA = "user_id BIGINT, recommendations ARRAY<STRUCT<anime_id: INT, rating: FLOAT>>"
# List lines whose feature vectors one task holds.
LINES_PER_TASK = 400_000


def _split_ratings(spark, tables_dir):
    """Ratings with their split, as a lazy plan (for jobs that run one query)."""
    return rt.hash_split(rt.ratings(read_table(spark, tables_dir, "list_entries")))


def _shared_split(spark, tables_dir):
    """Ratings with their split, merged once and kept in the shared checkpoint
    folder: for jobs that fit models and then score, as separate Spark
    queries, over the same ratings (otherwise each query would merge the
    list entries again)."""
    return reliable_checkpoint(_split_ratings(spark, tables_dir).select(
        "username", "anime_id", "my_score", "split"))


def _attach_accounts(spark, tables_dir, ratings):
    """Ratings attached to every account with the same exact name."""
    accounts = read_table(spark, tables_dir, "viewers").select("user_id", "username")
    return ratings.join(accounts, "username")


def _ratings_by_account(spark, tables_dir, split=True):
    ratings = (_shared_split(spark, tables_dir) if split
               else rt.ratings(read_table(spark, tables_dir, "list_entries")))
    return _attach_accounts(spark, tables_dir, ratings)


def _frame_tasks(spark, tables_dir):
    """Tasks for a training frame.  Its vectors take far more room than the
    ratings that they are joined to, so their number follows the list lines
    and not the size of what is shuffled."""
    return max(1, -(-read_table(spark, tables_dir, "list_entries").count() // LINES_PER_TASK))


def _frame(spark, tables_dir, split=None):
    """The raw-recipe training frame, split, checkpointed once for reuse."""
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "raw")
    items = fx.item_profiles(read_table(spark, tables_dir, "series"))
    ratings = split if split is not None else _split_ratings(spark, tables_dir)
    return reliable_checkpoint(fx.training_frame(ratings, users, items, _frame_tasks(spark, tables_dir)))


HELD_COLS = ["user_id", "anime_id", "split", "my_score", "prediction"]


# ---------------------------------------------------------------- mean baselines

def _baseline(spark, tables_dir, key):
    ratings = _split_ratings(spark, tables_dir)
    train = ratings.where(F.col("split") == "train")
    held = ratings.where(F.col("split") != "train")
    return md.mean_baseline(train, held, key).select(
        "username", "anime_id", "split", "my_score", "prediction")


def item_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings predicted by the title's train mean (else the train mean)."""
    return _baseline(spark, tables_dir, "anime_id")


def user_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings predicted by the viewer's train mean (else the train mean)."""
    return _baseline(spark, tables_dir, "username")


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the global, title-mean and viewer-mean baselines per held-out split."""
    ratings = _split_ratings(spark, tables_dir)
    train = ratings.where(F.col("split") == "train")
    held = ratings.where(F.col("split") != "train")
    scored = md.mean_baseline(train, held, "anime_id", out="item_mean")
    scored = md.mean_baseline(train, scored, "username", out="user_mean")
    scored = scored.withColumn("global", md.mean_of(train))
    long = scored.unpivot(["split", "my_score"], ["global", "item_mean", "user_mean"],
                          "model", "prediction")
    err = F.col("prediction") - F.col("my_score")
    measured = long.groupBy("model", "split").agg(F.count("*").alias("rows"),
                                                 F.sqrt(F.avg(err * err)).alias("rmse"))
    # Every (model, split) pair appears, with 0 rows when a split is empty.
    grid = (read_table(spark, tables_dir, "list_entries").sparkSession
            .createDataFrame([(m, s) for m in ("global", "item_mean", "user_mean")
                              for s in ("validation", "test")], "model STRING, split STRING"))
    return (grid.join(measured, ["model", "split"], "left")
            .select("model", "split", F.coalesce("rows", F.lit(0)).alias("rows"), "rmse"))


# ---------------------------------------------------------------- forest, linear

def forest_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (5 trees, 10% subsample, depth 5) scored on held-out rows."""
    frame = _frame(spark, tables_dir)
    model = md.fit_forest(frame.where(F.col("split") == "train"))
    return model.transform(frame.where(F.col("split") != "train")).select(*HELD_COLS)


def linear_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalized least squares on standardized vectors, scored on held-out rows.

    The fit is exact and needs no feature vector per rating.
    """
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "raw")
    items = fx.item_profiles(read_table(spark, tables_dir, "series"))
    rows = reliable_checkpoint(_attach_accounts(spark, tables_dir, _split_ratings(spark, tables_dir)).select(
        "user_id", "anime_id", "split", "my_score"))
    model = fit_joined(rows.where("split = 'train'"), users, items)
    return model.predict(rows.where("split <> 'train'"), users, items).select(*HELD_COLS)


# ---------------------------------------------------------------- factor model

def _als_train(spark, tables_dir, split=None):
    ratings = split if split is not None else _split_ratings(spark, tables_dir)
    return _attach_accounts(spark, tables_dir, ratings).where(F.col("split") == "train")


def als_fit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer and title factors of ALS (rank 25, reg 0.1, 10 iterations)."""
    return md.als_factors(md.fit_als(_als_train(spark, tables_dir)))


def als_predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out pairs scored by ALS; pairs with an unseen side are dropped."""
    ratings = _ratings_by_account(spark, tables_dir)
    model = md.fit_als(ratings.where(F.col("split") == "train"))
    held = ratings.where(F.col("split") != "train").select("user_id", "anime_id", "split",
                                                           "my_score")
    return (md.als_predict(model, held)
            .withColumn("prediction", F.col("prediction").cast("double"))
            .select(*HELD_COLS))


def als_grid_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of each ALS grid point (regularization 0.1 and 0.15) on an 80/20
    split of the train rows, and the chosen point."""
    return md.als_tune(_als_train(spark, tables_dir, _shared_split(spark, tables_dir)))


def model_store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted ALS model, reload it, and score held-out pairs with both."""
    ratings = _ratings_by_account(spark, tables_dir)
    model = md.fit_als(ratings.where(F.col("split") == "train"))
    path = work_path(spark, "als_model")
    model.write().overwrite().save(path)
    reloaded = ALSModel.load(path)
    held = ratings.where(F.col("split") != "train").select("user_id", "anime_id")
    before = md.als_predict(model, held, out="before")
    after = md.als_predict(reloaded, held, out="after")
    return before.join(after, ["user_id", "anime_id"], "full").select(
        "user_id", "anime_id", "before", "after")


def _lists(model: ALSModel, accounts: DataFrame | None = None, seen: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The model's best titles per viewer: all, or those in ``accounts``, less the ``seen`` ones."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    if accounts is not None:
        users = users.join(accounts.select("user_id"), "user_id", "left_semi")
    if seen is None:
        users = users.withColumn("seen", F.array())
    else:
        users = users.join(seen.groupBy("user_id").agg(F.collect_set("anime_id").alias("seen")), "user_id", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    return best_items(users, model.itemFactors, k)


def recommend_all_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Fit ALS on all ratings and store every viewer's top ``k`` titles.

    Writes the list store as Parquet ordered by user_id (so lookups by
    user prune files) and saves the model; returns the store as read back.
    """
    ratings = _ratings_by_account(spark, tables_dir, split=False)
    model = md.fit_als(ratings)
    root = work_path(spark, "recommendations")
    model.write().overwrite().save(f"{root}/model")
    lists = _lists(model, k=k)
    lists.repartitionByRange("user_id").sortWithinPartitions("user_id").write.mode("overwrite").parquet(f"{root}/lists")
    stored = read_parquet(spark, f"{root}/lists", f"{RECS_SCHEMA}, scored BIGINT")
    viewers, scored = stored.agg(F.count("*"), F.sum("scored")).first()
    pairs = viewers * model.itemFactors.count()
    report("recommend_all_users", path=root, pairs=pairs, share_scored=round((scored or 0) / max(1, pairs), 3))
    return stored.select("user_id", "recommendations")


def ranking_quality_report(spark: SparkSession, tables_dir: str, liked_from: float = 8.0, k: int = 10) -> DataFrame:
    """How well top-``k`` lists recover the test titles that viewers liked, for
    the factor model and for plain popularity."""
    rows = reliable_checkpoint(_attach_accounts(spark, tables_dir, _split_ratings(spark, tables_dir)).select(
        "user_id", "anime_id", "my_score", "split"))
    train = rows.where("split = 'train'")
    liked = (rows.where((F.col("split") == "test") & (F.col("my_score") >= liked_from)).select("user_id", "anime_id")
             .join(train, "user_id", "left_semi"))
    judged = liked.select("user_id").distinct()
    als = _lists(md.fit_als(train), judged, train, k).select(
        "user_id", F.posexplode("recommendations").alias("at", "entry")).select(
        "user_id", (F.col("at") + 1).alias("rank"), F.col("entry.anime_id").cast("bigint").alias("anime_id"))
    parts = [list_quality(reliable_checkpoint(lists), liked, train, k).select(F.lit(name).alias("model"), "*")
             for name, lists in (("als", als), ("popular", popular_unseen(train, judged, k)))]
    return parts[0].unionByName(parts[1])


def also_liked_titles(spark: SparkSession, tables_dir: str, min_common: int = 5, k: int = 10) -> DataFrame:
    """For every catalog title, the titles rated most alike by the same viewers."""
    titles = distinct_titles(read_table(spark, tables_dir, "series")).select("anime_id", "title")
    ratings = reliable_checkpoint(rt.ratings(read_table(spark, tables_dir, "list_entries")).select(
        "username", "anime_id", "my_score").join(titles, "anime_id", "left_semi"))
    return also_liked(ratings, min_common, k).join(
        titles.select(F.col("anime_id").alias("other_id"), F.col("title").alias("other_title")), "other_id").select(
        "anime_id", "rank", "other_id", "other_title", "similarity", "common")


def changed_viewer_list_update(spark: SparkSession, tables_dir: str, days: int = 365, k: int = 10) -> DataFrame:
    """Bring the stored lists up to date for viewers whose own lists changed lately.

    The stored lists become a store's first version; then only the parts with
    changed accounts are rewritten.  Returns the store as read back.
    """
    entries = read_table(spark, tables_dir, "list_entries")
    root = work_path(spark, "list_store")
    store = ListStore(spark, f"lists_{root.rsplit('/', 1)[1]}", root)
    store.create(read_table(spark, tables_dir, "saved_recs"))
    edited = entries.select("username", number("my_last_updated").alias("at"))
    since = edited.select(F.max("at") - days * 86400).scalar()
    changed = read_table(spark, tables_dir, "viewers").join(edited.where(F.col("at") > since), "username", "left_semi")
    model = md.fit_als(_ratings_by_account(spark, tables_dir, split=False))
    parts = store.replace(_lists(model, changed, k=k))
    report("changed_viewer_list_update", path=root, parts_rewritten=parts)
    return store.read()


# ---------------------------------------------------------------- blend, report

def blend_predictions(spark: SparkSession, tables_dir: str,
                      weights=md.BLEND_WEIGHTS) -> DataFrame:
    """The five model predictions and their weighted blend per held-out pair
    that the factor model keeps (weights of p0..p4, default 0.1 x 4, 0.6)."""
    split = _shared_split(spark, tables_dir)
    frame = _frame(spark, tables_dir, split)
    scored, _ = md.score_models(frame, _als_train(spark, tables_dir, split), weights)
    return scored.where("als_kept").select(
        "user_id", "anime_id", "split", "my_score", "p0", "p1", "p2", "p3", "p4", "prediction")


def rating_model_report(spark: SparkSession, tables_dir: str,
                        weights=md.BLEND_WEIGHTS) -> DataFrame:
    """The whole experiment: every model's validation RMSE with its row
    count, and the blend's test RMSE.  The split frame is checkpointed once
    and shared by every model; the fitted ALS model is saved."""
    scored, als = md.score_models(_frame(spark, tables_dir), weights=weights)
    path = work_path(spark, "report_als_model")
    als.write().overwrite().save(path)
    scored = reliable_checkpoint(scored.drop("features"))
    report("rating_model_report", model=path)
    return md.model_report(scored)


def score_from_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the five models once, store them as one bundle, and score every
    held-out rating from the bundle.

    ``fitted`` is the prediction of the models before they were stored.
    """
    series = read_table(spark, tables_dir, "series")
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "raw")
    split = _shared_split(spark, tables_dir)
    encoder = fx.item_encoder(series)
    tasks = _frame_tasks(spark, tables_dir)
    frame = reliable_checkpoint(fx.training_frame(split, users, fx.encoded_items(series, encoder), tasks))
    models = RatingModels.fit(frame.where("split = 'train'"), encoder)
    root = work_path(spark, "rating_models")
    models.save(root)

    stored = RatingModels.load(spark, root)
    held = fx.training_frame(split.where("split <> 'train'"), users, fx.encoded_items(series, stored.encoder), tasks)
    fitted = models.score(frame.where("split <> 'train'")).select("user_id", "anime_id", F.col("prediction").alias("fitted"))
    return stored.score(held).join(fitted, ["user_id", "anime_id"]).select(
        "user_id", "anime_id", "split", "my_score", "p0", "p1", "p2", "p3", "p4", "prediction", "fitted")


# ---------------------------------------------------------------- SQL stating each result

_MEANS = """
train AS (SELECT * FROM split_ratings WHERE split = 'train'),
held AS (SELECT * FROM split_ratings WHERE split <> 'train'),
g AS (SELECT avg(my_score) AS g FROM train),
item_means AS (SELECT anime_id, avg(my_score) AS m FROM train GROUP BY anime_id),
user_means AS (SELECT username, avg(my_score) AS m FROM train GROUP BY username)
"""

ITEM_MEAN_BASELINE_SQL = with_ctes(RATINGS, SPLIT, _MEANS) + """
SELECT h.username, h.anime_id, h.split, h.my_score, coalesce(i.m, g.g) AS prediction
FROM held h LEFT JOIN item_means i USING (anime_id) CROSS JOIN g
"""

USER_MEAN_BASELINE_SQL = with_ctes(RATINGS, SPLIT, _MEANS) + """
SELECT h.username, h.anime_id, h.split, h.my_score, coalesce(u.m, g.g) AS prediction
FROM held h LEFT JOIN user_means u USING (username) CROSS JOIN g
"""

#: Cosine over all viewers of the scores of two titles.
ALSO_LIKED_TITLES_SQL = with_ctes(TITLES, RATINGS) + """,
known AS (SELECT r.* FROM ratings r SEMI JOIN titles t USING (anime_id)),
squares AS (SELECT anime_id, sum(my_score * my_score) AS square FROM known GROUP BY anime_id),
pairs AS (
  SELECT a.anime_id, b.anime_id AS other_id, sum(a.my_score * b.my_score) AS product, count(*) AS common
  FROM known a JOIN known b ON a.username = b.username AND a.anime_id <> b.anime_id
  GROUP BY ALL HAVING count(*) >= 5),
scored AS (
  SELECT p.anime_id, p.other_id, p.common, round(p.product / sqrt(a.square * b.square), 6) AS similarity
  FROM pairs p JOIN squares a ON a.anime_id = p.anime_id JOIN squares b ON b.anime_id = p.other_id)
SELECT anime_id, CAST(place AS INTEGER) AS rank, other_id, title AS other_title, similarity, common
FROM (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, common DESC, other_id) AS place
      FROM scored QUALIFY place <= 10)
JOIN (SELECT anime_id AS other_id, title FROM titles) USING (other_id)
"""

BASELINE_RMSE_SQL = with_ctes(RATINGS, SPLIT, _MEANS) + """,
scored AS (
  SELECT h.split, h.my_score, g.g AS global, coalesce(i.m, g.g) AS item_mean,
         coalesce(u.m, g.g) AS user_mean
  FROM held h LEFT JOIN item_means i USING (anime_id) LEFT JOIN user_means u USING (username)
  CROSS JOIN g),
long_rows AS (
  SELECT split, my_score, 'global' AS model, global AS p FROM scored
  UNION ALL SELECT split, my_score, 'item_mean', item_mean FROM scored
  UNION ALL SELECT split, my_score, 'user_mean', user_mean FROM scored),
grid AS (SELECT * FROM (VALUES ('global'), ('item_mean'), ('user_mean')) m(model),
                       (VALUES ('validation'), ('test')) s(split))
SELECT grid.model, grid.split, count(l.p) AS rows, sqrt(avg((l.p - l.my_score) ^ 2)) AS rmse
FROM grid LEFT JOIN long_rows l USING (model, split)
GROUP BY grid.model, grid.split
"""
