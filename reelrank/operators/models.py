"""Rating predictors, their blend and their evaluation.

Models: the title mean and the viewer mean (each falling back to the
train mean), a random forest on raw feature vectors, least squares on
standardized vectors, and alternating-least-squares matrix factorization.
The blend is a fixed weighted sum.  All fitting is Spark ML; means and
RMSE are aggregates, and the train mean is attached by a scalar subquery,
so nothing but model parameters and metrics reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root, reliable_checkpoint

LABEL = "my_score"
SEED = 42
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Blocks of viewers and of titles in the factor model.  There are fewer of titles, as
# viewers, whose factors are sent to them, are many more.
FACTOR_BLOCKS = (8, 4)
# Iterations of the factor model whose shuffle files are kept.
KEPT_ITERATIONS = 3

# Blend weights of the title mean, viewer mean, forest, linear model and
# factor model predictions.
BLEND_WEIGHTS = (0.1, 0.1, 0.1, 0.1, 0.6)


def mean_of(df: DataFrame, col: str = LABEL) -> Column:
    """The mean of ``col`` over ``df`` as a scalar-subquery column."""
    return df.select(F.avg(col)).scalar()


def mean_baseline(train: DataFrame, held: DataFrame, key: str, label: str = LABEL,
                  out: str = "prediction") -> DataFrame:
    """Predict each held-out row by its ``key``'s train mean, else the train mean."""
    means = train.groupBy(key).agg(F.avg(label).alias("_key_mean"))
    return (held.join(means, key, "left")
            .withColumn(out, F.coalesce(F.col("_key_mean"), mean_of(train, label)))
            .drop("_key_mean"))


def rmse(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the root mean squared error (null if none)."""
    err = F.col(prediction) - F.col(label)
    return df.agg(F.count("*").alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


# ---------------------------------------------------------------- forest, linear

def fit_forest(train: DataFrame, trees: int = 5, subsample: float = 0.1, depth: int = 5,
               seed: int = SEED, features: str = "features", label: str = LABEL):
    """Random forest regressor on unscaled feature vectors."""
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees,
                                 subsamplingRate=subsample, maxDepth=depth, seed=seed,
                                 maxMemoryInMB=1024).fit(train)


def fit_linear(train: DataFrame, max_iter: int = 10, features: str = "features",
               label: str = LABEL):
    """Least squares with intercept and no penalty on standardized vectors.

    Returns (scaler model, linear model); apply both with ``linear_predict``.
    """
    scaler = StandardScaler(inputCol=features, outputCol="_scaled", withMean=True,
                            withStd=True).fit(train)
    model = LinearRegression(featuresCol="_scaled", labelCol=label, maxIter=max_iter,
                             regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=False).fit(scaler.transform(train))
    return scaler, model


def linear_predict(fitted, df: DataFrame, out: str = "prediction") -> DataFrame:
    scaler, model = fitted
    return (model.setPredictionCol(out).transform(scaler.transform(df)).drop("_scaled"))


# ---------------------------------------------------------------- factor model

def int_ids(df: DataFrame, cols=("user_id", "anime_id")) -> DataFrame:
    """Cast id columns to int, failing clearly when one exceeds 32 bits."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(F.col(c).between(INT_MIN, INT_MAX), F.col(c).cast("int"))
                             .otherwise(F.raise_error(F.concat(
                                 F.lit(f"{c} does not fit in 32 bits: "),
                                 F.col(c).cast("string")))))
    return out


def als_estimator(rank: int = 25, reg: float = 0.1, max_iter: int = 10, seed: int = SEED,
                  num_user_blocks: int = FACTOR_BLOCKS[0], num_item_blocks: int = FACTOR_BLOCKS[1],
                  user: str = "user_id", item: str = "anime_id", label: str = LABEL) -> ALS:
    """Explicit-feedback ALS; held-out pairs with an unseen side are dropped.

    Title factors are checkpointed every few iterations, so that the shuffle
    files of the ones before can go while the fit still runs.
    """
    return ALS(rank=rank, regParam=reg, maxIter=max_iter, seed=seed, userCol=user,
               itemCol=item, ratingCol=label, coldStartStrategy="drop",
               implicitPrefs=False, nonnegative=False, numUserBlocks=num_user_blocks,
               numItemBlocks=num_item_blocks, checkpointInterval=KEPT_ITERATIONS)


def _factor_blocks(df: DataFrame) -> dict[str, int]:
    """ALS blocks per side: the session's ``spark.reelrank.factorBlocks`` for both,
    else ``FACTOR_BLOCKS``.

    Each iteration sends a viewer's factors to every block of titles that it
    rated, and a title's to every block of its viewers.  Blocks therefore don't
    grow with the data as shuffle partitions do: the factors would be sent ever
    more often.  A cluster of many cores may set more.
    """
    given = df.sparkSession.conf.get("spark.reelrank.factorBlocks", None)
    users, items = (int(given), int(given)) if given else FACTOR_BLOCKS
    return {"num_user_blocks": users, "num_item_blocks": items}


def fit_als(train: DataFrame, **params) -> ALSModel:
    # ALS reads its rows twice, so what they are joined from would be shuffled twice
    rows = reliable_checkpoint(int_ids(train.select("user_id", "anime_id", LABEL)))
    return als_estimator(**{**_factor_blocks(train), **params}).fit(rows)


def als_predict(model: ALSModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score pairs; pairs whose viewer or title has no factors are removed."""
    scored = model.transform(int_ids(df))
    return (scored.withColumnRenamed("prediction", out)
            .withColumn("user_id", F.col("user_id").cast("bigint"))
            .withColumn("anime_id", F.col("anime_id").cast("bigint")))


def als_factors(model: ALSModel) -> DataFrame:
    """(side, id, factors) for every viewer and title with factors."""
    users = model.userFactors.select(F.lit("user").alias("side"),
                                     F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("side"),
                                     F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    return users.unionByName(items)


def als_tune(train: DataFrame, ranks=(25,), regs=(0.1, 0.15), max_iter: int = 10,
             train_ratio: float = 0.8, seed: int = SEED) -> DataFrame:
    """Fit each grid point on ``train_ratio`` of ``train`` and score it by
    RMSE on the rest (pairs with an unseen side are dropped)."""
    checkpoint_root(train.sparkSession)
    als = als_estimator(max_iter=max_iter, seed=seed, **_factor_blocks(train))
    grid = (ParamGridBuilder().addGrid(als.rank, list(ranks))
            .addGrid(als.regParam, list(regs)).build())
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=LABEL,
                                    predictionCol="prediction")
    # Grid points are fitted side by side on the same fit rows.
    tvs = TrainValidationSplit(estimator=als, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=len(grid))
    fitted = tvs.fit(int_ids(train.select("user_id", "anime_id", LABEL)))
    metrics = list(fitted.validationMetrics)
    best = min(range(len(metrics)), key=lambda i: metrics[i])
    rows = [(int(pm[als.rank]), float(pm[als.regParam]), float(m), i == best)
            for i, (pm, m) in enumerate(zip(grid, metrics))]
    spark = train.sparkSession
    return spark.createDataFrame(rows, "rank INT, reg DOUBLE, rmse DOUBLE, chosen BOOLEAN")


# ---------------------------------------------------------------- blend

def blend(df: DataFrame, fill: Column, weights=BLEND_WEIGHTS,
          cols=("p0", "p1", "p2", "p3", "p4"), out: str = "prediction") -> DataFrame:
    """Weighted sum of prediction columns; a null or NaN one becomes ``fill``."""
    filled = df
    for c in cols:
        filled = filled.withColumn(c, F.coalesce(F.nanvl(F.col(c).cast("double"), fill), fill))
    total = sum((F.lit(w) * F.col(c) for w, c in zip(weights, cols)), F.lit(0.0))
    return filled.withColumn(out, total)


# ---------------------------------------------------------------- the experiment

def score_models(frame: DataFrame, als_train: DataFrame | None = None,
                 weights=BLEND_WEIGHTS, als_params: dict | None = None):
    """Fit every model on the train rows of ``frame`` and score its held-out rows.

    ``frame``: user_id, anime_id, my_score, split, features.  The factor
    model is fitted on ``als_train`` (train ratings attached to accounts)
    when given, else on the frame's train rows.  Returns (held-out rows
    with p0..p4 and prediction, fitted ALS model).  Rows whose viewer or
    title has no factors keep a null p4; ``blend`` fills it.
    """
    train = frame.where(F.col("split") == "train")
    held = frame.where(F.col("split") != "train")
    g = mean_of(train)

    scored = mean_baseline(train, held, "anime_id", out="p0")
    scored = mean_baseline(train, scored, "user_id", out="p1")
    forest = fit_forest(train)
    scored = forest.setPredictionCol("p2").transform(scored)
    scored = linear_predict(fit_linear(train), scored, out="p3")
    als = fit_als(als_train if als_train is not None else train, **(als_params or {}))
    factors = als_predict(als, held.select("user_id", "anime_id"), out="p4")
    scored = scored.join(factors, ["user_id", "anime_id"], "left")
    scored = scored.withColumn("als_kept", F.col("p4").isNotNull())
    return blend(scored, g, weights), als


def model_report(scored: DataFrame) -> DataFrame:
    """Validation RMSE and rows of every model, plus the blend on test.

    The factor model and the blend are scored only on pairs it keeps.
    """
    parts = [("item_mean", "p0", "validation"), ("user_mean", "p1", "validation"), ("forest", "p2", "validation"),
             ("linear", "p3", "validation"), ("als", "p4", "validation"), ("blend", "prediction", "validation"),
             ("blend", "prediction", "test")]
    figures = []
    for n, (_, column, split) in enumerate(parts):
        counts = F.col("split") == split
        if column in ("p4", "prediction"):
            counts &= F.col("als_kept")
        error = F.when(counts, F.pow(F.col(column) - F.col(LABEL), 2))
        figures += [F.count_if(counts).alias(f"n{n}"), F.sqrt(F.avg(error)).alias(f"e{n}")]
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(split).alias("split"), F.col(f"n{n}").alias("rows"),
                              F.col(f"e{n}").alias("rmse")) for n, (model, _, split) in enumerate(parts)])
    return scored.agg(*figures).select(F.inline(rows))


def quality_report(frame: DataFrame, als_train: DataFrame | None = None) -> DataFrame:
    """Validation RMSE of every model next to that of the train mean.

    ``frame``: user_id, anime_id, my_score, split, features.  One row per
    model (item_mean, user_mean, forest, linear, als, blend): rmse,
    global_rmse over the same rows, and whether the model beats it.
    """
    scored, _ = score_models(frame, als_train)
    val = scored.where(F.col("split") == "validation").withColumn(
        "global", mean_of(frame.where(F.col("split") == "train")))
    def err(c):
        return F.pow(F.col(c) - F.col(LABEL), 2)

    kept = F.col("als_kept")
    row = val.agg(
        *[F.sqrt(F.avg(err(c))).alias(m) for m, c in
          (("item_mean", "p0"), ("user_mean", "p1"), ("forest", "p2"), ("linear", "p3"))],
        F.sqrt(F.avg(F.when(kept, err("p4")))).alias("als"),
        F.sqrt(F.avg(F.when(kept, err("prediction")))).alias("blend"),
        F.sqrt(F.avg(err("global"))).alias("g_all"),
        F.sqrt(F.avg(F.when(kept, err("global")))).alias("g_kept"))
    entries = F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("rmse"),
                 F.col("g_kept" if m in ("als", "blend") else "g_all").alias("global_rmse"))
        for m in ("item_mean", "user_mean", "forest", "linear", "als", "blend")])
    return (row.select(F.inline(entries))
            .withColumn("beats", F.col("rmse") < F.col("global_rmse")))
