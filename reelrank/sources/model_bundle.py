"""The rating models with all that scoring needs, stored as one versioned bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import models as md

_PARTS = {"encoder": PipelineModel, "scaler": StandardScalerModel, "linear": LinearRegressionModel,
          "forest": RandomForestRegressionModel, "factors": ALSModel}


@dataclass
class RatingModels:
    """Fitted indexes, scaling and models, and the means of the train rows."""

    encoder: PipelineModel
    scaler: StandardScalerModel
    linear: LinearRegressionModel
    forest: RandomForestRegressionModel
    factors: ALSModel
    title_means: DataFrame
    viewer_means: DataFrame
    mean: float

    @classmethod
    def fit(cls, train: DataFrame, encoder: PipelineModel) -> RatingModels:
        """Fit all models on ``train``: user_id, anime_id, my_score, features."""
        means = [train.groupBy(key).agg(F.avg(md.LABEL).alias("mean")) for key in ("anime_id", "user_id")]
        return cls(encoder, *md.fit_linear(train), md.fit_forest(train), md.fit_als(train), *means,
                   train.agg(F.avg(md.LABEL)).first()[0])

    def score(self, rows: DataFrame, weights=md.BLEND_WEIGHTS) -> DataFrame:
        """Add p0 to p4 and prediction to ``rows`` (as for ``fit``); no row is dropped.

        p0 is the title's mean, p1 the viewer's, p2 the forest, p3 the linear
        model, p4 the factor model; what a title or viewer without train rows
        lacks is the mean of all train rows.
        """
        scored = (rows.join(self.title_means.withColumnRenamed("mean", "p0"), "anime_id", "left")
                  .join(self.viewer_means.withColumnRenamed("mean", "p1"), "user_id", "left"))
        scored = self.forest.setPredictionCol("p2").transform(scored)
        scored = md.linear_predict((self.scaler, self.linear), scored, out="p3")
        pairs = md.als_predict(self.factors, rows.select("user_id", "anime_id"), out="p4")
        scored = scored.join(pairs, ["user_id", "anime_id"], "left")
        return md.blend(scored, F.lit(self.mean), weights)

    def save(self, root: str) -> int:
        """Store everything as the next version under ``root``; returns its number."""
        spark = self.title_means.sparkSession
        version = max(versions(spark, root), default=0) + 1
        path = f"{root}/version={version}"
        for part in _PARTS:
            getattr(self, part).write().save(f"{path}/{part}")
        self.title_means.write.parquet(f"{path}/title_means")
        self.viewer_means.write.parquet(f"{path}/viewer_means")
        # written last: a version without it is not complete
        spark.createDataFrame([(self.mean,)], "mean double").coalesce(1).write.json(f"{path}/complete")
        return version

    @classmethod
    def load(cls, spark: SparkSession, root: str, version: int | None = None) -> RatingModels:
        """A stored version, by default the newest complete one."""
        path = f"{root}/version={version or max(versions(spark, root))}"
        return cls(**{part: kind.load(f"{path}/{part}") for part, kind in _PARTS.items()},
                   title_means=spark.read.parquet(f"{path}/title_means"),
                   viewer_means=spark.read.parquet(f"{path}/viewer_means"),
                   mean=spark.read.schema("mean double").json(f"{path}/complete").first().mean)


def versions(spark: SparkSession, root: str) -> list[int]:
    """The complete versions under ``root``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/complete/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getParent().getName().split("=")[1]) for f in found or [])
