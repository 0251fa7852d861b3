"""Least squares over joined tables, without a feature vector per rating.

The features of a rating are its viewer's vector and its title's.  The sums
that least squares needs follow from each table by itself: every viewer and
title counts as often as it is rated, and what the two have in common needs
only the sum of the viewer vectors per title.  A prediction is one number per
viewer plus one per title, so scoring joins numbers and no vectors either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.features import as_array


def _sum_of_products(rows: DataFrame, left: Column, right: Column) -> np.ndarray:
    """The sum over rows of the outer product of two arrays."""

    def multiplied(batches):
        total = None
        for batch in batches:
            if len(batch):
                a, b = (np.array(column.to_pylist(), float) for column in batch.columns)
                total = a.T @ b if total is None else total + a.T @ b
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()]), pa.array([len(total)])], names=["sums", "height"])

    def added(batches):
        total, height = None, 0
        for batch in batches:
            for row, height in zip(batch.column(0), batch.column(1).to_pylist()):
                values = row.values.to_numpy()
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([height])], names=["sums", "height"])

    # one small matrix per task, added up as they stream through one task
    schema = "sums array<double>, height long"
    row = rows.select(left.alias("left"), right.alias("right")).mapInArrow(multiplied, schema).repartition(1).mapInArrow(added, schema).first()
    return np.array(row.sums).reshape(row.height, -1) if row else np.zeros((0, 0))


@dataclass
class JoinedLinearModel:
    """An intercept and one coefficient per viewer and title feature."""

    intercept: float
    viewer: list[float]
    title: list[float]

    def predict(self, ratings: DataFrame, users: DataFrame, items: DataFrame, out: str = "prediction") -> DataFrame:
        """Add ``out`` to ``ratings``: user_id, anime_id; needs both sides' features."""
        def part(rows, key, coefficients, name):
            dot = F.aggregate(F.zip_with(as_array("features"), F.array(*map(F.lit, coefficients)), lambda x, w: x * w),
                              F.lit(0.0), lambda total, x: total + x)
            return rows.select(key, dot.alias(name))

        return (ratings.join(part(users, "user_id", self.viewer, "_viewer"), "user_id")
                .join(part(items, "anime_id", self.title, "_title"), "anime_id")
                .withColumn(out, F.lit(self.intercept) + F.col("_viewer") + F.col("_title")).drop("_viewer", "_title"))


def fit_joined(train: DataFrame, users: DataFrame, items: DataFrame, label: str = "my_score") -> JoinedLinearModel:
    """Least squares with intercept on standardized features.

    ``train``: user_id, anime_id and the label; ``users`` and ``items``:
    their id and ``features``.  Features that are constant on the train rows
    get no weight; of several best fits, the one of least weights is taken.
    """
    users = users.select("user_id", as_array("features").alias("u"))
    items = items.select("anime_id", as_array("features").alias("t"))
    first = users.select(F.size("u").alias("n")).first()
    if first is None:
        return JoinedLinearModel(0.0, [], [])
    d = first.n
    known = train.join(users, "user_id").join(items.select("anime_id"), "anime_id", "left_semi")
    counts = [F.count("*").cast("double").alias("n"), F.sum(label).alias("y")]
    per_title = (known.groupBy("anime_id").agg(*counts, F.array(*[F.sum(F.col("u")[k]) for k in range(d)]).alias("us"))
                 .join(items, "anime_id"))
    per_user = known.groupBy("user_id").agg(*counts).join(users, "user_id")

    def sums(rows: DataFrame, own: str, *others: Column) -> np.ndarray:
        v = F.concat(F.array(F.lit(1.0)), own)
        return _sum_of_products(rows, F.concat(F.transform(v, lambda x: x * F.col("n")), *others), v)

    by_user, by_title = sums(per_user, "u", F.array("y")), sums(per_title, "t", F.col("us"), F.array("y"))
    if not by_user.size:
        return JoinedLinearModel(0.0, [0.0] * d, [])
    uu, tt, ut = by_user[:-1], by_title[:-1 - d], by_title[-1 - d:-1, 1:]
    total, y_mean = uu[0, 0], by_user[-1, 0] / uu[0, 0]
    products = np.block([[uu[1:, 1:], ut], [ut.T, tt[1:, 1:]]])
    mean = np.append(uu[0, 1:], tt[0, 1:]) / total
    with_label = np.append(by_user[-1, 1:], by_title[-1, 1:])
    centred = products - total * np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(centred), 0))
    varies = spread > 1e-7 * np.sqrt(np.diag(products))
    scale = np.where(varies, spread, 1.0)
    matrix = np.where(np.outer(varies, varies), centred / np.outer(scale, scale), 0.0)
    aim = np.where(varies, (with_label - total * mean * y_mean) / scale, 0.0)
    weights = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ aim / scale
    return JoinedLinearModel(float(y_mean - weights @ mean), weights[:d].tolist(), weights[d:].tolist())
