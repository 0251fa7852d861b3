"""Unaired titles for each viewer, by how they rate the genres.

A viewer's taste for a tag is the mean of their scores for titles with it;
a title matches by the mean taste over its tags.  A tag that the viewer never
rated counts as their overall mean, so a match is that mean plus a sum over
the viewer's own tags only: a product of two small matrices per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import split_tags
from reelrank.operators.catalog import distinct_titles

UPCOMING = "Not yet aired"
#: Titles sent to the executors at once, and viewers scored side by side.
SLAB, VIEWERS = 1 << 14, 256


def genre_tastes(ratings: DataFrame, series: DataFrame) -> DataFrame:
    """Per username: mean score and ``tastes``, its mean score per tag.

    Only ratings of catalog titles count.
    """
    tags = distinct_titles(series.select("anime_id", "genre")).select(
        "anime_id", F.array_distinct(split_tags("genre")).alias("tags"))
    rated = ratings.select("username", "anime_id", "my_score").join(tags, "anime_id")
    # the overall mean travels as one more entry, so ratings are joined and shuffled once
    per_tag = (rated.select("username", "my_score", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag"))
               .groupBy("username", "tag").agg(F.avg("my_score").alias("taste")))
    return per_tag.groupBy("username").agg(
        F.max(F.when(F.col("tag").isNull(), F.col("taste"))).alias("mean_score"),
        F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "taste"))).alias("tastes"))


def _match(slab: pa.Table, k: int):
    """The ``k`` best titles of a slab (ascending by id) for each viewer."""
    ids, tags = slab["anime_id"].to_numpy(), slab["tags"].combine_chunks()
    sizes = np.asarray(tags.value_lengths())
    known = pc.unique(tags.flatten())
    weights = np.zeros((len(known), len(ids)))
    of_title = np.repeat(np.arange(len(ids)), sizes)
    weights[pc.index_in(tags.flatten(), known).to_numpy(), of_title] = 1 / sizes[of_title]

    def match(batches):
        for whole in batches:
            for at in range(0, len(whole), VIEWERS):
                batch = whole.slice(at, VIEWERS)
                mean, tastes = batch.column(1).to_numpy(), batch.column(2)
                row = np.repeat(np.arange(len(batch)), np.asarray(tastes.value_lengths()))
                flat = tastes.flatten()
                slot = pc.fill_null(pc.index_in(flat.field(0), known), -1).to_numpy(False)
                above = np.zeros((len(batch), len(known)))
                there = slot >= 0
                above[row[there], slot[there]] = (flat.field(1).to_numpy(False) - mean[row])[there]
                # half up to 6 decimals; the small term absorbs the error of the sums
                scores = np.floor((mean[:, None] + above @ weights) * 1e6 + 0.5 + 1e-6) / 1e6
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                viewer = np.repeat(np.arange(len(batch)), best.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(viewer)), pa.array(ids[best.ravel()]),
                     pa.array(np.take_along_axis(scores, best, 1).ravel())],
                    names=["username", "anime_id", "match"])

    return match


def upcoming_by_taste(ratings: DataFrame, viewers: DataFrame, series: DataFrame, k: int = 10) -> DataFrame:
    """Each account's ``k`` best matching unaired titles, ties by the smaller id.

    Accounts whose name has no rating get none; accounts that share a name
    get equal lists.  Titles with equal tags match equally, so at most ``k``
    of them are compared; they go to the executors in slabs of bounded size.
    """
    upcoming = distinct_titles(series.select("anime_id", "title", "genre", "status")
                               .where(F.col("status") == UPCOMING))
    alike = Window.partitionBy("tags").orderBy("anime_id")
    candidates = (upcoming.select("anime_id", F.array_sort(F.array_distinct(split_tags("genre"))).alias("tags"))
                  .withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k)
                  .select("anime_id", "tags"))
    slabs = max(1, -(-candidates.count() // SLAB))
    bounds = [] if slabs == 1 else candidates.agg(F.percentile_approx(
        "anime_id", [i / slabs for i in range(1, slabs)], 100 * slabs)).first()[0]
    tastes = genre_tastes(ratings, series)
    lists, low = None, None
    for high in [*bounds, None]:
        part = candidates if low is None else candidates.where(F.col("anime_id") > low)
        part = part if high is None else part.where(F.col("anime_id") <= high)
        low = high
        found = tastes.mapInArrow(_match(part.orderBy("anime_id").toArrow(), k),
                                  "username string, anime_id bigint, match double")
        lists = found if lists is None else lists.unionByName(found)
    best = Window.partitionBy("username").orderBy(F.desc("match"), "anime_id")
    lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (viewers.select("user_id", "username").join(lists, "username")
            .join(upcoming.select("anime_id", "title"), "anime_id")
            .select("user_id", "rank", "anime_id", "title", "match"))
