"""A part of the ratings in which every viewer and every title has enough of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint

#: Removed viewers or titles that are sent to every task, instead of dealing out all ratings to meet them.
SENT = 200_000


def dense_ratings(ratings: DataFrame, per_viewer: int = 10, per_title: int = 10) -> DataFrame:
    """The largest set of ratings that leaves no viewer or title with too few.

    ``ratings``: one row per username and anime_id.  Removing a thin viewer
    can make a title thin and the other way round, so both are removed
    until nothing changes; the order has no influence on what is left.  All
    ratings are counted once.  A round then takes only the ratings that fell
    off the counts, so many rounds cost little more than a few, and no
    viewer's or title's ratings are gathered.  Adds viewer_ratings and
    title_ratings.
    """
    name, title = (F.lit(None).cast(ratings.schema[key].dataType).alias(key) for key in ("username", "anime_id"))

    def for_both(rows: DataFrame, n: int) -> DataFrame:
        """``n`` for the viewer and ``n`` for the title of each row; the other key is null."""
        keys = F.array(F.struct("username", title), F.struct(name, "anime_id"))
        return rows.select(F.inline(keys)).withColumn("n", F.lit(n))

    def totals(parts: DataFrame) -> DataFrame:
        return reliable_checkpoint(parts.groupBy("username", "anime_id").agg(F.sum("n").alias("n")).where("n > 0"))

    left = reliable_checkpoint(ratings.dropna(subset=["username", "anime_id"]))
    counts = totals(for_both(left, 1))
    thin = F.col("n") < F.when(F.col("username").isNotNull(), per_viewer).otherwise(per_title)
    # removed viewers and titles, with the round that they went in
    gone = counts.where("false").select("username", "anime_id", F.lit(0).alias("at"))
    first, now = F.least("username_at", "anime_id_at"), 0
    while True:
        now += 1
        gone = reliable_checkpoint(gone.unionByName(counts.where(thin).select("username", "anime_id", F.lit(now).alias("at"))))
        new, *sizes = gone.agg(F.count_if(F.col("at") == now), F.count("username"), F.count("anime_id")).first()
        if not new:
            break
        marked = left
        for key, size in zip(("username", "anime_id"), sizes):
            side = gone.where(F.col(key).isNotNull()).select(key, F.col("at").alias(f"{key}_at"))
            marked = marked.join(F.broadcast(side) if size <= SENT else side, key, "left")
        counts = totals(counts.where(~thin).unionByName(for_both(marked.where(first == now), -1)))
        if max(sizes) > SENT:
            left = reliable_checkpoint(marked.where(first.isNull()).select(*ratings.columns))
            gone = gone.where("false")
    viewers, titles = (counts.where(F.col(key).isNotNull()).select(key, F.col("n").alias(out))
                       for key, out in (("username", "viewer_ratings"), ("anime_id", "title_ratings")))
    return (left.join(viewers, "username").join(titles, "anime_id")
            .select(*ratings.columns, "viewer_ratings", "title_ratings"))
