"""Figures per single genre, over the catalog, the lists and the watch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import split_tags
from reelrank.operators.catalog import distinct_titles
from reelrank.operators.feed import watch_time_by_hour
from reelrank.operators.ratings import current_entries, real_score


def genre_performance(series: DataFrame, entries: DataFrame, events: DataFrame) -> DataFrame:
    """Per tag: its titles, their list entries, viewers, ratings and watch time.

    A title counts in full for each distinct tag it holds; a null genre is
    the tag ''.  Entries and events of titles outside the catalog are left
    out.  Viewers are counted by first reducing entries to one row per tag
    and viewer, so a common tag is spread over all tasks.
    """
    tags = (distinct_titles(series.select("anime_id", "genre"))
            .select("anime_id", F.explode(F.array_distinct(split_tags("genre"))).alias("tag")))
    score = F.when(real_score("my_score"), F.col("my_score"))
    per_viewer = (current_entries(entries).join(tags, "anime_id").groupBy("tag", "username")
                  .agg(F.count("*").alias("entries"), F.count(score).alias("ratings"),
                       F.sum(score).alias("total")))
    audience = per_viewer.groupBy("tag").agg(
        F.sum("entries").alias("entries"), F.count("*").alias("viewers"),
        F.sum("ratings").alias("ratings"), F.sum("total").alias("total"))
    watched = (watch_time_by_hour(events).groupBy("anime_id")
               .agg(F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"))
               .join(tags, "anime_id").groupBy("tag")
               .agg(F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes")))

    def count(name):
        return F.coalesce(name, F.lit(0)).alias(name)

    return (tags.groupBy("tag").agg(F.count("*").alias("titles"))
            .join(audience, "tag", "left").join(watched, "tag", "left")
            .select("tag", "titles", count("entries"), count("viewers"), count("ratings"),
                    F.try_divide("total", "ratings").alias("mean_score"), count("plays"),
                    F.coalesce("minutes", F.lit(0.0)).alias("minutes")))
