"""Catalog titles grouped by their links to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog import distinct_titles
from reelrank.operators.components import connected_components
from reelrank.operators.sequence import positions_and_running_max
from reelrank.session import reliable_checkpoint

# How the catalog's text fields name a related title and the first air date.
RELATED_ID = r"'id': (\d+)"
AIRED_FROM = r"'from': '(\d{4}-\d{2}-\d{2})"


def title_links(series: DataFrame) -> DataFrame:
    """Pairs (a, b) of catalog titles of which one names the other as related.

    Ids outside the catalog link nothing.
    """
    named = (distinct_titles(series.select("anime_id", "related"))
             .select(F.col("anime_id").alias("a"),
                     F.explode(F.regexp_extract_all("related", F.lit(RELATED_ID))).alias("named"))
             .select("a", F.col("named").try_cast("bigint").alias("b")).where("a <> b").distinct())
    return named.join(series.select(F.col("anime_id").alias("b")).distinct(), "b", "left_semi").select("a", "b")


def franchise_watch_order(series: DataFrame) -> DataFrame:
    """Each title with its franchise and its place in the order of first airing.

    A franchise is all titles connected by any chain of links, named by its
    lowest id.  Titles without a valid first date come last; ties go by id.
    One franchise may hold most of the catalog, so all titles are ordered in
    ranges and counted from their franchise's first one.
    """
    titles = distinct_titles(series.select("anime_id", "title", "aired")).select(
        "anime_id", "title", F.regexp_extract("aired", AIRED_FROM, 1).try_cast("date").alias("first_aired"))
    franchise = connected_components(title_links(series)).withColumnRenamed("id", "anime_id")
    key = F.struct("franchise_id", F.col("first_aired").isNull().alias("undated"), "first_aired", "anime_id")
    placed = (titles.join(franchise, "anime_id", "left")
              .withColumn("franchise_id", F.coalesce("component", "anime_id")).withColumn("key", key))
    ordered = reliable_checkpoint(positions_and_running_max(
        placed.select("anime_id", "franchise_id", "title", "first_aired", "key"), "key", "anime_id"))
    sizes = ordered.groupBy("franchise_id").agg(F.min("position").alias("first"), F.count("*").alias("titles"))
    return ordered.join(sizes, "franchise_id").select(
        "anime_id", "franchise_id", (F.col("position") - F.col("first") + 1).cast("int").alias("position"),
        "title", "first_aired", "titles")
