"""Data-quality jobs over viewers and list entries, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import whole_number
from reelrank.operators import catalog as cat
from reelrank.operators import feed
from reelrank.operators import ratings as rt
from reelrank.operators import sketches as sk
from reelrank.plans.sql_common import RATINGS, TITLES, with_ctes
from reelrank.session import work_path
from reelrank.sources.stores import read_parquet, report, write_parquet
from reelrank.sources.tables import read_table

VIEWER_COUNTERS = ["user_watching", "user_completed", "user_onhold", "user_dropped",
                   "user_plantowatch", "user_days_spent_watching", "stats_rewatched",
                   "stats_episodes"]


def ingest_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accounts usable for training (name and episode count
    present, counters as doubles) and report how many were left out."""
    viewers = read_table(spark, tables_dir, "viewers")
    usable = (viewers.where(F.col("username").isNotNull() & F.col("stats_episodes").isNotNull())
              .select("user_id", "username",
                      *[F.col(c).cast("double").alias(c) for c in VIEWER_COUNTERS]))
    path = write_parquet(usable, work_path(spark, "viewers"), sort_within=["user_id"])
    stored = read_parquet(spark, path)
    read_rows, kept = viewers.count(), stored.count()
    report("ingest_viewers", rows_read=read_rows, kept=kept, left_out=read_rows - kept, path=path)
    return stored


def orphan_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose viewer name or title is unknown, with distinct keys.

    Both kinds are always reported, with 0 when there are none.
    """
    ratings = rt.ratings(read_table(spark, tables_dir, "list_entries"))
    names = read_table(spark, tables_dir, "viewers").select("username").distinct()
    titles = cat.distinct_titles(read_table(spark, tables_dir, "series")).select("anime_id")
    unknown_user = ratings.join(names, "username", "left_anti")
    unknown_title = ratings.join(titles, "anime_id", "left_anti")

    def summary(df, kind, key):
        return df.agg(F.count("*").alias("entries"),
                      F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(kind).alias("kind"), "entries", "distinct_keys")

    return summary(unknown_user, "unknown_user", "username").unionByName(
        summary(unknown_title, "unknown_title", "anime_id"))


def catalog_counter_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's scraped counters next to those recounted from lists.

    One row per catalog title: members, scored_by, favorites and score as
    scraped, and as recounted from current list entries (entries, entries
    with a real score, perfect scores, mean real score; 0 and null for a
    title nobody lists), with the member and score gaps.  Large gaps flag
    stale scrapes or lists exported from another site snapshot.
    """
    current = rt.current_entries(read_table(spark, tables_dir, "list_entries"))
    real = rt.real_score("my_score")
    counts = current.groupBy("anime_id").agg(
        F.count("*").alias("list_members"),
        F.count_if(real).alias("list_scored_by"),
        F.count_if(F.col("my_score") == 10).alias("list_favorites"),
        F.avg(F.when(real, F.col("my_score"))).alias("list_score"))
    titles = cat.distinct_titles(read_table(spark, tables_dir, "series").select(
        "anime_id", "members", "scored_by", "favorites", "score"))
    joined = titles.join(counts, "anime_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "anime_id", "members", "scored_by", "favorites", "score",
        F.coalesce("list_members", zero).alias("list_members"),
        F.coalesce("list_scored_by", zero).alias("list_scored_by"),
        F.coalesce("list_favorites", zero).alias("list_favorites"),
        "list_score",
        (F.col("members") - F.coalesce("list_members", zero)).alias("members_gap"),
        (F.col("score") - F.col("list_score")).alias("score_gap"))


def approx_title_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers listing each title (HyperLogLog++)."""
    lines = (read_table(spark, tables_dir, "list_entries")
             .select("username", whole_number("anime_id").alias("anime_id"))
             .where(F.col("username").isNotNull() & F.col("anime_id").isNotNull()))
    return sk.distinct_per_key(lines, "anime_id", "username")


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rating count and approximate median and 90th percentile per title."""
    ratings = rt.ratings(read_table(spark, tables_dir, "list_entries"))
    return sk.quantiles_per_key(ratings, "anime_id", "my_score")


def approx_trending_heavy_hitters(spark: SparkSession, tables_dir: str,
                                  share: float = 0.01) -> DataFrame:
    """Titles holding at least 1% of usable watch events, with their counts."""
    events = feed.usable_events(read_table(spark, tables_dir, "watch_events"))
    return sk.heavy_hitters(events, "anime_id", share)




# ---------------------------------------------------------------- SQL stating each result

INGEST_VIEWERS_SQL = "SELECT user_id, username, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in VIEWER_COUNTERS) + """
FROM viewers WHERE username IS NOT NULL AND stats_episodes IS NOT NULL
"""

ORPHAN_LIST_ENTRIES_SQL = with_ctes(TITLES, RATINGS) + """
SELECT 'unknown_user' AS kind, count(*) AS entries, count(DISTINCT username) AS distinct_keys
FROM ratings WHERE username NOT IN (SELECT username FROM viewers WHERE username IS NOT NULL)
UNION ALL
SELECT 'unknown_title', count(*), count(DISTINCT anime_id)
FROM ratings WHERE anime_id NOT IN (SELECT anime_id FROM titles)
"""

CATALOG_COUNTER_DRIFT_SQL = with_ctes(TITLES, RATINGS) + """,
counts AS (
  SELECT anime_id, count(*) AS list_members,
         count(*) FILTER (WHERE my_score > 0 AND my_score <= 10) AS list_scored_by,
         count(*) FILTER (WHERE my_score = 10) AS list_favorites,
         avg(my_score) FILTER (WHERE my_score > 0 AND my_score <= 10) AS list_score
  FROM current_entries GROUP BY anime_id)
SELECT t.anime_id, t.members, t.scored_by, t.favorites, t.score,
       coalesce(c.list_members, 0) AS list_members,
       coalesce(c.list_scored_by, 0) AS list_scored_by,
       coalesce(c.list_favorites, 0) AS list_favorites, c.list_score,
       t.members - coalesce(c.list_members, 0) AS members_gap,
       t.score - c.list_score AS score_gap
FROM titles t LEFT JOIN counts c USING (anime_id)
"""
