"""Rating jobs: ingestion of list lines, quarantine, means and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import whole_number
from reelrank.operators import catalog as cat
from reelrank.operators import ratings as rt
from reelrank.operators.editions import dense_ratings
from reelrank.plans.sql_common import RATINGS, SPLIT, TITLES, WHOLE, with_ctes
from reelrank.session import reliable_checkpoint, work_path
from reelrank.sources.stores import read_parquet, report, write_parquet
from reelrank.sources.tables import read_table


def _ratings(spark, tables_dir):
    return rt.ratings(read_table(spark, tables_dir, "list_entries"))


def ingest_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean ratings (latest edit per viewer and title, real scores only).

    Lines that cannot become ratings are written to a quarantine table
    beside it; both paths and sizes are reported.
    """
    entries = read_table(spark, tables_dir, "list_entries")
    clean = rt.ratings(entries).select("username", "anime_id", "my_score", "last_updated")
    root = work_path(spark, "list_entries")
    path = write_parquet(clean, f"{root}/ratings", sort_within=["username", "anime_id"])
    quarantine = write_parquet(rt.quarantined_lines(entries), f"{root}/quarantine")
    stored = read_parquet(spark, path)
    report("ingest_list_entries", ratings=stored.count(),
           quarantined=read_parquet(spark, quarantine).count(), path=path)
    return stored


def list_entry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot become ratings, with the first reason."""
    return rt.quarantined_lines(read_table(spark, tables_dir, "list_entries"))


def global_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and mean of all ratings (over ratings, not viewers or titles)."""
    return _ratings(spark, tables_dir).agg(
        F.count("*").alias("ratings"), F.avg("my_score").alias("mean_score"))


def mean_rating_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and mean of ratings per title id (catalog or not)."""
    return (_ratings(spark, tables_dir).groupBy("anime_id")
            .agg(F.count("*").alias("ratings"), F.avg("my_score").alias("mean_score")))


def mean_rating_per_viewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and mean of ratings per exact viewer name."""
    return (_ratings(spark, tables_dir).groupBy("username")
            .agg(F.count("*").alias("ratings"), F.avg("my_score").alias("mean_score")))


def title_counters_from_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience counters per title recomputed from current list entries.

    members: current entries; scored_by: entries with a real score;
    favorites: perfect scores; score: mean real score.
    """
    current = rt.current_entries(read_table(spark, tables_dir, "list_entries"))
    real = rt.real_score("my_score")
    return current.groupBy("anime_id").agg(
        F.count("*").alias("members"),
        F.count_if(real).alias("scored_by"),
        F.count_if(F.col("my_score") == 10).alias("favorites"),
        F.avg(F.when(real, F.col("my_score"))).alias("score"))


def hash_split_ratings(spark: SparkSession, tables_dir: str, seed: int = rt.SPLIT_SEED) -> DataFrame:
    """Each rating with its reproducible train/validation/test assignment."""
    return rt.hash_split(_ratings(spark, tables_dir), seed=seed).select(
        "username", "anime_id", "my_score", "split")


def normalize_title_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw title-id text of the feed and the lists, parsed.

    ``in_catalog`` tells whether the parsed id names a catalog title.  The
    distinct texts are few next to the lines, so each side is reduced
    map-side before the union and the catalog join.
    """
    feed = read_table(spark, tables_dir, "watch_events").select(F.col("anime_id").alias("raw"))
    lists = read_table(spark, tables_dir, "list_entries").select(F.col("anime_id").alias("raw"))
    raws = (feed.distinct().unionByName(lists.distinct()).distinct()
            .where(F.col("raw").isNotNull())
            .withColumn("anime_id", whole_number("raw")))
    catalog_ids = read_table(spark, tables_dir, "series").select(
        F.col("anime_id").alias("cid")).distinct()
    joined = raws.join(catalog_ids, raws.anime_id == catalog_ids.cid, "left")
    return joined.select("raw", "anime_id", F.col("cid").isNotNull().alias("in_catalog"))



def viewer_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how many titles it rated, its mean score and the share of
    its titles being rewatched."""
    return rt.viewer_activity(read_table(spark, tables_dir, "list_entries"),
                              read_table(spark, tables_dir, "viewers"))

def episode_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, how many viewers got how far: the episodes at which they give up."""
    return rt.episode_dropoff(read_table(spark, tables_dir, "list_entries"),
                              read_table(spark, tables_dir, "series"))


def publish_cleaned_edition(spark: SparkSession, tables_dir: str, per_viewer: int = 10,
                            per_title: int = 10) -> DataFrame:
    """Write ratings, accounts and titles that agree with each other.

    Only ratings of known accounts and catalog titles are kept, and among
    them only viewers and titles with enough ratings left.  The three
    tables lie side by side in one new folder; what was removed is
    reported.  Returns the written ratings.
    """
    viewers, series = read_table(spark, tables_dir, "viewers"), read_table(spark, tables_dir, "series")
    known = reliable_checkpoint(
        _ratings(spark, tables_dir).select("username", "anime_id", "my_score")
        .join(viewers.select("username"), "username", "left_semi")
        .join(series.select("anime_id"), "anime_id", "left_semi"))
    dense = dense_ratings(known, per_viewer, per_title).select(
        "username", "anime_id", "my_score", "viewer_ratings", "title_ratings")
    root = work_path(spark, "cleaned_edition")
    kept = read_parquet(spark, write_parquet(dense, f"{root}/ratings", sort_within=["username", "anime_id"]))
    write_parquet(viewers.join(kept.select("username"), "username", "left_semi").select(*viewers.columns),
                  f"{root}/accounts", sort_within=["user_id"])
    write_parquet(cat.typed_catalog(series).join(kept.select("anime_id"), "anime_id", "left_semi"),
                  f"{root}/titles", sort_within=["anime_id"])

    def sizes(ratings):
        return (ratings.count(), ratings.select("username").distinct().count(),
                ratings.select("anime_id").distinct().count())

    removed = [a - b for a, b in zip(sizes(known), sizes(kept))]
    report("publish_cleaned_edition", path=root, ratings_removed=removed[0], usernames_removed=removed[1],
           titles_removed=removed[2])
    return kept


# ---------------------------------------------------------------- SQL stating each result

EPISODE_DROPOFF_SQL = with_ctes(TITLES, f"""
latest AS (
  SELECT username, {WHOLE.format("anime_id")} AS aid, {WHOLE.format("my_watched_episodes")} AS watched
  FROM list_entries WHERE username IS NOT NULL AND aid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username, aid
                             ORDER BY TRY_CAST(trim(my_last_updated) AS DOUBLE) DESC NULLS LAST,
                                      TRY_CAST(trim(my_score) AS DOUBLE) DESC NULLS LAST,
                                      watched DESC NULLS LAST) = 1)""", f"""
lengths AS (SELECT anime_id, {WHOLE.format("episodes")} AS length FROM titles)""", """
last_episodes AS (
  SELECT anime_id, length, CASE WHEN length > 0 THEN least(watched, length) ELSE watched END AS episode
  FROM latest JOIN lengths ON anime_id = aid WHERE watched >= 1)""", """
stops AS (
  SELECT anime_id, episode, count(*) AS stopped, any_value(length) AS length
  FROM last_episodes GROUP BY anime_id, episode)""") + """
SELECT a.anime_id, a.episode, a.stopped, sum(b.stopped) FILTER (b.episode >= a.episode) AS reached,
       reached / sum(b.stopped) AS share, coalesce(a.episode = a.length, false) AS final
FROM stops a JOIN stops b ON a.anime_id = b.anime_id GROUP BY a.anime_id, a.episode, a.stopped, a.length
"""

# Each round keeps the ratings whose viewer and title had enough in the round before.
PUBLISH_CLEANED_EDITION_SQL = "WITH RECURSIVE " + RATINGS.strip() + """,
peeled AS (
  SELECT 0 AS round, username, anime_id, my_score,
         count(*) OVER (PARTITION BY username) AS v, count(*) OVER (PARTITION BY anime_id) AS t
  FROM ratings
  WHERE username IN (SELECT username FROM viewers) AND anime_id IN (SELECT anime_id FROM series)
  UNION ALL
  SELECT round + 1, username, anime_id, my_score,
         count(*) OVER (PARTITION BY username), count(*) OVER (PARTITION BY anime_id)
  FROM (SELECT *, min(least(v, t)) OVER () AS fewest FROM peeled)
  WHERE v >= 10 AND t >= 10 AND fewest < 10)
SELECT username, anime_id, my_score, v AS viewer_ratings, t AS title_ratings
FROM (SELECT *, min(least(v, t)) OVER (PARTITION BY round) AS fewest FROM peeled) WHERE fewest >= 10
"""

VIEWER_RATING_ACTIVITY_SQL = r"""
WITH lines AS (
  SELECT username, TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS aid,
         TRY_CAST(trim(my_score) AS DOUBLE) AS score, TRY_CAST(trim(my_last_updated) AS DOUBLE) AS upd,
         coalesce(my_rewatching = '1', false) AS again
  FROM list_entries),
latest AS (
  SELECT * FROM lines WHERE username IS NOT NULL AND aid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username, aid
                             ORDER BY upd DESC NULLS LAST, score DESC NULLS LAST, again DESC) = 1),
figures AS (
  SELECT username, count(*) AS titles, count(*) FILTER (score > 0 AND score <= 10) AS ratings,
         avg(score) FILTER (score > 0 AND score <= 10) AS mean_score, avg(again::INT) AS rewatched_share
  FROM latest GROUP BY username)
SELECT v.user_id, v.username, f.titles, f.ratings, f.mean_score, f.rewatched_share
FROM viewers v JOIN figures f USING (username)
"""

INGEST_LIST_ENTRIES_SQL = with_ctes(RATINGS) + """
SELECT username, anime_id, my_score, make_timestamp(CAST(upd * 1000000 AS BIGINT)) AS last_updated
FROM ratings
"""

LIST_ENTRY_QUARANTINE_SQL = f"""
SELECT username, anime_id, my_score, reason FROM (
  SELECT username, anime_id, my_score,
         CASE WHEN username IS NULL THEN 'no_user'
              WHEN {WHOLE.format('anime_id')} IS NULL THEN 'bad_title'
              WHEN TRY_CAST(trim(my_score) AS DOUBLE) IS NULL THEN 'bad_score'
              WHEN TRY_CAST(trim(my_score) AS DOUBLE) < 0
                   OR TRY_CAST(trim(my_score) AS DOUBLE) > 10 THEN 'out_of_range'
         END AS reason
  FROM list_entries) q
WHERE reason IS NOT NULL
"""

GLOBAL_MEAN_RATING_SQL = with_ctes(RATINGS) + """
SELECT count(*) AS ratings, avg(my_score) AS mean_score FROM ratings
"""

MEAN_RATING_PER_TITLE_SQL = with_ctes(RATINGS) + """
SELECT anime_id, count(*) AS ratings, avg(my_score) AS mean_score FROM ratings GROUP BY anime_id
"""

MEAN_RATING_PER_VIEWER_SQL = with_ctes(RATINGS) + """
SELECT username, count(*) AS ratings, avg(my_score) AS mean_score FROM ratings GROUP BY username
"""

TITLE_COUNTERS_FROM_LISTS_SQL = with_ctes(RATINGS) + """
SELECT anime_id, count(*) AS members,
       count(*) FILTER (WHERE my_score > 0 AND my_score <= 10) AS scored_by,
       count(*) FILTER (WHERE my_score = 10) AS favorites,
       avg(my_score) FILTER (WHERE my_score > 0 AND my_score <= 10) AS score
FROM current_entries GROUP BY anime_id
"""

HASH_SPLIT_RATINGS_SQL = with_ctes(RATINGS, SPLIT) + """
SELECT username, anime_id, my_score, split FROM split_ratings
"""

NORMALIZE_TITLE_IDS_SQL = f"""
WITH raws AS (SELECT anime_id AS raw FROM watch_events WHERE anime_id IS NOT NULL
              UNION SELECT anime_id FROM list_entries WHERE anime_id IS NOT NULL),
ids AS (SELECT DISTINCT anime_id AS cid FROM series)
SELECT raw, {WHOLE.format('raw')} AS anime_id,
       {WHOLE.format('raw')} IN (SELECT cid FROM ids) IS TRUE AS in_catalog
FROM raws
"""
