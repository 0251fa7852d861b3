"""Catalog jobs: ingestion, top lists, display cards and the genre block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.parsing import split_tags
from reelrank.operators import catalog as cat
from reelrank.operators import franchises, genres
from reelrank.plans.sql_common import EVENTS, RATINGS, TITLES, WHOLE, with_ctes
from reelrank.session import work_path
from reelrank.sources.files import read_csv, write_csv
from reelrank.sources.stores import read_parquet, report, write_parquet
from reelrank.sources.tables import read_table


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed catalog (one row per title) and return it as stored.

    Reports how many repeated pages were dropped.
    """
    series = read_table(spark, tables_dir, "series")
    path = write_parquet(cat.typed_catalog(series), work_path(spark, "catalog"),
                         sort_within=["anime_id"])
    typed = read_parquet(spark, path)
    read_rows, kept = series.count(), typed.count()
    report("ingest_catalog", rows_read=read_rows, titles=kept,
           repeats_dropped=read_rows - kept, path=path)
    return typed


TYPED_CATALOG_CSV_SCHEMA = (
    "anime_id BIGINT, title STRING, type STRING, source STRING, status STRING, rating STRING, "
    "airing BOOLEAN, episodes BIGINT, score DOUBLE, scored_by DOUBLE, popularity DOUBLE, "
    "members DOUBLE, favorites DOUBLE, genre STRING, image_url STRING, related STRING")


def catalog_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the typed catalog as CSV and load it back with its schema.

    Tags are not a CSV field; they are derived again from the genre text
    on load, as ingestion does.
    """
    typed = cat.typed_catalog(read_table(spark, tables_dir, "series")).drop("tags")
    path = write_csv(typed, work_path(spark, "catalog_csv"))
    loaded = read_csv(spark, path, TYPED_CATALOG_CSV_SCHEMA)
    return loaded.withColumn("tags", split_tags("genre")).select(*cat.typed_catalog_columns())


def genre_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large each genre's catalog, audience and watch time are, and how
    well its titles are rated."""
    return genres.genre_performance(read_table(spark, tables_dir, "series"),
                                    read_table(spark, tables_dir, "list_entries"),
                                    read_table(spark, tables_dir, "watch_events"))


def top_by_audience(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten titles with the largest audience (members), with their score."""
    return cat.top_by_audience(read_table(spark, tables_dir, "series"), k)


def top_rated_titles(spark: SparkSession, tables_dir: str,
                     min_audience: float = 1000, k: int = 10) -> DataFrame:
    """The ten best-scored titles among those with more than 1000 members."""
    return cat.top_rated(read_table(spark, tables_dir, "series"), min_audience, k)


def popular_fallback(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most-favourited titles with episodes, for viewers without a list."""
    return cat.popular_fallback(read_table(spark, tables_dir, "series"), k)


def catalog_cards(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Display-card fields per title: short decoded title, image, link, two tags.

    ``settings`` override the image hosts, placeholder image, site address,
    title length and default tag (see ``operators.catalog.CARD_DEFAULTS``).
    """
    return cat.catalog_cards(read_table(spark, tables_dir, "series"), **settings)


def blocked_genre_filter(spark: SparkSession, tables_dir: str,
                         terms=cat.DEFAULT_BLOCKED) -> DataFrame:
    """Catalog titles whose genre names no blocked term."""
    return cat.blocked_genre_filter(read_table(spark, tables_dir, "series"), terms)


def franchise_watch_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related titles as franchises, each listed in the order it aired."""
    return franchises.franchise_watch_order(read_table(spark, tables_dir, "series"))


# ---------------------------------------------------------------- SQL stating each result

FRANCHISE_WATCH_ORDER_SQL = "WITH RECURSIVE " + TITLES + r""",
named AS (
  SELECT anime_id AS a, TRY_CAST(unnest(regexp_extract_all(related, '''id'': (\d+)', 1)) AS BIGINT) AS b
  FROM titles),
links AS (
  SELECT a, b FROM named WHERE b IN (SELECT anime_id FROM titles)
  UNION SELECT b, a FROM named WHERE b IN (SELECT anime_id FROM titles)),
reachable AS (
  SELECT anime_id AS a, anime_id AS b FROM titles
  UNION SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b),
franchises AS (SELECT a AS anime_id, min(b) AS franchise_id, count(*) AS titles FROM reachable GROUP BY a),
dated AS (
  SELECT anime_id, title, TRY_CAST(regexp_extract(aired, '''from'': ''(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS first_aired
  FROM titles)
SELECT anime_id, franchise_id,
       row_number() OVER (PARTITION BY franchise_id ORDER BY first_aired NULLS LAST, anime_id) AS position,
       title, first_aired, f.titles
FROM dated JOIN franchises f USING (anime_id)
"""

INGEST_CATALOG_SQL = with_ctes(TITLES) + f"""
SELECT anime_id, title, type, source, status, rating, airing,
       {WHOLE.format('episodes')} AS episodes,
       CAST(score AS DOUBLE) AS score, CAST(scored_by AS DOUBLE) AS scored_by,
       CAST(popularity AS DOUBLE) AS popularity, CAST(members AS DOUBLE) AS members,
       CAST(favorites AS DOUBLE) AS favorites, genre,
       string_split(replace(coalesce(genre, ''), ' ', ''), ',') AS tags,
       image_url, related
FROM titles
"""

TOP_BY_AUDIENCE_SQL = with_ctes(TITLES) + """
SELECT CAST(row_number() OVER (ORDER BY members DESC NULLS LAST, anime_id) AS INTEGER) AS rank,
       anime_id, title, members, score
FROM titles ORDER BY members DESC NULLS LAST, anime_id LIMIT 10
"""

TOP_RATED_TITLES_SQL = with_ctes(TITLES) + """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, anime_id) AS INTEGER) AS rank,
       anime_id, title, members, score
FROM titles WHERE members > 1000
ORDER BY score DESC NULLS LAST, anime_id LIMIT 10
"""

POPULAR_FALLBACK_SQL = with_ctes(TITLES) + f"""
SELECT CAST(row_number() OVER (ORDER BY favorites DESC NULLS LAST, anime_id) AS INTEGER) AS rank,
       anime_id, title, image_url, ep AS episodes, related, genre
FROM (SELECT *, {WHOLE.format('episodes')} AS ep FROM titles) t
WHERE ep > 0
ORDER BY favorites DESC NULLS LAST, anime_id LIMIT 10
"""

CATALOG_CARDS_SQL = with_ctes(TITLES) + """
SELECT anime_id,
       CASE WHEN length(d) > 21 THEN substr(d, 1, 21) || '...' ELSE d END AS card_title,
       replace(CASE WHEN image_url IS NULL OR image_url = ''
                    THEN 'https://img.cdn.invalid/images/default.jpg' ELSE image_url END,
               'media.oldcdn.invalid', 'img.cdn.invalid') AS image,
       CASE WHEN related IS NULL OR related IN ('', '[]') THEN 'https://site.invalid/'
            ELSE 'https://site.invalid/title/' || CAST(anime_id AS VARCHAR) END AS link,
       coalesce(nullif(trim(string_split(genre, ',')[1]), ''), 'Comedy') AS tag1,
       nullif(trim(string_split(genre, ',')[2]), '') AS tag2
FROM (SELECT *, regexp_replace(title, '&#039;?', '''', 'g') AS d FROM titles) t
"""

CATALOG_CSV_ROUND_TRIP_SQL = INGEST_CATALOG_SQL

BLOCKED_GENRE_FILTER_SQL = with_ctes(TITLES) + """
SELECT anime_id, title, genre FROM titles
WHERE genre IS NULL OR NOT (contains(genre, 'Hentai') OR contains(genre, 'hentai'))
"""

GENRE_PERFORMANCE_SQL = with_ctes(TITLES, RATINGS, EVENTS) + f""",
tags AS (SELECT DISTINCT anime_id, unnest(string_split(replace(coalesce(genre, ''), ' ', ''), ',')) AS tag
         FROM titles),
listed AS (
  SELECT tag, count(*) AS entries, count(DISTINCT username) AS viewers,
         count(*) FILTER (my_score > 0 AND my_score <= 10) AS ratings,
         avg(my_score) FILTER (my_score > 0 AND my_score <= 10) AS mean_score
  FROM current_entries JOIN tags USING (anime_id) GROUP BY tag),
once AS (
  SELECT DISTINCT w.time, w.received_at, w.anime_id AS raw_id, w.watchDuration AS raw_minutes
  FROM watch_events w
  WHERE time >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND time <= received_at + INTERVAL 1 DAY),
plays AS (
  SELECT tag, count(*) AS plays, sum(CASE WHEN m >= 0 AND isfinite(m) THEN m ELSE 0 END) AS minutes
  FROM (SELECT {WHOLE.format('raw_id')} AS anime_id, TRY_CAST(trim(raw_minutes) AS DOUBLE) AS m FROM once)
  JOIN tags USING (anime_id) GROUP BY tag)
SELECT tag, t.titles, coalesce(entries, 0) AS entries, coalesce(viewers, 0) AS viewers,
       coalesce(ratings, 0) AS ratings, mean_score, coalesce(plays, 0) AS plays, coalesce(minutes, 0) AS minutes
FROM (SELECT tag, count(*) AS titles FROM tags GROUP BY tag) t
LEFT JOIN listed USING (tag) LEFT JOIN plays USING (tag)
"""
