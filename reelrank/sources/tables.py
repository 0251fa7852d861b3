"""Declared schemas of the input tables and a reader that uses them.

Every table is read with its schema declared rather than inferred, so a
malformed or drifting file fails at read time instead of silently changing
a column type, and Parquet scans prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The scraped catalog: one page per row, repeated pages identical.
SERIES = """
anime_id BIGINT, title STRING, title_english STRING, title_japanese STRING,
title_synonyms STRING, image_url STRING, type STRING, source STRING,
episodes STRING, status STRING, airing BOOLEAN, aired_string STRING,
aired STRING, duration STRING, rating STRING, score DOUBLE, scored_by BIGINT,
rank DOUBLE, popularity BIGINT, members BIGINT, favorites BIGINT,
background STRING, premiered STRING, broadcast STRING, related STRING,
producer STRING, licensor STRING, studio STRING, genre STRING,
opening_theme STRING, ending_theme STRING
"""

# Viewer accounts.
VIEWERS = """
user_id BIGINT, username STRING, user_watching BIGINT, user_completed BIGINT,
user_onhold BIGINT, user_dropped BIGINT, user_plantowatch BIGINT,
user_days_spent_watching DOUBLE, gender STRING, location STRING,
birth_date TIMESTAMP, access_rank BIGINT, join_date TIMESTAMP,
last_online TIMESTAMP, stats_mean_score DOUBLE, stats_rewatched DOUBLE,
stats_episodes BIGINT
"""

# List-export lines, all text as exported.
LIST_ENTRIES = """
username STRING, anime_id STRING, my_watched_episodes STRING,
my_start_date STRING, my_finish_date STRING, my_score STRING,
my_status STRING, my_rewatching STRING, my_rewatching_ep STRING,
my_last_updated STRING, my_tags STRING
"""

# The watch feed: one row per event, tagged with its delivery file.
WATCH_EVENTS = """
time TIMESTAMP, anime_id STRING, watchDuration STRING,
received_at TIMESTAMP, source_file STRING
"""

# Stored per-viewer recommendation lists.
SAVED_RECS = """
user_id BIGINT,
recommendations ARRAY<STRUCT<anime_id: INT, rating: FLOAT>>
"""

# Names asked for by the serving front end.
LOOKUPS = "request_id BIGINT, user_name STRING, requested_at TIMESTAMP"

SCHEMAS = {
    "series": SERIES,
    "viewers": VIEWERS,
    "list_entries": LIST_ENTRIES,
    "watch_events": WATCH_EVENTS,
    "saved_recs": SAVED_RECS,
    "lookups": LOOKUPS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    schema = " ".join(SCHEMAS[name].split())
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
