"""Watch-feed jobs: typing, window counts, trending and stream audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import feed
from reelrank.operators import serving
from reelrank.plans.sql_common import EVENTS, REPLAY, TITLES, with_ctes
from reelrank.session import work_path
from reelrank.streaming.snapshot import entry_columns, read_latest_snapshot, write_snapshot
from reelrank.sources.stores import report
from reelrank.sources.tables import read_table


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "watch_events")


def ingest_watch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed feed, quarantine rows whose status is not ok, and
    return the typed rows as stored."""
    typed = feed.typed_events(_events(spark, tables_dir))
    root = work_path(spark, "watch_events")
    # one scan; a folder per status keeps the quarantine apart
    typed.write.partitionBy("status").parquet(root)
    stored = spark.read.schema(typed.schema).parquet(root)
    counts = {r["status"]: r["count"] for r in stored.groupBy("status").count().collect()}
    report("ingest_watch_events", path=root, **counts)
    return stored.select(*typed.columns)


def watch_time_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and minutes watched per title and hour, each event counted once
    however often the feed delivered it."""
    return feed.watch_time_by_hour(_events(spark, tables_dir))


def window_counts(spark: SparkSession, tables_dir: str, size: str = feed.WINDOW) -> DataFrame:
    """Usable events per title and tumbling window (10 minutes by default)."""
    return feed.window_counts(_events(spark, tables_dir), size)


def trending_answer(spark: SparkSession, tables_dir: str, size: str = feed.WINDOW,
                    k: int = feed.TOP_K) -> DataFrame:
    """Per window, the top titles with catalog details, blocked genres removed."""
    return serving.trending_answer(_events(spark, tables_dir),
                                   read_table(spark, tables_dir, "series"), size, k)


def late_event_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file, the usable events the stream drops as late."""
    return feed.late_event_drops(_events(spark, tables_dir)).select(
        "source_file", "batch", "events", "dropped")


def stream_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each micro-batch of the trending stream emits in update mode."""
    return feed.stream_update_rows(_events(spark, tables_dir)).select(
        "source_file", "anime_id", "window_start", "window_end", "count")


def stream_top_k_batch_scope(spark: SparkSession, tables_dir: str, k: int = feed.TOP_K) -> DataFrame:
    """Per micro-batch, the largest counts among that batch's updates."""
    return feed.stream_top_k_batch_scope(_events(spark, tables_dir), k).select(
        "source_file", "rank", "anime_id", "window_start", "window_end", "count")


def stream_top_k_window_scope(spark: SparkSession, tables_dir: str, k: int = feed.TOP_K) -> DataFrame:
    """After the whole feed, the titles with the most kept events per window."""
    final = feed.stream_final_counts(_events(spark, tables_dir))
    return feed.top_per_window(final, k).select("window_start", "rank", "anime_id", "count")


def trending_window_scope_snapshots(spark: SparkSession, tables_dir: str, k: int = feed.TOP_K) -> DataFrame:
    """After each micro-batch, the top list of every window that it touched.

    The lists are stored by batch id, in a folder per range of ids that a
    replay replaces as a whole, and returned as read back.
    """
    lists = feed.stream_top_k_per_touched_window(_events(spark, tables_dir), k)
    path = work_path(spark, "window_lists")
    (lists.withColumn("batches", F.floor(F.col("batch") / feed.BATCH_RANGE)).repartition("batches")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batches").parquet(path))
    return spark.read.schema(lists.schema).parquet(path).select(
        "source_file", "window_start", "window_end", "rank", "anime_id", "count")


def rising_titles(spark: SparkSession, tables_dir: str, size: str = "30 minutes", slide: str = "10 minutes",
                  k: int = feed.TOP_K) -> DataFrame:
    """Every ten minutes, the titles with most plays gained over the half hour before."""
    return serving.rising_titles(_events(spark, tables_dir), read_table(spark, tables_dir, "series"), size, slide, k)


def trending_snapshot_round_trip(spark: SparkSession, tables_dir: str,
                                 k: int = feed.TOP_K) -> DataFrame:
    """Publish the stream's latest top list as a column-oriented snapshot
    and read it back into rows.

    The latest list is the one the last publishing micro-batch produced
    (rebuilt exactly from the stored feed); it is written to a folder
    named by its batch id and read back from the newest complete folder.
    """
    top = feed.last_published_top(_events(spark, tables_dir), k)
    rows = top.select("batch", *entry_columns()).collect()  # at most k
    root = work_path(spark, "snapshots")
    write_snapshot(spark, [r[1:] for r in rows], root, max((r.batch for r in rows), default=0))
    return read_latest_snapshot(spark, root)


# ---------------------------------------------------------------- SQL stating each result

INGEST_WATCH_EVENTS_SQL = with_ctes(EVENTS) + """
SELECT timezone('UTC', time) AS time, timezone('UTC', received_at) AS received_at, source_file,
       anime_id, watch_minutes, status
FROM typed_events
"""

WATCH_TIME_BY_HOUR_SQL = with_ctes(EVENTS) + r"""
, raw AS (SELECT time, received_at, anime_id AS raw_id, watchDuration AS raw_minutes,
               TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS anime_id,
               TRY_CAST(trim(watchDuration) AS DOUBLE) AS m
        FROM watch_events
        WHERE time >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND time <= received_at + INTERVAL 1 DAY),
once AS (SELECT time, received_at, raw_id, raw_minutes, anime_id, m, count(*) AS n
         FROM raw WHERE anime_id IS NOT NULL GROUP BY ALL)
SELECT anime_id, make_timestamp(epoch_us(time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS plays, coalesce(sum(CASE WHEN m >= 0 AND isfinite(m) THEN m END), 0.0) AS minutes,
       CAST(sum(n - 1) AS BIGINT) AS redelivered
FROM once GROUP BY 1, 2
"""

_WINDOWS = """make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 600000000) AS window_end"""

WINDOW_COUNTS_SQL = with_ctes(EVENTS) + f"""
SELECT anime_id, {_WINDOWS}, count(*) AS count FROM ok_events GROUP BY anime_id, ws_us
"""

TRENDING_ANSWER_SQL = with_ctes(TITLES, EVENTS) + """,
counts AS (SELECT anime_id, ws_us, count(*) AS count FROM ok_events GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY ws_us ORDER BY count DESC, anime_id)
                          AS INTEGER) AS rank FROM counts QUALIFY rank <= 15)
SELECT make_timestamp(r.ws_us) AS window_start, r.rank, r.anime_id, t.title, t.image_url,
       t.episodes, t.related, t.genre, r.count
FROM ranked r JOIN titles t USING (anime_id)
WHERE t.genre IS NULL OR NOT (contains(t.genre, 'Hentai') OR contains(t.genre, 'hentai'))
"""

LATE_EVENT_DROPS_SQL = with_ctes(EVENTS, REPLAY) + """
SELECT source_file, batch, count(*) AS events, count(*) FILTER (WHERE NOT kept) AS dropped
FROM replayed GROUP BY source_file, batch
"""

STREAM_UPDATE_ROWS_SQL = with_ctes(EVENTS, REPLAY) + """
SELECT source_file, anime_id, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, CAST(count AS BIGINT) AS count
FROM updates
"""

STREAM_TOP_K_BATCH_SCOPE_SQL = with_ctes(EVENTS, REPLAY) + """
SELECT source_file,
       CAST(row_number() OVER (PARTITION BY batch ORDER BY count DESC, anime_id, ws_us)
            AS INTEGER) AS rank,
       anime_id, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       CAST(count AS BIGINT) AS count
FROM updates QUALIFY rank <= 15
"""

TRENDING_STREAM_SQL = with_ctes(EVENTS, REPLAY) + """
SELECT anime_id, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       count(*) AS count
FROM replayed WHERE kept GROUP BY anime_id, ws_us, we_us
"""

STREAM_TOP_K_WINDOW_SCOPE_SQL = with_ctes(EVENTS, REPLAY) + """,
final AS (SELECT anime_id, ws_us, count(*) AS count FROM replayed WHERE kept GROUP BY ALL)
SELECT make_timestamp(ws_us) AS window_start,
       CAST(row_number() OVER (PARTITION BY ws_us ORDER BY count DESC, anime_id) AS INTEGER)
         AS rank,
       anime_id, count
FROM final QUALIFY rank <= 15
"""

TRENDING_WINDOW_SCOPE_SNAPSHOTS_SQL = with_ctes(EVENTS, REPLAY) + """,
touched AS (SELECT DISTINCT batch, source_file, ws_us FROM updates),
latest AS (
  SELECT t.batch, t.source_file, u.anime_id, u.ws_us, max(u.count) AS count
  FROM touched t JOIN updates u ON u.ws_us = t.ws_us AND u.batch <= t.batch GROUP BY ALL)
SELECT source_file, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY batch, ws_us ORDER BY count DESC, anime_id) AS INTEGER) AS rank,
       anime_id, CAST(count AS BIGINT) AS count
FROM latest QUALIFY rank <= 15
"""

RISING_TITLES_SQL = with_ctes(TITLES, EVENTS) + r""",
plays AS (
  SELECT DISTINCT time, received_at, anime_id AS raw_id, watchDuration,
         TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS anime_id
  FROM watch_events
  WHERE time >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND time <= received_at + INTERVAL 1 DAY),
counts AS (
  SELECT anime_id, start, count(*) FILTER (WHERE start <= slot AND slot < start + 3) AS count,
         count(*) FILTER (WHERE start - 3 <= slot AND slot < start) AS before
  FROM (SELECT p.anime_id, epoch_us(time) // 600000000 AS slot, epoch_us(time) // 600000000 - s AS start
        FROM plays p, range(-3, 3) r(s) WHERE p.anime_id IS NOT NULL)
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(count - before AS BIGINT) AS rise,
         CAST(row_number() OVER (PARTITION BY start ORDER BY count - before DESC, count DESC, anime_id) AS INTEGER) AS rank
  FROM counts WHERE count > before QUALIFY rank <= 15)
SELECT make_timestamp(start * 600000000) AS window_start, make_timestamp((start + 3) * 600000000) AS window_end,
       r.rank, r.anime_id, t.title, r.count, r.before, r.rise
FROM ranked r JOIN titles t USING (anime_id)
WHERE t.genre IS NULL OR NOT (contains(t.genre, 'Hentai') OR contains(t.genre, 'hentai'))
"""

TRENDING_SNAPSHOT_ROUND_TRIP_SQL = with_ctes(EVENTS, REPLAY) + """,
top AS (SELECT batch, anime_id, ws_us, we_us, count,
               row_number() OVER (PARTITION BY batch ORDER BY count DESC, anime_id, ws_us) AS rank
        FROM updates QUALIFY rank <= 15)
SELECT CAST(rank - 1 AS INTEGER) AS position, anime_id, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, CAST(count AS BIGINT) AS count
FROM top WHERE batch = (SELECT max(batch) FROM top)
"""

APPROX_TRENDING_HEAVY_HITTERS_SQL = with_ctes(EVENTS) + """
SELECT anime_id, count(*) AS events FROM ok_events GROUP BY anime_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ok_events)
"""
