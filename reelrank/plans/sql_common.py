"""Shared pieces of the DuckDB SQL that states each result; tests compare jobs with it.

The views are the input tables under their own names.  Timestamps are
returned as naive UTC values, as Spark returns them in a UTC session.
"""

# Distinct catalog titles; repeated pages are identical copies.
TITLES = "titles AS (SELECT DISTINCT * FROM series)"

# A text title id read as a whole number.
WHOLE = r"TRY_CAST(regexp_replace(trim({0}), '\.0+$', '') AS BIGINT)"

# Current entries (latest edit per viewer and title) and ratings.
RATINGS = r"""
lines AS (
  SELECT username,
         TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS aid,
         TRY_CAST(trim(my_score) AS DOUBLE) AS score,
         TRY_CAST(trim(my_last_updated) AS DOUBLE) AS upd
  FROM list_entries),
current_entries AS (
  SELECT username, aid AS anime_id, score AS my_score, upd
  FROM lines
  WHERE username IS NOT NULL AND aid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username, aid
                             ORDER BY upd DESC NULLS LAST, score DESC NULLS LAST) = 1),
ratings AS (
  SELECT username, anime_id, my_score, upd FROM current_entries
  WHERE my_score > 0 AND my_score <= 10)
"""

SPLIT = """
split_ratings AS (
  SELECT username, anime_id, my_score,
         CASE WHEN b < 72 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, CAST(('0x' || substr(md5('42:' || username || ':' || CAST(anime_id AS VARCHAR)),
                                       1, 8)) AS BIGINT) % 100 AS b
        FROM ratings))
"""

# Typed feed rows with status, window bounds in microseconds.
EVENTS = r"""
typed_events AS (
  SELECT time, received_at, source_file, anime_id, watch_minutes,
         CASE WHEN time IS NULL THEN 'no_time'
              WHEN time < TIMESTAMPTZ '2000-01-01 00:00:00+00'
                   OR time > received_at + INTERVAL 1 DAY THEN 'bad_time'
              WHEN anime_id IS NULL THEN 'bad_title'
              ELSE 'ok' END AS status
  FROM (SELECT time, received_at, source_file,
               TRY_CAST(regexp_replace(trim(anime_id), '\.0+$', '') AS BIGINT) AS anime_id,
               TRY_CAST(trim(watchDuration) AS DOUBLE) AS watch_minutes
        FROM watch_events)),
ok_events AS (
  SELECT anime_id, source_file, epoch_us(time) AS t_us,
         epoch_us(time) // 600000000 * 600000000 AS ws_us
  FROM typed_events WHERE status = 'ok')
"""

# The stream's lateness rule: one file per batch in name order; rows of
# batch k whose window ends at or before (max event time of batches
# 0..k-2) - 10 minutes are dropped.
REPLAY = """
files AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) - 1 AS batch
  FROM (SELECT DISTINCT source_file FROM watch_events)),
file_max AS (
  SELECT f.source_file, f.batch, max(o.t_us) AS mt
  FROM files f LEFT JOIN ok_events o USING (source_file)
  GROUP BY f.source_file, f.batch),
marks AS (
  SELECT source_file, batch,
         max(mt) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - 600000000 AS wm_us
  FROM file_max),
replayed AS (
  SELECT o.anime_id, o.source_file, m.batch, o.ws_us, o.ws_us + 600000000 AS we_us,
         (m.wm_us IS NULL OR o.ws_us + 600000000 > m.wm_us) AS kept
  FROM ok_events o JOIN marks m USING (source_file)),
updates AS (
  SELECT batch, source_file, anime_id, ws_us, we_us,
         sum(n) OVER (PARTITION BY anime_id, ws_us ORDER BY batch
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
  FROM (SELECT batch, source_file, anime_id, ws_us, we_us, count(*) AS n
        FROM replayed WHERE kept GROUP BY ALL))
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
