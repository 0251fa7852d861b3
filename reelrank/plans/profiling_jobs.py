"""Profiling jobs over the catalog, viewers and ratings.

Each report section is computed from prepared inputs: distinct titles
(episodes read as a number), viewer rows, raw export lines and ratings.
A single section job prepares them lazily; the whole report prepares them
once and checkpoints the two derived ones, so the catalog de-duplication
and the list-entry merge run once for all sections.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import profiling as prof
from reelrank.operators import ratings as rt
from reelrank.plans.sql_common import RATINGS, TITLES, WHOLE, with_ctes
from reelrank.session import reliable_checkpoint
from reelrank.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    titles: DataFrame
    viewers: DataFrame
    lines: DataFrame
    ratings: DataFrame


def _inputs(spark: SparkSession, tables_dir: str, shared: bool = False) -> Inputs:
    titles = cat.titles_with_episodes(read_table(spark, tables_dir, "series"))
    lines = read_table(spark, tables_dir, "list_entries")
    ratings = rt.ratings(lines)
    if shared:
        titles, ratings = reliable_checkpoint(titles), reliable_checkpoint(ratings)
    return Inputs(titles, read_table(spark, tables_dir, "viewers"), lines, ratings)


def _row_counts(inp: Inputs) -> DataFrame:
    usable = inp.viewers.where(F.col("stats_episodes").isNotNull()).select("username")
    joined = (inp.ratings.join(usable, "username")
              .join(inp.titles.select("anime_id"), "anime_id"))

    def one(name, df):
        return df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), "rows")

    parts = [one("titles", inp.titles), one("viewers", inp.viewers),
             one("list_lines", inp.lines), one("ratings", inp.ratings), one("joined", joined)]
    return reduce(DataFrame.unionByName, parts)


def _describe(inp: Inputs) -> DataFrame:
    return prof.describe_columns(inp.titles, prof.SERIES_NUMERIC, "series").unionByName(
        prof.describe_columns(inp.viewers, prof.VIEWERS_NUMERIC, "viewers"))


def _type_shares(inp: Inputs) -> DataFrame:
    return prof.value_shares(inp.titles, "type").select("type", "titles", "percent")


def _top_genres(inp: Inputs, k: int = 20) -> DataFrame:
    return prof.top_values(inp.titles, "genre", k)


def _categories(inp: Inputs) -> DataFrame:
    parts = [prof.category_histogram(inp.titles, "source"),
             prof.category_histogram(inp.titles, "status"),
             prof.category_histogram(inp.viewers, "gender"),
             prof.category_histogram(inp.lines, "my_status")]
    return reduce(DataFrame.unionByName, parts)


def _histogram(inp: Inputs, bins: int = 10) -> DataFrame:
    scores = prof.long_numeric(inp.titles, ["score"])
    mine = prof.long_numeric(inp.ratings, ["my_score"])
    return prof.numeric_histogram(scores.unionByName(mine), bins)


def _grids(inp: Inputs, bins: int = 30) -> DataFrame:
    return prof.density_grid(inp.titles, "popularity", "episodes", "popularity_episodes",
                             bins).unionByName(
        prof.density_grid(inp.viewers, "stats_mean_score", "stats_rewatched",
                          "meanscore_rewatched", bins))


def _correlations(inp: Inputs) -> DataFrame:
    return prof.correlation_matrix(inp.titles, prof.SERIES_NUMERIC, "series").unionByName(
        prof.correlation_matrix(inp.viewers, prof.VIEWERS_NUMERIC, "viewers"))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, viewers, export lines, ratings, and ratings joined to a usable
    account (non-null episode count) and a catalog title."""
    return _row_counts(_inputs(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column."""
    return _describe(_inputs(spark, tables_dir))


def type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and percent of all titles per format type."""
    return _type_shares(_inputs(spark, tables_dir))


def top_genre_strings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The commonest whole genre strings (tag combinations), top 20."""
    return _top_genres(_inputs(spark, tables_dir), k)


def category_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of source, status, gender and list status codes."""
    return _categories(_inputs(spark, tables_dir))


def numeric_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of catalog score and of rating scores."""
    return _histogram(_inputs(spark, tables_dir), bins)


def density_grid(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """30 x 30 counts behind two scatter plots."""
    return _grids(_inputs(spark, tables_dir), bins)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every numeric column pair per table, nulls dropped per pair."""
    return _correlations(_inputs(spark, tables_dir))


def redundant_column_pairs(spark: SparkSession, tables_dir: str,
                           threshold: float = 0.9) -> DataFrame:
    """Column pairs correlated at |r| >= 0.9, so one of each can be dropped."""
    return prof.redundant_pairs(correlation_matrix(spark, tables_dir), threshold)


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling report in one long table.

    Columns: section, table_name, subject, detail, measure, value.
    Sections: sizes (rows), summary (count, mean, stddev, min, max),
    type_shares (titles, percent), top_genres (rank, titles), categories
    (count per value), histogram (lower, upper, count per bin), grid (count
    per cell) and correlation (n, r).
    """
    inp = _inputs(spark, tables_dir, shared=True)

    def rows(df, section, table, subject, detail, *measures):
        entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                            for m in measures])
        return df.select(F.lit(section).alias("section"), table.cast("string").alias("table_name"),
                         subject.cast("string").alias("subject"),
                         detail.cast("string").alias("detail"), F.inline(entries))

    every, series, by_table, none = F.lit("all"), F.lit("series"), F.col("table_name"), F.lit(None)
    return reduce(DataFrame.unionByName, [
        rows(_row_counts(inp), "sizes", every, F.col("name"), none, "rows"),
        rows(_describe(inp), "summary", by_table, F.col("column"), none,
             "count", "mean", "stddev", "min", "max"),
        rows(_type_shares(inp), "type_shares", series, F.col("type"), none, "titles", "percent"),
        rows(_top_genres(inp), "top_genres", series, F.col("genre"), none, "rank", "titles"),
        rows(_categories(inp), "categories", every, F.col("column"), F.col("value"), "count"),
        rows(_histogram(inp), "histogram", every, F.col("column"), F.col("bin"),
             "lower", "upper", "count"),
        rows(_grids(inp), "grid", every, F.col("grid"), F.concat_ws(",", "x_bin", "y_bin"), "count"),
        rows(_correlations(inp), "correlation", by_table, F.concat_ws(",", "x", "y"), none, "n", "r"),
    ])


# ---------------------------------------------------------------- SQL stating each result

def _describe_sql(table: str, source: str, cols: list[str]) -> str:
    parts = [f"""SELECT '{table}' AS table_name, '{c}' AS "column", count({c}) AS count,
       avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {source}"""
             for c in cols]
    return "\nUNION ALL\n".join(parts)


def _pairs_sql(table: str, source: str, cols: list[str]) -> str:
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            cx, cy = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
            den = f"sqrt(regr_sxx({cy}, {cx}) * regr_syy({cy}, {cx}))"
            parts.append(
                f"SELECT '{table}' AS table_name, '{x}' AS x, '{y}' AS y, "
                f"regr_count({cy}, {cx}) AS n, "
                f"CASE WHEN {den} = 0 THEN NULL ELSE regr_sxy({cy}, {cx}) / {den} END AS r "
                f"FROM {source}")
    return "\nUNION ALL\n".join(parts)


_TITLE_ROWS = f"title_rows AS (SELECT *, {WHOLE.format('episodes')} AS ep FROM titles)"
_SERIES_COLS = ["ep AS episodes", "score", "scored_by", "rank", "popularity", "members",
                "favorites"]
_SERIES_SRC = ("(SELECT ep AS episodes, score, scored_by, rank, popularity, members, "
               "favorites FROM title_rows)")

ROW_COUNTS_SQL = with_ctes(TITLES, RATINGS) + """
SELECT 'titles' AS name, count(*) AS rows FROM titles
UNION ALL SELECT 'viewers', count(*) FROM viewers
UNION ALL SELECT 'list_lines', count(*) FROM list_entries
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'joined', count(*) FROM ratings r
  JOIN viewers v ON v.username = r.username AND v.stats_episodes IS NOT NULL
  JOIN titles t ON t.anime_id = r.anime_id
"""

DESCRIBE_COLUMNS_SQL = with_ctes(TITLES, _TITLE_ROWS) + _describe_sql(
    "series", _SERIES_SRC, prof.SERIES_NUMERIC) + "\nUNION ALL\n" + _describe_sql(
    "viewers", "viewers", prof.VIEWERS_NUMERIC)

TYPE_SHARES_SQL = with_ctes(TITLES) + """
SELECT type, count(*) AS titles, count(*) * 100.0 / (SELECT count(*) FROM titles) AS percent
FROM titles GROUP BY type
"""

TOP_GENRE_STRINGS_SQL = with_ctes(TITLES) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank,
       genre, count(*) AS titles
FROM titles WHERE genre IS NOT NULL GROUP BY genre
ORDER BY titles DESC, genre LIMIT 20
"""

CATEGORY_HISTOGRAMS_SQL = with_ctes(TITLES) + """
SELECT 'source' AS "column", source AS value, count(*) AS count FROM titles GROUP BY source
UNION ALL SELECT 'status', status, count(*) FROM titles GROUP BY status
UNION ALL SELECT 'gender', gender, count(*) FROM viewers GROUP BY gender
UNION ALL SELECT 'my_status', my_status, count(*) FROM list_entries GROUP BY my_status
"""

NUMERIC_HISTOGRAM_SQL = with_ctes(TITLES, RATINGS) + """,
vals AS (SELECT 'score' AS "column", score AS value FROM titles WHERE score IS NOT NULL
         UNION ALL SELECT 'my_score', my_score FROM ratings),
bounds AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM vals GROUP BY "column"),
binned AS (
  SELECT v."column",
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((v.value - b.lo) / ((b.hi - b.lo) / 10)) AS INTEGER) + 1, 10)
         END AS bin
  FROM vals v JOIN bounds b USING ("column")),
counts AS (SELECT "column", bin, count(*) AS count FROM binned GROUP BY ALL),
grid AS (SELECT "column", lo, hi, CAST(unnest(range(1, CASE WHEN hi = lo THEN 2 ELSE 11 END))
                                      AS INTEGER) AS bin FROM bounds)
SELECT g."column", g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 10) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 10) END AS upper,
       coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c USING ("column", bin)
"""


def _grid_sql(name: str, source: str, x: str, y: str) -> str:
    def b(v, lo, hi):
        return (f"CASE WHEN {hi} = {lo} THEN 1 ELSE least(CAST(floor(({v} - {lo}) / "
                f"(({hi} - {lo}) / 30)) AS INTEGER) + 1, 30) END")
    return f"""
SELECT '{name}' AS grid, x_bin, y_bin, count(*) AS count FROM (
  SELECT {b('x', 'x_lo', 'x_hi')} AS x_bin, {b('y', 'y_lo', 'y_hi')} AS y_bin
  FROM (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM {source}
        WHERE {x} IS NOT NULL AND {y} IS NOT NULL) p,
       (SELECT min(CAST({x} AS DOUBLE)) AS x_lo, max(CAST({x} AS DOUBLE)) AS x_hi,
               min(CAST({y} AS DOUBLE)) AS y_lo, max(CAST({y} AS DOUBLE)) AS y_hi
        FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL) bnd) q
GROUP BY x_bin, y_bin"""


DENSITY_GRID_SQL = with_ctes(TITLES, _TITLE_ROWS) + _grid_sql(
    "popularity_episodes", "title_rows", "popularity", "ep") + "\nUNION ALL\n" + _grid_sql(
    "meanscore_rewatched", "viewers", "stats_mean_score", "stats_rewatched")

CORRELATION_MATRIX_SQL = with_ctes(TITLES, _TITLE_ROWS) + _pairs_sql(
    "series", _SERIES_SRC, prof.SERIES_NUMERIC) + "\nUNION ALL\n" + _pairs_sql(
    "viewers", "viewers", prof.VIEWERS_NUMERIC)

REDUNDANT_COLUMN_PAIRS_SQL = (
    "SELECT table_name, x, y, r FROM (" + CORRELATION_MATRIX_SQL + ") c WHERE abs(r) >= 0.9")
