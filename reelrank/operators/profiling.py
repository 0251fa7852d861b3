"""Profiling of the catalog, viewers and ratings as distributed aggregates.

Every report is computed by Spark aggregates in long form (one row per
column, bin, cell or pair) instead of collecting tables into local
frames; only the final, bounded report rows leave the cluster.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.stats import equal_width_bin, pair_count, pearson
from reelrank.operators.ranking import top_k

# Numeric columns profiled per table, in report order.
SERIES_NUMERIC = ["episodes", "score", "scored_by", "rank", "popularity", "members", "favorites"]
VIEWERS_NUMERIC = ["user_watching", "user_completed", "user_onhold", "user_dropped",
                   "user_plantowatch", "user_days_spent_watching", "stats_mean_score",
                   "stats_rewatched", "stats_episodes"]


def long_numeric(df: DataFrame, cols: list[str], label: str | None = None) -> DataFrame:
    """(column, value) rows of ``cols`` cast to double; nulls kept."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    out = wide.unpivot([], cols, "column", "value")
    if label is not None:
        out = out.withColumn("table_name", F.lit(label))
    return out


def describe_columns(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max per column.

    One aggregate computes every statistic of every column in a single
    pass; its one-row result is then turned into one row per column.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                        for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(entries)).select(
        F.lit(label).alias("table_name"), "column", "count", "mean", "stddev", "min", "max")


def value_shares(df: DataFrame, col: str, count_name: str = "titles") -> DataFrame:
    """Rows per value of ``col`` (null is a value) and its percent of all rows."""
    total = df.select(F.count("*")).scalar()
    return (df.groupBy(col).agg(F.count("*").alias(count_name))
            .withColumn("percent", F.col(count_name) * 100.0 / total))


def top_values(df: DataFrame, col: str, k: int = 20, count_name: str = "titles") -> DataFrame:
    """The ``k`` commonest non-null values of ``col`` (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col(col)], k).select("rank", col, count_name)


def category_histogram(df: DataFrame, col: str) -> DataFrame:
    """(column, value, count) for every stored value of ``col``, null included."""
    return (df.groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count("*").alias("count"))
            .select(F.lit(col).alias("column"), "value", "count"))


def numeric_histogram(long_values: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histograms of (column, value) rows, one per column.

    All ``bins`` bins are listed, empty ones with count 0; a constant
    column gets one bin with lower = upper.  The bounds are one row per
    column and are broadcast, so the values stay where they are.
    """
    vals = long_values.where(F.col("value").isNotNull())
    bounds = vals.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = (vals.join(F.broadcast(bounds), "column")
              .select("column", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"),
                                                bins).alias("bin"))
              .groupBy("column", "bin").agg(F.count("*").alias("count")))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("hi") - F.col("lo")) / bins
    grid = bounds.select("column", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    grid = grid.select(
        "column", "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
         .otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
         .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"))
    return (grid.join(binned, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_grid(df: DataFrame, x: str, y: str, name: str, bins: int = 30) -> DataFrame:
    """Counts per non-empty cell of a ``bins`` x ``bins`` grid over (x, y).

    Rows with a null on either axis are skipped; each axis is binned over
    its own min and max among the kept rows.
    """
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    bounds = pts.agg(F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
                     F.min("y").alias("y_lo"), F.max("y").alias("y_hi"))
    # One scalar subquery holding all four bounds, evaluated once.
    b = bounds.select(F.struct("x_lo", "x_hi", "y_lo", "y_hi")).scalar()
    cells = pts.select(
        equal_width_bin(F.col("x"), b["x_lo"], b["x_hi"], bins).alias("x_bin"),
        equal_width_bin(F.col("y"), b["y_lo"], b["y_hi"], bins).alias("y_bin"))
    return (cells.groupBy("x_bin", "y_bin").agg(F.count("*").alias("count"))
            .select(F.lit(name).alias("grid"), "x_bin", "y_bin", "count"))


def correlation_matrix(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Pearson r and row count for every unordered pair of ``cols``.

    Each row is turned into one (pair, x, y) row per pair inside the scan
    stage and aggregated there before the shuffle, so only a few rows per
    pair and task move; one small aggregate serves every pair.
    """
    pairs = list(combinations(cols, 2))
    per_pair = F.array(*[F.struct(F.lit(i).alias("pair"),
                                  F.col(x).cast("double").alias("x"),
                                  F.col(y).cast("double").alias("y"))
                         for i, (x, y) in enumerate(pairs)])
    names = df.sparkSession.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(pairs)], "pair INT, x_name STRING, y_name STRING")
    stats = (df.select(F.inline(per_pair))
             .groupBy("pair")
             .agg(pair_count(F.col("x"), F.col("y")).cast("bigint").alias("n"),
                  pearson(F.col("x"), F.col("y")).alias("r")))
    return (names.join(stats, "pair")
            .select(F.lit(label).alias("table_name"), F.col("x_name").alias("x"),
                    F.col("y_name").alias("y"), "n", "r"))


def redundant_pairs(corr: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs whose absolute correlation is at least ``threshold``."""
    return (corr.where(F.abs("r") >= threshold)
            .select("table_name", "x", "y", "r"))
