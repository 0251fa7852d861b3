"""Statistics as column expressions: equal-width bins and Pearson r."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal-width bins over [low, high].

    Bins are left-closed; the last one also holds ``high``.  A constant
    range (low = high) puts every value in bin 1.  Null values give null.
    """
    width = (high - low) / bins
    raw = F.floor((value - low) / width).cast("int") + 1
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(high == low, F.lit(1))
            .otherwise(F.least(raw, F.lit(bins))))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or when either side is constant
    (where the ANSI-mode ``corr`` would raise on the zero variance).
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(x: Column, y: Column) -> Column:
    """Rows where both ``x`` and ``y`` are non-null."""
    return F.regr_count(y, x)
