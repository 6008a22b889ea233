"""Grouped statistics that stay exact without collecting a group in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; null for fewer than two rows or a constant column."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x = x.cast("double")
    y = y.cast("double")
    sx = F.stddev_samp(x)
    sy = F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_samp(x, y) / (sx * sy)).cast("double")


def exact_decimal_mean(value: Column | str, scale: int = 4) -> Column:
    """Mean of values with at most ``scale`` decimals, summed as decimals.

    The sum is exact, so the mean does not depend on row order or partitioning.
    """
    value = F.col(value) if isinstance(value, str) else value
    total = F.sum(value.cast(f"decimal(18,{scale})")).cast("double")
    return (total / F.count(value)).cast("double")


def partial_sums(df: DataFrame, keys: Sequence[str], value: str = "sentiment", scale: int = 4) -> DataFrame:
    """Exact decimal sum (``_s``) and count (``_n``) of ``value`` per ``keys``.

    Used to pre-aggregate before a join: a key that holds a large share of
    the rows reaches the join as a single row.
    """
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast(f"decimal(18,{scale})")).alias("_s"),
                                 F.count(value).alias("_n"))


def mean_of_partials() -> Column:
    """Mean from summed partials: exact decimal total divided as a double."""
    return (F.sum("_s").cast("double") / F.sum("_n")).cast("double")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values.

    A group can be very large (one language may hold a third of all rows), so
    the values are never gathered in one task.  An approximate percentile
    first narrows each group to a band of ranks around the middle; only the
    rows inside the band are ranked exactly, offset by the exact number of
    rows below it.  A group whose band does not contain both middle ranks
    (which the approximation's error bound rules out) falls back to ranking
    all its rows, so the result is exact in every case.

    Returns ``keys`` plus ``n`` and ``median``.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    margin = 3.0 / accuracy
    bands = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))),
                            accuracy).alias("_band"),
    )
    bands = bands.select(
        *keys, "n",
        F.floor((F.col("n") + 1) / 2).alias("_k1"),
        (F.floor(F.col("n") / 2) + 1).alias("_k2"),
        F.col("_band")[0].alias("_lo"), F.col("_band")[1].alias("_hi"),
    )
    counted = vals.join(bands, keys).groupBy(*keys).agg(
        F.sum(F.when(F.col("_x") < F.col("_lo"), 1).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_x") <= F.col("_hi"), 1).otherwise(0)).alias("_upto"),
    )
    checked = bands.join(counted, keys).select(
        *keys, "n", "_k1", "_k2",
        ((F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2"))).alias("_ok"),
        "_lo", "_hi", "_below",
    )
    lo = F.when(F.col("_ok"), F.col("_lo"))
    hi = F.when(F.col("_ok"), F.col("_hi"))
    below = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    candidates = vals.join(checked.select(*keys, "_k1", "_k2", lo.alias("_l"), hi.alias("_h"),
                                          below.alias("_b")), keys).where(
        F.col("_l").isNull() | ((F.col("_x") >= F.col("_l")) & (F.col("_x") <= F.col("_h"))))
    ranked = candidates.select(
        *keys, "_x", "_k1", "_k2",
        (F.col("_b") + F.row_number().over(Window.partitionBy(*keys).orderBy("_x"))).alias("_r"),
    ).where((F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2")))
    medians = ranked.groupBy(*keys).agg(
        ((F.max(F.when(F.col("_r") == F.col("_k1"), F.col("_x")))
          + F.max(F.when(F.col("_r") == F.col("_k2"), F.col("_x")))) / 2).alias("median"))
    return checked.select(*keys, "n").join(medians, keys)
