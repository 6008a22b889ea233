"""Months in which the trend of a language's popularity changes.

Spark counts the questions of each month.  What is left per tag is one number a
month, so a short dynamic program per tag finds the best way to cut the series
into straight lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions.dates import utc_month

MIN_MONTHS = 6
PENALTY = 3.0


class Lines:
    """Least-squares lines over stretches of a series of whole numbers, from running sums."""

    def __init__(self, series: Sequence[int]):
        self.sums = [(0, 0, 0)]
        for x, y in enumerate(series):
            sy, sxy, syy = self.sums[-1]
            self.sums.append((sy + y, sxy + x * y, syy + y * y))

    def _moments(self, start: int, end: int) -> tuple[int, int, int, int]:
        n = end - start
        sy, sxy, syy = (b - a for a, b in zip(self.sums[start], self.sums[end]))
        sx = n * (start + end - 1) // 2
        return n, n * n * (n * n - 1) // 12, n * sxy - sx * sy, n * syy - sy * sy

    def slope(self, start: int, end: int) -> float:
        """Change per step of the line over [start, end); 0 for a single value."""
        _, xx, xy, _ = self._moments(start, end)
        return xy / xx if xx else 0.0

    def error(self, start: int, end: int) -> float:
        """Summed squared distance from that line, worked out in whole numbers so that a perfect fit gives 0."""
        n, xx, xy, yy = self._moments(start, end)
        return (xx * yy - xy * xy) / (n * xx) if xx else 0.0


def best_cuts(series: Sequence[int], min_length: int = MIN_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Where the segments start that have the smallest error plus a penalty for each.

    The penalty grows with the noise between neighbouring values.  Ties go to
    fewer segments and then to earlier cuts.
    """
    m, lines = len(series), Lines(series)
    if m < 2 * min_length:
        return [0]
    bends = [(a - 2 * b + c) ** 2 for a, b, c in zip(series, series[1:], series[2:])]
    price = penalty * log(m) * sum(bends) / len(bends) / 6
    same = 1e-12 * (lines.error(0, m) + price)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * m
    for end in range(min_length, m + 1):
        for start in range(end - min_length + 1):
            if best[start] is None:
                continue
            cost, cuts = best[start][0] + lines.error(start, end) + price, [*best[start][1], start]
            now = best[end]
            if now is None or cost < now[0] - same or (
                    cost <= now[0] + same and (len(cuts), cuts) < (len(now[1]), now[1])):
                best[end] = cost, cuts
    return best[m][1]


def popularity_breaks(question_tag_rows: DataFrame) -> DataFrame:
    """Stretches of steady trend in each tag's monthly questions.

    ``question_tag_rows`` has tag and creation_date.  Returns tag, start_month,
    end_month, questions and slope (the change per month); months without
    questions count 0.
    """
    counts = question_tag_rows.groupBy("tag", utc_month("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))

    def segments(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        found = pd.Series(cell["n"].to_numpy(), pd.PeriodIndex(pd.to_datetime(cell["month"]), freq="M"))
        months = pd.period_range(found.index.min(), found.index.max(), freq="M")
        series = [int(n) for n in found.reindex(months, fill_value=0)]
        starts, lines = best_cuts(series), Lines(series)
        return pd.DataFrame([
            (key[0], months[a].start_time.date(), months[b - 1].start_time.date(), sum(series[a:b]), lines.slope(a, b))
            for a, b in zip(starts, [*starts[1:], len(series)])])

    return counts.groupBy("tag").applyInPandas(
        segments, "tag string, start_month date, end_month date, questions long, slope double")
