"""How certain a mean sentiment is, by resampling.

Scores have four decimals, so however many posts a cell has, its scores are a
table of at most 20,001 values with their counts.  Spark builds these tables;
each is then resampled in one task, which gives the means of samples as large as
the cell itself.  The random numbers are seeded by the cell, so reruns agree.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.operators.scope import DEFAULT_SCOPE, Scope
from stackpulse.operators.trends import tagged_post_rows

RESAMPLES = 4000
CONFIDENCE = 0.95
# Sentiment is stored with four decimals.
UNITS = 10_000


def resampled_sums(values: np.ndarray, counts: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Sorted sums of samples with replacement, each as large as the cell."""
    random, n = np.random.default_rng(seed), int(counts.sum())
    blocks = (random.multinomial(n, counts / n, min(100, resamples - k)) @ values for k in range(0, resamples, 100))
    return np.sort(np.concatenate(list(blocks)))


def sentiment_intervals(scored_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE,
                        resamples: int = RESAMPLES, confidence: float = CONFIDENCE) -> DataFrame:
    """Mean sentiment per post year and tag with the interval that holds the middle of all resampled means.

    Returns year, tag, posts (rows averaged, repeats included), avg_sentiment,
    low and high.  Equal scores in a cell give an interval of one point.
    """
    score = F.round(F.col("sentiment") * UNITS).cast("long").alias("score")
    per_thread = scored_posts.where("sentiment is not null").groupBy("question_id", "year", score).agg(
        F.count(F.lit(1)).alias("n"))
    tables = tagged_post_rows(per_thread, tags, scope).groupBy("year", "tag", "score").agg(F.sum("n").alias("n"))

    def interval(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("score")
        values, counts = cell["score"].to_numpy(), cell["n"].to_numpy()
        posts = int(counts.sum())
        sums = resampled_sums(values, counts, resamples, crc32(f"{key[0]} {key[1]}".encode()))
        outside = int((1 - confidence) / 2 * resamples)
        mean, low, high = (int(s) / UNITS / posts for s in (values @ counts, sums[outside], sums[-1 - outside]))
        return pd.DataFrame([(key[0], key[1], posts, mean, min(low, mean), max(high, mean))])

    return tables.groupBy("year", "tag").applyInPandas(
        interval, "year int, tag string, posts long, avg_sentiment double, low double, high double")
