"""Grouped statistics: exact medians on skewed groups, and tag multiplicities."""

import random
import statistics

import pytest

from stackpulse.operators.scope import thread_tag_counts
from stackpulse.operators.stats import exact_median, pearson


@pytest.mark.parametrize("accuracy", [1, 100, 10000])
def test_exact_median_matches_statistics(spark, accuracy):
    random.seed(accuracy)
    # One group holds most rows, to exercise the banding on a hot group.
    rows = [("hot" if random.random() < 0.7 else f"g{random.randint(0, 5)}", float(random.randint(0, 50)))
            for _ in range(3000)]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "x", accuracy).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert got == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_pearson_null_when_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert df.agg(pearson("x", "y").alias("r")).first().r is None


@pytest.mark.parametrize("allowed", [("a", "b", "c"), tuple(f"t{i}" for i in range(70)) + ("a", "b", "c")])
def test_thread_tag_counts(spark, allowed):
    tags = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "zz"), (3, "zz"), (4, None)],
                                 "id long, tag string")
    got = {r.id: sorted((e.tag, e.n) for e in r.tag_counts) for r in thread_tag_counts(tags, allowed).collect()}
    assert got == {1: [("a", 2), ("b", 1)], 2: [("c", 1)]}


def test_preaggregated_sentiment_equals_row_level(spark, odd):

    from stackpulse import jobs
    from stackpulse.operators import expertise, trends
    from stackpulse.operators.stats import exact_decimal_mean

    c = jobs._corpus(spark, odd).materialize_scores()
    rows = trends.tagged_post_rows(c.scored, c.tables.tags)
    direct = {(r.year, r.tag): r.m for r in rows.groupBy("year", "tag")
              .agg(exact_decimal_mean("sentiment").alias("m")).collect()}
    got = {(r.year, r.tag): r.avg_sentiment for r in trends.tag_sentiment(c.scored, c.tables.tags).collect()}
    assert got.keys() == direct.keys() and all(abs(got[k] - direct[k]) < 1e-12 for k in got)
    levels = c.levels.select("owner_user_id", "expertise_level")
    direct = {(r.expertise_level, r.tag): r.m for r in c.scored_question_tags.join(levels, "owner_user_id")
              .groupBy("expertise_level", "tag").agg(exact_decimal_mean("sentiment").alias("m")).collect()}
    got = {(r.expertise_level, r.tag): r.avg_sentiment
           for r in expertise.expertise_sentiment(c.scored_question_tags, c.levels).collect()}
    assert got.keys() == direct.keys() and all(abs(got[k] - direct[k]) < 1e-12 for k in got)


def test_added_trend_and_mix_jobs(spark, sf01):
    import numpy as np

    from stackpulse import jobs

    cells = {}
    for r in jobs.tag_sentiment(spark, sf01).collect():
        cells.setdefault(r.tag, []).append((r.year, r.avg_sentiment))
    for r in jobs.sentiment_trend_slope(spark, sf01).collect():
        pts = cells[r.tag]
        assert r.years == len(pts)
        if len(pts) >= 2:
            slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
            assert abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-6
    mix = jobs.tier_tag_mix(spark, sf01).collect()
    per_tag = {}
    for r in mix:
        per_tag[r.tag] = per_tag.get(r.tag, 0) + r.share
    assert all(abs(v - 1) < 1e-9 for v in per_tag.values())
    assert sum(r.questions for r in mix) == jobs.question_expertise(spark, sf01).count()
