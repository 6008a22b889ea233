"""Scoping, UTC years, tiers, and the comparison of jobs with their reference SQL."""

import math
from collections import Counter

import duckdb
import pytest

from corpus import ts
from stackpulse import jobs
from stackpulse.functions.dates import in_year_range, utc_year
from stackpulse.functions.tiers import expertise_level, tier_rank
from stackpulse.operators.scope import tag_allowlist
from stackpulse.operators.sql import reference_sql


def test_utc_year_ignores_session_zone(spark):
    df = spark.createDataFrame([(ts("2016-01-01 00:30:00"),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_year("t").alias("y"), in_year_range("t", 2000, 2015).alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.y == 2016 and row.k is False


def test_tier_boundaries(spark):
    totals = [-1, 49, 50, 199, 200, 499, 500, 999, 1000, None]
    df = spark.createDataFrame([(t,) for t in totals], "total long")
    got = [(r.level, r.rank) for r in df.select(expertise_level("total").alias("level"))
           .select("level", tier_rank("level").alias("rank")).collect()]
    assert got == [("Novice", 1), ("Novice", 1), ("Beginner", 2), ("Beginner", 2), ("Intermediate", 3),
                   ("Intermediate", 3), ("Advanced", 4), ("Advanced", 4), ("Expert", 5), ("Expert", 5)]


def test_allowlist_is_exact(spark):
    tags = spark.createDataFrame([(1, "python"), (1, "Python"), (2, " python"), (3, "python-3.x"),
                                  (4, None), (5, "python")], "id long, tag string")
    assert sorted(r.id for r in tag_allowlist(tags).collect()) == [1, 5]


def test_year_range_pushes_to_scan(spark, sf01):
    plan = jobs.year_range(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(creation_date), GreaterThanOrEqual(creation_date" in plan


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("questions", "answers", "tags", "lexicon"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dump", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, request, dump, name):
    folder = request.getfixturevalue(dump)
    df = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    result = _duck(folder).execute(reference_sql()[name])
    assert [d[0] for d in result.description] == df.columns
    assert got == Counter(tuple(_norm(x) for x in r) for r in result.fetchall())


def test_sentiment_positions_are_consecutive(spark, sf001):
    rows = jobs.sentiment_order(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.year, r.tag) for r in rows] == sorted((r.year, r.tag) for r in rows)
    assert jobs.sentiment_preview(spark, sf001, 5).count() == min(5, len(rows))
    assert all(-1 <= r.avg_sentiment <= 1 for r in rows)
