"""Seeded samples, CSV round trips and ingest, with awkward made-up rows."""

import os
import tempfile
from datetime import datetime, timezone

from stackpulse.operators import sampling
from stackpulse.sources import csv
from stackpulse.sources.ingest import ingest_tables
from stackpulse.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA, TAGS_SCHEMA, read_table


def _tables(spark, folder):
    return {name: read_table(spark, folder, name) for name in ("questions", "answers", "tags")}


def test_sample_is_exact_size_and_stable(spark, sf001):
    t = _tables(spark, sf001)
    first = sampling.seeded_sample(t["questions"], t["answers"], t["tags"], n=50, seed=7)
    again = sampling.seeded_sample(t["questions"].repartition(3), t["answers"].repartition(5),
                                   t["tags"].repartition(2), n=50, seed=7)
    keys = sorted((r.id, r.tag) for r in first.select("id", "tag").collect())
    assert len(keys) == 50 and len(set(keys)) == 50
    assert keys == sorted((r.id, r.tag) for r in again.select("id", "tag").collect())
    other = sorted((r.id, r.tag) for r in sampling.seeded_sample(
        t["questions"], t["answers"], t["tags"], n=50, seed=8).select("id", "tag").collect())
    assert other != keys


def test_sample_larger_than_rows_returns_all(spark, sf001):
    t = _tables(spark, sf001)
    distinct = sampling.thread_rows(t["questions"], t["answers"], t["tags"]).select("id", "tag").distinct().count()
    got = sampling.seeded_sample(t["questions"], t["answers"], t["tags"], n=10 ** 9).count()
    assert got == distinct


def test_split_foreign_keys_resolve(spark, odd):
    t = _tables(spark, odd)
    split = sampling.sample_split(sampling.seeded_sample(t["questions"], t["answers"], t["tags"], n=200))
    qids = {r.id for r in split.where("table_name = 'questions'").collect()}
    children = split.where("table_name != 'questions'").collect()
    assert children and all((r.parent_id if r.table_name == "answers" else r.id) in qids for r in children)


def _awkward(spark):
    # Made-up rows with awkward text for the CSV tests.
    when = datetime(2014, 5, 6, 7, 8, 9, 123456, tzinfo=timezone.utc)
    questions = spark.createDataFrame([
        (1, None, when, None, -3, "  padded title  ", 'line one\nline "two", with comma'),
        (2, 7, when, when, 0, "", "café naïve 漢字 😀"),
        (2, 7, when, when, 0, "", "café naïve 漢字 😀"),
        (3, 8, when, None, 5, None, "x" * 50000),
    ], QUESTIONS_SCHEMA)
    answers = spark.createDataFrame([(10, 5, when, 1, 2, None)], ANSWERS_SCHEMA)
    tags = spark.createDataFrame([(1, "c#"), (1, " python"), (2, None)], TAGS_SCHEMA)
    return {"questions": questions, "answers": answers, "tags": tags}


def test_csv_round_trip_and_skip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "dump")
    tables = _awkward(spark)
    first = {r.table_name: (r.rows, r.round_trip) for r in csv.csv_round_trip(tables, folder).collect()}
    assert first == {"questions": (4, True), "answers": (1, True), "tags": (3, True)}
    listing = sorted(os.listdir(os.path.join(folder, "questions")))
    assert not csv.write_csv_dump(tables, folder)
    assert sorted(os.listdir(os.path.join(folder, "questions"))) == listing


def test_csv_reader_nulls_bad_values_and_header_only(spark):
    folder = tempfile.mkdtemp(prefix="csv-raw-")
    for name, text in {
        "questions": "id,owner_user_id,creation_date,closed_date,score,title,body\n"
                     "1,NA,2014-01-01T00:00:00.000000Z,,x7,\"t\",\"a\nb\"\n",
        "answers": "id,owner_user_id,creation_date,parent_id,score,body\n",
        "tags": "id,tag\n1,caf\xe9\n",
    }.items():
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "part.csv"), "w", encoding="latin-1") as f:
            f.write(text)
    rows = csv.read_latin1_dump(spark, folder).collect()
    assert len(rows) == 2
    q = [r for r in rows if r.table_name == "questions"][0]
    assert q.owner_user_id is None and q.score is None and q.body == "a\nb" and q.id == 1
    assert [r.tag for r in rows if r.table_name == "tags"] == ["café"]


def test_ingest_counts_and_rerun(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    tables = _awkward(spark)
    tables["answers"] = spark.createDataFrame(
        [(10, 5, None, 1, 2, "b"), (11, 5, datetime(2014, 1, 1, tzinfo=timezone.utc), None, 1, "c")],
        ANSWERS_SCHEMA)
    first = {r.table_name: tuple(r)[1:] for r in ingest_tables(tables, out).collect()}
    assert first == {"questions": (4, 3, 0, 1), "answers": (2, 0, 2, 0), "tags": (3, 2, 1, 0)}
    again = {r.table_name: tuple(r)[1:] for r in ingest_tables(tables, out).collect()}
    assert again == first
    assert spark.read.parquet(os.path.join(out, "questions")).count() == 3
    reasons = {r.reason for r in spark.read.parquet(os.path.join(out, "quarantine", "answers")).collect()}
    assert reasons == {"null_creation_date", "null_parent_id"}


def test_sample_dataset_writes_once_and_keys_resolve(spark, sf001):
    from stackpulse import jobs

    out = os.path.join(tempfile.mkdtemp(prefix="sample-"), "sample")
    first = jobs.sample_dataset(spark, sf001, n=300, seed=3, out=out).collect()
    listing = {name: sorted(os.listdir(os.path.join(out, name))) for name in ("questions", "answers", "tags")}
    again = jobs.sample_dataset(spark, sf001, n=300, seed=4, out=out).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, first), key=str)
    assert {name: sorted(os.listdir(os.path.join(out, name))) for name in listing} == listing
    qids = {r.id for r in first if r.table_name == "questions"}
    assert all(r.parent_id in qids for r in first if r.table_name == "answers")
    assert all(r.id in qids for r in first if r.table_name == "tags")


def test_full_report_saves_every_table(spark, sf001):
    from stackpulse import jobs

    out = tempfile.mkdtemp(prefix="report-")
    saved = {r.table_name: r.rows for r in jobs.full_report(spark, sf001, out=out).collect()}
    assert set(saved) == {"scored_posts", "tag_popularity", "tag_sentiment", "popularity_vs_sentiment",
                          "popularity_sentiment_corr", "expertise_sentiment", "tag_top_terms", "chart_series"}
    assert saved["popularity_sentiment_corr"] == 1 and saved["scored_posts"] > 0
    assert all(os.path.isdir(os.path.join(out, name)) for name in saved)
