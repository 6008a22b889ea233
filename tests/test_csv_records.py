"""Quoted CSV files that many tasks read, against Spark's reader of one task for each file."""

import random

import pytest

from stackpulse.sources.csv import read_csv_table
from stackpulse.sources.records import read_records
from tests.corpus import counted


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 300 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def field(rng):
    pieces = ["plain", "", " ", 'say ""hi""', "two,parts", "line\nbreak", "\n\n", "ends\r\nlike this", "é", '""', "x" * 700, "NA"]
    return '"' + "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) + '"'


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_records_equal_those_of_one_task(spark, small_ranges, tmp_path, newline):
    rng = random.Random(5)
    for name in ("a", "b", "c"):
        rows = [f"{k},{rng.choice(['', '7', '-1'])},2010-01-01T00:00:00Z,,{k % 5},{field(rng)},{field(rng)}" for k in range(120)]
        header = "id,owner_user_id,creation_date,closed_date,score,title,body"
        text = newline.join([header, *rows]) + (newline if name == "a" or newline != "\n" else "")
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    (tmp_path / "empty.csv").write_text(header + "\n")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 100
    found = read_csv_table(spark, str(tmp_path), "questions")
    whole = (spark.read.schema("id long, owner_user_id long, creation_date string, closed_date string, score long, title string, "
                               "body string")
             .options(header=True, multiLine=True, quote='"', escape='"', emptyValue="", nullValue="")
             .csv(str(tmp_path)))
    key = lambda r: (r.id, r.owner_user_id or 0, r.score, r.title or "", r.body or "")
    assert sorted(map(key, found.collect())) == sorted(map(key, whole.collect()))
    assert found.count() == 360


def test_a_record_may_fill_several_ranges(spark, small_ranges, tmp_path):
    body = "\n".join(f'line {k} with ""quotes""' for k in range(200))
    (tmp_path / "t.csv").write_text(f'"id of\nrow{"x" * 900}",tag\n1,"{body}"\n\n2,b\n3,"never closed\nto the end')
    records = sorted(bytes(r.record).decode() for r in read_records(spark, str(tmp_path)).collect())
    assert records == [f'1,"{body}"', "2,b", '3,"never closed\nto the end']


def test_dumps_are_compared_by_short_digests(spark):
    from stackpulse.sources import csv
    rows = lambda *bodies: spark.createDataFrame([(1, b) for b in bodies], "id long, body string")
    long = "word " * 1000
    assert {len(r.body) for r in csv._text_digests(rows(long, "")).collect()} == {32}
    assert csv._multiset_equal(rows(long, None, ""), rows("", long, None))
    for other in (rows(long, None), rows(long, long, None), rows(long + " ", None, None)):
        assert not csv._multiset_equal(rows(long, None, None), other)


def test_comparing_dumps_reads_each_side_once(spark):
    from stackpulse.sources import csv
    # Made-up rows: nulls, an empty text, a row that comes twice.
    rows = [(1, "a"), (1, "a"), (None, None), (2, ""), (3, None)]
    (left, read_left), (right, read_right) = (counted(spark.createDataFrame(r, "id long, body string"))
                                              for r in (rows, rows[::-1]))
    assert csv._multiset_equal(left, right)
    assert (read_left.value, read_right.value) == (5, 5)


def test_rows_read_back_are_counted_also_when_they_differ(spark, tmp_path):
    from stackpulse.sources import csv
    tags = spark.createDataFrame([(1, "c"), (1, "c"), (None, None), (2, "")], "id long, tag string")
    round_trip = lambda df: [tuple(r) for r in csv.csv_round_trip({"tags": df}, str(tmp_path / "dump")).collect()]
    assert round_trip(tags) == [("tags", 4, True)]
    # The folder exists by now, so it keeps the first table.
    assert round_trip(tags.distinct()) == [("tags", 4, False)]
    assert round_trip(tags.where("false")) == [("tags", 4, False)]
