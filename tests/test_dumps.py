"""Dumps as Parquet or CSV, missing tables, samples with null tags, and graphs with long chains."""

import os

import pytest
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.operators import graph, sampling
from stackpulse.operators.sentiment import score_text
from stackpulse.sources.csv import read_csv_table
from stackpulse.sources.tables import PostTables


def test_csv_dump_gives_the_same_popularity_as_its_parquet_twin(spark, tmp_path):
    # Made-up rows; columns out of order, times with and without a fraction.
    files = {
        "Questions.csv": ("Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"
                          '1,10,2008-08-01T13:57:07Z,NA,5,"A, title","<p>one\ntwo</p>"\n'
                          '2,NA,2010-01-02T03:04:05.250Z,2011-01-01T00:00:00Z,-1,x,"say ""hi"""\n'),
        "Answers.csv": ("Id,OwnerUserId,CreationDate,ParentId,Score,Body\n3,11,2009-01-01T00:00:00Z,1,2,fine\n"),
        "Tags.csv": "Tag,Id\npython,1\njava,2\nNA,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    loaded = PostTables.load(spark, str(tmp_path))
    question = loaded.questions.where("id = 2").first()
    assert (question.owner_user_id, question.score, question.body) == (None, -1, 'say "hi"')
    twin = tmp_path / "twin"
    for name in ("questions", "answers", "tags"):
        getattr(loaded, name).write.parquet(str(twin / f"{name}.parquet"))
    rows = lambda folder: sorted(map(tuple, jobs.tag_popularity(spark, str(folder)).collect()))
    assert rows(tmp_path) == rows(twin) == [(2008, "python", 1), (2010, "java", 1)]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "answers.csv").write_text(
        "id,score,owner_user_id,extra\n7,1,2,x\n8,1.5,three,y\n")
    rows = read_csv_table(spark, str(tmp_path / "answers.csv"), "answers").orderBy("id").collect()
    assert [(r.id, r.owner_user_id, r.score, r.body) for r in rows] == [(7, 2, 1, None), (8, None, None, None)]


def test_sentiment_is_the_same_for_a_plain_and_a_file_path(spark, sf001):
    rows = lambda folder: sorted(map(tuple, jobs.tag_sentiment(spark, folder).collect()), key=str)
    assert rows(sf001) == rows(f"file:{os.path.abspath(sf001)}")


def test_missing_tables_raise(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError, match="questions"):
        PostTables.load(spark, str(tmp_path))
    for name in ("questions", "answers", "tags"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match="lexicon"):
        jobs.tag_sentiment(spark, str(tmp_path))


def test_sample_keeps_null_tags(spark, odd):
    t = PostTables.load(spark, odd)
    keys = sampling.thread_rows(t.questions, t.answers, t.tags).select("id", "tag").distinct()
    assert keys.where("tag is null").count() > 0
    total = keys.count()
    assert sampling.seeded_sample(t.questions, t.answers, t.tags, n=10 ** 9).count() == total
    assert sampling.seeded_sample(t.questions, t.answers, t.tags, n=total - 5).count() == total - 5


def test_a_dampener_in_the_lexicon_has_no_valence_of_its_own(spark):
    lexicon = spark.createDataFrame([("hardly", -1.0), ("good", 2.0)], "term string, valence double")
    texts = spark.createDataFrame([(1, "hardly"), (2, "it is good")], "i int, clean_body string")
    found = {r.i: r.sentiment for r in score_text(texts, lexicon, keep=["i"]).collect()}
    assert found[1] == 0 and found[2] > 0


def test_components_of_a_long_chain_and_a_forced_limit(spark):
    links = spark.range(0, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(902, 901), (901, 902), (900, 900)], "a long, b long"))
    found = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(301)}, 901: 901, 902: 901}
    with pytest.raises(RuntimeError):
        graph.connected_components(links, max_rounds=1)


def test_pagerank_raises_when_it_is_cut_short(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 2, 1)], "src long, dst long, w long")
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, max_iterations=1)
