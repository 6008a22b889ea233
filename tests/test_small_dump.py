"""Jobs over the hand-sized corpus, with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.constants import LEXICON_OVERRIDES
from stackpulse.operators import graph
from stackpulse.operators.sentiment import score_text
from stackpulse.operators.trends import tag_popularity
from stackpulse.plans.corpus import Corpus
from stackpulse.plans.refresh import refresh_scored_store
from stackpulse.plans.report import full_report
from stackpulse.sources.tables import PostTables
from tests.corpus import counted, tables


def one_word(word):
    """Compound sentiment of a text of this one word."""
    v = LEXICON_OVERRIDES[word]
    return round(v / math.sqrt(v * v + 15), 4)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("dump")
    t = tables(spark)
    for name in ("questions", "answers", "tags", "lexicon"):
        getattr(t, name).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([("the",)], "term string").write.parquet(f"{path}/stop_terms.parquet")
    return str(path)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


POSTS = [("answer", 101, 1, "bug"), ("answer", 102, 2, "fast"), ("answer", 104, 4, "powerful"),
         ("question", 1, 1, "fast"), ("question", 2, 2, "bug"), ("question", 3, 3, "powerful"),
         ("question", 6, 6, ""), ("question", 7, 7, "slow")]


def test_posts_and_their_texts(spark, folder):
    text = F.coalesce("clean_body", F.lit("")).alias("text")
    assert rows(jobs.post_union(spark, folder), "kind", "post_id", "question_id", text) == POSTS
    corpus = jobs.scoped_corpus(spark, folder)
    assert rows(corpus.where("kind != 'tag'"), "kind", "id", "question_id", text) == POSTS
    assert rows(corpus.where("kind = 'tag'"), "id", "tag") == [
        (1, "java"), (1, "python"), (2, "python"), (3, "java"), (4, "go"), (6, "c#"), (7, "c"), (8, "c")]


def test_sentiment_by_kind(spark, folder):
    got = {(r.year, r.tag, r.kind): r.avg_sentiment for r in jobs.sentiment_by_kind(spark, folder).collect()}
    assert got[2014, "python", "question"] == pytest.approx((one_word("fast") + one_word("bug")) / 2)
    assert got[2014, "python", "answer"] == pytest.approx(one_word("bug"))
    assert got[2015, "go", "answer"] == pytest.approx(one_word("powerful"))
    assert got[2015, "c#", "question"] == 0


def test_chart_series(spark, folder):
    got = rows(jobs.chart_series(spark, folder).where("tag = 'java'"), "series", "point_no", "x", "y")
    assert got[-4:] == [("popularity", 1, "2014", 1.0), ("popularity", 2, "2015", 1.0),
                        ("sentiment", 1, "2014", pytest.approx((one_word("fast") + one_word("bug")) / 2)),
                        ("sentiment", 2, "2015", pytest.approx(one_word("powerful")))]


def test_report_summary_repeats_the_jobs(spark, folder, tmp_path):
    summary = jobs.report_summary(spark, folder, str(tmp_path / "report"))
    assert rows(summary.where("analysis = 'popularity'"), "year", "tag", "value") == \
        rows(jobs.tag_popularity(spark, folder), "year", "tag", F.col("question_count").cast("double"))
    assert {r.analysis for r in summary.select("analysis").distinct().collect()} == \
        {"popularity", "sentiment", "correlation", "expertise", "terms"}


def test_a_report_reads_each_post_and_tag_row_once(spark, tmp_path):
    t = tables(spark)
    # Made-up additions: repeated rows, and rows without id, date or tag.
    questions = t.questions.union(t.questions.where("id < 3")).union(spark.createDataFrame(
        [(None, 1, None, None, 1, None, None), (2, None, None, None, None, None, "x")], t.questions.schema))
    tags = t.tags.union(t.tags.where("id = 1")).union(spark.createDataFrame([(None, "c"), (2, None)], t.tags.schema))
    (asked, asked_read), (answers, answers_read), (tagged, tagged_read) = map(counted, (questions, t.answers, tags))
    stop = spark.createDataFrame([("the",)], "term string")
    full_report(Corpus(PostTables(asked, answers, tagged, t.lexicon, stop)), str(tmp_path))
    assert (asked_read.value, answers_read.value, tagged_read.value) == (12, 5, 15)
    assert rows(spark.read.parquet(str(tmp_path / "tag_popularity")), "year", "tag", "question_count") == \
        rows(tag_popularity(questions, tags), "year", "tag", "question_count")


def test_data_quality_counts(spark, folder):
    got = {(r.table_name, r.check): r.rows for r in jobs.data_quality_report(spark, folder).collect()}
    assert (got["questions", "null_body"], got["questions", "null_owner"], got["answers", "orphan"]) == (1, 1, 0)
    assert (got["questions", "year_before_2000"], got["questions", "year_after_2015"]) == (1, 1)
    assert (got["tags", "near_allowed"], got["tags", "unallowed_tag"]) == (1, 3)


def test_report_on_quality_reads_no_bodies_across_the_join(spark, folder):
    plan = jobs.data_quality_report(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("body" in line for line in joins)


def test_wait_by_tier_takes_the_first_answer_alone(spark):
    from stackpulse.operators.trends import answer_delay_by_tier
    from tests.corpus import ts
    # Made-up answers: two at the same instant, one before its question, one by nobody.
    t = tables(spark)
    answers = spark.createDataFrame([
        (201, 30, ts("2014-03-01 02:00:00"), 1, 0, None), (200, 50, ts("2014-03-01 02:00:00"), 1, 0, None),
        (202, 50, ts("2014-05-01"), 2, 0, None), (203, 30, ts("2014-06-01 06:00:00"), 2, 0, None),
        (204, None, ts("2015-12-31 23:59:59"), 3, 0, None), (205, 30, ts("2016-01-02"), 3, 0, None)],
        t.answers.schema)
    levels = spark.createDataFrame([(30, "Expert"), (50, "Novice"), (None, "Novice")],
                                   "owner_user_id long, expertise_level string")
    assert rows(answer_delay_by_tier(t.questions, answers, t.tags, levels), "*") == [
        ("Expert", "python", 1, 6.0, 6.0), ("Novice", "java", 1, 2.0, 2.0), ("Novice", "python", 1, 2.0, 2.0)]


def test_rank_flows_from_askers_to_those_who_answer(spark):
    nodes, edges = graph.answer_graph(Corpus(tables(spark)).posts, tables(spark).questions)
    # The question of author 30 was asked too late to be in scope, but its answer is.
    assert rows(edges, "src", "dst", "w") == [(10, 30, 1), (20, 50, 1), (30, 60, 1)]
    assert rows(nodes, "node") == [(10,), (20,), (30,), (40,), (50,), (60,)]
    rank = {r.node: r["rank"] for r in graph.pagerank(nodes, edges).collect()}
    assert rank[60] > rank[30] > rank[10] == pytest.approx(rank[40])


def test_links_of_a_busy_author_are_dealt_out(spark, monkeypatch):
    nodes = spark.range(40).toDF("node")
    edges = spark.range(1, 40).selectExpr("0L src", "id dst", "id w").union(spark.sql("select 5L, 0L, 1L"))
    whole = {r.node: r["rank"] for r in graph.pagerank(nodes, edges).collect()}
    monkeypatch.setattr(graph, "LINKS_PER_SLICE", 4)
    assert {r.node: r["rank"] for r in graph.pagerank(nodes, edges).collect()} == pytest.approx(whole, abs=1e-9)


def test_repeated_rows_are_scored_each(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.5)], "term string, valence double")
    texts = [(1, "GOOD but bad!"), (1, "GOOD but bad!"), (1, "GOOD but bad!"), (2, None), (2, None), (None, "good good")]
    df = spark.createDataFrame(texts, "id long, clean_body string")
    got = rows(score_text(df.repartition(3), lexicon, keep=("id",)), "id", "sentiment")
    single = dict(rows(score_text(df.distinct(), lexicon, keep=("id",)), "id", "sentiment"))
    assert got == sorted([(i, single[i]) for i, _ in texts], key=str)
    assert single[1] < 0 < single[None] and single[2] == 0


def test_refresh_scores_only_new_and_edited_posts(spark, tmp_path):
    new, store = tables(spark), str(tmp_path / "store")
    edited = F.when(F.col("id") == 1, F.lit("<p>slow</p>")).otherwise(F.col("body"))
    old = PostTables(new.questions.where("id != 2").withColumn("body", edited), new.answers,
                     new.tags.union(spark.sql("select 5L, 'java'")), new.lexicon)
    assert {r.change for r in refresh_scored_store(Corpus(old), store).collect()} == {"added"}
    # With other valences, a post that keeps its old score was not scored again.
    changes = refresh_scored_store(Corpus(new, overrides={"fast": 1.0, "bug": 1.0, "powerful": 1.0}), store)
    got = {(r.kind, r.post_id): (r.change, r.sentiment) for r in changes.collect()}
    assert got == {
        ("question", 1): ("edited", 0.25), ("question", 2): ("added", 0.25),
        ("question", 3): ("kept", one_word("powerful")), ("question", 5): ("removed", None),
        ("question", 6): ("kept", 0.0), ("question", 7): ("kept", one_word("slow")),
        ("answer", 101): ("kept", one_word("bug")), ("answer", 102): ("kept", one_word("fast")),
        ("answer", 104): ("kept", one_word("powerful")), ("answer", 105): ("removed", None)}
    again = {(r.kind, r.post_id): (r.change, r.sentiment) for r in refresh_scored_store(Corpus(new), store).collect()}
    assert again == {key: ("kept", score) for key, (change, score) in got.items() if change != "removed"}


def test_streamed_tables_hold_one_row_per_key(spark, tmp_path):
    from stackpulse.sources.versions import newest, version_path
    from stackpulse.streaming import jobs as streaming
    answers, source = tables(spark).answers, str(tmp_path / "in")
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    # The second delivery repeats rows of the first and adds the rest.
    for part in (answers.where("id < 103"), answers.where("id != 101")):
        part.write.mode("append").parquet(source)
        streaming.start_question_stats(spark, source, out, progress).awaitTermination()
    stored = spark.read.parquet(version_path(out, newest(spark, out)))
    assert rows(stored, "question_id", "answers", "best_score") == [(1, 2, 500), (2, 1, 500), (4, 1, 1000), (5, 1, 800)]
    assert streaming.read_question_stats(spark, out).count() == 4
