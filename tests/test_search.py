"""Ranked search, against scores of every text worked out one by one."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.functions.html import html_to_text
from stackpulse.operators import search


def terms_of(text, stop):
    found = (w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)*", text or ""))
    found = (w.removesuffix("'s") for w in found)
    return [w for w in found if w not in stop and not regex.fullmatch(r"\p{Nd}+", w)]


def expected(texts, stop, searches, k):
    counts = {i: Counter(terms_of(t, stop)) for i, t in texts.items()}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    mean, held, rows = sum(lengths.values()) / len(texts), Counter(t for c in counts.values() for t in c), {}
    for query in searches:
        terms = set(terms_of(query, stop))
        scores = {i: sum(math.log(1 + (len(texts) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * c[t]
                         / (c[t] + 1.2 * (0.25 + 0.75 * lengths[i] / mean)) for t in terms if c[t])
                  for i, c in counts.items() if any(c[t] for t in terms)}
        ranked = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:k]
        rows |= {(query, n): (i, pytest.approx(scores[i], abs=1e-6)) for n, i in enumerate(ranked, 1)}
    return rows


def rows_of(found):
    return {(r.search, r["rank"]): (r.id, r.score) for r in found.collect()}


def test_question_search_equals_full_scoring(spark, sf01):
    c = jobs._corpus(spark, sf01)
    scoped = c.posts.where("kind = 'question'").select("post_id").distinct().withColumnRenamed("post_id", "id")
    questions = c.tables.questions.join(scoped, "id").select("id", "title", html_to_text("body").alias("text")).collect()
    stop = {r.term for r in c.tables.stop_terms.collect()}
    texts = {r.id: f"{r.title or ''} {r.text}" for r in questions}
    searches = (*jobs.SEARCHES, "the 12", "nosuchwordanywhere", "Server server's SERVER")
    assert rows_of(jobs.question_search(spark, sf01, searches, 7)) == expected(texts, stop, searches, 7)


def test_small_and_empty_indexes(spark):
    stop = spark.createDataFrame([("the",)], "term string")
    texts = {k: " ".join(["blue"] * (k % 5) + ["sky"] * (k % 3) + ["x"] * (k % 7)) for k in range(-300, 900, 7)}
    index = search.build_index(spark.createDataFrame(list(texts.items()), "id long, text string"), stop)
    assert rows_of(search.search(index, ["the blue sky"], 5)) == expected(texts, {"the"}, ["the blue sky"], 5)
    none = search.build_index(spark.createDataFrame([], "id long, text string"), stop)
    assert rows_of(search.search(none, ["blue"])) == rows_of(search.search(index, ["the"])) == {}


def test_a_task_indexes_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(search, "TASK_TEXTS", 50)
    texts = spark.range(4000).selectExpr("id", "'slow slow query' as text")
    counts = search.term_counts(texts, spark.createDataFrame([("the",)], "term string"), 4000)
    tasks = counts.groupBy(F.spark_partition_id()).agg(F.countDistinct("id").alias("texts")).collect()
    assert max(row.texts for row in tasks) < 150 and sum(row.texts for row in tasks) == 4000
    assert {(r.term, r.n, r.length) for r in counts.collect()} == {("slow", 2, 3), ("query", 1, 3)}
