"""Subtotals, intervals, trend breaks, suggested valences and unanswered questions, against direct computations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import ts
from stackpulse import jobs
from stackpulse.operators import breaks, intervals, suggestions
from stackpulse.sources.tables import read_table
from stackpulse.streaming import unanswered


def test_subtotals_equal_sets_of_posts_and_authors(spark, odd):
    c = jobs._corpus(spark, odd)
    tiers = {r.owner_user_id: r.expertise_level for r in c.levels.collect()}
    tags = defaultdict(set)
    for r in c.tables.tags.where(F.col("tag").isin(list(c.scope.allowed))).collect():
        tags[r.id].add(r.tag)
    posts, authors = defaultdict(set), defaultdict(set)
    for p in c.posts.where("owner_user_id is not null").collect():
        for cell in itertools.product((p.year, None), [*tags[p.question_id], None], (tiers[p.owner_user_id], None)):
            posts[cell].add((p.kind, p.post_id))
            authors[cell].add(p.owner_user_id)
    rows = jobs.activity_subtotals(spark, odd).collect()
    assert len(rows) == len(posts)
    for r in rows:
        cell = r.year, r.tag, r.expertise_level
        true = len(authors[cell])
        assert r.posts == len(posts[cell]) and abs(r.authors_approx - true) <= (0.05 * true if true >= 100 else 0)


def test_intervals_hold_the_middle_of_all_resampled_means(spark):
    cells = {"java": [0.1, 0.5, -0.3], "go": [0.25], "c": [0.4] * 9, "r": [0.0] * 7 + [1.0], "php": [0.5, -0.5]}
    ids = {tag: n for n, tag in enumerate(cells)}
    posts = spark.createDataFrame([(ids[t], 2014, s) for t, scores in cells.items() for s in scores],
                                  "question_id long, year int, sentiment double")
    tags = spark.createDataFrame([(n, t) for t, n in ids.items()], "id long, tag string")
    found = {r.tag: r for r in intervals.sentiment_intervals(posts, tags).collect()}
    again = {r.tag: r for r in intervals.sentiment_intervals(posts.repartition(5), tags).collect()}
    assert found == again and found.keys() == cells.keys()
    for tag, scores in cells.items():
        r, n = found[tag], len(scores)
        assert r.posts == n and r.avg_sentiment == pytest.approx(sum(scores) / n)
        assert r.low <= r.avg_sentiment <= r.high
        # The exact distribution of the means, one value after another.
        sums = Counter({0: 1.0})
        for _ in range(n):
            drawn = Counter()
            for total, p in sums.items():
                for s, times in Counter(scores).items():
                    drawn[round(total + s, 6)] += p * times / n
            sums = drawn
        share = lambda test: sum(p for total, p in sums.items() if test(total / n))
        assert share(lambda m: m < r.low - 1e-9) <= 0.05 and share(lambda m: m <= r.low + 1e-9) >= 0.01
        assert share(lambda m: m > r.high + 1e-9) <= 0.05 and share(lambda m: m >= r.high - 1e-9) >= 0.01


def _all_cuts(m, shortest):
    for n in range(m // shortest):
        for inner in itertools.combinations(range(1, m), n):
            cuts = [0, *inner]
            if all(b - a >= shortest for a, b in zip(cuts, [*inner, m])):
                yield cuts


def test_best_cuts_equal_a_search_of_all():
    draw = random.Random(1)
    for _ in range(40):
        m = draw.randint(6, 13)
        series = [draw.randint(0, 9) + (4 * k if k < m // 2 else 30 - 3 * k) for k in range(m)]
        price = 3 * math.log(m) * np.mean(np.diff(series, 2) ** 2) / 6

        def cost(cuts):
            total = price * len(cuts)
            for a, b in zip(cuts, [*cuts[1:], m]):
                x, y = np.arange(a, b), np.array(series[a:b])
                total += float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())
            return total
        assert cost(breaks.best_cuts(series, 3)) == pytest.approx(min(map(cost, _all_cuts(m, 3))), abs=1e-6)


def test_breaks_are_found_where_they_were_planted(spark):
    # 10 more a month for a year, then 10 fewer; the second tag rises evenly and lacks a month.
    counts = [("java", k, 10 * k if k < 12 else 10 * (24 - k)) for k in range(1, 24)]
    counts += [("go", k, 5) for k in range(3)] + [("go", 4, 5)]
    rows = spark.createDataFrame(counts, "tag string, k int, n int").select(
        "tag", F.add_months(F.lit("2012-01-01").cast("date"), F.col("k")).cast("timestamp").alias("creation_date"),
        F.explode(F.sequence(F.lit(1), "n")))
    found = sorted((r.tag, str(r.start_month), str(r.end_month), r.questions, round(r.slope, 6))
                   for r in breaks.popularity_breaks(rows).collect())
    assert found[0][:4] == ("go", "2012-01-01", "2012-05-01", 20)
    assert [(f[1], f[2], f[4]) for f in found[1:]] == [("2012-02-01", "2012-12-01", 10), ("2013-01-01", "2013-12-01", -10)]
    assert breaks.best_cuts([2 * k for k in range(30)]) == [0] and breaks.best_cuts([7]) == [0]


def test_suggested_valences_solve_the_equations(spark):
    texts = ["Good zebra the bad lion", "zebra lion, lion zebra tiger 42 tiger's", "lonely", "good tiger good bear", None,
             "bear wolf fox", "the the zebra"]
    lexicon = {"good": 3.0, "bad": -2.0}
    frames = [spark.createDataFrame([(t,) for t in texts], "clean_body string"),
              spark.createDataFrame(list(lexicon.items()), "term string, valence double"),
              spark.createDataFrame([("the",), (None,)], "term string")]
    found = {r.term: (r.n, r.valence) for r in suggestions.lexicon_suggestions(*frames).collect()}
    beside = Counter()
    for a, b in map(str.split, ["good zebra", "bad lion", "zebra lion", "lion zebra", "zebra tiger", "good tiger",
                                "tiger good", "good bear", "bear wolf", "wolf fox"]):
        beside[a, b] += 1
        beside[b, a] += 1
    words = ["zebra", "lion", "tiger", "lonely", "bear", "wolf", "fox"]
    matrix, given = np.eye(len(words)), np.zeros(len(words))
    for i, word in enumerate(words):
        total = sum(w for (a, _), w in beside.items() if a == word)
        for (a, b), w in beside.items():
            if a == word and b in lexicon:
                given[i] += 0.5 * w / total * lexicon[b]
            elif a == word:
                matrix[i, words.index(b)] -= 0.5 * w / total
    exact = dict(zip(words, np.linalg.solve(matrix, given)))
    assert found.keys() == exact.keys() and found["zebra"][0] == 4 and found["tiger"][0] == 3
    assert all(abs(found[w][1] - exact[w]) <= 1e-10 for w in words)
    assert suggestions.lexicon_suggestions(frames[0].limit(0), *frames[1:]).count() == 0


def test_unanswered_questions_after_a_restart(spark, odd, tmp_path):
    questions, answers = (read_table(spark, odd, name) for name in ("questions", "answers"))
    folders = {name: str(tmp_path / name) for name in ("questions", "answers", "out", "checkpoint")}
    for part in range(2):
        for name, rows in (("questions", questions), ("answers", answers)):
            rows.where(F.pmod(F.xxhash64("id", "creation_date"), F.lit(2)) == part).write.mode("append").parquet(folders[name])
        unanswered.start_unanswered(spark, *folders.values()).awaitTermination()
    first = {}
    answered = answers.select("parent_id", "creation_date").collect()
    for parent, date in answered:
        first[parent] = min(date, first.get(parent, date))
    asked = questions.select("id", "creation_date").collect()
    now, week = max(date for _, date in [*asked, *answered]), timedelta(days=7)
    expected = {(q, date, first.get(q)) for q, date in asked
                if date + week <= now and not (q in first and first[q] <= date + week)}
    found = [tuple(r) for r in unanswered.read_unanswered(spark, folders["out"]).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_a_late_delivery_withdraws_a_question(spark):
    schema = unanswered.DATES_SCHEMA
    asked = [(1, ts("2014-01-01"), None, ts("2014-01-01")), (2, ts("2014-02-01"), None, ts("2014-02-01"))]
    late = (1, None, ts("2014-01-09"), ts("2014-01-09"))
    in_time = (1, None, ts("2014-01-08"), ts("2014-01-08"))
    ids = lambda rows: [r.question_id for r in unanswered.unanswered(spark.createDataFrame(rows, schema)).collect()]
    assert ids(asked) == [1] and ids([*asked, late]) == [1] and ids([*asked, late, in_time]) == []
