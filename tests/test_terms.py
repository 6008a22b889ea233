"""Vocabulary statistics against a direct count over made-up question texts."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stackpulse.operators import terms
from stackpulse.operators.scope import thread_tag_counts

# Made-up question texts for the tests.
TEXTS = {
    1: "The bugs and the bug report. Python's parser parses 42 files; bug fixes!",
    2: "Node streams; node streams everywhere. Streams of bugs, class names and classes.",
    3: "Kafka streams café naïve ＦＵＬＬ résumé don't can't it's 2019 x_y",
    4: "node streams node streams node streams bug",
}
TAGS = [(1, "python"), (1, "python"), (2, "javascript"), (3, "java"), (4, "javascript"), (2, "python")]
STOP = ["the", "and", "of", "it", "don't", "can't", "a"]
WORD = re.compile(r"[^\W]+(?:'[^\W]+)*")


def tokens_of(text):
    out = []
    for w in WORD.findall(text):
        w = w.lower()
        if w.endswith("'s"):
            w = w[:-2]
        out.append(w)
    return out


def ok(w):
    return w not in STOP and not w.isdecimal()


@pytest.fixture(scope="module")
def grams(spark):
    questions = spark.createDataFrame([(i, 2014, t) for i, t in TEXTS.items()], "id long, year int, clean_body string")
    tags = spark.createDataFrame(TAGS, "id long, tag string")
    stop = spark.createDataFrame([(s,) for s in STOP], "term string")
    counts = thread_tag_counts(tags, ("python", "javascript", "java"))
    toks = terms.question_tokens(questions, counts, stop)
    return toks, terms.gram_counts(toks)


def direct_counts():
    counts, pairs = Counter(), Counter()
    for qid, tag in TAGS:
        seq = tokens_of(TEXTS[qid])
        for w in seq:
            if ok(w):
                counts[(tag, w)] += 1
        for a, b in zip(seq, seq[1:]):
            if ok(a) and ok(b):
                pairs[(tag, a, b)] += 1
    return counts, pairs


def fold(counts):
    folded = Counter()
    for (tag, w), n in counts.items():
        stem = w[:-1]
        if w.endswith("s") and not w.endswith("ss") and (tag, stem) in counts:
            folded[(tag, stem)] += n
        else:
            folded[(tag, w)] += n
    return folded


def test_tag_terms_match_direct_count(grams):
    _, g = grams
    got = {(r.tag, r.term): r.n for r in terms.tag_terms(g).collect()}
    assert got == dict(fold(direct_counts()[0]))


def test_collocation_scores(grams):
    _, g = grams
    counts, pairs = direct_counts()
    folded = fold(counts)
    total = Counter()
    for (tag, _), n in folded.items():
        total[tag] += n

    def standard(tag, w):
        return w[:-1] if w.endswith("s") and not w.endswith("ss") and (tag, w[:-1]) in counts else w

    def xlx(x):
        return x * math.log(x) if x > 0 else 0.0

    expected = {}
    for (tag, a, b), n in pairs.items():
        c1, c2, N = folded[(tag, standard(tag, a))], folded[(tag, standard(tag, b))], total[tag]
        if c1 >= N or c2 >= N:
            g2 = 0.0
        else:
            g2 = 2 * (xlx(n) + xlx(c1 - n) + xlx(c2 - n) + xlx(N - c1 - c2 + n)
                      - xlx(c1) - xlx(N - c1) - xlx(c2) - xlx(N - c2) + xlx(N))
        expected[(tag, f"{a} {b}")] = round(max(g2, 0.0), 6)
    got = {(r.tag, r.bigram): r.llr for r in terms.tag_collocations(g, threshold=-1).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_top_terms_weights(grams):
    _, g = grams
    rows = terms.tag_top_terms(g, k=3, threshold=0.5).collect()
    by_tag = {}
    for r in rows:
        by_tag.setdefault(r.tag, []).append(r)
    for tag_rows in by_tag.values():
        tag_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in tag_rows] == list(range(1, len(tag_rows) + 1))
        assert tag_rows[0].weight == 1.0 and all(r.n > 0 for r in tag_rows)
        assert [(-r.n, r.term) for r in tag_rows] == sorted((-r.n, r.term) for r in tag_rows)


def test_trend_shares_sum_to_one(grams):
    toks, _ = grams
    sums = terms.term_trend(toks).groupBy("year", "tag").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_unicode_words_are_whole(grams):
    toks, _ = grams
    words = {r.term for r in toks.collect()}
    assert {"café", "naïve", "ｆｕｌｌ", "résumé", "x_y"} <= words


def test_characteristic_terms_match_direct_count(grams):
    _, g = grams
    counts, _ = direct_counts()
    total, spread = Counter(), Counter(term for _, term in counts)
    for (tag, _), n in counts.items():
        total[tag] += n
    for r in terms.tag_tfidf_terms(g, k=1000).collect():
        n = counts.pop((r.tag, r.term))
        assert r.n == n and r.tfidf == pytest.approx(n / total[r.tag] * math.log(len(total) / spread[r.term]))
    assert not counts


def test_corpus_shards_join_texts_in_order(spark):
    rows = [(12, "c", "last"), (3, "c", "one"), (9, "c", "two"), (3, "c", "one"), (10, "java", ""), (11, "java", "x")]
    got = terms.tag_corpus(spark.createDataFrame(rows, "id long, tag string, clean_body string"), shard_width=10)
    assert sorted(map(tuple, got.collect())) == [
        ("c", 0, 3, "one one two"), ("c", 1, 1, "last"), ("java", 1, 2, " x")]
