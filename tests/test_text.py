"""HTML cleaning and sentiment scoring, on edge cases and against brute-force references."""

import math
import string
import time
from html.parser import HTMLParser

import pandas as pd
import pytest

from stackpulse.constants import (
    BOOSTER_INCREMENT, BOOSTER_WORDS, DAMPENER_WORDS, DISTANCE_SCALES, LEXICON_OVERRIDES, NEGATE_WORDS,
)
from stackpulse.functions.html import html_to_text
from stackpulse.operators.sentiment import default_lexicon, lexicon_merge, score_text

HTML_CASES = [
    ("<p>Hello <b>world</b>!</p>", "Hello world !"),
    ("un<i>clean</i>", "un clean"),
    ("<pre><code>a &lt; b</code></pre>", "a < b"),
    ('<!-- x --><script>var t="</p>";</script><p>ok</p>', "ok"),
    ("&amp;lt;", "&lt;"),
    ("<p>a&amp</p>", "a&"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ("<p><b>open<br><p>next", "open next"),
    ('<a title="a>b">x</a>', "x"),
    ("&#233;", "é"),
    ("&#x41;&#39;s", "A's"),
    (None, ""),
    ("<br>" * 20000 + "end", "end"),
]


def test_html_cases(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(HTML_CASES)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", html_to_text("body").alias("t")).collect()}
    assert [got[i] for i in range(len(HTML_CASES))] == [e for _, e in HTML_CASES]


MILLION = 1_000_000
# Bodies whose openings never end, or whose spaces and ends mislead a scan that looks ahead.
LONG_BODIES = [
    ("<p" * (MILLION // 2), "<p" * (MILLION // 2)),
    ("<!--" * (MILLION // 4), "<!--" * (MILLION // 4)),
    ("<!-- x>" * (MILLION // 7), ""),
    ("<script>a" * (MILLION // 9), " ".join("a" * (MILLION // 9))),
    ("<style " * (MILLION // 7) + ">b", "b"),
    ("a" + " " * MILLION + "b", "a" + " " * MILLION + "b"),
    ("</script " * (MILLION // 9) + "<script>", ""),
    ("&" * MILLION, "&" * MILLION),
    ("x<!--" + "y" * MILLION + "--><!-- z", "x <!-- z"),
]


def test_long_bodies_take_time_by_their_length(spark):
    spark.createDataFrame([("<p>a</p>",)], "body string").select(html_to_text("body")).collect()
    for body, text in LONG_BODIES:
        df = spark.createDataFrame([(body,)], "body string").select(html_to_text("body").alias("t"))
        start = time.monotonic()
        assert df.first().t == text, body[:20]
        assert time.monotonic() - start < 5, body[:20]


def test_long_runs_of_spaces_are_scored_in_time_by_their_length(spark):
    df = spark.createDataFrame([("fast" + " " * MILLION + "fast",)], "clean_body string")
    scored = score_text(df, default_lexicon(spark))
    start = time.monotonic()
    assert scored.first().sentiment > 0.3
    assert time.monotonic() - start < 10


REGIONS = [
    ("a<!-- b <!--> c --> d", "a c --> d"),
    ("a<!-- b <!--> c <!--> d", "a c d"),
    ("a<script>if (x < '<!--') y</script >b<!-- c -->d", "a b d"),
    ("a<SCRIPT>b</Script>c<script>d", "a c d"),
    ("a<scripts>b</scripts>c</script>", "a b c"),
    ("<style>p > a</style><style>b", "b"),
    ('<a title="<!-- x">y</a><!-- z -->w', "y w"),
    ("a > b <i", "a > b <i"),
]


def test_comments_and_scripts_end_where_they_should(spark):
    df = spark.createDataFrame(list(enumerate(b for b, _ in REGIONS)), "i int, body string")
    got = {r.i: r.t for r in df.select("i", html_to_text("body").alias("t")).collect()}
    assert [got[i] for i in range(len(REGIONS))] == [t for _, t in REGIONS]


PHRASES = [
    ("plain words", 0.0), ("bug", -0.4588), ("fast", 0.3612), ("powerful", 0.5423), ("bug error", -0.6705),
    ("efficient powerful", 0.7579), ("not fast", -0.2755), ("very fast", 0.4201), ("fast!", 0.4199),
    ("FAST code", 0.4995), ("fast but slow", -0.3612), ("", 0.0), (None, 0.0),
]


def test_phrase_bank(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PHRASES)], "i int, clean_body string")
    got = {r.i: r.sentiment for r in score_text(df, default_lexicon(spark), keep=["i"]).collect()}
    assert [got[i] for i in range(len(PHRASES))] == [e for _, e in PHRASES]


def test_repeated_rows_keep_one_score_each(spark):
    df = spark.createDataFrame([(1, "fast"), (1, "fast"), (2, "")], "i int, clean_body string")
    got = sorted((r.i, r.sentiment) for r in score_text(df, default_lexicon(spark), keep=["i"]).collect())
    assert got == [(1, 0.3612), (1, 0.3612), (2, 0.0)]


def test_scoring_plan_has_no_python(spark):
    df = spark.createDataFrame([(1, "fast")], "i int, clean_body string")
    plan = score_text(df, default_lexicon(spark), keep=["i"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan


def test_hits_are_added_up_not_gathered(spark):
    rows = [(1, "fast slow, but FAST")] * 3 + [(2, "bug " * 5000)]
    scored = score_text(spark.createDataFrame(rows, "i int, clean_body string"), default_lexicon(spark), keep=["i"])
    assert "collect_" not in scored._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.i, r.sentiment) for r in scored.collect())
    assert len(found) == 4 and len(set(found[:3])) == 1 and found[0][1] > 0 and found[3] == (2, -1.0)


class _Text(HTMLParser):
    """Visible text by the standard library's parser: adjacent data joined, nodes stripped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.buf, self.skip = [], [], 0

    def flush(self):
        if self.buf:
            self.parts.append("".join(self.buf))
        self.buf = []

    def handle_starttag(self, tag, attrs):
        self.flush()
        self.skip += tag in ("script", "style")

    def handle_endtag(self, tag):
        self.flush()
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_startendtag(self, tag, attrs):
        self.flush()

    def handle_comment(self, data):
        self.flush()

    def handle_decl(self, data):
        self.flush()

    def handle_pi(self, data):
        self.flush()

    def handle_data(self, data):
        if not self.skip:
            self.buf.append(data)


def reference_text(html):
    if html is None:
        return ""
    p = _Text()
    p.feed(html)
    p.close()
    p.flush()
    return " ".join(s.strip() for s in p.parts if s.strip())


def reference_score(text, lexicon):
    """The scoring rules written out directly, one post at a time."""
    words = [w if len(w.strip(string.punctuation)) <= 2 else w.strip(string.punctuation) for w in text.split()]
    low = [w.lower() for w in words]
    uppers = sum(w.isupper() for w in words)
    cap_diff = 0 < uppers < len(words)
    boost = {w: BOOSTER_INCREMENT for w in BOOSTER_WORDS}
    boost.update({w: -BOOSTER_INCREMENT for w in DAMPENER_WORDS})
    scores = []
    for i, w in enumerate(words):
        if low[i] in boost or low[i] not in lexicon or (low[i] == "kind" and low[i + 1:i + 2] == ["of"]):
            scores.append(0.0)
            continue
        v = lexicon[low[i]]
        if w.isupper() and cap_diff:
            v = v + 0.733 if v > 0 else v - 0.733
        for k in range(3):
            if i > k and low[i - k - 1] not in lexicon:
                prev = low[i - k - 1]
                s = boost.get(prev, 0.0) * (-1 if v < 0 else 1) * DISTANCE_SCALES[k]
                v += s
                if prev in NEGATE_WORDS or "n't" in prev:
                    v *= -0.74
        scores.append(v)
    if "but" in low:
        b = low.index("but")
        scores = [s * 0.5 if j < b else s * 1.5 if j > b else s for j, s in enumerate(scores)]
    total = sum(scores)
    bangs = min(text.count("!"), 4) * 0.292
    marks = text.count("?")
    emphasis = bangs + (0 if marks <= 1 else marks * 0.18 if marks <= 3 else 0.96)
    total = total + emphasis if total > 0 else total - emphasis if total < 0 else total
    return round(max(-1.0, min(1.0, total / math.sqrt(total * total + 15))), 4)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_against_reference_on_dump(spark, request, folder):
    path = request.getfixturevalue(folder)
    bodies = pd.read_parquet(f"{path}/answers.parquet", columns=["id", "body"])
    df = spark.read.parquet(f"{path}/answers.parquet").select("id", html_to_text("body").alias("clean_body"))
    clean = {r.id: r.clean_body for r in df.collect()}
    assert all(clean[r.id] == reference_text(r.body) for r in bodies.itertuples())
    lex = pd.read_parquet(f"{path}/lexicon.parquet")
    lexicon = dict(zip(lex.term, lex.valence))
    lexicon.update(LEXICON_OVERRIDES)
    merged = lexicon_merge(spark.read.parquet(f"{path}/lexicon.parquet"))
    scores = score_text(df, merged, keep=["id", "clean_body"]).collect()
    assert len(scores) == len(bodies)
    assert all(r.sentiment == reference_score(r.clean_body, lexicon) for r in scores)
    assert any(r.sentiment != 0 for r in scores)


def test_lexicon_merge_overrides_win(spark):
    base = spark.createDataFrame([("bug", -1.0), ("nice", 2.0)], "term string, valence double")
    got = dict(lexicon_merge(base).collect())
    assert got["bug"] == -2.0 and got["nice"] == 2.0 and len(got) == 2 + len(LEXICON_OVERRIDES) - 1


def test_modifier_words_in_the_lexicon_act_as_words(spark):
    # A made-up lexicon in which a degree word and a negation are terms too.
    lex = spark.createDataFrame([("fast", 1.5), ("very", 0.5), ("not", -0.5)], "term string, valence double")
    df = spark.createDataFrame([(1, "very fast"), (2, "not fast"), (3, "fast")], "i int, clean_body string")
    got = sorted((r.i, r.sentiment) for r in score_text(df, lex, keep=["i"]).collect())
    assert got == [(1, 0.3612), (2, 0.25), (3, 0.3612)]
