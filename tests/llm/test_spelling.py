"""Spelling variants, against a direct comparison of all pairs of words."""

import random
import re
from collections import Counter

from stackpulse.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(texts):
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
                     if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if one_edit_apart(v, w)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w
    return {w: (forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items()}


def rows_of(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert len(rows) == len(found)
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    stems = ["river", "stonehouse", "größere", "éléphants", "aaaaaaaa", "bookkeeper", "ÿÿÿÿÿÿÿz", "x" * 60, "settlement"]
    words = []
    for stem in stems:
        words += [stem.upper() if stem.isascii() else stem] * 600
        for _ in range(25):
            at, letter = rng.randrange(len(stem)), rng.choice("abeknrtzÀéÿß")
            edited = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            words += [edited] * rng.choice([1, 2, 3, 20, 70])
            words += [edited + letter] * rng.choice([1, 2, 3])
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "7", "Ā"]).join(words[k:k + 50]) for k in range(0, len(words), 50)]
    texts += [None, "", "short words", "ends in a word", "q" * 30000, "q" * 30000, "q" * 29999 + "r " + "q" * 29999 + "r"]
    want = expected(texts)
    assert any(form and root != form for form, root, *_ in want.values())
    assert rows_of(spark, texts) == want


def test_tables_without_words(spark):
    assert rows_of(spark, []) == {}
    assert rows_of(spark, [None, "", "too few letters"]) == {}


def test_filters_accept_every_edit_that_is_a_word(spark):
    words = spark.createDataFrame([("planets", 5), ("plänets", 2), ("planet", 9), ("planetss", 2), ("planetsss", 2)],
                                  "word string, n long")
    found = {frozenset((r.word, r.near)) for r in spelling.near_words(words).collect()}
    assert found == {frozenset(p) for p in (("planets", "plänets"), ("planets", "planet"), ("planets", "planetss"),
                                            ("planetss", "planetsss"))}
