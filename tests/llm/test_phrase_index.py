"""Test passages in documents, against a direct search through every text."""

import hashlib
import random
import re

from stackpulse.llm import phrase_index


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def windows_of(words, size):
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()


def places(words, window):
    return [k for k in range(len(words) - len(window) + 1) if tuple(words[k:k + len(window)]) == window]


def stands_near(words, window, span):
    """Whether the window's words stand in order within ``span`` words."""
    for start in range(len(words)):
        at, inside = start, words[start] == window[0]
        for word in window[1:] if inside else ():
            at = next((k for k in range(at + 1, min(start + span, len(words))) if words[k] == word), None)
            if at is None:
                inside = False
                break
        if inside:
            return True
    return False


def expected(docs, items, size, span):
    found = []
    for doc_id, text in docs:
        words = words_of(text)
        hit, exact, near = set(), set(), set()
        for item, passage in items:
            for window in windows_of(words_of(passage), size):
                for k in places(words, window):
                    hit |= set(range(k, k + len(window)))
                    exact.add(str(item))
                if stands_near(words, window, span):
                    near.add(str(item))
        found.append((doc_id, len(words), len(hit), sorted(exact - {"None"}), sorted(near - {"None"})))
    return sorted(found, key=str)


def rows_of(spark, docs, items, **sizes):
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = phrase_index.find_passages(index, spark.createDataFrame(items, "item_id long, text string"), **sizes)
    return found.collect()


def test_passages_equal_a_direct_search(spark):
    rng = random.Random(4)
    letters = ["a", "b", "c", "d", "É", "the", "x1"]
    text = lambda n: " ".join(rng.choice(letters) for _ in range(n))
    items = [(k, text(rng.randint(1, 9))) for k in range(12)]
    items += [(12, None), (13, " .,"), (14, items[3][1]), (3, items[3][1]), (None, "only here once"), (20, "not there")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(40)]
    docs += [(50, None), (51, ""), (52, "-- !"), (None, items[0][1]), (53, "ONLY here, once"), (53, "ONLY here, once"),
             (54, "aé" * 5000 + " a b c " * 3000)]
    found = rows_of(spark, docs, items, window=4, span=6)
    assert sorted([(r.id, r.n_words, r.n_hit, r["items"], r.near_items) for r in found], key=str) == expected(docs, items, 4, 6)
    for row in found:
        assert sum(end - start for start, end in row.hits) == row.n_hit


def test_no_passage_crosses_texts_or_stretches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two"), (2, "three four"), (3, "one two three four")],
                                 "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    found = phrase_index.find_passages(phrase_index.build_index(docs), items)
    assert {r.id: (r.n_hit, r.hits) for r in found.collect()} == {1: (0, []), 2: (0, []), 3: (4, [[0, 4]])}


def test_empty_tables(spark):
    assert rows_of(spark, [], [(1, "some words here")]) == []
    (row,) = rows_of(spark, [(1, "some words here")], [])
    assert (row.n_words, row.n_hit, row["items"], row.near_items) == (3, 0, [], [])


def test_the_corpus_table_gets_digests(spark, sf001):
    found = phrase_index.corpus_test_passages(spark, sf001)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    clean = next(r for r in rows.values() if not r.contaminated)
    assert (clean.n_hit, clean.n_items, clean.items_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    for doc_id, n_words, n_hit, exact, near in expected(docs[:60], items, 10, 15):
        digest = hashlib.sha256(",".join(exact).encode()).hexdigest()
        assert (rows[doc_id].n_words, rows[doc_id].n_hit, rows[doc_id].items_sha256, rows[doc_id].n_near_items) == (
            n_words, n_hit, digest, len(near))
