"""Word vectors and related terms on made-up texts, and on the newer export."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.operators import embeddings
from stackpulse.operators.scope import listed_tag_counts
from stackpulse.sources.tables import POSTS_SCHEMA


def test_neighbours_are_counted_within_the_window(spark):
    texts = spark.createDataFrame([("One the two 7 three's two",), (None,), ("",), ("alone",)], "text string")
    stop = spark.createDataFrame([("the",), (None,)], "term string")
    got = Counter({(r.a, r.b): r.n for r in embeddings.neighbour_counts(texts, stop, window=2).collect()})
    # Left are: one two three two.
    assert got == {("one", "two"): 1, ("two", "one"): 1, ("one", "three"): 1, ("three", "one"): 1,
                   ("two", "three"): 2, ("three", "two"): 2}


@pytest.mark.parametrize("block", [1, 3, 100])
def test_pairs_are_added_up_before_they_are_grouped(block):
    texts = [["a", "b", "a", "b", "c"], [], ["c"], ["b", "a"]]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.string()))], ["_w"])
    rows = [r for b in embeddings.count_pairs(2, block)(iter([batch])) for r in b.to_pylist()]
    total = Counter()
    for r in rows:
        total["".join(sorted(r["a"] + r["b"]))] += r["n"]
    assert total == {"ab": 4, "ac": 1, "bc": 1}
    assert block < 100 or len(rows) == 3


def test_terms_used_alike_are_nearest(spark):
    # Cats and dogs share their neighbours and never meet; so do the two gems.
    rows = [(f"{pet} {verb} {food} today",) for pet in ("cat", "dog") for verb in ("eats", "likes") for food in ("meat", "fish")]
    rows += [(f"{gem} {verb} {place} often",) for gem in ("ruby", "opal") for verb in ("shines", "glows") for place in ("nights", "days")]
    stop = spark.createDataFrame([], "term string")
    vectors = embeddings.term_vectors(spark.createDataFrame(rows, "text string"), stop)
    queries = spark.createDataFrame([("cat",), ("opal",), ("cat",), ("unseen",)], "term string")
    found = embeddings.nearest_terms(vectors, queries, neighbours=3).orderBy("term", "rank").collect()
    assert [(r.term, r.rank) for r in found] == [(t, k) for t in ("cat", "opal") for k in (1, 2, 3)]
    assert found[0].related_term == "dog" and found[3].related_term == "ruby"
    assert found[0].similarity == pytest.approx(1)
    assert all(a.similarity >= b.similarity for a, b in zip(found, found[1:]) if a.term == b.term)


def test_answers_take_the_listed_tags_of_their_question(spark):
    rows = [(1, None, ["python", "python", None, "html", "c"]), (2, 1, None), (3, None, None), (4, 3, None), (5, 99, None),
            (6, None, [])]
    posts = spark.createDataFrame([(i, p, 1, None, 0, None, "x", t) for i, p, t in rows], POSTS_SCHEMA)
    got = {r.id: sorted((t.tag, t.n) for t in r.tag_counts) for r in listed_tag_counts(posts).collect()}
    assert got == {1: [("c", 1), ("python", 1)], 2: [("c", 1), ("python", 1)]}


def test_related_terms_share_the_language(spark, sf01):
    rows = jobs.tag_related_terms(spark, sf01)
    tags = {r.term: r.tags for r in rows.groupBy("term").agg(F.collect_set("tag").alias("tags")).collect()}
    related = [r for r in rows.collect() if len(tags[r.term]) == 1 and len(tags.get(r.related_term, ())) == 1]
    assert sum(tags[r.related_term] == [r.tag] for r in related) >= 0.8 * len(related) > 0
