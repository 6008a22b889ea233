"""Approximate statistics within their stated bounds, and the learned models."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stackpulse import jobs


def test_distinct_author_estimates(spark, sf01):
    exact = {(r.year, r.tag): (r.authors, r.posts) for r in jobs.distinct_authors(spark, sf01).collect()}
    approx = {(r.year, r.tag): (r.authors_approx, r.posts) for r in jobs.approx_distinct_authors(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for key, (authors, posts) in exact.items():
        estimate, approx_posts = approx[key]
        assert approx_posts == posts
        assert estimate == authors if authors < 100 else abs(estimate - authors) <= 0.05 * authors


def test_score_quantiles_within_rank_bounds(spark, sf01):
    scores = {}
    for r in jobs.question_tags(spark, sf01).collect():
        scores.setdefault(r.tag, []).append(r.score)
    for r in jobs.approx_score_quantiles(spark, sf01).collect():
        values = sorted(scores[r.tag])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_heavy_terms_bounds(spark, sf01):
    counts = {(r.tag, r.term): r.n for r in jobs.term_trend(spark, sf01)
              .groupBy("tag", "term").agg(F.sum("n").alias("n")).collect()}
    totals = Counter()
    for (tag, _), n in counts.items():
        totals[tag] += n
    got = {(r.tag, r.term): r.n_approx for r in jobs.approx_heavy_terms(spark, sf01).collect()}
    for (tag, term), n in counts.items():
        if n >= 0.001 * totals[tag]:
            assert (tag, term) in got
        if n < 0.0005 * totals[tag]:
            assert (tag, term) not in got
    assert all(counts[k] - 0.0001 * totals[k[0]] <= v <= counts[k] for k, v in got.items())


def test_classifier_meets_the_majority_baseline(spark, sf01):
    rows = jobs.tag_classifier(spark, sf01).collect()
    examples = jobs._question_texts(jobs._corpus(spark, sf01), scoped=False).collect()
    train = Counter(t for r in examples if r.id % 10 != 0 for t in r.labels)
    test = [r for r in examples if r.id % 10 == 0]
    majority = train.most_common(1)[0][0]
    baseline = sum(majority in r.labels for r in test) / len(test)
    assert {r.id for r in rows} == {r.id for r in test}
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
    assert sum(r.correct for r in rows) / len(rows) >= baseline - 0.01


@pytest.mark.parametrize("name", ["post_clusters", "topic_model", "term_embeddings"])
def test_models_run(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert df.count() > 0
