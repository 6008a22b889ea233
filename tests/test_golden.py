"""The analyses on the hand-sized corpus, against values worked out by hand."""

import pytest

from corpus import tables
from stackpulse.operators import expertise, trends
from stackpulse.plans.corpus import Corpus


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(tables(spark))


def test_scoping_keeps_expected_posts(corpus):
    kept = {(r.kind, r.post_id) for r in corpus.posts.collect()}
    assert kept == {("question", 1), ("question", 2), ("question", 3), ("question", 6), ("question", 7),
                    ("answer", 101), ("answer", 102), ("answer", 104)}


def test_popularity(corpus):
    t = corpus.tables
    got = {(r.year, r.tag): r.question_count for r in trends.tag_popularity(t.questions, t.tags).collect()}
    assert got == {(2000, "c"): 1, (2014, "java"): 1, (2014, "python"): 2, (2015, "c#"): 1, (2015, "java"): 1}


def test_sentiment_cells(corpus):
    t = corpus.tables
    got = {(r.year, r.tag): round(r.avg_sentiment, 4)
           for r in trends.tag_sentiment(corpus.scored, t.tags).collect()}
    assert got == {(2000, "c"): -0.3612, (2014, "java"): -0.0488, (2014, "python"): -0.1855,
                   (2015, "c#"): 0.0, (2015, "go"): 0.5423, (2015, "java"): 0.5423, (2015, "python"): 0.3612}


def test_correlation(corpus):
    t = corpus.tables
    cells = trends.popularity_vs_sentiment(trends.tag_popularity(t.questions, t.tags),
                                           trends.tag_sentiment(corpus.scored, t.tags))
    row = trends.popularity_sentiment_corr(cells).first()
    assert row.cells == 5
    assert round(row.correlation, 4) == -0.2880


def test_author_tiers(corpus):
    got = {r.owner_user_id: (r.total_score, r.expertise_level) for r in corpus.levels.collect()}
    assert got == {None: (5, "Novice"), 10: (49, "Novice"), 20: (50, "Beginner"), 30: (200, "Intermediate"),
                   40: (None, "Expert"), 50: (500, "Advanced"), 60: (1000, "Expert")}


def test_expertise_sentiment(corpus):
    got = {(r.expertise_level, r.tag): round(r.avg_sentiment, 4)
           for r in expertise.expertise_sentiment(corpus.scored_question_tags, corpus.levels).collect()}
    assert got == {("Expert", "c"): -0.3612, ("Intermediate", "c#"): 0.0, ("Novice", "java"): 0.3612,
                   ("Novice", "python"): 0.3612, ("Beginner", "python"): -0.4588}


def test_expertise_order_puts_tiers_in_rank_order(corpus):
    cells = expertise.expertise_sentiment(corpus.scored_question_tags, corpus.levels)
    ordered = [(r.tag, r.tier_rank) for r in expertise.expertise_order(cells).orderBy("position").collect()]
    assert ordered == sorted(ordered)


def test_correlation_undefined_cases(spark):
    schema = "year int, tag string, question_count long, avg_sentiment double"
    for rows in ([], [(2000, "c", 1, 0.5)], [(2000, "c", 1, 0.5), (2001, "c", 2, 0.5)]):
        row = trends.popularity_sentiment_corr(spark.createDataFrame(rows, schema)).first()
        assert row.correlation is None
