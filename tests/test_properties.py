"""Properties: scoring rules on random texts, partition independence, pruning of the store."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.constants import LEXICON_OVERRIDES
from stackpulse.operators import trends
from stackpulse.operators.sentiment import default_lexicon, score_text
from stackpulse.plans.report import store_scored_posts
from test_text import reference_score

# Words that exercise every rule: lexicon terms, degree words, negations,
# contrast, capitals, punctuation and emoticon-like tokens.
VOCABULARY = ["fast", "slow", "bug", "powerful", "error", "very", "slightly", "not", "never", "isn't",
              "but", "BUT", "FAST", "Bug", "code", "kind", "of", "!", "?", "fast!", "bug??", ":)", "x",
              "clean.", "(messy)", "really", "hardly", "don't", "without"]

texts = st.lists(st.lists(st.sampled_from(VOCABULARY), min_size=0, max_size=12).map(" ".join),
                 min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_scores_follow_the_rules(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "i int, clean_body string")
    got = {r.i: r.sentiment for r in score_text(df, default_lexicon(spark), keep=["i"]).collect()}
    assert len(got) == len(batch)
    for i, text in enumerate(batch):
        assert -1.0 <= got[i] <= 1.0
        assert got[i] == reference_score(text, dict(LEXICON_OVERRIDES))


def test_popularity_independent_of_partitioning(spark, sf01):
    from stackpulse.sources.tables import read_table
    questions, tags = read_table(spark, sf01, "questions"), read_table(spark, sf01, "tags")
    first = sorted(map(tuple, trends.tag_popularity(questions, tags).collect()))
    again = sorted(map(tuple, trends.tag_popularity(questions.repartition(7, "score"), tags.repartition(3)).collect()))
    assert first == again
    assert sum(r[2] for r in first) == jobs.question_tags(spark, sf01).count()


def test_store_prunes_years(spark, sf01):
    out = tempfile.mkdtemp(prefix="store-")
    stored = store_scored_posts(jobs._corpus(spark, sf01), out)
    plan = stored.where(F.col("year") == 2012)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert stored.count() == jobs.post_sentiment(spark, sf01).count()
