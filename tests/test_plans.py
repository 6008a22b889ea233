"""Plan shapes that matter at scale."""

import pytest

from stackpulse import jobs


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_terms_limit_each_tag_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.tag_top_terms(spark, sf001))


@pytest.mark.parametrize("name", ["tag_sentiment", "expertise_sentiment", "tag_terms", "tag_cooccurrence",
                                  "tag_tfidf_terms", "first_answer_delay", "seeded_sample"])
def test_no_cartesian_products_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
