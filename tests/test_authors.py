"""Jobs on authors and on the tone of questions, against plain Python on the odd dump."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from stackpulse import jobs
from stackpulse.sources.tables import PostTables


def test_author_sessions(spark, odd):
    t = PostTables.load(spark, odd)
    times = defaultdict(dict)
    for kind, df in (("q", t.questions), ("a", t.answers)):
        for r in df.select("id", "owner_user_id", "creation_date").collect():
            if r.owner_user_id is not None and r.creation_date is not None:
                times[r.owner_user_id][kind, r.id] = r.creation_date
    want, gap = Counter(), timedelta(minutes=30)
    for author, posts in times.items():
        start = last = None
        for at in sorted(posts.values()):
            if last is None or at - last >= gap:
                start = at
            want[author, start] += 1
            last = at
    assert {(r.owner_user_id, r.session_start): r.posts for r in jobs.author_sessions(spark, odd).collect()} == want


def test_language_switches(spark, odd):
    c = jobs._corpus(spark, odd)
    tags = defaultdict(set)
    for r in c.tables.tags.where(c.tables.tags.tag.isin(*c.scope.allowed)).collect():
        tags[r.id].add(r.tag)
    counts = defaultdict(Counter)
    for r in c.posts.select("kind", "post_id", "question_id", "owner_user_id", "year").distinct().collect():
        if r.owner_user_id is not None:
            counts[r.owner_user_id, r.year].update(tags[r.question_id])
    main = {key: min(n, key=lambda tag: (-n[tag], tag)) for key, n in counts.items()}
    authors = {a for a, _ in main}
    want = Counter((y, main.get((a, y - 1)), main.get((a, y))) for a in authors for y in range(2001, 2016)
                   if (a, y - 1) in main or (a, y) in main)
    found = {(r.year, r.from_tag, r.to_tag): r.authors for r in jobs.language_switches(spark, odd).collect()}
    assert found == want


def test_answers_by_question_tone(spark, odd):
    c = jobs._corpus(spark, odd)
    posts = {(r.kind, r.post_id): r for r in c.scored.collect()}
    tags = defaultdict(set)
    for r in c.tables.tags.where(c.tables.tags.tag.isin(*c.scope.allowed)).collect():
        tags[r.id].add(r.tag)
    answers = defaultdict(list)
    for (kind, _), r in posts.items():
        if kind == "answer":
            answers[r.question_id].append(r.sentiment)
    want = defaultdict(lambda: [0, 0, []])
    for (kind, key), r in posts.items():
        if kind == "question":
            tone = "positive" if r.sentiment >= 0.05 else "negative" if r.sentiment <= -0.05 else "neutral"
            for tag in tags[key]:
                cell = want[tag, tone]
                cell[0] += 1
                cell[1] += bool(answers[key])
                cell[2] += answers[key]
    found = {(r.tag, r.tone): r for r in jobs.answers_by_question_tone(spark, odd).collect()}
    assert set(found) == set(want)
    for key, (questions, answered, tones) in want.items():
        r = found[key]
        assert (r.questions, r.answered, r.answers) == (questions, answered, len(tones))
        assert r.avg_answer_sentiment == (pytest.approx(sum(tones) / len(tones)) if tones else None)


def scoped_rows(spark, folder):
    """Scoped posts of known authors, each once, as plain rows."""
    posts = jobs._corpus(spark, folder).posts.select("kind", "post_id", "question_id", "owner_user_id", "creation_date",
                                                     "year", "score")
    return list({(r.kind, r.post_id): r for r in posts.collect() if r.owner_user_id is not None}.values())


def test_expertise_at_post_equals_a_loop_over_each_author(spark, odd):
    authors = defaultdict(list)
    for r in scoped_rows(spark, odd):
        authors[r.owner_user_id].append(r)
    assert max(map(len, authors.values())) > 0.05 * sum(map(len, authors.values()))
    want = {(r.kind, r.post_id): sum(o.score or 0 for o in own if o.creation_date < r.creation_date)
            for own in authors.values() for r in own}
    # Without merging small ranges, the most active author's posts lie in more than one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = jobs.expertise_at_post(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(want) and {(r.kind, r.post_id): r.score_before for r in found} == want
    assert {r.expertise_level for r in found if r.score_before == 0} == {"Novice"}


def test_author_survival_equals_a_direct_computation(spark, odd):
    c = jobs._corpus(spark, odd)
    tags = defaultdict(set)
    for r in c.tables.tags.where(c.tables.tags.tag.isin(*c.scope.allowed)).collect():
        tags[r.id].add(r.tag)
    years = defaultdict(set)
    for r in scoped_rows(spark, odd):
        for tag in tags[r.question_id]:
            years[tag, r.owner_user_id].add(r.year)
    found = {(r.tag, r.years): (r.at_risk, r.departed, r.survival) for r in jobs.author_survival(spark, odd).collect()}
    want = {}
    for tag in {t for t, _ in years}:
        stays = [(max(y) - min(y), max(y) < 2015) for (t, _), y in years.items() if t == tag]
        share = 1.0
        for k in range(max(s for s, _ in stays) + 1):
            at_risk, departed = sum(s >= k for s, _ in stays), sum(s == k and over for s, over in stays)
            share *= 1 - departed / at_risk
            want[tag, k] = (at_risk, departed, pytest.approx(share))
    assert found == want
