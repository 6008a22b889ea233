"""Streaming jobs across a restart, and the graph jobs against direct computations."""

import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stackpulse import jobs
from stackpulse.operators import graph
from stackpulse.sources.tables import read_table
from stackpulse.streaming import jobs as streaming
from tests.corpus import counted


def _land_in_halves(spark, folder, name, root):
    df = read_table(spark, folder, name)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(4))
    target = os.path.join(root, name)
    chunks = [df.where(part == i).coalesce(1) for i in range(4)]
    return target, chunks


def test_popularity_and_totals_survive_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    tags = read_table(spark, sf001, "tags")
    q_dir, q_chunks = _land_in_halves(spark, sf001, "questions", root)
    a_dir, a_chunks = _land_in_halves(spark, sf001, "answers", root)
    pop_out, pop_ck = os.path.join(root, "pop"), os.path.join(root, "pop-ck")
    usr_out, usr_ck = os.path.join(root, "usr"), os.path.join(root, "usr-ck")
    for lo, hi in ((0, 2), (2, 4)):
        for i in range(lo, hi):
            q_chunks[i].write.mode("append").parquet(q_dir)
            a_chunks[i].write.mode("append").parquet(a_dir)
        streaming.start_tag_popularity(spark, q_dir, tags, pop_out, pop_ck).awaitTermination()
        streaming.start_user_scores(spark, q_dir, a_dir, tags, usr_out, usr_ck).awaitTermination()
    # A third run with nothing new changes nothing.
    streaming.start_tag_popularity(spark, q_dir, tags, pop_out, pop_ck).awaitTermination()
    got = sorted(map(tuple, streaming.read_tag_popularity(spark, pop_out).collect()))
    assert got == sorted(map(tuple, jobs.tag_popularity(spark, sf001).collect()))
    got = sorted(map(tuple, streaming.read_user_scores(spark, usr_out).collect()), key=str)
    assert got == sorted(map(tuple, jobs.expertise_tier(spark, sf001).collect()), key=str)


def test_sessions_match_batch(spark):
    rows = [("question", 1, 5, "2014-01-01 10:00:00"), ("answer", 2, 5, "2014-01-01 10:29:59"),
            ("answer", 3, 5, "2014-01-01 10:59:58"), ("answer", 4, 5, "2014-01-01 11:29:58"),
            ("question", 5, 6, "2014-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "kind string, id long, owner_user_id long, t string") \
        .select("kind", "id", "owner_user_id", F.to_timestamp("t").alias("creation_date"))
    got = sorted((r.owner_user_id, r.posts) for r in streaming.sessions(df).collect())
    assert got == [(5, 1), (5, 3), (6, 1)]


def test_merged_sessions_equal_a_direct_merge(spark):
    # Made-up intervals in minutes; one author holds most, and long ones span several ranges.
    random = np.random.default_rng(4)
    rows = [(1 if random.random() < 0.7 else int(random.integers(2, 6)), int(start), int(start + length), 1)
            for start, length in zip(random.integers(0, 9000, 400), random.choice([1, 5, 30, 900], 400, p=[.4, .4, .19, .01]))]
    expected = []
    for author in {r[0] for r in rows}:
        for _, start, end, _ in sorted(r for r in rows if r[0] == author):
            if expected and expected[-1][0] == author and start < expected[-1][2]:
                expected[-1][2:] = [max(expected[-1][2], end), expected[-1][3] + 1]
            else:
                expected.append([author, start, end, 1])
    at = lambda c: F.timestamp_seconds(F.col(c) * 60).alias(c)
    parts = spark.createDataFrame(rows, "owner_user_id long, session_start long, session_end long, posts long") \
        .select("owner_user_id", at("session_start"), at("session_end"), "posts")
    got = streaming.merge_sessions(parts, ranges=9).select(
        "owner_user_id", F.unix_seconds("session_start") / 60, F.unix_seconds("session_end") / 60, "posts")
    assert sorted(map(list, got.collect())) == sorted(expected)


def test_merging_sessions_reads_them_twice_at_most(spark):
    # Made-up sessions: none for the row without author; those without start stay apart.
    at = lambda c: F.timestamp_seconds(F.col(c) * 60).alias(c)
    rows = [(None, 1, 5), (1, None, None), (1, None, None), (1, 0, 10), (1, 5, 20), (1, 20, 30), (1, 20, 30), (2, 0, 90), (2, 80, 85)]
    parts = spark.createDataFrame(rows, "owner_user_id long, session_start long, session_end long").select(
        "owner_user_id", at("session_start"), at("session_end"), F.lit(1).cast("long").alias("posts"))
    for ranges in (1, 4, 20):
        merged = streaming.merge_sessions(parts, ranges)
        got = merged.select("owner_user_id", (F.unix_seconds("session_start") / 60).cast("int"), "posts").collect()
        assert sorted(map(tuple, got), key=str) == [(1, 0, 2), (1, 20, 2), (1, None, 1), (1, None, 1), (2, 0, 2)]
        assert merged._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 2


def test_more_posts_are_read_once_and_merged_into_sessions(spark):
    # Made-up posts in minutes: a late one of author 1 bridges two sessions, another is repeated.
    stored_posts, more = [(1, 0), (1, 50), (2, 5), (3, 0)], [(1, 25), (1, 25), (3, 30), (4, 0)]
    posts = lambda rows: spark.createDataFrame(rows, "owner_user_id long, t long").select(
        "owner_user_id", F.timestamp_seconds(F.col("t") * 60).alias("creation_date"))
    new, read = counted(posts(more))
    got = streaming.add_posts(streaming.sessions(posts(stored_posts)), new).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, streaming.sessions(posts(stored_posts + more)).collect()))
    assert sorted((r.owner_user_id, r.posts) for r in got) == [(1, 4), (2, 1), (3, 1), (3, 1), (4, 1)]
    assert read.value == len(more)


def test_a_batch_is_merged_once(spark, sf001, tmp_path, monkeypatch):
    merges, merge = [], streaming.merge_sessions
    monkeypatch.setattr(streaming, "merge_sessions", lambda *args: merges.append(1) or merge(*args))
    folders = [str(tmp_path / name) for name in ("questions", "answers")]
    for folder in folders:
        read_table(spark, sf001, os.path.basename(folder)).write.parquet(folder)
    streaming.start_author_sessions(spark, *folders, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    assert len(merges) == 1


def test_sessions_and_hours_survive_restart_and_repeated_deliveries(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    q_dir, q_chunks = _land_in_halves(spark, sf001, "questions", root)
    a_dir, a_chunks = _land_in_halves(spark, sf001, "answers", root)
    ses_out, ses_ck = os.path.join(root, "ses"), os.path.join(root, "ses-ck")
    hour_out, hour_ck = os.path.join(root, "hour"), os.path.join(root, "hour-ck")
    for lo, hi in ((0, 2), (2, 4)):
        for i in range(lo, hi):
            q_chunks[i].write.mode("append").parquet(q_dir)
            a_chunks[i].write.mode("append").parquet(a_dir)
        streaming.start_hourly_activity(spark, q_dir, a_dir, hour_out, hour_ck).awaitTermination()
        streaming.start_author_sessions(spark, q_dir, a_dir, ses_out, ses_ck).awaitTermination()
    hours = Counter()
    for kind in ("questions", "answers"):
        for r in read_table(spark, sf001, kind).select(F.date_trunc("hour", "creation_date").alias("h")).collect():
            hours[r.h, kind] += 1
    got = {(r.window_start, k): r[k] for r in streaming.read_hourly_activity(spark, hour_out).collect()
           for k in ("questions", "answers") if r[k]}
    assert got == dict(hours)
    # Answers that are delivered again change no session.
    a_chunks[0].write.mode("append").parquet(a_dir)
    streaming.start_author_sessions(spark, q_dir, a_dir, ses_out, ses_ck).awaitTermination()
    got = sorted(map(tuple, streaming.read_author_sessions(spark, ses_out).collect()))
    assert got == sorted(map(tuple, jobs.author_sessions(spark, sf001).collect()))


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (1, 3, 1), (4, 1, 2)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "node long")
    e = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r.node: r.rank for r in graph.pagerank(nodes, e).collect()}
    n = 5
    m, out = np.zeros((n, n)), np.zeros(n)
    for s, d, w in edges:
        m[d - 1, s - 1] += w
        out[s - 1] += w
    p = m / np.where(out > 0, out, 1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (p @ r + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[i + 1] - r[i]) for i in range(n)) < 1e-9


def test_tag_communities(spark):
    # Made-up tag rows: a, b and c linked by three shared questions each; d alone.
    rows = [(q, t) for q in (1, 2, 3) for t in ("b", "a")] + [(q, t) for q in (4, 5, 6) for t in ("c", "b")]
    rows += [(7, "a"), (7, "d"), (8, None)]
    tags = spark.createDataFrame(rows, "id long, tag string")
    got = {r.tag: (r.component, r.size) for r in graph.tag_communities(tags).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_tag_communities_match_union_find(spark, odd):
    import itertools
    from collections import Counter

    import pandas as pd

    t = pd.read_parquet(f"{odd}/tags.parquet").dropna(subset=["tag"]).drop_duplicates()
    support = Counter()
    for _, group in t.groupby("id"):
        for a, b in itertools.combinations(sorted(group.tag), 2):
            support[(a, b)] += 1
    parent = {x: x for x in t.tag.unique()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in support.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    components = {x: find(x) for x in parent}
    sizes = Counter(components.values())
    got = {r.tag: (r.component, r.size) for r in jobs.tag_communities(spark, odd).collect()}
    assert got == {x: (c, sizes[c]) for x, c in components.items()}
