"""Graph analyses: author PageRank and tag communities, as iterative Spark jobs.

Both iterate joins and grouped aggregations over edge tables; the frames
that carry state between iterations (ranks, labels) have one row per node
and are checkpointed in the shared folder every few iterations, which cuts
the lineage and keeps a lost executor from replaying the whole loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.session import checkpoint

DAMPING = 0.85
TOLERANCE = 1e-10
# Links of one node that are kept together; a node with more has them dealt over several tasks.
LINKS_PER_SLICE = 100_000


def answer_graph(scoped_posts: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted edges of who is helped by whom.

    Edge (src, dst, w): dst wrote w distinct scoped answers to existing
    questions of src, src != dst.  Nodes: distinct non-null authors of scoped
    posts, and of the questions that scoped answers answer whenever those were
    asked.
    """
    posts = scoped_posts.where(F.col("owner_user_id").isNotNull())
    askers = questions.where(F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("question_id"), F.col("owner_user_id").alias("src"))
    answered = scoped_posts.where(F.col("kind") == "answer").select("question_id")
    nodes = (posts.select(F.col("owner_user_id").alias("node"))
             .unionByName(askers.join(answered, "question_id", "left_semi").select(F.col("src").alias("node")))
             .distinct())
    answers = (posts.where(F.col("kind") == "answer")
               .select("post_id", "question_id", F.col("owner_user_id").alias("dst")).distinct())
    # Answers are counted per question and author first, so a question with
    # very many answers meets its asker as one row per author.
    per_question = answers.groupBy("question_id", "dst").agg(F.count(F.lit(1)).alias("_n"))
    edges = (per_question.join(askers, "question_id").where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.sum("_n").alias("w")))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             check_every: int = 10, max_iterations: int = 1000) -> DataFrame:
    """Weighted PageRank to a fixed point; dangling nodes spread their rank evenly.

    Spreading the rank of dangling nodes evenly only scales all ranks, so it is
    left out of the rounds and made up for by scaling the result to sum to 1.
    Runs until the L1 change between successive rank vectors falls below
    ``tolerance``.  Returns (node, rank).  Raises if ``max_iterations`` don't do.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    # The links are checkpointed (reliable copy), then held hash-partitioned in
    # a persisted frame whose plan keeps that partitioning, so each round's join
    # shuffles only the ranks, never the links.  A lost executor rebuilds its
    # share of the frame from the checkpoint files.  A node with many links has
    # them dealt over several slices, and its rank is sent to each slice.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = edges.groupBy("src").agg(F.sum("w").alias("_out"),
                                      F.ceil(F.count(F.lit(1)) / F.lit(LINKS_PER_SLICE)).cast("int").alias("slices"))
    links = checkpoint(edges.join(totals, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("slices")).cast("int").alias("slice"), "dst",
        (F.col("w") / F.col("_out")).alias("p")))
    links = links.repartition(parts, "src", "slice").persist(StorageLevel.MEMORY_AND_DISK)
    state = checkpoint(nodes.join(totals.select(F.col("src").alias("node"), "slices"), "node", "left").select(
        "node", F.coalesce("slices", F.lit(0)).alias("slices"), F.lit(1.0 / n).alias("rank")))

    def step(ranks: DataFrame) -> DataFrame:
        sent = ranks.where("slices > 0").select(
            F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
        flow = (sent.join(links, ["src", "slice"]).groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        return checkpoint(ranks.select("node", "slices").join(flow, "node", "left").select(
            "node", "slices",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))

    for iteration in range(1, max_iterations + 1):
        current = step(state)
        if iteration % check_every == 0 or iteration == max_iterations:
            change, total = (current.join(state.select("node", F.col("rank").alias("_r")), "node")
                             .agg(F.sum(F.abs(F.col("rank") - F.col("_r"))), F.sum("rank")).first())
            if change < tolerance * total:
                links.unpersist()
                return current.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
        state = current
    raise RuntimeError(f"ranks still change after {max_iterations} rounds")


def tag_links(tags: DataFrame, min_support: int = 3) -> DataFrame:
    """Pairs of tags (tag_a < tag_b) carried together by at least ``min_support`` questions.

    Each question's distinct tags are paired by a self-join on the question
    id, so a question with unusually many tags is spread over several tasks
    by the skew handling of adaptive execution rather than expanded in one row.
    """
    pairs = tags.where(F.col("tag").isNotNull()).select("id", "tag").distinct()
    # A tag on fewer than min_support questions cannot be linked, so the long
    # tail of rare tags is dropped before any pair is formed.
    frequent = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("_q")).where(F.col("_q") >= min_support)
    pairs = pairs.join(frequent.select("tag"), "tag", "left_semi")
    a = pairs.select("id", F.col("tag").alias("tag_a"))
    b = pairs.select("id", F.col("tag").alias("tag_b"))
    return (a.join(b, "id").where(F.col("tag_a") < F.col("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))
            .where(F.col("questions") >= min_support))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node connected to each linked node.

    ``links`` has two columns of one orderable type, in any direction and with
    any repeats.  Returns (node, component) for every node that has a link to
    another one.  Each round hangs every node's larger neighbours on its
    smallest neighbour, then does the same with the smaller ones, until only
    stars around the smallest nodes are left.  The number of rounds grows with
    the logarithm of the longest chain.  Raises if ``max_rounds`` don't do.
    """
    u, v = F.col("u"), F.col("v")
    edges = checkpoint(links.toDF("u", "v").where(u != v)
                       .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    before = state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = (both.join(least, "u").where(v > u)
                 .select(v.alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpoint(edges.join(least, "u").where(v != F.col("m"))
                           .select(v.alias("u"), F.col("m").alias("v"))
                           .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = state(edges)
        if after == before:
            return edges.select(u.alias("node"), v.alias("component")).unionByName(
                edges.select(v.alias("node"), v.alias("component")).distinct())
        before = after
    raise RuntimeError(f"components are unfinished after {max_rounds} rounds")


def tag_communities(tags: DataFrame, min_support: int = 3) -> DataFrame:
    """Every distinct tag with its community (smallest linked tag) and the community size."""
    nodes = tags.where(F.col("tag").isNotNull()).select(F.col("tag").alias("node")).distinct()
    linked = connected_components(tag_links(tags, min_support).select("tag_a", "tag_b"))
    components = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")
