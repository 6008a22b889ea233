"""Approximate statistics for dumps too large to count exactly.

Each is a single grouped aggregation with a mergeable sketch (HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles), reduced
inside every task before the shuffle, so a hot group costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions.dates import utc_year
from stackpulse.operators.scope import DEFAULT_SCOPE, Scope, tag_allowlist, thread_tag_counts
from stackpulse.session import checkpoint

QUANTILE_ACCURACY = 10_000


def approx_distinct_authors(scoped_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE,
                            rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct authors per year and tag, estimated; exact for small cells.

    The estimate has a relative standard deviation of ``rsd``.  Cells whose
    estimate is below ``exact_below`` are recounted exactly; there are at
    most as many cells as years times tags, and only their rows are
    deduplicated.
    """
    allowed = tag_allowlist(tags, scope.allowed).distinct().withColumnRenamed("id", "question_id")
    # As in the exact count, a busy thread meets its tags as one row per author
    # and year; the narrow result is stored, since both counts below read it.
    per_thread = (scoped_posts.groupBy("question_id", utc_year("creation_date").alias("year"), "owner_user_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    rows = checkpoint(per_thread.join(allowed, "question_id").groupBy("year", "tag", "owner_user_id")
                      .agg(F.sum("_n").alias("_n")))
    sketch = rows.groupBy("year", "tag").agg(
        F.approx_count_distinct("owner_user_id", rsd).alias("authors_approx"),
        F.sum("_n").alias("posts"))
    small = sketch.where(F.col("authors_approx") < exact_below).select("year", "tag")
    exact = (rows.join(F.broadcast(small), ["year", "tag"], "left_semi")
             .groupBy("year", "tag").agg(F.count_distinct("owner_user_id").alias("_exact")))
    return sketch.join(exact, ["year", "tag"], "left").select(
        "year", "tag", F.coalesce("_exact", "authors_approx").cast("long").alias("authors_approx"),
        "posts")


def approx_score_quantiles(question_tag_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of question scores per tag, within 1/accuracy in rank."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (question_tag_rows.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("tag", "rows", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def approx_first_answer_median(delays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median hours to the first answer per year and tag."""
    return (delays.groupBy("year", "tag")
            .agg(F.count(F.lit(1)).alias("answered"),
                 F.percentile_approx("hours", 0.5, accuracy).alias("median_hours_approx")))


def activity_subtotals(scoped_posts: DataFrame, tags: DataFrame, levels: DataFrame, scope: Scope = DEFAULT_SCOPE,
                       sketch_bits: int = 14, exact_below: int = 200) -> DataFrame:
    """Posts and distinct authors by year, tag and author tier, with every subtotal; null stands for 'all'.

    posts is exact: over all tags a post counts once, however many it has.
    authors_approx comes from mergeable sketches, one for each finest cell, with
    a standard error of about 1.04 / sqrt(2 ** ``sketch_bits``); cells with
    fewer than ``exact_below`` authors are counted exactly.  Posts without an
    author are left out, and repeated posts count once.
    """
    # Besides its tags each thread gets a null, which gathers the totals over all tags.
    threads = thread_tag_counts(tags, scope.allowed).select(F.col("id").alias("question_id"), F.concat(
        F.transform("tag_counts", lambda t: t["tag"]), F.array(F.lit(None).cast("string"))).alias("_tags"))
    posts = scoped_posts.where("owner_user_id is not null").select(
        "kind", "post_id", "question_id", "owner_user_id", utc_year("creation_date").alias("year")
    ).dropDuplicates(["kind", "post_id"])
    per_thread = posts.groupBy("question_id", "year", "owner_user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_author = (per_thread.join(threads, "question_id").select("year", F.explode("_tags").alias("tag"), "owner_user_id", "_n")
                  .groupBy("year", "tag", "owner_user_id").agg(F.sum("_n").alias("_n")))
    rows = checkpoint(per_author.join(levels.select("owner_user_id", "expertise_level"), "owner_user_id"))
    cells = rows.groupBy("year", "tag", "expertise_level").agg(
        F.sum("_n").alias("_n"), F.hll_sketch_agg("owner_user_id", sketch_bits).alias("_authors"))
    # The tag is part of every set: its null already stands for all tags.
    sets = [["tag", "year", "expertise_level"], ["tag", "year"], ["tag", "expertise_level"], ["tag"]]
    totals = checkpoint(cells.groupingSets(sets, "tag", "year", "expertise_level").agg(
        F.sum("_n").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("_authors")).alias("_estimate")))

    small = totals.where(F.col("_estimate") < exact_below).select(
        F.col("year").alias("_y"), F.col("tag").alias("_t"), F.col("expertise_level").alias("_l"))
    either = lambda name: F.explode(F.array(F.col(name), F.lit(None))).alias(name)
    spread = rows.select("tag", "owner_user_id", either("year"), "expertise_level").select(
        "tag", "owner_user_id", "year", either("expertise_level"))
    same = (F.col("year").eqNullSafe(F.col("_y")) & F.col("tag").eqNullSafe(F.col("_t"))
            & F.col("expertise_level").eqNullSafe(F.col("_l")))
    exact = (spread.join(F.broadcast(small), same).groupBy("_y", "_t", "_l")
             .agg(F.count_distinct("owner_user_id").alias("_exact")))
    return totals.join(exact, same, "left").select(
        "year", "tag", "expertise_level", "posts", F.coalesce("_exact", "_estimate").cast("long").alias("authors_approx"))
