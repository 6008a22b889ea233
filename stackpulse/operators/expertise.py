"""Author expertise: total score, tiers, and sentiment by tier.

An author's expertise is one total over all scoped questions and answers,
not per tag or as of a date.  Totals are summed per author before any tag
join, so tags never inflate them.  One account can write a large share of
all posts; the grouped sums are reduced inside each task before the
shuffle, and the joins on the author id are one row per author on the
totals side, so adaptive execution can split the skewed posts side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.constants import NULL_TIER_LABEL, TIERS
from stackpulse.functions.dates import utc_year
from stackpulse.functions.tiers import expertise_level, tier_rank
from stackpulse.operators.scope import DEFAULT_SCOPE, Scope, tag_allowlist
from stackpulse.operators.stats import mean_of_partials, partial_sums
from stackpulse.session import checkpoint


def user_scores(activity: DataFrame) -> DataFrame:
    """Total score per author; null authors form one group."""
    return activity.groupBy("owner_user_id").agg(F.sum("score").alias("total_score"))


def expertise_tiers(scores: DataFrame, tiers=TIERS, null_label: str = NULL_TIER_LABEL) -> DataFrame:
    """Add the tier name of each author's total."""
    return scores.select("owner_user_id", "total_score",
                         expertise_level("total_score", tiers, null_label).alias("expertise_level"))


def tier_ranks(levels: DataFrame, tiers=TIERS) -> DataFrame:
    """Add the ordinal of each author's tier (lowest tier is 1)."""
    return levels.select("owner_user_id", "expertise_level",
                         tier_rank("expertise_level", tiers).alias("tier_rank"))


def question_expertise(question_tag_rows: DataFrame, levels: DataFrame, tiers=TIERS) -> DataFrame:
    """Question-and-tag rows with the asking author's tier; null authors drop out."""
    return (question_tag_rows.join(levels.select("owner_user_id", "expertise_level"), "owner_user_id")
            .withColumn("tier_rank", tier_rank("expertise_level", tiers)))


def expertise_sentiment(scored_question_tags: DataFrame, levels: DataFrame) -> DataFrame:
    """Mean question sentiment per author tier and tag.

    ``scored_question_tags`` holds one row per question and allowed tag row,
    with owner_user_id and sentiment.
    """
    # Summed per author and tag first, so a prolific author reaches the tier
    # join as one row per tag.
    partials = partial_sums(scored_question_tags, ["owner_user_id", "tag"])
    return (partials.join(levels.select("owner_user_id", "expertise_level"), "owner_user_id")
            .groupBy("expertise_level", "tag")
            .agg(mean_of_partials().alias("avg_sentiment")))


def expertise_order(cells: DataFrame, tiers=TIERS) -> DataFrame:
    """Number the expertise cells by tag, then tier from lowest to highest."""
    ranked = cells.withColumn("tier_rank", tier_rank("expertise_level", tiers))
    order = Window.orderBy("tag", "tier_rank")
    return ranked.select("expertise_level", "tag", "avg_sentiment", "tier_rank",
                         F.row_number().over(order).cast("int").alias("position"))


def answer_sentiment_by_tier(scored_answers: DataFrame, tags: DataFrame, levels: DataFrame,
                             scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Mean answer sentiment per answering author's tier and the thread's tag."""
    allowed = tag_allowlist(tags, scope.allowed).withColumnRenamed("id", "question_id")
    # Summed per thread and author before the tag join, and per author and
    # tag before the tier join, so neither a busy thread nor a prolific
    # author reaches a join as many rows.
    per_thread = partial_sums(scored_answers, ["question_id", "owner_user_id"])
    per_author = (per_thread.join(allowed, "question_id")
                  .groupBy("owner_user_id", "tag").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n")))
    return (per_author.join(levels.select("owner_user_id", "expertise_level"), "owner_user_id")
            .groupBy("expertise_level", "tag")
            .agg(F.sum("_n").alias("answers"), mean_of_partials().alias("avg_sentiment")))


def author_activity(scoped_posts: DataFrame, levels: DataFrame) -> DataFrame:
    """Per non-null author: scoped questions and answers, total score, tier, active years."""
    year = utc_year("creation_date")
    profile = (scoped_posts.where(F.col("owner_user_id").isNotNull())
               .groupBy("owner_user_id")
               .agg(F.count(F.when(F.col("kind") == "question", 1)).alias("questions"),
                    F.count(F.when(F.col("kind") == "answer", 1)).alias("answers"),
                    F.min(year).alias("first_year"), F.max(year).alias("last_year")))
    return profile.join(levels, "owner_user_id").select(
        "owner_user_id", "questions", "answers", "total_score", "expertise_level",
        "first_year", "last_year")


def tier_distribution(levels: DataFrame, scoped_questions: DataFrame, tiers=TIERS) -> DataFrame:
    """Authors per tier and the scoped questions they asked; the null author counts as one."""
    asked = scoped_questions.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("_asked"))
    joined = levels.join(asked, levels["owner_user_id"].eqNullSafe(asked["owner_user_id"]), "left")
    return (joined.groupBy("expertise_level")
            .agg(F.count(F.lit(1)).alias("authors"),
                 F.coalesce(F.sum("_asked"), F.lit(0)).cast("long").alias("questions"))
            .select("expertise_level", tier_rank("expertise_level", tiers).alias("tier_rank"),
                    "authors", "questions"))


def tier_tag_mix(question_tiers: DataFrame, tiers=TIERS) -> DataFrame:
    """How each tag's question-tag rows split over the asking authors' tiers.

    ``question_tiers`` holds one row per question and allowed tag row with
    the author's expertise_level (authorless questions excluded).  Returns
    tag, expertise_level, tier_rank, questions and share of the tag's rows.
    """
    counts = question_tiers.groupBy("tag", "expertise_level").agg(F.count(F.lit(1)).alias("questions"))
    totals = counts.groupBy("tag").agg(F.sum("questions").alias("_total"))
    return counts.join(totals, "tag").select(
        "tag", "expertise_level", tier_rank("expertise_level", tiers).alias("tier_rank"), "questions",
        (F.col("questions") / F.col("_total")).cast("double").alias("share"))


def expertise_at_post(scoped_posts: DataFrame, tiers=TIERS) -> DataFrame:
    """Each post with what its author's earlier posts scored together, and the tier of that score.

    Posts of an author at the same instant don't count for each other; repeated
    rows are one post, and posts without author are left out.  Posts are dealt
    out by ranges of author and time, so a prolific author's posts lie in many
    ranges.  Each range adds up its own, and one number for each author and
    range carries over what came before.
    """
    posts = (scoped_posts.where(F.col("owner_user_id").isNotNull()).dropDuplicates(["kind", "post_id"])
             .select("kind", "post_id", "owner_user_id", F.unix_micros("creation_date").alias("_at"),
                     F.coalesce("score", F.lit(0)).alias("score")))
    placed = checkpoint(posts.repartitionByRange("owner_user_id", "_at").withColumn("_range", F.spark_partition_id()))
    earlier_ranges = Window.partitionBy("owner_user_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("owner_user_id", "_range").agg(F.sum("score").alias("_sum"))
               .select("owner_user_id", "_range", F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_carried")))
    earlier = Window.partitionBy("owner_user_id", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("score").over(earlier), F.lit(0))
    return (placed.withColumn("_before", before).join(carried, ["owner_user_id", "_range"])
            .withColumn("score_before", F.col("_before") + F.col("_carried"))
            .select("kind", "post_id", "owner_user_id", "score_before",
                    expertise_level("score_before", tiers).alias("expertise_level")))


def author_survival(scoped_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How long authors stay with each language, by a Kaplan-Meier estimate.

    A stay is the years from an author's first to last post in a language's
    threads.  Authors who still post in the last year of the scope haven't
    left: they count among those at risk for as long as they were seen.
    Returns tag, years, at_risk, departed and survival, the estimated share who
    stay longer than ``years``.
    """
    year = utc_year("creation_date")
    # One row for each author of a thread reaches the tag join, and one for each author and tag the counts.
    spans = (scoped_posts.where(F.col("owner_user_id").isNotNull()).groupBy("question_id", "owner_user_id")
             .agg(F.min(year).alias("_first"), F.max(year).alias("_last")))
    allowed = tag_allowlist(tags, scope.allowed).select(F.col("id").alias("question_id"), "tag").distinct()
    stays = (spans.join(allowed, "question_id").groupBy("tag", "owner_user_id")
             .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
             .groupBy("tag", (F.col("_last") - F.col("_first")).alias("years"))
             .agg(F.count(F.lit(1)).alias("_stays"), F.count(F.when(F.col("_last") < scope.end, 1)).alias("_departed")))
    every = (stays.groupBy("tag").agg(F.max("years").alias("_longest"))
             .select("tag", F.explode(F.sequence(F.lit(0), F.col("_longest"))).alias("years")))
    table = every.join(stays, ["tag", "years"], "left").na.fill(0, ["_stays", "_departed"])
    by_years = Window.partitionBy("tag").orderBy("years")
    table = table.withColumn("at_risk", F.sum("_stays").over(by_years.rowsBetween(0, Window.unboundedFollowing)))
    return table.select("tag", F.col("years").cast("int").alias("years"), "at_risk", F.col("_departed").alias("departed"),
                        F.product(1 - F.col("_departed") / F.col("at_risk")).over(
                            by_years.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))
