"""Popularity and sentiment of each language over the years.

Results are cells keyed by (year, tag).  Their number is bounded by the
number of allowed tags times the number of years, so ordering a result (and
numbering its rows) handles a few hundred rows whatever the size of the dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions.dates import in_year_range, utc_year
from stackpulse.operators.scope import DEFAULT_SCOPE, Scope, question_tags, tag_allowlist
from stackpulse.operators.stats import exact_median, mean_of_partials, partial_sums, pearson
from stackpulse.session import checkpoint


def tag_popularity(questions: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Questions per UTC year and allowed tag; a question counts under each of its tags."""
    return (question_tags(questions, tags, scope)
            .groupBy(utc_year("creation_date").alias("year"), "tag")
            .agg(F.count(F.lit(1)).alias("question_count")))


def popularity_order(popularity: DataFrame) -> DataFrame:
    """Number the popularity cells: year ascending, count descending, tag ascending."""
    order = Window.orderBy("year", F.desc("question_count"), "tag")
    return popularity.select("year", "tag", "question_count",
                             F.row_number().over(order).cast("int").alias("position"))


def tagged_post_rows(scored_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each scored post paired with every allowed tag row of its thread.

    ``scored_posts`` carries question_id, year and sentiment (and any other
    post columns); repeated posts or tag rows repeat the pair.
    """
    allowed = tag_allowlist(tags, scope.allowed).withColumnRenamed("id", "question_id")
    return scored_posts.join(allowed, "question_id")


def tag_sentiment(scored_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Unweighted mean sentiment of questions and answers per post year and tag.

    Scores are first summed per thread and year, so a question that drew a
    large share of all answers reaches the tag join as one row per year.
    """
    partials = partial_sums(scored_posts, ["question_id", "year"])
    return (tagged_post_rows(partials, tags, scope)
            .groupBy("year", "tag")
            .agg(mean_of_partials().alias("avg_sentiment")))


def sentiment_by_kind(scored_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Mean sentiment per year and tag, separately for questions and answers."""
    partials = partial_sums(scored_posts, ["question_id", "year", "kind"])
    return (tagged_post_rows(partials, tags, scope)
            .groupBy("year", "tag", "kind")
            .agg(F.sum("_n").alias("posts"), mean_of_partials().alias("avg_sentiment")))


def sentiment_order(sentiment: DataFrame) -> DataFrame:
    """Number the sentiment cells by year, then tag (nulls last)."""
    order = Window.orderBy(F.asc("year"), F.asc_nulls_last("tag"))
    return sentiment.select("year", "tag", "avg_sentiment",
                            F.row_number().over(order).cast("int").alias("position"))


def sentiment_preview(sentiment: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` sentiment cells in year and tag order."""
    return sentiment_order(sentiment).where(F.col("position") <= n)


def popularity_vs_sentiment(popularity: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Cells present in both results: question count beside mean sentiment."""
    return popularity.join(sentiment, ["year", "tag"]).select(
        "year", "tag", "question_count", "avg_sentiment")


def popularity_sentiment_corr(cells: DataFrame) -> DataFrame:
    """One Pearson correlation over all cells, pooled and unweighted."""
    return cells.agg(F.count(F.lit(1)).alias("cells"),
                     pearson("question_count", "avg_sentiment").alias("correlation"))


def tag_sentiment_corr_by_tag(cells: DataFrame) -> DataFrame:
    """Per tag, the correlation across years of question count and mean sentiment."""
    return cells.groupBy("tag").agg(F.count(F.lit(1)).alias("years"),
                                    pearson("question_count", "avg_sentiment").alias("correlation"))


def top_tag_per_year(popularity: DataFrame) -> DataFrame:
    """The most asked-about tag of each year (ties to the smallest tag) and its share."""
    best = F.min(F.struct((-F.col("question_count")).alias("neg"), F.col("tag").alias("tag")))
    return (popularity.groupBy("year")
            .agg(best.alias("_best"), F.sum("question_count").alias("_total"))
            .select("year", F.col("_best.tag").alias("tag"),
                    (-F.col("_best.neg")).alias("question_count"),
                    ((-F.col("_best.neg")) / F.col("_total")).cast("double").alias("share")))


def tag_year_growth(popularity: DataFrame) -> DataFrame:
    """Change of each tag's count over the same tag's count in the previous year."""
    prev = popularity.select((F.col("year") + 1).alias("year"), "tag",
                             F.col("question_count").alias("prev_count"))
    joined = popularity.join(prev, ["year", "tag"], "left")
    return joined.select(
        "year", "tag", "question_count", "prev_count",
        ((F.col("question_count") - F.col("prev_count")) / F.col("prev_count")).cast("double").alias("growth"))


def tag_trend_slope(popularity: DataFrame) -> DataFrame:
    """Least-squares line of question count against year, per tag, over present cells."""
    x = F.col("year").cast("double")
    y = F.col("question_count").cast("double")
    stats = popularity.groupBy("tag").agg(
        F.count(F.lit(1)).alias("years"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when((F.col("years") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return stats.select("tag", "years", slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def _distinct_question_tags(questions: DataFrame, tags: DataFrame, scope: Scope,
                            *columns: str) -> DataFrame:
    """Scoped questions with each distinct allowed tag (repeated tag rows count once)."""
    allowed = tag_allowlist(tags, scope.allowed).distinct()
    return (questions.where(in_year_range("creation_date", scope.start, scope.end))
            .select("id", "creation_date", *columns)
            .join(allowed, "id")
            .withColumn("year", utc_year("creation_date")))


def tag_cooccurrence(questions: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Questions carrying both of two allowed tags, per pair of tags.

    Each question's distinct allowed tags are gathered into a set, which is
    bounded by the size of the allow-list, and its pairs are formed inside
    that array; no join multiplies questions against each other.
    """
    per_question = (_distinct_question_tags(questions, tags, scope)
                    .groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("_tags")))
    pairs = per_question.select(F.explode(F.flatten(F.transform(
        "_tags", lambda a, i: F.transform(
            F.slice("_tags", i + 2, F.size("_tags")),
            lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("questions"))


def unanswered_share(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                     scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per year and tag: questions, how many got an answer, and the share that did not."""
    answered_ids = answers.select(F.col("parent_id").alias("id")).distinct() \
        .select("id", F.lit(1).alias("_answered"))
    rows = _distinct_question_tags(questions, tags, scope).join(answered_ids, "id", "left")
    return (rows.groupBy("year", "tag")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count("_answered").alias("answered"))
            .withColumn("unanswered_share",
                        ((F.col("questions") - F.col("answered")) / F.col("questions")).cast("double")))


def closed_share(questions: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per year and tag: questions, how many were closed, and the closed share."""
    rows = _distinct_question_tags(questions, tags, scope, "closed_date")
    return (rows.groupBy("year", "tag")
            .agg(F.count(F.lit(1)).alias("questions"), F.count("closed_date").alias("closed"))
            .withColumn("closed_share", (F.col("closed") / F.col("questions")).cast("double")))


def _first_answers(questions: DataFrame, answers: DataFrame, tags: DataFrame, scope: Scope) -> DataFrame:
    """Scoped questions with their first answer not dated before them: id, _asked, _first.

    Each question's earliest answer is found first with a grouped minimum, reduced
    inside every task, so a question that drew a large share of all answers
    is one row when it meets its question.  Only questions whose earliest
    answer predates them go back to their answers row by row, to find the
    earliest one that does not.
    """
    asked = (questions.where(in_year_range("creation_date", scope.start, scope.end))
             .join(tag_allowlist(tags, scope.allowed).select("id"), "id", "left_semi")
             .select("id", F.col("creation_date").alias("_asked")))
    dated = answers.select(F.col("parent_id").alias("id"), F.col("creation_date").alias("_at"))
    earliest = dated.groupBy("id").agg(F.min("_at").alias("_min"))
    paired = asked.join(earliest, "id")
    settled = paired.where(F.col("_min") >= F.col("_asked")).select("id", "_asked", F.col("_min").alias("_first"))
    early = paired.where(F.col("_min") < F.col("_asked")).select("id", "_asked")
    rechecked = (dated.join(early, "id").where(F.col("_at") >= F.col("_asked"))
                 .groupBy("id", "_asked").agg(F.min("_at").alias("_first")))
    return settled.unionByName(rechecked)


def _wait_hours() -> Column:
    return (F.unix_micros("_first") - F.unix_micros("_asked")) / F.lit(3_600_000_000.0)


def first_answer_delays(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                        scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Hours from each scoped question to its first answer not dated before it.

    One row per (question, distinct allowed tag): id, year, tag, hours.
    """
    first = _first_answers(questions, answers, tags, scope)
    return (first.join(tag_allowlist(tags, scope.allowed).distinct(), "id")
            .select("id", utc_year("_asked").alias("year"), "tag", _wait_hours().alias("hours")))


def _wait_statistics(delays: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, mean and exact median of hours per ``keys``; the delays are worked out once and stored."""
    delays = checkpoint(delays.select(*keys, "hours"))
    means = delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("answered"), F.avg("hours").alias("mean_hours"))
    medians = exact_median(delays, keys, "hours").select(*keys, F.col("median").alias("median_hours"))
    return means.join(medians, keys).select(*keys, "answered", "mean_hours", "median_hours")


def answer_delay_by_tier(questions: DataFrame, answers: DataFrame, tags: DataFrame, levels: DataFrame,
                         scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per tier of the first answer's author and tag: questions, mean and exact median wait in hours.

    Of answers given at the same instant the one with the smallest id is the
    first.  A question is left out if that answer has no author, or one who is
    not in ``levels`` (owner_user_id, expertise_level).
    """
    first = _first_answers(questions, answers, tags, scope)
    given = answers.select(F.col("parent_id").alias("id"), F.col("creation_date").alias("_first"),
                           F.col("id").alias("_answer"), "owner_user_id")
    by_author = (first.join(given, ["id", "_first"]).groupBy("id", "_asked", "_first")
                 .agg(F.min_by("owner_user_id", "_answer").alias("owner_user_id")))
    tiers = levels.where(F.col("owner_user_id").isNotNull()).select("owner_user_id", "expertise_level")
    delays = (by_author.join(tiers, "owner_user_id").join(tag_allowlist(tags, scope.allowed).distinct(), "id")
              .select("expertise_level", "tag", _wait_hours().alias("hours")))
    return _wait_statistics(delays, ["expertise_level", "tag"])


def first_answer_delay(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                       scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per year and tag: answered questions, mean and exact median wait in hours."""
    return _wait_statistics(first_answer_delays(questions, answers, tags, scope), ["year", "tag"])


def distinct_authors(scoped_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct authors and (post, tag) rows per year and tag, questions and answers together.

    ``scoped_posts`` has question_id, owner_user_id and creation_date.  Each
    post counts once under every distinct allowed tag of its thread.
    """
    allowed = tag_allowlist(tags, scope.allowed).distinct().withColumnRenamed("id", "question_id")
    # Posts are counted per thread, year and author first, so a busy thread
    # reaches the tag join as one row per author and year.
    per_thread = (scoped_posts.groupBy("question_id", utc_year("creation_date").alias("year"), "owner_user_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    rows = per_thread.join(allowed, "question_id")
    return rows.groupBy("year", "tag").agg(
        F.count_distinct("owner_user_id").alias("authors"),
        F.sum("_n").alias("posts"))


def sentiment_trend_slope(sentiment: DataFrame) -> DataFrame:
    """Least-squares line of mean sentiment against year, per tag, over present cells."""
    x = F.col("year").cast("double")
    y = F.col("avg_sentiment").cast("double")
    stats = sentiment.where(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.count(F.lit(1)).alias("years"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when((F.col("years") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return stats.select("tag", "years", slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def answers_by_question_tone(scored: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per tag and tone of the question: whether it gets answers, and how positive they are.

    ``scored`` has kind, post_id, question_id and sentiment.  A question is
    positive from 0.05, negative up to -0.05, else neutral.  Answers are summed
    per question before they meet it, so a busy thread is one row.
    """
    posts = scored.dropDuplicates(["kind", "post_id"])
    tone = (F.when(F.col("sentiment") >= 0.05, "positive").when(F.col("sentiment") <= -0.05, "negative")
            .otherwise("neutral"))
    asked = posts.where("kind = 'question'").select("question_id", tone.alias("tone"))
    got = posts.where("kind = 'answer'").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sentiment").alias("_sum"))
    allowed = tag_allowlist(tags, scope.allowed).distinct().withColumnRenamed("id", "question_id")
    return (asked.join(got, "question_id", "left").join(allowed, "question_id").groupBy("tag", "tone")
            .agg(F.count(F.lit(1)).alias("questions"), F.count("_n").alias("answered"),
                 F.coalesce(F.sum("_n"), F.lit(0)).alias("answers"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_answer_sentiment")))


def language_switches(scoped_posts: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Authors by their main tag of one year and of the year before; null where they didn't post.

    ``scoped_posts`` has kind, post_id, question_id, owner_user_id and year.  The
    main tag is the one with most posts, ties to the smallest name.
    """
    allowed = tag_allowlist(tags, scope.allowed).distinct().withColumnRenamed("id", "question_id")
    posts = (scoped_posts.where(F.col("owner_user_id").isNotNull())
             .select("kind", "post_id", "question_id", "owner_user_id", "year").dropDuplicates(["kind", "post_id"]))
    per_thread = posts.groupBy("question_id", "owner_user_id", "year").agg(F.count(F.lit(1)).alias("_n"))
    main = (per_thread.join(allowed, "question_id").groupBy("owner_user_id", "year", "tag").agg(F.sum("_n").alias("_n"))
            .groupBy("owner_user_id", "year").agg(F.min(F.struct(-F.col("_n"), "tag"))["tag"].alias("tag")))
    before = main.select("owner_user_id", (F.col("year") + 1).alias("year"), F.col("tag").alias("from_tag"))
    after = main.withColumnRenamed("tag", "to_tag")
    return (before.join(after, ["owner_user_id", "year"], "full")
            .where(F.col("year").between(scope.start + 1, scope.end))
            .groupBy(F.col("year").cast("int").alias("year"), "from_tag", "to_tag")
            .agg(F.count(F.lit(1)).alias("authors")))
