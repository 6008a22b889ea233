"""Thread rows and reproducible samples of them.

A thread row joins an answer to its question and to one tag row of that
question.  Samples are drawn by ranking rows on a seeded hash of their key
(answer id and tag), so the choice depends only on the seed and the data,
never on partitioning or row order.  Only keys are ranked; the wide rows with
their bodies are fetched for the chosen keys alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.constants import SAMPLE_ROWS, SAMPLE_SEED
from stackpulse.session import checkpoint

QUESTION_SUFFIX = "_question"
THREAD_COLUMNS = (
    "id", "owner_user_id", "creation_date", "parent_id", "score", "body",
    "owner_user_id_question", "creation_date_question", "closed_date_question", "score_question",
    "title_question", "body_question", "tag",
)


def thread_rows(questions: DataFrame, answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Answers ⋈ their question ⋈ every tag row of it; question columns get a suffix."""
    q = questions.select(F.col("id").alias("parent_id"), *[
        F.col(c).alias(c + QUESTION_SUFFIX)
        for c in ("owner_user_id", "creation_date", "closed_date", "score", "title", "body")])
    t = tags.select(F.col("id").alias("parent_id"), "tag")
    return answers.join(q, "parent_id").join(t, "parent_id").select(*THREAD_COLUMNS)


def _thread_keys(questions: DataFrame, answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (answer id, tag) keys of thread rows.

    Answer rows that share an id are copies and question ids are unique, so
    a thread row is determined by its answer id and tag.
    """
    q = questions.select(F.col("id").alias("parent_id"))
    t = tags.select(F.col("id").alias("parent_id"), "tag")
    return (answers.select("id", "parent_id").join(q, "parent_id", "left_semi")
            .join(t, "parent_id").select("id", "tag").distinct())


def _rank(seed: int):
    return F.xxhash64(F.lit(seed), F.col("id"), F.col("tag"))


def sample_keys(keys: DataFrame, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) keys with the lowest seeded rank, ties broken by key.

    Every task keeps its n lowest keys, and the lowest of these are taken on
    the driver, so n is meant for samples that fit there.  Without more than n
    keys there is nothing to choose.
    """
    if keys.count() <= n:
        return keys
    return keys.withColumn("_rank", _rank(seed)).orderBy("_rank", "id", "tag").limit(n).select("id", "tag")


def seeded_sample(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                  n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, distinct thread rows) distinct thread rows, chosen by ``seed``.

    A null tag is a tag like any other here.
    """
    keys = checkpoint(sample_keys(_thread_keys(questions, answers, tags), n, seed))
    chosen = answers.join(keys.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    rows = thread_rows(questions, chosen, tags)
    wanted = keys.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"))
    rows = rows.join(wanted, (F.col("id") == F.col("_id")) & F.col("tag").eqNullSafe(F.col("_tag")), "left_semi")
    return rows.dropDuplicates(["id", "tag"]).select(*THREAD_COLUMNS)


SPLIT_COLUMNS = ("table_name", "id", "owner_user_id", "creation_date", "closed_date", "parent_id",
                 "score", "title", "body", "tag")


def sample_split(wide: DataFrame) -> DataFrame:
    """Project wide thread rows back into the question, answer and tag schemas, stacked.

    Each table keeps distinct rows only; columns a table lacks are null.
    """
    def null(name, kind):
        return F.lit(None).cast(kind).alias(name)

    questions = wide.select(
        F.lit("questions").alias("table_name"), F.col("parent_id").alias("id"),
        F.col("owner_user_id_question").alias("owner_user_id"),
        F.col("creation_date_question").alias("creation_date"),
        F.col("closed_date_question").alias("closed_date"), null("parent_id", "long"),
        F.col("score_question").alias("score"), F.col("title_question").alias("title"),
        F.col("body_question").alias("body"), null("tag", "string")).dropDuplicates(["id"])
    answers = wide.select(
        F.lit("answers").alias("table_name"), "id", "owner_user_id", "creation_date",
        null("closed_date", "timestamp"), "parent_id", "score", null("title", "string"), "body",
        null("tag", "string")).dropDuplicates(["id"])
    tag_rows = wide.select(
        F.lit("tags").alias("table_name"), F.col("parent_id").alias("id"), null("owner_user_id", "long"),
        null("creation_date", "timestamp"), null("closed_date", "timestamp"), null("parent_id", "long"),
        null("score", "long"), null("title", "string"), null("body", "string"), "tag").distinct()
    return questions.unionByName(answers).unionByName(tag_rows).select(*SPLIT_COLUMNS)
