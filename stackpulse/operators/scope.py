"""Scoping the dump to allowed language tags and a range of years.

A question is in scope when at least one of its tag rows carries an allowed
tag and it was created in the year range.  An answer is in scope when its
parent id carries an allowed tag and the answer itself was created in the
range; its question may be missing or out of range.  Tag rows are scoped by
tag alone.

Scoping is a left semi join against the allowed tag rows, so a question with
several allowed tags, or repeated tag rows, is kept once.  Joins on the
question id shuffle both sides by id; a popular question that draws a large
share of all answers becomes a skewed partition on the answer side, which
adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.constants import ALLOWED_TAGS, END_YEAR, START_YEAR
from stackpulse.functions.dates import in_year_range, utc_year


@dataclass(frozen=True)
class Scope:
    """Which tags and years the analyses look at."""

    allowed: tuple[str, ...] = ALLOWED_TAGS
    start: int = START_YEAR
    end: int = END_YEAR


DEFAULT_SCOPE = Scope()


def tag_allowlist(tags: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Tag rows whose tag is allowed, repeats kept; null tags drop out."""
    return tags.where(F.col("tag").isin(list(allowed))).select("id", "tag")


def year_range(questions: DataFrame, answers: DataFrame, start: int = START_YEAR,
               end: int = END_YEAR) -> DataFrame:
    """Questions and answers created in UTC years ``start``..``end``."""
    def part(df, kind):
        return (df.where(in_year_range("creation_date", start, end))
                .select(F.lit(kind).alias("kind"), "id", "creation_date"))
    return part(questions, "question").unionByName(part(answers, "answer"))


def tagged_ids(tags: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Distinct question ids with at least one allowed tag row."""
    return tag_allowlist(tags, allowed).select("id").distinct()


def _allowed_ids(tags: DataFrame, allowed, name: str = "id") -> DataFrame:
    return tag_allowlist(tags, allowed).select(F.col("id").alias(name))


def tagged_questions(questions: DataFrame, tags: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Questions with at least one allowed tag row, each once; no date condition."""
    return questions.join(_allowed_ids(tags, allowed), "id", "left_semi")


def tagged_answers(answers: DataFrame, tags: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Answers whose parent id has an allowed tag row; no date condition."""
    return answers.join(_allowed_ids(tags, allowed, "parent_id"), "parent_id", "left_semi") \
        .select(*answers.columns)


def scoped_questions(questions: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Questions with an allowed tag row, created in the year range."""
    return tagged_questions(questions.where(in_year_range("creation_date", scope.start, scope.end)),
                            tags, scope.allowed)


def scoped_answers(answers: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Answers whose parent has an allowed tag row, created in the year range."""
    return tagged_answers(answers.where(in_year_range("creation_date", scope.start, scope.end)),
                          tags, scope.allowed)


def question_tags(questions: DataFrame, tags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each scoped question paired with each of its allowed tag rows (repeats repeat)."""
    allowed = tag_allowlist(tags, scope.allowed)
    return (questions.where(in_year_range("creation_date", scope.start, scope.end))
            .join(allowed, "id")
            .select("id", "owner_user_id", "creation_date", "score", "tag"))


def _post_columns(df: DataFrame, kind: str, *extra: str) -> DataFrame:
    question_id = "id" if kind == "question" else "parent_id"
    return df.select(
        F.lit(kind).alias("kind"),
        F.col("id").alias("post_id"),
        F.col(question_id).alias("question_id"),
        *extra,
    )


def scoped_posts(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                 scope: Scope = DEFAULT_SCOPE, columns=("owner_user_id", "creation_date", "score", "body")
                 ) -> DataFrame:
    """Scoped questions and answers stacked, keyed by their question.

    Columns: kind, post_id, question_id and the requested post columns.
    Repeated input rows stay repeated.
    """
    return (_post_columns(scoped_questions(questions, tags, scope), "question", *columns)
            .unionByName(_post_columns(scoped_answers(answers, tags, scope), "answer", *columns)))


def post_tags(questions: DataFrame, answers: DataFrame, tags: DataFrame,
              scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every scoped post paired with each allowed tag row of its thread."""
    in_range = in_year_range("creation_date", scope.start, scope.end)
    posts = (_post_columns(questions.where(in_range), "question", "creation_date")
             .unionByName(_post_columns(answers.where(in_range), "answer", "creation_date")))
    allowed = tag_allowlist(tags, scope.allowed).withColumnRenamed("id", "question_id")
    return posts.join(allowed, "question_id").select(
        "kind", "post_id", "question_id", "creation_date", "tag")


def post_year(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """UTC calendar year of every question and answer row."""
    def part(df, kind):
        return df.select(F.lit(kind).alias("kind"), "id", utc_year("creation_date").alias("year"))
    return part(questions, "question").unionByName(part(answers, "answer"))


def activity_union(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                   scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Author and score of every scoped question and answer, repeats kept."""
    return scoped_posts(questions, answers, tags, scope, columns=("owner_user_id", "score")) \
        .select("owner_user_id", "score")


def thread_tag_counts(tags: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Per question id, how many rows carry each allowed tag.

    Returns (id, tag_counts array<struct<tag, n>>), one row per id with at
    least one allowed tag row.  The array has at most one entry per allowed
    tag, so it stays small however often tag rows repeat.  A single grouped
    aggregation with one conditional count per allowed tag builds it, so the
    tag rows are shuffled once and reduced inside each task first.
    """
    allowed = list(allowed)
    rows = tag_allowlist(tags, allowed)
    counts = rows.groupBy("id").agg(*[
        F.count(F.when(F.col("tag") == t, 1)).alias(f"_n{i}") for i, t in enumerate(allowed)])
    entries = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(f"_n{i}").alias("n")) for i, t in enumerate(allowed)])
    return counts.select("id", F.filter(entries, lambda e: e["n"] > 0).alias("tag_counts"))


def listed_tag_counts(posts: DataFrame, allowed=ALLOWED_TAGS) -> DataFrame:
    """Allowed tags of each post in a table that keeps a question's tags as a list: id, tag_counts.

    An answer has the tags of its question.  A tag counts once however often it is listed.
    """
    listed = F.array_intersect(F.coalesce("tags", F.array().cast("array<string>")), F.array(*map(F.lit, allowed)))
    questions = posts.where("parent_id is null").select("id", listed.alias("_t")).where(F.size("_t") > 0)
    answers = posts.select(F.col("id").alias("_a"), "parent_id").join(
        questions.withColumnRenamed("id", "parent_id"), "parent_id").select(F.col("_a").alias("id"), "_t")
    return questions.unionByName(answers).select("id", F.transform(
        "_t", lambda t: F.struct(t.alias("tag"), F.lit(1).cast("long").alias("n"))).alias("tag_counts"))
