"""Data-quality counts of the raw dumps, and orphaned answers.

Each table is read once per check family; the checks are conditional
counts in a single grouped aggregation.  Repeated rows are counted from id
multiplicities: answer rows that share an id are copies of one another and
question ids are unique, so rows beyond the first copy are rows minus
distinct ids.  Tag rows are narrow and are compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.constants import ALLOWED_TAGS, END_YEAR, START_YEAR
from stackpulse.functions.dates import utc_year_start


def orphan_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per distinct answer id whose parent id is not a question id."""
    q = questions.select(F.col("id").alias("parent_id"))
    return (answers.join(q, "parent_id", "left_anti")
            .select("id", "parent_id", "creation_date").dropDuplicates(["id"]))


def _stack(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check"),
                 F.col(c).cast("long").alias("rows")) for c in checks])).alias("r")).select("r.*")


def data_quality_report(questions: DataFrame, answers: DataFrame, tags: DataFrame,
                        allowed=ALLOWED_TAGS, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Counts of rows that the analyses silently drop or absorb, per table and check."""
    lo, hi = F.lit(utc_year_start(start)), F.lit(utc_year_start(end + 1))

    def post_checks(df):
        return [
            F.count(F.when(F.col("owner_user_id").isNull(), 1)).alias("null_owner"),
            F.count(F.when(F.col("_no_body"), 1)).alias("null_body"),
            F.count(F.when(F.col("creation_date") < lo, 1)).alias("year_before_2000"),
            F.count(F.when(F.col("creation_date") >= hi, 1)).alias("year_after_2015"),
            (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_row"),
        ]

    # A body counts only as present or null, so no text goes through the join.
    no_body = F.col("body").isNull().alias("_no_body")
    questions = questions.select("id", "owner_user_id", "creation_date", "closed_date", no_body)
    answers = answers.select("id", "parent_id", "owner_user_id", "creation_date", no_body)
    q = questions.agg(*post_checks(questions),
                      F.count(F.when(F.col("closed_date") < F.col("creation_date"), 1))
                      .alias("closed_before_created"))
    question_ids = questions.select(F.col("id").alias("parent_id"), F.col("creation_date").alias("_asked"))
    linked = answers.join(question_ids, "parent_id", "left")
    a = linked.agg(*post_checks(linked),
                   F.count(F.when(F.col("_asked").isNull(), 1)).alias("orphan"),
                   F.count(F.when(F.col("creation_date") < F.col("_asked"), 1)).alias("before_parent"))
    allowed = list(allowed)
    qid = questions.select(F.col("id").alias("_qid")).distinct()
    tag_links = tags.join(qid, tags["id"] == qid["_qid"], "left")
    t = tag_links.agg(
        F.count(F.when(F.col("tag").isNull(), 1)).alias("null_tag"),
        F.count(F.when(F.col("tag").isNotNull() & ~F.col("tag").isin(allowed), 1)).alias("unallowed_tag"),
        F.count(F.when(F.col("tag").isNotNull() & ~F.col("tag").isin(allowed)
                       & F.lower(F.trim(F.col("tag"))).isin(allowed), 1)).alias("near_allowed"),
        F.count(F.when(F.col("_qid").isNull(), 1)).alias("orphan"),
    )
    tag_repeats = tags.groupBy("id", "tag").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    return (_stack("questions", q, ["null_owner", "null_body", "year_before_2000", "year_after_2015",
                                    "repeated_row", "closed_before_created"])
            .unionByName(_stack("answers", a, ["null_owner", "null_body", "year_before_2000", "year_after_2015",
                                               "repeated_row", "orphan", "before_parent"]))
            .unionByName(_stack("tags", t, ["null_tag", "unallowed_tag", "near_allowed", "orphan"]))
            .unionByName(_stack("tags", tag_repeats, ["repeated_row"])))
