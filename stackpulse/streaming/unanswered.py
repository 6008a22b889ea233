"""Questions that nobody answered in time, kept right as posts arrive in any order.

A question's fate depends on two dates only: its own and that of its earliest
answer.  Each micro-batch reduces its posts to these dates and stores them as a
small folder of its own, so a batch costs what it brings, not what is stored
already.  The smallest dates over all batches decide.  That makes late rows,
repeated rows and a batch that is run twice harmless, and a listed question
leaves the list once an answer from before its deadline turns up.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackpulse.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA
from stackpulse.streaming.jobs import read_stream

WAIT = timedelta(days=7)
DATES_SCHEMA = "question_id long, creation_date timestamp, first_answer timestamp, latest timestamp"


def _earliest(dates: DataFrame) -> DataFrame:
    """One row per question: when it was asked, its earliest answer, and the latest date seen with it."""
    return dates.groupBy("question_id").agg(
        F.min("creation_date").alias("creation_date"), F.min("first_answer").alias("first_answer"),
        F.max("latest").alias("latest"))


def start_unanswered(spark: SparkSession, questions: str, answers: str, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Store the dates behind ``read_unanswered`` as questions and answers arrive."""
    never = F.lit(None).cast("timestamp")
    asked = read_stream(spark, questions, QUESTIONS_SCHEMA).select(
        F.col("id").alias("question_id"), "creation_date", never.alias("first_answer"),
        F.col("creation_date").alias("latest"))
    answered = read_stream(spark, answers, ANSWERS_SCHEMA).select(
        F.col("parent_id").alias("question_id"), never.alias("creation_date"),
        F.col("creation_date").alias("first_answer"), F.col("creation_date").alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _earliest(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = asked.unionByName(answered).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def unanswered(dates: DataFrame, wait: timedelta = WAIT) -> DataFrame:
    """The questions without an answer within ``wait``, as of the latest date in ``dates``.

    Returns question_id, creation_date and first_answer, the earliest answer
    after the deadline (null if there is none).  Answers to unknown questions
    only move the latest date; an answer dated before its question counts.
    """
    now = dates.agg(F.max("latest")).first()[0]
    deadline = F.col("creation_date") + F.lit(wait)
    late = F.col("first_answer").isNull() | (F.col("first_answer") > deadline)
    return _earliest(dates).where((deadline <= F.lit(now).cast("timestamp")) & late).select(
        "question_id", "creation_date", "first_answer")


def read_unanswered(spark: SparkSession, out: str, wait: timedelta = WAIT) -> DataFrame:
    """The current list of questions without an answer within ``wait``."""
    return unanswered(spark.read.schema(DATES_SCHEMA).parquet(out), wait)
