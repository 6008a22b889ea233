"""Streaming versions of the ingest and trend jobs.

Every job reads arriving Parquet files in file order (up to 1000
files per micro-batch), keeps its progress and state in a checkpoint
folder, and can be stopped and restarted: a restart resumes from the last
committed batch, and a batch that is re-run rewrites the same output.  No
watermark is set, because every row counts however late it arrives; the
state kept is bounded by the number of result keys (cells, authors,
questions), which is the size of the result itself.

Each ``start_*`` function returns the running query; ``read_*`` returns the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stackpulse.constants import LEXICON_OVERRIDES
from stackpulse.functions.dates import in_year_range, utc_year
from stackpulse.functions.html import html_to_text
from stackpulse.functions.tiers import expertise_level
from stackpulse.operators.scope import DEFAULT_SCOPE, Scope, tag_allowlist
from stackpulse.operators.sentiment import lexicon_merge, score_text
from stackpulse.session import checkpoint
from stackpulse.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA
from stackpulse.sources.versions import Writer, read_newest
from stackpulse.streaming.upserts import adding_writer, upsert_writer


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Arriving Parquet files of one table, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _start(df: DataFrame, out: str, keys: list[str], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(upsert_writer(out, keys))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Ingest ----------------------------------------------------------------------------

def start_ingest_answers(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append arriving answers to a Parquet table, each answer id once.

    Rows without an id or creation date are not stored.  Repeated deliveries
    of an id are dropped by the streaming deduplication state; the file sink
    commits each batch exactly once.
    """
    answers = read_stream(spark, source, ANSWERS_SCHEMA).where(
        F.col("id").isNotNull() & F.col("creation_date").isNotNull()).dropDuplicates(["id"])
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_answers(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ANSWERS_SCHEMA).parquet(table)


# Popularity ----------------------------------------------------------------------------

POPULARITY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("question_count", T.LongType())])


def start_tag_popularity(spark: SparkSession, source: str, tags: DataFrame, out: str, checkpoint: str,
                         scope: Scope = DEFAULT_SCOPE, available_now: bool = True) -> StreamingQuery:
    """Questions per year and allowed tag, updated as question files arrive."""
    questions = read_stream(spark, source, QUESTIONS_SCHEMA).where(
        in_year_range("creation_date", scope.start, scope.end))
    counts = (questions.join(tag_allowlist(tags, scope.allowed), "id")
              .groupBy(utc_year("creation_date").alias("year"), "tag")
              .agg(F.count(F.lit(1)).alias("question_count")))
    return _start(counts, out, ["year", "tag"], checkpoint, available_now)


def read_tag_popularity(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, POPULARITY_SCHEMA)


# Activity per hour -------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("questions", T.LongType()),
    T.StructField("answers", T.LongType())])


def _posts_stream(spark: SparkSession, questions: str, answers: str, *columns: str) -> DataFrame:
    q = read_stream(spark, questions, QUESTIONS_SCHEMA).select(F.lit("question").alias("kind"), *columns)
    a = read_stream(spark, answers, ANSWERS_SCHEMA).select(F.lit("answer").alias("kind"), *columns)
    return q.unionByName(a)


def start_hourly_activity(spark: SparkSession, questions: str, answers: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Posts per UTC hour of creation, as tumbling one-hour windows."""
    posts = _posts_stream(spark, questions, answers, "creation_date").where(F.col("creation_date").isNotNull())
    counts = (posts.groupBy(F.window("creation_date", "1 hour").alias("w"))
              .agg(F.count(F.when(F.col("kind") == "question", 1)).alias("questions"),
                   F.count(F.when(F.col("kind") == "answer", 1)).alias("answers"))
              .select(F.col("w.start").alias("window_start"), "questions", "answers"))
    return _start(counts, out, ["window_start"], checkpoint, available_now)


def read_hourly_activity(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, HOURLY_SCHEMA)


# Per-question answer statistics ------------------------------------------------------

QUESTION_STATS_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()), T.StructField("answers", T.LongType()),
    T.StructField("first_answer", T.TimestampType()), T.StructField("last_answer", T.TimestampType()),
    T.StructField("best_score", T.LongType())])


def start_question_stats(spark: SparkSession, answers: str, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Answer count, first and last answer time and best score per question, upserted by question."""
    unique = read_stream(spark, answers, ANSWERS_SCHEMA).dropDuplicates(["id"])
    stats = (unique.groupBy(F.col("parent_id").alias("question_id"))
             .agg(F.count(F.lit(1)).alias("answers"), F.min("creation_date").alias("first_answer"),
                  F.max("creation_date").alias("last_answer"), F.max("score").alias("best_score")))
    return _start(stats, out, ["question_id"], checkpoint, available_now)


def read_question_stats(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, QUESTION_STATS_SCHEMA)


# Author totals ------------------------------------------------------------------------

USER_SCORES_SCHEMA = T.StructType([
    T.StructField("owner_user_id", T.LongType()), T.StructField("total_score", T.LongType())])


def start_user_scores(spark: SparkSession, questions: str, answers: str, tags: DataFrame, out: str,
                      checkpoint: str, scope: Scope = DEFAULT_SCOPE, available_now: bool = True) -> StreamingQuery:
    """Running total score per author over scoped posts, upserted by author."""
    allowed = tag_allowlist(tags, scope.allowed).select(F.col("id").alias("question_id")).distinct()
    q = read_stream(spark, questions, QUESTIONS_SCHEMA).select(
        F.col("id").alias("question_id"), "owner_user_id", "creation_date", "score")
    a = read_stream(spark, answers, ANSWERS_SCHEMA).select(
        F.col("parent_id").alias("question_id"), "owner_user_id", "creation_date", "score")
    posts = q.unionByName(a).where(in_year_range("creation_date", scope.start, scope.end)) \
        .join(allowed, "question_id", "left_semi")
    totals = posts.groupBy("owner_user_id").agg(F.sum("score").alias("total_score"))
    return _start(totals, out, ["owner_user_id"], checkpoint, available_now)


def read_user_scores(spark: SparkSession, out: str) -> DataFrame:
    totals = read_newest(spark, out, USER_SCORES_SCHEMA)
    return totals.select("owner_user_id", "total_score", expertise_level("total_score").alias("expertise_level"))


# Sentiment -------------------------------------------------------------------------------

SENTIMENT_SUMS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("posts", T.LongType()), T.StructField("sentiment_sum", T.DecimalType(28, 4))])


def start_tag_sentiment(spark: SparkSession, questions: str, answers: str, tags: DataFrame,
                        lexicon: DataFrame, out: str, checkpoint: str, scope: Scope = DEFAULT_SCOPE,
                        overrides=LEXICON_OVERRIDES, available_now: bool = True) -> StreamingQuery:
    """Mean sentiment per year and tag, kept current as question and answer files arrive.

    Each micro-batch is cleaned and scored with the batch scoring job, and
    its per-cell sums (exact decimals) and counts are added to the stored
    ones, from which the current means are read.
    """
    merged = lexicon_merge(lexicon, overrides)
    allowed = tag_allowlist(tags, scope.allowed).withColumnRenamed("id", "question_id")
    q = read_stream(spark, questions, QUESTIONS_SCHEMA).select(
        F.lit("question").alias("kind"), F.col("id").alias("post_id"), F.col("id").alias("question_id"),
        "creation_date", "body")
    a = read_stream(spark, answers, ANSWERS_SCHEMA).select(
        F.lit("answer").alias("kind"), F.col("id").alias("post_id"), F.col("parent_id").alias("question_id"),
        "creation_date", "body")
    posts = q.unionByName(a).where(in_year_range("creation_date", scope.start, scope.end))

    def partial(batch: DataFrame) -> DataFrame:
        scoped = batch.join(allowed.select("question_id").distinct(), "question_id", "left_semi")
        clean = scoped.select("question_id", utc_year("creation_date").alias("year"),
                              html_to_text("body").alias("clean_body"))
        scored = score_text(clean, merged, keep=("question_id", "year"))
        return (scored.join(allowed, "question_id").groupBy("year", "tag")
                .agg(F.count(F.lit(1)).alias("posts"),
                     F.sum(F.col("sentiment").cast("decimal(18,4)")).alias("sentiment_sum")))

    writer = posts.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(adding_writer(out, ["year", "tag"], partial))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_tag_sentiment(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, out, SENTIMENT_SUMS_SCHEMA).select(
        "year", "tag", "posts", (F.col("sentiment_sum").cast("double") / F.col("posts")).alias("avg_sentiment"))


# Sessions ------------------------------------------------------------------------------------

SESSION_SCHEMA = T.StructType([
    T.StructField("owner_user_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("posts", T.LongType())])


def sessions(posts: DataFrame, gap_minutes: int = 30, ranges: int | None = None,
             earlier: DataFrame | None = None) -> DataFrame:
    """Activity sessions of each author: maximal runs of posts less than ``gap`` apart.

    ``earlier`` are sessions found before, which the posts extend and join.
    Returns owner_user_id, session_start, session_end (last post plus gap), posts.
    """
    single = posts.select("owner_user_id", F.col("creation_date").alias("session_start"),
                          (F.col("creation_date") + _minutes(gap_minutes)).alias("session_end"),
                          F.lit(1).cast("long").alias("posts"))
    return merge_sessions(single if earlier is None else earlier.unionByName(single), ranges)


def _minutes(n: int):
    return F.expr(f"INTERVAL {n} MINUTES")


def merge_sessions(parts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Join sessions of an author that overlap: one that starts before another's end belongs to it.

    One author can hold a large share of all posts, so the timeline is not
    gathered per author.  Sessions are range-partitioned by (author, start) and
    joined inside each range first.  What is left to join starts before an end
    that the author reached in an earlier range, and belongs to the last session
    that began there.  Rows without author are left out.
    """
    from pyspark.sql import Window
    spark = parts.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["session_start", "session_end", "posts"]
    group = ["_range", "owner_user_id"]
    rows = Window.partitionBy(*group).orderBy(*order)
    before = Window.partitionBy("owner_user_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    joined = (F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
              F.sum("posts").alias("posts"))

    reached = F.max("session_end").over(rows.rowsBetween(Window.unboundedPreceding, -1))
    # The range bounds come from a sample, so the assignment is stored once
    # and every branch below reads the same one.
    local = checkpoint(
        parts.select(*SESSION_SCHEMA.fieldNames()).where(F.col("owner_user_id").isNotNull())
        .repartitionByRange(ranges, "owner_user_id", *order).withColumn("_range", F.spark_partition_id())
        .withColumn("_opens", F.coalesce((F.col("session_start") >= reached).cast("int"), F.lit(1)))
        .withColumn("_number", F.sum("_opens").over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*group, "_number").agg(*joined))

    name = F.struct("_range", "_number")
    ends = (local.groupBy(*group)
            .agg(F.max("_number").alias("_number"), F.max_by("session_start", "_number").alias("_start"),
                 F.max("session_end").alias("_end"))
            .withColumn("_reached", F.max("_end").over(before)))
    began = F.when(F.coalesce(F.col("_start") >= F.col("_reached"), F.lit(True)), name)
    # Only the first author of a range can have earlier ranges, so this is one row per range at most.
    carried = (ends.select(*group, "_reached", F.last(began, ignorenulls=True).over(before).alias("_last"))
               .where(F.col("_reached").isNotNull()))
    session = F.when(F.col("session_start") < F.col("_reached"), F.col("_last")).otherwise(name)
    return (local.join(F.broadcast(carried), group, "left")
            .groupBy("owner_user_id", session.alias("_session")).agg(*joined)
            .select(*SESSION_SCHEMA.fieldNames()))


def add_posts(stored: DataFrame, posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Stored sessions with more posts merged into those of their authors; other authors' stay as they are."""
    # Several branches read the posts, which may come from a stream's files and state.
    posts = checkpoint(posts.select("owner_user_id", "creation_date"))
    touched = posts.select("owner_user_id").distinct()
    merged = sessions(posts, gap_minutes, earlier=stored.join(touched, "owner_user_id", "left_semi"))
    return stored.join(touched, "owner_user_id", "left_anti").unionByName(merged)


def start_author_sessions(spark: SparkSession, questions: str, answers: str, out: str, checkpoint: str,
                          gap_minutes: int = 30, available_now: bool = True) -> StreamingQuery:
    """Author sessions kept current as posts arrive.

    The posts of a batch are merged with the stored sessions of their authors,
    so no post is read twice and a late post that bridges two sessions joins
    them.  Repeated deliveries of a post are dropped by the stream's state.
    """
    posts = _posts_stream(spark, questions, answers, "id", "owner_user_id", "creation_date") \
        .where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()) \
        .dropDuplicates(["kind", "id"])
    writer = Writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_newest(batch.sparkSession, out, SESSION_SCHEMA, before=batch_id)
        writer.write(add_posts(stored, batch, gap_minutes), batch_id)

    query = posts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return query.start()


def read_author_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The current sessions of every author."""
    return read_newest(spark, out, SESSION_SCHEMA)
