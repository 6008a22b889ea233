"""Bringing a stored, scored corpus up to date with a newer dump.

Scoring is the costly step, so a post whose text is the one already stored keeps
its stored score.  Texts are compared by digest: what is looked up is narrow,
and stored texts never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackpulse.operators.sentiment import score_text
from stackpulse.plans.corpus import POST_KEYS, Corpus
from stackpulse.plans.report import STORE_COLUMNS
from stackpulse.sources.versions import Writer, newest, read_newest

STORE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("post_id", T.LongType()),
    T.StructField("question_id", T.LongType()), T.StructField("owner_user_id", T.LongType()),
    T.StructField("year", T.IntegerType()), T.StructField("score", T.LongType()),
    T.StructField("clean_body", T.StringType()), T.StructField("sentiment", T.DoubleType())])


def _digest():
    return F.coalesce(F.sha2("clean_body", 256), F.lit("")).alias("_digest")


def refresh_scored_store(corpus: Corpus, store: str) -> DataFrame:
    """Make ``store`` hold the scored posts of ``corpus``, scoring only new and edited ones.

    The store is a versioned table (see ``sources.versions``), partitioned by
    year; the first refresh fills it.  Returns one row per post that is in it
    before or after: kind, post_id, change ('added', 'removed', 'edited' or
    'kept') and the sentiment now stored, null for a removed post.
    """
    spark = corpus.spark
    old = newest(spark, store)
    number = 0 if old is None else old + 1
    before = read_newest(spark, store, STORE_SCHEMA, before=number).select(
        "kind", "post_id", _digest(), F.col("sentiment").alias("_known"))
    known = before.dropDuplicates(["kind", "post_id", "_digest"])
    posts = (corpus.clean.select(*POST_KEYS, "clean_body", _digest())
             .join(known, ["kind", "post_id", "_digest"], "left")
             .withColumn("_unscored", F.when(F.col("_known").isNull(), F.col("clean_body"))))
    scored = score_text(posts, corpus.lexicon, text="_unscored", keep=(*POST_KEYS, "clean_body", "_known"))
    Writer(store).write(scored.withColumn("sentiment", F.coalesce("_known", "sentiment")).select(*STORE_COLUMNS),
                        number, partition_by=("year",))

    after = read_newest(spark, store, STORE_SCHEMA).select("kind", "post_id", _digest(), "sentiment")
    was = before.groupBy("kind", "post_id").agg(F.min("_digest").alias("_was"))
    now = after.groupBy("kind", "post_id").agg(F.min("_digest").alias("_now"), F.min("sentiment").alias("sentiment"))
    change = (F.when(F.col("_was").isNull(), "added").when(F.col("_now").isNull(), "removed")
              .when(F.col("_was") != F.col("_now"), "edited").otherwise("kept"))
    return was.join(now, ["kind", "post_id"], "full").select("kind", "post_id", change.alias("change"), "sentiment")
