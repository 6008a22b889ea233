"""Stored results: the scored-post table, chart series and the full report."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions.tiers import tier_rank
from stackpulse.operators import expertise, scope as scoping, terms, trends
from stackpulse.plans.corpus import POST_KEYS, Corpus
from stackpulse.operators.sentiment import score_text
from stackpulse.session import checkpoint

STORE_COLUMNS = ("kind", "post_id", "question_id", "owner_user_id", "year", "score", "clean_body", "sentiment")


def store_scored_posts(corpus: Corpus, path: str) -> DataFrame:
    """Write every scoped post once with its clean text and sentiment, partitioned by year.

    Later analyses read the stored table instead of cleaning and scoring
    again, and a filter on year prunes whole partitions.  Returns the table
    as read back.
    """
    scored = score_text(corpus.clean, corpus.lexicon, keep=(*POST_KEYS, "clean_body"))
    scored.select(*STORE_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(path)
    return read_scored_posts(corpus.spark, path)


def read_scored_posts(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STORE_COLUMNS)


def chart_series(popularity: DataFrame, sentiment: DataFrame, expertise_cells: DataFrame) -> DataFrame:
    """One ordered (x, y) series per tag for each chart.

    Every input is a table of cells (at most years or tiers times tags), so
    numbering the points within each series and tag is cheap.
    """
    parts = [
        popularity.select(F.lit("popularity").alias("series"), "tag", F.col("year").cast("string").alias("x"),
                          F.col("question_count").cast("double").alias("y"), F.col("year").alias("_o")),
        sentiment.select(F.lit("sentiment").alias("series"), "tag", F.col("year").cast("string").alias("x"),
                         F.col("avg_sentiment").cast("double").alias("y"), F.col("year").alias("_o")),
        expertise_cells.select(F.lit("expertise").alias("series"), "tag", F.col("expertise_level").alias("x"),
                               F.col("avg_sentiment").cast("double").alias("y"),
                               tier_rank("expertise_level").alias("_o")),
    ]
    points = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = Window.partitionBy("series", "tag").orderBy("_o", "x")
    return points.select("series", "tag", F.row_number().over(order).cast("int").alias("point_no"), "x", "y")


def full_report(corpus: Corpus, out: str) -> DataFrame:
    """Score the corpus once, then compute and save every analysis below ``out``.

    Saved tables: scored_posts (partitioned by year), tag_popularity,
    tag_sentiment, popularity_vs_sentiment, popularity_sentiment_corr,
    expertise_sentiment, tag_top_terms and chart_series.  Returns one row
    per saved table with its row count.
    """
    spark = corpus.spark
    # Every analysis joins the allowed tag rows, so the tag table is read once for all of them.
    t = replace(corpus.tables, tags=checkpoint(scoping.tag_allowlist(corpus.tables.tags, corpus.scope.allowed)))
    stored = store_scored_posts(Corpus(t, corpus.scope, corpus.overrides), os.path.join(out, "scored_posts"))
    c = Corpus(t, corpus.scope, corpus.overrides, scored=stored)
    counts = [("scored_posts", stored.count())]

    def save(name: str, df: DataFrame) -> DataFrame:
        """Save a result; later analyses read the table instead of working it out again."""
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        saved = spark.read.schema(df.schema).parquet(path)
        counts.append((name, saved.count()))
        return saved

    # The stored questions are those in scope; popularity needs no more of their dates than the year.
    new_year = F.make_timestamp("year", *[F.lit(1)] * 2, *[F.lit(0)] * 3, F.lit("UTC"))
    asked = stored.where(F.col("kind") == "question").select(
        F.col("post_id").alias("id"), "owner_user_id", "score", new_year.alias("creation_date"))
    popularity = save("tag_popularity", trends.tag_popularity(asked, t.tags, corpus.scope))
    sentiment = save("tag_sentiment", trends.tag_sentiment(stored, t.tags, corpus.scope))
    cells = save("popularity_vs_sentiment", trends.popularity_vs_sentiment(popularity, sentiment))
    save("popularity_sentiment_corr", trends.popularity_sentiment_corr(cells))
    levels = expertise.expertise_tiers(expertise.user_scores(stored.select("owner_user_id", "score")))
    expertise_cells = save("expertise_sentiment", expertise.expertise_sentiment(c.scored_question_tags, levels))
    questions = stored.where(F.col("kind") == "question").select(
        F.col("post_id").alias("id"), "year", "clean_body")
    tag_counts = scoping.thread_tag_counts(t.tags, corpus.scope.allowed)
    # The top terms read the counts in many places; the texts are cut into words once.
    grams = checkpoint(terms.gram_counts(terms.question_tokens(questions, tag_counts, t.stop_terms)))
    save("tag_top_terms", terms.tag_top_terms(grams))
    save("chart_series", chart_series(popularity, sentiment, expertise_cells))
    return spark.createDataFrame(counts, "table_name string, rows long")


# Saved tables that the summary holds, as: its name there, and the column that is the value.
SUMMARY = {
    "tag_popularity": ("popularity", "question_count"),
    "tag_sentiment": ("sentiment", "avg_sentiment"),
    "popularity_sentiment_corr": ("correlation", "correlation"),
    "expertise_sentiment": ("expertise", "avg_sentiment"),
    "tag_top_terms": ("terms", "n"),
}


def summary(spark, out: str) -> DataFrame:
    """The main results of a report saved below ``out`` in one table, one value a row.

    Columns: analysis, year, tag, expertise_level, term, value; null where an
    analysis has no such column.
    """
    kinds = {"year": "int", "tag": "string", "expertise_level": "string", "term": "string"}
    parts = []
    for table, (analysis, value) in SUMMARY.items():
        df = spark.read.parquet(os.path.join(out, table))
        keys = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        parts.append(df.select(F.lit(analysis).alias("analysis"), *keys, F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)
