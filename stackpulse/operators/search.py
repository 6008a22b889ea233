"""Ranked search over texts: an inverted index in blocks, and BM25 scores.

The index has a row for each term and block of neighbouring ids: the texts
that hold the term, and the highest count and the shortest text among them.
These two bound every score in the block, so a search first scores the few
blocks that promise most, and then only those others that could still hold a
better text than the k-th found.  The table is sorted by term, so a search reads
the row groups of its own terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions.terms import is_number, normalize_word, words
from stackpulse.session import broadcast_if_small, new_output_dir

# Ids of one block; no list of texts is longer.
BLOCK_IDS = 128
# Texts that one task cuts into terms, about; its memory doesn't grow with the corpus.
TASK_TEXTS = 5000
DECIMALS = 6


@dataclass(frozen=True)
class TextIndex:
    """Postings (term, block, most, shortest, texts), and the number and mean length of all texts."""

    postings: DataFrame
    stop_terms: DataFrame
    texts: int
    mean_length: float


def _terms(texts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """One row for each word of ``text`` that is neither a number nor a stop word, other columns kept."""
    stop = broadcast_if_small(stop_terms.select("term").distinct())
    return (texts.withColumn("term", F.explode(words("text"))).drop("text").withColumn("term", normalize_word(F.col("term")))
            .where(~is_number(F.col("term"))).join(stop, "term", "left_anti"))


def term_counts(texts: DataFrame, stop_terms: DataFrame, held: int) -> DataFrame:
    """How often each of ``held`` texts has each of its terms, and its number of terms: id, term, n, length."""
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-held // TASK_TEXTS))
    counts = _terms(texts.repartition(tasks, "id"), stop_terms).groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("length", F.sum("n").over(Window.partitionBy("id")))


def build_index(texts: DataFrame, stop_terms: DataFrame) -> TextIndex:
    """Write the index of (id, text) rows with distinct ids to the shared folder."""
    spark = texts.sparkSession
    held = texts.count()
    postings = (term_counts(texts, stop_terms, held).groupBy("term", F.floor(F.col("id") / BLOCK_IDS).alias("block"))
                .agg(F.max("n").alias("most"), F.min("length").alias("shortest"),
                     F.collect_list(F.struct("id", "n", "length")).alias("texts")))
    path = new_output_dir(spark, "text-index")
    postings.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(path)
    stored = spark.read.schema(postings.schema).parquet(path)
    words_held = stored.select(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda a, t: a + t["n"]))).first()[0]
    return TextIndex(stored, stop_terms, held, (words_held or 0) / max(held, 1))


def _weight(count: Column, length: Column, mean_length: float) -> Column:
    """What a term adds to a text's score for its count and the text's length, before the term's rarity."""
    return 2.2 * count / (count + 1.2 * (0.25 + 0.75 * length / mean_length))


def search(index: TextIndex, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The k best texts for each search: search, rank (from 1), id and score.

    Scores are BM25, rounded to six decimals; equal ones are ordered by id.
    Texts without any term of the search are never listed.
    """
    spark = index.postings.sparkSession
    asked = spark.createDataFrame([(s, s) for s in dict.fromkeys(searches)], "search string, text string")
    wanted = [tuple(r) for r in _terms(asked, index.stop_terms).select("search", "term").distinct().collect()]
    asked = F.broadcast(spark.createDataFrame(wanted, "search string, term string"))
    lists = index.postings.where(F.col("term").isin(sorted({term for _, term in wanted})))
    held = F.sum(F.size("texts")).alias("held")
    rarity = F.log(1 + (index.texts - F.col("held") + 0.5) / (F.col("held") + 0.5))
    rare = F.broadcast(lists.groupBy("term").agg(held).select("term", rarity.alias("rarity")))
    lists = lists.join(rare, "term").join(asked, "term")
    promise = F.sum(F.col("rarity") * _weight(F.col("most"), F.col("shortest"), index.mean_length))
    blocks = lists.groupBy("search", "block").agg(promise.alias("promise"))

    def best(chosen: DataFrame) -> DataFrame:
        """The k best texts of some blocks."""
        score = F.sum(F.col("rarity") * _weight(F.col("text.n"), F.col("text.length"), index.mean_length))
        order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
        return (lists.join(chosen.select("search", "block"), ["search", "block"], "left_semi")
                .select("search", "rarity", F.explode("texts").alias("text"))
                .groupBy("search", F.col("text.id").alias("id")).agg(F.round(score, DECIMALS).alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    first = Window.partitionBy("search").orderBy(F.desc("promise"), "block")
    promising = blocks.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k)
    reached = best(promising).where(F.col("rank") == k).select("search", F.col("score").alias("reached"))
    # Rounding may lift a score by half of the last decimal.
    left = (blocks.join(F.broadcast(reached), "search", "left")
            .where(F.col("promise") + 10.0 ** -DECIMALS >= F.coalesce("reached", F.lit(0.0))))
    return best(left).select("search", F.col("rank").cast("int").alias("rank"), "id", "score")
