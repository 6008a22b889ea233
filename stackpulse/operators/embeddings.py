"""Word vectors from counted neighbours, and the terms nearest to given ones.

A term is described by the words around it: each pair of words within a few
places of each other is counted over all texts, and weighs by how much more
often it occurs than chance would have it (positive pointwise mutual
information).  Neighbours are hashed to a fixed number of dimensions with a
random sign, which keeps inner products right on average and vectors short
however large the vocabulary is.  Everything is grouped sums; no vocabulary is
gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.functions.terms import is_number, normalize_word, words
from stackpulse.session import checkpoint

DIMENSIONS = 512
WINDOW = 10
# Tokens whose neighbours are counted at a time, which bounds a task's memory however long a text is.
BLOCK = 200_000


def count_pairs(window: int, block: int = BLOCK) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Token lists to the pairs within ``window`` places, each once with its count for every ``block`` tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            tokens = lists.flatten().dictionary_encode()
            codes, terms = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            for start in range(0, len(codes), block):
                found = []
                for k in range(1, window + 1):
                    right = codes[start + k:start + k + block]
                    left = codes[start:start + len(right)]
                    near = (text[start:start + len(right)] == text[start + k:start + k + len(right)]) & (left != right)
                    found.append((np.minimum(left, right) * len(terms) + np.maximum(left, right))[near])
                pairs, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [terms.take(pa.array(pairs // len(terms))), terms.take(pa.array(pairs % len(terms))),
                     pa.array(n, pa.int64())], ["a", "b", "n"])
    return count


def neighbour_counts(texts: DataFrame, stop_terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """How often two different terms stand within ``window`` places: a, b, n, in both orders.

    ``texts`` has text.  Stop words (a fixed list of a few hundred) and numbers
    are left out before places are counted.  Each task adds up the pairs of many
    texts before they are grouped, so far fewer rows than pairs are handled.
    """
    stop = [row[0] for row in stop_terms.where("term is not null").select("term").collect()]
    tokens = texts.select(F.transform(words("text"), normalize_word).alias("_all"))
    tokens = StopWordsRemover(inputCol="_all", outputCol="_kept", stopWords=stop).transform(tokens) \
        .select(F.filter("_kept", lambda w: ~is_number(w)).alias("_w"))
    pairs = (tokens.mapInArrow(count_pairs(window), "a string, b string, n long")
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n")))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return checkpoint(pairs).select(both.alias("_p"), "n").select("_p.a", "_p.b", "n")


def term_vectors(texts: DataFrame, stop_terms: DataFrame, dimensions: int = DIMENSIONS, window: int = WINDOW,
                 seed: int = 42) -> DataFrame:
    """A vector for every term that has a neighbour: term, places and weights of its non-zero components."""
    pairs = neighbour_counts(texts, stop_terms, window)
    totals = checkpoint(pairs.groupBy("a").agg(F.sum("n").alias("total")))
    # Rare neighbours would weigh too much; the power evens them out.
    every, smoothed = totals.agg(F.sum("total"), F.sum(F.pow("total", F.lit(0.75)))).first()
    chance = F.col("total") * F.pow("total_b", F.lit(0.75)) / F.lit(float(smoothed or 1))
    key = F.xxhash64(F.lit(seed), "b")
    sign = F.when(F.shiftrightunsigned(key, 63) == 0, 1.0).otherwise(-1.0)
    return (pairs.join(totals, "a").join(totals.select(F.col("a").alias("b"), F.col("total").alias("total_b")), "b")
            .withColumn("weight", F.log(F.col("n") / chance)).where("weight > 0")
            .groupBy(F.col("a").alias("term"), F.pmod(key, F.lit(dimensions)).cast("int").alias("place"))
            .agg(F.sum(F.col("weight") * sign).alias("weight"))
            .groupBy("term").agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("_v"))
            .select("term", F.col("_v.place").alias("places"), F.col("_v.weight").alias("weights")))


def _unit_rows(frame: pd.DataFrame, dimensions: int) -> np.ndarray:
    rows = np.zeros((len(frame), dimensions))
    for row, places, weights in zip(rows, frame["places"], frame["weights"]):
        row[places] = weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def nearest_terms(vectors: DataFrame, queries: DataFrame, neighbours: int = 10,
                  dimensions: int = DIMENSIONS) -> DataFrame:
    """The terms nearest to each query term by cosine similarity, out of all terms.

    ``queries`` has term, and is a short list: its vectors are sent to every
    task, which compares them with its own terms and passes on the best.
    Returns term, related_term, similarity and rank; ties go to the smaller term.
    """
    asked = vectors.join(queries.select("term").distinct(), "term", "left_semi").toPandas()
    names, wanted = asked["term"].to_numpy(), _unit_rows(asked, dimensions)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = batch["term"].to_numpy()
            # Rounded, so that a score doesn't depend on the batch it was worked out in.
            scores = np.round(wanted @ _unit_rows(batch, dimensions).T, 9)
            for name, row in zip(names, scores):
                row[others == name] = -np.inf
                order = np.lexsort((others, -row))[:neighbours]
                yield pd.DataFrame({"term": name, "related_term": others[order], "similarity": row[order]})

    found = vectors.mapInPandas(best, "term string, related_term string, similarity double")
    order = Window.partitionBy("term").orderBy(F.desc("similarity"), "related_term")
    return (found.where("term != related_term").withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= neighbours))
