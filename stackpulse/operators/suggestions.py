"""Valences for words that the sentiment lexicon lacks, from the words beside them.

Known words keep their valence.  Any other word has half the mean valence of its
neighbours, so influence halves with each step from a known word.  Written for
all words at once this is a system of linear equations with one solution.  It is
solved by repeated averaging over the table of neighbours, with steps that reach
beyond the plain average (Chebyshev's), which halves the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.functions.terms import is_number, normalize_word, words
from stackpulse.session import broadcast_if_small, checkpoint

DAMPING = 0.5
TOLERANCE = 1e-10


def word_pairs(texts: DataFrame, text_col: str = "clean_body") -> DataFrame:
    """How often each word is followed by each other: term, nxt (null at a text's end) and n."""
    tokens = texts.select(words(text_col).alias("_w"))
    pairs = F.transform("_w", lambda word, i: F.struct(
        normalize_word(word).alias("term"), normalize_word(F.get("_w", i + 1)).alias("nxt")))
    return tokens.select(F.inline(pairs)).groupBy("term", "nxt").agg(F.count(F.lit(1)).alias("n"))


def _links(pairs: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Neighbours in both directions, without stop words and numbers: term, other, w."""
    stop = broadcast_if_small(stop_terms.select(F.col("term").alias("_stop")).distinct())
    kept = pairs.where("nxt is not null and term != nxt").where(~is_number(F.col("term")) & ~is_number(F.col("nxt")))
    for side in ("term", "nxt"):
        kept = kept.join(stop, F.col(side) == F.col("_stop"), "left_anti")
    return (kept.select("term", F.col("nxt").alias("other"), "n")
            .unionByName(kept.select(F.col("nxt").alias("term"), F.col("term").alias("other"), "n"))
            .groupBy("term", "other").agg(F.sum("n").alias("w")))


def lexicon_suggestions(texts: DataFrame, lexicon: DataFrame, stop_terms: DataFrame, text_col: str = "clean_body",
                        damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Suggested valence of each word of the texts that isn't in the lexicon: term, n, valence.

    Words stand next to each other if nothing but space or punctuation is
    between them; a word isn't its own neighbour.  Stop words and numbers are
    left out and separate their neighbours.  A word without neighbours gets 0.
    Every valence is within ``tolerance`` of the exact solution.
    """
    pairs = checkpoint(word_pairs(texts, text_col))
    stop = broadcast_if_small(stop_terms.select("term").distinct())
    known = lexicon.where("term is not null").select("term", F.col("valence").cast("double").alias("valence"))
    unknown = (pairs.groupBy("term").agg(F.sum("n").alias("n")).where(~is_number(F.col("term")))
               .join(stop, "term", "left_anti").join(broadcast_if_small(known.select("term")), "term", "left_anti"))
    links = _links(pairs, stop_terms).join(broadcast_if_small(known.withColumnRenamed("term", "other")), "other", "left")
    # What known neighbours give stays the same in every round.
    links = checkpoint(links.join(broadcast_if_small(known.select("term")), "term", "left_anti"))
    totals = links.groupBy("term").agg(F.sum("w").alias("_w"), F.sum(F.col("w") * F.col("valence")).alias("_known"))
    state = checkpoint(unknown.join(totals, "term", "left").select(
        "term", "n", "_w", (damping * F.coalesce(F.col("_known") / F.col("_w"), F.lit(0.0))).alias("_base"),
        F.lit(0.0).alias("_before"), F.lit(0.0).alias("valence")))
    open_links = checkpoint(links.where("valence is null").select("term", "other", "w"))

    step = 1.0
    while True:
        given = open_links.join(state.select(F.col("term").alias("other"), "valence"), "other").groupBy("term").agg(
            F.sum(F.col("w") * F.col("valence")).alias("_given"))
        average = F.col("_base") + damping * F.coalesce(F.col("_given") / F.col("_w"), F.lit(0.0))
        state = checkpoint(state.join(given, "term", "left").select(
            "term", "n", "_w", "_base", F.abs(average - F.col("valence")).alias("_miss"),
            F.col("valence").alias("_before"),
            (step * (average - F.col("_before")) + F.col("_before")).alias("valence")))
        # The distance to the solution is at most miss / (1 - damping).
        if (state.agg(F.max("_miss")).first()[0] or 0.0) <= tolerance * (1 - damping) / 2:
            return state.select("term", "n", F.col("_before").alias("valence"))
        step = 1 / (1 - damping ** 2 / 2) if step == 1.0 else 1 / (1 - damping ** 2 * step / 4)
