"""Vocabulary of each language: term counts, collocations, word-cloud terms.

Bodies are the clean text of scoped questions, counted once per allowed tag
row of the question.  Each question is tokenized once: its allowed tags and
their row counts travel with it as a small array (at most one entry per
allowed tag), and a token row is weighted by those counts when it is
aggregated.  Counting is a grouped sum over (tag, term), reduced inside
every task before the shuffle, so a hot tag or a common word never gathers
in one place.  Stop words are a fixed reference table, broadcast after a
size check.  Top-k selections use a row-number filter that Spark applies
per task before the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackpulse.constants import COLLOCATION_THRESHOLD, SHARD_WIDTH, TFIDF_TOP_TERMS, TOP_TERMS
from stackpulse.functions.terms import is_number, normalize_word, words
from stackpulse.session import broadcast_if_small


def _shift_left(arr):
    return F.slice(F.concat(arr, F.array(F.lit(None).cast("string"))), 2, F.size(arr))


def question_tokens(questions: DataFrame, tag_counts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Token rows of scoped questions.

    ``questions`` has id, year and clean_body; ``tag_counts`` is the result of
    ``scope.thread_tag_counts``.  One row per token: id, year, tag_counts,
    term (lower-cased, trailing "'s" dropped), term_ok (neither a stop word
    nor all digits), nxt (the following token) and pair_ok (both ok).
    """
    stop = broadcast_if_small(stop_terms.select(F.col("term").alias("_stop")).distinct())
    tokens = (questions.join(tag_counts, "id")
              .select("id", "year", "tag_counts", words("clean_body").alias("_w"))
              .select("id", "year", "tag_counts", F.explode(F.arrays_zip(
                  F.col("_w").alias("tok"), _shift_left(F.col("_w")).alias("nx"))).alias("t"))
              .select("id", "year", "tag_counts",
                      normalize_word(F.col("t.tok")).alias("term"),
                      normalize_word(F.col("t.nx")).alias("nxt")))
    s1 = stop.select(F.col("_stop").alias("_s1"))
    s2 = stop.select(F.col("_stop").alias("_s2"))
    flagged = (tokens.join(s1, tokens["term"] == s1["_s1"], "left")
               .join(s2, tokens["nxt"] == s2["_s2"], "left"))
    term_ok = F.col("_s1").isNull() & ~is_number(F.col("term"))
    next_ok = F.col("nxt").isNotNull() & F.col("_s2").isNull() & ~is_number(F.col("nxt"))
    return flagged.select("id", "year", "tag_counts", "term", term_ok.alias("term_ok"), "nxt",
                          (term_ok & next_ok).alias("pair_ok"))


def _by_tag(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum the tag weights of token rows per tag and ``keys``."""
    return (rows.select(*keys, F.explode("tag_counts").alias("_t"))
            .groupBy(F.col("_t.tag").alias("tag"), *keys)
            .agg(F.sum("_t.n").alias("n")))


def gram_counts(tokens: DataFrame) -> DataFrame:
    """Unigram and bigram counts per tag in one grouped pass.

    Returns (tag, term, nxt, n): nxt is null for a single term.  Every
    statistic below reads this one aggregate, so a plan that needs both
    kinds tokenizes the bodies once and reuses the shuffle.
    """
    grams = F.filter(F.array(
        F.when(F.col("term_ok"), F.struct(F.col("term").alias("a"), F.lit(None).cast("string").alias("b"))),
        F.when(F.col("pair_ok"), F.struct(F.col("term").alias("a"), F.col("nxt").alias("b")))),
        lambda g: g.isNotNull())
    rows = tokens.where(F.col("term_ok") | F.col("pair_ok")).select(
        "tag_counts", F.explode(grams).alias("_g"))
    return _by_tag(rows.select("tag_counts", F.col("_g.a").alias("term"), F.col("_g.b").alias("nxt")),
                   "term", "nxt")


def word_counts(tokens: DataFrame) -> DataFrame:
    """The single-word rows of ``gram_counts``, for statistics that need no pairs."""
    return _by_tag(tokens.where("term_ok"), "term").select("tag", "term", F.lit(None).cast("string").alias("nxt"), "n")


def raw_term_counts(grams: DataFrame) -> DataFrame:
    """(tag, term, n) before plural folding, from ``gram_counts``."""
    return grams.where(F.col("nxt").isNull()).select("tag", "term", "n")


def pair_counts(grams: DataFrame) -> DataFrame:
    """(tag, term, nxt, n) for adjacent pairs of counted words, from ``gram_counts``."""
    return grams.where(F.col("nxt").isNotNull())


def fold_plurals(counts: DataFrame) -> DataFrame:
    """Count a term ending in 's' (not 'ss') as its stem when the stem occurs under the same tag.

    Returns (tag, term, n, folded_into): the folded counts, plus for every
    raw term the term it is counted as (``standard``), as a second frame.
    """
    plural = (F.col("term").endswith("s") & ~F.col("term").endswith("ss")
              & (F.length("term") > 1))
    candidates = counts.where(plural).select("tag", "term", F.expr("substring(term, 1, length(term) - 1)")
                                             .alias("stem"), "n")
    stems = counts.select("tag", F.col("term").alias("stem"))
    folded = candidates.join(stems, ["tag", "stem"], "left_semi")
    kept = counts.join(folded.select("tag", "term"), ["tag", "term"], "left_anti")
    totals = (kept.unionByName(folded.select("tag", F.col("stem").alias("term"), "n"))
              .groupBy("tag", "term").agg(F.sum("n").alias("n")))
    standard = folded.select("tag", "term", F.col("stem").alias("standard"))
    return totals, standard


def tag_terms(grams: DataFrame) -> DataFrame:
    """Occurrences of each term per tag, plurals folded into their stems."""
    totals, _ = fold_plurals(raw_term_counts(grams))
    return totals.select("tag", "term", F.col("n").cast("long").alias("n"))


def _xlogx(x):
    return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))


def log_likelihood_ratio(n, c1, c2, total):
    """Dunning's G statistic of the 2x2 table (n, c1-n, c2-n, total-c1-c2+n)."""
    n, c1, c2, total = (x.cast("double") for x in (n, c1, c2, total))
    cells = _xlogx(n) + _xlogx(c1 - n) + _xlogx(c2 - n) + _xlogx(total - c1 - c2 + n)
    margins = _xlogx(c1) + _xlogx(total - c1) + _xlogx(c2) + _xlogx(total - c2)
    g = F.lit(2.0) * (cells - margins + _xlogx(total))
    valid = (c1 < total) & (c2 < total) & (total - c1 - c2 + n >= 0)
    return F.when(valid, F.greatest(g, F.lit(0.0))).otherwise(F.lit(0.0))


def tag_collocations(grams: DataFrame, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Adjacent word pairs per tag whose log-likelihood ratio exceeds ``threshold``.

    Returns (tag, bigram, n, llr, w1, w2) where w1 and w2 are the words as
    counted (plurals folded), so callers can discount them.
    """
    totals, standard = fold_plurals(raw_term_counts(grams))
    n_tokens = totals.groupBy("tag").agg(F.sum("n").alias("_N"))
    pairs = pair_counts(grams)
    s1 = standard.select("tag", F.col("term").alias("w1"), F.col("standard").alias("_f1"))
    s2 = standard.select("tag", F.col("term").alias("w2"), F.col("standard").alias("_f2"))
    c1 = totals.select("tag", F.col("term").alias("_k1"), F.col("n").alias("_c1"))
    c2 = totals.select("tag", F.col("term").alias("_k2"), F.col("n").alias("_c2"))
    scored = (pairs.select("tag", F.col("term").alias("w1"), F.col("nxt").alias("w2"), "n")
              .join(s1, ["tag", "w1"], "left").join(s2, ["tag", "w2"], "left")
              .withColumn("_k1", F.coalesce("_f1", "w1")).withColumn("_k2", F.coalesce("_f2", "w2"))
              .join(c1, ["tag", "_k1"]).join(c2, ["tag", "_k2"]).join(n_tokens, "tag"))
    llr = F.round(log_likelihood_ratio(F.col("n"), F.col("_c1"), F.col("_c2"), F.col("_N")), 6)
    return (scored.select("tag", F.concat_ws(" ", "w1", "w2").alias("bigram"),
                          F.col("n").cast("long").alias("n"), llr.alias("llr"),
                          F.col("_k1").alias("w1"), F.col("_k2").alias("w2"))
            .where(F.col("llr") > threshold))


def tag_top_terms(grams: DataFrame, k: int = TOP_TERMS, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """The word-cloud terms of each tag: top ``k`` terms and collocations with weights."""
    totals, _ = fold_plurals(raw_term_counts(grams))
    kept = tag_collocations(grams, threshold)
    discounts = kept.select("tag", F.explode(F.array("w1", "w2")).alias("term"), (-F.col("n")).alias("n"))
    unigrams = (totals.unionByName(discounts).groupBy("tag", "term").agg(F.sum("n").alias("n")))
    terms = unigrams.unionByName(kept.select("tag", F.col("bigram").alias("term"), "n")) \
        .where(F.col("n") > 0)
    order = Window.partitionBy("tag").orderBy(F.desc("n"), "term")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("tag", "term", F.col("n").cast("long").alias("n"),
                      (F.col("n") / F.max("n").over(Window.partitionBy("tag"))).cast("double").alias("weight"),
                      F.col("rank").cast("int").alias("rank"))


def term_trend(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term per year and tag, and its share of that cell's tokens."""
    counts = _by_tag(tokens.where("term_ok"), "year", "term")
    totals = counts.groupBy("year", "tag").agg(F.sum("n").alias("_total"))
    return counts.join(totals, ["year", "tag"]).select(
        "year", "tag", "term", F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("_total")).cast("double").alias("share"))


def tag_tfidf_terms(grams: DataFrame, k: int = TFIDF_TOP_TERMS) -> DataFrame:
    """Terms most characteristic of each tag: term frequency times log inverse tag frequency."""
    counts = raw_term_counts(grams)
    # One row per tag, so numbering the tags over the whole frame is cheap.
    per_tag = counts.groupBy("tag").agg(F.sum("n").alias("_N")) \
        .withColumn("_T", F.count(F.lit(1)).over(Window.partitionBy()))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    scored = (counts.join(per_tag, "tag").join(spread, "term")
              .select("tag", "term", "n",
                      ((F.col("n") / F.col("_N")) * F.log(F.col("_T") / F.col("_df"))).alias("tfidf")))
    order = Window.partitionBy("tag").orderBy(F.desc("tfidf"), "term")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("tag", "term", F.col("n").cast("long").alias("n"),
                    F.col("tfidf").cast("double").alias("tfidf"), F.col("rank").cast("int").alias("rank")))


def heavy_terms(grams: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms of each tag whose count reaches ``support`` times the tag's token count.

    Counts come from the same map-side-combined grouped sum as ``tag_terms``
    (without plural folding), so the reported counts are exact.
    """
    counts = raw_term_counts(grams)
    per_tag = counts.groupBy("tag").agg(F.sum("n").alias("_N"))
    return (counts.join(per_tag, "tag").where(F.col("n") >= F.lit(support) * F.col("_N"))
            .select("tag", "term", F.col("n").cast("long").alias("n_approx")))


def tag_corpus(question_tag_texts: DataFrame, shard_width: int = SHARD_WIDTH) -> DataFrame:
    """All clean question text of a tag, gathered into shards of question ids.

    ``question_tag_texts`` has id, tag and clean_body, one row per question
    and allowed tag row.  A shard holds ids ``shard * shard_width`` up to the
    next multiple, so its size is bounded by the width, not by the tag.
    """
    grouped = (question_tag_texts.withColumn("shard", F.floor(F.col("id") / F.lit(shard_width)).cast("long"))
               .groupBy("tag", "shard")
               .agg(F.count(F.lit(1)).alias("posts"),
                    F.array_sort(F.collect_list(F.struct("id", "clean_body"))).alias("_rows")))
    return grouped.select("tag", "shard", "posts",
                          F.array_join(F.transform("_rows", lambda r: r["clean_body"]), " ").alias("text"))


def most_frequent(grams: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each tag, as written: tag, term, n; ties to the smaller term."""
    order = Window.partitionBy("tag").orderBy(F.desc("n"), "term")
    return (raw_term_counts(grams).withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= k).select("tag", "term", F.col("n").cast("long").alias("n")))
