"""Mixing sources to target weights by repeating documents.

Each source gets a target size, and its documents are repeated at the rate
target / size: the whole part of the rate as plain copies, and the fraction as
the probability of one more.  That draw is a hash of the row and a seed, so a
rerun takes the same documents on any cluster.  In a source of few or very
uneven documents a single draw can miss the target by far, so each source uses
the one of several seeds that comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackpulse.llm import tables
from stackpulse.session import broadcast_if_small

WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MAX_RATE = 2
SEED = 20240601
SEEDS = 32
# Columns that the mix adds to its input.
ADDED = ("size", "source_size", "target", "copies")


def n_words(text: str) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                   max_rate: int = MAX_RATE) -> DataFrame:
    """Target size of each (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn.  All
    targets together are ``share_percent`` of all sizes.  No target exceeds
    ``max_rate`` times its source's size; what a source can't take is shared by
    the others by weight.  So each target is the smaller of its limit and one
    common level times its weight, and the level rises until all is shared.
    """
    schema = T.StructType([*sources.schema, T.StructField("weight", T.LongType())])
    ranked = (sources.sort(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
              .map(lambda x: (*x[0], weights[x[1] % len(weights)])).toDF(schema))
    ranked = tables.stored(ranked.withColumn("limit", max_rate * F.col("source_size")), "source-weights")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share_percent / 100
    level = 0.0
    while True:
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        taken, weight = ranked.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0)) / weight if weight else level
        if higher <= level:
            break
        level = higher
    return ranked.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _copies(row_hash: str, seed: Column) -> Column:
    """Copies of a row: the whole part of its source's rate, and one more with the fraction as its probability."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(seed, row_hash), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _closest_seeds(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the seed, of ``SEEDS`` in a row, whose draws take the words nearest to each target."""
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(broadcast_if_small(targets), same).select(targets["*"], "size", "row_hash")
    seeds = range(seed, seed + SEEDS)
    taken = rows.groupBy(*targets.columns).agg(
        *(F.sum(F.col("size") * _copies("row_hash", F.lit(s))).alias(f"taken{s}") for s in seeds))
    misses = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{s}") - F.col("target")), F.lit(s).alias("seed"))
                                   for s in seeds)))
    return taken.select(*targets.columns, misses["seed"].alias("seed"))


def _with_copies(docs: DataFrame, seed: int, text_col: str, source_col: str) -> DataFrame:
    """The rows with their columns numbered c0, c1, ..., so that no name clashes, and ``ADDED`` after them."""
    rows, column = tables.numbered(docs)
    source = column[source_col]
    ids = [c for c, kind in rows.dtypes if kind in ("bigint", "int", "string")]
    rows = rows.withColumn("size", n_words(column[text_col])).withColumn("row_hash", F.xxhash64(*ids))
    sizes = tables.stored(rows.select(F.col(source).alias("source"), "size", "row_hash"), "document-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    seeds = tables.stored(_closest_seeds(sizes, targets, seed), "source-seeds")
    joined = rows.join(broadcast_if_small(seeds), F.col(source).eqNullSafe(F.col("source")))
    return joined.withColumn("copies", _copies("row_hash", F.col("seed"))).drop("source", "seed", "row_hash")


def mix(docs: DataFrame, seed: int = SEED, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document with its number of copies in the mix.

    Adds size (words), source_size, target and copies (0 to 2) to the input's
    columns, which give way where names clash.  A null source is a source of
    its own; a null or blank text has size 0 and goes along at its source's
    rate; rows that repeat are drawn alike.  Sources without words have target
    0 and rate 0.
    """
    kept = [F.col(f"c{k}").alias(name) for k, name in enumerate(docs.columns) if name not in ADDED]
    return _with_copies(docs, seed, text_col, source_col).select(*kept, *ADDED)


def mixed(docs: DataFrame, seed: int = SEED, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, with the input's columns as they were."""
    rows = _with_copies(docs, seed, text_col, source_col).where("copies > 0")
    rows = rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return rows.select(*(f"c{k}" for k in range(len(docs.columns)))).toDF(*docs.columns)


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table."""
    return mix(tables.read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
