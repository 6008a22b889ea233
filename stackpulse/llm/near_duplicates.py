"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document's set holds its distinct runs of five words (A-Z in lower case); a
shorter text is one run.  Two documents are linked if the Jaccard similarity of
their sets reaches the threshold, and links chain into components.

Two permutations make all signature coordinates: the first places each shingle
on a ring of 2**32 places, the second ranks the places, and coordinate k is the
least rank after turning the ring by k steps.  Rows of the signature form
bands, and documents that agree on a band are candidates.  At similarity 0.75,
all 32 bands of 4 rows miss a pair with a probability of 5e-6.

Equal sets collapse into one node first.  In every band bucket each node is
then compared with a few leaders only, which joins a large group of copies
without forming its pairs.  What remains are candidates that lie in different
components by then; a sketch of the signature drops the clearly unlike ones
(a linked pair is lost with a probability of 1e-6) and the rest are compared in
full, so no cap applies to buckets or partners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.words import TextBlock, find_words, mix, text_blocks
from stackpulse.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
ROWS, BANDS = 4, 32
COORDINATES = ROWS * BANDS
# Coordinates that may differ between the four-bit sketches of a linked pair:
# 128 * 0.25 * 15/16 = 30 on average, and five standard deviations more.
SKETCH_DIFFERENCES = 54
_TURN = np.uint32(0x9E3779B1)
# Orders in which a bucket's smallest node is one of its leaders.
_LEADER_ORDERS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F)


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of each row in order, repeats included, and the rows' bounds."""
    words = find_words(block, lower=True)
    h, counts = words.hashes(), words.counts()
    runs = np.zeros(len(h), np.uint64)
    if len(h) >= SHINGLE_WORDS:
        window = runs[:len(h) - SHINGLE_WORDS + 1]
        for k in range(SHINGLE_WORDS):
            window *= np.uint64(0x9E3779B97F4A7C15)
            window += h[k:len(h) - SHINGLE_WORDS + 1 + k]
    whole = np.ones(len(h), bool)
    for k in range(1, SHINGLE_WORDS):
        whole[(words.bounds[1:] - k)[counts >= k]] = False
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        start, end = words.bounds[row], words.bounds[row + 1]
        value = 1
        for x in h[start:end].tolist():
            value = (value * 0xD6E8FEB86659FD93 + x) % (1 << 64)
        runs[start] = value
        whole[start] = True
    found = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    return mix(runs[whole]), np.concatenate([[0], np.cumsum(found)])


def _set_key(distinct: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(distinct.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Circulant MinHash signatures, one column for each start."""
    ring = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((COORDINATES, len(starts)), np.uint32)
    rank, high = np.empty_like(ring), np.empty_like(ring)
    for k in range(COORDINATES):
        np.add(ring, np.uint32(k * int(_TURN) % (1 << 32)), out=rank)
        rank *= np.uint32(0x85EBCA6B)
        np.right_shift(rank, np.uint32(15), out=high)
        rank ^= high
        rank *= np.uint32(0xC2B2AE35)
        np.right_shift(rank, np.uint32(16), out=high)
        rank ^= high
        np.minimum.reduceat(rank, starts, out=out[k])
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row of bands (one column for each document)."""
    rows = signatures.astype(np.uint64).reshape(BANDS, ROWS, -1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(rows.shape[2], np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, as two 64-bit planes for each bit."""
    planes = [np.packbits((signatures >> np.uint32(bit)) & np.uint32(1) == 1, axis=0) for bit in (9, 10, 11, 12)]
    return np.concatenate([np.ascontiguousarray(p.T).view(np.int64) for p in planes], axis=1)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix of longs as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, row_key, text) to the sketch of each text's shingle set."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            shingles, bounds = _shingles(block)
            sizes, keys = np.zeros(block.rows, np.int64), np.zeros(block.rows, np.int64)
            bands = np.zeros((block.rows, BANDS), np.int64)
            sketch = np.zeros((block.rows, 8), np.int64)
            filled = np.flatnonzero(np.diff(bounds))
            for row in filled:
                distinct = np.unique(shingles[bounds[row]:bounds[row + 1]])
                sizes[row], keys[row] = len(distinct), _set_key(distinct)
            if len(filled):
                signatures = _signatures(shingles, bounds[filled])
                bands[filled] = _band_keys(signatures).T
                sketch[filled] = _sketches(signatures)
            rows = slice(block.first, block.first + block.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[rows], batch.column("row_key")[rows], pa.array(sizes), pa.array(keys),
                 _lists(bands), _lists(sketch)],
                ["id", "row_key", "n_shingles", "node", "bands", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (node, shingles): the whole set of distinct shingle hashes."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            shingles, bounds = _shingles(block)
            sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
            if sets:
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets]), lists],
                                                 ["node", "shingles"])


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _similar() -> Column:
    """Whether the full sets set_a and set_b reach the threshold."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return 100 * common.cast("long") >= PERCENT * (F.size("set_a") + F.size("set_b") - common).cast("long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(_similar()).select("a", "b"))


def _sketches_differ(left: str, right: str) -> Column:
    """Number of signature coordinates whose sketches differ."""
    total = None
    for half in (0, 1):
        bits = None
        for plane in range(half, 8, 2):
            x = F.col(left)[plane].bitwiseXOR(F.col(right)[plane])
            bits = x if bits is None else bits.bitwiseOR(x)
        total = F.bit_count(bits) if total is None else total + F.bit_count(bits)
    return total


def _links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that connect every component of linked nodes."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = [(F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order))) for order in _LEADER_ORDERS]
    buckets = (members.groupBy("band").agg(F.count(F.lit(1)).alias("held"), F.array(*leaders).alias("leaders"))
               .where("held > 1"))
    shared = tables.stored(members.join(buckets, "band"), "near-buckets")
    pairs = (shared.select(F.explode("leaders").alias("a"), F.col("node").alias("b")).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = shared.select("node").distinct().join(nodes.select("node", "row_key"), "node").select("row_key")
    sets = tables.stored(
        docs.join(wanted, "row_key", "left_semi").select("text")
        .mapInArrow(_shingle_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "near-sets")
    links = tables.stored(_confirmed(pairs, sets), "near-links")

    parts = connected_components(links)
    labelled = (shared.where("held > 2").select("band", "node").join(parts, "node", "left")
                .select("band", "node", F.coalesce("component", "node").alias("part")))
    mixed = (labelled.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("band"))
    rest = (labelled.join(mixed, "band", "left_semi")
            .join(nodes.select("node", "n_shingles", "bands", "sketch"), "node").join(sets, "node"))
    # Both sides are made the same way, so Spark shuffles them once.
    columns = {"band": "band", "node": "node", "part": "part", "n_shingles": "n_shingles", "bands": "bands",
               "sketch": "sketch", "shingles": "set"}
    a, b = (rest.select(*(F.col(c).alias(f"{name}_{side}") for c, name in columns.items())) for side in "ab")
    # The cheap tests come first; only pairs that pass them are compared in
    # full, once each, and only links leave the join.
    more = a.join(b, (F.col("band_a") == F.col("band_b")) & (F.col("node_a") < F.col("node_b"))
                  & (F.col("part_a") != F.col("part_b"))
                  & (100 * F.least("n_shingles_a", "n_shingles_b") >= PERCENT * F.greatest("n_shingles_a", "n_shingles_b"))
                  & (_sketches_differ("sketch_a", "sketch_b") <= SKETCH_DIFFERENCES)
                  & (F.array_intersect("bands_a", "bands_b")[0] == F.col("band_a")) & _similar())
    return links.unionByName(more.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of near copies that each document belongs to.

    Returns one row for each input row: the id, n_shingles (size of its set),
    component_id (smallest id in its component), kept (whether the id is that
    one) and row_key (a hash of id and text).  A null, empty or blank text has
    an empty set and is linked with nothing.  Rows with a null id take part;
    they are kept only where their component has no other id.  Rows that repeat
    an id are told apart by their text.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = tables.stored(docs.mapInArrow(
        _sketch_texts, f"id {id_type}, row_key long, n_shingles long, node long, bands array<long>, "
                       "sketch array<long>"), "near-sketches")
    filled = sketches.where("n_shingles > 0")
    first = filled.groupBy("node").agg(F.min("id").alias("first_id"))
    nodes = tables.stored(filled.drop("id").dropDuplicates(["node"]).join(first, "node"), "near-nodes")

    components = connected_components(_links(docs, nodes))
    named = (nodes.select("node", "first_id").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    result = (sketches.select("id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
              .join(named, "node", "left")
              .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of near copies, columns unchanged.

    Blank texts are no copies of one another and all stay.  Of rows that repeat
    both the id and the text of the one that is kept, one stays.
    """
    with tables.temporary(docs.sparkSession):
        found = near_duplicates(docs, id_col, text_col).where("kept")
        keep = tables.stored(found.groupBy("row_key").agg(
            ((F.count(F.lit(1)) > 1) & (F.max("n_shingles") > 0)).alias("repeated")), "near-kept", lasting=True)
    rows, column = tables.numbered(docs)
    rows = rows.withColumn("row_key", row_key(column[id_col], column[text_col]))
    once = rows.join(keep.where("not repeated"), "row_key", "left_semi")
    repeated = keep.where("repeated")
    if not repeated.isEmpty():
        once = once.unionByName(rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return once.select(*column.values()).toDF(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(tables.read(spark, folder, "documents"))
