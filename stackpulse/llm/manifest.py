"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows form one tree for each group (in the order of their ids), and the roots of
these trees form one more.  A node is the digest of its one or two children, as
hex text.  Trees are stored as aligned subtrees of 1,024 leaves, whose roots
are the leaves of the subtrees above, so each task builds or reads one small
subtree and no path is walked row by row through a table.

Within a subtree, nodes lie in van Emde Boas order: the upper half of the
levels first, then each tree of the lower half, both again in this order.  A
node's address follows from its number by arithmetic, and the nodes of a path
lie close together whatever the size of a cache line or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stackpulse.llm import tables

# Levels of digests above the leaves of a stored subtree.
SUBTREE_LEVELS = 10
_BLOCK = "tree string, block long, height int, held int, nodes binary"
_PATH = (T.StructField("before", T.ArrayType(T.StringType())), T.StructField("after", T.ArrayType(T.StringType())))


def row_digest(*columns: Column) -> Column:
    """SHA-256, as lowercase hex, of the columns' texts, each led by its length in bytes; '-' stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Addresses of the nodes at each depth of a complete tree with some levels below its root."""
    splits = {}

    def split(depth: int, rows: int) -> None:
        if rows > 1:
            low = rows // 2
            top = rows - low
            splits[depth + top] = depth, (1 << top) - 1, (1 << low) - 1
            split(depth, top)
            split(depth + top, low)

    split(0, levels + 1)
    found = [np.zeros(1, np.int64)]
    for depth in range(1, levels + 1):
        above, top_size, low_size = splits[depth]
        node = np.arange(1 << depth, 2 << depth)
        found.append(found[above][(node >> (depth - above)) - (1 << above)] + top_size + (node & top_size) * low_size)
    return found


def _pack(size: int) -> Callable:
    """The leaves of one subtree to the subtree."""
    def pack(keys: tuple, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("rank")
        height = entries.column("height")[0].as_py()
        levels = min(height, size)
        nodes = np.zeros(((2 << levels) - 1, 32), np.uint8)
        row = [d.encode() for d in entries.column("digest").to_pylist()]
        for at in reversed(addresses(levels)):
            nodes[at[:len(row)]] = np.frombuffer(bytes.fromhex(b"".join(row).decode()), np.uint8).reshape(-1, 32)
            row = [hashlib.sha256(b"".join(row[k:k + 2])).hexdigest().encode() for k in range(0, len(row), 2)]
        return pa.table({"tree": [keys[0].as_py()], "block": [keys[1].as_py()], "height": pa.array([height], pa.int32()),
                         "held": pa.array([len(entries)], pa.int32()), "nodes": pa.array([nodes.tobytes()], pa.binary())})
    return pack


def _paths(block: dict, leaves: np.ndarray, size: int) -> list[pa.Array]:
    """For leaves of a subtree, the digests before and after each node on the way to the tree's root; '' for none."""
    levels = min(block["height"], size)
    places = addresses(levels)
    count = (2 << levels) - 1
    digests = pa.StringArray.from_buffers(
        count + 1, pa.py_buffer((np.minimum(np.arange(count + 2), count) * 64).astype(np.int32)),
        pa.py_buffer(block["nodes"].hex().encode()))
    siblings = np.full((2, len(leaves), levels), count)
    for up in range(levels):
        node, held = leaves >> up, -(-block["held"] >> up)
        beside = node ^ 1
        there = np.flatnonzero(beside < held)
        siblings[(beside > node).astype(int)[there], there, up] = places[levels - up][beside[there]]
    paths = []
    for side, name in enumerate(("before", "after")):
        above = np.broadcast_to(np.arange(len(block[name])) + count + 1, (len(leaves), len(block[name])))
        every = pa.concat_arrays([digests, pa.array(block[name], pa.string())])
        at = np.concatenate([siblings[side], above], axis=1)
        offsets = (np.arange(len(leaves) + 1) * at.shape[1]).astype(np.int32)
        paths.append(pa.ListArray.from_arrays(pa.array(offsets), every.take(pa.array(at.ravel()))))
    return paths


def _open_subtrees(size: int) -> Callable:
    """Subtrees with the path above them to (tree, block, before, after) of the subtrees below."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                leaves = np.arange(block["held"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * len(leaves)), pa.array(leaves + (block["block"] << size)),
                     *_paths(block, leaves, size)], ["tree", "block", "before", "after"])
    return opened


def _attach(size: int) -> Callable:
    """The rows of one subtree with their paths."""
    def attach(entries: pa.Table, blocks: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        leaves = entries.column("rank").to_numpy() & ((1 << size) - 1)
        before, after = _paths(block, leaves, size)
        return pa.table({"row": entries.column("row"), "digest": entries.column("digest"),
                         "subroot": [block["subroot"]] * len(leaves), "before": before, "after": after})
    return attach


@dataclass(frozen=True)
class Forest:
    """Trees over ranked leaves: (tree, rank, height, digest, row), and their subtrees from the lowest level up."""

    leaves: DataFrame
    levels: list[DataFrame]
    subtree: int

    def roots(self) -> DataFrame:
        """The root of each tree."""
        found = None
        for blocks in self.levels:
            ended = (blocks.where(F.col("height") <= self.subtree)
                     .select("tree", F.lower(F.hex(F.substring("nodes", 1, 32))).alias("digest")))
            found = ended if found is None else found.unionByName(ended)
        return found

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf with its tree's root and the digests beside its way up.

        ``above`` has (tree, subroot, before, after): how the path goes on from each tree's root.
        """
        reached = None
        for level, blocks in reversed(list(enumerate(self.levels))):
            here = blocks.where(F.col("height") <= self.subtree).join(above.drop("subroot"), "tree")
            if reached is not None:
                here = here.unionByName(blocks.join(reached, ["tree", "block"]).select(*here.columns))
            if level:
                reached = here.mapInArrow(_open_subtrees(self.subtree), T.StructType(
                    [T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()), *_PATH]))
        here = here.join(above.select("tree", "subroot"), "tree")
        schema = T.StructType([self.leaves.schema["row"], *(T.StructField(c, T.StringType()) for c in ("digest", "subroot")),
                               *_PATH])
        return (self.leaves.groupBy("tree", _block(self.subtree)).cogroup(here.groupBy("tree", "block"))
                .applyInArrow(_attach(self.subtree), schema))


def _block(size: int) -> Column:
    return F.shiftright("rank", size).alias("block")


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """(tree, digest, row, ...) with each row's rank in its tree and the tree's height.

    Rows are sorted over all tasks; a row's rank is its place in its task's run of
    the tree and the sizes of the runs before.
    """
    placed = tables.stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                           .withColumn("place", F.monotonically_increasing_id())
                           .withColumn("part", F.shiftright("place", 33)), "manifest-order")
    tree = Window.partitionBy("tree")
    runs = (placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("held"))
            .withColumn("before", F.sum("held").over(tree.orderBy("part")) - F.col("held"))
            .withColumn("height", F.length(F.bin(F.sum("held").over(tree) - 1)).cast("int"))
            .withColumn("height", F.when(F.sum("held").over(tree) == 1, 0).otherwise(F.col("height"))))
    return placed.join(runs, ["tree", "part"]).select(
        "tree", (F.col("place") - F.col("start") + F.col("before")).alias("rank"), "height", "digest", "row")


def _grow(leaves: DataFrame, size: int) -> Forest:
    levels, entries = [], leaves.drop("row")
    while not levels or not entries.isEmpty():
        blocks = tables.stored(entries.groupBy("tree", _block(size)).applyInArrow(_pack(size), _BLOCK), "manifest-trees")
        levels.append(blocks)
        entries = blocks.where(F.col("height") > size).select(
            "tree", F.col("block").alias("rank"), (F.col("height") - size).alias("height"),
            F.lower(F.hex(F.substring("nodes", 1, 32))).alias("digest"))
    return Forest(leaves, levels, size)


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, the tree of their roots, and its root (null for an empty dataset)."""

    groups: Forest
    top: Forest
    root: str | None

    def proofs(self) -> DataFrame:
        """Each row that the manifest was built from, as ``row``, with its proof.

        Adds digest (the row's leaf), subroot (its group's root), root, and
        before and after: for each level, the digest that stands before or after
        the row's own node, '' if there is none.
        """
        none = F.array().cast("array<string>")
        above = self.top.paths(self.top.roots().select("tree", F.col("digest").alias("subroot"), none.alias("before"),
                                                       none.alias("after")))
        above = tables.stored(above.select("row.tree", F.col("digest").alias("subroot"), "before", "after"),
                              "manifest-groups")
        return self.groups.paths(above).withColumn("root", F.lit(self.root).cast("string"))


def build(rows: DataFrame, group_col: str, id_col: str, leaf_col: str, subtree: int = SUBTREE_LEVELS) -> Manifest:
    """Build the manifest of rows whose digests are in ``leaf_col`` and write it to the shared folder.

    Groups are ordered by their UTF-8 bytes, a null group first; rows by id,
    null ids first.  Rows that repeat an id are all leaves, in the order of
    their digests.  All columns stay with their row.
    """
    named = rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("row"),
        F.monotonically_increasing_id().alias("number"))
    groups = _grow(_ranked(tables.stored(named, "manifest-rows"), "id", "digest", "number"), subtree)
    roots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                                  F.struct("tree").alias("row"))
    top = _grow(_ranked(tables.stored(roots, "manifest-roots"), "name"), subtree)
    root = top.roots().first()
    return Manifest(groups, top, root.digest if root else None)


def folded(leaf: str, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), F.col(leaf),
                       lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def verified(rows: DataFrame, group_col: str, id_col: str, leaf_col: str, now_col: str,
             subtree: int = SUBTREE_LEVELS) -> DataFrame:
    """Check each row's present digest against the manifest of the digests in ``leaf_col``.

    Returns the id, leaf, subroot, root, proof_sha256 (digest of the proof's
    digests, from the leaf up), folded_root (what ``now_col`` and the proof lead
    to) and verified (whether that is the root).
    """
    proofs = build(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"),
                               F.col(now_col).alias("now")), "group", "id", "leaf", subtree).proofs()
    beside = F.zip_with("before", "after", lambda a, b: F.concat(a, b))
    return (proofs.withColumn("now", F.col("row.now")).withColumn("folded_root", folded("now"))
            .select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root",
                    F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
