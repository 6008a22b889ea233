"""The Merkle manifest, against a direct computation on lists."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stackpulse.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """All rows of a tree, from the leaves up."""
    rows = [leaves]
    while len(rows[-1]) > 1:
        rows.append([digest("".join(rows[-1][k:k + 2])) for k in range(0, len(rows[-1]), 2)])
    return rows


def siblings(rows, at):
    found = []
    for row in rows[:-1]:
        found += row[at ^ 1:(at ^ 1) + 1]
        at >>= 1
    return found


def expected(rows):
    """(id, leaf) to (subroot, root, proof digest) for rows of (id, group, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_of([leaf_of(r) for r in groups[g]]) for g in names}
    top = tree_of([trees[g][-1][0] for g in names])
    return {(r[0], leaf_of(r)): (trees[g][-1][0], top[-1][0],
                                 {digest("".join(siblings(trees[g], k) + siblings(top, n)))})
            for n, g in enumerate(names) for k, r in enumerate(groups[g])}


@pytest.mark.parametrize("levels", [1, 2, 3, 10])
def test_manifest_equals_a_direct_computation(spark, levels):
    rng = random.Random(levels)
    rows = [(k * 3, g, f"té{rng.random()}") for g, n in (("en", 37), ("é", 16), ("b", 1), (None, 5), ("", 2))
            for k in range(n)]
    rows += [(None, "en", None), (6, "en", "another text of row 6")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key long, lang string, text string").repartition(5)
    df = df.withColumn("leaf", manifest.row_digest(F.col("key"), F.col("lang"), F.col("text")))
    df = df.withColumn("now", F.when(F.col("key") == 9, F.sha2("text", 256)).otherwise(F.col("leaf")))
    found = manifest.verified(df, "lang", "key", "leaf", "now", levels).collect()
    want = expected(rows)
    assert len(found) == len(rows) and {r.root for r in found} == {next(iter(want.values()))[1]}
    for r in found:
        subroot, root, proofs = want[r.key, r.leaf]
        assert (r.subroot, r.root, r.proof_sha256 in proofs) == (subroot, root, True)
        assert r.verified == (r.folded_root == root) == (r.key != 9)


def test_addresses_keep_small_trees_together():
    for levels in range(12):
        places = manifest.addresses(levels)
        assert sorted(p for row in places for p in row.tolist()) == list(range((2 << levels) - 1))
    # Four levels: the top two first, then each tree of two levels.
    assert [row.tolist() for row in manifest.addresses(3)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_an_empty_dataset_has_no_proofs(spark):
    df = spark.createDataFrame([], "id long, lang string, leaf string")
    built = manifest.build(df, "lang", "id", "leaf")
    assert built.root is None and built.proofs().collect() == []
