"""Stored tables kept current from a stream: one row per key.

A streaming aggregation in update mode emits, per micro-batch, the new value of
every key it changed.  Each batch merges them into the stored table, as a new
state numbered by the batch.  A batch that is run again after a restart starts
from the state before it, so it never counts twice.  A batch rewrites the table,
whose size is that of the result (cells, authors or questions), not of the posts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.sources.versions import Writer, read_newest


def _same_key(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])


def upsert_writer(table: str, keys: list[str]):
    """A foreachBatch function that replaces the rows of ``table`` whose keys a batch holds."""
    writer = Writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stored = read_newest(batch.sparkSession, table, batch.schema, before=batch_id)
        changed = batch.select(*[F.col(k).alias(f"_{k}") for k in keys])
        kept = stored.join(changed, _same_key(stored, changed, keys), "left_anti")
        writer.write(kept.unionByName(batch), batch_id)
        batch.unpersist()
    return write


def adding_writer(table: str, keys: list[str], partial):
    """A foreachBatch function that adds the sums ``partial(batch)`` returns per key to ``table``."""
    writer = Writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = partial(batch)
        values = [c for c in new.columns if c not in keys]
        stored = read_newest(batch.sparkSession, table, new.schema, before=batch_id)
        total = stored.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
        writer.write(total.select(*keys, *[F.col(c).cast(new.schema[c].dataType).alias(c) for c in values]), batch_id)
    return write
