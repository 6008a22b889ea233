"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stackpulse.session import new_output_dir
from stackpulse.sources.files import delete

# Folders written by ``stored`` inside each open block of ``temporary``.
_temporary: list[list[str]] = []


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are stored inside this block, except lasting ones, when it ends."""
    paths: list[str] = []
    _temporary.append(paths)
    try:
        yield
    finally:
        _temporary.remove(paths)
        for path in paths:
            delete(spark, path)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: what reads the table later doesn't repeat the work
    behind it, and a lost executor loses none of it.
    """
    path = new_output_dir(df.sparkSession, name)
    if _temporary and not lasting:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns named c0, c1, ..., which clash with nothing, and the new name of each."""
    column = {name: f"c{k}" for k, name in enumerate(df.columns)}
    return df.toDF(*column.values()), column


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                added: tuple[T.StructField, ...] = ()) -> DataFrame:
    """``mapInArrow`` for functions that keep all columns, whatever their names, and add some at the end.

    The batches name their columns c0, c1, ... in the order of ``df`` and ``added``.
    """
    fields = [*df.schema, *added]
    schema = T.StructType([T.StructField(f"c{k}", f.dataType) for k, f in enumerate(fields)])
    return numbered(df)[0].mapInArrow(function, schema).toDF(*(f.name for f in fields))
