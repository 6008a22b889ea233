"""Tables replaced as a whole: every state is a complete folder, and the newest complete one is current.

A state is written beside the one before it and counts only once its write has
finished, so readers never see half a table and a failed run changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stackpulse.sources.files import children, delete, exists


def version_path(table: str, number: int) -> str:
    return os.path.join(table, f"version={number}")


def newest(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Number of the newest complete state (older than ``before``); None if there is none."""
    numbers = sorted((int(name.split("=")[1]) for name in children(spark, table) if name.startswith("version=")),
                     reverse=True)
    return next((n for n in numbers if (before is None or n < before)
                 and exists(spark, os.path.join(version_path(table, n), "_SUCCESS"))), None)


def read_newest(spark: SparkSession, table: str, schema, before: int | None = None) -> DataFrame:
    """Rows of the newest complete state; no rows if there is none."""
    number = newest(spark, table, before)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, number))


class Writer:
    """Writes new states and drops the ones it wrote itself once two newer ones exist.

    The state before the current one stays, for readers that have begun on it.
    """

    def __init__(self, table: str):
        self.table = table
        self.written: list[int] = []

    def write(self, df: DataFrame, number: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(version_path(self.table, number))
        self.written = [n for n in self.written if n != number] + [number]
        while len(self.written) > 2:
            delete(df.sparkSession, version_path(self.table, self.written.pop(0)))
