"""Ingest raw dumps into clean typed tables, with a quarantine for bad rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that must be present for a row to be usable, per table.
REQUIRED = {
    "questions": ("id", "creation_date"),
    "answers": ("id", "creation_date", "parent_id"),
    "tags": ("id", "tag"),
}


def _reason(required) -> F.Column:
    expr = None
    for col in required:
        cond = F.col(col).isNull()
        label = F.lit(f"null_{col}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def ingest_tables(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Deduplicate, validate and store each table below ``out``.

    Exact repeated rows are reduced to one copy (counted, not quarantined).
    A remaining row missing a required value goes to ``out/quarantine/<table>``
    with the reason; the rest is stored unchanged in ``out/<table>``.  Writes
    overwrite, so running again on the same input gives the same tables.
    Returns one row of counts per table, read back from what was stored.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for name, df in tables.items():
        flagged = df.withColumn("_reason", _reason(REQUIRED[name]))
        clean_path = os.path.join(out, name)
        bad_path = os.path.join(out, "quarantine", name)
        # Copies share their reason, so each part is freed of its own repeats.
        flagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates() \
            .write.mode("overwrite").parquet(clean_path)
        flagged.where(F.col("_reason").isNotNull()) \
            .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *df.columns).dropDuplicates() \
            .write.mode("overwrite").parquet(bad_path)
        read = df.count()
        kept = spark.read.parquet(clean_path).count()
        quarantined = spark.read.parquet(bad_path).count()
        results.append((name, read, kept, quarantined, read - kept - quarantined))
    return spark.createDataFrame(
        results, "table_name string, rows_read long, rows_kept long, rows_quarantined long, repeats_dropped long")
