"""Header CSV dumps: fixed-schema readers and a writer that round-trips.

CSV is the exchange format of the raw dumps.  Readers never infer types: each
table has a fixed schema, and a value that does not parse for its column
becomes null (only that field).  Quoted fields may hold commas, doubled
quotes and newlines; a large file is still read by many tasks (see
``records``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackpulse.sources.files import children, exists
from stackpulse.sources.records import read_records
from stackpulse.sources.tables import SCHEMAS

POST_TABLES = ("questions", "answers", "tags")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
STACKED_COLUMNS = ("id", "owner_user_id", "creation_date", "closed_date", "parent_id", "score",
                   "title", "body", "tag")


# Stands for a quoted empty field while parsing.  Spark's reader would
# otherwise turn "" into null when null is written as an empty field; the
# marker is mapped back to the empty string after parsing.
EMPTY_MARK = "\ue000\ue001empty\ue001\ue000"


# An ISO-8601 time to the second, with or without a fraction and an offset.
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)?$"


def _plain(name: str) -> str:
    """A column or table name without case and underscores, so OwnerUserId equals owner_user_id."""
    return name.replace("_", "").lower()


def find_csv_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """The CSV file or folder of a table below ``folder``, such as Questions.csv or questions."""
    for child in sorted(children(spark, folder)):
        if _plain(child.removesuffix(".csv")) == _plain(name) and not child.endswith(".parquet"):
            return os.path.join(folder, child)
    return None


def _typed(value: Column, kind: T.DataType) -> Column:
    """The field's text as its column's type; null if it isn't such a value."""
    if isinstance(kind, T.StringType):
        return F.when(value != EMPTY_MARK, value).when(value == EMPTY_MARK, F.lit(""))
    if isinstance(kind, T.TimestampType):
        zoned = F.when(value.rlike(r"(Z|[+-]\d\d:?\d\d)$"), value).otherwise(F.concat(value, F.lit("Z")))
        return F.when(value.rlike(ISO_TIME), zoned).try_cast(kind)
    if isinstance(kind, T.LongType):
        return F.when(value.rlike(r"^[+-]?\d+$"), value).try_cast(kind)
    return value.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, name: str, encoding: str = "UTF-8",
                   null_value: str = "") -> DataFrame:
    """Read one header CSV folder or file with the table's fixed schema.

    Columns are found by their header names in any order and spelling of the
    case; one that the file lacks is null, and others are ignored.  Times
    without an offset are UTC.  Files in an encoding that doesn't write line
    breaks and quotes as ASCII does, such as UTF-16, are read by one task each.
    """
    options = {"quote": '"', "escape": '"', "encoding": encoding, "nullValue": null_value, "emptyValue": EMPTY_MARK,
               "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw = spark.read.options(header="true", **options).csv(path)
    if '"\n'.encode(encoding) == b'"\n' and raw.columns:
        record = F.col("record").cast("string") if encoding.upper() in ("UTF-8", "UTF8") else F.decode("record", encoding)
        fields = ", ".join(f"c{k} string" for k in range(len(raw.columns)))
        parsed = read_records(spark, path).select(F.from_csv(record, fields, options).alias("fields"))
        raw = parsed.select("fields.*").toDF(*raw.columns)
    found = {_plain(column): column for column in raw.columns}
    return raw.select(*[
        (_typed(F.col(f"`{found[_plain(f.name)]}`"), f.dataType) if _plain(f.name) in found
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in SCHEMAS[name].fields])


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack question, answer and tag rows with a table_name column; missing columns are null."""
    from stackpulse.sources.tables import SCHEMAS as schemas
    parts = []
    for name, df in tables.items():
        fields = {f.name: f.dataType for f in schemas["questions"].fields + schemas["answers"].fields
                  + schemas["tags"].fields}
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(fields[c]).alias(c) for c in STACKED_COLUMNS]
        parts.append(df.select(F.lit(name).alias("table_name"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_dump(spark: SparkSession, folder: str, encoding: str = "UTF-8",
                  null_value: str = "") -> DataFrame:
    """Read the three header CSV tables of a dump folder, stacked with table_name."""
    paths = {name: find_csv_table(spark, folder, name) for name in POST_TABLES}
    if missing := [name for name, path in paths.items() if path is None]:
        raise FileNotFoundError(f"{folder} has no CSV table {', '.join(missing)}")
    return stack_tables({name: read_csv_table(spark, path, name, encoding, null_value)
                         for name, path in paths.items()})


def read_latin1_dump(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a dump exported in a single-byte encoding with 'NA' for null."""
    return read_csv_dump(spark, folder, encoding=encoding, null_value="NA")


def write_csv_table(df: DataFrame, path: str, encoding: str = "UTF-8", null_value: str = "",
                    mode: str = "ignore") -> None:
    """Write header CSV that reads back unchanged: quotes doubled, spaces kept, null distinct from ''."""
    (df.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("encoding", encoding)
     .option("nullValue", null_value)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def write_csv_dump(tables: dict[str, DataFrame], folder: str, encoding: str = "UTF-8",
                   null_value: str = "") -> bool:
    """Write each table as a header CSV folder below ``folder``.

    Nothing is written if ``folder`` already exists; returns whether it wrote.
    """
    spark = next(iter(tables.values())).sparkSession
    if exists(spark, folder):
        return False
    for name, df in tables.items():
        write_csv_table(df, os.path.join(folder, name), encoding, null_value)
    return True


def _text_digests(df: DataFrame) -> DataFrame:
    """``df`` with each text replaced by its SHA-256 digest, so that comparing rows moves no long texts."""
    return df.select(*[(F.unhex(F.sha2(f.name, 256)) if isinstance(f.dataType, T.StringType) else F.col(f.name))
                       .alias(f.name) for f in df.schema.fields])


def _multiset_equal(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows, each equally often; reads each side once."""
    sides = (_text_digests(left).withColumn("_side", F.lit(1))
             .union(_text_digests(right).withColumn("_side", F.lit(-1))))
    return sides.groupBy(*left.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0").isEmpty()


def csv_round_trip(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the tables as CSV (unless the folder exists), read them back and compare.

    One row per table: table_name, rows read back, and whether the rows read
    back with the table's schema equal the input rows as a multiset.
    """
    spark = next(iter(tables.values())).sparkSession
    write_csv_dump(tables, folder)
    results = []
    for name, df in tables.items():
        back = read_csv_table(spark, os.path.join(folder, name), name)
        equal = _multiset_equal(df.select(*back.columns), back)
        # Equal tables have equally many rows, and the input is cheaper to count than CSV, which must be parsed.
        results.append((name, (df if equal else back).count(), equal))
    return spark.createDataFrame(results, "table_name string, rows long, round_trip boolean")
