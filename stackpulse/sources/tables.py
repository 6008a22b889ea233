"""Fixed schemas of the post tables and a loader for a folder of them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stackpulse.sources.files import exists, size_and_files

QUESTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("closed_date", T.TimestampType()),
    T.StructField("score", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
])

ANSWERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("body", T.StringType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

# Questions and answers in one table; a question has no parent_id, an answer no tags.
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("score", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

STOP_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
])

SCHEMAS = {
    "questions": QUESTIONS_SCHEMA,
    "answers": ANSWERS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _bytes(text: str) -> int:
    """Parse a byte size such as '134217728', '128m' or '128MB'."""
    text = text.strip().lower().removesuffix("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def spread_small(df: DataFrame, path: str) -> DataFrame:
    """Spread a table that the scan would read in too few tasks.

    A table smaller than one scan split per core is read by a handful of
    tasks (one per file or row group), which leaves most cores idle during
    the text work downstream.  Such a table is small by definition, so a
    round-robin repartition over all cores costs little.  A large table is
    already split by the scan and is left as it is.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size, files = size_and_files(spark, path)
    if files < cores and size < _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")) * cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read one stored table with its fixed schema (no inference).

    The table is ``<name>.parquet``, or else a header CSV file or folder such as
    ``Questions.csv`` (see ``sources.csv``).  Raises if the folder has neither.
    """
    path = table_path(folder, name)
    if exists(spark, path):
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    else:
        from stackpulse.sources.csv import find_csv_table, read_csv_table
        path = find_csv_table(spark, folder, name)
        if path is None:
            raise FileNotFoundError(f"{folder} has no table {name}, as Parquet or CSV")
        df = read_csv_table(spark, path, name)
    return spread_small(df, path) if spread else df


@dataclass(frozen=True)
class PostTables:
    """The raw tables of one dump, read lazily; a word list that the dump lacks is None."""

    questions: DataFrame
    answers: DataFrame
    tags: DataFrame
    lexicon: DataFrame | None = None
    stop_terms: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PostTables":
        """Read questions, answers and tags, plus the lexicon and stop words when present."""
        words = {}
        for name in ("lexicon", "stop_terms"):
            try:
                words[name] = read_table(spark, folder, name)
            except FileNotFoundError:
                pass
        return cls(
            questions=read_table(spark, folder, "questions", spread=True),
            answers=read_table(spark, folder, "answers", spread=True),
            tags=read_table(spark, folder, "tags"),
            **words,
        )
