"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/encoded")

Every stage takes all that the one before it kept, and its result is written
to the shared folder before the next one starts, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import mixing, near_duplicates, quality_rules, secrets, subwords, tables


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on form and read like the trusted part of the corpus."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets blanked out and n_chars brought up to date."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the subword ids of their texts."""
    return subwords.encode_texts(docs, subwords.default_model()).drop("decoded")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
