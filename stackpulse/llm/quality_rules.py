"""Quality rules: hard limits on form, then a log-likelihood ratio of hashed n-grams.

Runs of four bytes are hashed into bins and counted over the whole corpus and
over its trusted part: the texts that keep well clear of every rule on form.
A text's score is the mean log ratio of the two multinomials over its runs, so
length doesn't matter.  Text that looks like the trusted part scores about 0 or
more; text made of runs that trusted texts hardly have scores far below.

The ratios are rounded to integers before they are summed, so a text gets the
same verdict whatever rows it is read with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stackpulse.llm import tables
from stackpulse.llm.text_statistics import text_statistics
from stackpulse.llm.words import TextBlock, per_row, text_blocks

GRAM_BYTES = 4
BIN_BITS = 14
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Mean log ratio (natural logarithm) below which a text is rejected.
MIN_MEAN_RATIO = -0.25
_SCALE = 1 << 20


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each run of bytes, and the bounds of each row's runs."""
    data = block.data.astype(np.uint32)
    n = max(len(data) - GRAM_BYTES + 1, 0)
    runs = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        runs |= data[k:n + k] << np.uint32(8 * k)
    runs ^= runs >> np.uint32(15)
    runs *= np.uint32(0x9E3779B1)
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        last = block.offsets[1:-1] - k
        inside[last[(last >= 0) & (last < n)]] = False
    counts = per_row(inside, np.minimum(block.offsets, n))
    return (runs[inside] >> np.uint32(32 - BIN_BITS)).astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def _fails(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def _trusted(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Texts well clear of the limits: few repeats, symbols, capitals and exclamations."""
    words = stats["n_words"]
    return (~_fails(stats) & (stats["n_dup_lines"] == 0) & (10 * stats["n_repeat_words"] <= words)
            & (100 * stats["n_symbols"] <= words) & (10 * stats["n_upper"] <= stats["n_letters"])
            & (20 * stats["n_shouts"] <= words))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, trusted = np.zeros(1 << BIN_BITS, np.int64), np.zeros(1 << BIN_BITS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            bins, bounds = _grams(block)
            every += np.bincount(bins, minlength=1 << BIN_BITS)
            chosen = np.repeat(_trusted(text_statistics(block)), np.diff(bounds))
            trusted += np.bincount(bins[chosen], minlength=1 << BIN_BITS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(1 << BIN_BITS)), pa.array(every), pa.array(trusted)], ["bin", "every", "trusted"])


def gram_ratios(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Scaled log ratio of each bin's share in trusted texts to its share in all.

    All texts are counted.  The driver gets one row for each of the 2**14 bins.
    Without any trusted text all ratios are 0.
    """
    counted = (docs.select(docs[text_col].alias("text"))
               .mapInArrow(_count_grams, "bin long, every long, trusted long")
               .groupBy("bin").sum("every", "trusted").collect())
    every, trusted = np.ones(1 << BIN_BITS), np.ones(1 << BIN_BITS)
    for row in counted:
        every[row[0]] += row[1]
        trusted[row[0]] += row[2]
    if trusted.sum() == len(trusted):
        return np.zeros(1 << BIN_BITS, np.int64)
    return np.rint(_SCALE * (np.log(trusted / trusted.sum()) - np.log(every / every.sum()))).astype(np.int64)


def _judge(block: TextBlock, ratios: np.ndarray) -> dict[str, np.ndarray]:
    stats = text_statistics(block)
    bins, bounds = _grams(block)
    sums = per_row(ratios[bins], bounds)
    stats["mean_ratio"] = sums / np.maximum(np.diff(bounds), 1) / _SCALE
    stats["base_failed"] = _fails(stats)
    stats["kept"] = ~stats["base_failed"] & (stats["mean_ratio"] >= MIN_MEAN_RATIO)
    return stats


_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, score and verdict for each document.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of the words in
    repeated windows), kept and mean_ratio.  A null text counts as empty and
    fails; a null id stays null; repeated rows get a row each; other columns
    are ignored.
    """
    ratios = gram_ratios(docs, text_col)
    names = [*_LONGS, "base_failed", "kept", "mean_ratio"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = _judge(block, ratios)
                ids = batch.column("id")[block.first:block.first + block.rows]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[n]) for n in names)], ["id", *names])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"id {kind}, {', '.join(f'{n} long' for n in _LONGS)}, "
                                   "base_failed boolean, kept boolean, mean_ratio double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    ratios = gram_ratios(docs, text_col)
    position = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_judge(block, ratios)["kept"] for block in text_blocks(batch.column(position))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return tables.map_batches(docs, passing)


def corpus_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return judge_quality(tables.read(spark, folder, "documents"))
