"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are runs of the letters a-z and U+00C0 to U+00FF (one byte each in
Latin-1).  Every word's possible deletions and replacements are hashed by
arithmetic on the word's own hash, without building a string, and looked up in
Bloom filters of the vocabulary, one for each word length.  All bits of a word
lie in one 64-bit block, so a look-up reads memory once.  Only edits that a
filter accepts become strings and are joined with the vocabulary, which removes
the filter's errors.  An insertion is a deletion seen from the longer word, and
of a replacement only the side with the smaller letter is tried, so each pair
is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.words import mix

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as frequent as a word its form must be.
FORM_RATIO = 10
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 19
# Words of this length or more share one filter.
LONG = 40
# All filters together: 64 MB at most, whatever the vocabulary.  Beyond some
# 20 million words they accept more edits that the join then removes.
FILTER_BLOCKS = 1 << 23
BITS_PER_WORD = 24
# Edits that are looked up at a time.
EDITS = 1 << 20
# Words whose edits one task looks up: they are few bytes but much work.
TASK_WORDS = 1 << 16

_LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Sets of up to five bits, picked by twelve bits of a hash.
_MASKS = np.zeros(4096, np.uint64)
for _turn in range(1, 6):
    _MASKS |= np.uint64(1) << (mix(np.arange(4096, dtype=np.uint64) * np.uint64(8) + np.uint64(_turn)) & np.uint64(63))


def _count_words(least: int) -> Callable:
    """(text) to (word, n)."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{least},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        send = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in pc.ascii_lower(batch.column("text")):
                if text.is_valid:
                    counts.update(pattern.findall(text.as_py()))
                if len(counts) >= HELD_WORDS:
                    yield send()
                    counts.clear()
        yield send()
    return counted


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of enough letters occurs in all texts; A-Z count as a-z.

    A word is as long a run of letters as there is, so none is cut.  Null and
    empty texts have none; repeated rows count as often as they occur.
    """
    return (docs.select(docs[text_col].alias("text")).mapInArrow(_count_words(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and Latin-1 letters of words of the same length."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in coded])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer(b"".join(coded[r] for r in rows), np.uint8).reshape(len(rows), length)


def _weighted(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the places of a word, and what each letter adds to its word's hash."""
    weights = np.full(letters.shape[1], _BASE)
    np.multiply.accumulate(weights, out=weights)
    return weights, letters * weights


def _block_and_mask(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    found = mix(hashes)
    return (found >> np.uint64(32)) % np.uint64(blocks), _MASKS[found & np.uint64(4095)]


def _filter_rows(blocks: dict[int, int]) -> Callable:
    """(word) to (length, block, mask)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                length = min(letters.shape[1], LONG)
                block, mask = _block_and_mask(_weighted(letters)[1].sum(axis=1, dtype=np.uint64), blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length, np.int32)),
                                                  pa.array(block.view(np.int64)), pa.array(mask.view(np.int64))],
                                                 ["length", "block", "mask"])
    return rows


def length_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length.

    Their common size is bounded by FILTER_BLOCKS, so the driver and every task
    can hold them.
    """
    length = F.least(F.char_length("word"), F.lit(LONG))
    sizes = {r.length: r["count"] for r in words.groupBy(length.alias("length")).count().collect()}
    share = min(BITS_PER_WORD / 64, FILTER_BLOCKS / max(sum(sizes.values()), 1))
    blocks = {k: int(n * share) + 1 for k, n in sizes.items()}
    filled = (words.select("word").mapInArrow(_filter_rows(blocks), "length int, block long, mask long")
              .groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow())
    filters = {k: np.zeros(n, np.uint64) for k, n in blocks.items()}
    lengths, places, masks = (filled.column(c).to_numpy() for c in ("length", "block", "mask"))
    for k, bits in filters.items():
        mine = lengths == k
        bits[places[mine]] = masks[mine].view(np.uint64)
    return filters


def _accepted(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    block, mask = _block_and_mask(hashes, len(bits))
    return bits[block] & mask == mask


def _edits(letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, letters after the edit) of the edits that the filters accept, for words of one length."""
    count, length = letters.shape
    weights, added = _weighted(letters)
    upto = np.cumsum(added, axis=1, dtype=np.uint64)
    whole = upto[:, -1]
    same, shorter = filters[min(length, LONG)], filters.get(min(length - 1, LONG))
    step = EDITS // len(_LETTERS)
    for start in range(0, count * length, step):
        word, place = np.divmod(np.arange(start, min(start + step, count * length)), length)
        old = letters[word, place].astype(np.uint64)
        cell, letter = np.nonzero(old[:, None] < _LETTERS)
        changed = whole[word[cell]] + (_LETTERS[letter] - old[cell]) * weights[place[cell]]
        hit = np.flatnonzero(_accepted(changed, same))
        for part in np.array_split(hit, len(hit) * length // EDITS + 1):
            rows = letters[word[cell[part]]]
            rows[np.arange(len(part)), place[cell[part]]] = _LETTERS[letter[part]]
            yield word[cell[part]], rows
        if shorter is None:
            continue
        # Of a run of equal letters only the first is deleted.
        cell = np.flatnonzero((place == 0) | (letters[word, place - 1] != old))
        w, p = word[cell], place[cell]
        left = upto[w, p] - added[w, p] + (whole[w] - upto[w, p]) * _BACK
        hit = cell[_accepted(left, shorter)]
        for part in np.array_split(hit, len(hit) * length // EDITS + 1):
            rows = letters[word[part]]
            stays = np.arange(length) != place[part][:, None]
            yield word[part], rows[stays].reshape(len(part), length - 1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each pair once: (word, n, near, near_n)."""
    shared = words.sparkSession.sparkContext.broadcast(length_filters(words))

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                for word, edited in _edits(letters, shared.value):
                    text = edited.tobytes().decode("latin-1")
                    size = edited.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(rows[word])) for c in batch.columns),
                         pa.array([text[k:k + size] for k in range(0, len(text), size)], pa.string())],
                        ["word", "n", "near"])

    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    dealt = words.select("word", "n").repartition(words.count() // TASK_WORDS + 1)
    return (dealt.mapInArrow(proposed, "word string, n long, near string").join(other, "near")
            .select("word", "n", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, form) to (word, root): the last form that a word's forms lead to.

    Each round doubles the steps taken.  Every form is more frequent than its
    word by a factor, so a chain has few steps.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = tables.stored(reached.join(further, "root", "left")
                                .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                                "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each frequent enough word of the texts with the form that it is a variant of.

    Returns word, n (occurrences), n_near (words one edit apart), form (the most
    frequent of these, if it is FORM_RATIO times as frequent as the word; of
    equally frequent ones the first in code-point order), form_n, and root (the
    end of the chain of forms; the word itself if it has none).  An empty table
    gives no words.
    """
    words = tables.stored(count_words(docs, text_col).where(F.col("n") >= LEAST_COUNT), "spelling-words")
    pairs = tables.stored(near_words(words), "spelling-pairs")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near")))
    both = (pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))
            .unionByName(words.select("word", "n", F.lit(None).cast("string").alias("near"),
                                      F.lit(None).cast("long").alias("near_n"))))
    found = (both.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
             .withColumn("is_variant", -F.col("best.order") >= FORM_RATIO * F.col("n"))
             .select("word", "n", "n_near", F.when(F.col("is_variant"), F.col("best.near")).alias("form"),
                     F.when(F.col("is_variant"), -F.col("best.order")).alias("form_n")))
    found = tables.stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
