"""Test passages found in documents through a positional inverted index.

The index keeps, for every stretch of about a million words of the corpus, the
ascending positions of each word in it.  A test item is cut into windows of
consecutive words.  Only the lists of words that windows hold leave the index.
A window's rarest word brings it to the stretches where it can occur at all;
there, the lists are intersected from the rarest word on, each shifted by the
word's place in the window.  What is left are exact occurrences.  The same
lists, read outwards from the rarest word, give the places where the words
stand in order but with others between them.

Words hold digits, letters and all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.words import Words, find_words, text_blocks

WINDOW_WORDS = 10
# Words that the longest proximity match spans.
NEAR_WORDS = 15
# Words of a stretch; a longer text is a stretch of its own.
STRETCH_WORDS = 1 << 20
# Places that are looked at at a time.
PLACES = 1 << 21

MEMBERS = np.zeros(256, bool)
MEMBERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _postings(stretch: int, hashes: np.ndarray) -> pa.RecordBatch:
    """A row with the positions of each distinct word."""
    order = np.argsort(hashes, kind="stable")
    terms = hashes[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
    offsets = np.append(starts, len(terms)).astype(np.int32) * 4
    data = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets),
                                                            pa.py_buffer(order.astype("<i4"))])
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), stretch)), pa.array(terms[starts].view(np.int64)),
                                       data], ["stretch", "term", "positions"])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to one row for each text (its first position and number of words) and for each word's positions."""
    stretch = TaskContext.get().partitionId() << 32
    for batch in batches:
        held, first, size = [], 0, 0
        for block in text_blocks(batch.column("text")):
            words = find_words(block, True, MEMBERS)
            held.append((words.hashes(), words.counts()))
            size += len(held[-1][0])
            end = block.first + block.rows
            if size >= STRETCH_WORDS or end == len(batch):
                hashes, counts = map(np.concatenate, zip(*held))
                rows = batch.column("id")[first:end]
                starts = np.cumsum(counts) - counts
                texts = pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), stretch)), rows, pa.array(starts), pa.array(counts)],
                    ["stretch", "id", "first", "n_words"])
                found = _postings(stretch, hashes)
                for part in (texts, found):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c) if c in part.schema.names else pa.nulls(len(part), kind)
                         for c, kind in (("stretch", pa.int64()), ("id", rows.type), ("first", pa.int64()),
                                         ("n_words", pa.int64()), ("term", pa.int64()), ("positions", pa.binary()))],
                        ["stretch", "id", "first", "n_words", "term", "positions"])
                held, first, size, stretch = [], end, 0, stretch + 1


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all texts to the shared folder.

    Rows with a ``term`` hold its ascending ``positions`` in a stretch, as
    32-bit integers; the others hold the ``first`` position and the number of
    words of one text.  Null and blank texts have no words.  Repeated rows and
    null ids are texts like any other.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return tables.stored(rows.mapInArrow(
        _index_batches, f"stretch long, id {kind}, first long, n_words long, term long, positions binary"), "word-index")


def _windows_of(words: Words, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and words of each window; a shorter text is one."""
    hashes = words.hashes().view(np.int64)
    for row, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        for at in range(start, max(end - size, start) + 1) if end > start else ():
            yield row, hashes[at:min(at + size, end)]


def _cut_windows(size: int) -> Callable:
    """(item, text) to (item, terms)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = list(_windows_of(find_words(block, True, MEMBERS), size))
                if found:
                    rows = pa.array([block.first + row for row, _ in found])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item").take(rows), pa.array([terms for _, terms in found], pa.list_(pa.int64()))],
                        ["item", "terms"])
    return cut


class _Lists:
    """The position lists of one stretch, joined into one ascending array of (word, position)."""

    def __init__(self, terms: np.ndarray, lists: list[bytes]):
        order = np.argsort(terms)
        self._terms = terms[order]
        positions = [np.frombuffer(lists[k], "<i4") for k in order]
        self.sizes = np.array([len(p) for p in positions] + [0], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._places = np.concatenate([(k << 32) + p.astype(np.int64) for k, p in enumerate(positions)]
                                      or [np.zeros(0, np.int64)])

    def ranks(self, terms: np.ndarray) -> np.ndarray:
        """The list of each word; the last, empty one for words that the stretch lacks."""
        at = np.searchsorted(self._terms, terms)
        known = at < len(self._terms)
        known[known] = self._terms[at[known]] == terms[known]
        return np.where(known, at, len(self._terms))

    def all_of(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every position in the lists, and which of ``ranks`` it belongs to."""
        sizes = self.sizes[ranks]
        owner = np.repeat(np.arange(len(ranks)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self._starts[ranks], sizes)
        return self._places[at] & 0xFFFFFFFF, owner

    def holds(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        wanted = (ranks << 32) + positions
        at = np.minimum(np.searchsorted(self._places, wanted), len(self._places) - 1)
        return (positions >= 0) & (self._places[at] == wanted)

    def next_to(self, ranks: np.ndarray, positions: np.ndarray, step: int) -> np.ndarray:
        """The closest position in the list after (step 1) or before (-1) the given one; -1 if there is none."""
        wanted = (ranks << 32) + positions
        at = np.searchsorted(self._places, wanted, "right") if step > 0 else np.searchsorted(self._places, wanted) - 1
        inside = (at >= 0) & (at < len(self._places))
        found = self._places[np.where(inside, at, 0)]
        return np.where(inside & (found >> 32 == ranks), found & 0xFFFFFFFF, -1)


def _exact(lists: _Lists, ranks: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(window, first position) of exact occurrences of windows of one length."""
    order = np.argsort(lists.sizes[ranks], axis=1, kind="stable")
    rarest = np.take_along_axis(ranks, order[:, :1], 1)[:, 0]
    for part in _parts(lists.sizes[rarest]):
        positions, window = lists.all_of(rarest[part])
        window += part.start
        starts = positions - order[window, 0]
        for k in range(1, length):
            place = order[window, k]
            left = lists.holds(ranks[window, place], starts + place) & (starts >= 0)
            window, starts = window[left], starts[left]
        yield window, starts


def _near(lists: _Lists, ranks: np.ndarray, length: int, span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, first, last position) where a window's words stand in order within ``span`` words."""
    place = np.argmin(lists.sizes[ranks], axis=1)
    rarest = ranks[np.arange(len(ranks)), place]
    for part in _parts(lists.sizes[rarest]):
        positions, window = lists.all_of(rarest[part])
        window += part.start
        low, high = positions, positions
        for k in range(1, length):
            before, after = place[window] - k, place[window] + k
            low = np.where(before >= 0, lists.next_to(ranks[window, np.maximum(before, 0)], low, -1), low)
            high = np.where(after < length, lists.next_to(ranks[window, np.minimum(after, length - 1)], high, 1), high)
            left = (low >= 0) & (high >= 0) & (high - low < span)
            window, low, high = window[left], low[left], high[left]
        yield window, low, high


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of windows whose rarest words have about PLACES positions together."""
    sums, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = int(np.searchsorted(sums, (sums[start - 1] if start else 0) + PLACES, "right"))
        yield slice(start, max(end, start + 1))
        start = max(end, start + 1)


def _search(span: int) -> Callable:
    """The lists and texts of a stretch, and the windows that may occur in it, to what each text holds."""
    def search(held: pa.Table, brought: pa.Table) -> pa.Table:
        is_text = held.column("term").is_null()
        texts, postings = held.filter(is_text).sort_by("first"), held.filter(held.column("term").is_valid())
        first, counts = (texts.column(c).to_numpy() for c in ("first", "n_words"))
        filled = np.flatnonzero(counts)
        row_of = lambda p: filled[np.searchsorted(first[filled], p, "right") - 1]
        marks = np.zeros(int(counts.sum()) + 1, np.int64)
        exact, near = [], []
        if len(brought) and len(postings):
            lists = _Lists(postings.column("term").to_numpy(), postings.column("positions").to_pylist())
            packs = brought.column("windows").combine_chunks().flatten()
            keys, terms = packs.field("key").to_numpy(), packs.field("terms")
            lengths = terms.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == length)
                ranks = lists.ranks(terms.take(pa.array(chosen)).flatten().to_numpy()).reshape(-1, length)
                whole = lists.sizes[ranks].min(axis=1) > 0
                chosen, ranks = chosen[whole], ranks[whole]
                for window, start in _exact(lists, ranks, length):
                    row = row_of(start)
                    inside = start + length <= first[row] + counts[row]
                    exact.append(np.stack([row, keys[chosen[window]]])[:, inside])
                    np.add.at(marks, start[inside], 1)
                    np.add.at(marks, start[inside] + length, -1)
                for window, low, high in _near(lists, ranks, length, span):
                    row = row_of(low)
                    near.append(np.stack([row, keys[chosen[window]]])[:, high < first[row] + counts[row]])
        covered = np.cumsum(marks[:-1]) > 0
        sums = np.append(0, np.cumsum(covered))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
        hits = [[] for _ in range(len(first))]
        for start, end in edges.reshape(-1, 2).tolist():
            while start < end:  # runs that touch at the border of two texts
                row = int(row_of(start))
                stop = min(end, int(first[row] + counts[row]))
                hits[row].append([start - int(first[row]), stop - int(first[row])])
                start = stop
        return pa.table({
            "stretch": texts.column("stretch"), "row": pa.array(np.arange(len(first))), "id": texts.column("id"),
            "n_words": pa.array(counts), "n_hit": pa.array(sums[first + counts] - sums[first]),
            "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
            "exact": _by_row(exact, len(first)), "near": _by_row(near, len(first))})
    return search


def _by_row(pairs: list[np.ndarray], rows: int) -> pa.Array:
    """The distinct window keys of each row, from (row, key) columns."""
    found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
    offsets = np.searchsorted(found[0], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[1]))


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW_WORDS, span: int = NEAR_WORDS) -> DataFrame:
    """What each indexed text holds of the test items.

    Returns one row for each text of the index: id; n_words; n_hit, its words
    inside exact occurrences of a window; hits, these stretches as [first word,
    end); items, the ids of items with such a window, as sorted strings; and
    near_items, those with a window whose words stand in order within ``span``
    words.  An item shorter than a window is one window; one without words has
    none.  Repeated items count once, and windows of an item without id mark
    words but add no id.

    A window travels with its rarest word to the stretches that hold it.  The
    windows that share a rarest word travel together, so memory grows with the
    test items, not with the corpus.
    """
    if span < window:
        raise ValueError("span must reach from the first to the last word of a window")
    texts = items.select(items[item_col].cast("string").alias("item"), items[text_col].alias("text"))
    owners = tables.stored(texts.mapInArrow(_cut_windows(window), "item string, terms array<long>")
                           .withColumn("key", F.xxhash64("terms")), "test-windows")
    windows = owners.select("key", "terms").dropDuplicates(["key"])
    terms = windows.select(F.explode("terms").alias("term")).distinct()
    postings = tables.stored(index.where("term is not null").join(terms, "term", "left_semi"), "test-postings")
    frequency = postings.groupBy("term").agg(F.sum(F.octet_length("positions")).alias("bytes"))
    rarest = (windows.select("key", "terms", F.explode(F.array_distinct("terms")).alias("term"))
              .join(frequency, "term", "left")
              .groupBy("key").agg(F.min(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "term")).alias("least"),
                                  F.first("terms").alias("terms"))
              .where("least.bytes > 0")
              .groupBy("least.term").agg(F.collect_list(F.struct("key", "terms")).alias("windows")))
    brought = postings.select("stretch", "term").join(rarest, "term").select("stretch", "windows")
    held = index.where("term is null").unionByName(postings.select(*index.columns))
    kind = index.schema["id"].dataType.simpleString()
    found = tables.stored(held.groupBy("stretch").cogroup(brought.groupBy("stretch")).applyInArrow(
        _search(span), f"stretch long, row long, id {kind}, n_words long, n_hit long, hits array<array<long>>, "
                       "exact array<long>, near array<long>"), "test-matches")

    # Only the near windows are looked up: an exact occurrence is a near one too.
    some = found.where(F.size("near") > 0)
    names = (some.select("stretch", "row", F.explode("near").alias("key"), "exact")
             .select("stretch", "row", "key", F.array_contains("exact", F.col("key")).alias("exact"))
             .join(owners.select("key", "item").distinct(), "key")
             .groupBy("stretch", "row").agg(
                 F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
                 F.array_sort(F.collect_set("item")).alias("near_items")))
    columns = ("id", "n_words", "n_hit", "hits", "items", "near_items")
    none = F.array().cast("array<string>")
    return (some.join(names, ["stretch", "row"]).select(*columns)
            .unionByName(found.where(F.size("near") == 0)
                         .withColumn("items", none).withColumn("near_items", none).select(*columns)))


def corpus_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How far each row of ``documents`` holds passages of the ``benchmark`` items."""
    index = build_index(tables.read(spark, folder, "documents"))
    found = find_passages(index, tables.read(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
