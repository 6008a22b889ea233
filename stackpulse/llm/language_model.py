"""An interpolated modified Kneser-Ney model of word pairs, and texts scored by it.

Tokens are the words of a text with A-Z in lower case, then one end.  Spark
counts them first, then all pairs of neighbours; tasks add up what they hold
before anything is shuffled.  The model is a set of sorted hash arrays in the
shared folder, cut into shards by the leading bits of the hash.  Workers map
them into memory and look up the distinct words and pairs of a stretch of text
in ascending order, so pages are read in sequence and never copied to a heap.

A word's rank is its place in the word table.  A pair's key holds both ranks,
scrambled one to one: keys are spread evenly over shards however frequent a
word is, no two pairs share one, and both words can be read from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.shards import Shards, write_shards
from stackpulse.llm.words import find_words, mix, text_blocks

BEGIN, END = np.uint64(0x1B873593CC9E2D51), np.uint64(0xE6546B6485EBCA77)
# Tokens that a task adds up, or scores, at a time.
STRETCH_TOKENS = 1 << 20
# One stretch can't count to 2 ** 32, but the whole corpus can.
PART_COLUMNS = (("key", "<u8"), ("count", "<u4"))
COUNT_COLUMNS = (("key", "<u8"), ("count", "<i8"))
STATS = ("before", "after", "once", "twice", "more")
STAT_COLUMNS = tuple((name, "<i8") for name in STATS)


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undo words.mix."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = x ^ (x >> np.uint64(33))
        x *= np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of pairs of ranks."""
    return mix(before << np.uint64(32) | word)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, token hashes, hashes of the tokens before them, number of tokens by row) of stretches."""
    first, held, size, start = 0, [], 0, 0
    for block in text_blocks(column):
        words = find_words(block, lower=True)
        ends = words.bounds[1:] + np.arange(1, block.rows + 1) - 1
        tokens = np.empty(words.bounds[-1] + block.rows, np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner], tokens[ends] = words.hashes(), END
        before = np.concatenate([[BEGIN], tokens[:-1]])
        before[ends[:-1] + 1] = BEGIN
        held.append((tokens, before, words.counts() + 1))
        size += len(tokens)
        if size >= STRETCH_TOKENS:
            yield first, *map(np.concatenate, zip(*held))
            first, held, size = block.first + block.rows, [], 0
    if held:
        yield first, *map(np.concatenate, zip(*held))


def _shard_starts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard starts among ascending keys; shards are equal ranges of hashes."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _sliced(kind: str, columns: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that has some of the rows; ``starts`` are where the shards begin."""
    used = np.flatnonzero(np.diff(starts))
    rows = [b"".join(c[starts[s]:starts[s + 1]].tobytes() for c in columns) for s in used]
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                       pa.array(rows, pa.binary())], ["kind", "shard", "data"])


def _unpacked(data: bytes, columns: tuple[tuple[str, str], ...]) -> list[np.ndarray]:
    rows = len(data) // sum(np.dtype(kind).itemsize for _, kind in columns)
    found, at = [], 0
    for _, kind in columns:
        found.append(np.frombuffer(data, kind, rows, at))
        at += rows * np.dtype(kind).itemsize
    return found


def _added(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Ascending distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return [keys[starts], *(np.add.reduceat(v[order].astype("<i8"), starts) if len(keys) else v.astype("<i8")
                            for v in values)]


@dataclass(frozen=True)
class WordTable:
    """Every counted token by its hash; shard s holds the ranks from offsets[s] to offsets[s + 1]."""

    files: Shards
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def opened(self) -> Callable:
        """A function from ascending distinct hashes to ranks and counts; size + 1 and 0 for unknown tokens.

        The rank ``size`` stands for the begin of texts.
        """
        shards = len(self.offsets) - 1
        files = [self.files.open(s) for s in range(shards)]

        def find(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            starts = _shard_starts(keys, shards)
            ranks, counts = np.full(len(keys), self.size + 1, np.uint64), np.zeros(len(keys), np.int64)
            for shard, file in enumerate(files):
                part = slice(starts[shard], starts[shard + 1])
                if part.start < part.stop and len(file["key"]):
                    at = np.minimum(np.searchsorted(file["key"], keys[part]), len(file["key"]) - 1)
                    same = file["key"][at] == keys[part]
                    ranks[part] = np.where(same, at + self.offsets[shard], self.size + 1)
                    counts[part] = np.where(same, file["count"][at], 0)
            return ranks, counts
        return find


def _count_words(shards: int) -> Callable:
    """(text) to the counts of its tokens, by shard."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _, _ in _tokens(batch.column("text")):
                keys, counts = np.unique(tokens, return_counts=True)
                yield _sliced("word", [keys, counts.astype("<u4")], _shard_starts(keys, shards))
    return counted


def _ranked(find: Callable, size: int, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranks of tokens and of the tokens before them, and the tokens' counts."""
    distinct, at = np.unique(tokens, return_inverse=True)
    ranks, counts = find(distinct)
    ranks = ranks[at]
    return ranks, np.where(before == BEGIN, np.uint64(size), np.roll(ranks, 1)), counts[at]


def _count_pairs(words: WordTable, shards: int) -> Callable:
    """(text) to the counts of its pairs of neighbours, by shard."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = words.opened()
        for batch in batches:
            for _, tokens, before, _ in _tokens(batch.column("text")):
                ranks, context, _ = _ranked(find, words.size, tokens, before)
                keys, counts = np.unique(_pair_keys(context, ranks), return_counts=True)
                yield _sliced("pair", [keys, counts.astype("<u4")], _shard_starts(keys, shards))
    return counted


def _merge_counts(table: pa.Table) -> pa.Table:
    """The counts of one shard from all tasks, added up."""
    merged = _added(*map(np.concatenate, zip(*(_unpacked(x, PART_COLUMNS) for x in table.column("data").to_pylist()))))
    return pa.table({"shard": table.column("shard")[:1].cast(pa.int32()),
                     "data": pa.array([b"".join(c.tobytes() for c in merged)], pa.binary())})


def _context_parts(pairs: Shards, edges: np.ndarray) -> Callable:
    """(shard) of the pairs to what each word adds up to as the first and as the second of a pair."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                found = pairs.open(shard)
                ranks, count = _unmix(found["key"]), found["count"]
                for kind, words, values in (
                        ("second", ranks & np.uint64(0xFFFFFFFF), [np.ones(len(ranks), np.int64)]),
                        ("first", ranks >> np.uint64(32), [count, count == 1, count == 2, count > 2])):
                    columns = _added(words, *values)
                    yield _sliced(kind, columns, np.searchsorted(columns[0], edges))
    return summed


def _merge_contexts(edges: np.ndarray) -> Callable:
    def merged(table: pa.Table) -> pa.Table:
        """The sums of one shard of the word table, in its order."""
        shard = table.column("shard")[0].as_py()
        low, high = int(edges[shard]), int(edges[shard + 1])
        sums = np.zeros((len(STATS), high - low), "<i8")
        for kind, data in zip(table.column("kind").to_pylist(), table.column("data").to_pylist()):
            rows = slice(0, 1) if kind == "second" else slice(1, len(STATS))
            ranks, *values = _unpacked(data, (("rank", "<u8"), *STAT_COLUMNS[rows]))
            sums[rows, ranks.astype(np.int64) - low] += np.stack(values)
        return pa.table({"shard": pa.array([shard], pa.int32()), "data": pa.array([sums.tobytes()], pa.binary())})
    return merged


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more from how many have a count of 1 to 4.

    Where a small corpus lacks one of these counts, the plain steps of a half stand in.
    """
    if min(n) == 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    found = (k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return tuple(min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(found, 1))


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays are, and the numbers that hold for the whole corpus."""

    words: WordTable
    contexts: Shards
    pairs: Shards
    edges: np.ndarray
    tokens: int
    pair_kinds: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float

    @property
    def distinct(self) -> int:
        return self.words.size

    def scorer(self) -> Callable:
        """A function from tokens and the tokens before them to (counts, log10 probabilities)."""
        shards = len(self.edges) - 1
        find = self.words.opened()
        contexts, pairs = ([files.open(s) for s in range(shards)] for files in (self.contexts, self.pairs))
        d_pair, d_word = (np.array([0.0, *d, d[-1]]) for d in (self.pair_discounts, self.word_discounts))

        def stats(ranks: np.ndarray) -> list[np.ndarray]:
            """The sums of ascending ranks; 0 for unknown tokens."""
            starts, found = np.searchsorted(ranks, self.edges), [np.zeros(len(ranks)) for _ in STATS]
            for shard, file in enumerate(contexts):
                part = slice(starts[shard], starts[shard + 1])
                if part.start < part.stop:
                    for values, name in zip(found, STATS):
                        values[part] = file[name][(ranks[part] - self.edges[shard]).astype(np.int64)]
            return found

        def counts_of(keys: np.ndarray) -> np.ndarray:
            """The counts of ascending distinct pairs."""
            starts, found = _shard_starts(keys, shards), np.zeros(len(keys))
            for shard, file in enumerate(pairs):
                part = slice(starts[shard], starts[shard + 1])
                if part.start < part.stop and len(file["key"]):
                    at = np.minimum(np.searchsorted(file["key"], keys[part]), len(file["key"]) - 1)
                    found[part] = np.where(file["key"][at] == keys[part], file["count"][at], 0)
            return found

        def score(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ranks, context, count = _ranked(find, self.words.size, tokens, before)
            distinct, at = np.unique(np.concatenate([ranks, context]), return_inverse=True)
            came, after, once, twice, more = stats(distinct)
            base = ((came - d_word[np.minimum(came, 3).astype(int)]) / max(self.pair_kinds, 1)
                    + self.word_rest / (self.distinct + 1))
            left = np.where(after > 0, (d_pair[1] * once + d_pair[2] * twice + d_pair[3] * more)
                            / np.maximum(after, 1), 1.0)
            keys, pair_at = np.unique(_pair_keys(context, ranks), return_inverse=True)
            seen = counts_of(keys)
            seen = (seen - d_pair[np.minimum(seen, 3).astype(int)])[pair_at]
            word, context = at[:len(ranks)], at[len(ranks):]
            return count, np.log10(seen / np.maximum(after[context], 1) + left[context] * base[word])
        return score


def learn(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all texts and write the model to the shared folder.

    A null text counts as empty and consists of its end.  An empty table gives
    a model that knows no token.  There are at least as many shards as parts
    that the texts are read in, so shards don't grow with the corpus.  Raises
    ValueError beyond 4 billion distinct tokens, whose ranks need more bits.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[text_col].alias("text"))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions(), 1)
    parts, merged = "kind string, shard int, data binary", "shard int, data binary"
    every = spark.range(0, shards, 1, shards)

    counted = write_shards(texts.mapInArrow(_count_words(shards), parts).groupBy("shard").applyInArrow(_merge_counts, merged),
                           "word-model", COUNT_COLUMNS)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counted.open(s)["count"] for s in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(c) for c in found], pa.int64()),
                                              pa.array([int(c.sum()) for c in found], pa.int64())], ["shard", "n", "tokens"])

    held = sorted(every.mapInArrow(sizes, "shard long, n long, tokens long").collect())
    words = WordTable(counted, np.cumsum([0, *(row.n for row in held)]))
    if words.size + 2 > 1 << 32:
        raise ValueError(f"{words.size} distinct tokens are more than ranks of 32 bits can tell apart")
    # The begin of texts comes after the last word.
    edges = words.offsets.astype(np.uint64)
    edges[-1] += np.uint64(1)

    pairs = write_shards(texts.mapInArrow(_count_pairs(words, shards), parts).groupBy("shard")
                         .applyInArrow(_merge_counts, merged), "pair-model", COUNT_COLUMNS)
    contexts = write_shards(every.mapInArrow(_context_parts(pairs, edges), parts).groupBy("shard")
                            .applyInArrow(_merge_contexts(edges), merged), "context-model", STAT_COLUMNS)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, pair = contexts.open(shard)["before"], pairs.open(shard)["count"]
                found = [len(pair), np.count_nonzero(before > 2),
                         *(np.count_nonzero(x == k) for x in (pair, before) for k in (1, 2, 3, 4))]
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in found], names)

    names = [f"n{i}" for i in range(10)]
    n = [int(x or 0) for x in every.mapInArrow(totals, ", ".join(f"{x} long" for x in names))
         .agg(*(F.sum(x) for x in names)).first()]
    d_word = _discounts(n[6:])
    rest = (d_word[0] * n[6] + d_word[1] * n[7] + d_word[2] * n[1]) / n[0] if n[0] else 1.0
    return LanguageModel(words, contexts, pairs, edges, sum(row.tokens for row in held), n[0], _discounts(n[2:6]), d_word, rest)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's log10 probability.

    Returns the id, n_tokens (words and the end), n_known (tokens that the
    model counted), train_tokens, base_score (each token by its own count plus
    one), score (by the model) and perplexity.  Null texts count as empty;
    repeated rows and null ids pass as they are; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = model.scorer()
        for batch in batches:
            for first, tokens, before, sizes in _tokens(batch.column("text")):
                count, logs = judge(tokens, before)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
                total = np.bincount(rows, logs, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:first + len(sizes)], pa.array(sizes),
                     pa.array(np.bincount(rows, count > 0, len(sizes)).astype(np.int64)),
                     pa.array(np.full(len(sizes), model.tokens)), pa.array(np.bincount(rows, base, len(sizes))),
                     pa.array(total), pa.array(10 ** (-total / sizes))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double, perplexity double"
                           ).withColumnRenamed("id", id_col)


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the part that nothing is learnt from, by a checksum of its id.

    A null id is never held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def corpus_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of the ``documents`` table by a model of six sevenths of them."""
    docs = tables.read(spark, folder, "documents")
    model = learn(docs.where(~held_out(7, 2)))
    return score(docs, model).select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                                     "train_tokens", "base_score", "score", "perplexity")
