"""A small convolutional network that finds toxic texts.

A word is embedded as the sum of hashed embeddings: one of the whole word, and
one of each of its beginnings, so inflected forms share most of theirs.
Filters one, two and three words wide slide over the whole text, each keeps
its highest response, and a logistic layer weighs these.  A response is a sum
of one table look-up for each word under the filter, so scoring costs a few
additions per word.

All labelled rows take part in the fit.  In each round every task descends from
the same network along its own rows, and Spark averages what the tasks arrive at;
only the averaged network reaches the driver.  A fifth of the rows is kept apart
from this and sets a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.language_model import held_out
from stackpulse.llm.words import TextBlock, find_words, text_blocks

BUCKET_BITS = 16
BEGINNINGS = (4, 5, 6, 7)
WIDTHS = (1, 2, 3)
FILTERS, SIZE = 6, 8
RATE, SEED = 0.02, 11
# Every round reads all rows; few rows are gone through more often, until about STEPS texts were seen.
ROUNDS, MOST_ROUNDS, STEPS = 2, 6, 20_000
# Thresholds are told apart to this many decimals.
DECIMALS = 4
_SHIFT = np.uint64(64 - BUCKET_BITS)
# Where the filters of each width begin among the columns of a response table.
_COLUMNS = [(w, k) for w in WIDTHS for k in range(w)]


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (one row each) and the bounds of each text's words."""
    words = find_words(block, lower=True)
    keys = [words.hashes(), *(words.prefix_hashes(n) for n in BEGINNINGS)]
    return np.stack([(key >> _SHIFT).astype(np.uint16) for key in keys], axis=1), words.bounds


@dataclass
class TextNetwork:
    """Embeddings (buckets, size), filters (size, columns * filters), and the output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: float

    def copy(self) -> TextNetwork:
        return TextNetwork(self.embeddings.copy(), self.filters.copy(), self.biases.copy(), self.weights.copy(),
                           self.intercept)

    def to_rows(self) -> np.ndarray:
        """All parameters in rows of the embeddings' size."""
        rest = np.concatenate([self.filters.ravel(), self.biases.ravel(), self.weights, [self.intercept]])
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> TextNetwork:
        columns, pooled = len(_COLUMNS) * FILTERS, len(WIDTHS) * FILTERS
        filters, biases, weights, rest = np.split(rows[1 << BUCKET_BITS:].ravel(), np.cumsum(
            [SIZE * columns, pooled, pooled]))
        return cls(rows[:1 << BUCKET_BITS].astype(np.float32), filters.reshape(SIZE, columns).astype(np.float32),
                   biases.reshape(len(WIDTHS), FILTERS).astype(np.float32), weights, float(rest[0]))

    @cached_property
    def _table(self) -> np.ndarray:
        """What each bucket adds to each filter column; fixed once the fit is over."""
        return self.embeddings @ self.filters

    def _responses(self, parts: np.ndarray) -> list[np.ndarray]:
        """From each word's share in every filter column to the response at every position."""
        out, column = [], 0
        for width in WIDTHS:
            n = max(len(parts) - width + 1, 0)
            out.append(sum(parts[k:n + k, (column + k) * FILTERS:(column + k + 1) * FILTERS] for k in range(width)))
            column += width
        return out

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The score of each text; texts shorter than a filter get no response from it."""
        rows = len(bounds) - 1
        pooled = np.zeros((rows, len(WIDTHS) * FILTERS), np.float32)
        if len(features):
            distinct, at = np.unique(features[:, 0].astype(np.uint64) << np.uint64(48)
                                     | features[:, -1].astype(np.uint64) << np.uint64(32)
                                     | features[:, 1].astype(np.uint64) << np.uint64(16)
                                     | features[:, 2].astype(np.uint64), return_index=True, return_inverse=True)[1:]
            parts = self._table[features[distinct]].sum(1)[at]
            sizes = np.diff(bounds)
            for i, (width, response) in enumerate(zip(WIDTHS, self._responses(parts))):
                long = np.flatnonzero(sizes >= width)
                if not len(long):
                    continue
                # Positions whose filter would reach into the next text don't count.
                for k in range(1, width):
                    over = bounds[1:] - k
                    response[over[(over >= 0) & (over < len(response)) & (sizes >= k)]] = -np.inf
                best = np.maximum.reduceat(response, bounds[:-1][long])
                pooled[long, i * FILTERS:(i + 1) * FILTERS] = np.maximum(best + self.biases[i], 0)
        return 1 / (1 + np.exp(-(pooled.astype(np.float64) @ self.weights + self.intercept)))


def _start(seen: np.ndarray) -> TextNetwork:
    """First parameters: one embedding component is each bucket's log odds of occurring in toxic texts.

    ``seen`` has a row for each label: how many of its texts hold each bucket.
    """
    random, seen = np.random.default_rng(SEED), seen + 1.0
    embeddings = random.normal(0, 0.02, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    embeddings[:, 0] = np.log(seen[1] / (seen[1].max() + 1)) - np.log(seen[0] / (seen[0].max() + 1))
    embeddings[:, 0] = np.clip(embeddings[:, 0], -3, 5) / (1 + len(BEGINNINGS))
    embeddings[(seen.sum(0) <= 2), 0] = 0
    filters = random.normal(0, 0.1, (SIZE, len(_COLUMNS) * FILTERS)).astype(np.float32)
    filters[0] = np.repeat([1 / width for width, _ in _COLUMNS], FILTERS) * random.uniform(0.5, 1, filters.shape[1])
    return TextNetwork(embeddings, filters, np.zeros((len(WIDTHS), FILTERS), np.float32),
                       np.full(len(WIDTHS) * FILTERS, 0.1), -1.0)


def descend(net: TextNetwork, texts: list[np.ndarray], labels: np.ndarray, cost: np.ndarray, rate: float) -> None:
    """One step of gradient descent for each text; only the highest response of a filter passes a gradient.

    ``cost`` weighs the errors on texts of either label.
    """
    for words, label in zip(texts, labels):
        if not len(words):
            net.intercept -= rate * cost[label] * (1 / (1 + np.exp(-net.intercept)) - label)
            continue
        embedded = net.embeddings[words].sum(1)
        pooled, places = np.zeros(len(net.weights)), []
        for w, response in enumerate(net._responses(embedded @ net.filters)):
            if len(response):
                at = response.argmax(0)
                pooled[w * FILTERS:(w + 1) * FILTERS] = response[at, np.arange(FILTERS)] + net.biases[w]
                places.append(at)
        active = pooled > 0
        pooled *= active
        error = cost[label] * (1 / (1 + np.exp(-(pooled @ net.weights + net.intercept))) - label)
        back = np.clip(error * net.weights, -1, 1) * active
        net.weights -= rate * (error * pooled + 1e-4 * net.weights)
        net.intercept -= rate * error
        column = 0
        for w, at in enumerate(places):
            step = back[w * FILTERS:(w + 1) * FILTERS]
            net.biases[w] -= rate * step
            for k in range(WIDTHS[w]):
                part = slice((column + k) * FILTERS, (column + k + 1) * FILTERS)
                old = net.filters[:, part].copy()
                net.filters[:, part] -= rate * embedded[at + k].T * step
                np.subtract.at(net.embeddings, words[at + k].ravel(),
                               np.repeat(rate * (old * step).T, words.shape[1], axis=0))
            column += WIDTHS[w]


def _labelled_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The buckets of each text's words, and the labels, a block at a time."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for block in text_blocks(batch.column("text")):
            features, bounds = _features(block)
            yield ([features[a:b] for a, b in zip(bounds[:-1], bounds[1:])],
                   labels[block.first:block.first + block.rows])


def _occurrences(rows: DataFrame) -> np.ndarray:
    """For each label, how many texts hold each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for texts, labels in _labelled_texts(batches):
            for text, label in zip(texts, labels):
                seen[label, np.unique(text)] += 1
        label, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(seen[label, bucket])],
                                         ["label", "bucket", "n"])

    found = rows.select("label", "text").mapInArrow(counted, "label long, bucket long, n long").groupBy(
        "label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((2, 1 << BUCKET_BITS))
    seen[found["label"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    return seen


def _next_round(rows: DataFrame, network: TextNetwork, cost: np.ndarray, rate: float) -> TextNetwork:
    """The mean of the networks that the tasks reach from ``network``, weighted by their texts."""
    names = [f"v{k}" for k in range(SIZE)]

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = network.copy(), 0
        for texts, labels in _labelled_texts(batches):
            descend(own, texts, labels, cost, rate)
            n += len(texts)
        if n:
            values = own.to_rows().astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(np.full(len(values), n)),
                                              *(pa.array(column) for column in values.T.copy())],
                                             ["place", "n", *names])

    found = (rows.select("label", "text")
             .mapInArrow(learnt, "place long, n long, " + ", ".join(f"{v} float" for v in names))
             .groupBy("place").agg(*((F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(v) for v in names))
             .toArrow().sort_by("place"))
    return TextNetwork.from_rows(np.stack([found[v].to_numpy() for v in names], axis=1))


def language_thresholds(scored: DataFrame) -> dict[str | None, float]:
    """For each language the threshold with the best F1, halfway to the next lower score.

    ``scored`` has lang, label and score.  Scores are rounded, so that a language
    has a bounded table of them.  One without toxic texts gets no threshold.
    """
    table = scored.groupBy("lang", F.round("score", DECIMALS).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
    lang = Window.partitionBy("lang")
    down = lang.orderBy(F.desc("score"))
    f1 = F.sum("toxic").over(down) / (F.sum("n").over(down) + F.sum("toxic").over(lang))
    limit = (F.col("score") + F.lead("score", 1, 0.0).over(down)) / 2
    best = (table.select("lang", "score", f1.alias("f1"), limit.alias("threshold")).where("f1 > 0")
            .groupBy("lang").agg(F.max_by("threshold", F.struct("f1", "score")).alias("threshold")))
    return {row["lang"]: row["threshold"] for row in best.collect()}


def fit(docs: DataFrame, labels: DataFrame) -> tuple[TextNetwork, dict[str | None, float]]:
    """A network and the thresholds by language, from (doc_id, label) and the documents' whole texts.

    Every row with a label of 0 or 1 takes part: a fifth, chosen by a hash of the
    id, sets the thresholds and the others the network.  Without both labels, all
    texts score by the share of label 1, or a half.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select(
        "doc_id", F.col("label").cast("long").alias("label"))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    with tables.temporary(docs.sparkSession):
        # Labels grow with the documents, so they are never broadcast; the texts move once.
        rows = tables.stored(docs.select("doc_id", "text", "lang").join(known.hint("merge"), "doc_id")
                             .select("label", "lang", "text", apart.alias("apart")), "labelled-texts")
        sizes = {(r["apart"], r["label"]): r["count"] for r in rows.groupBy("apart", "label").count().collect()}
        present = {label for _, label in sizes}
        if len(present) < 2:
            always = 0.0 if not present else 8.0 if 1 in present else -8.0
            silent = _start(np.zeros((2, 1 << BUCKET_BITS)))
            return TextNetwork(silent.embeddings, silent.filters, silent.biases, 0 * silent.weights, always), {}
        if (False, 0) in sizes and (False, 1) in sizes:
            learning, judging = rows.where("not apart"), rows.where("apart")
            n = np.array([sizes[False, 0], sizes[False, 1]])
        else:
            learning, judging = rows, rows.limit(0)
            n = np.array([sizes.get((False, k), 0) + sizes.get((True, k), 0) for k in (0, 1)])
        network = _start(_occurrences(learning))
        cost = 0.5 / np.clip(n / n.sum(), 0.01, 0.99)
        for k in range(min(max(ROUNDS, STEPS // int(n.sum())), MOST_ROUNDS)):
            network = _next_round(learning, network, cost, RATE / (1 + k))
        return network, language_thresholds(score_toxicity(judging, network, "label"))


def score_toxicity(docs: DataFrame, network: TextNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to the id of each document; null texts count as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = slice(block.first, block.first + block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[part], batch.column("lang")[part],
                     pa.array(network.probabilities(*_features(block)))], ["id", "lang", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs["lang"].alias("lang"), docs[text_col].alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double"
                           ).withColumnRenamed("id", id_col)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from two thirds of ``labels``.

    ``flagged`` applies the threshold of the document's language to the score;
    a language without one uses that of ``predicted``.
    """
    docs = tables.read(spark, folder, "documents")
    labels = tables.read(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    network, thresholds = fit(docs.where(~held_out(3, 1)), labels)
    limit = F.lit(0.7)
    for lang, value in thresholds.items():
        limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), value).otherwise(limit)
    return score_toxicity(docs, network).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        (F.col("score") >= limit).cast("int").alias("flagged"))
