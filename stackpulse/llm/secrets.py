"""Secrets in texts: known forms, and strings that look random.

Known forms are values assigned to names such as ``password`` (kind assign),
access key ids (access) and long hexadecimal numbers (hex).  Any run of key
characters outside them is searched with a sliding window: if the Shannon entropy of the
characters in a window reaches the limit of its character class, the window is
part of a secret (kind entropy).  Moving the window by one character changes
two counts, so a run is scanned in time linear in its length.  Parts of a
run that the allow-list matches are no secrets, but what stands beside them may
be; the list doesn't apply to the known forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.words import TextBlock, text_blocks

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
NAMES = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

WINDOW = 20
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes from narrow to wide: a run of theirs, what it must hold, and
# the bits per character that a window of it must reach.  A random window of 20
# has about 3.4 bits in hexadecimal digits and 4.1 in letters and digits; words
# have under 3.7.  Names of joined words have up to 4, but seldom a small letter
# alone between capitals.
CLASSES = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), (re.compile("[0-9]"),), 3.0),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), (re.compile("[0-9]"), re.compile("[A-Za-z]")), 3.8),
    (re.compile(r"[A-Za-z]+"), (re.compile("[A-Z][a-z][A-Z]"),), 3.8),
)
# Harmless parts of a run: UUIDs, digests of the length that their algorithm's
# name asks for, in base 64 or hexadecimal digits, and the word 'example'.
ALLOWED = re.compile(r"""(?xi) (?<![a-z0-9+]) (?:
    [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}
    | md5    [-=_] (?: [0-9a-f]{32}  | [a-z0-9+/]{22}== )
    | sha1   [-=_] (?: [0-9a-f]{40}  | [a-z0-9+/]{27}= )
    | sha256 [-=_] (?: [0-9a-f]{64}  | [a-z0-9+/]{43}= )
    | sha384 [-=_] (?: [0-9a-f]{96}  | [a-z0-9+/]{64} )
    | sha512 [-=_] (?: [0-9a-f]{128} | [a-z0-9+/]{86}== )
    | example ) (?![a-z0-9+])""")
REDACTED = "[REDACTED]"

_KEY_CHAR = np.zeros(256, bool)
_KEY_CHAR[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_WEIGHT = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]

Span = tuple[str, int, int]


def random_windows(run: str) -> Iterator[tuple[int, int]]:
    """Stretches of a run whose windows of 20 characters reach the limit of any class, joined where they meet."""
    spans: list[list[int]] = []
    for kind, needed, limit in CLASSES:
        found: list[list[int]] = []
        for part in kind.finditer(run):
            text, at = part[0], part.start()
            if len(text) < WINDOW or not all(char.search(text) for char in needed):
                continue
            counts = Counter(text[:WINDOW])
            weight = sum(_WEIGHT[c] for c in counts.values())
            for end in range(WINDOW, len(text) + 1):
                if log2(WINDOW) - weight / WINDOW >= limit:
                    if found and at + end - WINDOW <= found[-1][1]:
                        found[-1][1] = at + end
                    else:
                        found.append([at + end - WINDOW, at + end])
                if end < len(text):
                    for char, step in ((text[end - WINDOW], -1), (text[end], 1)):
                        weight -= _WEIGHT[counts[char]]
                        counts[char] += step
                        weight += _WEIGHT[counts[char]]
        spans += found
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    yield from map(tuple, joined)


def find_secrets(text: str) -> list[Span]:
    """(kind, start, end) of each secret in code points, by start and then kind."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    # What stands beside a known form is judged without it.
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    rest = ALLOWED.sub(lambda m: " " * len(m[0]), "".join([*parts, text[at:]]))
    for run in KEY_RUN.finditer(rest):
        for start, end in random_windows(run[0]):
            spans.append(("entropy", start + run.start(), end + run.start()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _suspects(block: TextBlock) -> np.ndarray:
    """Rows that may hold a secret: a long run of key characters, or a telling name."""
    key = np.zeros(len(block.data) + 2, np.int8)
    key[1:-1] = _KEY_CHAR[block.data]
    edges = np.diff(key)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    found = np.zeros(block.rows, bool)
    # A run that goes on into the next text may be long in either.
    for at in (starts, ends - 1):
        found[np.searchsorted(block.offsets, at[ends - starts >= WINDOW], "right") - 1] = True
    for start, end in zip(starts[ends - starts >= WINDOW], ends[ends - starts >= WINDOW]):
        found[np.searchsorted(block.offsets, start, "right") - 1:np.searchsorted(block.offsets, end, "left")] = True
    lowered = block.data.tobytes().lower()
    if any(name in lowered for name in NAMES):
        for row in np.flatnonzero(~found):
            text = lowered[block.offsets[row]:block.offsets[row + 1]]
            found[row] = any(name in text for name in NAMES)
    return np.flatnonzero(found)


def _scan(column: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """(row, text, secrets) of the rows with any."""
    for block in text_blocks(column):
        for row in _suspects(block):
            text = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().decode()
            if spans := find_secrets(text):
                yield block.first + int(row), text, spans


def secrets_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document: the id and secrets, an array of (kind, start, end).

    Positions count code points and the end is exclusive.  A null or empty text
    has none; null ids and repeated rows pass as they are; other columns are
    ignored.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, _, spans in _scan(batch.column("text")):
                found[row] = [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "secrets"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {id_type}, secrets array<struct<kind: string, start: long, end: long>>"
                           ).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``[REDACTED]``; overlapping ones become one."""
    position = docs.columns.index(text_col)

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed = {}
            for row, text, spans in _scan(batch.column(position)):
                parts, at = [], 0
                for _, start, end in spans:
                    if start >= at:
                        parts += [text[at:start], REDACTED]
                    at = max(at, end)
                changed[row] = "".join([*parts, text[at:]])
            if changed:
                texts = batch.column(position)
                mask = np.zeros(len(texts), bool)
                mask[list(changed)] = True
                new = pa.array([changed[r] for r in sorted(changed)], texts.type)
                batch = batch.set_column(position, batch.schema.field(position),
                                         pa.compute.replace_with_mask(texts, pa.array(mask), new))
            yield batch

    return tables.map_batches(docs, redacted)


def _written(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of each known form, a digest of their positions, and all positions as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return secrets_of(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_written(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _written("secrets").alias("spans"), count("entropy").alias("n_entropy"))


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table."""
    return secret_digests(tables.read(spark, folder, "documents"))
