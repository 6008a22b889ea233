"""Records of quoted, multi-line CSV files, found by many tasks at once.

A line break ends a record only outside quotes, that is after an even number of
quote characters since the start of the file.  So one pass counts the quotes of
each range of a file, the sums tell in which state every later range starts,
and a second pass cuts all ranges into records side by side.  A record that
crosses into another range is put together from its pieces, two for each
range at most; a third pass sends only these.

This needs what the CSV format asks for: a field that holds a quote is quoted,
with the quote doubled.  Lines end with a line feed, after a carriage return or not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A record of its own, the continuation of an earlier range's last record, or a
# record that goes on in a later range.
WHOLE, GOES_ON, OPEN = 0, 1, 2
_PIECES = "file long, start long, kind int, header boolean, record binary"


class _Range:
    """Cuts the lines of one file range into records."""

    def __init__(self, file: int, start: int, inside: bool):
        self._key = file, start
        self._inside = inside
        self._kind = GOES_ON if inside else WHOLE
        self._header = start == 0
        self._held: list[pa.Array] = []

    def _batch(self, records: pa.Array, kind: int, header: bool = False) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([self._key[0]] * n, pa.int64()), pa.array([self._key[1]] * n, pa.int64()),
             pa.array([kind] * n, pa.int32()), pa.array([header] * n), records],
            ["file", "start", "kind", "header", "record"])

    def _close(self, kind: int) -> Iterator[pa.RecordBatch]:
        """Send the record whose lines are held, unless it is a header."""
        if self._held:
            lines = pa.concat_arrays(self._held)
            record = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), b"\n")
            if kind != WHOLE or not self._header:
                yield self._batch(record, kind, self._header)
            self._held, self._header = [], False

    def add(self, lines: pa.Array, quotes: np.ndarray) -> Iterator[pa.RecordBatch]:
        after = np.cumsum(quotes) + self._inside
        before = after - quotes
        starts = np.flatnonzero(before % 2 == 0)
        self._inside = bool(after[-1] % 2)
        if not len(starts):
            self._held.append(lines)
            return
        if starts[0]:
            self._held.append(lines[:starts[0]])
        yield from self._close(self._kind)
        self._kind = WHOLE
        # The last record may go on in the next batch or range.
        last = starts[-1]
        if self._header and len(starts) > 1:
            starts, self._header = starts[1:], False
        if len(starts) > 1:
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), lines)
            yield self._batch(pc.binary_join(lists, b"\n"), WHOLE)
        self._held = [lines[last:]]

    def end(self) -> Iterator[pa.RecordBatch]:
        yield from self._close(self._kind if self._kind == GOES_ON else OPEN if self._inside else WHOLE)


def _cut(ranges: np.ndarray, inside: np.ndarray, whole: bool) -> Callable:
    """The lines of file ranges to their whole records, or else to the pieces of others.

    ``ranges`` are the ascending keys of all ranges; ``inside`` tells which start inside quotes.
    """
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b for b in cut(batches) if len(b) and (b.column("kind")[0].as_py() == WHOLE) == whole)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, None
        for batch in batches:
            keys, files, starts = (batch.column(c).to_numpy() for c in ("range", "file", "start"))
            quotes = batch.column("quotes").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if low == high:
                    continue
                if at != keys[low]:
                    if current:
                        yield from current.end()
                    at = keys[low]
                    place = int(np.searchsorted(ranges, at))
                    if place == len(ranges) or ranges[place] != at:
                        raise RuntimeError("the files, or the ranges they are read by, changed while they were read")
                    current = _Range(int(files[low]), int(starts[low]), bool(inside[place]))
                yield from current.add(batch.column("line")[low:high], quotes[low:high])
        if current:
            yield from current.end()
    return wanted


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The data records of all CSV files below ``path`` as bytes in ``record``; each file's first one is its header.

    Empty lines between records are left out.  What reaches the driver is one
    number and one bit for each range of a file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    lines = lines.withColumn("range", F.xxhash64("file", "start"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = (lines.groupBy("file", "start", "range").agg(F.sum("quotes").alias("quotes"))
               .select("range", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
               .orderBy("range").toArrow())
    state = counted.column("range").to_numpy(), counted.column("inside").to_numpy()

    # A record that crosses ranges begins with an open piece; those that go on follow it.
    order = Window.partitionBy("file").orderBy("start", "kind")
    crossing = (lines.mapInArrow(_cut(*state, whole=False), _PIECES)
                .withColumn("number", F.sum(F.when(F.col("kind") == OPEN, 1).otherwise(0)).over(order))
                .groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("parts"), F.max("header").alias("header"))
                .where(~F.col("header"))
                .select(F.array_join(F.transform("parts", lambda p: p["record"].cast("string")), "\n").cast("binary")
                        .alias("record")))
    records = lines.mapInArrow(_cut(*state, whole=True), _PIECES).select("record").unionByName(crossing)
    # A record that ends with a carriage return is from a file whose lines all do; inside it they count as plain breaks.
    text = F.col("record").cast("string")
    plain = F.replace(F.left(text, F.length(text) - 1), F.lit("\r\n"), F.lit("\n")).cast("binary")
    return (records.select(F.when(F.substring("record", -1, 1) == F.lit(b"\r"), plain).otherwise(F.col("record")).alias("record"))
            .where(F.octet_length("record") > 0))
