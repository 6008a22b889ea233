"""Words of whole Arrow text columns as 64-bit hashes, found by numpy.

By default a word is a run of bytes other than space, tab and the line breaks
``\\x0A-\\x0D``; no word crosses from one text to the next.  Words are hashed
eight bytes at a time, all words of a block at once, and scrambled after each
step, so that no pattern of letters cancels out.  A task reads its texts a few
hundred kilobytes at a time and never builds a Python string for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# Words of more bytes than this are hashed one by one.
LONG_WORD = 64

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += np.uint8(32)
# The first n bytes of a 64-bit integer in memory.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass(frozen=True)
class TextBlock:
    """Some consecutive rows of a text column: their UTF-8 bytes end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text is a block of its own.

    A null text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Spans:
    """Hashes of any byte spans of one block."""

    def __init__(self, data: np.ndarray, lower: bool):
        self._bytes = np.zeros(len(data) + 8, np.uint8)
        self._bytes[:len(data)] = _LOWERED[data] if lower else data
        # The eight bytes that start at each place.
        self._eight = np.ndarray(len(data) + 1, "<u8", self._bytes, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        left = ends - starts
        found = mix(left.astype(np.uint64))
        live = slice(None)
        for at in range(0, LONG_WORD, 8):
            piece = self._eight[starts[live] + at] & _FIRST_BYTES[np.minimum(left[live] - at, 8)]
            found[live] = mix(found[live] ^ piece)
            live = np.flatnonzero(left > at + 8)
            if not len(live):
                return found
        for k in live:
            digest = hashlib.blake2b(self._bytes[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
            found[k] = int.from_bytes(digest, "little")
        return found


@dataclass(frozen=True)
class Words:
    """Words of a block in order; those of row r are bounds[r] to bounds[r + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    spans: Spans

    def hashes(self) -> np.ndarray:
        return self.spans.hashes(self.starts, self.ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of each word's first ``length`` bytes; of the whole word if it is shorter."""
        return self.spans.hashes(self.starts, np.minimum(self.starts + length, self.ends))

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def find_words(block: TextBlock, lower: bool, members: np.ndarray = NOT_SPACE) -> Words:
    """Words of a block; ``lower`` makes their hashes ignore the case of A-Z.

    ``members`` tells for each byte whether words hold it.
    """
    inside = members[block.data]
    cut = np.zeros(len(inside) + 1, bool)
    cut[block.offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (cut[:-1] | ~before))
    ends = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets), Spans(block.data, lower))


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between successive bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])
