"""Counts that describe the form of a text, for all rows of a block at once."""

from __future__ import annotations

import numpy as np

from stackpulse.llm.words import TextBlock, Words, find_words, mix, per_row

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_STARTS_CHAR = np.arange(256) & 0xC0 != 0x80
_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(65, 91)))
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)])) & _STARTS_CHAR
_DIGIT = _table(b"0123456789")
_SHOUT = _table(b"!?")
_STOP = _table(b".,;:")


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its row has it twice or more; whether it came earlier in the row."""
    _, first, inverse, counts = np.unique(
        mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
        return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return counts[inverse] > 1, again


def _repeated_lines(block: TextBlock, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    data, size = block.data, len(block.data)
    if not size:
        return np.zeros(block.rows, np.int64)
    fresh = np.zeros(size + 1, bool)
    fresh[block.offsets] = True
    fresh[1:] |= data == 0x0A
    starts = np.flatnonzero(fresh[:-1])
    ends = np.append(starts[1:], size)
    ends = ends - (data[ends - 1] == 0x0A)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    _, again = _repeats(words.spans.hashes(starts, ends), rows)
    return np.bincount(rows[again], minlength=block.rows)


def _repeated_words(words: Words, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks words inside a window of three words that their text holds twice or more."""
    n = len(hashes) - REPEAT_WINDOW + 1
    marked = np.zeros(len(hashes), bool)
    if n < 1:
        return marked
    window = np.zeros(n, np.uint64)
    for k in range(REPEAT_WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + hashes[k:n + k]
    inside = np.flatnonzero(rows[:n] == rows[REPEAT_WINDOW - 1:])
    twice, _ = _repeats(window[inside], rows[inside])
    for k in range(REPEAT_WINDOW):
        marked[inside[twice] + k] = True
    return marked


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Integer counts of each row.

    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in three-word windows found twice or more); n_distinct_words;
    n_letters, n_upper (A-Z), n_digits, n_shouts (! and ?), n_stops (.,;:) and
    n_lines.  All are 0 for an empty text.
    """
    words = find_words(block, lower=False)
    hashes, rows = words.hashes(), words.rows()
    _, again = _repeats(hashes, rows)
    count = lambda table: per_row(table[block.data], block.offsets)
    chars = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(_STARTS_CHAR[block.data], out=chars[1:])
    return {
        "n_words": words.counts(),
        "word_chars": per_row(chars[words.ends] - chars[words.starts], words.bounds),
        "n_symbols": count(_SYMBOL),
        "n_dup_lines": _repeated_lines(block, words),
        "n_repeat_words": per_row(_repeated_words(words, hashes, rows), words.bounds),
        "n_distinct_words": per_row(~again, words.bounds),
        "n_letters": count(_LETTER),
        "n_upper": count(_UPPER),
        "n_digits": count(_DIGIT),
        "n_shouts": count(_SHOUT),
        "n_stops": count(_STOP),
        "n_lines": per_row(block.data == 0x0A, block.offsets) + (np.diff(block.offsets) > 0),
    }
