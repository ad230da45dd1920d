"""Hashes of words and word sequences, computed on whole Arrow batches with numpy.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``, compared with A-Z in lower
case.  Texts are taken from the buffers of an Arrow column in slices of bounded
size, and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_LETTER_OR_DIGIT = np.isin(np.arange(256), [*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows; a null text is empty.

    A slice ends with the row that fills it, so only a text longer than
    ``slice_bytes`` makes it larger.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes)))
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def not_space(data: np.ndarray) -> np.ndarray:
    return ~_IS_SPACE[data]


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Bytes of words without punctuation; all bytes of other scripts count."""
    return _IS_LETTER_OR_DIGIT[data]


def continues(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the bytes whose neighbour before them belongs to the same text."""
    inside = np.ones(len(data) + 1, bool)
    inside[offsets] = False
    return inside[:-1]


def word_spans(of_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes marked in ``of_word``, and the first one of every row (with their number last)."""
    inside = np.append(of_word, False)
    edge = np.zeros(len(inside), bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whatever its place, with A-Z as a-z."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    back = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))
    return mix((sums[ends] - sums[starts]) * back[starts])


def sequences(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, where those of each row begin, and the first word of each run.

    A row with fewer words has one run, the whole row; a row without words has none.
    """
    n = np.diff(first)
    runs = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    stop = np.repeat(first[1:], runs)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * _BASE + np.where(at + k < stop, padded[at + k], np.uint64(0))
    return mix(total), begin, at
