"""Shared helpers: folds, Arrow text columns as byte arrays, and words with 64-bit codes.

Words are found on UTF-8 bytes. Both word classes used here are decided by single ASCII
bytes (every byte of a non-ASCII character belongs to a word), so no decoding is needed.
A word's code is a polynomial hash of its bytes; two of ten million distinct words share a
code with a probability of about 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text is handled in slices of about this many bytes, which bounds a task's arrays.
SLICE_BYTES = 1 << 20

_WHITE = [0x20, *range(0x09, 0x0E)]
#: Bytes of words separated by ASCII white space.
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[_WHITE] = False
#: Bytes of lower-case ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Letters, digits and non-ASCII characters (1) apart from other visible characters (2).
WORDS_AND_SIGNS = np.where(NOT_WHITE, 2, 0).astype(np.uint8)
WORDS_AND_SIGNS[ALPHANUMERIC] = 1
WORDS_AND_SIGNS[0x41:0x5B] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds - 1``: CRC-32 of the key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (splitmix64's finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its rows' offsets in them; null counts as empty."""
    a = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(a, pa.ChunkedArray):
        a = a.combine_chunks()
    offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset:a.offset + len(a) + 1] if len(a) else np.zeros(1, np.int64)
    data = np.frombuffer(a.buffers()[2], np.uint8) if len(a) and a.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text; a longer text gets its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Words:
    """The words of several texts: byte spans, 64-bit codes and each text's range of words.

    ``word_bytes`` gives the kind of each byte: 0 parts words, as does a change of kind.

    Attributes: ``data`` (bytes, A-Z lower-cased), ``starts`` and ``ends`` (byte span of each
    word), ``codes`` and ``bounds`` (the words of text ``i`` are ``bounds[i]:bounds[i + 1]``).
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = NOT_WHITE, lower: bool = True):
        data, offsets = utf8(column)
        self.data = _LOWER[data] if lower else data
        kind = word_bytes[self.data]
        filled = offsets[:-1] < offsets[1:]
        before = np.zeros_like(kind)
        before[1:] = kind[:-1]
        before[offsets[:-1][filled]] = 0
        after = np.zeros_like(kind)
        after[:-1] = kind[1:]
        after[offsets[1:][filled] - 1] = 0
        inside = kind != 0
        self.starts = np.flatnonzero(inside & (kind != before))
        self.ends = np.flatnonzero(inside & (kind != after)) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.codes = span_codes(self.data[inside], self.ends - self.starts)

    def text(self, i: int) -> str:
        """Word ``i`` as text."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def span_codes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Codes of consecutive words, given their joined bytes; about a megabyte at a time."""
    out = np.empty(len(lengths), np.uint64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        base = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        here = lengths[first:last]
        starts = ends[first:last] - here - base
        at = np.arange(ends[last - 1] - base) - np.repeat(starts, here)
        powers = _POWERS if here.max() <= len(_POWERS) else _powers(int(here.max()))
        out[first:last] = np.add.reduceat(_BYTE_CODES[letters[base:ends[last - 1]]] * powers[at], starts)
        first = last
    return mix(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[0], starts[0] + 1, ...`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def most_common(counted: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of highest count in a table of ``code, count``, and their counts, by code.

    Codes of nearly equal counts are taken or left together, so that ``most`` is never passed.
    """
    level = F.floor(4 * F.log2("count"))
    levels = sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True)
    least, total = 256, 0
    for at, n in levels:
        total += n
        if total > most:
            break
        least = at
    rows = counted.where(level >= least).select("code", "count").toArrow()
    codes = rows.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], rows.column("count").to_numpy()[order]
