"""Vectorised 64-bit hashes of words and word windows, for use inside Python tasks.

Words are runs of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), as the pattern ``[^\\x20\\x09-\\x0D]+`` gives them.  Texts are
hashed many at a time: one pass over the bytes of an Arrow buffer gives the hash of every
word, and one pass over the words gives the hash of every window of ``k`` words.  Hashes do
not depend on the process, the machine or the neighbouring texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < n:
            for i, base in enumerate(self.bases):
                table = self.tables[i]
                step = np.uint64(pow(base, len(table), 1 << 64))
                self.tables[i] = np.concatenate([table, table * step])
        return self.tables[0], self.tables[1]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are
    their byte positions in ``data``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``k`` words inside one text, and their bounds by text.

        The window that starts with word ``j`` of text ``i`` is at ``bounds[i] + j`` of the
        second result; texts of fewer than ``k`` words have none.
        """
        n = len(self.hashes)
        sizes = np.maximum(np.diff(self.bounds) - k + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        if n < k or not bounds[-1]:
            return np.empty(0, np.uint64), bounds
        power, inverse = _WORD_POWERS.get(n + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power[:n])])
        every = mix((sums[k:] - sums[:-k]) * inverse[: n - k + 1])
        first = np.repeat(self.bounds[:-1] - bounds[:-1], sizes)
        return every[np.arange(bounds[-1]) + first], bounds


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts at ``data[offsets[i]:offsets[i + 1]]``, with their hashes."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(n + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    begins[cuts] = inside[cuts]
    stops = inside[:n].copy()
    stops &= ~inside[1:]
    cuts = offsets[1:][offsets[1:] > 0] - 1
    stops[cuts] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _BYTE_POWERS.get(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def chunks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of a column of texts by chunks of about ``CHUNK_BYTES``: (first row, words).

    NULL counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = offsets[row : end + 1]
        yield row, hash_words(data[part[0] : part[-1]], part - part[0], lower)
        row = end


#: Words in a shingle.
SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes, with A-Z in lower case.

    A text of fewer words than a shingle has its whole sequence of words as the only one; a
    text without words has none.
    """
    for _, words in chunks(texts, lower=True):
        hashes, bounds = words.windows(SHINGLE_WORDS)
        for i in range(len(words)):
            if bounds[i] < bounds[i + 1]:
                yield np.unique(hashes[bounds[i] : bounds[i + 1]])
            else:
                own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                whole = np.array([len(own)], np.uint64)
                for h in own:
                    whole = mix(whole ^ h)
                yield whole[: len(own)]


#: Hashes are marked in a table of so many bits (16 MB).  More of them fill it more densely, and
#: then it lets more others pass; it never turns away a marked one.
FILTER_BITS = 27


def mark_values(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit table of the 64-bit hashes in a column, of fixed size."""
    cells = (
        hashes.select(
            F.floor(F.col(column).bitwiseAND((1 << FILTER_BITS) - 1) / 64).alias("cell"),
            F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bits"),
        )
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()  # at most 2**(FILTER_BITS - 6) rows
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether hashes may be in a bit table."""
    cells = table[(hashes & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)]
    return cells >> (hashes & np.uint64(63)) & np.uint64(1) != 0
