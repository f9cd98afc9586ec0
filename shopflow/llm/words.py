"""Word positions and hashes of whole Arrow columns of texts, by numpy alone.

Splitting a text into Python strings costs more than everything the operators
then do with the words.  Word classes that are given by ASCII characters can
be read off the UTF-8 bytes instead: a table says for each byte whether it
belongs to a word, and one running sum over the bytes gives every word a
64-bit hash.  Equal words have equal hashes; different words share one with a
chance of about 2^-60.  A-Z hash as a-z where the class lower-cases.

Null texts count as empty.  Texts are taken in chunks of about a megabyte, so
that memory stays small for any batch; a longer text makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(separators: list[int], cased: bool = False) -> np.ndarray:
    """A random value per byte, the same for both cases of a letter unless ``cased``; 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if not cased:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    values[separators] = 0
    return values


#: Words between white space: ``[^\x20\x09-\x0D]+``.
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: The same, with upper and lower case apart.
SPACED_CASED = _table([0x20, *range(0x09, 0x0E)], cased=True)
#: Words of letters and digits; everything outside ASCII counts as a letter: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``
#: after lower-casing.
ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for texts of up to ``size`` bytes."""
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size + 1, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """The words of the texts ``first`` to ``last`` of a column.

    ``starts`` and ``ends`` are byte positions within the chunk, ``bounds``
    says which words belong to which text, ``origins`` where each text begins.
    """

    first: int
    last: int
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int, which: np.ndarray) -> np.ndarray:
        """Hashes of the first ``length`` bytes of the words ``which``, each at least that long."""
        starts = self.starts[which]
        return mix((self.sums[starts + length] - self.sums[starts]) * _powers(_size(len(self.sums)))[1][starts])


def _size(n: int) -> int:
    return max(CHUNK_BYTES * 2, 1 << int(n).bit_length())


def words(column: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of all texts of a string column, chunk by chunk."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _chunk(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], table, first, last)
        first = last


def _chunk(data: np.ndarray, origins: np.ndarray, table: np.ndarray, first: int, last: int) -> Words:
    values = table[data]
    inside = values != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[origins] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    ends = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    power, inverse = _powers(_size(len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(first, last, starts, ends, hashes, np.searchsorted(starts, origins), origins, sums)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; those that cross from one text into the next are the caller's to leave out."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k: k + size]
    return mix(out)
