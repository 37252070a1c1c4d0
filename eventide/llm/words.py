"""Words of whole texts as numpy arrays: splitting, hashing and windows.

The operators that look at every word of a corpus run inside ``mapInArrow``:
Spark hands a task batches of texts, and the functions here work on the UTF-8
bytes of many texts at once. A batch is walked in slices of a few megabytes, so
a task's memory depends on the slice (or on one very long text), not on the
number of rows in its partition.

Hashes are 64 bits wide. Two different word sequences share one with a chance
of 2**-64 for each pair that is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once.
SLICE_BYTES = 2 << 20

_SPACE = [0x20, *range(0x09, 0x0E)]
#: Bytes of words that whitespace separates: all but space and \t \n \v \f \r.
SPACED = np.ones(256, dtype=bool)
SPACED[_SPACE] = False
#: Bytes of plain words: ASCII letters and digits, and every non-ASCII character.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x80:] = True
for _first, _last in ("09", "AZ", "az"):
    PLAIN[ord(_first):ord(_last) + 1] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: A random number for each byte, from which word hashes are made.
BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range ``codes[start:end]``, equal for equal ranges."""
    up, down = _POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # all bytes of the texts, folded
    text_at: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_CODES[self.data], self.starts, self.ends)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts; a null has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def split(texts: pa.Array, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Words of each text: runs of the bytes marked in ``kind``. ``fold``: lower-case A-Z."""
    data, at = _bytes(texts)
    inside = kind[data]
    before = np.empty_like(inside)
    before[1:], before[:1] = inside[:-1], False
    edges = at[:-1][np.diff(at) > 0]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1], after[-1:] = inside[1:], False
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(LOWER[data] if fold else data, at, starts, ends, np.searchsorted(starts, at))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        _, at = _bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def window_hashes(words: Words, hashes: np.ndarray, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and where each text's windows start.

    A text of fewer words has no window, or with ``whole_if_short`` its whole
    sequence as the only one (none if it has no words).
    """
    counts = words.counts
    n = np.maximum(counts - size + 1, (counts > 0) if whole_if_short else 0)
    first = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    ends = np.minimum(starts + size, np.repeat(words.first[1:], n))
    return range_hashes(hashes, starts, ends), first


def per_text(values: np.ndarray, first: np.ndarray, reduce: np.ufunc, empty: int = 0) -> np.ndarray:
    """``reduce`` over the values of each text; ``empty`` where a text has none."""
    out = np.full(len(first) - 1, empty, dtype=values.dtype)
    has = np.flatnonzero(np.diff(first) > 0)
    if len(has):
        out[has] = reduce.reduceat(values, first[:-1][has])
    return out


def long_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An array<bigint> column: ``values[first[i]:first[i + 1]]`` in row ``i``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))
