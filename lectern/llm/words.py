"""Words of whole Arrow string columns as numpy arrays, hashed without a Python loop over words.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit and depend on the words alone, not on what separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_LETTER_BASE, _WORD_BASE = 0x9E3779B97F4A7C15 | 3, 0xD1342543DE82EF95 & ~7 | 3
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, or of its inverse."""
    size = 1 << max(10, (n - 1).bit_length())
    return _powers(pow(base, -1, 2**64) if inverse else base, size)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts: where each lies in the bytes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i holds words first[i] up to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        terms = _BYTE[self.data] * powers(_LETTER_BASE, len(self.data))
        sums = np.add.reduceat(terms, self.starts)
        return mix(sums * powers(_LETTER_BASE, len(self.data), inverse=True)[self.starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the len + 1 offsets between them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of each text."""
    data, offsets = text_bytes(texts)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after = np.ones(len(data), bool)
    after[1:] = ~word[:-1]
    starts = np.flatnonzero(word & (after | edge[:-1]))
    before = np.ones(len(data), bool)
    before[:-1] = ~word[1:]
    ends = np.flatnonzero(word & (before | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the width words from each word on, for the len - width + 1 words that have as many."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_WORD_BASE, len(hashes)), dtype=np.uint64, out=sums[1:])
    return mix((sums[width:] - sums[:n]) * powers(_WORD_BASE, n, inverse=True))


def whole_windows(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n rolling windows lie within one text, given the texts' first words."""
    inside = np.zeros(n + 1, np.int64)
    last = np.maximum(first[1:] - width + 1, first[:-1])
    np.add.at(inside, np.minimum(first[:-1], n), 1)
    np.add.at(inside, np.minimum(last, n), -1)
    return np.cumsum(inside[:-1]) > 0


def slices(table: pa.Table | pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each, so that arrays stay small."""
    for batch in table.to_batches() if isinstance(table, pa.Table) else [table]:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
