"""Vectorised views of text columns: blocks of UTF-8 bytes, words, and 64-bit hashes of spans.

Tasks work on blocks of a quarter megabyte, so their memory does not follow the
number of rows in an Arrow batch.  A document longer than that is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

#: Spans of more bytes are hashed one by one: polynomials modulo 2^64 confuse some texts from 1024 bytes on.
LONG = 512

#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_CODES_LOWER = _CODES[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP = _powers(_BASE, 2 * BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + words[i : i + n])
    return out


def within_rows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are the first of their value."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[: len(keys)]
    last = np.concatenate((new[1:], [True]))[: len(keys)]
    many, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    many[order], first[order] = ~(new & last), new
    return many, first


@dataclass
class Block:
    """Consecutive rows of a text column: row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each row."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every word; a word never crosses two rows."""
        inside = np.concatenate(([False], ~SPACE[self.data], [False]))
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return starts, ends, self.rows_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every line, the line feeds left out."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.offsets[:-1], feeds + 1)))
        ends = np.sort(np.concatenate((self.offsets[1:], feeds)))
        rows = np.sort(np.concatenate((np.arange(len(self)), self.rows_of(feeds))))
        return starts, ends, rows

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each span; with ``lower``, A-Z count as a-z."""
        n = len(self.data)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_CODES_LOWER if lower else _CODES)[self.data] * up[:n], out=sums[1:])
        out = mix((sums[ends] - sums[starts]) * down[starts])
        for i in np.flatnonzero(ends - starts > LONG):
            span = self.data[starts[i] : ends[i]]
            out[i] = int.from_bytes(blake2b((_LOWER[span] if lower else span).tobytes(), digest_size=8).digest())
        return out


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a text column into blocks; null texts count as empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
