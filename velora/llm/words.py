"""Words of whole batches of texts, and hashes of words and word windows, as NumPy arrays.

A word is a maximal run of characters other than ASCII white space (space and code points 9 to 13).
Texts arrive as Arrow batches of UTF-8 bytes and are never decoded here. Hashes are polynomials
modulo 2**64 over prefix sums, so the hash of any window costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTE_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finalizer of a 64-bit MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """factor**i and its inverse modulo 2**64, for i from 0 to n."""
    out = []
    for f in (factor, pow(factor, -1, 2**64)):
        p = np.full(n + 1, f, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class _Powers:
    """Powers of one factor, extended when a longer batch arrives."""

    def __init__(self, factor: int):
        self.factor, self.made = factor, (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.made[0]) <= n:
            self.made = _powers(self.factor, max(n, 1 << 20))
        return self.made


def _prefix(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=out[1:])
    return out


class Hasher:
    """Hashes words and windows of words; keep one per task, as it stores powers."""

    def __init__(self) -> None:
        self.bytes, self.words = _Powers(_BYTE_FACTOR), _Powers(_WORD_FACTOR)
        self.table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_FACTOR))

    def span_hashes(self, t: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span of the texts' bytes."""
        up, down = self.bytes.upto(len(t.data))
        sums = _prefix(self.table[t.data], up)
        return mix((sums[ends] - sums[starts]) * down[starts])

    def word_hashes(self, t: Words) -> np.ndarray:
        return self.span_hashes(t, t.starts, t.ends)

    def window_hashes(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """The hash of hashes[i:i + size] for every i with that many left."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        up, down = self.words.upto(len(hashes))
        sums = _prefix(hashes, up)
        return mix((sums[size:] - sums[:n]) * down[:n])


class Words:
    """Where the words of a batch of texts lie.

    data: the texts' bytes; text_starts: where each text starts in data, and where the last one
    ends; starts, ends: of each word; doc: the index of each word's text; first: the index of each
    text's first word, and the number of words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.text_starts = offsets - offsets[0]
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        n = len(self.data)
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        end = np.zeros(n + 1, dtype=bool)
        end[1:] = inside
        end[1:-1] &= ~inside[1:]
        cuts = self.text_starts[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]  # a word ends with its text
        start[cuts] = inside[cuts]
        end[cuts] |= inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def line(self) -> np.ndarray:
        """For each word, a number that grows from each line and text of the batch to the next."""
        breaks = np.concatenate([[0], np.cumsum(self.data == 10)])
        return breaks[self.starts] + self.doc

    def within(self, size: int) -> np.ndarray:
        """Which windows of so many words, by their first word, lie in one text."""
        n = max(0, len(self.doc) - size + 1)
        return self.doc[:n] == self.doc[size - 1 :] if n else np.zeros(0, dtype=bool)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most`` bytes of text, one row at least, to bound memory."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
