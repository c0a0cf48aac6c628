"""Word hashing for Arrow batches: the kernel under the duplicate searches.

A word is a run of characters other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``).  Those separators are single bytes in UTF-8, so words
are cut and hashed on the raw bytes with NumPy, a block at a time, without
building Python strings.  A word's hash adds up a well-mixed number for each of
its bytes and their positions; equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A 64-bit value for each byte; 0 for separators, so that they add nothing."""
    t = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        t[65:91] = t[97:123]
    t[list(SEPARATORS)] = 0
    return t


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and the offsets of each row's words.

    ``lower`` takes A-Z as a-z.  Works through blocks of about a megabyte, cut
    between words, so that temporaries stay small however long a text is.
    """
    data, offsets = text_buffers(texts)
    values, n = _byte_values(lower), len(data)
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[offsets] = True
    hashes, starts = [], []
    at = 0
    while at < n:
        end, size = min(n, at + BLOCK), BLOCK
        while end < n:
            cut = np.flatnonzero((values[data[at:end]] == 0) | row_start[at + 1 : end + 1])
            if len(cut):
                end = at + int(cut[-1]) + 1
                break
            size *= 2
            end = min(n, at + size)
        v = values[data[at:end]]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1] | row_start[at + 1 : end]
        s = np.flatnonzero(first)
        if len(s):
            # A byte counts by its place in the word, not by powers of a base: sums of these repeat for some long words.
            begins = np.r_[0, s]
            place = np.arange(len(v)) - np.repeat(begins, np.diff(np.r_[begins, len(v)]))
            each = mix(v + place.astype(np.uint64) * np.uint64(_BASE))
            each[~inside] = 0
            hashes.append(mix(np.add.reduceat(each, s)))
            starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; the last ``k - 1`` positions are meaningless.

    Builds windows of 1, 2, 4, ... words by doubling and joins them to length ``k``.
    """
    base, part, size, done, out = 0xC2B2AE3D27D4EB4F, words, 1, 0, np.zeros(len(words), np.uint64)

    def ahead(a: np.ndarray, by: int) -> np.ndarray:
        b = np.zeros_like(a)
        b[: max(0, len(a) - by)] = a[by:]
        return b

    while True:
        if k & size:
            out += ahead(part, done) * np.uint64(pow(base, done, 1 << 64))
            done += size
        if done == k:
            return mix(out)
        part = part + ahead(part, size) * np.uint64(pow(base, size, 1 << 64))
        size *= 2


def window_minimum(values: np.ndarray, k: int) -> np.ndarray:
    """Least of the ``k`` values from each position on (fewer at the end)."""
    out, size = values.copy(), 1
    while size < k:
        by = min(size, k - size)
        out[: len(out) - by] = np.minimum(out[: len(out) - by], out[by:])
        size += by
    return out


def slices(batch: pa.RecordBatch, text: str, most: int, most_rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most ``most`` bytes of text and ``most_rows`` rows each; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = min(at + most_rows, max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right"))))
        yield batch.slice(at, end - at)
        at = end


def whole_buckets(batches: Iterable[pa.RecordBatch], data: str, most: int) -> Iterator[list[pa.RecordBatch]]:
    """Rows that are sorted by their column ``bucket``, in parts of whole buckets with about ``most`` bytes of ``data``."""
    held, size = [], 0
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[data]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        for cut in np.flatnonzero(np.r_[not held or bucket[:1] != held[-1]["bucket"][-1].as_py(), bucket[1:] != bucket[:-1]]).tolist():
            before = int(ends[cut - 1] - (ends[at - 1] if at else 0)) if cut > at else 0
            if size + before >= most:
                yield [*held, batch.slice(at, cut - at)] if cut > at else held
                held, size, at = [], 0, cut
        if at < len(batch):
            held.append(batch.slice(at))
            size += int(ends[-1] - (ends[at - 1] if at else 0))
    if held:
        yield held


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
