"""Words of a text as bytes, and hashes of runs of consecutive words.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return, which is exactly how ``bytes.split()`` cuts
UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: The characters between words, as a Java and Python regular expression.
GAP = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15  # odd, so that multiplying by it loses no bits


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the ``text`` column of each part holds about
    ``max_bytes``; a longer single text makes a part of its own."""
    for batch in batches:
        sizes = np.array([len(x) if x else 0 for x in batch.column(text).to_pylist()], np.int64)
        part = np.cumsum(sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_all(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """All words of ``texts`` in order, and the number of words of each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            own = text.split()
            counts[i] = len(own)
            words += own
    return words, counts


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def window_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; positions with fewer
    words after them are left out.  The hash of a doubled run is put together
    from the hashes of its halves, so the work grows with log(length)."""
    done, done_len = h[:0], 0
    run, run_len = h, 1
    while length:
        if length & 1:
            if done_len:
                n = max(0, min(len(done), len(run) - done_len))
                done = done[:n] * _power(run_len) + run[done_len:done_len + n]
            else:
                done = run
            done_len += run_len
        length >>= 1
        if length:
            n = max(0, len(run) - run_len)
            run = run[:n] * _power(run_len) + run[run_len:run_len + n]
            run_len *= 2
    return mixed(done)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))
