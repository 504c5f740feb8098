"""Words, word hashes and shingles of whole texts, for the steps that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# A worker keeps the hashes of this many different words before it starts over.
CACHED_WORDS = 500_000

# Longer words, in bytes, are rare and not kept.
CACHED_LENGTH = 64

# Rows taken from an Arrow batch at a time, so that a few long texts never pile up.
SLICE_ROWS = 256

SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, remembered between texts."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


_HASHES = WordHashes()

# All word caches of this worker. Workers are used again by later tasks, also of other jobs.
WORD_CACHES: list[dict] = [_HASHES]


def slices(batches: Iterator[pa.RecordBatch], cache: dict | None = None) -> Iterator[pa.RecordBatch]:
    """Few rows at a time. Only ``cache`` outlives the task before: the others are emptied,
    so that a worker never holds the words of two jobs."""
    for other in WORD_CACHES:
        if other is not cache:
            other.clear()
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """The texts as strings; null counts as the empty text."""
    return [text or "" for text in column.to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and nothing else changed."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """An order-sensitive 64-bit combination of two hashes."""
    with np.errstate(over="ignore"):
        mixed = (left ^ (left >> np.uint64(31))) * _MIX + right
    return mixed ^ (mixed >> np.uint64(29))


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words, in text order.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    shingles = mix(hashes[:count], np.uint64(size))
    for offset in range(1, size):
        shingles = mix(shingles, hashes[offset : offset + count])
    return shingles


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one key at a time, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts:
            held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held)
            held, start = [], int(cut)
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
