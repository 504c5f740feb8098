"""Licence notices in text, found by MinHash bands over overlapping windows.

Each notice is a template. A text is cut into overlapping windows as long as the
template; windows that share a band of minwise tokens with it are candidates, and the
share of the template's shingles in and right beside the window decides. Notices too short
for a shingle are found word for word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidscope.llm.text import SHINGLE_WORDS, mix, shingle_hashes, slices, utf8_texts, word_hashes

#: A notice a line: the licence's short name, a tab, the wording.
#: Words in [[ ]] tell the licence from its other versions and must stand in the text.
NOTICES = Path(__file__).with_name("licence_notices.txt")

# A notice is reported where at least this share of its shingles stands.
CONTAINMENT = 0.75

# A window and a template of equal length with that containment have a Jaccard
# similarity of at least 0.6. Two tokens a band and 14 bands then give the pair a common
# band with a probability of 1 - (1 - 0.6 ** 2) ** 14 = 0.998.
BANDS = 14
BAND_TOKENS = 2

_MULTIPLIERS = np.random.default_rng(77).integers(0, 2**63, BANDS * BAND_TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)

_TELLING = re.compile(r"\[\[(.*?)\]\]")

FOUND = "doc_id long, licence string, containment double, start_word long, notice string"


class Notice(NamedTuple):
    licence: str
    containment: float
    start: int
    end: int


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words, with ASCII punctuation taken as white space."""
    return text.translate(_PLAIN).split()


def window_bands(shingles: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """The band keys, one row a band, of the windows of ``length`` shingles."""
    with np.errstate(over="ignore"):
        hashed = shingles * _MULTIPLIERS[:, None]
    windows = np.lib.stride_tricks.sliding_window_view(hashed, length, axis=1)[:, ::step].min(axis=2)
    keys = mix(np.arange(BANDS, dtype=np.uint64)[:, None], windows[::BAND_TOKENS])
    for token in range(1, BAND_TOKENS):
        keys = mix(keys, windows[token::BAND_TOKENS])
    return keys


class Templates:
    """Licence notices, indexed by the bands of their shingles."""

    def __init__(self, lines: list[str]) -> None:
        rows = [line.split("\t", 1) for line in lines if line.strip()]
        self.names = [name for name, _ in rows]
        worded = [plain_words(wording.encode()) for _, wording in rows]
        self.telling = [[b" %b " % b" ".join(plain_words(part.encode())) for part in _TELLING.findall(wording)] for _, wording in rows]
        vocabulary = sorted({word for words in worded for word in words})
        # Words that no notice has share the code 0: shingles with them match nothing.
        self.codes = dict(zip(vocabulary, word_hashes(vocabulary).tolist(), strict=True))
        self.shingles = [shingle_hashes(word_hashes(words)) for words in worded]
        self.longest = max(map(len, self.shingles), default=0)
        self.index: dict[int, dict[int, set[int]]] = {}
        # Notices with fewer words than a shingle, by their number of words and their hash.
        self.short: dict[int, dict[int, int]] = {}
        for number, shingles in enumerate(self.shingles):
            if len(worded[number]) < SHINGLE_WORDS:
                self.short.setdefault(len(worded[number]), {}).update((key, number) for key in shingles.tolist())
                continue
            entries = self.index.setdefault(len(shingles), {})
            for key in window_bands(shingles, len(shingles))[:, 0].tolist():
                entries.setdefault(key, set()).add(number)

    def _regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of shingles that can hold a notice: those around shingles made of
        nothing but words that notices have."""
        size = min(SHINGLE_WORDS, len(codes))
        known = np.concatenate([[0], np.cumsum(codes != 0)])
        hits = np.flatnonzero(known[size:] - known[:-size] == size) if size else np.zeros(0, np.int64)
        if len(hits) == 0:
            return []
        breaks = np.flatnonzero(np.diff(hits) > 2 * self.longest) + 1
        count = len(codes) - size + 1
        return [(max(0, part[0] - self.longest), min(count, part[-1] + self.longest + 1)) for part in np.split(hits, breaks)]

    def notices(self, words: list[bytes]) -> list[Notice]:
        """The notices in a text, by place; where several overlap, the fullest counts, and
        one with fewer words than a shingle only if no other does."""
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        hits = []
        for first, end in self._regions(codes):
            shingles = shingle_hashes(codes[first : end + SHINGLE_WORDS - 1])
            for length, entries in self.index.items():
                size, step = min(length, len(shingles)), max(1, length // 8)
                keys = window_bands(shingles, size, step)
                known = np.isin(keys, np.fromiter(entries, np.uint64, len(entries)))
                found = {(int(place), number) for band, place in np.argwhere(known) for number in entries[int(keys[band, place])]}
                for place, number in found:
                    # The notice may start or end a little outside the window.
                    start = max(0, (place - 1) * step)
                    around = shingles[start : (place + 1) * step + size]
                    share = float(np.isin(self.shingles[number], around).mean())
                    if share >= CONTAINMENT:
                        own = first + start + np.flatnonzero(np.isin(around, self.shingles[number]))
                        hit = Notice(self.names[number], share, int(own[0]), int(own[-1] + SHINGLE_WORDS))
                        wording = b" %b " % b" ".join(words[hit.start : hit.end])
                        if all(part in wording for part in self.telling[number]):
                            hits.append(hit)
        for size, entries in self.short.items():
            runs = shingle_hashes(codes, size)
            for start in np.flatnonzero(np.isin(runs, np.fromiter(entries, np.uint64, len(entries)))).tolist():
                hits.append(Notice(self.names[entries[int(runs[start])]], 1.0, start, start + size))
        kept: list[Notice] = []
        for hit in sorted(hits, key=lambda hit: (hit.end - hit.start < SHINGLE_WORDS, -hit.containment, hit.start - hit.end, hit.start, hit.licence)):
            if all(hit.end <= own.start or hit.start >= own.end for own in kept):
                kept.append(hit)
        return sorted(kept, key=lambda hit: hit.start)


def _scan(batches: Iterator[pa.RecordBatch], templates: Templates) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
            words = plain_words(text)
            for hit in templates.notices(words):
                notice = b" ".join(words[hit.start : hit.end]).decode("utf-8", "replace")
                rows.append((doc, hit.licence, hit.containment, hit.start, notice))
        if rows:
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.string())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "licence", "containment", "start_word", "notice"])


def licence_notices(documents: DataFrame, notices: list[str] | None = None) -> DataFrame:
    """A row for each licence notice in the whole texts of ``documents``.

    Returns ``doc_id``, ``licence``, ``containment`` (share of the notice's shingles
    found), ``start_word`` and the words found. ``notices`` are lines of name, tab and
    wording, by default the library's. Null and empty texts have no notices; repeated
    rows are reported each. Only ``doc_id`` and ``text`` are read.
    """
    templates = Templates(notices if notices is not None else NOTICES.read_text("utf-8").splitlines())
    return documents.select("doc_id", "text").mapInArrow(partial(_scan, templates=templates), FOUND)
