"""Benchmark items in training text, found with an inverted index of the items.

Every passage of every document is a BM25 query against the index. Scores are shares of
what an item scores against its own text. An item's threshold is the least score of a
passage that repeats enough of its question and answer. The index
keeps the largest impact of each word in each block of items; a block whose sum of these
cannot reach the threshold is skipped, as in block-max WAND, and nothing above the
threshold is missed. What is retrieved counts only if the passage also repeats the
wording of the item's question and of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import SHINGLE_WORDS, lower_words, shingle_hashes, slices, utf8_texts, word_hashes

K1, B = 1.2, 0.75

# Shares of the five-word shingles of the question, and of the words of the answer, that
# the passage must repeat.
QUESTION_OVERLAP = 0.75
ANSWER_OVERLAP = 0.5

BLOCK_ITEMS = 8

# Items that one index holds. More items make more indexes, each of which sees all
# documents.
INDEX_ITEMS = 1_000

FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, start_word long"

_ANSWER = re.compile(rb"^(.*[.?!:\n])\s+(\S.*?)\s*$", re.DOTALL)


def split_item(text: bytes) -> tuple[bytes, bytes]:
    """(question, answer): the answer is the last sentence or line.

    An item whose question would be shorter than a shingle is all question.
    """
    match = _ANSWER.match(text)
    return (match[1], match[2]) if match and len(match[1].split()) >= SHINGLE_WORDS else (text, b"")


def least_score(impacts: np.ndarray, question: np.ndarray, answer: np.ndarray) -> float:
    """No passage with the required overlaps scores less.

    ``impacts`` are those of the item by word number, ``question`` and ``answer`` its words.
    """
    size = min(SHINGLE_WORDS, len(question))
    shingles = np.lib.stride_tricks.sliding_window_view(question, size)
    shingles = np.unique(shingles, axis=0)
    # A question word is missing only if all shingles with it are, and each has few words.
    room = size * int((1 - QUESTION_OVERLAP) * len(shingles))
    asked, uses = np.unique(np.concatenate([np.unique(shingle) for shingle in shingles]), return_counts=True)
    order = np.argsort(-impacts[asked] / uses)
    before = np.cumsum(uses[order]) - uses[order]
    missing = (impacts[asked][order] * np.clip((room - before) / uses[order], 0, 1)).sum()
    others = np.sort(impacts[np.setdiff1d(answer, asked)])[::-1]
    missing += others[: int((1 - ANSWER_OVERLAP) * len(answer))].sum()
    # The impacts are rounded to single precision.
    return float(1 - missing - 1e-4)


class ItemIndex:
    """An impact-ordered inverted index of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        worded = [(item, text, lower_words(text)) for item, text in ((item, (text or "").encode()) for item, text in items)]
        worded = sorted(((item, text, words) for item, text, words in worded if words), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        self.items = [item for item, _, _ in worded]
        vocabulary = sorted({word for _, _, words in worded for word in words})
        self.numbers = {word: place for place, word in enumerate(vocabulary, 1)}
        self.hashes = np.concatenate([[np.uint64(0)], word_hashes(vocabulary)]) if vocabulary else np.zeros(1, np.uint64)
        lengths = np.array([len(words) for _, _, words in worded], float)
        self.window = 2 * int(lengths.max(initial=1))
        blocks = -(-len(worded) // BLOCK_ITEMS)
        self.impacts = np.zeros((len(vocabulary) + 1, blocks * BLOCK_ITEMS), np.float32)
        for place, (_, _, words) in enumerate(worded):
            np.add.at(self.impacts[:, place], [self.numbers[word] for word in words], 1)
        frequency = (self.impacts > 0).sum(axis=1, keepdims=True)
        weight = np.log1p((len(worded) - frequency + 0.5) / (frequency + 0.5))
        norm = np.ones(self.impacts.shape[1])
        norm[: len(worded)] = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
        self.impacts = weight * self.impacts * (K1 + 1) / (self.impacts + norm)
        self.impacts = (self.impacts / np.maximum(self.impacts.sum(axis=0), 1e-9)).astype(np.float32)
        self.block_max = self.impacts.reshape(len(vocabulary) + 1, blocks, BLOCK_ITEMS).max(axis=2)
        self.questions, self.sizes, self.answers = [], [], []
        self.least = np.full(self.impacts.shape[1], np.inf)
        for place, (_, text, _) in enumerate(worded):
            question, answer = split_item(text)
            asked = lower_words(question)
            self.questions.append(np.unique(shingle_hashes(word_hashes(asked))))
            self.sizes.append(min(SHINGLE_WORDS, len(asked)))
            self.answers.append(np.unique([self.numbers[word] for word in lower_words(answer)]).astype(np.int64))
            self.least[place] = least_score(self.impacts[:, place], np.array([self.numbers[word] for word in asked]), self.answers[-1])
        self.block_least = self.least.reshape(blocks, BLOCK_ITEMS).min(axis=1)

    def search(self, text: bytes) -> list[tuple[int, float, float, float, int]]:
        """(item number, score, question overlap, answer overlap, first word) of the best
        passage for each item that the text repeats."""
        words = lower_words(text)
        codes = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        # Words outside the index score nothing, so passages are judged by the others.
        if len(codes) == 0 or not codes.any():
            return []
        step = self.window // 2
        starts = np.arange(0, max(1, len(codes) - step), step)
        # np.add.reduceat sums half passages; two neighbours make a passage.
        halves = np.add.reduceat(self.block_max[codes], np.arange(0, len(codes), step), axis=0)
        bounds = halves[: len(starts)].copy()
        bounds[: len(halves) - 1] += halves[1 : len(starts) + 1]
        best: dict[int, tuple[float, float, float, int]] = {}
        reached = bounds >= self.block_least
        for place in np.flatnonzero(reached.any(axis=1)):
            start = int(starts[place])
            passage = codes[start : start + self.window]
            terms = np.unique(passage)
            # Repeated words counted more than once above; now each counts once.
            blocks = np.flatnonzero(reached[place])
            blocks = blocks[self.block_max[np.ix_(terms, blocks)].sum(axis=0) >= self.block_least[blocks]]
            for block in blocks:
                first = int(block) * BLOCK_ITEMS
                scores = self.impacts[terms, first : first + BLOCK_ITEMS].sum(axis=0)
                for number in np.flatnonzero(scores >= self.least[first : first + BLOCK_ITEMS]) + first:
                    if number >= len(self.items):
                        continue
                    repeated = shingle_hashes(self.hashes[passage], self.sizes[number])
                    question = float(np.isin(self.questions[number], repeated).mean())
                    answer = float(np.isin(self.answers[number], terms).mean()) if len(self.answers[number]) else 1.0
                    if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP:
                        found = (float(scores[number - first]), question, answer, -start)
                        best[int(number)] = max(best.get(int(number), found), found)
        return [(number, score, question, answer, -start) for number, (score, question, answer, start) in sorted(best.items())]


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [
            (doc, index.items[number], *found)
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True)
            for number, *found in index.search(text)
        ]
        if rows:
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "start_word"]
            kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3, pa.int64()]
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _clean(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield batch.filter(pa.array([not index.search(text) for text in utf8_texts(batch.column("text"))], pa.bool_()))


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about ``INDEX_ITEMS`` items that together hold all of them."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, -(-items.count() // INDEX_ITEMS))
    for block in range(blocks):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect())


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item that a document repeats, with its best passage.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, the
    passage's ``score``, both overlaps and its first word. Items and texts that are null
    or blank match nothing; repeated rows are reported each; without items the result
    is empty. The items are read in blocks of ``INDEX_ITEMS``, each searched by all
    documents.
    """
    rows = documents.select("doc_id", "text")
    return reduce(DataFrame.unionByName, (rows.mapInArrow(partial(_search, index=index), FOUND) for index in _indexes(benchmark)))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that repeat no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        documents = documents.mapInArrow(partial(_clean, index=index), documents.schema)
    return documents
