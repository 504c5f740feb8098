"""Spelling variants of words: a rare word takes the form of a frequent word one edit away.

Words are arranged in a trie by how often they use the letters of one group after the
other. One edit changes few of these counts: a deleted letter leaves its group one short,
a replaced letter leaves one group short and another one over, or changes nothing. A
search therefore goes down the trie with one deficit and then one surplus to spend, and
only the words it reaches are compared letter by letter.

The upper levels of the trie deal the words to tasks; each task holds the trie below one
of their nodes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import runs, slices, texts
from bidscope.sources.tables import stored

# The letters of each level of the trie. Frequent letters come first and apart, so that
# every level splits the words; a letter that is named nowhere belongs to the last level.
LETTER_GROUPS = ("e", "n", "i", "a", "t", "r", "s", "o", "l", "d", "u", "h", "c", "g", "m", "b", "p", "fw", "vk", "yz", "jqx", "")

LEAST_LETTERS = 7
LEAST_COUNT = 2

# A word takes the form of a near word that occurs at least this many times as often.
FORM_RATIO = 10

# The levels that deal words to tasks: at least so many, and more until no node holds
# more words than this.
LEAST_LEVELS = 4
NODE_WORDS = 50_000

# Different words that a task counts before it hands on their counts.
COUNTED_WORDS = 200_000

# Pairs of words that are compared at once.
COMPARED_PAIRS = 200_000

# A search stops at a node when so few pairs of words are left there.
FEW_PAIRS = 400

# Longer words are compared one by one, so that they don't widen the table of letters.
SHORT_WORD = 23

_WORDS = re.compile("[a-zÀ-ÿ]+")

_GROUP_OF = np.full(256, len(LETTER_GROUPS) - 1, np.uint8)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode("latin-1"))] = _level


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur in a part of the texts."""
    counts: Counter[str] = Counter()
    for batch in slices(batches):
        for text in texts(batch.column("text")):
            counts.update(_WORDS.findall(text.encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield _count_batch(counts)
                counts.clear()
    yield _count_batch(counts)


def _count_batch(counts: Counter[str]) -> pa.RecordBatch:
    found = {word: count for word, count in counts.items() if len(word) >= LEAST_LETTERS}
    return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word (in Latin-1) uses the letters of each group."""
    letters = _GROUP_OF[np.frombuffer(b"".join(words), np.uint8)].astype(np.int64)
    owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
    cells = np.bincount(owners * len(LETTER_GROUPS) + letters, minlength=len(words) * len(LETTER_GROUPS))
    return cells.reshape(len(words), -1).astype(np.int32)


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = letter_counts([word.encode("latin-1") for word in batch.column("word").to_pylist()])
        yield pa.record_batch([*batch.columns, pa.array(list(counts), pa.list_(pa.int32()))], ["word", "n", "counts"])


def _visited_nodes(levels: int) -> Column:
    """The upper nodes that a word's search reaches: on its own path, after a deficit, and
    after a deficit and a surplus."""
    own = [F.get("counts", F.lit(level)) for level in range(levels)]
    nodes = [F.concat_ws(" ", *own)]
    for short in range(levels):
        for over in (None, *range(short + 1, levels)):
            path = [count - int(level == short) + int(level == over) for level, count in enumerate(own)]
            nodes.append(F.when(own[short] > 0, F.concat_ws(" ", *path)))
    return F.array_compact(F.array(*nodes))


def search(trie: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``wanted``, row of ``trie``) whose counts may differ within the budget.

    ``trie`` has the counts of the words below a node, sorted level by level, so that a
    node of the trie is a range of rows; ``wanted`` has the counts of the words that search
    it. The search goes depth first, takes all words along that can still reach a node, and
    stops early where few pairs are left.
    """
    # The change that a word may spend next: a deficit (-1), then a surplus (1), then none (0).
    stack = [(0, 0, len(trie), np.arange(len(wanted)), np.full(len(wanted), -1, np.int32))]
    while stack:
        level, start, end, rows, budget = stack.pop()
        if level == trie.shape[1] or (end - start) * len(rows) <= FEW_PAIRS:
            members = np.arange(start, end)
            step = max(1, COMPARED_PAIRS // len(members))
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                yield np.repeat(some, len(members)), np.tile(members, len(some))
            continue
        counts, own = trie[start:end, level], wanted[rows, level]
        cuts = [0, *(np.flatnonzero(counts[1:] != counts[:-1]) + 1).tolist(), end - start]
        for low, high in pairwise(cuts):
            over = counts[low] - own
            reach = np.flatnonzero((over == 0) | (over == budget))
            if len(reach):
                left = np.where(over[reach] == 0, budget[reach], (1 - budget[reach]) // 2)
                stack.append((level + 1, start + low, start + high, rows[reach], left))


def one_edit_apart(one: bytes, other: bytes) -> bool:
    """Whether ``other`` is ``one`` with one letter replaced or left out."""
    at = next((at for at, (left, right) in enumerate(zip(one, other, strict=False)) if left != right), min(len(one), len(other)))
    return one != other and one[at + 1 :] == other[at + (len(one) == len(other)) :]


def _near(one: np.ndarray, other: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """``one_edit_apart`` for many pairs of short words, whose lengths differ by ``gap``."""
    one, other = (words.view(np.uint8).reshape(len(words), SHORT_WORD + 1) for words in (one, other))
    differs = one != other
    beyond = np.arange(SHORT_WORD) >= differs.argmax(axis=1)[:, None]
    left_out = ~((one[:, 1:] != other[:, :-1]) & beyond).any(axis=1)
    return np.where(gap == 0, differs.sum(axis=1) == 1, left_out)


class NodeWords:
    """The words below one node and those whose search reaches it."""

    def __init__(self, words: list[bytes], seeks: np.ndarray) -> None:
        self.words = np.array(words, object)
        self.short = np.array(words, f"S{SHORT_WORD + 1}")
        self.lengths = np.array([len(word) for word in words])
        self.counts = letter_counts(words)
        self.seeks = seeks

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words one edit apart, each pair once."""
        members, seekers = np.flatnonzero(~self.seeks), np.flatnonzero(self.seeks)
        members = members[np.lexsort(self.counts[members].T[::-1])]
        held, size = [], 0
        for left, right in search(self.counts[members], self.counts[seekers]):
            held.append((seekers[left], members[right]))
            size += len(left)
            if size >= COMPARED_PAIRS:
                yield self._confirmed(held)
                held, size = [], 0
        if held:
            yield self._confirmed(held)

    def _confirmed(self, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        left, right = (np.concatenate(side) for side in zip(*held, strict=True))
        gap = self.lengths[left] - self.lengths[right]
        possible = (gap == 0) | (gap == 1)
        left, right, gap = left[possible], right[possible], gap[possible]
        short = self.lengths[left] <= SHORT_WORD
        near = np.zeros(len(left), bool)
        near[short] = _near(self.short[left[short]], self.short[right[short]], gap[short])
        near[~short] = [one_edit_apart(*pair) for pair in zip(self.words[left[~short]], self.words[right[~short]], strict=True)]
        left, right = left[near], right[near]
        # Of two equally long words, the one whose first changed count is larger finds the
        # other; with equal counts, the smaller word does.
        change = self.counts[left] - self.counts[right]
        first = change[np.arange(len(left)), (change != 0).argmax(axis=1)]
        finds = (first > 0) | ((first == 0) & (self.words[left] < self.words[right])) | (gap[near] == 1)
        return left[finds], right[finds]


def _find_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words below each node, each pair in both directions."""
    for node in runs(batches, "node"):
        seeks, counts = node.column("seeks").to_numpy(), node.column("n").to_numpy()
        if seeks.all():
            continue
        words = node.column("word").to_pylist()
        for left, right in NodeWords([word.encode("latin-1") for word in words], seeks).near_pairs():
            ends, others = np.concatenate([left, right]).tolist(), np.concatenate([right, left])
            yield pa.record_batch(
                [pa.array([words[row] for row in ends], pa.string()), pa.array([words[row] for row in others.tolist()], pa.string()), pa.array(counts[others])],
                ["word", "near", "near_n"],
            )


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough."""
    parts = documents.select("text").mapInArrow(_count_words, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every two ``words`` that are one edit apart, both ways."""
    placed = stored(words.mapInArrow(_with_counts, "word string, n long, counts array<int>"), "words-by-letters")
    for levels in range(LEAST_LEVELS, len(LETTER_GROUPS) + 1):
        node = F.concat_ws(" ", *[F.get("counts", F.lit(level)) for level in range(levels)])
        largest = placed.groupBy(node.alias("node")).count().agg(F.max("count")).first()[0] or 0
        if largest <= NODE_WORDS:
            break
    members = placed.select(node.alias("node"), F.lit(False).alias("seeks"), "word", "n")
    seekers = placed.select(F.explode(_visited_nodes(levels)).alias("node"), F.lit(True).alias("seeks"), "word", "n")
    return members.unionByName(seekers).repartition("node").sortWithinPartitions("node").mapInArrow(_find_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: the last word that their forms lead to.

    Every form is far more frequent than its word, so chains are short and have an end.
    Each step doubles the length of the chains that are followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased, of at least ``LEAST_LETTERS`` letters that occur at least ``LEAST_COUNT``
    times in all texts. Two words are near when one letter is inserted, left out or
    replaced between them. The ``form`` of a word is its most frequent near word (the first
    in code point order among equals), if that occurs ``FORM_RATIO`` times as often; ``root``
    is where the forms lead in the end. A null or empty text has no words; repeated rows
    count each time. Only ``text`` is read.
    """
    words = stored(word_counts(documents), "word-counts")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    has_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        ),
        "near-words",
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
