"""A linear-chain conditional random field that labels the words of whole texts.

A word's label depends on the form of the word, on the two words on either side in its
line, and on the label before it. What a word adds to the scores of its own and of the
neighbouring places is worked out once per task, so labelling a text means adding up rows
of a table. Each sentence of a line is a sequence of its own.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

# Places that a word has a say in, counted from the place to be labelled.
AROUND = (-2, -1, 0, 1, 2)

# Words that are labelled at a time; a longer line is taken whole.
BLOCK_WORDS = 50_000

# A task forgets its word scores beyond this many words or characters.
KEPT_WORDS = 150_000
KEPT_CHARACTERS = 8_000_000

_EDGES = "\"'()[]{}<>,;:!?."
_WORD = re.compile(r"\S+")
_LONG_RUN = re.compile(r"(.)\1{4,}")
_RUN = re.compile(r"(.)\1+")
_MARKED = re.compile(r"\[(\w+:[^\]]*)\]")


class _Signs(dict):
    """The sign for each character: d for digits, X for capitals, x for other letters."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "d" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        return self[code]


_SIGNS = _Signs()


def _word_name(word: str) -> str:
    return f"word {word.strip(_EDGES).lower()}"


def word_features(word: str) -> list[str]:
    """What the field sees of a word; the empty word stands for the end of the line.

    All but the word itself follow from its signs, in which long runs end at five.
    """
    if not word:
        return ["edge"]
    signs = word.translate(_SIGNS)
    core = signs.strip(_EDGES)
    shape = _LONG_RUN.sub(lambda run: run[1] * 5, core)
    turns = _RUN.sub(r"\1", core)
    return [
        "any",
        _word_name(word),
        f"shape {shape}",
        f"kinds {''.join(sorted(set(shape)))}",
        f"turns {turns}",
        f"many turns {min(len(turns), 6)}",
        f"digits {core.count('d').bit_length()}",
        f"length {len(core).bit_length()}",
        f"start {core[:3]}",
        f"end {core[-3:]}",
        f"mark {signs[-1] if signs[-1] in _EDGES else ''}",
    ]


def _ends_sentence(word: str) -> bool:
    """Whether a full stop or the like follows four letters or digits; titles are shorter."""
    word = word.rstrip("\"')")
    return word.endswith((".", "!", "?")) and len(word) > 4 and word[-5:-1].isalnum()


class WordField:
    """``weights`` has a row for each place around a word and feature, ``moves`` one for each
    label and the label after it. Label 0 is no label."""

    def __init__(self, numbers: dict[str, int], weights: np.ndarray, moves: np.ndarray) -> None:
        self.numbers, self.weights, self.moves = numbers, weights, moves

    def word_scores(self, word: str) -> np.ndarray:
        known = [self.numbers[name] for name in word_features(word) if name in self.numbers]
        return self.weights[:, known].sum(axis=1)

    def best_labels(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most likely labels of sequences that begin at ``starts``.

        A labelled word takes part in two moves at most. Where no word could win even with
        the best moves, no label is the best answer, and the search is spared.
        """
        labels = np.zeros(len(scores), np.int64)
        bonus = 2 * max(0.0, float((self.moves - self.moves[0, 0]).max()))
        hopeful = scores[:, 1:].max(axis=1) + bonus >= scores[:, 0]
        lengths = np.diff(np.append(starts, len(scores)))
        open_ = np.logical_or.reduceat(hopeful, starts)
        if open_.any():
            self._viterbi(scores, starts[open_], lengths[open_], labels)
        return labels

    def _viterbi(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Fills in ``labels``, for all sequences at once: step t handles those with a word t."""
        order = np.argsort(-lengths, kind="stable")
        lengths, starts = lengths[order], starts[order]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        best, back = scores[starts], []
        for step in range(1, lengths[0]):
            count = active[step]
            paths = best[:count, :, None] + self.moves
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:count] = paths.max(axis=1) + scores[starts[:count] + step]
        current = best.argmax(axis=1)
        for step in range(lengths[0] - 1, -1, -1):
            count = active[step]
            labels[starts[:count] + step] = current[:count]
            if step:
                current[:count] = back[step - 1][np.arange(count), current[:count]]

    def spans(self, batch: list[str], scores: WordScores) -> list[list[tuple[int, int, int]]]:
        """``(label, start, end)`` of each text; neighbours with one label are one span."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in batch]
        for block in _blocks(batch):
            sizes = np.array([len(words) for *_, words in block])
            emissions, starts = scores.of_lines([words for *_, words in block])
            labels = self.best_labels(emissions, starts)
            first = np.zeros(len(labels), bool)
            first[starts] = True
            first[1:] |= labels[1:] != labels[:-1]
            cuts = np.append(np.flatnonzero(first), len(labels))
            named = np.flatnonzero(labels[cuts[:-1]])
            lines = np.searchsorted(np.cumsum(sizes), cuts[named], side="right")
            begins = np.cumsum(sizes) - sizes
            for line in np.unique(lines):
                owner, offset, text, _ = block[line]
                here = named[lines == line]
                places = _places(text, set((cuts[here] - begins[line]).tolist()) | set((cuts[here + 1] - 1 - begins[line]).tolist()))
                for run in here:
                    start, end = _trimmed(text, places[cuts[run] - begins[line]][0], places[cuts[run + 1] - 1 - begins[line]][1])
                    if start < end:
                        found[owner].append((int(labels[cuts[run]]), offset + start, offset + end))
        return found


class WordScores(dict):
    """The row of each word in a table of the scores that it adds around its place."""

    def __init__(self, field: WordField) -> None:
        super().__init__()
        self.field = field
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.characters = 0
        self.rows = {}
        self.table = np.zeros((1024, len(AROUND), len(self.field.moves)), np.float32)
        self.closing = np.zeros(1024, bool)
        self[""]

    def __missing__(self, word: str) -> int:
        # Words that the field has not learnt share a row with all words of the same signs.
        name = _word_name(word)
        key = (word.translate(_SIGNS), name if name in self.field.numbers else "")
        row = self.rows.get(key)
        if row is None:
            row = self.rows[key] = len(self.rows)
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
                self.closing = np.concatenate([self.closing, np.zeros_like(self.closing)])
            self.table[row] = self.field.word_scores(word)
            self.closing[row] = _ends_sentence(word)
        self.characters += len(word)
        self[word] = row
        return row

    def of_lines(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all words by label, and where the sentences start."""
        if len(self) > KEPT_WORDS or self.characters > KEPT_CHARACTERS:
            self.forget()
        margin = [""] * AROUND[-1]
        words = chain(margin, chain.from_iterable(chain(line, margin) for line in lines))
        rows = np.fromiter(map(self.__getitem__, words), np.int64)
        places = np.flatnonzero(rows)
        scores = sum(self.table[rows[places + step], part] for part, step in enumerate(AROUND))
        before = rows[places - 1]
        return scores, np.flatnonzero((before == 0) | self.closing[before])


def _blocks(batch: list[str]) -> Iterator[list[tuple[int, int, str, list[str]]]]:
    """Lines with words, as (text number, offset, line, words), some ``BLOCK_WORDS`` at a time."""
    block, size = [], 0
    for number, text in enumerate(batch):
        offset = 0
        for line in text.split("\n"):
            if words := line.split():
                block.append((number, offset, line, words))
                size += len(words)
            offset += len(line) + 1
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _places(line: str, wanted: set[int]) -> dict[int, tuple[int, int]]:
    return {number: match.span() for number, match in enumerate(_WORD.finditer(line)) if number in wanted}


def _trimmed(line: str, start: int, end: int) -> tuple[int, int]:
    """Without the punctuation around it; brackets stay where they belong to the inside."""
    inside = line[start:end]
    brackets = "" if inside.count("(") == inside.count(")") and not (inside[0] == "(" and inside.find(")") >= len(inside) - 2) else "()"
    edges = "\"'[]{}<>,;:?." + brackets
    return end - len(inside.lstrip(edges)), start + len(inside.rstrip(edges))


def read_labelled(lines: list[str], kinds: Sequence[str]) -> list[tuple[list[str], list[int]]]:
    """Words and labels from lines that mark what is to be found as ``[kind:text]``."""
    examples = []
    for line in lines:
        text, labels = "", []
        for place, part in enumerate(_MARKED.split(line)):
            kind, _, inner = part.partition(":") if place % 2 else ("", "", part)
            labels += [kinds.index(kind) + 1 if kind else 0] * len(inner)
            text += inner
        matches = list(_WORD.finditer(text))
        if matches:
            examples.append(([match[0] for match in matches], [max(labels[match.start() : match.end()]) for match in matches]))
    return examples


def with_swaps(lines: list[str], times: int) -> list[str]:
    """The lines, and ``times`` copies of each marked one with other marked texts of the kind.

    So the field learns what surrounds a name, not the few names of the table.
    """
    source, marked = random.Random(0), defaultdict(list)
    for part in chain.from_iterable(map(_MARKED.findall, lines)):
        marked[part.partition(":")[0]].append(part)
    swapped = [
        _MARKED.sub(lambda found: f"[{source.choice(marked[found[1].partition(':')[0]])}]", line)
        for line in lines if _MARKED.search(line) for _ in range(times)
    ]
    return lines + swapped


def train_field(lines: list[str], kinds: Sequence[str], ridge: float = 0.02, steps: int = 150, swaps: int = 2) -> WordField:
    """Fits the field to labelled lines by gradient ascent on their likelihood."""
    # A word of one line only, such as a name, is known by its signs alone, as new ones will be.
    lines_with = Counter(name for words, _ in read_labelled(lines, kinds) for name in set(map(_word_name, words)))
    examples = read_labelled(with_swaps(lines, swaps), kinds)
    features = {name for words, _ in examples for word in ["", *words] for name in word_features(word)}
    vocabulary = sorted(name for name in features if lines_with.get(name, 2) > 1)
    numbers = {name: number for number, name in enumerate(vocabulary)}
    truth = np.array([label for _, labels in examples for label in labels])
    seen = np.zeros((len(truth), len(AROUND), len(numbers)), np.float32)
    row, starts = 0, []
    for words, _ in examples:
        for place in range(len(words)):
            if not place or _ends_sentence(words[place - 1]):
                starts.append(row)
            for part, step in enumerate(AROUND):
                word = words[place + step] if 0 <= place + step < len(words) else ""
                seen[row, part, [numbers[name] for name in word_features(word) if name in numbers]] = 1
            row += 1
    seen = seen.reshape(len(truth), -1)
    lengths = np.diff([*starts, len(truth)])
    width, size = lengths.max(), len(kinds) + 1
    inside = np.arange(width) < lengths[:, None]
    places = np.where(inside, np.array(starts)[:, None] + np.arange(width), 0)
    pairs = np.zeros((size, size))
    follows = np.setdiff1d(np.arange(1, len(truth)), starts)
    np.add.at(pairs, (truth[follows - 1], truth[follows]), 1)
    weights, moves = np.zeros((seen.shape[1], size), np.float32), np.zeros((size, size))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(steps):
        padded = (seen @ weights).astype(float)[places]
        forward, backward = padded.copy(), np.zeros_like(padded)
        for step in range(1, width):
            reached = padded[:, step] + np.logaddexp.reduce(forward[:, step - 1, :, None] + moves, axis=1)
            forward[:, step] = np.where(inside[:, step, None], reached, forward[:, step - 1])
        for step in range(width - 2, -1, -1):
            onward = np.logaddexp.reduce(moves + (padded[:, step + 1] + backward[:, step + 1])[:, None, :], axis=2)
            backward[:, step] = np.where(inside[:, step + 1, None], onward, 0.0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        error = -np.exp(forward + backward - total[:, None, None])[inside]
        error[np.arange(len(truth)), truth] += 1
        missed = pairs.copy()
        for step in range(1, width):
            joint = forward[:, step - 1, :, None] + moves + (padded[:, step] + backward[:, step])[:, None, :] - total[:, None, None]
            missed -= np.exp(joint)[inside[:, step]].sum(axis=0)
        for values, change, square in zip((weights, moves), (seen.T @ error.astype(np.float32) - ridge * weights, missed - ridge * moves), squares, strict=True):
            square += change**2
            values += 0.05 * change / np.sqrt(square)
    return WordField(numbers, weights.reshape(len(AROUND), len(numbers), size), moves)
