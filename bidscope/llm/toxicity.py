"""Toxicity scores from a counterfactually regularised word classifier.

The classifier is a logistic regression over the words of a text. While it is fitted,
identity words of the labelled texts are swapped for other words of their group, and
every change of the score that this causes is penalised. A neutral mention of a group
therefore moves the score little, even where the labels are skewed against it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import slices, texts
from bidscope.sources.tables import stored

# Words of one group are interchangeable in a sentence; a score should not tell them apart.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("old", "young", "elderly"),
    ("disabled", "blind", "deaf"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("american", "european", "chinese", "mexican", "russian", "indian"),
)
_GROUP_OF = {word: group for group in IDENTITY_GROUPS for word in group}

# At most this many labelled rows are used to fit the classifier, chosen by a hash of
# their ids.
LABELLED_ROWS = 20_000

# A word becomes a feature when its log-likelihood ratio with the label is at least
# this, about one chance in a million for a word that has nothing to do with it.
LEAST_EVIDENCE = 24.0

# Lengths of the word beginnings that are features beside the words.
BEGINNINGS = (4, 5)

REJECT_SCORE = 0.7

# Different words that a task counts before it hands on their counts.
COUNTED_WORDS = 200_000

_WORDS = re.compile(r"\w+")


def word_features(text: str) -> set[str]:
    """The distinct words of a text, and the beginnings that inflected forms share.

    Identity words have no beginnings: these would carry a group's weight past the swaps.
    """
    words = set(_WORDS.findall(text.lower()))
    others = words - _GROUP_OF.keys()
    return words.union(*({word[:size] + "*" for word in others if len(word) > size} for size in BEGINNINGS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts (``n``) and toxic texts (``a``) each word stands, for a part of them."""
    counts: Counter[str] = Counter()
    toxic: Counter[str] = Counter()
    for batch in slices(batches):
        for label, text in zip(batch.column("toxic").to_pylist(), texts(batch.column("text")), strict=True):
            words = word_features(text)
            counts.update(words)
            if label:
                toxic.update(words)
        if len(counts) > COUNTED_WORDS:
            yield _count_batch(counts, toxic)
            counts.clear()
            toxic.clear()
    yield _count_batch(counts, toxic)


def _count_batch(counts: Counter[str], toxic: Counter[str]) -> pa.RecordBatch:
    words = list(counts)
    return pa.record_batch(
        [pa.array(words, pa.string()), pa.array([toxic[word] for word in words], pa.int64()), pa.array(counts.values(), pa.int64())], ["word", "a", "n"]
    )


def _telling_features(batches: Iterator[pa.RecordBatch], telling: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = [sorted(telling & word_features(text)) for text in texts(batch.column("text"))]
        yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["doc_id", "toxic", "words"])


def _xlogx(column: F.Column) -> F.Column:
    return F.when(column > 0, column * F.log(column)).otherwise(0.0)


def _telling_words(words: DataFrame, toxic: int, total: int) -> DataFrame:
    """Words whose share differs between toxic and other texts beyond chance."""
    counts = words.groupBy("word").agg(F.sum("a").cast("double").alias("a"), F.sum("n").cast("double").alias("n"))
    a, b = F.col("a"), F.col("n") - F.col("a")
    c, d = toxic - a, (total - toxic) - b
    ratio = 2 * (
        _xlogx(a) + _xlogx(b) + _xlogx(c) + _xlogx(d) + _xlogx(F.lit(float(total)))
        - _xlogx(a + b) - _xlogx(c + d) - _xlogx(a + c) - _xlogx(b + d)
    )
    return counts.where((ratio >= LEAST_EVIDENCE) | F.col("word").isin(list(_GROUP_OF))).select("word")


def fit_weights(rows: list[list[str]], labels: np.ndarray, fairness: float = 5.0, ridge: float = 1e-5, steps: int = 1000) -> dict[str, float]:
    """Weights of the words, with the intercept under ``""``.

    ``rows`` are the features of each labelled text. Minimises the logistic loss plus
    ``fairness`` times the mean squared score change under identity swaps, by
    accelerated gradient descent. Each weight has its own step: the inverse of a bound on
    the loss' curvature there.
    """
    rows = [["", *row] for row in rows]
    swapped = [(word, other) for row in rows for word in row for other in _GROUP_OF.get(word, ()) if other != word]
    vocabulary = sorted({word for row in rows for word in row}.union(*swapped))
    number = {word: place for place, word in enumerate(vocabulary)}
    sizes = np.array([len(row) for row in rows])
    owners = np.repeat(np.arange(len(rows)), sizes)
    features = np.array([number[word] for row in rows for word in row], np.int64)
    left, right = np.array([(number[word], number[other]) for word, other in swapped], np.int64).reshape(-1, 2).T
    size = len(vocabulary)
    penalty = fairness / len(rows)
    curvature = np.bincount(features, sizes[owners], size) / (4 * len(rows)) + ridge
    curvature += 4 * penalty * (np.bincount(left, minlength=size) + np.bincount(right, minlength=size))
    weights = ahead = np.zeros(size)
    for step in range(steps):
        scores = np.bincount(owners, ahead[features], len(rows))
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / len(rows)
        change = 2 * penalty * (ahead[left] - ahead[right])
        slope = np.bincount(features, error[owners], size) + ridge * ahead + np.bincount(left, change, size) - np.bincount(right, change, size)
        moved = ahead - slope / curvature
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return dict(zip(vocabulary, weights.tolist(), strict=True))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Word weights learnt from the ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents``.

    Uses at most ``LABELLED_ROWS`` labelled rows. Rows whose id or label is null teach
    nothing; without any labelled text every score is 0.5. Of rows that share an id, the
    smallest text and the largest label count.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    labelled = stored(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
        "labelled-texts",
    )
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return {"": 0.0}
    counts = labelled.select("toxic", "text").mapInArrow(_count_words, "word string, a long, n long")
    # Few words pass the test, and the labelled rows are bounded: both fit the driver.
    telling = frozenset(row.word for row in _telling_words(counts, toxic, total).collect())
    rows = labelled.mapInArrow(partial(_telling_features, telling=telling), "doc_id long, toxic int, words array<string>").orderBy("doc_id").collect()
    return fit_weights([row.words for row in rows], np.array([row.toxic for row in rows], float))


def _scores(column: pa.Array, weights: dict[str, float]) -> np.ndarray:
    known = frozenset(weights) - {""}
    totals = [
        weights[""] + sum(weights[word] for word in sorted(known & word_features(text))) for text in texts(column)
    ]
    return 1 / (1 + np.exp(-np.clip(np.array(totals, float), -30, 30)))


def _score(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(batch.column("text"), weights))], ["doc_id", "score"])


def _clean(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield batch.filter(pa.array(_scores(batch.column("text"), weights) < REJECT_SCORE))


def toxicity_scores(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1; a null or empty text has the score
    of a text without any telling word."""
    return documents.select("doc_id", "text").mapInArrow(partial(_score, weights=weights), "doc_id long, score double")


def without_toxic(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of ``documents`` that score below ``REJECT_SCORE``, with all their columns."""
    return documents.mapInArrow(partial(_clean, weights=weights), documents.schema)
