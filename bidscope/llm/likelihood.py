"""Log-likelihood of texts under a subword language model, over all segmentations.

The model draws words one after the other. A word can be cut into the pieces of an
existing subword vocabulary in many ways; its probability is the sum over all of them, by
a forward recursion in log space. Every word of the training documents is a piece of its
own too, as likely as it is frequent, so the pieces mainly have to spell new words. The
vocabulary's own scores are merge ranks rather than probabilities; the pieces'
probabilities are estimated from the different words of the training documents.

Word counts cover the whole corpus. Words that make up at least one in ``COMMON_WORDS``
of all tokens, of which there can be no more than that, are scored where the texts are
read; the others meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bidscope.llm.text import lower_words, slices, utf8_texts, word_hashes
from bidscope.sources.tables import stored

COMMON_WORDS = 1_000_000

# The end of a text, which is counted like a word; no word has a line break.
END = b"\n"

# Different words that a task counts before it passes its counts on.
COUNTED_WORDS = 400_000

_SPACE = "▁"


def _word_batch(trained: Counter, other: Counter) -> pa.RecordBatch:
    words = list(trained.keys() | other.keys())
    return pa.record_batch(
        [pa.array(words, pa.binary()), pa.array([trained[word] for word in words], pa.int64()), pa.array([other[word] for word in words], pa.int64())],
        ["word", "trained", "other"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trained, other = Counter(), Counter()
    for batch in slices(batches):
        for text, held_out in zip(utf8_texts(batch.column("text")), batch.column("held_out").to_pylist(), strict=True):
            counts = other if held_out else trained
            counts.update(lower_words(text))
            counts[END] += 1
        if len(trained) + len(other) > COUNTED_WORDS:
            yield _word_batch(trained, other)
            trained, other = Counter(), Counter()
    yield _word_batch(trained, other)


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    model = SentencePieceProcessor(model_file=vocabulary)
    totals = np.zeros(model.get_piece_size(), np.int64)
    for batch in slices(batches):
        words = [word.decode("utf-8", "replace") for word in batch.column("word").to_pylist()]
        pieces = [piece for own in model.encode(words, num_threads=1) for piece in own]
        totals += np.bincount(np.array(pieces, np.int64), minlength=len(totals))
    found = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(found), pa.array(totals[found])], ["piece", "uses"])


class PieceLattice:
    """Log-probabilities of words, summed over all ways to cut them into pieces."""

    def __init__(self, scores: dict[str, float], byte_scores: list[float]) -> None:
        self.scores, self.byte_scores = scores, byte_scores
        self.beginnings = {piece[:size] for piece in scores for size in range(1, len(piece) + 1)}

    def score(self, word: str) -> float:
        """Natural log of the word's probability. A character that no piece has is
        spelt in bytes."""
        text = _SPACE + word
        into: list[list[float]] = [[] for _ in range(len(text) + 1)]
        into[0].append(0.0)
        for start in range(len(text)):
            arrived = into[start]
            if not arrived:
                continue
            if len(arrived) == 1:
                here = arrived[0]
            else:
                top = max(arrived)
                here = top + log(sum(exp(path - top) for path in arrived))
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if piece not in self.beginnings:
                    break
                if piece in self.scores:
                    into[end].append(here + self.scores[piece])
            if text[start] not in self.scores:
                spelt = text[start].encode("utf-8", "surrogatepass")
                into[start + 1].append(here + sum(self.byte_scores[byte] for byte in spelt))
        top = max(into[-1])
        return top + log(sum(exp(path - top) for path in into[-1]))


def piece_lattice(vocabulary: str, uses: dict[int, int]) -> PieceLattice:
    """The lattice with each piece's share of all pieces used, every count raised by one."""
    model = SentencePieceProcessor(model_file=vocabulary)
    total = log(sum(uses.values()) + model.get_piece_size())
    scores, byte_scores = {}, [0.0] * 256
    for piece in range(model.get_piece_size()):
        score = log(uses.get(piece, 0) + 1) - total
        if model.is_byte(piece):
            byte_scores[int(model.id_to_piece(piece)[3:-1], 16)] = score
        elif not (model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece)):
            scores[model.id_to_piece(piece)] = score
    return PieceLattice(scores, byte_scores)


def word_scores(words: list[bytes], uses: np.ndarray, lattice: PieceLattice, tokens: int, different: int) -> np.ndarray:
    """Natural logs of the words' probabilities, which sum to 1 over all possible words.

    ``uses`` are the words' counts among the ``tokens`` training tokens, ``different`` of
    which differ. A token is spelt in pieces as often as training met a new word.
    """
    new = log(different + 1)
    spelt = np.array([0.0 if word == END else new + lattice.score(word.decode("utf-8", "replace")) for word in words])
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(uses), spelt) - log(tokens + different + 2)


def _score_words(batches: Iterator[pa.RecordBatch], lattice: PieceLattice, tokens: int, different: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        scores = word_scores(words, batch.column("trained").to_numpy(), lattice, tokens, different)
        codes = np.fromiter(map(_word_code, words), np.uint64, len(words)).view(np.int64)
        yield pa.record_batch([pa.array(codes), batch.column("trained"), batch.column("seen"), pa.array(scores)], ["code", "trained", "seen", "piece_score"])


def _word_code(word: bytes) -> int:
    return int(word_hashes([word])[0])


def _score_common(batches: Iterator[pa.RecordBatch], codes: np.ndarray, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over each text's common words, and the codes of its other words.

    ``codes`` is sorted; ``table`` has a row for each: known, count score, piece score.
    """
    for batch in slices(batches):
        sums, sizes, rest = [], [], []
        for text in utf8_texts(batch.column("text")):
            own = word_hashes([*lower_words(text), END]).view(np.int64)
            places = np.minimum(np.searchsorted(codes, own), max(0, len(codes) - 1))
            common = codes[places] == own if len(codes) else np.zeros(len(own), bool)
            sums.append(table[places[common]].sum(axis=0))
            sizes.append(len(own))
            rest.append(own[~common])
        known, base, score = np.array(sums).reshape(-1, 3).T.copy()
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in rest])]).astype(np.int32)
        columns = [
            batch.column("doc_id"), batch.column("held_out"), pa.array(sizes, pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rest))),
        ]
        yield pa.record_batch(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"])


def text_likelihoods(documents: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Log10 probabilities of every whole text of ``documents``.

    Rows for which ``held_out`` is true are scored but teach nothing. ``vocabulary`` is
    the file of a SentencePiece vocabulary with byte pieces, at the same path on every
    machine. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words, and the end of the
    text), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (of
    whole words by their counts plus one) and ``score`` (of the subword model). Null and
    blank texts consist of their end alone; each of several equal rows is scored.
    """
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = (
        rows.select("text", "held_out")
        .mapInArrow(_count_words, "word binary, trained long, other long")
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum(F.col("trained") + F.col("other")).alias("seen"))
    )
    words = stored(counted, "word-counts")
    trained = F.col("trained")
    tokens, different, seen = (value or 0 for value in words.agg(F.sum(trained), F.count_if(trained > 0), F.sum("seen")).first())
    pieces = words.where((trained > 0) & (F.col("word") != F.lit(END))).mapInArrow(partial(_count_pieces, vocabulary=vocabulary), "piece long, uses long")
    uses = {row.piece: row.uses for row in pieces.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    lattice = piece_lattice(vocabulary, uses)
    total = F.log10(F.lit(float(tokens + different + 1)))
    scored = stored(
        words.mapInArrow(partial(_score_words, lattice=lattice, tokens=tokens, different=different), "code long, trained long, seen long, piece_score double").select(
            "code",
            "seen",
            (F.col("trained") > 0).cast("long").alias("known"),
            (F.log10(F.col("trained") + 1.0) - total).alias("count_score"),
            (F.col("piece_score") / log(10)).alias("piece_score"),
        ),
        "word-scores",
    )
    is_common = F.col("seen") * COMMON_WORDS >= seen
    common = scored.where(is_common).orderBy("code").select("code", "known", "count_score", "piece_score").toArrow()
    table = np.column_stack([common.column(name).to_numpy() for name in ("known", "count_score", "piece_score")]).astype(float)
    first = stored(
        rows.mapInArrow(
            partial(_score_common, codes=common.column("code").to_numpy(), table=table),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rest array<long>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "common-word-scores",
    )
    others = (
        first.select("row", F.explode("rest").alias("code"))
        .join(scored.where(~is_common), "code")
        .groupBy("row")
        .agg(F.sum("known").alias("more_known"), F.sum("count_score").alias("more_base"), F.sum("piece_score").alias("more_score"))
    )
    return first.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
