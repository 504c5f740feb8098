"""Quality rules for text, with thresholds that provably reject few good documents.

Each rule rejects documents whose value of one measure lies beyond a threshold. The
thresholds come from labelled documents: a threshold may be used only if an exact
binomial bound shows that it rejects at most a set share of the good documents of its
stratum. The bound allows for the number of thresholds that are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import mix, slices, texts, word_hashes
from bidscope.sources.tables import stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"

# Candidate thresholds of each rule, from harsh to lenient. Every measure is a share or
# a length that is high for bad text.
RULES = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5),
    "repeat_share": (0.1, 0.2, 0.3, 0.4),
    "word_length": (8.0, 10.0, 12.0, 16.0),
}

# Good documents of a stratum that all rules together may reject, and the chance that
# any of the bounds is wrong.
FALSE_REJECTION = 0.02
ERROR_CHANCE = 0.05


def text_measures(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, lines, repeated lines, words in repeated windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if len(words) > 3:
        hashes = word_hashes(words)
        windows = mix(mix(hashes[:-2], hashes[1:-1]), hashes[2:])
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            repeated = len(np.unique(np.concatenate([starts, starts + 1, starts + 2])))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        measured = np.array([text_measures(text) for text in texts(batch.column("text"))], np.int64).reshape(-1, len(_MEASURES))
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("stratum"), *map(pa.array, measured.T.copy())], ["doc_id", "stratum", *_MEASURES]
        )


def binomial_upper_bound(rejected: int, total: int, chance: float) -> float:
    """The exact (Clopper-Pearson) upper bound of a share after ``rejected`` of ``total``,
    wrong with probability ``chance`` at most."""
    if total == 0 or rejected >= total:
        return 1.0
    counts = np.arange(rejected + 1)
    ways = np.array([lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1) for k in counts])
    low, high = rejected / total, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if middle >= 1.0:
            break
        terms = ways + counts * log(max(middle, 1e-300)) + (total - counts) * log1p(-middle)
        top = terms.max()
        if top + log(np.exp(terms - top).sum()) > log(chance):
            low = middle
        else:
            high = middle
    return high


def control_thresholds(
    counts: dict[tuple[str, str, float], tuple[int, int]], false_rejection: float = FALSE_REJECTION, error_chance: float = ERROR_CHANCE
) -> dict[tuple[str, str], float]:
    """For each stratum and rule, the harshest threshold shown to be safe.

    ``counts`` has, by stratum, rule and threshold, how many good documents it rejects
    and how many there are. Each rule gets an equal part of ``false_rejection``, and
    each bound an equal part of ``error_chance``. A rule without a safe threshold in a
    stratum is missing from the result and not applied there.
    """
    share = false_rejection / len(RULES)
    chance = error_chance / max(1, len(counts))
    safe: dict[tuple[str, str], float] = {}
    for (stratum, rule, threshold), (rejected, total) in sorted(counts.items()):
        if (stratum, rule) not in safe and rejected <= share * total and binomial_upper_bound(rejected, total, chance) <= share:
            safe[stratum, rule] = threshold
    return safe


def _shares(measured: DataFrame) -> DataFrame:
    def ratio(top: str, bottom: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom)), F.lit(0.0))

    return measured.withColumns(
        {
            "symbol_share": ratio("n_symbols", "word_chars"),
            "dup_line_share": ratio("n_dup_lines", "n_lines"),
            "repeat_share": ratio("n_repeat_words", "n_words"),
            "word_length": ratio("word_chars", "n_words"),
        }
    )


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The measures of every row of ``documents`` and whether it is kept.

    Returns ``doc_id``, the measures, ``base_failed`` (under 50 words, or more than half
    of the words in repeated three-word windows), ``broken_rules`` and ``kept``.
    ``labels`` marks good documents by ``quality`` 1. Documents without a stratum form
    one of their own. With no or few labels no threshold is safe and only ``base_failed``
    rejects. Null and blank texts have no words and fail it.
    """
    measured = stored(
        documents.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")).mapInArrow(
            _measure, f"doc_id long, stratum string, {', '.join(f'{name} long' for name in _MEASURES)}"
        ),
        "text-measures",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = _shares(measured).withColumn("base_failed", failed)
    good = shares.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").where(~failed)
    rejections = [
        F.count_if(F.col(rule) > threshold).alias(f"{rule} {number}") for rule, cuts in RULES.items() for number, threshold in enumerate(cuts)
    ]
    counts = {
        (row["stratum"], rule, threshold): (row[f"{rule} {number}"], row["total"])
        for row in good.groupBy("stratum").agg(F.count("*").alias("total"), *rejections).collect()
        for rule, cuts in RULES.items()
        for number, threshold in enumerate(cuts)
    }
    safe = control_thresholds(counts)
    rows = [(name, {rule: cut for (own, rule), cut in safe.items() if own == name}) for name in {own for own, _ in safe}]
    cuts = documents.sparkSession.createDataFrame(rows, "stratum string, cuts map<string, double>")
    broken = F.array_compact(F.array(*(F.when(F.col(rule) > F.col("cuts")[rule], F.lit(rule)) for rule in RULES)))
    return (
        shares.join(F.broadcast(cuts), "stratum", "left")
        .withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select("doc_id", *_MEASURES, "base_failed", "kept", "broken_rules")
    )
