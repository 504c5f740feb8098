"""Mixing documents so that the domains' shares of all tokens match target weights.

A small classifier, learnt from labelled documents, gives each document a share in every
domain. Each document then gets a rate, how often it is to be used, such that the
expected tokens of each domain match the targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.sources.tables import stored

# At most this many labelled documents teach the classifier, chosen by a hash of their ids.
LABELLED_ROWS = 5_000

# Words that speak for each domain.
CUES = 80

# A document without cue words counts as this many words of the average document.
PRIOR_WORDS = 0.5

STEPS = 40
TOLERANCE = 1e-3


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda word: word != "")


class DomainClassifier:
    """Shares of a document in each domain, from the cue words in it.

    ``chances`` has, for each domain's list of cues, the chance that a document with one
    of them is of each domain; ``prior`` is each domain's share of labelled documents.
    """

    def __init__(self, cues: dict[str, list[str]], chances: dict[str, dict[str, float]], prior: dict[str, float]) -> None:
        self.cues, self.chances, self.prior = cues, chances, prior

    def shares(self, found: Column) -> list[Column]:
        """One column for each domain, summing to 1; ``found`` has the text's cue words."""
        counts = {domain: F.size(F.array_intersect(found, F.array(*map(F.lit, own)).cast("array<string>"))) for domain, own in self.cues.items()}
        total = F.lit(PRIOR_WORDS)
        for count in counts.values():
            total = total + count
        shares = []
        for domain in self.cues:
            weight = F.lit(PRIOR_WORDS * self.prior[domain])
            for own, count in counts.items():
                weight = weight + count * self.chances[own][domain]
            shares.append(weight / total)
        return shares

    def measured(self, documents: DataFrame) -> DataFrame:
        """Adds ``n_tokens`` (words) and ``shares`` to the rows."""
        every = sorted({word for own in self.cues.values() for word in own})
        words = documents.withColumn("words", _words(F.col("text")))
        found = words.withColumns(
            {"n_tokens": F.size("words").cast("long"), "found": F.array_intersect("words", F.array(*map(F.lit, every)).cast("array<string>"))}
        ).drop("words")
        return found.withColumn("shares", F.array(*self.shares(F.col("found")))).drop("found")


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: list[str], domain: str = "lang") -> DomainClassifier:
    """Learns the ``domains`` from the documents whose ids are in ``labelled``.

    Column ``domain`` of ``documents`` has the label. It is read for the labelled rows
    only. Without labelled rows all domains are equally likely for every document.
    """
    chosen = labelled.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    examples = documents.select("doc_id", F.col(domain).alias("domain"), "text").where(F.col("domain").isin(domains)).join(F.broadcast(chosen), "doc_id")
    words = stored(examples.select("doc_id", "domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")), "domain-words")
    sizes = {row.domain: row.docs for row in words.groupBy("domain").agg(F.count_distinct("doc_id").alias("docs")).collect()}
    total = sum(sizes.values())
    if not total:
        even = {name: 1 / len(domains) for name in domains}
        return DomainClassifier({name: [] for name in domains}, {name: even for name in domains}, even)
    size = F.create_map(*(F.lit(value) for name in domains for value in (name, float(sizes.get(name, 0) + 1))))
    rates = words.groupBy("word", "domain").agg(F.count("*").alias("docs")).withColumn("rate", F.col("docs") / size[F.col("domain")])
    by_word = Window.partitionBy("word")
    by_domain = Window.partitionBy("domain").orderBy(F.desc("lead"), "word")
    cues = (
        rates.withColumn("lead", 2 * F.col("rate") - F.sum("rate").over(by_word))
        .where("lead > 0")
        .withColumn("place", F.row_number().over(by_domain))
        .where(F.col("place") <= CUES)
        .select("word", F.col("domain").alias("cue_of"))
    )
    cues = stored(cues, "domain-cues")
    lists: dict[str, list[str]] = {name: [] for name in domains}
    for row in cues.orderBy("word").collect():
        lists[row.cue_of].append(row.word)
    uses = {
        (row.cue_of, row.domain): row.rate
        for row in words.join(F.broadcast(cues), "word").groupBy("cue_of", "domain").agg((F.count("*") / F.first(size[F.col("domain")])).alias("rate")).collect()
    }
    chances = {}
    for own in domains:
        # A domain without examples is never recognised, so no document is changed for its sake.
        weights = {name: uses.get((own, name), 0.0) + 1e-6 if name in sizes else 0.0 for name in domains}
        chances[own] = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    return DomainClassifier(lists, chances, {name: sizes.get(name, 0) / total for name in domains})


class Rates:
    """Document rates as a function of their shares: the steps of the descent so far."""

    def __init__(self, steps: list[list[float]]) -> None:
        self.steps = steps

    def column(self, shares: Column) -> Column:
        rate = F.lit(1.0)
        for step in self.steps:
            change = F.lit(0.0)
            for place, slope in enumerate(step):
                change = change + shares[place] * slope
            rate = F.greatest(F.lit(0.0), rate - change)
        return rate


def fit_rates(measured: DataFrame, targets: list[float]) -> Rates:
    """Nonnegative rates by projected-gradient least squares.

    ``measured`` has ``n_tokens`` and ``shares``. Minimises the squared differences
    between the domains' expected tokens and their targets, each relative to the tokens
    of the domain. Documents are scaled by their length, so a document's step depends on
    its shares only, and each step needs one sum over all documents. The token budget is
    the smallest at which no domain has to shrink.
    """

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("n_tokens") * F.col("shares")[place]) for place in range(len(targets))]
        return [value or 0.0 for value in measured.agg(*sums).first()]

    start = totals(F.lit(1.0))
    budget = max((have / target for have, target in zip(start, targets, strict=True) if target > 0), default=0.0)
    steps: list[list[float]] = []
    now = start
    for _ in range(STEPS):
        gaps = [(have - target * budget) / first if first else 0.0 for have, target, first in zip(now, targets, start, strict=True)]
        if max(map(abs, gaps), default=0.0) <= TOLERANCE:
            break
        steps.append(gaps)
        now = totals(Rates(steps).column(F.col("shares")))
    return Rates(steps)


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], domain: str = "lang") -> DataFrame:
    """``(doc_id, n_tokens, shares, rate)`` for every row of ``documents``.

    ``targets`` are the wanted token shares by domain and sum to 1; ``shares`` maps each
    domain to the document's share in it. ``n_tokens`` counts words. A null or blank
    text has no tokens and the shares of an average document. An empty table gives an
    empty result. Repeated rows have a rate each.
    """
    domains = sorted(targets)
    classifier = learn_domains(documents, labelled, domains, domain)
    measured = stored(classifier.measured(documents.select("doc_id", "text")).drop("text"), "domain-shares")
    rates = fit_rates(measured, [targets[name] for name in domains])
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return measured.select("doc_id", "n_tokens", named.alias("shares"), rates.column(F.col("shares")).alias("rate"))


def mixed(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], domain: str = "lang") -> DataFrame:
    """The rows of ``documents``, each as often as its rate says.

    A rate of 1.3 gives one copy, and a second in three of ten cases, by a hash of the
    row's id and text. The token budget leaves room for every domain, so a rate between a
    half and one, as mixed documents of a large domain get, gives one copy. All columns
    stay as they are.
    """
    domains = sorted(targets)
    classifier = learn_domains(documents, labelled, domains, domain)
    rows = classifier.measured(documents.select(F.struct("*").alias("row"), "text"))
    rates = fit_rates(stored(rows.select("n_tokens", "shares"), "domain-shares"), [targets[name] for name in domains])
    chance = F.pmod(F.xxhash64("row.doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    rate = rates.column(F.col("shares"))
    copies = F.floor(F.when(rate.between(0.5, 1.0), 1.0).otherwise(rate) + chance).cast("int")
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
