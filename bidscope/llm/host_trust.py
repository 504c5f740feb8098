"""Which web pages to take: rules by address, and trust that spreads over links.

Addresses that a rule fits get its verdict. The other pages follow the standing of their
host: trust flows from hosts with allowed pages along links, distrust flows from hosts
with blocked pages against them (who links to a bad host is suspect), each as a
personalised PageRank over the graph of hosts.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.sources.tables import stored


class Rule(NamedTuple):
    """Fits pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

DAMPING = 0.85

# Ranks count as final when a step adds no more than this share to any host's rank.
TOLERANCE = 1e-4

# A host is blocked when distrust makes up more than this share of its standing.
BLOCK_SHARE = 0.5


def host_of(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: F.Column) -> F.Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own in sorted(rules, key=lambda own: len(own.host + own.path)):
        fits = ((F.col("host") == own.host) | F.col("host").endswith(f".{own.host}")) & F.col("path").startswith(own.path)
        rule = F.when(fits, own.host + own.path).otherwise(rule)
        verdict = F.when(fits, own.verdict).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, links)``: how often pages of one host link to another host.

    ``pages`` has ``host`` and ``html``. Links without a host of their own stay on their
    host and do not count.
    """
    target = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^\s"'>]+)"""
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(target), 1)).alias("url"))
    found = links.select("src", host_of(F.regexp_replace("url", "^//", "http://")).alias("dst"))
    return found.where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, total: float | None = None, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``(host, rank)`` for every host that ``seeds`` reach.

    ``links`` is ``(src, dst, links)``, ``seeds`` is ``(host, weight)``. The seeds have a
    share of 1 - ``damping``, by their weight out of ``total`` (by default that of all
    seeds; ranks of different seeds compare only under one total). Every step passes on what the one before
    it added. A host that is reached for the first time gains its whole rank, so the
    steps go on to the end of every chain of links. Hosts without links pass nothing on.
    Without seeds the result is empty.
    """
    own = seeds.agg(F.sum("weight")).first()[0]
    if not own:
        return seeds.select("host", F.col("weight").cast("double").alias("rank")).limit(0)
    shares = links.groupBy("src").agg(F.sum("links").alias("all"))
    moves = stored(links.join(shares, "src").select("src", "dst", (damping * F.col("links") / F.col("all")).alias("share")), "host-moves")
    home = (1 - damping) * F.col("weight") / (total or own)
    ranks = stored(seeds.select("host", home.alias("rank"), home.alias("gain")), "host-seeds")
    gained = 1.0
    while gained > tolerance:
        for _ in range(4):
            gain = F.col("gain") * F.col("share")
            # A gain too small for a double is none.
            moved = ranks.join(moves, ranks.host == moves.src).select(F.col("dst").alias("host"), gain.alias("rank"), gain.alias("gain")).where("gain > 0")
            before = ranks.select("host", "rank", F.lit(0.0).alias("gain"))
            ranks = moved.unionByName(before).groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("gain").alias("gain"))
        ranks = stored(ranks, "host-ranks")
        gained = ranks.agg(F.max(F.col("gain") / F.col("rank"))).first()[0]
    return ranks.select("host", "rank")


def page_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. The seeds are the hosts with pages
    that a rule allows or blocks, weighted by their number. ``distrust`` is the share of
    distrust in the host's standing; a host that neither kind of seed reaches has 0.5
    and its pages are allowed. A url that is null or has no ``://`` has an empty host
    and path. Repeated rows are judged alike.
    """
    judged = with_rule(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html"), rules)
    links = stored(host_links(judged), "host-links")
    seeds = stored(judged.where("host <> '' and rule is not null").groupBy("host", "rule_verdict").agg(F.count("*").alias("weight")), "host-votes")
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    # Each page counts alike, for or against its host.
    votes = seeds.agg(F.sum("weight")).first()[0]
    trust = spread(links, seeds.where("rule_verdict = 'allow'").select("host", "weight"), votes)
    distrust = spread(against, seeds.where("rule_verdict = 'block'").select("host", "weight"), votes)
    standing = stored(
        trust.withColumnRenamed("rank", "good")
        .join(distrust.withColumnRenamed("rank", "bad"), "host", "full")
        .select("host", (F.coalesce("bad", F.lit(0.0)) / (F.coalesce("bad", F.lit(0.0)) + F.coalesce("good", F.lit(0.0)))).alias("distrust")),
        "host-standing",
    )
    share = F.coalesce("distrust", F.lit(0.5))
    by_host = F.when(share > BLOCK_SHARE, "block").otherwise("allow")
    return (
        judged.drop("html").join(standing, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_host).alias("verdict"), share.alias("distrust"))
    )
