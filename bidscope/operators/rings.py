"""Click fraud: dense groups of users and IP addresses that keep appearing together.

A member's core is the largest k for which it belongs to a group whose members all have
at least k partners inside the group. Cores are found from the partners alone: every
member starts with its number of partners, and repeatedly takes the largest h for which
h partners still have a value of h or more (Lü et al., "The H-index of a network node
and its relation to degree and coreness", 2016). Every member keeps how many partners it
has at each value, so that in each step only members whose value fell tell their partners.
An address that millions of users share is counted in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.operators.clicks import is_click
from bidscope.operators.identity import connected_components, numbered
from bidscope.operators.ids import with_primary_id
from bidscope.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from bidscope.sources.tables import stored

# First character of a member's key. Users sort before addresses, so the smallest key of
# a ring is its smallest user.
USER, IP = "0", "1"


def dense_cores(links: DataFrame) -> DataFrame:
    """``(id, core)`` of every id with a core of 2 or more.

    ``links`` has every pair of partners once in each direction, as ``id`` and ``partner``.
    It is read in each step and should be a stored table.
    """
    highest_first = Window.partitionBy("id").orderBy(F.desc("level"))
    no_levels = F.array().cast("array<struct<level: bigint, n: bigint>>")
    members = stored(
        links.groupBy("id").agg(F.count("*").alias("core")).select("id", F.lit(0).cast("bigint").alias("before"), "core", no_levels.alias("levels")),
        "partner-levels",
    )
    counted = False
    while fallen := members.where("core <> before").count():
        news = members.where("core <> before").select(F.col("id").alias("partner"), "before", "core")
        # A partner leaves its old level and enters the new one; level 1 is in no dense group.
        moves = F.inline(F.array(*[F.struct(F.col(at).alias("level"), F.lit(n).alias("n")) for at, n in (("before", -1), ("core", 1))]))
        told = links.join(bounded_broadcast(news, fallen), "partner").select("id", moves).where("level > 1")
        moved = stored(told.groupBy("id", "level").agg(F.sum("n").alias("n")), "level-moves")
        left, same = members.where("core > 1"), None
        if counted and moved.count() <= BROADCAST_MAX_ROWS:
            # Members that were told nothing keep their levels and need no shuffle.
            reached_by = F.broadcast(moved.select("id").distinct())
            same = left.join(reached_by, "id", "left_anti").select("id", F.col("core").alias("before"), "core", "levels")
            left = left.join(reached_by, "id", "left_semi")
        levels = (
            moved.select("id", "level", "n", F.lit(None).cast("bigint").alias("before"))
            .unionAll(left.select("id", F.inline("levels"), F.lit(None)))
            .unionAll(left.select("id", F.lit(0), F.lit(0), "core"))
            .groupBy("id", "level")
            .agg(F.sum("n").alias("n"), F.max("before").alias("before"))
        )
        reached = levels.withColumn("reached", F.least("level", F.sum("n").over(highest_first)))
        changed = (
            reached.groupBy("id")
            .agg(
                F.max("before").alias("before"),
                F.max("reached").alias("core"),
                F.collect_list(F.when(F.col("n") > 0, F.struct("level", "n"))).alias("levels"),
            )
            .where("before is not null")
        )
        counted = True
        members = stored(changed if same is None else changed.unionAll(same), "partner-levels")
    return members.where("core > 1").select("id", "core")


def click_rings(log: DataFrame) -> DataFrame:
    """Every user and IP address that appear together, with their clicks, core and ring.

    A ring is a connected group of members with a core of 2 or more, named by its
    smallest user; other members have no ring. Rows without a device ID or an address
    count nowhere. Repeated rows only add clicks.
    """
    seen = with_primary_id(log.where(not_blank("ip")))
    pairs = stored(
        seen.groupBy(F.concat(F.lit(USER), "user_id").alias("user"), F.concat(F.lit(IP), "ip").alias("ip"))
        .agg(F.count_if(is_click()).alias("clicks")),
        "address-links",
    )
    both = pairs.select(F.col("user").alias("id"), "clicks").unionAll(pairs.select("ip", "clicks"))
    members = stored(both.groupBy("id").agg(F.count("*").alias("links"), F.sum("clicks").alias("clicks")), "address-members")
    # Members with several partners are numbered in the order of their keys: numbers are
    # shorter, and the smallest one of a ring is still its smallest user.
    numbers = numbered(members.where("links > 1"))
    edges = (
        pairs.join(numbers.select(F.col("id").alias("user"), F.col("number").alias("src")), "user")
        .join(numbers.select(F.col("id").alias("ip"), F.col("number").alias("dst")), "ip")
        .select("src", "dst")
    )
    links = stored(edges.unionAll(edges.select("dst", "src")).toDF("id", "partner"), "numbered-links")
    cores = dense_cores(links)
    dense = cores.select("id")
    inside = (
        links.where("id < partner").toDF("src", "dst")
        .join(dense.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(dense.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    rings = connected_components(inside, dense)
    first = rings.where("id = component").select("component")
    names = numbers.select(F.col("number").alias("component"), F.expr("substr(id, 2)").alias("ring")).join(first, "component")
    found = (
        cores.join(rings, "id")
        .join(bounded_broadcast(names, first.count()), "component")
        .select(F.col("id").alias("number"), "core", "ring")
        .join(numbers, "number")
    )
    return members.join(found, "id", "left").select(
        F.when(F.col("id").startswith(USER), "user").otherwise("ip").alias("kind"),
        F.expr("substr(id, 2)").alias("member"),
        "links",
        "clicks",
        F.coalesce("core", F.lit(1)).cast("int").alias("core"),
        "ring",
    )
