"""Small mergeable summaries of each day that answer questions over any span of days.

An audience is kept as a theta sketch: sketches of several days unite without counting a
user twice, and two of them intersect. Prices are kept as a quantile sketch, whose answers
are prices that occurred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.joins import bounded_broadcast
from bidscope.sources.tables import stored

AUDIENCE_SUMMARY = "tag string, audience binary, sample array<bigint>"
PRICE_SUMMARY = "adplatformproviderid int, hour string, prices binary"

# Of each tag and day, the users with the smallest hashes. Two tags that share a
# twentieth of their users have about 13 users in common among these, so that fewer than
# one such pair in 100,000 is missed.
SAMPLED_USERS = 256

# An audience takes up to 32 KB, so that at most 160 MB are broadcast.
BROADCAST_AUDIENCES = 5_000

# Prices that a sketch tells apart; the rank of an answer is off by about 0.3 % at most.
PRICE_DETAIL = 1000

PERCENTS = (10, 25, 50, 75, 90, 99)


def audience_summaries(tagged: DataFrame) -> DataFrame:
    """``(day, tag, audience, sample)`` from rows of ``(day, user_id, tag)``, repeats allowed."""
    sketches = tagged.groupBy("day", "tag").agg(F.theta_sketch_agg("user_id").alias("audience"))
    smallest = F.row_number().over(Window.partitionBy("day", "tag").orderBy("user"))
    samples = (
        tagged.select("day", "tag", F.xxhash64("user_id").alias("user")).distinct()
        .withColumn("place", smallest)
        .where(F.col("place") <= SAMPLED_USERS)
        .groupBy("day", "tag")
        .agg(F.collect_list("user").alias("sample"))
    )
    return sketches.join(samples, ["day", "tag"])


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, users_a, users_b, users_both)`` for tags that share users.

    The sizes are estimates, exact up to some 4,000 users. Only pairs of tags that have a
    sampled user in common are looked at; tags that share few of their users may be left out.
    """
    audiences = stored(summaries.groupBy("tag").agg(F.theta_union_agg("audience").alias("audience")), "audiences")
    sampled = stored(summaries.select("tag", F.explode("sample").alias("user")).distinct(), "sampled-users")
    pairs = (
        sampled.withColumnRenamed("tag", "tag_a").join(sampled.withColumnRenamed("tag", "tag_b"), "user")
        .where("tag_a < tag_b").select("tag_a", "tag_b").distinct()
    )
    tags = audiences.count()
    for side in ("a", "b"):
        own = audiences.select(F.col("tag").alias(f"tag_{side}"), F.col("audience").alias(side))
        pairs = pairs.join(bounded_broadcast(own, tags, BROADCAST_AUDIENCES), f"tag_{side}")
    return pairs.select(
        "tag_a", "tag_b", F.theta_sketch_estimate("a").alias("users_a"), F.theta_sketch_estimate("b").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("users_both"),
    )


def price_summaries(log: DataFrame) -> DataFrame:
    """``(day, adplatformproviderid, hour, prices)`` of the auctions won; the hour is text as stored."""
    price = F.col("winprice")
    won = log.where("iseffective = 1 and isbilling = 1 and iswin = 1").where((price > 0) & (price < float("inf")))
    return won.groupBy(
        F.substring("requestdate", 1, 10).alias("day"), "adplatformproviderid", F.substring("requestdate", 1, 13).alias("hour")
    ).agg(F.kll_sketch_agg_double(price / 1000, F.lit(PRICE_DETAIL)).alias("prices"))


def price_landscape(summaries: DataFrame) -> DataFrame:
    """Per channel and percentage: the auctions won and the price that covers so many of them."""
    merged = summaries.groupBy("adplatformproviderid").agg(F.kll_merge_agg_double("prices", F.lit(PRICE_DETAIL)).alias("prices"))
    steps = F.array(*[
        F.struct(F.lit(percent).alias("percent"), F.kll_sketch_get_quantile_double("prices", F.lit(percent / 100)).alias("price"))
        for percent in PERCENTS
    ])
    return merged.select("adplatformproviderid", F.kll_sketch_get_n_double("prices").alias("wins"), F.inline(steps)).select(
        "adplatformproviderid", "percent", "wins", "price"
    )
