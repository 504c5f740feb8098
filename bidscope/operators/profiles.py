"""Audience profiles: tag weights per user, their stored text form and history rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.joins import bounded_broadcast
from bidscope.sources.tables import stored


def user_profiles(tags: DataFrame, key: str = "user_id") -> DataFrame:
    """Total weight per (user, tag) over tag rows ``(key, tag, weight)``."""
    return tags.groupBy(key, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def pack_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One ``tag,weight,tag,weight,…`` string per user, sorted by tag in code point order.

    ``profiles`` must be aggregated already (one row per user and tag), so each
    user's list is bounded by the number of distinct tags, not by the user's rows.
    """
    pair = F.concat(F.col("tag"), F.lit(","), F.col("weight").cast("string"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col("tag"), pair.alias("text"))))
    return profiles.groupBy(key).agg(F.array_join(pairs.getField("text"), ",").alias("tags"))


# One stored pair: a tag and its weight, each up to the next comma.
_PAIR = r"(?:^|,)([^,]*),([^,]*)"


def unpack_profiles(packed: DataFrame) -> DataFrame:
    """Stored ``(user_id, day, tags)`` rows as ``(user_id, day, tag, weight)`` pairs.

    The text is read as tag, weight, tag, weight, … separated by commas; ``''`` holds
    no pairs, a trailing tag without a weight is ignored and a pair whose weight is
    not an integer is skipped.
    """
    tags = F.regexp_extract_all(F.col("tags"), F.lit(_PAIR), 1)
    weights = F.regexp_extract_all(F.col("tags"), F.lit(_PAIR), 2)
    pairs = packed.select("user_id", "day", F.inline(F.arrays_zip(tags, weights)))
    tag, w = pairs.columns[2], pairs.columns[3]
    weight = F.when(F.col(w).rlike(r"\A[+-]?[0-9]+\z"), F.col(w).try_cast("bigint"))
    return pairs.select("user_id", "day", F.col(tag).alias("tag"), weight.alias("weight")).where(
        F.col("weight").isNotNull()
    )


def history_rollup(packed: DataFrame) -> DataFrame:
    """Per (user, tag): weight summed over all stored days and the number of days carrying it."""
    pairs = unpack_profiles(packed)
    return pairs.groupBy("user_id", "tag").agg(
        F.sum("weight").cast("bigint").alias("weight"), F.count_distinct("day").alias("days")
    )


def tag_audiences(profiles: DataFrame) -> DataFrame:
    """Per tag: users carrying it and their total weight (profiles hold one row per user and tag)."""
    return profiles.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("bigint").alias("weight")
    )


def lookalike_scores(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_id, tag_count, score)`` of every user that is not among ``seeds``.

    The score sums the lifts of the user's tags: the logarithm of how much more common a
    tag is among the seeds than among the others, with one user added to each count. Lifts
    are summed as decimals, so users with the same tags get the same score.
    """
    seed = seeds.select("user_id").distinct().withColumn("seed", F.lit(True))
    marked = stored(profiles.select("user_id", "tag").join(seed, "user_id", "left").fillna(False, ["seed"]), "marked-profiles")
    users = marked.groupBy("user_id").agg(F.first("seed").alias("seed"))
    seed_count, other_count = users.agg(F.count_if("seed"), F.count_if(~F.col("seed"))).first()
    seed_share = (F.count_if("seed") + 1) / (seed_count + 2)
    other_share = (F.count_if(~F.col("seed")) + 1) / (other_count + 2)
    lifts = stored(marked.groupBy("tag").agg(F.log(seed_share / other_share).cast("decimal(22,18)").alias("lift")), "tag-lifts")
    return (
        marked.where(~F.col("seed"))
        .join(bounded_broadcast(lifts, lifts.count()), "tag")
        .groupBy("user_id")
        .agg(F.count("*").alias("tag_count"), F.sum("lift").cast("double").alias("score"))
    )
