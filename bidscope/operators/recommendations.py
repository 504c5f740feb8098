"""Apps that a user has not used yet but is likely to use next."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.operators.ids import with_primary_id
from bidscope.session import ensure_checkpoint_dir
from bidscope.sources.tables import stored

# Every task holds a row of factors for each app: at most some 200 MB.
MAX_APPS = 4_000_000

# Users are numbered in this many groups at once.
NUMBERING_GROUPS = 4096

# Scores that a task works on at a time.
SCORES_AT_ONCE = 4_000_000


def numbered(keys: DataFrame, name: str) -> DataFrame:
    """The distinct values of a one-column table with ``name``: whole numbers from 0 on.

    Groups of keys are numbered side by side, each after the sizes of the groups before.
    """
    key = keys.columns[0]
    grouped = stored(keys.distinct().withColumn("part", F.pmod(F.hash(key), F.lit(NUMBERING_GROUPS))), f"{name}-keys")
    sizes = grouped.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return grouped.withColumn("place", place).join(F.broadcast(starts), "part").select(key, (F.col("start") + F.col("place") - 1).cast("int").alias(name))


def _best(batches: Iterator[pd.DataFrame], factors: np.ndarray, popular: np.ndarray, top: int) -> Iterator[pd.DataFrame]:
    rows = max(1, SCORES_AT_ONCE // len(popular))
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.iloc[start : start + rows]
            scores = np.stack(part["features"]) @ factors.T + popular
            for line, used in zip(scores, part["used"], strict=True):
                line[used] = -np.inf
            likely = np.argpartition(-scores, min(top, len(popular)) - 1, axis=1)[:, :top]
            order = np.lexsort((likely, -np.take_along_axis(scores, likely, 1)))
            likely = np.take_along_axis(likely, order, 1)
            new = np.isfinite(np.take_along_axis(scores, likely, 1))
            user, rank = np.nonzero(new)
            yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[user], "rank": rank + 1, "app": likely[new]})


def recommended_apps(log: DataFrame, day: str, top: int = 10, personal: float = 3.0, rank: int = 4) -> DataFrame:
    """``(user_id, rank, appid)``: the ``top`` apps new to each user, best first.

    Learns from the rows before ``day`` that have a device ID, an app and a valid date. An
    app's score is the logarithm of its share of users, plus ``personal`` times the user's
    taste for it by matrix factorisation of the use counts. Users get fewer apps only where
    fewer are new to them. At most ``MAX_APPS`` different apps can be ranked.
    """
    ensure_checkpoint_dir(log.sparkSession)
    date = F.substring("requestdate", 1, 10)
    dated = date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & date.try_cast("date").isNotNull() & (date < day)
    uses = stored(with_primary_id(log.where(dated & not_blank("appid"))).groupBy("user_id", "appid").agg(F.count("*").cast("float").alias("uses")), "app-uses")
    apps = stored(numbered(uses.select("appid"), "app"), "app-numbers")
    count = apps.count()
    if count > MAX_APPS:
        raise ValueError(f"{count} apps are more than the {MAX_APPS} that can be ranked")
    if not count:
        return uses.select("user_id", F.lit(1).alias("rank"), "appid")
    users = stored(numbered(uses.select("user_id"), "user"), "user-numbers")
    counts = stored(uses.join(F.broadcast(apps), "appid").join(users, "user_id").select("user_id", "user", "app", "uses"), "numbered-uses")
    model = ALS(userCol="user", itemCol="app", ratingCol="uses", implicitPrefs=True, rank=rank, seed=1).fit(counts)

    popular = np.zeros(count)
    factors = np.zeros((count, rank), np.float32)
    shares = counts.groupBy(F.col("app").alias("id")).agg(F.count("*").alias("users"))
    known = model.itemFactors.join(shares, "id").toPandas()
    popular[known["id"]] = np.log(known["users"])
    factors[known["id"]] = personal * np.stack(known["features"])

    tastes = counts.groupBy("user_id", F.col("user").alias("id")).agg(F.collect_list("app").alias("used")).join(model.userFactors, "id")
    best = tastes.select("user_id", "used", "features").mapInPandas(
        partial(_best, factors=factors, popular=popular, top=top), "user_id string, rank int, app int"
    )
    return best.join(F.broadcast(apps), "app").select("user_id", "rank", "appid")
