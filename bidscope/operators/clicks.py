"""Impressions and the clicks they earn: attribution, repeated exposure and prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.funnel import flag_conditions, ratio
from bidscope.operators.ids import with_primary_id
from bidscope.sources.tables import stored

# What a prediction may use of an impression, besides its hour. All have few values, so
# that impressions that are alike can be counted before the model sees them.
CLICK_FEATURES = (
    "adspacetype", "adplatformproviderid", "client", "devicetype", "networkmannername", "ispname", "provincename",
)
HASHED_FEATURES = 4096

# Precision of the prior that keeps each weight near 0: rare values have little say.
PRIOR = 10.0


def is_impression() -> Column:
    return flag_conditions("sql")["shower"]


def is_click() -> Column:
    return flag_conditions("sql")["cli"]


def epoch_seconds(time: Column) -> Column:
    """Seconds since 1970 of a ``YYYY-MM-DD HH:MM:SS`` text, read without a time zone;
    null for any other text."""
    written = time.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written, F.unix_timestamp(time.try_cast("timestamp_ntz")))


def attributed_clicks(log: DataFrame) -> DataFrame:
    """Every click with the latest impression of its session that is not later.

    Of equally late impressions, the one with the smallest order and then creative
    counts. Clicks without an impression have nulls there; those without a valid time
    too. Events are first reduced to one row per session and second, which bounds what a
    busy session brings into one task; well-formed times sort like their texts.
    """
    time = F.col("requestdate")
    shown = F.struct(time.alias("impression_time"), F.col("adorderid").alias("order_id"), F.col("adcreativeid").alias("creative_id"))
    moments = (
        log.where((is_impression() | is_click()) & epoch_seconds(time).isNotNull())
        .groupBy("sessionid", time.alias("click_time"))
        .agg(F.min(F.when(is_impression(), shown)).alias("shown"), F.max(is_click()).alias("clicked"))
    )
    so_far = Window.partitionBy("sessionid").orderBy("click_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credits = moments.withColumn("shown", F.last("shown", ignorenulls=True).over(so_far)).where("clicked").drop("clicked")
    clicks = log.where(is_click()).select("sessionid", time.alias("click_time"))
    waited = epoch_seconds(F.col("click_time")) - epoch_seconds(F.col("impression_time"))
    return (
        clicks.join(credits, ["sessionid", "click_time"], "left")
        .select("sessionid", "click_time", "shown.*")
        .withColumn("wait_seconds", waited)
    )


def reach_by_frequency(log: DataFrame) -> DataFrame:
    """Per order and number of impressions a user had of it: users, impressions and clicks."""
    per_user = (
        with_primary_id(log.where("iseffective = 1 and adorderid <> 0 and requestmode in (2, 3)"))
        .groupBy("adorderid", "user_id")
        .agg(F.count_if(is_impression()).alias("frequency"), F.count_if(is_click()).alias("clicks"))
        .where("frequency > 0")
    )
    return (
        per_user.groupBy("adorderid", "frequency")
        .agg(F.count("*").alias("users"), F.sum("frequency").alias("impressions"), F.sum("clicks").alias("clicks"))
        .withColumn("clir", ratio("clicks", "impressions"))
    )


def click_probabilities(log: DataFrame, day: str) -> DataFrame:
    """``(sessionid, clicked, probability)`` for every impression of ``day``.

    A logistic regression learns from the impressions of all earlier days. Impressions
    whose session has a click count as clicked. Without both clicked and other
    impressions to learn from, every impression gets the same smoothed share.
    """
    sessions = stored(log.where(is_click()).select("sessionid").distinct(), "clicked-sessions")
    seen = log.where(is_impression()).select(
        "sessionid", F.substring("requestdate", 1, 10).alias("day"), F.substring("requestdate", 12, 2).alias("hour"), *CLICK_FEATURES
    )
    labelled = seen.join(sessions.withColumn("clicked", F.lit(1)), "sessionid", "left").fillna(0, ["clicked"])
    features = ["hour", *CLICK_FEATURES]
    valid = F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("day").try_cast("date").isNotNull()
    examples = stored(
        labelled.where(valid & (F.col("day") < day)).groupBy("clicked", *features).agg(F.count("*").cast("double").alias("weight")),
        "click-examples",
    )
    totals = {row.clicked: row.weight for row in examples.groupBy("clicked").agg(F.sum("weight").alias("weight")).collect()}
    wanted = labelled.where(F.col("day") == day)
    if len(totals) < 2:
        share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
        return wanted.select("sessionid", "clicked", F.lit(share).alias("probability"))
    hasher = FeatureHasher(inputCols=features, categoricalCols=features, outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(labelCol="clicked", weightCol="weight", regParam=PRIOR / sum(totals.values()), standardization=False)
    model = Pipeline(stages=[hasher, regression]).fit(examples)
    return model.transform(wanted).select("sessionid", "clicked", vector_to_array("probability")[1].alias("probability"))
