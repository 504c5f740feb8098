"""Derived report dimensions: device class, inferred operating system and media name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.operators.joins import bounded_broadcast

# Labels of the device and operating-system reports.
PHONE, TABLET, OTHER = "手机", "平板", "其他"
ANDROID, IOS = "Android", "IOS"

# Media name of rows whose app ID is missing from the catalog.
MISSING_MEDIA = "0"


def device_class() -> Column:
    """``devicetype`` 1 is a phone, 2 a tablet, anything else other."""
    t = F.col("devicetype")
    return F.when(t == 1, PHONE).when(t == 2, TABLET).otherwise(OTHER)


def inferred_os() -> Column:
    """Android when ``androidid`` is longer than one character, else iOS when ``mac`` is, else other."""
    return (
        F.when(F.length("androidid") > 1, ANDROID)
        .when(F.length("mac") > 1, IOS)
        .otherwise(OTHER)
    )


def with_media_name(
    log: DataFrame, apps: DataFrame, apps_row_bound: int | None = None, missing: str = MISSING_MEDIA
) -> DataFrame:
    """Adds ``media``: the app name when longer than one character; else, for an app ID
    longer than one character, its catalog name or ``missing``; else other.

    ``apps`` must hold one row per ``appid``, so log rows never multiply. The
    catalog is broadcast when ``apps_row_bound`` proves it small.
    """
    lookup = apps.select("appid", F.col("appname").alias("_catalog_name"))
    joined = log.join(bounded_broadcast(lookup, apps_row_bound), "appid", "left")
    media = (
        F.when(F.length("appname") > 1, F.col("appname"))
        .when(F.length("appid") > 1, F.coalesce(F.col("_catalog_name"), F.lit(missing)))
        .otherwise(OTHER)
    )
    return joined.withColumn("media", media).drop("_catalog_name")
