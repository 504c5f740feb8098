"""Lasting tables that are replaced by staging a new copy and swapping it in.

``VersionedTable`` keeps whole versions side by side (``<root>/v-<time>-<id>``); a
version is published by renaming its fully written staging folder, so readers see
either the old or the new version, never half of one. Old versions stay for the
caller to expire.

``DayPartitionedStore`` holds versions of each day (``<root>/day=<D>/version=<V>``),
of which the latest counts. A write replaces only the rows of the users it carries for
one day: that day's merged rows are staged and moved in as its next version, in one
step, so the day is readable at all times. Other days are never read or rewritten, so
the cost of a write grows with one day, not with the whole history.

File operations go through the Hadoop FileSystem of the path, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import re
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc, jvm = _fs(spark, src)
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller itself wrote in this run."""
    fs, jpath, _ = _fs(spark, path)
    fs.delete(jpath, True)


def _new_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A Parquet table published as whole versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        names = [n for n in _children(self.spark, self.root) if n.startswith("v-")]
        return sorted(n for n in names if _exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its folder."""
        version = _new_id()
        staging = f"{self.root}/_staging/{version}"
        df.write.mode("errorifexists").parquet(staging)
        final = f"{self.root}/v-{version}"
        _rename(self.spark, staging, final)
        return final


# Characters that Spark writes as %XX in the folder name of a partition.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Version of the rows that a store is created from; later versions start with a time.
FIRST_VERSION = "0"


def _folder_label(day: str) -> str:
    return _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", day)


class DayPartitionedStore:
    """Rows of ``(user_id, tags)`` stored per day label; any text can be a label."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _day_dir(self, day: str) -> str:
        return f"{self.root}/day={_folder_label(day)}"

    def _latest(self, day: str) -> str:
        folder = self._day_dir(day)
        return f"{folder}/{max(n for n in _children(self.spark, folder) if n.startswith('version='))}"

    def exists(self) -> bool:
        return _exists(self.spark, self.root)

    def days(self) -> list[str]:
        return sorted(unquote(n[4:]) for n in _children(self.spark, self.root) if n.startswith("day="))

    def read(self) -> DataFrame:
        """The whole store as ``(user_id, day, tags)``; ``day`` is read as a string."""
        if not self.days():
            return self.spark.createDataFrame([], "user_id string, day string, tags string")
        df = self.spark.read.schema("user_id string, tags string, day string").option(
            "basePath", self.root
        ).parquet(*[self._latest(d) for d in self.days()])
        return df.select("user_id", "day", "tags")

    def read_day(self, day: str) -> DataFrame:
        if day not in self.days():
            return self.spark.createDataFrame([], "user_id string, tags string")
        return self.spark.read.schema("user_id string, tags string").parquet(self._latest(day))

    def create_from(self, rows: DataFrame) -> None:
        """Create the store from ``(user_id, day, tags)`` rows; one folder per day.

        Every task writes its own rows into the day folders, with no shuffle: a single
        day may hold most of the rows, so it must not be funnelled into one writer.
        """
        if self.exists():
            raise FileExistsError(self.root)
        versioned = rows.select("user_id", "tags", "day", F.lit(FIRST_VERSION).alias("version"))
        versioned.write.mode("errorifexists").partitionBy("day", "version").parquet(self.root)

    def upsert_day(self, day: str, profiles: DataFrame) -> None:
        """Write ``(user_id, tags)`` rows for ``day``, replacing only those users' rows."""
        merged = upsert_rows(self.read_day(day), profiles)
        run = _new_id()
        staging = f"{self.root}/_staging/{run}"
        merged.write.mode("errorifexists").parquet(staging)
        _rename(self.spark, staging, f"{self._day_dir(day)}/version={run}")


class SummaryStore:
    """Summaries of each day, kept to answer questions over any span of days.

    Each write is a version (``<root>/version=<V>/day=<D>``) that appears in one step and
    replaces the days it holds.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, summaries: DataFrame) -> None:
        """Store ``summaries``, which have a ``day`` besides the columns of the schema."""
        run = _new_id()
        staging = f"{self.root}/_staging/{run}"
        summaries.write.mode("errorifexists").partitionBy("day").parquet(staging)
        _rename(self.spark, staging, f"{self.root}/version={run}")

    def read(self, first: str, last: str) -> DataFrame:
        """The summaries of the days from ``first`` to ``last``, compared as text."""
        latest = {}
        for version in sorted(name for name in _children(self.spark, self.root) if name.startswith("version=")):
            for name in _children(self.spark, f"{self.root}/{version}"):
                latest[unquote(name.removeprefix("day="))] = f"{self.root}/{version}/{name}"
        folders = [folder for day, folder in latest.items() if first <= day <= last]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)


def upsert_rows(old: DataFrame, new: DataFrame, key: str = "user_id") -> DataFrame:
    """``old`` rows whose key is absent from ``new``, then every ``new`` row."""
    cols = new.columns
    kept = old.select(*cols).join(new.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new.select(*cols))
