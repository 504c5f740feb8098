"""Lookups loaded from text files: the app catalog and the keyword list.

Both arrive as ``(line_no, value)`` rows, one per file line in file order. When
several catalog lines name the same app, the line that comes last in the file
wins, so the deduplication keeps the name with the largest ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.text import split_dropping_trailing

DIALECTS = ("tab", "whitespace")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``(line_no, value)`` rows.

    ``line_no`` is a sortable position in file order: the file path, the start of
    the split and the row position within it, all taken at the scan. Numbering the
    lines consecutively would need one task to see the whole file; the jobs only
    ever compare positions, so they do not need it. Lines end at ``\n``, ``\r`` or
    ``\r\n``, as with Hadoop's line reader.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_no"),
        "value",
    )


def app_dictionary(lines: DataFrame, dialect: str = "tab") -> DataFrame:
    """One ``(appid, appname)`` row per app ID of the catalog.

    ``"tab"``: each ASCII space becomes ``-`` and fields are split on tabs.
    ``"whitespace"``: fields are split on runs of whitespace with no replacement, so
    a multi-word name keeps its first word and shifts the later fields.
    In both, trailing empty fields are discarded and lines with 5 or fewer fields
    are skipped. Counting from 0, the app ID is field 3 if it contains ``.``, else
    field 4 if it does, else field 5; the name is field 1.
    """
    if dialect == "tab":
        fields = split_dropping_trailing(F.translate("value", " ", "-"), "\t")
    elif dialect == "whitespace":
        fields = split_dropping_trailing(F.col("value"), r"\s+")
    else:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")
    parsed = lines.select("line_no", fields.alias("f")).where(F.size("f") > 5)
    f3, f4, f5 = (F.get("f", i) for i in (3, 4, 5))
    appid = F.when(f3.contains("."), f3).when(f4.contains("."), f4).otherwise(f5)
    entries = parsed.select("line_no", appid.alias("appid"), F.get("f", 1).alias("appname"))
    return entries.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def word_set(lines: DataFrame) -> DataFrame:
    """Each whole line is one word, untrimmed and case-sensitive; repeats collapse."""
    return lines.select(F.col("value").alias("word")).distinct()


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """The word list file as a set of whole, untrimmed lines."""
    return word_set(read_lines(spark, path))


def publish_dictionary(new: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The lookup after an upsert: new names win and previous keys absent from ``new`` stay."""
    if previous is None:
        return new.select("appid", "appname")
    kept = previous.select("appid", "appname").join(new.select("appid"), "appid", "left_anti")
    return kept.unionByName(new.select("appid", "appname"))
