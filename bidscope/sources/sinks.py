"""Writing results: partitioned JSON, text lines, relational tables and versioned folders.

Every writer writes into a folder that did not exist before, so a failed or
retried job never leaves half a result where readers look.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned_json(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """JSON folders partitioned by ``by``, one file per partition; returns the rows read back.

    Rows are shuffled on the partition columns first, so every partition's rows are
    written by one task into one file. An empty key reads back as null, so the
    read-back turns null keys into ``''`` again.
    """
    (
        df.repartition(*[F.col(c) for c in by])
        .write.mode("errorifexists")
        .partitionBy(*by)
        .json(path)
    )
    schema_fields = [f for f in df.schema.fields if f.name not in by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields)
    ddl += ", " + ", ".join(f"`{c}` string" for c in by)
    back = df.sparkSession.read.schema(ddl).json(path)
    keys = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in by]
    return back.select(*keys, *[F.col(f.name) for f in schema_fields])


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> DataFrame:
    """Plain text, one line per row; returns the lines read back."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return lines.sparkSession.read.text(path).select(F.col("value").alias(column))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with ``df``, one typed column per field.

    Connection settings, including credentials, come only from the arguments.
    """
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=dict(properties or {}))


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))
