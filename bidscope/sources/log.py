"""Reading and writing the typed log.

Ingest never stores a null: missing text is ``''`` and a bad number is 0, and
every report relies on that. Logs that come from elsewhere may carry nulls, so
``normalize_log`` turns them into ``''`` / 0 column by column. The projection is
cheap: Catalyst prunes every column a job does not read, so the Parquet scan
still reads only the columns in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.layout import ID_COLUMNS
from bidscope.sources.tables import read_table

# Device-ID columns keep their nulls: every ID function treats null as blank.
# Leaving them out of the null-replacing projection also keeps Catalyst's
# constraint inference from substituting fifteen aliases into the ID filter, which
# grows exponentially with the number of aliased columns it references.
_NULLABLE = frozenset(c for c, _ in ID_COLUMNS)


def _zero_for(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit(0)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.lit(0.0)
    return None


def normalize_log(log: DataFrame, keep_nulls=_NULLABLE) -> DataFrame:
    """Replace nulls by ``''`` in string columns and by 0 in numeric ones, except in
    the ``keep_nulls`` columns (the device IDs by default)."""
    cols = []
    for field in log.schema.fields:
        zero = None if field.name in keep_nulls else _zero_for(field.dataType)
        c = F.col(f"`{field.name}`")
        cols.append(F.coalesce(c, zero).alias(field.name) if zero is not None else c)
    return log.select(*cols)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log stored as Parquet at ``path``, with nulls normalized."""
    return normalize_log(spark.read.parquet(path))


def read_log_table(spark: SparkSession, folder: str, name: str = "bid_log") -> DataFrame:
    return normalize_log(read_table(spark, folder, name))


def register_log(log: DataFrame, name: str = "logs") -> DataFrame:
    """Make the log queryable from SQL under ``name``."""
    log.createOrReplaceTempView(name)
    return log


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw comma-separated log text as ``(line_no, value)`` rows, one per line.

    The text reader is used rather than the CSV reader, which would honour quotes and
    pad short lines.
    """
    from bidscope.sources.lookups import read_lines

    return read_lines(spark, path)


def write_log(log: DataFrame, path: str) -> None:
    """Store the typed log as Snappy Parquet; an existing path is an error."""
    log.write.mode("errorifexists").option("compression", "snappy").parquet(path)
