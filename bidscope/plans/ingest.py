"""Ingest jobs over the raw log lines table ``bid_log_lines`` (``line_no``, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.layout import LOG_COLUMNS, NUMERIC_COLUMNS
from bidscope.operators.ingest import coercion_counts, parse_log, rejected_lines
from bidscope.session import run_dir
from bidscope.sources.log import write_log
from bidscope.sources.tables import read_table

LINES_TABLE = "bid_log_lines"


def ingest_log_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Parse the raw lines into the typed 85-column log, store it, and return it read back."""
    out = out or run_dir(spark, "ingest_log_lines")
    write_log(parse_log(read_table(spark, tables, LINES_TABLE)), out)
    return spark.read.parquet(out)


def rejected_log_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quarantine the lines ingest drops as too short, with their field count; returns them read back."""
    out = out or run_dir(spark, "rejected_log_lines")
    rejected_lines(read_table(spark, tables, LINES_TABLE)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def ingest_coercion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per numeric column of the kept lines: empty fields and unparseable fields, both stored as 0."""
    return coercion_counts(read_table(spark, tables, LINES_TABLE))


_SPLIT = "string_split(value, ',')"
_KEPT = f"kept AS (SELECT {_SPLIT} AS f FROM bid_log_lines WHERE len({_SPLIT}) >= 85 AND length(value) >= 85)"
_INT_OK = "regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL"
_TRIM = "regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DOUBLE_OK = (
    "regexp_full_match(" + _TRIM + ", '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')"
)


def _typed_sql(i: int, name: str, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "int":
        return f'CASE WHEN {_INT_OK.format(f=f)} THEN CAST({f} AS INTEGER) ELSE 0 END AS "{name}"'
    if kind == "double":
        t = _TRIM.format(f=f)
        return (
            f"CASE WHEN NOT {_DOUBLE_OK.format(f=f)} THEN 0.0 "
            f"WHEN {t} LIKE '%NaN' THEN 'NaN'::DOUBLE "
            f"WHEN {t} LIKE '-%Infinity' THEN '-Infinity'::DOUBLE "
            f"WHEN {t} LIKE '%Infinity' THEN 'Infinity'::DOUBLE "
            f"ELSE coalesce(TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE), 0.0) END AS \"{name}\""
        )
    return f'{f} AS "{name}"'


INGEST_LOG_LINES_SQL = (
    f"WITH {_KEPT}\nSELECT " + ",\n  ".join(_typed_sql(i, n, k) for i, (n, k) in enumerate(LOG_COLUMNS))
    + "\nFROM kept"
)

REJECTED_LOG_LINES_SQL = (
    f"SELECT line_no, value, CAST(len({_SPLIT}) AS INTEGER) AS n_fields FROM bid_log_lines "
    f"WHERE len({_SPLIT}) < 85 OR length(value) < 85"
)

_POSITIONS = {name: i for i, (name, _) in enumerate(LOG_COLUMNS)}
INGEST_COERCION_COUNTS_SQL = f"WITH {_KEPT}\n" + "\nUNION ALL\n".join(
    (
        f"SELECT '{name}' AS \"column\", '{kind}' AS kind, "
        f"CAST(count(*) FILTER (WHERE f[{_POSITIONS[name] + 1}] = '') AS BIGINT) AS empty, "
        f"CAST(count(*) FILTER (WHERE f[{_POSITIONS[name] + 1}] <> '' AND NOT ("
        + (_INT_OK if kind == "int" else _DOUBLE_OK).format(f=f"f[{_POSITIONS[name] + 1}]")
        + ")) AS BIGINT) AS bad FROM kept"
    )
    for name, kind in NUMERIC_COLUMNS
)
