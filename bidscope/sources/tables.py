"""A folder of Parquet tables, each stored as ``<folder>/<name>.parquet``, tables that lie
elsewhere, and the intermediate tables that jobs keep in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.session import run_dir
from bidscope.sources.lookups import read_lines

# Marks the path of a table of lines that is plain text.
TEXT = "text:"


class TableFolder(str):
    """A folder of tables of which some lie elsewhere; jobs take it like a plain path.

    ``elsewhere`` has the path of a file or folder by table name. Tables of lines may be
    plain text, with ``text:`` before the path.
    """

    elsewhere: dict[str, str]

    def __new__(cls, folder: str, elsewhere: dict[str, str]) -> TableFolder:
        tables = super().__new__(cls, folder)
        tables.elsewhere = elsewhere
        return tables


def table_source(folder: str, name: str) -> tuple[str, str]:
    """(format, path) of a table."""
    path = folder.elsewhere.get(name) if isinstance(folder, TableFolder) else None
    path = (path or f"{folder.rstrip('/')}/{name}.parquet").rstrip("/")
    return ("text", path.removeprefix(TEXT)) if path.startswith(TEXT) else ("parquet", path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    source, path = table_source(folder, name)
    return read_lines(spark, path) if source == "text" else spark.read.parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a Parquet table in the shared folder and read back.

    Steps that use the table several times read the files instead of computing it again,
    also after an executor is lost. A join then shuffles the table plainly, which lets
    adaptive execution split a key that very many rows share.
    """
    folder = run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
