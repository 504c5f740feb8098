"""Word counts over a stream of text lines.

A line is tokenized by removing trailing spaces and splitting the rest on every
single space: ``'a  b '`` gives ``a``, ``''`` and ``b``; a leading space gives a
leading ``''``; an empty line gives one ``''``; a line of only spaces gives none.
Tabs and other characters belong to words, and case is kept.

``start_batch_word_counts`` counts each micro-batch on its own, with no state kept
between batches. ``start_running_word_counts`` keeps the totals since the start in
checkpointed state, so a restart resumes them; every word seen so far is emitted
with each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidscope.functions.text import split_dropping_trailing
from bidscope.sources.store import remove_folder

BATCH_INTERVAL = "5 seconds"

# Full tables that a stream leaves in its output, for readers that still use one.
KEPT_TABLES = 5


def tokenize(lines: DataFrame, column: str = "value") -> DataFrame:
    """One ``word`` row per token of each line."""
    return lines.select(F.explode(split_dropping_trailing(F.col(column), " ")).alias("word"))


def read_line_stream(spark: SparkSession, source: str, path: str | None = None, **options) -> DataFrame:
    """A stream of text lines in a ``value`` column.

    ``source`` is a streaming format: ``"socket"`` (options ``host``, ``port``),
    ``"text"`` or ``"parquet"`` (a folder ``path``; Parquet needs ``schema``).
    """
    reader = spark.readStream.format(source)
    schema = options.pop("schema", None)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(path) if path is not None else reader.load()
    return stream.select(F.col("value").cast("string").alias("value"))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_batches(
    writer: DataStreamWriter, spark: SparkSession, available_now: bool, interval: str = BATCH_INTERVAL, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a stream whose state, if it is new, has ``state_partitions`` partitions.

    The state partition count is read once, when the stream first starts, and kept in its
    checkpoint; the session setting is restored right after the start.
    """
    if state_partitions is None:
        return _trigger(writer, available_now, interval).start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def batch_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """The word counts of one micro-batch, tagged with its id."""
    return tokenize(batch).groupBy("word").count().select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "word", F.col("count").cast("bigint").alias("count")
    )


def start_batch_word_counts(
    lines: DataFrame,
    checkpoint: str,
    output: str | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Count words per micro-batch, starting each batch from zero.

    Each batch's counts are printed, or written to ``output/batch_id=<id>``. A batch
    replayed after a failure overwrites its own folder, so the output stays exact.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_counts(batch, batch_id)
        if output is None:
            counts.show(truncate=False)
        else:
            counts.drop("batch_id").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """The per-batch counts written by ``start_batch_word_counts``."""
    back = spark.read.schema("word string, count bigint, batch_id bigint").parquet(output)
    return back.select("batch_id", "word", "count")


def running_counts(lines: DataFrame) -> DataFrame:
    """Total occurrences per word since the stream started (a stateful aggregation)."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_full_table_stream(
    table: DataFrame,
    checkpoint: str,
    output: str | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, emitting the whole table each batch.

    The table is printed, or written to ``output/batch_id=<id>`` (the latest batch
    folder holds the current totals; of those written since the start, the last few stay).
    State lives in ``checkpoint``: stopping and
    starting again with the same folder resumes the totals, losing and repeating
    nothing. ``finish`` derives what is emitted from the whole table, for steps that a
    stream itself cannot run, such as windows. ``state_partitions`` sets how many partitions hold the state when the
    stream first starts (by default the session's shuffle partition count).
    """

    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if finish is not None:
            batch = finish(batch)
        if output is None:
            batch.show(truncate=False)
            return
        written.append(f"{output}/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(written[-1])
        if len(written) > KEPT_TABLES:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = (
        table.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start_batches(writer, table.sparkSession, available_now, interval, state_partitions)


def start_running_word_counts(
    lines: DataFrame,
    checkpoint: str,
    output: str | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep running word totals in checkpointed state; emit all totals each batch."""
    return start_full_table_stream(
        running_counts(lines), checkpoint, output, available_now, interval, state_partitions=state_partitions
    )


def read_latest_table(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The table written by the most recent finished batch of ``start_full_table_stream``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(path)
        if s.getPath().getName().startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/batch_id={max(batches)}")
