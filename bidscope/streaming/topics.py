"""Message-broker topics (Kafka) as sources and sinks of text messages.

Messages are unkeyed UTF-8 strings. Publishing is fire-and-forget (``acks=0``) with
up to three retries; reading starts from the earliest offset when the checkpoint
stores no position, and the checkpoint records every processed offset so a restart
resumes after the last processed message. Broker addresses and the topic are
always arguments. The Kafka connector must be on the classpath
(``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def producer_options(servers: str, topic: str) -> dict[str, str]:
    """Writer options: no acknowledgement awaited, up to three retries."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "0",
        "kafka.retries": "3",
    }


def consumer_options(servers: str, topic: str) -> dict[str, str]:
    """Reader options: subscribe to ``topic`` from the earliest offset when none is stored."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def as_messages(df: DataFrame, column: str = "value") -> DataFrame:
    """The column as unkeyed string messages."""
    return df.select(F.col(column).cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, column: str = "value") -> None:
    """Publish each row's ``column`` as one message (a batch write)."""
    as_messages(df, column).write.format("kafka").options(**producer_options(servers, topic)).save()


def start_topic_writer(
    df: DataFrame, servers: str, topic: str, checkpoint: str, column: str = "value"
) -> StreamingQuery:
    """Publish a stream's ``column`` continuously."""
    return (
        as_messages(df, column)
        .writeStream.format("kafka")
        .options(**producer_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Kafka records (binary ``value``) as UTF-8 text."""
    return records.select(F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic's messages as a stream of strings."""
    records = spark.readStream.format("kafka").options(**consumer_options(servers, topic)).load()
    return decode_messages(records)


def read_topic_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every message currently in the topic, as a batch."""
    options = consumer_options(servers, topic)
    options["endingOffsets"] = "latest"
    return decode_messages(spark.read.format("kafka").options(**options).load())
