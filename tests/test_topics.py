"""Topic reading and writing: options and message decoding (no broker is started)."""

from pyspark.sql import functions as F

from bidscope.streaming.topics import as_messages, consumer_options, decode_messages, producer_options


def test_producer_sends_without_acknowledgement_and_retries_three_times():
    opts = producer_options("b1:9092,b2:9092", "words")
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["topic"] == "words"
    assert opts["kafka.acks"] == "0"
    assert opts["kafka.retries"] == "3"


def test_consumer_starts_from_earliest():
    opts = consumer_options("b1:9092", "words")
    assert opts["subscribe"] == "words"
    assert opts["startingOffsets"] == "earliest"


def test_messages_round_trip_as_utf8(spark):
    texts = ["hello world", "", "兰冬 😀", "a  b "]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    records = as_messages(df).select(F.col("value").cast("binary").alias("value"))
    assert [r.value for r in decode_messages(records).collect()] == texts
