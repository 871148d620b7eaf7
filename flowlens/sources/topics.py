"""Broker topics: Kafka, or a file-backed topic log with the same columns.

Both forms yield the columns of ``schemas.TOPIC_SCHEMA``: ``topic``,
``msg_partition``, ``msg_offset``, ``msg_ts``, ``msg_key`` and ``value``.
A file-backed log is a folder of Parquet files holding those columns, such
as an archived dump of the topics; a file stream over it replays the
messages, one or more files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import TAGGED_TOPIC_SCHEMA, TOPIC_SCHEMA


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), "value")


def topic_stream(spark: SparkSession, *, topics=None, brokers: str | None = None,
                 starting_offsets: str | None = None, path: str | None = None,
                 file_glob: str | None = None, files_per_trigger: int | None = None,
                 tagged: bool = False) -> DataFrame:
    """Subscribe to topics as a streaming DataFrame.

    With ``brokers`` the Kafka source is used, from ``starting_offsets``
    (Kafka's default, the latest offset, when None). Otherwise ``path`` names
    a file-backed topic log; ``file_glob`` restricts which files of the
    folder belong to it and ``files_per_trigger`` paces the replay.
    ``topics`` filters to one topic name or a list of names. ``tagged`` topics
    name each message's packet in ``packet_id``; in Kafka that is the message key.
    """
    if brokers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
        names = [topics] if isinstance(topics, str) else list(topics or [])
        reader = reader.option("subscribe", ",".join(names))
        if starting_offsets:
            reader = reader.option("startingOffsets", starting_offsets)
        stream = _from_kafka(reader.load())
        packet = F.col("msg_key").cast("string").try_cast("bigint").alias("packet_id")
        return stream.select("*", packet).drop("msg_key") if tagged else stream
    schema = TAGGED_TOPIC_SCHEMA if tagged else TOPIC_SCHEMA
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _only(reader.parquet(path), topics, schema.names)


def topic_batch(spark: SparkSession, *, topics=None, brokers: str | None = None,
                path: str | None = None) -> DataFrame:
    """Read topics as a batch: all retained Kafka messages, or a topic log."""
    if brokers:
        names = [topics] if isinstance(topics, str) else list(topics or [])
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(names)).option("startingOffsets", "earliest").load())
        return _from_kafka(df)
    return _only(spark.read.schema(TOPIC_SCHEMA).parquet(path), topics)


def _only(df: DataFrame, topics, columns=tuple(TOPIC_SCHEMA.names)) -> DataFrame:
    df = df.select(*columns)
    if topics is None:
        return df
    names = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(names))


def _as_topic_rows(messages: DataFrame, partitions: int, offset_base: int) -> DataFrame:
    value = F.col("value").cast("binary")
    return messages.select(
        "topic", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("msg_partition"),
        (F.lit(offset_base).cast("long") + F.monotonically_increasing_id()).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"), F.lit(None).cast("binary").alias("msg_key"),
        value.alias("value"))


def publish(messages: DataFrame, *, brokers: str | None = None, path: str | None = None,
            partitions: int = 2, offset_base: int = 0) -> None:
    """Publish ``topic, value`` rows as unkeyed UTF-8 messages.

    With ``brokers`` the rows go to Kafka, each to the topic its ``topic``
    column names. Otherwise they are appended to a file-backed topic log at
    ``path``, one part per topic: messages are spread over ``partitions`` topic partitions by a
    hash of their value, get unique offsets from ``offset_base`` upwards and
    the write time as send time.
    """
    if brokers:
        (messages.select("topic", F.col("value").cast("binary").alias("value")).write
         .format("kafka").option("kafka.bootstrap.servers", brokers).save())
        return
    (_as_topic_rows(messages, partitions, offset_base).write.mode("append")
     .partitionBy("topic").parquet(path))


# Offsets of one streamed micro-batch start at its batch id shifted this far.
_BATCH_OFFSET_BITS = 42


def publish_stream(messages: DataFrame, *, checkpoint: str, brokers: str | None = None,
                   path: str | None = None, partitions: int = 2, trigger: dict | None = None):
    """Continuously publish a streaming ``topic, value`` DataFrame.

    To Kafka through its streaming sink, or to a file-backed topic log: each
    micro-batch is appended to its own folder with offsets that start at its
    batch id. Like a Kafka producer, delivery is at least once: a micro-batch
    replayed after a failure appends its messages again.
    """
    if brokers:
        writer = (messages.select("topic", F.col("value").cast("binary").alias("value"))
                  .writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                  .option("checkpointLocation", checkpoint))
    else:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            rows = _as_topic_rows(batch, partitions, batch_id << _BATCH_OFFSET_BITS)
            rows.write.mode("append").partitionBy("topic").parquet(f"{path}/batch={batch_id}")

        writer = messages.writeStream.foreachBatch(write_batch) \
            .option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
