"""Live deployment: the four windowed consumers and the endpoint join.

These start long-running queries against the broker (``brokers``) or, for
replays, a file-backed topic log (``path``). As deployed, the windowed
consumers window on processing time (``received_timestamp``) and append
every micro-batch's updates with its batch id to report tables
``stream_query1`` to ``stream_query4``; the endpoint join reads the
destination topic from its earliest offset and the source topic from the
latest, fires every 10 seconds and prints pairs to the console untruncated.
Each query keeps offsets and state in its own checkpoint folder, so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowlens.plans.messages import decode_messages
from flowlens.schemas import DESTINATION_TOPIC, SOURCE_TOPIC
from flowlens.sources.jdbc import Database
from flowlens.sources.topics import topic_stream
from flowlens.streaming import consumers
from flowlens.streaming.join import endpoint_join
from flowlens.streaming.sinks import UpdateLog, start_console, start_update_log

# Report table of each windowed consumer and how it is computed.
CONSUMERS = {
    "stream_query1": lambda m, t: consumers.sources_per_protocol(m, "10 seconds", t),
    "stream_query2": lambda m, t: consumers.tcp_bytes(m, "TCP", "10 seconds", t),
    "stream_query3": lambda m, t: consumers.protocol_count(m, "15 seconds", t),
    "stream_query4": lambda m, t: consumers.length_spread(m, "15 seconds", t),
}


def start_consumer(spark: SparkSession, table: str, checkpoint: str, *,
                   brokers: str | None = None, path: str | None = None,
                   db: Database | None = None, log_path: str | None = None,
                   time_col: str = "received_timestamp", trigger: dict | None = None):
    """Start one windowed consumer; its updates go to ``table`` in ``db``.

    Without a database the updates go to a Parquet update log at
    ``log_path``. ``time_col="msg_ts"`` windows on send time instead of
    processing time. The default trigger starts a micro-batch as soon as
    the previous one ends.
    """
    stream = topic_stream(spark, topics=SOURCE_TOPIC, brokers=brokers, path=path)
    decoded = decode_messages(stream, "src", keep=("msg_partition", "msg_offset", "msg_ts"),
                              received=True)
    log = UpdateLog(db=db, table=table) if db is not None else UpdateLog(path=log_path)
    return start_update_log(CONSUMERS[table](decoded, time_col), log, checkpoint,
                            trigger=trigger or {"processingTime": "0 seconds"}, name=table)


def start_endpoint_join(spark: SparkSession, checkpoint: str, *, brokers: str | None = None,
                        path: str | None = None, trigger: dict | None = None,
                        source_offsets: str = "latest", destination_offsets: str = "earliest"):
    """Start the endpoint join, printing each new pair once to the console."""
    def side(topic, offsets, name):
        stream = topic_stream(spark, topics=topic, brokers=brokers, path=path,
                              starting_offsets=offsets)
        return decode_messages(stream, name, keep=("msg_partition", "msg_offset", "msg_ts"))

    pairs = endpoint_join(side(SOURCE_TOPIC, source_offsets, "src"),
                          side(DESTINATION_TOPIC, destination_offsets, "dst"))
    return start_console(pairs, checkpoint=checkpoint,
                         trigger=trigger or {"processingTime": "10 seconds"})
