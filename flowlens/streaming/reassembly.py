"""Whole packets from the two packet topics, matched by packet id.

Each packet leaves one message on the source topic and one on the destination
topic; either may be lost, late or sent again. The stream keeps no state: every
micro-batch is reduced to the first message per packet and topic, and those
halves are appended to a log. The first message of the whole log is the first
of each batch's firsts, so arrival order, lateness and a batch written twice
make no difference, and a packet can still be completed long after its first
half came.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.messages import decode_json_fields
from flowlens.plans.messages import decoded_sql
from flowlens.schemas import DESTINATION_TOPIC, SOURCE_TOPIC
from flowlens.streaming.sinks import UpdateLog

#: What the log keeps of a packet's message on each topic, by place in the topic.
_ORDER = ["msg_offset", "msg_partition"]
_HALVES = {
    "src": (SOURCE_TOPIC, ["msg_ts", "src_ip", "src_port", "protocol", "length"]),
    "dst": (DESTINATION_TOPIC, ["msg_ts", "dst_ip", "dst_port", "protocol", "length"]),
}
_FIELDS = ["src_ip", "src_port", "dst_ip", "dst_port", "protocol", "length"]
_HALF_LOG = ("packet_id bigint, "
             "src struct<msg_offset: bigint, msg_partition: int, msg_ts: timestamp, "
             "src_ip: string, src_port: string, protocol: string, length: string>, "
             "dst struct<msg_offset: bigint, msg_partition: int, msg_ts: timestamp, "
             "dst_ip: string, dst_port: string, protocol: string, length: string>")


def first_halves(messages: DataFrame) -> DataFrame:
    """``packet_id`` with its first message on either topic (``src``, ``dst``), NULL if none.

    First is the smallest offset, then the smallest partition. Messages of
    other topics or without a packet id are left out; undecodable ones count,
    with NULL fields.
    """
    known = messages.where(F.col("packet_id").isNotNull()
                           & F.col("topic").isin(SOURCE_TOPIC, DESTINATION_TOPIC))
    decoded = decode_json_fields(known, _FIELDS, keep=["packet_id", "topic", "msg_ts", *_ORDER])

    def first(side: str) -> Column:
        topic, fields = _HALVES[side]
        return F.min(F.when(F.col("topic") == topic, F.struct(*_ORDER, *fields))).alias(side)

    return decoded.groupBy("packet_id").agg(first("src"), first("dst"))


def start_half_log(messages: DataFrame, path: str, checkpoint: str, *,
                   trigger: dict | None = None):
    """Start a query that appends each micro-batch's packet halves to a log at ``path``."""
    log = UpdateLog(path=path)
    return (messages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: log(first_halves(batch), batch_id))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_half_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's packet halves; none if no micro-batch has been written yet."""
    try:
        return spark.read.schema(_HALF_LOG).option("basePath", path).parquet(path)
    except PySparkException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _HALF_LOG)


def whole_packets(halves: DataFrame) -> DataFrame:
    """One row per packet id: who talked to whom, and which halves arrived.

    ``sent_ts`` is the earlier send time of the two messages; protocol and
    length come from the source message, or from the destination message where
    that has none.
    """
    merged = halves.groupBy("packet_id").agg(F.min("src").alias("src"), F.min("dst").alias("dst"))
    return merged.select(
        "packet_id", F.least("src.msg_ts", "dst.msg_ts").alias("sent_ts"),
        "src.src_ip", "src.src_port", "dst.dst_ip", "dst.dst_port",
        F.coalesce("src.protocol", "dst.protocol").alias("protocol"),
        F.coalesce("src.length", "dst.length").alias("length"),
        F.when(F.col("dst").isNull(), "src").when(F.col("src").isNull(), "dst")
        .otherwise("both").alias("halves"))


def _half_sql(side: str) -> str:
    decoded = decoded_sql(side).replace("topic_messages", "tagged_messages").replace(
        "SELECT msg_partition", "SELECT packet_id, msg_partition", 1)
    return f"""SELECT * FROM ({decoded}) WHERE packet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY packet_id ORDER BY msg_offset, msg_partition) = 1"""


# DuckDB reference over a view named tagged_messages.
PACKET_REASSEMBLY_SQL = f"""WITH s AS ({_half_sql('src')}), d AS ({_half_sql('dst')})
SELECT packet_id, timezone('UTC', least(s.msg_ts, d.msg_ts)) AS sent_ts, s.src_ip, s.src_port,
       d.dst_ip, d.dst_port, coalesce(s.protocol, d.protocol) AS protocol,
       coalesce(s.length, d.length) AS length,
       CASE WHEN d.msg_ts IS NULL THEN 'src' WHEN s.msg_ts IS NULL THEN 'dst' ELSE 'both' END AS halves
FROM s FULL JOIN d USING (packet_id)"""
