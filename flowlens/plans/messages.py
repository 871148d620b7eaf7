"""Decoding of the two packet topics and analytics over their messages.

Messages are unkeyed UTF-8 JSON with every value a string. Decoding keeps
undecodable messages as rows of NULL fields, so they still count wherever
a query counts messages. These functions take batch or streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.messages import decode_json_fields
from flowlens.schemas import DESTINATION_FIELDS, DESTINATION_TOPIC, SOURCE_FIELDS, SOURCE_TOPIC

_SIDES = {
    "src": (SOURCE_TOPIC, SOURCE_FIELDS),
    "dst": (DESTINATION_TOPIC, DESTINATION_FIELDS),
}


def decode_messages(messages: DataFrame, side: str, keep=("msg_partition", "msg_offset"),
                    received: bool = False) -> DataFrame:
    """Decode one topic's messages into its four text fields.

    ``side`` is ``"src"`` or ``"dst"``. ``keep`` lists message columns to
    carry along (identity and send time). With ``received`` each row is
    stamped with the processing time as ``received_timestamp``; in a stream
    all rows of one micro-batch share that stamp.
    """
    topic, fields = _SIDES[side]
    out = decode_json_fields(messages.where(F.col("topic") == topic), fields, keep=keep)
    if received:
        out = out.withColumn("received_timestamp", F.current_timestamp())
    return out


def decode_source_messages(messages: DataFrame) -> DataFrame:
    """Source-topic fields with the time each message was processed."""
    return decode_messages(messages, "src", received=True)


def decode_destination_messages(messages: DataFrame) -> DataFrame:
    """Destination-topic fields; no processing time on this side."""
    return decode_messages(messages, "dst")


def endpoint_match_counts(messages: DataFrame) -> DataFrame:
    """Per address: source messages, destination messages and their pairs.

    ``pairs`` is the number of rows the unbounded endpoint join yields for
    the address. Both sides are counted with map-side combining before the
    join, so the join sees one row per address and side.
    """
    src = decode_messages(messages, "src", keep=()).where(F.col("src_ip").isNotNull()) \
        .groupBy(F.col("src_ip").alias("ip")).agg(F.count(F.lit(1)).alias("src_messages"))
    dst = decode_messages(messages, "dst", keep=()).where(F.col("dst_ip").isNotNull()) \
        .groupBy(F.col("dst_ip").alias("ip")).agg(F.count(F.lit(1)).alias("dst_messages"))
    return src.join(dst, "ip").select(
        "ip", "src_messages", "dst_messages",
        (F.col("src_messages") * F.col("dst_messages")).alias("pairs"))


def heavy_sources(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Source addresses sending at least ``share`` of the source topic.

    Every source-topic message counts towards the total, undecodable ones
    and retries included. Counts are exact: a per-address aggregate with
    map-side combining, filtered against the total computed as a scalar
    subquery.
    """
    src = decode_messages(messages, "src", keep=())
    total = src.select(F.count(F.lit(1))).scalar()
    counts = src.where(F.col("src_ip").isNotNull()).groupBy("src_ip") \
        .agg(F.count(F.lit(1)).alias("approx_messages"))
    return counts.where(F.col("approx_messages") >= F.lit(share) * total)


def approx_distinct_sources(messages: DataFrame, width: str = "10 seconds",
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source addresses per send-time window and protocol.

    HyperLogLog++ sketches (``approx_count_distinct``) with relative
    standard deviation ``rsd``; sketches merge across partitions and across
    micro-batches of a stream, so memory per group is fixed however many
    addresses it holds.
    """
    src = decode_messages(messages, "src", keep=("msg_ts",))
    return (src.groupBy(F.window("msg_ts", width).alias("w"), "protocol")
            .agg(F.approx_count_distinct("src_ip", rsd).alias("approx_distinct_src_ip"))
            .select("w.start", "w.end", "protocol", "approx_distinct_src_ip"))


# DuckDB references over a view named topic_messages. ``decoded_sql`` mirrors
# decode_messages: invalid UTF-8 or anything but one JSON object gives NULL
# fields; single-quoted names and strings are read as JSON.
def decoded_sql(side: str) -> str:
    topic, fields = _SIDES[side]
    cols = ", ".join(f"CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.{f}') END AS {f}"
                     for f in fields)
    return f"""SELECT msg_partition, msg_offset, msg_ts, {cols}
FROM (SELECT *, CASE WHEN json_valid(t) THEN t
                     WHEN json_valid(replace(t, '''', '"')) THEN replace(t, '''', '"') END AS j
      FROM (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t
            FROM topic_messages WHERE topic = '{topic}'))"""


DECODE_DESTINATION_MESSAGES_SQL = (
    "SELECT msg_partition, msg_offset, dst_ip, dst_port, protocol, length FROM ("
    + decoded_sql("dst") + ")")

ENDPOINT_MATCH_COUNTS_SQL = f"""WITH s AS (SELECT src_ip AS ip, count(*) AS src_messages
                FROM ({decoded_sql('src')}) WHERE src_ip IS NOT NULL GROUP BY 1),
d AS (SELECT dst_ip AS ip, count(*) AS dst_messages
      FROM ({decoded_sql('dst')}) WHERE dst_ip IS NOT NULL GROUP BY 1)
SELECT ip, src_messages, dst_messages, src_messages * dst_messages AS pairs
FROM s JOIN d USING (ip)"""

HEAVY_SOURCES_SQL = f"""WITH s AS ({decoded_sql('src')})
SELECT src_ip, count(*) AS approx_messages FROM s WHERE src_ip IS NOT NULL
GROUP BY src_ip HAVING count(*) >= 0.01 * (SELECT count(*) FROM s)"""
