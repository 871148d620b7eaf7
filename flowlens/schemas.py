"""Column lists and schemas of the three inputs and the cleaned table."""

from __future__ import annotations

from pyspark.sql import types as T

# Flow statistics that exist once per direction (prefixes f_ and b_) in the
# export; cleaning drops both directional copies.
DIRECTIONAL_STATS = (
    "pktTotalCount", "octetTotalCount", "min_ps", "max_ps", "avg_ps",
    "std_dev_ps", "flowStart", "flowEnd", "flowDuration", "min_piat",
    "max_piat", "avg_piat", "std_dev_piat",
)

# The 27 columns that cleaning removes: the spread of inter-arrival time and
# the forward and backward copies of every statistic above.
DROPPED_FLOW_COLUMNS = ("std_dev_piat",) + tuple(
    f"{side}_{name}" for side in ("f", "b") for name in DIRECTIONAL_STATS)

# Text columns that cleaning derives from flowStart and flowEnd.
DERIVED_TIME_COLUMNS = (
    "start_timestamp_column", "end_timestamp_column", "start_year",
    "start_month", "start_day_of_month", "start_hour_of_day",
)

# Declared types of the flow columns the reports read, bound by name when a
# flow export is read from CSV.
FLOW_TYPES = {
    "flow_key": "string", "src_ip": "string", "src_port": "int",
    "dst_ip": "string", "proto": "int", "pktTotalCount": "bigint",
    "octetTotalCount": "bigint", "min_ps": "int", "max_ps": "int",
    "avg_ps": "double", "flowStart": "double", "flowEnd": "double",
    "flowDuration": "double", "min_piat": "double", "max_piat": "double",
    "flowEndReason": "int", "application_protocol": "string",
    "web_service": "string",
}

# Types of the directional statistics, shared by both directions.
_STAT_TYPES = {
    "pktTotalCount": "bigint", "octetTotalCount": "bigint", "min_ps": "int",
    "max_ps": "int", "avg_ps": "double", "std_dev_ps": "double",
    "flowStart": "double", "flowEnd": "double", "flowDuration": "double",
    "min_piat": "double", "max_piat": "double", "avg_piat": "double",
    "std_dev_piat": "double",
}

# Declared types of every column of a flow export, in export order.
EXPORT_TYPES = {
    "flow_key": "string", "src_ip": "string", "src_port": "int", "dst_ip": "string",
    "dst_port": "int", "proto": "int", **_STAT_TYPES,
    **{f"f_{k}": v for k, v in _STAT_TYPES.items()},
    **{f"b_{k}": v for k, v in _STAT_TYPES.items()},
    "flowEndReason": "int", "category": "string", "application_protocol": "string",
    "web_service": "string",
}

# A day of the cleaned table: three UTC calendar texts.
DAY = ("start_year", "start_month", "start_day_of_month")

# Topic names used by the packet publisher and the consumers.
SOURCE_TOPIC = "network-data-src"
DESTINATION_TOPIC = "network-data-dst"

# Fields a packet must carry to be published.
PACKET_FIELDS = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol", "length")

# Message fields per topic, in publishing order. Every value is text.
SOURCE_FIELDS = ("src_ip", "src_port", "protocol", "length")
DESTINATION_FIELDS = ("dst_ip", "dst_port", "protocol", "length")


def message_schema(fields) -> T.StructType:
    """All-string JSON schema of one topic's messages."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


# Columns of a broker topic as stored: the Kafka source's columns renamed.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The same topics from a producer that stamps each message with its packet's id.
TAGGED_TOPIC_SCHEMA = T.StructType(
    [f for f in TOPIC_SCHEMA.fields if f.name != "msg_key"] + [T.StructField("packet_id", T.LongType())])
