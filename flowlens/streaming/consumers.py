"""Windowed aggregates over decoded source-topic messages.

Each function takes a decoded source-topic DataFrame (streaming or batch)
with ``src_ip, src_port, protocol, length`` and a time column, and returns
the aggregate; the sinks decide how updates are emitted. Windows are
tumbling, aligned to the epoch, on ``time_col``: the send time ``msg_ts``
for replays and backfills, or ``received_timestamp`` (processing time) as
the deployed consumers use. Without a watermark the window state is kept
for the life of the query, so late messages still count; with one, windows
older than the watermark close and their state is freed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import numeric_text
from flowlens.plans.messages import decoded_sql


def _timed(messages: DataFrame, time_col: str, watermark: str | None) -> DataFrame:
    if watermark:
        messages = messages.withWatermark(time_col, watermark)
    return messages


def sources_per_protocol(messages: DataFrame, width: str = "10 seconds",
                         time_col: str = "msg_ts", watermark: str | None = None) -> DataFrame:
    """Per window and protocol, messages with a source address (not distinct)."""
    return (_timed(messages, time_col, watermark)
            .groupBy(F.window(time_col, width).alias("w"), "protocol")
            .agg(F.count("src_ip").alias("different_src_ip"))
            .select("w.start", "w.end", "different_src_ip", "protocol"))


def distinct_sources_per_protocol(messages: DataFrame, width: str = "10 seconds",
                                  time_col: str = "msg_ts",
                                  watermark: str | None = None) -> DataFrame:
    """Per window and protocol, the running number of distinct source addresses.

    Exact: messages are first deduplicated on (window, protocol, address), a
    state spread over all partitions by its full key, and the survivors are
    counted; no group ever holds a set of addresses. Each micro-batch emits
    the running count of the groups it changed. Deduplication does not
    combine on the map side, so every message of a hot address reaches one
    task; ``source_keys`` with ``settle_distinct`` avoids that when only the
    settled counts are needed.
    """
    keyed = _timed(messages, time_col, watermark) \
        .withColumn("w", F.window(time_col, width)) \
        .dropDuplicates(["w", "protocol", "src_ip"])
    return (keyed.groupBy("w", "protocol").agg(F.count("src_ip").alias("distinct_src_ip"))
            .select("w.start", "w.end", "distinct_src_ip", "protocol"))


def source_keys(messages: DataFrame, width: str = "10 seconds", time_col: str = "msg_ts",
                watermark: str | None = None) -> DataFrame:
    """Per window, protocol and source address, the messages seen so far.

    The key-level aggregate behind exact distinct counts of addresses: it
    combines on the map side, so a hot address sends one partial row per
    task rather than every message, and ``settle_distinct`` turns its update
    log into distinct counts per window and protocol.
    """
    return (_timed(messages, time_col, watermark)
            .groupBy(F.window(time_col, width).alias("w"), "protocol", "src_ip")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("w.start", "w.end", "protocol", "src_ip", "messages"))


def protocol_keys(messages: DataFrame, width: str = "15 seconds", time_col: str = "msg_ts",
                  watermark: str | None = None) -> DataFrame:
    """Per window and protocol text, the messages seen so far (map-side combined)."""
    return (_timed(messages, time_col, watermark)
            .groupBy(F.window(time_col, width).alias("w"), "protocol")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("w.start", "w.end", "protocol", "messages"))


def tcp_bytes(messages: DataFrame, protocol: str = "TCP", width: str = "10 seconds",
              time_col: str = "msg_ts", watermark: str | None = None) -> DataFrame:
    """Per window, the sum of numeric lengths of one protocol's messages."""
    kept = _timed(messages, time_col, watermark).where(F.col("protocol") == protocol)
    return (kept.groupBy(F.window(time_col, width).alias("w"))
            .agg(F.sum(numeric_text("length")).alias("sum_length"))
            .select("w.start", "w.end", "sum_length"))


def protocol_count(messages: DataFrame, width: str = "15 seconds",
                   time_col: str = "msg_ts", watermark: str | None = None) -> DataFrame:
    """Per window, messages that name a protocol (not distinct)."""
    return (_timed(messages, time_col, watermark)
            .groupBy(F.window(time_col, width).alias("w"))
            .agg(F.count("protocol").alias("different_protocols"))
            .select("w.start", "w.end", "different_protocols"))


def distinct_protocols(messages: DataFrame, width: str = "15 seconds",
                       time_col: str = "msg_ts", watermark: str | None = None) -> DataFrame:
    """Per window, the running number of distinct protocol texts (case-sensitive).

    Deduplication on (window, protocol); ``protocol_keys`` with
    ``settle_distinct`` combines on the map side instead.
    """
    keyed = _timed(messages, time_col, watermark) \
        .withColumn("w", F.window(time_col, width)).dropDuplicates(["w", "protocol"])
    return (keyed.groupBy("w").agg(F.count("protocol").alias("distinct_protocols"))
            .select("w.start", "w.end", "distinct_protocols"))


def length_spread(messages: DataFrame, width: str = "15 seconds", time_col: str = "msg_ts",
                  watermark: str | None = None) -> DataFrame:
    """Per window and source port, the sample deviation of numeric lengths.

    NULL when fewer than two lengths are numeric. Update logs need the port to
    tell a window's groups apart; readers that do not show it drop it.
    """
    agg = (_timed(messages, time_col, watermark)
           .groupBy(F.window(time_col, width).alias("w"), "src_port")
           .agg(F.stddev_samp(numeric_text("length")).alias("stddev_length")))
    return agg.select("w.start", "w.end", "src_port", "stddev_length")


# DuckDB references: the final result of each consumer over the whole
# source topic, as a batch aggregate over a view named topic_messages.
def _windowed_sql(seconds: int, select: str, where: str = "", group: str = "") -> str:
    w = f"CAST(floor(epoch_us(msg_ts) / {seconds}000000) AS BIGINT) * {seconds}000000"
    return (f"SELECT make_timestamp(w) AS start, make_timestamp(w + {seconds}000000) AS \"end\", "
            f"{select} FROM (SELECT *, {w} AS w FROM ({decoded_sql('src')}) {where}) "
            f"GROUP BY w{group}")


SOURCES_PER_PROTOCOL_SQL = _windowed_sql(
    10, "count(src_ip) AS different_src_ip, protocol", group=", protocol")
DISTINCT_SOURCES_PER_PROTOCOL_SQL = _windowed_sql(
    10, "count(DISTINCT src_ip) AS distinct_src_ip, protocol", group=", protocol")
TCP_BYTES_SQL = _windowed_sql(
    10, "sum(TRY_CAST(length AS DOUBLE)) AS sum_length", where="WHERE protocol = 'TCP'")
PROTOCOL_COUNT_SQL = _windowed_sql(15, "count(protocol) AS different_protocols")
DISTINCT_PROTOCOLS_SQL = _windowed_sql(15, "count(DISTINCT protocol) AS distinct_protocols")
LENGTH_SPREAD_BY_PORT_SQL = _windowed_sql(
    15, "src_port, stddev_samp(TRY_CAST(length AS DOUBLE)) AS stddev_length", group=", src_port")
LENGTH_SPREAD_SQL = _windowed_sql(
    15, "stddev_samp(TRY_CAST(length AS DOUBLE)) AS stddev_length", group=", src_port")

# DuckDB reference over a view named topic_messages: messages arrive in 20 parts
# by offset; after each, windows close 10 seconds behind the latest message.
WATERMARKED_WINDOWS_SQL = f"""WITH m AS (
  SELECT *, (msg_offset - min(msg_offset) OVER p) * 20
            // (max(msg_offset) OVER p + 1 - min(msg_offset) OVER p) AS step,
         time_bucket(INTERVAL 10 SECOND, msg_ts) AS w
  FROM ({decoded_sql('src')}) WINDOW p AS (PARTITION BY msg_partition)),
closed AS (SELECT step + 1 AS step, max(max(msg_ts)) OVER (ORDER BY step) - INTERVAL 10 SECOND AS until
           FROM m GROUP BY step)
SELECT timezone('UTC', w) AS start, timezone('UTC', w + INTERVAL 10 SECOND) AS end,
       count(src_ip) AS different_src_ip, protocol
FROM m LEFT JOIN closed USING (step)
WHERE until IS NULL OR w + INTERVAL 10 SECOND > until GROUP BY w, protocol"""
