"""Two-way flow records from single packets.

All packets between the same two endpoints under one protocol are a
conversation, whichever way they go; a pause cuts it into flows. Time is cut
into slices as long as the shortest such pause, so no slice of a conversation
holds one: slices are summed up on their own, spread over all tasks, and only
their short summaries are put in order to find the pauses between them. A busy
conversation is therefore never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: IP protocol numbers of the transport protocols that have ports.
PROTOCOL_NUMBERS = {"TCP": 6, "UDP": 17, "SCTP": 132}

_CONVERSATION = ["proto", "near", "far"]


def _whole_number(c: str, kind: str) -> Column:
    """Text of digits alone as a number, else NULL."""
    return F.when(F.col(c).rlike(r"\A[0-9]+\z"), F.col(c).try_cast(kind))


def _conversing(packets: DataFrame) -> DataFrame:
    """Packets with their conversation: its two endpoints in order, and the direction."""
    sent = packets.select(
        F.element_at(F.create_map(*[F.lit(x) for kv in PROTOCOL_NUMBERS.items() for x in kv]),
                     F.upper("protocol")).alias("proto"),
        F.struct(F.col("src_ip").alias("ip"), _whole_number("src_port", "int").alias("port"))
        .alias("source"),
        F.struct(F.col("dst_ip").alias("ip"), _whole_number("dst_port", "int").alias("port"))
        .alias("target"),
        F.unix_micros("sent_ts").alias("at"), "packet_id",
        _whole_number("length", "bigint").alias("size"))
    return (sent.where("proto is not null and source.ip is not null and source.port is not null "
                       "and target.ip is not null and target.port is not null")
            .withColumns({"near": F.least("source", "target"), "far": F.greatest("source", "target")})
            .withColumn("from_near", F.col("source") == F.col("near")).drop("source", "target"))


def two_way_flows(packets: DataFrame, pause_seconds: int = 120) -> DataFrame:
    """One record per flow, with the flow export's columns.

    ``packets`` has text fields as decoded from the topics, ``sent_ts`` and
    ``packet_id``. Packets without both addresses, ports of digits, or a
    protocol of ``PROTOCOL_NUMBERS`` are left out. A flow ends before a gap of
    more than ``pause_seconds``; its source is the endpoint that sent its first
    packet. Times are computed in whole microseconds.
    """
    pause = pause_seconds * 1_000_000
    cut = [*_CONVERSATION, "slice"]
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*cut).orderBy("at", "packet_id"))
    slices = (_conversing(packets).withColumn("slice", F.floor(F.col("at") / pause))
              .withColumn("gap", gap).groupBy(*cut).agg(
        F.min(F.struct("at", "packet_id", "from_near")).alias("first"), F.max("at").alias("last"),
        F.count("*").alias("packets"), F.count_if("from_near").alias("near_packets"),
        F.sum("size").alias("octets"), F.count("size").alias("sizes"),
        F.min("size").alias("min_ps"), F.max("size").alias("max_ps"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap")))
    order = Window.partitionBy(*_CONVERSATION).orderBy("slice")
    since = F.col("first.at") - F.lag("last").over(order)
    flows = (slices.withColumn("since", since)
             .withColumn("begins", F.coalesce(F.col("since") > pause, F.lit(True)))
             .withColumn("flow", F.sum(F.col("begins").cast("int")).over(order))
             .withColumn("since", F.when(~F.col("begins"), F.col("since")))
             .groupBy(*_CONVERSATION, "flow").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("packets", "near_packets", "octets", "sizes")],
        F.min("min_ps").alias("min_ps"), F.max("max_ps").alias("max_ps"),
        F.min(F.least("min_gap", "since")).alias("min_gap"),
        F.max(F.greatest("max_gap", "since")).alias("max_gap")))
    from_near = F.col("first.from_near")
    source = F.when(from_near, F.col("near")).otherwise(F.col("far"))
    target = F.when(from_near, F.col("far")).otherwise(F.col("near"))
    forward = F.when(from_near, F.col("near_packets")).otherwise(
        F.col("packets") - F.col("near_packets"))
    lasted = F.col("last") - F.col("first.at")

    def seconds(micros) -> Column:
        return F.coalesce(micros, F.lit(0)) / 1_000_000

    return flows.select(
        source["ip"].alias("src_ip"), source["port"].alias("src_port"),
        target["ip"].alias("dst_ip"), target["port"].alias("dst_port"), "proto",
        F.col("packets").alias("pktTotalCount"), F.col("octets").alias("octetTotalCount"),
        F.col("min_ps").try_cast("int").alias("min_ps"),
        F.col("max_ps").try_cast("int").alias("max_ps"),
        F.try_divide("octets", "sizes").alias("avg_ps"),
        seconds(F.col("first.at")).alias("flowStart"), seconds(F.col("last")).alias("flowEnd"),
        seconds(lasted).alias("flowDuration"), seconds(F.col("min_gap")).alias("min_piat"),
        seconds(F.col("max_gap")).alias("max_piat"),
        seconds(F.try_divide(lasted, F.col("packets") - 1)).alias("avg_piat"),
        forward.alias("f_pktTotalCount"), (F.col("packets") - forward).alias("b_pktTotalCount"))


def live_flows_sql(packets_sql: str) -> str:
    """DuckDB reference over a query that gives whole packets."""
    return f"""WITH p AS (
  SELECT *, epoch_us(sent_ts) AS t, try_cast(src_port AS int) AS sp, try_cast(dst_port AS int) AS dp,
         CASE upper(protocol) WHEN 'TCP' THEN 6 WHEN 'UDP' THEN 17 WHEN 'SCTP' THEN 132 END AS proto,
         CASE WHEN regexp_full_match(length, '[0-9]+') THEN length::bigint END AS size
  FROM ({packets_sql}) WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
    AND regexp_full_match(src_port, '[0-9]+') AND regexp_full_match(dst_port, '[0-9]+')),
c AS (SELECT *, [src_ip || ' ' || sp, dst_ip || ' ' || dp].list_sort() AS ends FROM p WHERE proto IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER w AS gap
      FROM c WINDOW w AS (PARTITION BY proto, ends ORDER BY t, packet_id)),
n AS (SELECT *, sum((gap IS NULL OR gap > 120000000)::int) OVER (
        PARTITION BY proto, ends ORDER BY t, packet_id ROWS UNBOUNDED PRECEDING) AS flow FROM g),
o AS (SELECT *, first_value(src_ip) OVER w AS s_ip, first_value(sp) OVER w AS s_port,
             first_value(dst_ip) OVER w AS d_ip, first_value(dp) OVER w AS d_port,
             row_number() OVER w AS place
      FROM n WINDOW w AS (PARTITION BY proto, ends, flow ORDER BY t, packet_id))
SELECT s_ip, s_port, d_ip, d_port, proto, count(*), sum(size)::bigint, min(size), max(size), avg(size),
       min(t) / 1e6, max(t) / 1e6, (max(t) - min(t)) / 1e6,
       coalesce(min(gap) FILTER (place > 1), 0) / 1e6, coalesce(max(gap) FILTER (place > 1), 0) / 1e6,
       coalesce(avg(gap) FILTER (place > 1), 0) / 1e6,
       count(*) FILTER (src_ip = s_ip AND sp = s_port), count(*) FILTER (src_ip <> s_ip OR sp <> s_port)
FROM o GROUP BY s_ip, s_port, d_ip, d_port, proto, ends, flow"""
