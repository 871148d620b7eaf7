"""Packet pipelines: publishing, endpoint records and capture analytics.

Captured packets arrive as a dissector yields them: every field is text and
a record may be delivered more than once (copies share ``packet_id``).
Analytics count each packet once; publishing keeps copies, as the live
producer would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import encode_json, int_text
from flowlens.operators import Order, top_n
from flowlens.schemas import (
    DESTINATION_FIELDS, DESTINATION_TOPIC, PACKET_FIELDS, SOURCE_FIELDS, SOURCE_TOPIC,
)


def valid_packets(packets: DataFrame) -> DataFrame:
    """Packets carrying both addresses and a full transport layer.

    A packet is kept when all of src_ip, dst_ip, src_port, dst_port,
    protocol and length are non-NULL; the address family is not checked.
    The NOT NULL predicates reach the Parquet scan.
    """
    present = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in PACKET_FIELDS])
    return packets.where(present)


def split_endpoints(packets: DataFrame) -> DataFrame:
    """One source-side and one destination-side record per valid packet.

    Both records come out of a single scan through ``inline`` over a
    two-element array; text is copied unchanged.
    """
    def side(name, ip, port):
        return F.struct(F.lit(name).alias("side"), F.col(ip).alias("ip"),
                        F.col(port).alias("port"), F.col("protocol"), F.col("length"))
    return valid_packets(packets).select(
        "packet_id", F.inline(F.array(side("src", "src_ip", "src_port"),
                                      side("dst", "dst_ip", "dst_port"))))


def packet_messages(packets: DataFrame) -> DataFrame:
    """Two unkeyed JSON messages per valid packet: ``topic`` and ``value``.

    The source topic carries src_ip, src_port, protocol and length, the
    destination topic dst_ip, dst_port, protocol and length, all as JSON
    strings. Incomplete packets yield nothing; copies publish again.
    """
    return valid_packets(packets).select(F.inline(F.array(
        F.struct(F.lit(SOURCE_TOPIC).alias("topic"), encode_json(SOURCE_FIELDS).alias("value")),
        F.struct(F.lit(DESTINATION_TOPIC).alias("topic"),
                 encode_json(DESTINATION_FIELDS).alias("value")))))


def distinct_packets(packets: DataFrame) -> DataFrame:
    """One row per packet: records delivered twice share ``packet_id``.

    Copies of a packet are identical records, so removing duplicate rows of
    the projected columns keeps exactly one per ``packet_id``. That is a hash
    aggregate keyed on the columns themselves; copies combine on the map
    side, so a packet delivered very many times never weighs on one task.
    """
    return packets.distinct()


def _capture_window(width: str):
    return F.window("capture_ts", width)


def capture_sources_per_protocol(packets: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Per capture window and protocol, the packets that carry a source."""
    return (distinct_packets(packets.select("packet_id", "capture_ts", "protocol", "src_ip"))
            .groupBy(_capture_window(width).alias("w"), "protocol")
            .agg(F.count("src_ip").alias("src_ip_count"))
            .select("w.start", "w.end", "protocol", "src_ip_count"))


def capture_tcp_bytes(packets: DataFrame, width: str = "10 seconds",
                      protocol: str = "TCP") -> DataFrame:
    """Per capture window, the total integer length of TCP packets."""
    kept = packets.where(F.col("protocol") == protocol) \
        .select("packet_id", "capture_ts", "length")
    return (distinct_packets(kept).groupBy(_capture_window(width).alias("w"))
            .agg(F.sum(int_text("length")).alias("sum_length"))
            .select("w.start", "w.end", "sum_length"))


def capture_window_summary(packets: DataFrame, width: str = "10 seconds") -> DataFrame:
    """One traffic summary row per capture window.

    Packets, packets with a source address, distinct source texts, TCP bytes
    and the sample spread of integer frame lengths, each packet once.
    """
    cols = distinct_packets(packets.select("packet_id", "capture_ts", "src_ip",
                                           "protocol", "length")) \
        .withColumn("_len", int_text("length"))
    return (cols.groupBy(_capture_window(width).alias("w"))
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.count("src_ip").alias("ip_packets"),
                 F.count_distinct("src_ip").alias("distinct_sources"),
                 F.coalesce(F.sum(F.when(F.col("protocol") == "TCP", F.col("_len"))),
                            F.lit(0)).alias("tcp_bytes"),
                 F.stddev_samp("_len").alias("stddev_length"))
            .select("w.start", "w.end", "packets", "ip_packets", "distinct_sources",
                    "tcp_bytes", "stddev_length"))


def top_talkers(packets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sources sending the most bytes, ranked from 1.

    Each packet counts once; ties in bytes go to the smaller address text.
    Per-source totals are combined on the map side and only the top ``n``
    of each partition travels to the final merge.
    """
    per_source = (distinct_packets(packets.select("packet_id", "src_ip", "length"))
                  .where(F.col("src_ip").isNotNull())
                  .groupBy("src_ip")
                  .agg(F.count(F.lit(1)).alias("packets"),
                       F.coalesce(F.sum(int_text("length")), F.lit(0)).alias("bytes")))
    order = [Order("bytes", descending=True), Order("src_ip")]
    best = top_n(per_source, order, n)
    rank = F.row_number().over(Window.orderBy(*[o.sort() for o in order]))
    return best.select(rank.alias("rank"), "src_ip", "packets", "bytes")


def approx_length_quantiles(packets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of integer frame length per protocol.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the result is computed in one pass with map-side combining; its rank
    error is at most 1/``accuracy`` of the group's packet count.
    """
    lengths = distinct_packets(packets.select("packet_id", "protocol", "length")) \
        .withColumn("_len", int_text("length", "int")).where(F.col("_len").isNotNull())
    q = F.percentile_approx("_len", [0.5, 0.95], accuracy)
    return (lengths.groupBy("protocol")
            .agg(F.count(F.lit(1)).alias("packets"), q.alias("_q"))
            .select("protocol", "packets", F.col("_q")[0].alias("median_length"),
                    F.col("_q")[1].alias("p95_length")))


def capture_flow_rollup(packets: DataFrame) -> DataFrame:
    """Unidirectional five-tuple flows rebuilt from the valid captured packets.

    Per (src_ip, dst_ip, src_port, dst_port, protocol): packets (each once),
    bytes (integer lengths; 0 if none), first and last capture time and the
    seconds between them. One hash aggregate, combined on the map side, so a
    busy five-tuple does not weigh on one task.
    """
    cols = ["packet_id", "capture_ts", *PACKET_FIELDS]
    tuple_cols = ["src_ip", "dst_ip", "src_port", "dst_port", "protocol"]
    return (distinct_packets(valid_packets(packets).select(*cols)).groupBy(*tuple_cols)
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.coalesce(F.sum(int_text("length")), F.lit(0)).alias("bytes"),
                 F.min("capture_ts").alias("first_seen"), F.max("capture_ts").alias("last_seen"))
            .withColumn("duration", (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 1e6))


# DuckDB references, over a view named packet_captures.
_DISTINCT = "d AS (SELECT DISTINCT ON (packet_id) * FROM packet_captures)"
_WINDOW = ("make_timestamp(CAST(floor(epoch_us(capture_ts) / 10000000) AS BIGINT) * 10000000)")

VALID_PACKETS_SQL = """SELECT * REPLACE (timezone('UTC', capture_ts) AS capture_ts) FROM packet_captures
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND src_port IS NOT NULL
  AND dst_port IS NOT NULL AND protocol IS NOT NULL AND length IS NOT NULL"""

SPLIT_ENDPOINTS_SQL = f"""WITH v AS ({VALID_PACKETS_SQL})
SELECT packet_id, 'src' AS side, src_ip AS ip, src_port AS port, protocol, length FROM v
UNION ALL
SELECT packet_id, 'dst' AS side, dst_ip AS ip, dst_port AS port, protocol, length FROM v"""

CAPTURE_SOURCES_PER_PROTOCOL_SQL = f"""WITH {_DISTINCT}
SELECT {_WINDOW} AS start, {_WINDOW} + INTERVAL 10 SECOND AS "end", protocol,
       count(src_ip) AS src_ip_count
FROM d GROUP BY ALL"""

CAPTURE_TCP_BYTES_SQL = f"""WITH {_DISTINCT}
SELECT {_WINDOW} AS start, {_WINDOW} + INTERVAL 10 SECOND AS "end",
       CAST(sum(TRY_CAST(length AS BIGINT)) AS BIGINT) AS sum_length
FROM d WHERE protocol = 'TCP' GROUP BY ALL"""

CAPTURE_WINDOW_SUMMARY_SQL = f"""WITH {_DISTINCT}, l AS (SELECT *, TRY_CAST(length AS BIGINT) AS len FROM d)
SELECT {_WINDOW} AS start, {_WINDOW} + INTERVAL 10 SECOND AS "end",
       count(*) AS packets, count(src_ip) AS ip_packets,
       count(DISTINCT src_ip) AS distinct_sources,
       CAST(coalesce(sum(CASE WHEN protocol = 'TCP' THEN len END), 0) AS BIGINT) AS tcp_bytes,
       stddev_samp(len) AS stddev_length
FROM l GROUP BY ALL"""

TOP_TALKERS_SQL = f"""WITH {_DISTINCT}, s AS (
  SELECT src_ip, count(*) AS packets,
         CAST(coalesce(sum(TRY_CAST(length AS BIGINT)), 0) AS BIGINT) AS bytes
  FROM d WHERE src_ip IS NOT NULL GROUP BY src_ip)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, src_ip) AS INTEGER) AS rank,
       src_ip, packets, bytes
FROM s ORDER BY bytes DESC, src_ip LIMIT 10"""

CAPTURE_FLOW_ROLLUP_SQL = f"""WITH v AS (SELECT DISTINCT ON (packet_id) * FROM ({VALID_PACKETS_SQL}))
SELECT src_ip, dst_ip, src_port, dst_port, protocol, count(*) AS packets,
       CAST(coalesce(sum(TRY_CAST(length AS BIGINT)), 0) AS BIGINT) AS bytes,
       min(capture_ts) AS first_seen, max(capture_ts) AS last_seen,
       (epoch_us(max(capture_ts)) - epoch_us(min(capture_ts))) / 1e6 AS duration
FROM v GROUP BY ALL"""

PACKET_PUBLISH_SQL = f"""WITH v AS ({VALID_PACKETS_SQL})
SELECT 'network-data-src' AS topic,
       CAST(json_object('src_ip', src_ip, 'src_port', src_port, 'protocol', protocol,
                        'length', length) AS VARCHAR) AS value FROM v
UNION ALL
SELECT 'network-data-dst' AS topic,
       CAST(json_object('dst_ip', dst_ip, 'dst_port', dst_port, 'protocol', protocol,
                        'length', length) AS VARCHAR) AS value FROM v"""

# The source-side fields of every valid packet, as a replay decodes them.
CAPTURE_REPLAY_DECODE_SQL = f"""SELECT src_ip, src_port, protocol, length
FROM ({VALID_PACKETS_SQL})"""
