"""The ten flow reports over the cleaned table, with summaries and headlines.

Every report takes the cleaned flows (the output of ``clean_flows``) and
returns a DataFrame. Reports that pick one row per group aggregate first and
pick with a struct minimum, and the reports that return one row per flow are
expanded from their per-group summary, so no step gathers a whole group,
however large, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import last_octet, pace, safe_ratio
from flowlens.operators import Order, dense_rank_desc, sorted_repeat, top_n, top_one, top_with_ties
from flowlens.plans.cleaning import CLEANED_FLOWS_SQL
from flowlens.schemas import DAY

# Hours of day are at most 24 texts and NULL, so the hour summary is tiny.


def packet_size_by_source(flows: DataFrame, app: str = "HTTP") -> DataFrame:
    """Report 1: mean largest and smallest packet size per source address.

    Over flows whose ``application_protocol`` equals ``app`` exactly (case
    and white space matter). A NULL source is a group of its own.
    """
    return flows.sparkSession.sql(
        """SELECT src_ip, AVG(max_ps) AS avg_max_packet_size,
                  AVG(min_ps) AS avg_min_packet_size
           FROM {flows}
           WHERE application_protocol = :app
           GROUP BY src_ip""",
        args={"app": app}, flows=flows)


def interarrival_by_destination(flows: DataFrame, min_duration: float = 1) -> DataFrame:
    """Report 2: mean largest and smallest inter-arrival time per destination.

    Over flows lasting strictly longer than ``min_duration`` seconds. The
    second column keeps the report table's historical spelling.
    """
    return flows.sparkSession.sql(
        """SELECT dst_ip, AVG(max_piat) AS avg_max_interarrival_time,
                  AVG(min_piat) AS avg_min_pinterarrival_time
           FROM {flows}
           WHERE flowDuration > :min_duration
           GROUP BY dst_ip""",
        args={"min_duration": float(min_duration)}, flows=flows)


def slowest_flows_by_protocol(flows: DataFrame) -> DataFrame:
    """Report 3: per IP protocol, every flow tied for the slowest pace.

    Pace is seconds per packet; NULL when an operand is NULL or there are no
    packets. When every pace of a protocol is NULL, all its flows are kept.
    """
    return top_with_ties(flows, ["proto"], pace(),
                         ["proto", "src_ip", "dst_ip", "flowDuration", "pktTotalCount"])


def daily_top_end_reason(flows: DataFrame) -> DataFrame:
    """Report 4: per UTC day, the end reason with the most flow keys.

    Each reason (NULL included) scores its non-NULL ``flow_key`` values; ties
    go to the smallest reason, NULL after every number.
    """
    scores = flows.groupBy(*DAY, "flowEndReason").agg(F.count("flow_key").alias("flows"))
    return top_one(scores, DAY,
                   [Order("flows", descending=True), Order("flowEndReason")],
                   [*DAY, "flowEndReason"])


def hourly_interarrival_summary(flows: DataFrame, size_floor: float = 30) -> DataFrame:
    """Report 5 per hour: qualifying hours with their mean smallest gap.

    An hour of day qualifies when the minimum of its non-NULL ``avg_ps`` is
    above ``size_floor``. ``flows`` counts its rows, repeated lines included.
    """
    hours = flows.groupBy("start_hour_of_day").agg(
        F.min("avg_ps").alias("_min_avg_ps"),
        F.avg("min_piat").alias("avg_min_piat"),
        F.count(F.lit(1)).alias("flows"))
    return hours.where(F.col("_min_avg_ps") > size_floor) \
        .select("start_hour_of_day", "avg_min_piat", "flows")


_HOUR_ORDER = [Order("avg_min_piat", nulls_last=False), Order("start_hour_of_day", nulls_last=False)]


def hourly_interarrival(flows: DataFrame, size_floor: float = 30) -> DataFrame:
    """Report 5: one row per flow of a qualifying hour, by mean gap ascending.

    Rows of one hour are identical, so they are generated from the hourly
    summary rather than joined back to the flows.
    """
    summary = hourly_interarrival_summary(flows, size_floor)
    return sorted_repeat(summary, "flows", _HOUR_ORDER, ["start_hour_of_day", "avg_min_piat"])


def hourly_interarrival_headline(flows: DataFrame, size_floor: float = 30) -> DataFrame:
    """The qualifying hour with the smallest mean gap (NULL first)."""
    return top_n(hourly_interarrival_summary(flows, size_floor), _HOUR_ORDER, 1) \
        .select("start_hour_of_day", "avg_min_piat")


def duration_by_endpoint_hour(flows: DataFrame, month: str = "04") -> DataFrame:
    """Report 6: total duration per hour of day, source address and port.

    Over flows of the given month text (any year) with a known duration.
    """
    kept = flows.where((F.col("start_month") == month) & F.col("flowDuration").isNotNull())
    return kept.groupBy("start_hour_of_day", "src_ip", "src_port") \
        .agg(F.sum("flowDuration").alias("sum_flow"))


def daily_top_protocol(flows: DataFrame) -> DataFrame:
    """Report 7: per source and day, the protocol with the most packet bytes.

    Each protocol scores the sum of ``max_ps`` of its flows; a NULL score
    ranks last and ties go to the smallest protocol, NULL last.
    """
    scores = flows.groupBy("src_ip", *DAY, "proto").agg(F.sum("max_ps").alias("score"))
    return top_one(scores, ["src_ip", *DAY],
                   [Order("score", descending=True), Order("proto")],
                   ["proto", "src_ip", *DAY])


def slowest_flow_by_pair(flows: DataFrame, end_reason: int = 2) -> DataFrame:
    """Report 8: the single slowest flow per address pair, for one end reason.

    A NULL pace ranks last; ties go to the smallest ``flow_key``, then
    ``flowDuration``, then ``pktTotalCount``, each with NULL last.
    """
    kept = flows.where(F.col("flowEndReason") == end_reason).withColumn("_pace", pace())
    return top_one(kept, ["src_ip", "dst_ip"],
                   [Order("_pace", descending=True), Order("flow_key"),
                    Order("flowDuration"), Order("pktTotalCount")],
                   ["flowDuration", "pktTotalCount", "src_ip", "dst_ip", "flowEndReason"])


def _volume_flows(flows: DataFrame, month: str, proto: int, bytes_per_packet: float) -> DataFrame:
    return flows.where((F.col("start_month") == month) & (F.col("proto") == proto)
                       & (safe_ratio("octetTotalCount", "pktTotalCount") > bytes_per_packet))


def services_by_volume_summary(flows: DataFrame, month: str = "04", proto: int = 6,
                               bytes_per_packet: float = 45) -> DataFrame:
    """Report 9 per service: total bytes and flow count of the kept flows."""
    return _volume_flows(flows, month, proto, bytes_per_packet).groupBy("web_service").agg(
        F.sum("octetTotalCount").alias("total_bytes"), F.count(F.lit(1)).alias("flows"))


_SERVICE_ORDER = [Order("total_bytes"), Order("web_service", nulls_last=False)]


def services_by_volume(flows: DataFrame, month: str = "04", proto: int = 6,
                       bytes_per_packet: float = 45) -> DataFrame:
    """Report 9: the service of each kept flow, smallest service total first.

    Kept flows are TCP (by default) flows of the month averaging more than
    ``bytes_per_packet`` bytes per packet. Generated from the per-service
    summary, so a dominant service is spread over many tasks.
    """
    summary = services_by_volume_summary(flows, month, proto, bytes_per_packet)
    return sorted_repeat(summary, "flows", _SERVICE_ORDER, ["web_service"])


def least_volume_service(flows: DataFrame, month: str = "04", proto: int = 6,
                         bytes_per_packet: float = 45) -> DataFrame:
    """The service with the smallest total bytes; ties to the smallest name."""
    summary = services_by_volume_summary(flows, month, proto, bytes_per_packet)
    return top_n(summary, _SERVICE_ORDER, 1).select("web_service", "total_bytes")


def sources_by_last_octet(flows: DataFrame, proto: int = 17, above: int = 17) -> DataFrame:
    """Report 10: distinct UDP sources whose fourth address part is above 17."""
    kept = flows.where(F.col("proto") == proto).withColumn("last_octet", last_octet("src_ip"))
    return kept.where(F.col("last_octet") > above) \
        .select("proto", "src_ip", "last_octet").distinct()


def hourly_protocol_volume(flows: DataFrame) -> DataFrame:
    """Traffic per UTC day, hour of day and IP protocol.

    Flows (repeated lines included), packets, bytes and distinct source
    address texts. The distinct count is planned by Spark as a two-level
    aggregate keyed by (day, hour, protocol, source), combined map-side.
    """
    return flows.groupBy(*DAY, "start_hour_of_day", "proto").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("pktTotalCount").alias("packets"),
        F.sum("octetTotalCount").alias("bytes"), F.count_distinct("src_ip").alias("sources"))


def flow_pace_rank(flows: DataFrame) -> DataFrame:
    """Every flow with its dense pace rank within its IP protocol.

    The slowest pace has rank 1, equal paces share a rank and NULL paces
    rank after every number. Rank 1 rows are report 3.
    """
    rows = flows.select("flow_key", "proto", "src_ip", "dst_ip", "flowDuration",
                        "pktTotalCount", pace().alias("pace"))
    return dense_rank_desc(rows, ["proto"], "pace", rank="pace_rank")


# DuckDB references, over a view named raw_flows.
_WITH = f"WITH cleaned_data AS ({CLEANED_FLOWS_SQL})\n"
_PACE = "CASE WHEN pktTotalCount <> 0 THEN CAST(flowDuration AS DOUBLE) / pktTotalCount END"

PACKET_SIZE_BY_SOURCE_SQL = _WITH + """SELECT src_ip, avg(max_ps) AS avg_max_packet_size, avg(min_ps) AS avg_min_packet_size
FROM cleaned_data WHERE application_protocol = 'HTTP' GROUP BY src_ip"""

INTERARRIVAL_BY_DESTINATION_SQL = _WITH + """SELECT dst_ip, avg(max_piat) AS avg_max_interarrival_time,
       avg(min_piat) AS avg_min_pinterarrival_time
FROM cleaned_data WHERE flowDuration > 1 GROUP BY dst_ip"""

SLOWEST_FLOWS_BY_PROTOCOL_SQL = _WITH + f""", p AS (SELECT *, {_PACE} AS pace FROM cleaned_data),
m AS (SELECT proto, max(pace) AS best FROM p GROUP BY proto)
SELECT p.proto, src_ip, dst_ip, flowDuration, pktTotalCount
FROM p JOIN m ON p.proto IS NOT DISTINCT FROM m.proto
WHERE p.pace = m.best OR m.best IS NULL"""

DAILY_TOP_END_REASON_SQL = _WITH + """, s AS (
  SELECT start_year, start_month, start_day_of_month, flowEndReason, count(flow_key) AS flows
  FROM cleaned_data GROUP BY ALL)
SELECT start_year, start_month, start_day_of_month, flowEndReason FROM (
  SELECT *, row_number() OVER (PARTITION BY start_year, start_month, start_day_of_month
                               ORDER BY flows DESC, flowEndReason ASC NULLS LAST) AS rn
  FROM s) WHERE rn = 1"""

_HOURS = """h AS (SELECT start_hour_of_day, min(avg_ps) AS mn, avg(min_piat) AS avg_min_piat,
                  count(*) AS flows
           FROM cleaned_data GROUP BY start_hour_of_day HAVING min(avg_ps) > 30)"""

HOURLY_INTERARRIVAL_SQL = _WITH + ", " + _HOURS + """
SELECT c.start_hour_of_day, h.avg_min_piat
FROM cleaned_data c JOIN h ON c.start_hour_of_day IS NOT DISTINCT FROM h.start_hour_of_day
ORDER BY h.avg_min_piat ASC NULLS FIRST"""

HOURLY_INTERARRIVAL_SUMMARY_SQL = _WITH + ", " + _HOURS + """
SELECT start_hour_of_day, avg_min_piat, flows FROM h"""

HOURLY_INTERARRIVAL_HEADLINE_SQL = _WITH + ", " + _HOURS + """
SELECT start_hour_of_day, avg_min_piat FROM h
ORDER BY avg_min_piat ASC NULLS FIRST, start_hour_of_day ASC NULLS FIRST LIMIT 1"""

DURATION_BY_ENDPOINT_HOUR_SQL = _WITH + """SELECT start_hour_of_day, src_ip, src_port, CAST(sum(flowDuration) AS DOUBLE) AS sum_flow
FROM cleaned_data WHERE start_month = '04' AND flowDuration IS NOT NULL
GROUP BY start_hour_of_day, src_ip, src_port"""

DAILY_TOP_PROTOCOL_SQL = _WITH + """, s AS (
  SELECT src_ip, start_year, start_month, start_day_of_month, proto,
         CAST(sum(max_ps) AS BIGINT) AS score
  FROM cleaned_data GROUP BY ALL)
SELECT proto, src_ip, start_year, start_month, start_day_of_month FROM (
  SELECT *, row_number() OVER (PARTITION BY src_ip, start_year, start_month, start_day_of_month
                               ORDER BY score DESC NULLS LAST, proto ASC NULLS LAST) AS rn
  FROM s) WHERE rn = 1"""

SLOWEST_FLOW_BY_PAIR_SQL = _WITH + f""", p AS (SELECT *, {_PACE} AS pace FROM cleaned_data
             WHERE flowEndReason = 2)
SELECT flowDuration, pktTotalCount, src_ip, dst_ip, flowEndReason FROM (
  SELECT *, row_number() OVER (PARTITION BY src_ip, dst_ip
         ORDER BY pace DESC NULLS LAST, flow_key ASC NULLS LAST,
                  flowDuration ASC NULLS LAST, pktTotalCount ASC NULLS LAST) AS rn
  FROM p) WHERE rn = 1"""

_SERVICES = """k AS (SELECT * FROM cleaned_data WHERE start_month = '04' AND proto = 6
           AND pktTotalCount <> 0 AND CAST(octetTotalCount AS DOUBLE) / pktTotalCount > 45),
s AS (SELECT web_service, CAST(sum(octetTotalCount) AS BIGINT) AS total_bytes,
             count(*) AS flows FROM k GROUP BY web_service)"""

SERVICES_BY_VOLUME_SQL = _WITH + ", " + _SERVICES + """
SELECT k.web_service FROM k JOIN s ON k.web_service IS NOT DISTINCT FROM s.web_service
ORDER BY s.total_bytes"""

SERVICES_BY_VOLUME_SUMMARY_SQL = _WITH + ", " + _SERVICES + """
SELECT web_service, total_bytes, flows FROM s"""

LEAST_VOLUME_SERVICE_SQL = _WITH + ", " + _SERVICES + """
SELECT web_service, total_bytes FROM s
ORDER BY total_bytes ASC, web_service ASC NULLS FIRST LIMIT 1"""

SOURCES_BY_LAST_OCTET_SQL = _WITH + """, k AS (
  SELECT proto, src_ip, TRY_CAST(trim(string_split(src_ip, '.')[4]) AS INTEGER) AS last_octet
  FROM cleaned_data WHERE proto = 17)
SELECT DISTINCT proto, src_ip, last_octet FROM k WHERE last_octet > 17"""

HOURLY_PROTOCOL_VOLUME_SQL = _WITH + """SELECT start_year, start_month, start_day_of_month,
       start_hour_of_day, proto, count(*) AS flows, CAST(sum(pktTotalCount) AS BIGINT) AS packets,
       CAST(sum(octetTotalCount) AS BIGINT) AS bytes, count(DISTINCT src_ip) AS sources
FROM cleaned_data GROUP BY ALL"""

FLOW_PACE_RANK_SQL = _WITH + f""", p AS (SELECT flow_key, proto, src_ip, dst_ip, flowDuration,
                    pktTotalCount, {_PACE} AS pace FROM cleaned_data)
SELECT *, CAST(dense_rank() OVER (PARTITION BY proto ORDER BY pace DESC NULLS LAST) AS INTEGER)
          AS pace_rank
FROM p"""


# The report tables of the batch job, in order: table name and report.
REPORT_TABLES = (
    ("query1", packet_size_by_source),
    ("query2", interarrival_by_destination),
    ("query3", slowest_flows_by_protocol),
    ("query4", daily_top_end_reason),
    ("query5", hourly_interarrival),
    ("query6", duration_by_endpoint_hour),
    ("query7", daily_top_protocol),
    ("query8", slowest_flow_by_pair),
    ("query9", services_by_volume),
    ("query10", sources_by_last_octet),
)
