"""Live traffic by application, named after what the flow history shows on each port."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators import top_one
from flowlens.operators.ranking import Order
from flowlens.plans.networks import DIGITS
from flowlens.plans.trusted import TRUSTED_FLOWS_SQL

UNKNOWN = "UNKNOWN"


def port_applications(flows: DataFrame) -> DataFrame:
    """The most frequent application of each ``proto`` and ``port`` in the flow history."""
    named = flows.where((F.col("application_protocol") != UNKNOWN)
                        & F.col("proto").isNotNull() & F.col("dst_port").isNotNull())
    counts = named.groupBy("proto", F.col("dst_port").cast("bigint").alias("port"),
                           F.col("application_protocol").alias("application")).count()
    return top_one(counts, ["proto", "port"], [Order("count", descending=True), Order("application")],
                   ["proto", "port", "application"])


def _number(c: str) -> Column:
    return F.when(F.col(c).rlike(DIGITS), F.col(c).try_cast("bigint"))


def application_mix(packets: DataFrame, flows: DataFrame) -> DataFrame:
    """Packets and bytes per minute and application.

    A packet's service port is the smaller of its two ports. Packets are summed
    per minute and port before they meet the ports' names, so a busy port costs
    one row a minute.
    """
    proto = F.when(F.upper("protocol") == "TCP", 6).when(F.upper("protocol") == "UDP", 17)
    busy = (packets.groupBy(F.date_trunc("minute", "sent_ts").alias("minute"), proto.alias("proto"),
                            F.least(_number("src_port"), _number("dst_port")).alias("port"))
            .agg(F.count("*").alias("packets"), F.sum(_number("length")).alias("bytes")))
    return (busy.join(port_applications(flows), ["proto", "port"], "left")
            .groupBy("minute", F.coalesce("application", F.lit(UNKNOWN)).alias("application"))
            .agg(F.sum("packets").alias("packets"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def application_mix_sql(packets_sql: str) -> str:
    """DuckDB reference over a query that gives whole packets and a view named raw_flows."""
    return f"""WITH n AS (
  SELECT proto, dst_port AS port, application_protocol AS application, count(*) AS n
  FROM ({TRUSTED_FLOWS_SQL}) WHERE application_protocol <> 'UNKNOWN' GROUP BY ALL),
named AS (SELECT * FROM n
          QUALIFY row_number() OVER (PARTITION BY proto, port ORDER BY n DESC, application) = 1),
p AS (SELECT date_trunc('minute', sent_ts) AS minute,
             CASE upper(protocol) WHEN 'TCP' THEN 6 WHEN 'UDP' THEN 17 END AS proto,
             least(CASE WHEN regexp_full_match(src_port, '[0-9]+') THEN src_port::bigint END,
                   CASE WHEN regexp_full_match(dst_port, '[0-9]+') THEN dst_port::bigint END) AS port,
             CASE WHEN regexp_full_match(length, '[0-9]+') THEN length::bigint END AS size
      FROM ({packets_sql}))
SELECT minute, coalesce(application, 'UNKNOWN') AS application, count(*) AS packets,
       coalesce(sum(size), 0)::bigint AS bytes
FROM p LEFT JOIN named USING (proto, port) GROUP BY ALL"""
