"""A daily account of each host's traffic, kept while flow lines keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.plans.hosts import start_day
from flowlens.plans.trusted import MILLISECONDS_FROM, MILLISECONDS_TO


def host_traffic(lines: DataFrame) -> DataFrame:
    """Bytes sent and received, and flows, per address and UTC day of a flow stream.

    A line that is equal to an earlier one in every column counts once, however
    much later it arrives. Of each line, the state keeps a digest of 128 bits,
    which also spreads a busy host's lines evenly. A flow from an address to
    itself is one flow.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct("*"))))
    at = F.col("flowStart")
    seconds = F.when((at >= MILLISECONDS_FROM) & (at < MILLISECONDS_TO), at / 1000).otherwise(at)
    once = lines.select(
        digest.alias("line"), F.trim("src_ip").alias("src"), F.trim("dst_ip").alias("dst"),
        seconds.alias("at"), F.coalesce("f_octetTotalCount", F.lit(0)).alias("there"),
        F.coalesce("b_octetTotalCount", F.lit(0)).alias("back")).dropDuplicates(["line"])
    other = F.when(F.col("src") == F.col("dst"), 0).otherwise(1)
    sides = once.select(start_day("at").alias("day"), F.inline(F.array(
        F.struct(F.col("src").alias("ip"), F.col("there").alias("sent"),
                 F.col("back").alias("received"), F.lit(1).alias("flow")),
        F.struct(F.col("dst").alias("ip"), F.col("back").alias("sent"),
                 F.col("there").alias("received"), other.alias("flow")))))
    return sides.where("ip <> ''").groupBy("ip", "day").agg(
        F.sum("sent").alias("sent_bytes"), F.sum("received").alias("received_bytes"),
        F.sum("flow").alias("flows"))


# DuckDB reference over a view named raw_flows.
HOST_TRAFFIC_LEDGER_SQL = """WITH f AS (
  SELECT trim(src_ip) AS s, trim(dst_ip) AS d, coalesce(f_octetTotalCount, 0) AS there,
         coalesce(b_octetTotalCount, 0) AS back,
         CAST(to_timestamp(CASE WHEN flowStart >= 1e11 AND flowStart < 1e14 THEN flowStart / 1000
                           ELSE flowStart END) AT TIME ZONE 'UTC' AS date) AS day
  FROM (SELECT DISTINCT * FROM raw_flows)),
sides AS (SELECT s AS ip, day, there AS sent, back AS received, 1 AS flow FROM f
          UNION ALL SELECT d, day, back, there, CASE WHEN s = d THEN 0 ELSE 1 END FROM f)
SELECT ip, day, sum(sent)::bigint AS sent_bytes, sum(received)::bigint AS received_bytes,
       sum(flow)::bigint AS flows
FROM sides WHERE ip <> '' GROUP BY ip, day"""
