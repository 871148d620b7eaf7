"""Stock of the network: who sends most, down from whole blocks, and who serves what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.plans.hosts import start_day
from flowlens.plans.trusted import TRUSTED_FLOWS_SQL
from flowlens.session import written_once

_NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_IPV4 = rf"^{_NUMBER}([.]{_NUMBER}){{3}}\z"
DIGITS = r"^[0-9]+\z"


def heavy_networks(captures: DataFrame, percent: int = 1) -> DataFrame:
    """Networks that send ``percent`` of all IPv4 bytes beyond their own heavy parts.

    Bytes are summed per address, then per /24, /16 and /8 block, each from the
    sums of the level below. What a heavy network sends is explained by it and
    counts no more in the blocks around it. Copies of a packet count once.
    Returns ``network``, ``bytes`` and ``own_bytes`` (without heavy parts).
    """
    sent = (captures.where(F.col("src_ip").rlike(DOTTED_IPV4) & F.col("length").rlike(DIGITS))
            .select("packet_id", "src_ip", "length").distinct())
    size = F.col("length").try_cast("bigint")
    level = written_once(sent.groupBy(F.col("src_ip").alias("part")).agg(F.sum(size).alias("bytes"))
                         .withColumn("own_bytes", F.col("bytes")), "bytes-by-address")
    total = level.agg(F.sum("bytes")).first()[0] or 0
    heavy = (F.col("own_bytes") > 0) & (F.col("own_bytes") >= -(-total * percent // 100))
    found = []
    for numbers in (4, 3, 2, 1):
        name = F.concat("part", F.lit(".0" * (4 - numbers) + f"/{8 * numbers}"))
        found.append(level.where(heavy).select(name.alias("network"), "bytes", "own_bytes"))
        level = (level.withColumn("left", F.when(heavy, 0).otherwise(F.col("own_bytes")))
                 .groupBy(F.substring_index("part", ".", numbers - 1).alias("part"))
                 .agg(F.sum("bytes").alias("bytes"), F.sum("left").alias("own_bytes")))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def host_inventory(flows: DataFrame, clients: int = 3) -> DataFrame:
    """When each host was seen, its longest silence, and the ports on which it serves others.

    A host serves on a TCP or UDP port that at least ``clients`` other addresses
    have used. Returns ``ip``, ``first_seen``, ``last_seen``, ``active_days``,
    ``longest_silence`` (days between two active ones) and ``served_ports``,
    such as ``6/80,6/443,17/53``, NULL if it serves none. Repeated flows change
    nothing.
    """
    days = flows.select(F.explode(F.array("src_ip", "dst_ip")).alias("ip"),
                        start_day().alias("day")).distinct()
    silence = F.date_diff("day", F.lag("day").over(Window.partitionBy("ip").orderBy("day"))) - 1
    seen = (days.withColumn("silence", silence).groupBy("ip").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
        F.count("day").cast("int").alias("active_days"),
        F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence")))
    served = (flows.where("proto in (6, 17) and dst_port is not null and src_ip <> dst_ip")
              .select("dst_ip", "proto", "dst_port", "src_ip").distinct()
              .groupBy(F.col("dst_ip").alias("ip"), "proto", "dst_port").count()
              .where(F.col("count") >= clients))
    ports = F.transform(F.array_sort(F.collect_list(F.struct("proto", "dst_port"))),
                        lambda p: F.concat_ws("/", p["proto"], p["dst_port"]))
    return seen.join(served.groupBy("ip").agg(F.array_join(ports, ",").alias("served_ports")),
                     "ip", "left")


# DuckDB reference over a view named packet_captures: each level from the packets.
_PART = "array_to_string(string_split(src_ip, '.')[:{n}], '.')"
_LEFT = " AND ".join(f"{_PART.format(n=n)} NOT IN (SELECT part FROM h{n})" for n in (4, 3, 2))
_LEVELS = ",\n".join(
    f"""h{n} AS (SELECT {_PART.format(n=n)} AS part, sum(size) AS bytes,
       coalesce(sum(size) FILTER ({' AND '.join(_LEFT.split(' AND ')[:4 - n]) or 'true'}), 0) AS own_bytes
  FROM p GROUP BY part HAVING own_bytes > 0 AND own_bytes * 100 >= (SELECT sum(size) FROM p))"""
    for n in (4, 3, 2, 1))
HEAVY_NETWORKS_SQL = f"""WITH p AS (
  SELECT DISTINCT packet_id, src_ip, length::bigint AS size FROM packet_captures
  WHERE regexp_full_match(src_ip, '{_NUMBER}([.]{_NUMBER}){{3}}') AND regexp_full_match(length, '[0-9]+')),
{_LEVELS}
""" + " UNION ALL ".join(
    f"SELECT part || '{'.0' * (4 - n)}/{8 * n}' AS network, bytes::bigint AS bytes, "
    f"own_bytes::bigint AS own_bytes FROM h{n}" for n in (4, 3, 2, 1))

# DuckDB reference over a view named raw_flows.
HOST_INVENTORY_SQL = f"""WITH f AS (
  SELECT *, CAST(to_timestamp(flowStart) AT TIME ZONE 'UTC' AS date) AS day FROM ({TRUSTED_FLOWS_SQL})),
d AS (SELECT src_ip AS ip, day FROM f UNION SELECT dst_ip, day FROM f),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY ip ORDER BY day) - 1 AS silence FROM d),
p AS (SELECT dst_ip AS ip, proto, dst_port FROM f
      WHERE proto IN (6, 17) AND dst_port IS NOT NULL AND src_ip <> dst_ip
      GROUP BY ALL HAVING count(DISTINCT src_ip) >= 3)
SELECT ip, min(day) AS first_seen, max(day) AS last_seen, count(*)::int AS active_days,
       coalesce(max(silence), 0)::int AS longest_silence,
       (SELECT string_agg(proto || '/' || dst_port, ',' ORDER BY proto, dst_port)
        FROM p WHERE p.ip = g.ip) AS served_ports
FROM g GROUP BY ip"""
