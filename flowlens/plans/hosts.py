"""What single hosts do: islands, exposure, traffic spikes and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators import connected_components, earliest_arrivals
from flowlens.plans.trusted import TRUSTED_FLOWS_SQL
from flowlens.session import written_once

#: Packets per task when fan-out is counted; its sorts then take about 300 MB.
PACKETS_PER_TASK = 250_000


def host_components(flows: DataFrame) -> DataFrame:
    """Communication islands: each address with its component's smallest one.

    Every flow with both addresses is an undirected edge between the two
    address texts, compared exactly. Returns ``ip, component``.
    """
    cc = connected_components(flows.select("src_ip", "dst_ip"), "src_ip", "dst_ip")
    return cc.withColumnRenamed("vertex", "ip")


def host_exposure_trace(flows: DataFrame, first: str = "10.1.0.5") -> DataFrame:
    """How far a compromise of ``first`` could have spread, and since when.

    A host is exposed by a flow from ``first``, or by one from an exposed host
    that starts after that host's own exposure. Returns ``ip``, ``exposed_at``
    and ``exposed_by``. Repeated flows change nothing.
    """
    return earliest_arrivals(flows, "src_ip", "dst_ip", "flowStart", first).toDF(
        "ip", "exposed_at", "exposed_by")


def start_day(c: str = "flowStart"):
    """The UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(F.col(c) / 86400).try_cast("int"))


def host_volume_spikes(flows: DataFrame, days: int = 7, least_days: int = 3,
                       deviations: float = 3) -> DataFrame:
    """Days on which a host sent far more than on the days before.

    Bytes are summed per source and UTC day first; only those sums, one row per
    host and day, are then compared with the host's active days among the
    ``days`` calendar days before. Days without flows are no days of silence:
    they are left out of the mean.
    """
    daily = flows.groupBy("src_ip", start_day().alias("day")).agg(
        F.coalesce(F.sum("octetTotalCount"), F.lit(0)).alias("day_bytes"))
    before = Window.partitionBy("src_ip").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return (daily.withColumn("baseline_days", F.count("*").over(before).cast("int"))
            .withColumn("baseline_mean", F.avg("day_bytes").over(before))
            .withColumn("baseline_stddev", F.stddev_samp("day_bytes").over(before))
            .where((F.col("baseline_days") >= least_days)
                   & (F.col("day_bytes") > F.col("baseline_mean")
                      + deviations * F.col("baseline_stddev"))))


def _wide_spells(sent: DataFrame, span: int, hosts: int, width: int, tasks: int) -> DataFrame:
    """Packets that lie in a window with at least ``hosts`` distinct destinations.

    Time is cut into slices of ``width`` microseconds, so that a busy host's
    packets are shared out; each slice also gets the packets up to ``span``
    before and after it, which is all that its own packets depend on. In a
    slice, a destination enters the count with a packet and leaves it with the
    destination's next packet or after ``span``: the running sum of both is the
    number of distinct destinations in the window that ends there. The slices
    are dealt over ``tasks`` tasks.
    """
    at = F.col("at")
    near = F.sequence(F.floor((at - span) / width), F.floor((at + span) / width))
    cut = sent.withColumn("slice", F.explode(near)).repartition(tasks, "src_ip", "slice")
    key = ["src_ip", "slice"]
    again = F.lead("at").over(Window.partitionBy(*key, "dst_ip").orderBy("at"))
    here = F.struct(at.alias("at"), F.lit(1).alias("change"), "dst_ip", "packets")
    gone = F.struct(F.least("again", at + span).alias("at"), F.lit(-1).alias("change"),
                    F.lit(None).cast("string").alias("dst_ip"),
                    F.lit(None).cast("bigint").alias("packets"))
    by_time = Window.partitionBy(*key).orderBy("at")
    later = Window.partitionBy(*key).orderBy(F.desc("at"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    return (cut.withColumn("again", again).select(*key, F.inline(F.array(here, gone)))
            .withColumn("n", F.sum("change").over(by_time.rangeBetween(*so_far)))
            .where("dst_ip is not null")
            .withColumn("wide_at", F.min(F.when(F.col("n") >= hosts, at))
                        .over(later.rangeBetween(*so_far)))
            .where((F.col("wide_at") - at < span) & (F.floor(at / width) == F.col("slice")))
            .select("src_ip", "dst_ip", "at", "packets"))


def fanout_episodes(captures: DataFrame, seconds: int = 60, hosts: int = 20,
                    slice_seconds: int = 300) -> DataFrame:
    """Spells in which a host addressed at least ``hosts`` others within ``seconds``.

    Packets belong to a spell if some window of ``seconds`` around them is that
    wide; a pause of ``seconds`` between them ends it. Returns ``src_ip``,
    ``started``, ``ended``, ``packets`` and the number of distinct ``hosts``
    addressed. Packets without both addresses are left out and copies of a
    packet count once. The number of tasks grows with the capture, so that the
    memory of each does not.
    """
    span = seconds * 1_000_000
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism,
                -(-captures.count() // PACKETS_PER_TASK))
    sent = (captures.where("src_ip is not null and dst_ip is not null")
            .select("packet_id", "src_ip", "dst_ip", F.unix_micros("capture_ts").alias("at"))
            .repartition(tasks, "src_ip", "dst_ip", "at")
            .distinct().groupBy("src_ip", "dst_ip", "at").agg(F.count("*").alias("packets")))
    counted = written_once(
        _wide_spells(sent, span, hosts, slice_seconds * 1_000_000, tasks)
        .groupBy("src_ip", F.floor(F.col("at") / span).alias("cell"), "dst_ip")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"),
             F.sum("packets").alias("packets")), "wide-spells")
    # A cell of one window's length holds no pause that long: pauses lie between cells.
    order = Window.partitionBy("src_ip").orderBy("cell")
    cells = (counted.groupBy("src_ip", "cell").agg(F.min("first").alias("first"),
                                                   F.max("last").alias("last"))
             .withColumn("pause", F.col("first") - F.lag("last").over(order))
             .withColumn("began", F.when(F.coalesce(F.col("pause") >= span, F.lit(True)),
                                         F.col("first")))
             .select("src_ip", "cell", F.max("began").over(order).alias("began")))
    return (counted.join(cells, ["src_ip", "cell"])
            .groupBy("src_ip", "began", "dst_ip").agg(F.max("last").alias("last"),
                                                      F.sum("packets").alias("packets"))
            .groupBy("src_ip", "began").agg(F.max("last").alias("last"),
                                            F.sum("packets").alias("packets"),
                                            F.count("*").alias("hosts"))
            .select("src_ip", F.timestamp_micros("began").alias("started"),
                    F.timestamp_micros("last").alias("ended"), "packets", "hosts"))


# DuckDB reference over a view named raw_flows: the reachability closure,
# which is quadratic in component size and only suits small tables.
HOST_COMPONENTS_SQL = """WITH RECURSIVE
f AS (SELECT src_ip, dst_ip FROM raw_flows WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL),
e AS (SELECT src_ip AS a, dst_ip AS b FROM f WHERE src_ip <> dst_ip
      UNION SELECT dst_ip, src_ip FROM f WHERE src_ip <> dst_ip),
v AS (SELECT src_ip AS ip FROM f UNION SELECT dst_ip FROM f),
r(ip, reach) AS (SELECT ip, ip FROM v
                 UNION SELECT r.ip, e.b FROM r JOIN e ON r.reach = e.a)
SELECT ip, min(reach) AS component FROM r GROUP BY ip"""


# DuckDB reference over a view named raw_flows: every chain, flow by flow.
HOST_EXPOSURE_TRACE_SQL = f"""WITH RECURSIVE f AS ({TRUSTED_FLOWS_SQL}),
chain(ip, t, via) AS (
  SELECT dst_ip, flowStart, src_ip FROM f WHERE src_ip = '10.1.0.5'
  UNION SELECT f.dst_ip, f.flowStart, f.src_ip FROM chain JOIN f
        ON f.src_ip = chain.ip AND f.flowStart > chain.t)
SELECT ip, min(t) AS exposed_at, arg_min(via, (t, via)) AS exposed_by
FROM chain WHERE ip <> '10.1.0.5' GROUP BY ip"""

# DuckDB reference over a view named raw_flows.
HOST_VOLUME_SPIKES_SQL = f"""WITH daily AS (
  SELECT src_ip, CAST(to_timestamp(flowStart) AT TIME ZONE 'UTC' AS date) AS day,
         coalesce(sum(octetTotalCount), 0)::bigint AS day_bytes
  FROM ({TRUSTED_FLOWS_SQL}) GROUP BY ALL),
compared AS (
  SELECT *, count(*) OVER w::int AS baseline_days, avg(day_bytes) OVER w AS baseline_mean,
         stddev_samp(day_bytes) OVER w AS baseline_stddev
  FROM daily WINDOW w AS (PARTITION BY src_ip ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM compared
WHERE baseline_days >= 3 AND day_bytes > baseline_mean + 3 * baseline_stddev"""

# DuckDB reference over a view named packet_captures: every window by itself.
FANOUT_EPISODES_SQL = """WITH p AS (
  SELECT DISTINCT packet_id, src_ip, dst_ip, timezone('UTC', capture_ts) AS t
  FROM packet_captures WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL),
wide AS (
  SELECT b.src_ip, b.t FROM (SELECT DISTINCT src_ip, t FROM p) b
  JOIN p a ON a.src_ip = b.src_ip AND a.t <= b.t AND a.t > b.t - INTERVAL 60 SECOND
  GROUP BY ALL HAVING count(DISTINCT a.dst_ip) >= 20),
counted AS (
  SELECT * FROM p WHERE EXISTS (SELECT 1 FROM wide w WHERE w.src_ip = p.src_ip
    AND w.t >= p.t AND w.t < p.t + INTERVAL 60 SECOND)),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 60 SECOND, true)::int AS begins
  FROM counted WINDOW w AS (PARTITION BY src_ip ORDER BY t)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY src_ip ORDER BY t
                              ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT src_ip, min(t) AS started, max(t) AS ended, count(*) AS packets,
       count(DISTINCT dst_ip) AS hosts
FROM numbered GROUP BY src_ip, episode"""
