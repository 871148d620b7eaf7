"""Capacity planning: how loaded each day was, and how busy the next week will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.plans.trusted import TRUSTED_FLOWS_SQL
from flowlens.session import written_once

DAY, SLOT = 86_400, 300
_SLOTS_ABOVE_P95 = 14


def _peaks(spans: DataFrame) -> DataFrame:
    """Per day, the most spans open at once and the earliest moment of that.

    Openings and closings are summed per moment, then per five-minute slot.
    Only the slots' sums, a short table, are added up over all time; within a
    slot the moments start from there, so that no task holds a busy day.
    """
    days = spans.select(F.explode(F.sequence(F.floor(F.col("s") / DAY), F.floor(F.col("e") / DAY)))
                        .alias("day")).distinct()
    changes = spans.select(F.inline(F.array(
        F.struct(F.col("s").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.col("e").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))))
    midnights = days.select((F.col("day") * DAY).cast("double").alias("at"),
                            F.lit(0).alias("opens"), F.lit(0).alias("closes"))
    moments = written_once(
        changes.unionByName(midnights).groupBy("at")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
        .withColumn("slot", F.floor(F.col("at") / SLOT)), "load-moments")
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("slot").agg(F.sum(F.col("opens") - F.col("closes")).alias("net"))
              .select("slot", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("slot").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    change = F.sum(F.col("opens") - F.col("closes")).over(so_far) + F.col("closes")
    return (moments.withColumn("change", change).join(before, "slot")
            .groupBy(F.floor(F.col("at") / DAY).alias("day"))
            .agg(F.max(F.struct((F.col("before") + F.col("change")).alias("open"),
                                (-F.col("at")).alias("since"))).alias("peak")))


def _volumes(spans: DataFrame) -> DataFrame:
    """Per day, the five-minute volume that 5 % of its slots exceed."""
    begin = F.col("slot") * SLOT
    lasted = F.col("e") - F.col("s")
    inside = F.least("e", begin + SLOT) - F.greatest("s", begin)
    share = F.when(lasted == 0, F.lit(1.0)).otherwise(F.try_divide(inside, lasted))
    slots = (spans.withColumn("slot", F.explode(F.sequence(F.floor(F.col("s") / SLOT),
                                                           F.floor(F.col("e") / SLOT))))
             .groupBy("slot").agg(F.sum(F.col("octets") * share).alias("volume"))
             .withColumn("day", F.floor(F.col("slot") * SLOT / DAY)))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("volume")))
    return (slots.withColumn("place", place).where(F.col("place") == _SLOTS_ABOVE_P95 + 1)
            .select("day", F.col("volume").alias("p95_bytes")))


def link_load_report(flows: DataFrame) -> DataFrame:
    """Each UTC day's load: most flows open at once, and 95th percentile of volumes.

    A flow is open from its start to its end, both included, and its bytes are
    spread evenly over that time. Returns ``day``, ``peak_flows``, ``peak_at``
    (the earliest such moment, in epoch seconds; midnight if the flows open then
    reach the peak) and ``p95_bytes``, the 274th smallest of the day's 288
    five-minute volumes, silent ones included.
    """
    spans = flows.select(F.col("flowStart").alias("s"),
                         F.coalesce("flowEnd", "flowStart").alias("e"),
                         F.coalesce("octetTotalCount", F.lit(0)).alias("octets"))
    return (_peaks(spans).join(_volumes(spans), "day", "left")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                    F.col("peak.open").alias("peak_flows"), (-F.col("peak.since")).alias("peak_at"),
                    F.coalesce("p95_bytes", F.lit(0.0)).alias("p95_bytes")))


def traffic_forecast(flows: DataFrame, weeks: int = 4) -> DataFrame:
    """Flows per hour of the last week and the next, with what was to be expected.

    The forecast is the mean of the same hour of the week over up to ``weeks``
    weeks before; without such an hour, it is the mean of all hours before that
    week, or 0. So the forecasts of the last seven days know nothing of them and
    show how far the next seven can be trusted. ``flows`` is NULL for hours to
    come. No flows give no rows.
    """
    hourly = flows.groupBy(F.floor(F.col("flowStart") / 3600).alias("h")).agg(
        F.count("*").alias("n"))
    span = hourly.agg(F.min("h").alias("first"),
                      ((F.floor(F.max("h") / 24) + 1) * 24).alias("next")).where("first is not null")
    hours = span.withColumn("h", F.explode(F.sequence(
        F.least("first", F.col("next") - 168), F.col("next") + 167)))
    known = (F.col("h") >= F.col("first")) & (F.col("h") < F.col("next"))
    same_hour = Window.partitionBy(F.pmod("h", F.lit(168))).orderBy("h").rowsBetween(-weeks, -1)
    # One row per hour of history is little enough for one task.
    weeks_before = Window.orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    return (hours.join(hourly, "h", "left")
            .withColumn("seen", F.when(known, F.coalesce("n", F.lit(0))))
            .withColumn("week", F.floor((F.col("h") - F.col("next")) / 168))
            .withColumn("forecast", F.coalesce(F.avg("seen").over(same_hour),
                                               F.avg("seen").over(weeks_before), F.lit(0.0)))
            .where("week >= -1")
            .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
                    F.when(F.col("h") < F.col("next"), F.coalesce("n", F.lit(0))).alias("flows"),
                    "forecast"))


# DuckDB reference over a view named raw_flows: every moment against every flow.
LINK_LOAD_REPORT_SQL = f"""WITH f AS (
  SELECT flowStart AS s, coalesce(flowEnd, flowStart) AS e, coalesce(octetTotalCount, 0) AS octets
  FROM ({TRUSTED_FLOWS_SQL})),
days AS (SELECT DISTINCT unnest(range(floor(s / 86400)::bigint, floor(e / 86400)::bigint + 1)) AS day FROM f),
moments AS (SELECT day, day * 86400.0::double AS t FROM days
            UNION SELECT floor(s / 86400)::bigint, s FROM f),
load AS (SELECT day, t, (SELECT count(*) FROM f WHERE s <= t AND e >= t) AS n FROM moments),
slots AS (
  SELECT day, coalesce((SELECT sum(CASE WHEN s = e THEN octets
           ELSE octets * (least(e, b + 300) - greatest(s, b)) / (e - s) END)
         FROM f WHERE s < b + 300 AND e >= b), 0) AS volume
  FROM (SELECT day, day * 86400 + 300 * unnest(range(288)) AS b FROM days))
SELECT DATE '1970-01-01' + day::int AS day, max(n) AS peak_flows,
       arg_min(t, (-n, t)) AS peak_at, any_value(v.p95)::double AS p95_bytes
FROM load JOIN (SELECT day, list_sort(list(volume))[274] AS p95 FROM slots GROUP BY day) v USING (day)
GROUP BY day"""
