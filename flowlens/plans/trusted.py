"""Trusted flows: every flow once, in one spelling, unusable records set aside.

The exporter mixes seconds with milliseconds, pads texts with spaces, spells
labels in several cases and writes some lines twice. Analyses of single hosts
would count such a flow twice or miss it, so they start from these flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import DROPPED_FLOW_COLUMNS, EXPORT_TYPES

TRUSTED_TYPES = {c: t for c, t in EXPORT_TYPES.items() if c not in DROPPED_FLOW_COLUMNS}

#: Epochs from here on, up to the second value, are milliseconds.
MILLISECONDS_FROM, MILLISECONDS_TO = 1e11, 1e14

#: Why a flow can't be used, and when that holds for repaired columns.
FAULTS = {
    "no source address": "src_ip IS NULL",
    "no destination address": "dst_ip IS NULL",
    "no start time": "flowStart IS NULL",
    "ends before it starts": "flowEnd < flowStart",
}


def _repair(name: str, kind: str) -> Column:
    c = F.col(name)
    if name in ("flowStart", "flowEnd"):
        milliseconds = (c >= MILLISECONDS_FROM) & (c < MILLISECONDS_TO)
        return F.when(milliseconds, c / 1000).otherwise(c)
    if kind == "string":
        text = F.nullif(F.trim(c), F.lit(""))
        return F.upper(text) if name == "application_protocol" else text
    return c


def repaired_flows(raw: DataFrame) -> DataFrame:
    """Times in seconds, texts without outer spaces, empty texts as NULL, labels in capitals.

    Every row stays; only the 22 columns that cleaning keeps are read.
    """
    return raw.select(*[_repair(c, t).alias(c) for c, t in TRUSTED_TYPES.items()])


def usable_flows(raw: DataFrame) -> DataFrame:
    """Repaired flows with both addresses, a start, and an end (if any) not before it.

    Repeated lines are still there: enough for questions that they can't
    change, and free of a shuffle over all columns.
    """
    fault = F.expr(" OR ".join(FAULTS.values()))
    return repaired_flows(raw).where(~F.coalesce(fault, F.lit(False)))


def trusted_flows(raw: DataFrame) -> DataFrame:
    """Every usable flow once. Flows that differ in any column all stay."""
    return usable_flows(raw).distinct()


def quarantined_flows(raw: DataFrame) -> DataFrame:
    """Every unusable flow once, with all that is wrong with it in ``reason``."""
    reason = F.concat_ws(", ", *[F.when(F.expr(rule), name) for name, rule in FAULTS.items()])
    return repaired_flows(raw).withColumn("reason", reason).where("reason <> ''").distinct()


# DuckDB reference over a view named raw_flows.
def _repair_sql(name: str, kind: str) -> str:
    if name in ("flowStart", "flowEnd"):
        return f"CASE WHEN {name} >= 1e11 AND {name} < 1e14 THEN {name} / 1000 ELSE {name} END AS {name}"
    if kind == "string":
        text = f"nullif(trim({name}), '')"
        return f"{f'upper({text})' if name == 'application_protocol' else text} AS {name}"
    return name


REPAIRED_FLOWS_SQL = ("SELECT DISTINCT " + ", ".join(_repair_sql(c, t) for c, t in TRUSTED_TYPES.items())
                      + " FROM raw_flows")

TRUSTED_FLOWS_SQL = f"""SELECT * FROM ({REPAIRED_FLOWS_SQL})
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND flowStart IS NOT NULL
  AND (flowEnd IS NULL OR flowEnd >= flowStart)"""
