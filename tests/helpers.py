"""Builders of small hand-written inputs."""

from __future__ import annotations

from flowlens.schemas import DERIVED_TIME_COLUMNS, FLOW_TYPES

CLEAN_TYPES = {**FLOW_TYPES, **{c: "string" for c in DERIVED_TIME_COLUMNS}}


def flows(spark, rows):
    """Cleaned flows from dicts; columns not given are NULL."""
    schema = ", ".join(f"{c} {t}" for c, t in CLEAN_TYPES.items())
    return spark.createDataFrame([tuple(r.get(c) for c in CLEAN_TYPES) for r in rows], schema)


def day(d="5", month="04", year="2024", hour="7"):
    return {"start_year": year, "start_month": month, "start_day_of_month": d,
            "start_hour_of_day": hour}
