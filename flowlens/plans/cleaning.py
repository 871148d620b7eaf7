"""Cleaning of the flow export into the ``cleaned_data`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.functions import calendar_parts, epoch_to_text
from flowlens.schemas import DROPPED_FLOW_COLUMNS


def clean_flows(raw: DataFrame) -> DataFrame:
    """Drop the 27 directional and spread columns and add six time texts.

    ``flowStart`` and ``flowEnd`` are epoch seconds; the fraction is cut off
    toward zero and the texts follow the session time zone (the jobs pin it
    to UTC). Values in milliseconds are not detected and read as seconds.
    Every input row is kept, repeated lines included, and unknown columns
    pass through. Only projections: no shuffle.
    """
    start = calendar_parts("flowStart")
    return raw.drop(*DROPPED_FLOW_COLUMNS).withColumns({
        "start_timestamp_column": epoch_to_text("flowStart"),
        "end_timestamp_column": epoch_to_text("flowEnd"),
        "start_year": start["year"],
        "start_month": start["month"],
        "start_day_of_month": start["day"],
        "start_hour_of_day": start["hour"],
    })


def _ts(c: str) -> str:
    return (f"CASE WHEN abs(trunc({c})) <= 9000000000000 "
            f"THEN make_timestamp(CAST(trunc({c}) AS BIGINT) * 1000000) END")


def _year(ts: str) -> str:
    return (f"CASE WHEN year({ts}) > 9999 THEN '+' || CAST(year({ts}) AS VARCHAR) "
            f"ELSE lpad(CAST(year({ts}) AS VARCHAR), 4, '0') END")


def _text(ts: str) -> str:
    return f"{_year(ts)} || strftime({ts}, '-%m-%d %H:%M:%S')"


# DuckDB reference for clean_flows over a view named raw_flows.
CLEANED_FLOWS_SQL = f"""
SELECT * EXCLUDE (start_ts, end_ts)
FROM (
  SELECT * EXCLUDE ({', '.join(DROPPED_FLOW_COLUMNS)}),
         {_text('s.start_ts')} AS start_timestamp_column,
         {_text('s.end_ts')} AS end_timestamp_column,
         {_year('s.start_ts')} AS start_year,
         strftime(s.start_ts, '%m') AS start_month,
         CAST(day(s.start_ts) AS VARCHAR) AS start_day_of_month,
         CAST(hour(s.start_ts) AS VARCHAR) AS start_hour_of_day
  FROM (SELECT *, {_ts('flowStart')} AS start_ts, {_ts('flowEnd')} AS end_ts
        FROM raw_flows) AS s)
"""
