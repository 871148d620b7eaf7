"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import scratch_path


def saved(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the files, so a lost executor costs only the step
    it was working on and nothing before it is computed twice. Rows of the same
    ``by`` share a folder, which a filter on that column reads alone.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """A column name like ``wanted`` that ``df`` does not have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def column(name: str, within: str = "") -> Column:
    """The column (or field of struct ``within``) of exactly this name, dots and all."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{within}.{quoted}" if within else quoted)


def same_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``df`` that ``like`` has too, in that order."""
    return df.select(*[column(c) for c in like.columns])
