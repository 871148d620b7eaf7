"""Relational database sinks for reports and stream update logs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Database:
    """Connection details of a JDBC database, supplied by the caller."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self, table: str) -> dict:
        return {"url": self.url, "dbtable": table, **self.properties}


def jdbc_overwrite(df: DataFrame, db: Database, table: str) -> None:
    """Replace a database table with a report (one write per report)."""
    df.write.format("jdbc").options(**db.options(table)).mode("overwrite").save()


def jdbc_append(df: DataFrame, db: Database, table: str) -> None:
    """Append rows to a database table."""
    df.write.format("jdbc").options(**db.options(table)).mode("append").save()


def jdbc_read(spark, db: Database, table: str) -> DataFrame:
    """Read a database table back."""
    return spark.read.format("jdbc").options(**db.options(table)).load()
