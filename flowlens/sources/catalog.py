"""Catalog tables: the cleaned flows and report snapshots."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session's catalog."""
    return spark.table(name)


def table_replace(df: DataFrame, name: str, partition_by=None) -> None:
    """Replace a catalog table with ``df``.

    A managed table the catalog knows is replaced in place. A new table
    normally goes to its default folder in the warehouse; when that folder
    is already taken by files the catalog does not know (left by another
    session), the table is created in a fresh folder beside it, and later
    versions of such a table each get a fresh folder too. Files the catalog
    does not own are never removed.

    With ``partition_by`` the table is stored in one folder per value, so
    filters on those columns read only their folders; NULL values get a
    folder of their own. The catalog keeps the declared column types, so
    text partition values such as ``'04'`` come back as text.
    """
    spark = df.sparkSession

    def writer():
        w = df.write.mode("overwrite").format("parquet")
        return w.partitionBy(*partition_by) if partition_by else w

    def beside_default():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        writer().option("path", f"{warehouse}/{name}-{uuid.uuid4().hex[:12]}").saveAsTable(name)

    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "EXTERNAL":
            beside_default()
        else:
            writer().saveAsTable(name)
        return
    try:
        writer().saveAsTable(name)
    except PySparkException as err:
        if err.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        beside_default()


def read_table_as(spark: SparkSession, name: str, columns) -> DataFrame:
    """Read a table back with its columns in the given order.

    Partitioned tables list partition columns last; this restores the order
    of the DataFrame that was written.
    """
    return spark.table(name).select(*columns)


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a query against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
