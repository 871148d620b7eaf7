"""Sinks for streaming aggregates and joins.

Aggregates run in update mode: each micro-batch emits the groups it
changed, with running values. ``UpdateLog`` appends those rows together
with the micro-batch id, to a JDBC table or to a folder of Parquet files
with one sub-folder per batch id; nothing already in the log is removed. A
micro-batch replayed after a failure carries the same id and the same rows,
so ``settle``, which reduces a log to the latest value per group, gives the
same result whether or not a batch was written twice.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.sources.jdbc import Database, jdbc_append

BATCH_ID = "batch_id"


class UpdateLog:
    """``foreachBatch`` writer appending each micro-batch with its id."""

    def __init__(self, *, path: str | None = None, db: Database | None = None,
                 table: str | None = None):
        if (path is None) == (db is None):
            raise ValueError("give either a folder path or a database and table")
        self.path, self.db, self.table = path, db, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        if self.db is not None:
            jdbc_append(rows, self.db, self.table)
        else:
            batch.write.mode("append").parquet(f"{self.path}/{BATCH_ID}={batch_id}")

    def read(self, spark, schema: T.StructType | None = None) -> DataFrame:
        """The log's rows. With ``schema`` (the aggregate's), a folder log
        that no micro-batch has written yet reads as empty."""
        if self.db is not None:
            return spark.read.format("jdbc").options(**self.db.options(self.table)).load()
        try:
            return spark.read.option("basePath", self.path).parquet(self.path)
        except PySparkException as err:
            if schema is None or err.getCondition() != "PATH_NOT_FOUND":
                raise
            empty = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType())])
            return spark.createDataFrame([], empty)


def settle(log: DataFrame, keys) -> DataFrame:
    """The row of the highest batch id for every group of an update log.

    Rows of one group and batch are identical even when the batch was
    written twice, so the maximum over (batch id, values) picks exactly one.
    The batch id is dropped.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    latest = log.groupBy(*keys).agg(
        F.max(F.struct(F.col(BATCH_ID), *[F.col(c) for c in values])).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def settle_distinct(log: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` texts per group of a key-level update log.

    The log holds the groups a key-level aggregate changed in each
    micro-batch; every key that ever appeared is in it at least once, so the
    distinct keys per group are exactly the distinct values seen. A group
    whose values are all NULL counts 0. Repeated or replayed batches add
    nothing.
    """
    return log.select(*keys, value).distinct().groupBy(*keys) \
        .agg(F.count(value).alias(name))


def start_update_log(aggregate: DataFrame, log: UpdateLog, checkpoint: str, *,
                     trigger: dict | None = None, name: str | None = None):
    """Start an update-mode query that appends its updates to ``log``.

    Offsets and aggregation state live in ``checkpoint``; starting again
    with the same folder resumes where the last run stopped.
    """
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(log)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_append_files(stream: DataFrame, path: str, checkpoint: str, *,
                       trigger: dict | None = None, name: str | None = None):
    """Start an append-mode query writing Parquet files exactly once."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_console(stream: DataFrame, *, checkpoint: str | None = None,
                  trigger: dict | None = None, output_mode: str = "append"):
    """Print every micro-batch to the driver's console, cells untruncated."""
    writer = stream.writeStream.outputMode(output_mode).format("console") \
        .option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def print_finished(spark: SparkSession, path: str, schema: T.StructType, checkpoint: str,
                   rows: int = 20) -> None:
    """Print the first rows of what a file sink has finished since the last call, cells whole.

    Rows come from the sink's files, so a query with state behind them is not
    run again, and only the printed rows reach the driver.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    finished = spark.readStream.schema(schema).parquet(path)
    (finished.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
