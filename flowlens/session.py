"""Session settings that the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar texts of the cleaned flows and all window bounds are defined in
    UTC. Spark binds the zone into expressions when a DataFrame is analysed,
    so this runs before the DataFrame is built.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, update logs and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir`` (or one already set on
    the SparkContext). A local-mode session without one gets a private
    folder; a cluster session without one is refused, because a folder on
    one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder; streaming "
                "state, update logs and lineage cuts are kept there")
        configured = tempfile.mkdtemp(prefix="flowlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back.

    What is used more than once is then computed once, and a lost executor
    costs only the step it was working on.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
