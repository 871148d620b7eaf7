"""Reading flow exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import FLOW_TYPES


#: Cells may hold the separator, and quotes written twice; a backslash is plain text.
CSV_OPTIONS = {"header": True, "inferSchema": False, "mode": "PERMISSIVE", "escape": '"'}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, grouped by their header: the first line that is not blank.

    One pass over the text finds it in every file, and one row per file comes back.
    """
    file = F.col("_metadata.file_path").alias("file")
    starts = (spark.read.text(path)
              .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
              .select("value", file, F.monotonically_increasing_id().alias("line")))
    headers = (starts.groupBy("file").agg(F.min_by("value", "line").alias("value"))
               .groupBy("value").agg(F.sort_array(F.collect_set("file")).alias("files")))
    return [row.files for row in headers.orderBy("value").collect()]


def read_flow_csv(spark: SparkSession, path: str, types: dict | None = None,
                  keep_unknown: bool = False) -> DataFrame:
    """Read headed flow CSVs, binding columns by header name.

    Column order is free and may differ between files: every cell is read as
    text under its own file's header and then cast to the declared type. A
    cell that is empty or does not parse gives NULL, never an error, and no
    row is dropped. Strings are kept as written. Only the declared columns are
    returned, in the declared order; with ``keep_unknown`` columns that files
    have beyond them follow as text. No schema is passed to the reader,
    because an explicit schema binds CSV columns by position.
    """
    types = FLOW_TYPES if types is None else types

    def bound(files) -> DataFrame:
        text = spark.read.options(**CSV_OPTIONS).csv(files)
        present = set(text.columns)
        extra = [F.col(c) for c in text.columns if c not in types] if keep_unknown else []
        return text.select(*[
            (F.col(name).try_cast(kind) if name in present else F.lit(None).cast(kind)).alias(name)
            for name, kind in types.items()], *extra)

    groups = _files_by_header(spark, path)
    if len(groups) < 2:
        return bound(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(bound, groups))


def csv_scan(spark: SparkSession, path: str, types: dict | None = None) -> DataFrame:
    """Read any headed CSV export.

    Without ``types`` the column types are inferred from the data (one extra
    pass over the file). With ``types`` every named column is read as text
    and cast by name, so the file's column order does not matter.
    """
    if types is not None:
        return read_flow_csv(spark, path, types)
    return spark.read.options(**CSV_OPTIONS | {"inferSchema": True}).csv(path)
