"""Joins that match NULL keys with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys``, NULL keys matching each other.

    Columns of ``right`` other than the keys are appended. Spark picks the
    join by the sides' sizes in bytes, and splits skewed keys at run time.
    """
    aliases = {k: f"__key_{i}" for i, k in enumerate(keys)}
    other = right.select(*[F.col(k).alias(a) for k, a in aliases.items()],
                         *[c for c in right.columns if c not in aliases])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(other[a]) for k, a in aliases.items()])
    return left.join(other, cond, how).drop(*aliases.values())
