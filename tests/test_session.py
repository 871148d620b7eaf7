"""Session helpers: UTC pinning, checkpoint folder."""

from __future__ import annotations

import os

from flowlens.session import checkpoint_root, pin_utc, scratch_path


def test_checkpoint_root_is_stable_and_scratch_paths_are_fresh(spark):
    root = checkpoint_root(spark)
    assert checkpoint_root(spark) == root
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(root.removeprefix("file:"))


def test_pin_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pin_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
