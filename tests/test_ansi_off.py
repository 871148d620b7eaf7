"""The same results with ANSI mode off: no query relies on ANSI errors or
on non-ANSI lenience, since every cast, division and array access is a
NULL-returning ``try_`` form."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tests.test_flow_reports import CASES as FLOW_CASES
from tests.test_packets_messages import CASES as PACKET_CASES

CASES = FLOW_CASES + PACKET_CASES


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_without_ansi(spark, odd, ansi_off, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
