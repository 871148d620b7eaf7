"""Networks, inventory, load, forecast, ledger and application mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import applications, capacity, networks
from flowlens.streaming import jobs as stream_jobs
from flowlens.streaming.ledger import HOST_TRAFFIC_LEDGER_SQL
from flowlens.streaming.reassembly import PACKET_REASSEMBLY_SQL
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (jobs.heavy_networks, networks.HEAVY_NETWORKS_SQL),
    (jobs.host_inventory, networks.HOST_INVENTORY_SQL),
    (stream_jobs.host_traffic_ledger, HOST_TRAFFIC_LEDGER_SQL),
    (stream_jobs.live_application_mix, applications.application_mix_sql(PACKET_REASSEMBLY_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    data = f"{data_root}/{which}"
    assert_same(job(spark, data), duck(data), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_matches_sql(spark, data_root, which):
    data = f"{data_root}/{which}"
    report = jobs.link_load_report(spark, data).withColumn("p95_bytes", F.round("p95_bytes", 2))
    assert_same(report, duck(data),
                f"SELECT * REPLACE (round(p95_bytes, 2) AS p95_bytes) FROM ({capacity.LINK_LOAD_REPORT_SQL})")


def test_load_counts_flows_open_at_midnight_and_silent_days(spark):
    day = 86_400.0
    flows = spark.createDataFrame(
        [(day - 10, 3 * day + 5, 100), (day - 5, day, None), (day + 7, None, 9), (day + 7, day + 7, 1)],
        "flowStart double, flowEnd double, octetTotalCount bigint")
    found = [(str(r.day), r.peak_flows, r.peak_at) for r in
             capacity.link_load_report(flows).orderBy("day").collect()]
    assert found == [("1970-01-01", 2, day - 5), ("1970-01-02", 3, day + 7),
                     ("1970-01-03", 1, 2 * day), ("1970-01-04", 1, 3 * day)]
    assert capacity.link_load_report(flows.limit(0)).isEmpty()


def test_heavy_parts_do_not_make_their_network_heavy(spark):
    packets = [(1, "10.1.1.1", "900"), (1, "10.1.1.1", "900"), (2, "10.1.1.2", "3"),
               (3, "10.1.2.1", "8"), (4, "10.2.0.1", "9"), (5, "011.1.1.1", "999"),
               (6, "10.1.1.256", "999"), (7, "10.1.1.1\n", "999"), (8, None, "1"), (9, "9.9.9.9", "x")]
    df = spark.createDataFrame(packets, "packet_id bigint, src_ip string, length string")
    assert {tuple(r) for r in networks.heavy_networks(df).collect()} == {
        ("10.1.1.1/32", 900, 900), ("10.1.0.0/16", 911, 11)}
    assert networks.heavy_networks(df.limit(0)).isEmpty()


def test_forecast_beats_the_week_before(spark, data_root):
    rows = jobs.traffic_forecast(spark, f"{data_root}/sf0.1").orderBy("hour").collect()
    assert len(rows) == 14 * 24 and all(r.forecast >= 0 for r in rows)
    assert all((r.flows is None) == (i >= 168) for i, r in enumerate(rows))
    hours = spark.read.parquet(f"{data_root}/sf0.1/raw_flows.parquet")
    flows = jobs.trusted.trusted_flows(hours)
    counts = dict(flows.groupBy(F.timestamp_seconds(F.floor(F.col("flowStart") / 3600) * 3600))
                  .count().collect())
    week = [(r.flows, r.forecast, counts.get(r.hour - (rows[168].hour - rows[0].hour), 0))
            for r in rows[:168]]
    assert [r.flows for r in rows[:168]] == [counts.get(r.hour, 0) for r in rows[:168]]
    error, naive = [sum((w[0] - w[i]) ** 2 for w in week) ** 0.5 for i in (1, 2)]
    assert error <= 0.9 * naive


def test_forecast_of_short_and_empty_histories(spark):
    flows = spark.createDataFrame([(3600.0 * h,) for h in (5, 5, 6)], "flowStart double")
    rows = capacity.traffic_forecast(flows).orderBy("hour").collect()
    assert len(rows) == 336 and sum(r.flows or 0 for r in rows) == 3
    assert rows[0].forecast == 0 and [r.forecast for r in rows[-24:]][5:7] == [2, 1]
    assert capacity.traffic_forecast(flows.limit(0)).isEmpty()


def test_ledger_resumes_and_ignores_lines_seen_before(spark, odd, tmp_path):
    data, run = tmp_path / "data", str(tmp_path / "run")
    table = spark.read.parquet(f"{odd}/raw_flows.parquet")
    target = f"{data}/raw_flows.parquet"
    table.where("pmod(xxhash64(flow_key), 2) = 0").coalesce(1).write.parquet(target)
    stream_jobs.host_traffic_ledger(spark, str(data), run_dir=run)
    table.coalesce(1).write.mode("append").parquet(target)
    resumed = stream_jobs.host_traffic_ledger(spark, str(data), run_dir=run)
    assert rows_of(resumed) == rows_of(stream_jobs.host_traffic_ledger(spark, odd))
