"""Flow cleaning and the ten reports: reference SQL, order and edge cases."""

from __future__ import annotations

import pytest

from flowlens import jobs
from flowlens.plans import cleaning, reports
from tests.helpers import day, flows
from tests.oracle import assert_same, duck

CASES = [
    (jobs.cleaned_flows, cleaning.CLEANED_FLOWS_SQL),
    (jobs.http_packet_size_by_source, reports.PACKET_SIZE_BY_SOURCE_SQL),
    (jobs.interarrival_by_destination, reports.INTERARRIVAL_BY_DESTINATION_SQL),
    (jobs.slowest_flows_by_protocol, reports.SLOWEST_FLOWS_BY_PROTOCOL_SQL),
    (jobs.daily_top_end_reason, reports.DAILY_TOP_END_REASON_SQL),
    (jobs.hourly_interarrival, reports.HOURLY_INTERARRIVAL_SQL),
    (jobs.hourly_interarrival_summary, reports.HOURLY_INTERARRIVAL_SUMMARY_SQL),
    (jobs.hourly_interarrival_headline, reports.HOURLY_INTERARRIVAL_HEADLINE_SQL),
    (jobs.duration_by_endpoint_hour, reports.DURATION_BY_ENDPOINT_HOUR_SQL),
    (jobs.daily_top_protocol, reports.DAILY_TOP_PROTOCOL_SQL),
    (jobs.slowest_flow_by_pair, reports.SLOWEST_FLOW_BY_PAIR_SQL),
    (jobs.services_by_volume, reports.SERVICES_BY_VOLUME_SQL),
    (jobs.services_by_volume_summary, reports.SERVICES_BY_VOLUME_SUMMARY_SQL),
    (jobs.least_volume_service, reports.LEAST_VOLUME_SERVICE_SQL),
    (jobs.udp_sources_by_last_octet, reports.SOURCES_BY_LAST_OCTET_SQL),
    (jobs.flow_pace_rank, reports.FLOW_PACE_RANK_SQL),
    (jobs.hourly_protocol_volume, reports.HOURLY_PROTOCOL_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, job, sql):
    data = f"{data_root}/{which}"
    assert_same(job(spark, data), duck(data), sql)


def test_hourly_interarrival_is_sorted(spark, sf01):
    rows = jobs.hourly_interarrival(spark, sf01).collect()
    keys = [(r.avg_min_piat is not None, r.avg_min_piat or 0.0) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == jobs.cleaned_flows(spark, sf01).join(
        jobs.hourly_interarrival_summary(spark, sf01).select("start_hour_of_day"),
        "start_hour_of_day").count() + jobs.cleaned_flows(spark, sf01).where(
        "start_hour_of_day IS NULL").count() * (
        jobs.hourly_interarrival_summary(spark, sf01).where("start_hour_of_day IS NULL").count())


def test_services_by_volume_is_sorted(spark, sf01):
    totals = {r.web_service: r.total_bytes
              for r in jobs.services_by_volume_summary(spark, sf01).collect()}
    rows = jobs.services_by_volume(spark, sf01).collect()
    seen = [totals[r.web_service] for r in rows]
    assert seen == sorted(seen)
    assert len(rows) == sum(r.flows for r in jobs.services_by_volume_summary(spark, sf01).collect())


def test_sorted_expansion_spreads_chunks(spark, sf01):
    summary = jobs.services_by_volume_summary(spark, sf01)
    from flowlens.operators import Order, sorted_repeat
    out = sorted_repeat(summary, "flows", [Order("total_bytes")], ["web_service"], chunk_rows=7)
    assert out.count() == sum(r.flows for r in summary.collect())
    seen = [r.web_service for r in out.collect()]
    order = [r.web_service for r in summary.orderBy("total_bytes").collect()]
    firsts = list(dict.fromkeys(seen))
    assert [s for s in firsts] == [s for s in order if s in firsts]


def test_epoch_texts_truncate_in_utc(spark):
    raw = spark.createDataFrame([(86399.9, 86399.9), (-1.5, None)], "flowStart double, flowEnd double")
    row = cleaning.clean_flows(raw).collect()
    assert (row[0].start_timestamp_column, row[0].start_month, row[0].start_day_of_month,
            row[0].start_hour_of_day, row[0].start_year) == ("1970-01-01 23:59:59", "01", "1", "23", "1970")
    assert row[1].start_timestamp_column == "1969-12-31 23:59:59"
    assert row[1].end_timestamp_column is None


def test_cleaning_keeps_rows_and_unknown_columns(spark):
    raw = spark.createDataFrame([(1.0, 2.0, 7, 1), (1.0, 2.0, 7, 1)],
                                "flowStart double, flowEnd double, f_min_ps int, mystery int")
    out = cleaning.clean_flows(raw)
    assert out.count() == 2
    assert "mystery" in out.columns and "f_min_ps" not in out.columns


def test_epoch_out_of_range_gives_null(spark):
    raw = spark.createDataFrame([(1e17, None), (1712300889123.0, None)], "flowStart double, flowEnd double")
    rows = cleaning.clean_flows(raw).collect()
    assert rows[0].start_timestamp_column is None
    assert rows[1].start_year == "+56230"


def test_report1_label_is_exact(spark):
    df = flows(spark, [{"src_ip": "a", "application_protocol": p, "max_ps": 10, "min_ps": 1}
                       for p in ("HTTP", "http", None, "HTTP ")])
    rows = reports.packet_size_by_source(df).collect()
    assert [(r.src_ip, r.avg_max_packet_size) for r in rows] == [("a", 10.0)]


def test_report2_strict_duration(spark):
    df = flows(spark, [{"dst_ip": "d", "flowDuration": v, "max_piat": m}
                       for v, m in ((1.0, 1.0), (1.25, 3.0), (None, 5.0))])
    assert reports.interarrival_by_destination(df).collect()[0].avg_max_interarrival_time == 3.0


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_report3_ties_and_zero_packets(spark, ansi):
    df = flows(spark, [{"proto": 6, "src_ip": str(i), "flowDuration": d, "pktTotalCount": p}
                       for i, (d, p) in enumerate([(10.0, 2), (5.0, 1), (3.0, 1), (9.0, 0)])])
    got = sorted(r.src_ip for r in reports.slowest_flows_by_protocol(df).collect())
    assert got == ["0", "1"]
    df = flows(spark, [{"proto": 6, "src_ip": "x", "flowDuration": None, "pktTotalCount": 1},
                       {"proto": 6, "src_ip": "y", "flowDuration": 4.0, "pktTotalCount": 0}])
    assert reports.slowest_flows_by_protocol(df).count() == 2


@pytest.mark.parametrize("keys,expected", [
    ([(2, "a"), (2, None), (2, None), (3, "b"), (3, "c")], 3),
    ([(None, "a"), (None, "b"), (3, "c")], None),
    ([(3, "a"), (2, "b"), (None, "c")], 2),
])
def test_report4_counts_keys_and_breaks_ties(spark, keys, expected):
    df = flows(spark, [{"flowEndReason": r, "flow_key": k, **day()} for r, k in keys])
    assert reports.daily_top_end_reason(df).collect()[0].flowEndReason == expected


def test_report5_null_hour_and_minimum_size(spark):
    df = flows(spark, [{"start_hour_of_day": None, "avg_ps": 31.0, "min_piat": 1.0},
                       {"start_hour_of_day": None, "avg_ps": None, "min_piat": 3.0}])
    assert [tuple(r) for r in reports.hourly_interarrival(df).collect()] == [(None, 2.0)] * 2
    df = flows(spark, [{"start_hour_of_day": h, "avg_ps": a, "min_piat": m}
                       for h, a, m in (("1", 31.0, 1.0), ("1", 40.0, 3.0), ("2", 30.0, 1.0), ("2", 90.0, 1.0))])
    assert [tuple(r) for r in reports.hourly_interarrival(df).collect()] == [("1", 2.0)] * 2
    assert [tuple(r) for r in reports.hourly_interarrival_headline(df).collect()] == [("1", 2.0)]


def test_report6_any_year_of_the_month(spark):
    base = {"src_ip": "s", "src_port": 1, "start_hour_of_day": "7"}
    df = flows(spark, [{**base, "start_month": "04", "flowDuration": 2.0, "start_year": "2023"},
                       {**base, "start_month": "04", "flowDuration": 3.0, "start_year": "2024"},
                       {**base, "start_month": "05", "flowDuration": 7.0},
                       {**base, "start_month": "04", "flowDuration": None}])
    assert [r.sum_flow for r in reports.duration_by_endpoint_hour(df).collect()] == [5.0]


def test_report7_sums_packet_sizes(spark):
    df = flows(spark, [{"src_ip": "s", "proto": p, "max_ps": m, **day()}
                       for p, m in ((6, 60), (6, 60), (17, 100))])
    assert reports.daily_top_protocol(df).collect()[0].proto == 6
    df = flows(spark, [{"src_ip": "s", "proto": p, "max_ps": m, **day()}
                       for p, m in ((None, 5), (17, None), (6, 5))])
    assert reports.daily_top_protocol(df).collect()[0].proto == 6


def test_report8_reason_and_tie_break(spark):
    df = flows(spark, [{"src_ip": "s", "dst_ip": "d", "flowEndReason": r, "flowDuration": d,
                        "pktTotalCount": 1, "flow_key": k}
                       for r, d, k in ((3, 9.0, "x"), (2, 4.0, "y"), (2, 2.0, "z"))])
    assert reports.slowest_flow_by_pair(df).collect()[0].flowDuration == 4.0
    df = flows(spark, [{"src_ip": "s", "dst_ip": "d", "flowEndReason": 2, "flow_key": k,
                        "flowDuration": d, "pktTotalCount": p}
                       for k, d, p in (("b", 4.0, 1), ("a", 8.0, 2))])
    assert reports.slowest_flow_by_pair(df).collect()[0].flowDuration == 8.0


def test_report9_order_and_null_service(spark):
    def f(service, octets):
        return {"web_service": service, "octetTotalCount": octets, "pktTotalCount": 1,
                "proto": 6, "start_month": "04"}
    df = flows(spark, [f(None, 100), f("b", 50)])
    assert [r.web_service for r in reports.services_by_volume(df).collect()] == ["b", None]
    df = flows(spark, [f("a", 100), f("a", 100), f("b", 50), f("c", 45)])
    assert [r.web_service for r in reports.services_by_volume(df).collect()] == ["b", "a", "a"]
    assert [tuple(r) for r in reports.least_volume_service(df).collect()] == [("b", 50)]


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_report10_last_octet(spark, ansi):
    df = flows(spark, [{"proto": 17, "src_ip": ip} for ip in
                       ("10.0.0.17", "10.0.0.18", "10.0.0.18", "::1", "1.2.3.x", None, "1.2.3. 40 ")]
               + [{"proto": 6, "src_ip": "10.0.0.99"}])
    got = sorted((r.src_ip, r.last_octet) for r in reports.sources_by_last_octet(df).collect())
    assert got == [("1.2.3. 40 ", 40), ("10.0.0.18", 18)]


def test_pace_rank_dense_with_nulls(spark):
    rows = [(6, 10.0, 2), (6, 5.0, 1), (6, 3.0, 1), (6, 9.0, 0), (6, None, 1), (17, 1.0, 1)]
    df = flows(spark, [{"flow_key": str(i), "proto": p, "flowDuration": d, "pktTotalCount": n}
                       for i, (p, d, n) in enumerate(rows)])
    got = {r.flow_key: r.pace_rank for r in reports.flow_pace_rank(df).collect()}
    assert got == {"0": 1, "1": 1, "2": 2, "3": 3, "4": 3, "5": 1}
