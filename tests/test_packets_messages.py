"""Packet publishing, decoding and traffic analytics."""

from __future__ import annotations

import ast
import collections
import json

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.functions import decode_json_fields
from flowlens.plans import messages, packets
from tests.oracle import assert_same, duck, normalise

CASES = [
    (jobs.valid_packets, packets.VALID_PACKETS_SQL),
    (jobs.split_endpoints, packets.SPLIT_ENDPOINTS_SQL),
    (jobs.capture_sources_per_protocol, packets.CAPTURE_SOURCES_PER_PROTOCOL_SQL),
    (jobs.capture_tcp_bytes, packets.CAPTURE_TCP_BYTES_SQL),
    (jobs.capture_window_summary, packets.CAPTURE_WINDOW_SUMMARY_SQL),
    (jobs.top_talkers, packets.TOP_TALKERS_SQL),
    (jobs.capture_flow_rollup, packets.CAPTURE_FLOW_ROLLUP_SQL),
    (jobs.decode_destination_messages, messages.DECODE_DESTINATION_MESSAGES_SQL),
    (jobs.endpoint_match_counts, messages.ENDPOINT_MATCH_COUNTS_SQL),
    (jobs.heavy_sources, messages.HEAVY_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, job, sql):
    data = f"{data_root}/{which}"
    assert_same(job(spark, data), duck(data), sql)


def test_published_messages_parse_back_to_valid_packets(spark, odd):
    captures = jobs.packet_captures(spark, odd)
    published = packets.packet_messages(captures)
    valid = packets.valid_packets(captures)
    assert published.count() == 2 * valid.count()
    as_topic = published.select("topic", F.col("value").cast("binary").alias("value"),
                                F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"))
    src = messages.decode_messages(as_topic, "src", keep=())
    dst = messages.decode_messages(as_topic, "dst", keep=())
    assert normalise(src.collect()) == normalise(
        valid.select("src_ip", "src_port", "protocol", "length").collect())
    assert normalise(dst.collect()) == normalise(
        valid.select("dst_ip", "dst_port", "protocol", "length").collect())
    keys = {r.topic: set(json.loads(r.value)) for r in published.limit(10).collect()}
    assert keys["network-data-src"] == {"src_ip", "src_port", "protocol", "length"}


def test_publish_skips_incomplete_packets(spark):
    rows = [(1, "10.0.0.1", "10.0.0.2", "1", "2", "TCP", "60"),
            (2, None, None, None, None, None, "60"),
            (3, "10.0.0.1", "10.0.0.2", None, None, None, "60")]
    df = spark.createDataFrame(rows, "packet_id long, src_ip string, dst_ip string, src_port string, "
                                     "dst_port string, protocol string, length string")
    assert packets.packet_messages(df).count() == 2
    assert packets.split_endpoints(df).count() == 2


# Made-up broker payloads for the test, including deliberately broken ones.
PAYLOADS = [
    b'{"src_ip": "10.0.0.1", "src_port": "1", "protocol": "TCP", "length": "60"}',
    b'{"src_ip": "10.0.0.1", "src_port": 443, "protocol": "tcp", "length": 60, "x": 1}',
    b"{'src_ip': '10.0.0.2', 'protocol': 'UDP'}",
    b'{"src_ip": " 10.0.0.3 ", "protocol": "TCP"}',
    b'oops', b'{}', b'', b'[]', b'null', b'{"src_ip": "10.0.0.4", "src_po',
    b'\xff\xfe{"src_ip": "10.0.0.5"}', b'{"src_ip": "\xff"}', None,
    b'{"src_ip": "10.0.0.6"} and more', b'  {"src_ip": "10.0.0.7"}\n',
]


def _expected(payload):
    nulls = (None,) * 4
    if payload is None:
        return nulls
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return nulls
    try:
        obj = json.loads(text)
    except json.JSONDecodeError as err:
        if err.msg == "Extra data":
            return nulls
        try:
            obj = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return nulls
    if not isinstance(obj, dict):
        return nulls
    return tuple(None if obj.get(k) is None else str(obj[k])
                 for k in ("src_ip", "src_port", "protocol", "length"))


def test_decode_keeps_bad_messages_as_null_rows(spark):
    df = spark.createDataFrame(
        [("network-data-src", 0, i, p) for i, p in enumerate(PAYLOADS)],
        "topic string, msg_partition int, msg_offset long, value binary")
    got = {r.msg_offset: tuple(r)[2:6] for r in messages.decode_source_messages(df).collect()}
    assert len(got) == len(PAYLOADS)
    assert got == {i: _expected(p) for i, p in enumerate(PAYLOADS)}


def test_received_timestamp_is_within_the_run(spark, sf01):
    import datetime as dt
    before = dt.datetime.now()
    rows = jobs.decode_source_messages(spark, sf01).select("received_timestamp").distinct().collect()
    after = dt.datetime.now()
    assert all(before - dt.timedelta(seconds=1) <= r.received_timestamp <= after for r in rows)


def _source_fields(spark, data):
    df = messages.decode_messages(jobs.topic_messages(spark, data), "src", keep=("msg_ts",))
    return df.withColumn("start", F.window("msg_ts", "10 seconds").start)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_sources_within_error(spark, data_root, which):
    data = f"{data_root}/{which}"
    exact = (_source_fields(spark, data).groupBy("start", "protocol")
             .agg(F.count_distinct("src_ip").alias("exact")))
    got = jobs.approx_distinct_sources(spark, data)
    joined = exact.join(got, (exact.start == got.start) & exact.protocol.eqNullSafe(got.protocol),
                        "full_outer").collect()
    assert all(r.exact is not None and r.approx_distinct_src_ip is not None for r in joined)
    errors = [abs(r.approx_distinct_src_ip - r.exact) / max(r.exact, 1) for r in joined]
    assert all(r.approx_distinct_src_ip == 0 for r in joined if r.exact == 0)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_length_quantiles_within_rank_error(spark, sf01):
    rows = (packets.distinct_packets(jobs.packet_captures(spark, sf01))
            .select("protocol", F.col("length").try_cast("int").alias("len"))
            .where("len IS NOT NULL").collect())
    by = collections.defaultdict(list)
    for r in rows:
        by[r.protocol].append(r.len)
    got = {r.protocol: r for r in jobs.approx_length_quantiles(spark, sf01).collect()}
    assert set(got) == set(by)
    for proto, values in by.items():
        n = len(values)
        assert got[proto].packets == n
        for q, v in ((0.5, got[proto].median_length), (0.95, got[proto].p95_length)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_sources_bounds(spark, odd):
    src = messages.decode_messages(jobs.topic_messages(spark, odd), "src", keep=())
    total = src.count()
    exact = {r.src_ip: r["count"] for r in src.where("src_ip IS NOT NULL").groupBy("src_ip").count().collect()}
    got = {r.src_ip: r.approx_messages for r in jobs.heavy_sources(spark, odd).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[ip] >= 0.005 * total and abs(c - exact[ip]) <= 0.001 * total
               for ip, c in got.items())


def test_top_talkers_counts_each_packet_once(spark):
    rows = [(1, "b", "100"), (1, "b", "100"), (2, "a", "100"), (3, "c", "x"), (4, None, "900")]
    df = spark.createDataFrame(rows, "packet_id long, src_ip string, length string")
    got = [tuple(r) for r in packets.top_talkers(df).collect()]
    assert got == [(1, "a", 1, 100), (2, "b", 1, 100), (3, "c", 1, 0)]


def test_window_summary_spread_needs_two_lengths(spark):
    import datetime as dt
    t = dt.datetime(2024, 4, 10, 9, 0, 1)
    rows = [(1, t, "10.0.0.1", "TCP", "10"), (2, t, "10.0.0.1", "UDP", "x"),
            (3, t + dt.timedelta(seconds=10), None, None, "5")]
    df = spark.createDataFrame(rows, "packet_id long, capture_ts timestamp, src_ip string, "
                                     "protocol string, length string")
    got = sorted(tuple(r)[2:] for r in packets.capture_window_summary(df).collect())
    assert got == [(1, 0, 0, 0, None), (2, 2, 1, 10, None)]


def test_text_after_the_object_voids_a_message_and_numbers_keep_their_text(spark):
    # Deliberately malformed messages, made up for this test.
    texts = ['{"a":"x"} {"b":"y"}', '{"a":"x"} junk }', '{"a":60.50}', '{"a":1e3}', '{"a":"x"} ']
    rows = decode_json_fields(spark.createDataFrame([(t,) for t in texts], "value string"), ["a"])
    assert [r.a for r in rows.collect()] == [None, None, "60.50", "1e3", "x"]


def test_brackets_after_the_object_and_nested_numbers(spark):
    # Deliberately malformed messages, made up for this test.
    whole = '{"a":"x","b":"{1"}'
    cases = {whole: "x", whole + "] junk": None, whole + "]": None, whole + "],[{}": None,
             whole + "," + whole: None, '{"n":{"a":60.0},"a":60.00}': "60.00", '{"a":60.}': None,
             '{"a":01}': None, "{'b':'a:5','a':-1.50}": "-1.50", '{"a":"' + '\\"' * 30_000 + '","b":1}':
             '"' * 30_000}
    df = spark.createDataFrame([(t,) for t in cases], "value string")
    rows = decode_json_fields(df, ["a", "b"]).collect()
    assert [r.a for r in rows] == list(cases.values())
