"""Streaming consumers, update logs, restarts and joins on small replays.

Topic logs are folders of Parquet files; with one file per trigger each
file is one micro-batch. The message payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowlens.plans.messages import decode_messages
from flowlens.sources.topics import publish, topic_batch, topic_stream
from flowlens.streaming import consumers
from flowlens.streaming.sinks import UpdateLog, settle, start_update_log

SCHEMA = pa.schema([("topic", pa.string()), ("msg_partition", pa.int32()),
                    ("msg_offset", pa.int64()), ("msg_ts", pa.timestamp("us", tz="UTC")),
                    ("msg_key", pa.binary()), ("value", pa.binary())])
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _message(topic, offset, seconds, **fields):
    return (topic, 0, offset, EPOCH + dt.timedelta(seconds=seconds), None,
            json.dumps(fields).encode())


def _src(offset, seconds, ip="10.0.0.1", port="1000", proto="TCP", length="60"):
    return _message("network-data-src", offset, seconds, src_ip=ip, src_port=port,
                    protocol=proto, length=length)


def _dst(offset, seconds, ip="10.0.0.1", port="80", proto="TCP", length="60"):
    return _message("network-data-dst", offset, seconds, dst_ip=ip, dst_port=port,
                    protocol=proto, length=length)


class TopicLog:
    """A folder of topic files, each written as one later file."""

    def __init__(self):
        self.path = tempfile.mkdtemp(prefix="topic-log-")
        self.files = 0

    def add(self, rows):
        cols = list(zip(*rows))
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
        name = f"{self.path}/part-{self.files:04d}.parquet"
        pq.write_table(table, name)
        stamp = time.time() - 1000 + self.files
        os.utime(name, (stamp, stamp))
        self.files += 1


def _decoded(spark, log, side="src", per_trigger=1):
    topic = "network-data-src" if side == "src" else "network-data-dst"
    stream = topic_stream(spark, topics=topic, path=log.path, files_per_trigger=per_trigger)
    return decode_messages(stream, side, keep=("msg_partition", "msg_offset", "msg_ts"))


def _run_log(spark, aggregate, run, trigger=None):
    log = UpdateLog(path=f"{run}/log")
    start_update_log(aggregate, log, f"{run}/checkpoint", trigger=trigger).awaitTermination()
    return log.read(spark)


def _seconds(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def test_update_mode_emits_running_counts(spark):
    log = TopicLog()
    offset = 0
    for batch in ([1, 2], [3, 100], [101], [4]):
        log.add([_src(offset + i, s) for i, s in enumerate(batch)])
        offset += len(batch)
    run = tempfile.mkdtemp()
    updates = _run_log(spark, consumers.sources_per_protocol(_decoded(spark, log)), run)
    emitted = sorted((r.batch_id, _seconds(r.start), r.different_src_ip) for r in updates.collect())
    assert [(s, n) for _, s, n in emitted] == [(0, 2), (0, 3), (100, 1), (100, 2), (0, 4)]
    final = sorted((_seconds(r.start), r.different_src_ip)
                   for r in settle(updates, ["start", "protocol"]).collect())
    assert final == [(0, 4), (100, 2)]


def test_restart_resumes_from_checkpoint(spark):
    log = TopicLog()
    log.add([_src(0, 1), _src(1, 2)])
    log.add([_src(2, 3), _src(3, 100)])
    run = tempfile.mkdtemp()
    _run_log(spark, consumers.sources_per_protocol(_decoded(spark, log)), run)
    log.add([_src(4, 101)])
    log.add([_src(5, 4)])
    updates = _run_log(spark, consumers.sources_per_protocol(_decoded(spark, log)), run)
    final = sorted((_seconds(r.start), r.different_src_ip)
                   for r in settle(updates, ["start", "protocol"]).collect())
    assert final == [(0, 4), (100, 2)]


def test_settle_tolerates_a_rewritten_batch(spark):
    rows = [(1, "TCP", 2, 0), (1, "TCP", 5, 1), (1, "TCP", 5, 1), (2, None, 1, 0)]
    log = spark.createDataFrame(rows, "start int, protocol string, n int, batch_id long")
    got = sorted((tuple(r) for r in settle(log, ["start", "protocol"]).collect()), key=str)
    assert got == [(1, "TCP", 5), (2, None, 1)]


def test_consumer_edge_cases(spark):
    log = TopicLog()
    log.add([_src(0, 1, ip="a"), _src(1, 1, ip="a"), _src(2, 1, ip="a"),
             _src(3, 1, proto="TCP", length="60"), _src(4, 2, proto="TCP", length="40"),
             _src(5, 3, proto="TCP", length="x"), _src(6, 4, proto="UDP", length="9"),
             _src(7, 20, port="7", length="10"), _src(8, 20, port="7", length="20"),
             _src(9, 20, port="7", length="30"), _src(10, 20, port="8", length="10")])
    batch = decode_messages(topic_batch(spark, topics="network-data-src", path=log.path), "src",
                            keep=("msg_ts",))
    counts = {r.protocol: r.different_src_ip for r in consumers.sources_per_protocol(batch)
              .where("start = timestamp'1970-01-01 00:00:00'").collect()}
    distinct = {r.protocol: r.distinct_src_ip for r in consumers.distinct_sources_per_protocol(batch)
                .where("start = timestamp'1970-01-01 00:00:00'").collect()}
    assert counts["TCP"] == 6 and distinct["TCP"] == 2
    assert [r.sum_length for r in consumers.tcp_bytes(batch)
            .where("start = timestamp'1970-01-01 00:00:00'").collect()] == [3 * 60 + 60 + 40.0]
    assert [r.different_protocols for r in consumers.protocol_count(batch)
            .where("start = timestamp'1970-01-01 00:00:00'").collect()] == [7]
    spread = sorted((r.src_port, r.stddev_length) for r in consumers.length_spread(batch)
                    .where("start = timestamp'1970-01-01 00:00:15'").collect())
    assert spread == [("7", 10.0), ("8", None)]


def test_file_topic_log_round_trip(spark):
    path = tempfile.mkdtemp() + "/topics"
    msgs = spark.createDataFrame([("network-data-src", '{"src_ip": "a"}'),
                                  ("network-data-dst", '{"dst_ip": "b"}')], "topic string, value string")
    publish(msgs, path=path)
    back = topic_batch(spark, topics="network-data-src", path=path)
    assert [bytes(r.value) for r in back.collect()] == [b'{"src_ip": "a"}']


@pytest.mark.parametrize("width,expected", [("10 seconds", 2), ("15 seconds", 2)])
def test_windows_align_to_epoch(spark, width, expected):
    log = TopicLog()
    log.add([_src(0, 9), _src(1, 10)])
    batch = decode_messages(topic_batch(spark, path=log.path), "src", keep=("msg_ts",))
    agg = consumers.protocol_count(batch, width=width) if width == "15 seconds" \
        else consumers.sources_per_protocol(batch, width=width)
    assert agg.count() == (2 if width == "10 seconds" else 1)


def test_live_windows_count_every_source_message(spark, data_root):
    from pyspark.sql import functions as F

    from flowlens import jobs
    from flowlens.streaming import jobs as stream_jobs
    data = f"{data_root}/sf0.001"
    live = stream_jobs.live_sources_per_protocol(spark, data)
    got = {r.protocol: r.n for r in live.groupBy("protocol").agg(F.sum("different_src_ip").alias("n")).collect()}
    src = decode_messages(jobs.topic_messages(spark, data), "src", keep=())
    expected = {r.protocol: r.n for r in src.groupBy("protocol").agg(F.count("src_ip").alias("n")).collect()}
    assert got == expected


def test_stream_run_reads_every_message(spark, data_root):
    from flowlens import jobs
    from flowlens.streaming import jobs as stream_jobs
    data = f"{data_root}/sf0.001"
    rows = {r.job: r for r in stream_jobs.stream_run(spark, data, seconds=120).collect()}
    total = jobs.topic_messages(spark, data).count()
    assert sorted(rows) == ["endpoint_join", "stream_query1", "stream_query2", "stream_query3",
                            "stream_query4"]
    assert all(rows[f"stream_query{i}"].input_rows == total for i in range(1, 5))
    assert rows["endpoint_join"].input_rows == 2 * total


def test_streamed_publishing_round_trips(spark, data_root):
    from flowlens import jobs
    from flowlens.plans.packets import packet_messages, valid_packets
    from flowlens.sources.topics import publish_stream
    from flowlens.schemas import TOPIC_SCHEMA
    data = f"{data_root}/sf0.001"
    captures = jobs.packet_captures(spark, data)
    folder = tempfile.mkdtemp()
    captures.write.parquet(f"{folder}/captures")
    stream = spark.readStream.schema(captures.schema).parquet(f"{folder}/captures")
    query = publish_stream(packet_messages(stream), checkpoint=f"{folder}/checkpoint",
                           path=f"{folder}/topics", trigger={"availableNow": True})
    query.awaitTermination()
    log = spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/topics")
    assert log.count() == 2 * valid_packets(captures).count()
    assert log.select("msg_partition", "msg_offset").distinct().count() == log.count()
    back = decode_messages(log, "src", keep=())
    expected = valid_packets(captures).select("src_ip", "src_port", "protocol", "length")
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_replayed_batch_in_folder_log_settles_once(spark):
    log = UpdateLog(path=tempfile.mkdtemp() + "/log")
    first = spark.createDataFrame([(1, "TCP", 2), (2, None, 1)], "start int, protocol string, n long")
    second = spark.createDataFrame([(1, "TCP", 5)], "start int, protocol string, n long")
    log(first, 0)
    log(second, 1)
    log(second, 1)
    raw = log.read(spark)
    assert raw.count() == 4
    got = sorted((tuple(r) for r in settle(raw, ["start", "protocol"]).collect()), key=str)
    assert got == [(1, "TCP", 5), (2, None, 1)]


def test_live_consumers_start_and_log_updates(spark):
    from flowlens.streaming.deploy import CONSUMERS, start_consumer, start_endpoint_join
    log = TopicLog()
    log.add([_src(0, 1), _src(1, 2, proto="UDP"), _dst(0, 3)])
    run = tempfile.mkdtemp()
    for table in CONSUMERS:
        query = start_consumer(spark, table, f"{run}/{table}/checkpoint", path=log.path,
                               log_path=f"{run}/{table}/log", time_col="msg_ts",
                               trigger={"availableNow": True})
        query.awaitTermination()
        assert UpdateLog(path=f"{run}/{table}/log").read(spark).count() >= 1
    settled = settle(UpdateLog(path=f"{run}/stream_query1/log").read(spark), ["start", "protocol"])
    assert sorted((r.protocol, r.different_src_ip) for r in settled.collect()) == [("TCP", 1), ("UDP", 1)]
    joined = start_endpoint_join(spark, f"{run}/join", path=log.path,
                                 trigger={"availableNow": True})
    joined.awaitTermination()
    assert "Console" in joined.lastProgress["sink"]["description"]


def test_watermark_drops_too_late_messages(spark):
    log = TopicLog()
    offset = 0
    for batch in ([1, 2], [3, 100], [101], [4]):
        log.add([_src(offset + i, s) for i, s in enumerate(batch)])
        offset += len(batch)
    run = tempfile.mkdtemp()
    aggregate = consumers.sources_per_protocol(_decoded(spark, log), watermark="5 seconds")
    updates = _run_log(spark, aggregate, run)
    emitted = sorted((r.batch_id, _seconds(r.start), r.different_src_ip) for r in updates.collect())
    assert [(s, n) for _, s, n in emitted] == [(0, 2), (0, 3), (100, 1), (100, 2)]


def test_key_level_distinct_counts_each_address_once(spark):
    from flowlens.streaming.sinks import settle_distinct
    log = TopicLog()
    log.add([_src(0, 1, ip="a"), _src(1, 2, ip="b"), _src(2, 3, ip="a")])
    log.add([_src(3, 4, ip="a"), _src(4, 5, ip="c")])
    log.add([_message("network-data-src", 5, 20, protocol="UDP")])
    run = tempfile.mkdtemp()
    updates = _run_log(spark, consumers.source_keys(_decoded(spark, log)), run)
    replayed = updates.unionByName(updates.where("batch_id = 1"))
    got = sorted((_seconds(r.start), r.protocol, r.distinct_src_ip) for r in
                 settle_distinct(replayed, ["start", "protocol"], "src_ip", "distinct_src_ip").collect())
    assert got == [(0, "TCP", 3), (20, "UDP", 0)]
