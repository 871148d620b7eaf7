"""Packets rebuilt from both topics and the flows made of them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from flowlens.plans.live_flows import live_flows_sql, two_way_flows
from flowlens.streaming import jobs as stream_jobs
from flowlens.streaming.reassembly import PACKET_REASSEMBLY_SQL
from tests.oracle import assert_same, duck, normalise, rows_of

BEGIN = dt.datetime(2024, 4, 10, 16, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_final_result_matches_sql(spark, data_root, which):
    data = f"{data_root}/{which}"
    assert_same(stream_jobs.packet_reassembly(spark, data), duck(data), PACKET_REASSEMBLY_SQL)
    assert_same(stream_jobs.live_flow_export(spark, data), duck(data),
                live_flows_sql(PACKET_REASSEMBLY_SQL))


def test_arrival_order_and_a_stop_part_way_change_nothing(spark, odd, tmp_path):
    table = spark.read.parquet(f"{odd}/tagged_messages.parquet")
    data, run = tmp_path / "data", str(tmp_path / "run")
    target = f"{data}/tagged_messages.parquet"
    late_half = "pmod(xxhash64(packet_id, msg_offset), 2) = 0"
    table.where(late_half).orderBy("msg_offset", ascending=False).coalesce(1).write.parquet(target)
    first = stream_jobs.packet_reassembly(spark, str(data), run_dir=run).count()
    table.where(f"not coalesce({late_half}, false)").coalesce(1).write.mode("append").parquet(target)
    resumed = stream_jobs.packet_reassembly(spark, str(data), run_dir=run)
    assert 0 < first < resumed.count()
    assert_same(resumed, duck(odd), PACKET_REASSEMBLY_SQL)


def _flows(packets, pause):
    """One conversation at a time, packet by packet."""
    numbers, talks = {"TCP": 6, "UDP": 17, "SCTP": 132}, defaultdict(list)
    for at, i, s, sp, d, dp, protocol, size in packets:
        proto = numbers.get((protocol or "").upper())
        if s and d and proto and (sp or "").isdigit() and (dp or "").isdigit():
            ends = (s, int(sp)), (d, int(dp))
            talks[proto, *sorted(ends)].append((at, i, ends, int(size) if (size or "").isdigit() else None))
    out = []
    for (proto, *_), sent in talks.items():
        flows = []
        for packet in sorted(sent):
            if not flows or packet[0] - flows[-1][-1][0] > pause:
                flows.append([])
            flows[-1].append(packet)
        for flow in flows:
            source, target = flow[0][2]
            sizes = [p[3] for p in flow if p[3] is not None]
            gaps = [b[0] - a[0] for a, b in zip(flow, flow[1:])] or [0]
            forward = sum(p[2][0] == source for p in flow)
            out.append((*source, *target, proto, len(flow), sum(sizes) if sizes else None,
                        min(sizes, default=None), max(sizes, default=None),
                        sum(sizes) / len(sizes) if sizes else None,
                        BEGIN.timestamp() + flow[0][0] / 1e6, BEGIN.timestamp() + flow[-1][0] / 1e6,
                        (flow[-1][0] - flow[0][0]) / 1e6, min(gaps) / 1e6, max(gaps) / 1e6,
                        sum(gaps) / len(gaps) / 1e6, forward, len(flow) - forward))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_flows_equal_a_packet_by_packet_version(spark, seed):
    rng = random.Random(seed)
    packets, at = [], 0
    for i in range(500):
        at += rng.choice([0, 1, 999_999, 3_000_000, 10_000_000, 10_000_001, 25_000_000])
        packets.append((at, i, rng.choice(["x", "y", "y", None]), rng.choice(["1", "02", "2", "1a"]),
                        rng.choice(["x", "y", "z"]), rng.choice(["1", "2", None]),
                        rng.choice(["TCP", "tcp", "UDP", "ICMP", None]), rng.choice(["60", "1500", "", None])))
    rng.shuffle(packets)
    df = spark.createDataFrame(
        [(BEGIN + dt.timedelta(microseconds=p[0]), *p[1:]) for p in packets],
        "sent_ts timestamp, packet_id bigint, src_ip string, src_port string, dst_ip string, "
        "dst_port string, protocol string, length string")
    assert rows_of(two_way_flows(df, pause_seconds=10)) == normalise(_flows(packets, 10_000_000))
