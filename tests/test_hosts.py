"""Trusted flows and the analyses of single hosts, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import hosts, trusted
from tests.oracle import assert_same, duck, normalise, rows_of

CASES = [
    (jobs.trusted_flows, trusted.TRUSTED_FLOWS_SQL),
    (jobs.host_exposure_trace, hosts.HOST_EXPOSURE_TRACE_SQL),
    (jobs.host_volume_spikes, hosts.HOST_VOLUME_SPIKES_SQL),
    (jobs.fanout_episodes, hosts.FANOUT_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    data = f"{data_root}/{which}"
    assert_same(job(spark, data), duck(data), sql)


def test_trusted_and_quarantined_flows_add_up(spark, odd):
    usable = jobs.trusted_flows(spark, odd)
    unusable = spark.table("quarantined_flows")
    repaired = trusted.repaired_flows(jobs.raw_flows(spark, odd)).distinct()
    both = usable.unionByName(unusable.drop("reason"))
    assert rows_of(both) == rows_of(repaired)
    assert unusable.where("reason = ''").isEmpty() and not unusable.isEmpty()


def test_trusted_flows_of_trusted_flows_change_nothing(spark, odd):
    once = trusted.trusted_flows(jobs.raw_flows(spark, odd))
    assert rows_of(trusted.trusted_flows(once)) == rows_of(once)
    assert trusted.quarantined_flows(once).isEmpty()


def test_repairs_and_reasons(spark):
    blank = {c: None for c in trusted.TRUSTED_TYPES}
    rows = [
        {"src_ip": " a ", "dst_ip": "b", "flowStart": 1.7e12, "flowEnd": 1.7e9 + 5,
         "application_protocol": "http "},
        {"src_ip": "a", "dst_ip": "b", "flowStart": 1.7e9, "flowEnd": 1.7e12 + 5000,
         "application_protocol": "HTTP"},
        {"src_ip": "  ", "dst_ip": "b", "flowStart": 9.0, "flowEnd": 8.0},
    ]
    schema = ", ".join(f"{c} {t}" for c, t in trusted.TRUSTED_TYPES.items())
    raw = spark.createDataFrame([tuple((blank | r).values()) for r in rows], schema)
    (flow,) = trusted.trusted_flows(raw).collect()
    assert (flow.src_ip, flow.flowStart, flow.application_protocol) == ("a", 1.7e9, "HTTP")
    (bad,) = trusted.quarantined_flows(raw).collect()
    assert bad.reason == "no source address, ends before it starts"


def _exposed(flows, first):
    """Every chain followed flow by flow until nothing improves."""
    best = {}
    changed = True
    while changed:
        changed = False
        for s, d, t in flows:
            since = float("-inf") if s == first else best.get(s, (float("inf"),))[0]
            if None not in (s, d, t) and d != first and t > since and (t, s) < best.get(d, (float("inf"), "")):
                best[d] = (t, s)
                changed = True
    return sorted((ip, t, s) for ip, (t, s) in best.items())


@pytest.mark.parametrize("seed", range(4))
def test_exposure_equals_brute_force_with_equal_times(spark, seed):
    rng = random.Random(seed)
    names = [f"h{i}" for i in range(25)]
    flows = [(rng.choice(names), rng.choice(names), float(rng.randint(0, 12))) for _ in range(60)]
    flows += [*flows[:5], (None, "h1", 1.0), ("h0", None, 1.0), ("h0", "h2", None)]
    df = spark.createDataFrame(flows, "src_ip string, dst_ip string, flowStart double")
    assert rows_of(hosts.host_exposure_trace(df, "h0")) == normalise(_exposed(flows, "h0"))
    assert hosts.host_exposure_trace(df, "unknown").isEmpty()


def _spells(packets, span, least):
    """Windows, counted packets and episodes, straight from their definition."""
    out, by_source = [], defaultdict(list)
    for _, s, d, t in sorted(set(packets), key=lambda p: p[3]):
        by_source[s].append((t, d))
    for source, sent in by_source.items():
        wide = [t for t, _ in sent if len({d for u, d in sent if t - span < u <= t}) >= least]
        counted = [(t, d) for t, d in sent if any(t <= w < t + span for w in wide)]
        spells = []
        for t, d in counted:
            if not spells or t - spells[-1][-1][0] >= span:
                spells.append([])
            spells[-1].append((t, d))
        out += [(source, s[0][0], s[-1][0], len(s), len({d for _, d in s})) for s in spells]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_fanout_episodes_equal_brute_force_across_slices(spark, seed):
    rng = random.Random(seed)
    packets, t = [], 0
    for i in range(400):
        t += rng.choice([0, 1, 1, 2, 3, 30])
        packets.append((i, rng.choice("aab"), f"d{rng.randint(0, 9)}", t))
    packets += packets[:20]
    begin = dt.datetime(2024, 4, 10, 9, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, s, d, begin + dt.timedelta(seconds=t)) for i, s, d, t in packets],
                               "packet_id bigint, src_ip string, dst_ip string, capture_ts timestamp")
    found = hosts.fanout_episodes(df, seconds=20, hosts=5, slice_seconds=25)
    seconds = found.select("src_ip", *[(F.unix_seconds(c) - int(begin.timestamp())).alias(c)
                                       for c in ("started", "ended")], "packets", "hosts")
    assert rows_of(seconds) == normalise(_spells(packets, 20, 5))


def test_fanout_tasks_grow_with_the_capture(spark, monkeypatch, capsys):
    counted = []
    monkeypatch.setattr(hosts, "PACKETS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(hosts, "written_once", lambda df, name: counted.append(df) or df)
    hosts.fanout_episodes(spark.range(200).selectExpr(
        "id AS packet_id", "'a' AS src_ip", "string(id) AS dst_ip",
        "timestamp_seconds(id) AS capture_ts"))
    counted[0].explain()
    assert re.search(r"slice#\w+, 20\), REPARTITION_BY_NUM", capsys.readouterr().out)
