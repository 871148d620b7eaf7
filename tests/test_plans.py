"""Physical plans: JVM-only evaluation, pushed filters, no whole-group windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from flowlens import jobs
from flowlens.plans import packets, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Jobs that store their result return the stored rows, so the plans that compute
# them are looked at instead.
REPORTS = [report for _, report in reports.REPORT_TABLES]
BATCH_JOBS = [
    jobs.flow_pace_rank, jobs.valid_packets, jobs.split_endpoints, jobs.capture_window_summary,
    jobs.top_talkers, jobs.approx_length_quantiles, jobs.decode_source_messages,
    jobs.endpoint_match_counts, jobs.heavy_sources, jobs.approx_distinct_sources,
]


def _assert_no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf01, job):
    _assert_no_python(_plan(job(spark, sf01)))


def test_no_python_evaluation_in_published_messages(spark, sf01):
    _assert_no_python(_plan(packets.packet_messages(jobs.packet_captures(spark, sf01))))


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_use_neither_python_nor_windows_over_flows(spark, sf01, report):
    plan = _plan(report(jobs.cleaned_flows(spark, sf01)))
    _assert_no_python(plan)
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, sf01):
    assert "PushedFilters: [IsNotNull(application_protocol), EqualTo(application_protocol,HTTP)]" \
        in _plan(reports.packet_size_by_source(jobs.cleaned_flows(spark, sf01)))
    assert "IsNotNull(protocol)" in _plan(jobs.valid_packets(spark, sf01))
    assert "EqualTo(proto,17)" in _plan(
        reports.sources_by_last_octet(jobs.cleaned_flows(spark, sf01)))


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(reports.packet_size_by_source(jobs.cleaned_flows(spark, sf01)))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0].strip()
    assert schema == "struct<src_ip:string,min_ps:int,max_ps:int,application_protocol:string>"
