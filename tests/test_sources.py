"""Readers and writers: typed CSV, catalog tables, partitioned storage."""

from __future__ import annotations

import contextlib
import io
import tempfile

from flowlens import jobs
from flowlens.plans import packets, reports
from flowlens.schemas import DESTINATION_TOPIC, SOURCE_TOPIC
from flowlens.sources.catalog import read_table_as, sql_over_view, table_replace
from flowlens.sources.flows import csv_scan, read_flow_csv
from flowlens.sources.topics import publish


def _csv(text):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/flows.csv", "w") as f:
        f.write(text)
    return folder


def test_csv_binds_by_header_not_position(spark):
    path = _csv("b,a\n1,2\n")
    row = read_flow_csv(spark, path, {"a": "int", "b": "int"}).collect()[0]
    assert (row.a, row.b) == (2, 1)


def test_csv_bad_cells_become_null_and_rows_stay(spark):
    # Made-up export lines with deliberately malformed cells.
    path = _csv('proto,src_ip,flowStart,pktTotalCount\n'
                'n/a," 10.0.0.1 ",1.2.3,\n'
                '6,10.0.0.2,1712300889.5,7\n')
    rows = read_flow_csv(spark, path).collect()
    assert len(rows) == 2
    first = rows[0]
    assert (first.proto, first.src_ip, first.flowStart, first.pktTotalCount) == (None, " 10.0.0.1 ", None, None)
    assert rows[1].flowStart == 1712300889.5 and rows[1].pktTotalCount == 7
    assert rows[0].web_service is None and len(rows[0]) == 18


def test_partitioned_table_keeps_month_text_and_prunes(spark, sf01):
    out = jobs.flow_ingest_partitioned(spark, sf01, table="cleaned_partitioned")
    assert dict(out.dtypes)["start_month"] == "string"
    april = out.where("start_month = '04'")
    assert april.count() == jobs.cleaned_flows(spark, sf01).where("start_month = '04'").count()
    out_text = io.StringIO()
    with contextlib.redirect_stdout(out_text):
        april.explain("formatted")
    assert "PartitionFilters: [isnotnull(start_month" in out_text.getvalue()
    assert out.count() == jobs.raw_flows(spark, sf01).count()


def test_table_replace_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    table_replace(df, "round_trip")
    table_replace(df.limit(1), "round_trip")
    assert read_table_as(spark, "round_trip", ["y", "x"]).count() == 1


def test_ingest_replaces_table(spark, sf01):
    first = jobs.flow_ingest(spark, sf01, table="cleaned_once").count()
    again = jobs.flow_ingest(spark, sf01, table="cleaned_once").count()
    assert first == again == jobs.raw_flows(spark, sf01).count()


def test_report_run_writes_ten_tables(spark, sf01):
    sizes = {r.table: r.rows for r in jobs.flow_report_run(spark, sf01).collect()}
    assert sorted(sizes) == sorted(f"query{i}" for i in range(1, 11))
    assert sizes["query5"] == jobs.hourly_interarrival(spark, sf01).count()


def test_csv_scan_infers_or_casts(spark):
    path = _csv("a,b\n1,x\n2,y\n")
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes) == {"a": "int", "b": "string"}
    typed = csv_scan(spark, path, {"b": "string", "a": "bigint"})
    assert typed.columns == ["b", "a"] and dict(typed.dtypes)["a"] == "bigint"


def test_sql_over_view(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_view(df, "numbers", "SELECT sum(x) AS s FROM numbers").first().s == 3


def test_csv_ingest_equals_parquet_ingest(spark, odd):
    from pyspark.sql import functions as F
    raw = jobs.raw_flows(spark, odd)
    shuffled = sorted(raw.columns, key=lambda c: (len(c) * 7919) % 101)
    folder = tempfile.mkdtemp() + "/export"
    (raw.select(*[F.col(c).cast("string") for c in shuffled]).withColumn("exporter", F.lit("probe-1"))
     .write.options(header=True, quoteAll=True, ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False).csv(folder))
    from_csv = jobs.flow_ingest_csv(spark, folder, table="cleaned_from_csv")
    from_parquet = jobs.cleaned_flows(spark, odd)
    assert from_csv.columns == [*from_parquet.columns[:22], "exporter", *from_parquet.columns[22:]]
    assert from_csv.drop("exporter").exceptAll(from_parquet).isEmpty()
    assert from_parquet.exceptAll(from_csv.drop("exporter")).isEmpty()


def test_batch_run_from_csv_export(spark, data_root):
    from pyspark.sql import functions as F
    data = f"{data_root}/sf0.001"
    raw = jobs.raw_flows(spark, data)
    folder = tempfile.mkdtemp() + "/export"
    (raw.select(*[F.col(c).cast("string") for c in reversed(raw.columns)])
     .write.options(header=True, quoteAll=True, ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False).csv(folder))
    sizes = {r.table: r.rows for r in jobs.batch_run_csv(spark, folder).collect()}
    assert sizes["cleaned_data"] == raw.count()
    assert sizes["query8"] == jobs.slowest_flow_by_pair(spark, data).count()


def test_replace_beside_a_foreign_folder(spark):
    import os
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    os.makedirs(f"{warehouse}/left_over", exist_ok=True)
    with open(f"{warehouse}/left_over/part-0.txt", "w") as f:
        f.write("files of another session\n")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    table_replace(df, "left_over")
    table_replace(df.limit(1), "left_over")
    assert spark.table("left_over").count() == 1
    assert os.path.exists(f"{warehouse}/left_over/part-0.txt")


def test_csv_files_with_few_declared_columns_are_read(spark, tmp_path):
    names = [f"c{i}" for i in range(9)]
    (tmp_path / "1.csv").write_text(",".join(names) + "\n" + ",".join("123456789") + "\n")
    (tmp_path / "2.csv").write_text(",".join(names[::-1]) + "\n" + ",".join("987654321") + "\n")
    (tmp_path / "3.csv").write_text("\nc2,c0\n30,10\n")
    (tmp_path / "4.csv").write_text("other,c1\nx,20\n")
    rows = read_flow_csv(spark, str(tmp_path), dict.fromkeys(names, "int")).collect()
    assert sorted((r.c0 or 0, r.c1 or 0, r.c2 or 0, r.c8 or 0) for r in rows) == [
        (0, 20, 0, 0), (1, 2, 3, 9), (1, 2, 3, 9), (10, 0, 30, 0)]


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    # Made-up cells with doubled quotes, a separator and a trailing backslash.
    (tmp_path / "a.csv").write_text('src_ip,dst_ip,note\n1.1.1.1,2.2.2.2,"say ""hi"", you"\n')
    (tmp_path / "b.csv").write_text('note,dst_ip,src_ip\n"ends in \\",4.4.4.4,3.3.3.3\n')
    rows = read_flow_csv(spark, str(tmp_path),
                         {"src_ip": "string", "dst_ip": "string", "note": "string"})
    assert {tuple(r) for r in rows.collect()} == {
        ("1.1.1.1", "2.2.2.2", 'say "hi", you'), ("3.3.3.3", "4.4.4.4", "ends in \\")}


def test_report_query_replaces_its_table(spark, sf01):
    returned = jobs.daily_top_end_reason(spark, sf01)
    assert {tuple(r) for r in returned.collect()} == {
        tuple(r) for r in spark.table("query4").collect()}
    jobs.services_by_volume(spark, sf01)
    assert spark.table("query9").count() > 0


def test_reports_on_one_month_read_its_partition(spark, odd, capsys):
    jobs.flow_report_run(spark, odd)
    reports.duration_by_endpoint_hour(spark.table(jobs.CLEANED_TABLE)).explain("formatted")
    plan = capsys.readouterr().out
    assert "start_month" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_published_packets_are_split_by_topic(spark, odd, tmp_path):
    messages = packets.packet_messages(jobs.packet_captures(spark, odd))
    publish(messages, path=str(tmp_path))
    for topic in (SOURCE_TOPIC, DESTINATION_TOPIC):
        assert spark.read.parquet(f"{tmp_path}/topic={topic}").count() == messages.where(
            messages.topic == topic).count()
