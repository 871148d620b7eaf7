"""Stream jobs replayed over the archived topics, against batch SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from flowlens.plans import messages
from flowlens.streaming import consumers
from flowlens.streaming import jobs as stream_jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_unbounded_join_size_equals_match_counts(spark, data_root, which):
    data = f"{data_root}/{which}"
    con = duck(data)
    expected = con.execute(f"SELECT sum(pairs) FROM ({messages.ENDPOINT_MATCH_COUNTS_SQL})").fetchall()[0][0]
    pairs = stream_jobs.stream_endpoint_join(spark, data, every="0 seconds")
    assert pairs.count() == expected
    assert pairs.where("src_ip IS NULL OR src_ip <> dst_ip").count() == 0


def test_update_log_settles_to_final_windows(spark, data_root):
    data = f"{data_root}/odd"
    log = stream_jobs.stream_update_log(spark, data)
    assert "batch_id" in log.columns
    assert_same(log.groupBy("start", "protocol").count().select("start", "protocol"), duck(data),
                f"SELECT start, protocol FROM ({consumers.SOURCES_PER_PROTOCOL_SQL})")


def test_replay_decodes_every_valid_packet(spark, data_root):
    from flowlens.plans import packets
    data = f"{data_root}/odd"
    assert_same(stream_jobs.capture_replay_decode(spark, data), duck(data),
                packets.CAPTURE_REPLAY_DECODE_SQL)


def test_topic_table_stored_as_part_files_gives_the_same_rows(spark, sf01, tmp_path):
    table = spark.read.parquet(f"{sf01}/topic_messages.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/topic_messages.parquet")
    parts, whole = [{tuple(r) for r in stream_jobs.stream_tcp_bytes(spark, d).collect()}
                    for d in (str(tmp_path), sf01)]
    assert parts == whole and parts


def test_missing_topic_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_jobs.stream_tcp_bytes(spark, str(tmp_path))


def test_second_call_resumes_from_the_run_folder(spark, odd, tmp_path):
    data, run = tmp_path / "data", str(tmp_path / "run")
    table = spark.read.parquet(f"{odd}/topic_messages.parquet")
    early = "pmod(xxhash64(msg_partition, msg_offset), 2) = 0"
    target = f"{data}/topic_messages.parquet"
    table.where(early).coalesce(1).write.parquet(target)
    stream_jobs.stream_tcp_bytes(spark, str(data), run_dir=run)
    table.where(f"not {early}").coalesce(1).write.mode("append").parquet(target)
    resumed = stream_jobs.stream_tcp_bytes(spark, str(data), run_dir=run)
    assert_same(resumed, duck(odd), consumers.TCP_BYTES_SQL)
    log = spark.read.parquet(f"{run}/stream_query2")
    assert {r.batch_id for r in log.select("batch_id").distinct().collect()} == {0, 1}


def test_endpoint_join_fires_on_a_timer_prints_pairs_and_keeps_its_grid(spark, odd, tmp_path, capsys):
    run = str(tmp_path)
    pairs = stream_jobs.stream_endpoint_join(spark, odd, run_dir=run, grid=2, every="1 second")
    n = pairs.count()
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "join_timestamp" in printed and n > 0
    with pytest.raises(ValueError):
        stream_jobs.stream_endpoint_join(spark, odd, run_dir=run, grid=3)
    again = stream_jobs.stream_endpoint_join(spark, odd, run_dir=run, every="0 seconds")
    assert again.count() == n
    assert "join_timestamp" not in capsys.readouterr().out


def test_watermark_drops_only_late_messages(spark, sf01):
    found = stream_jobs.stream_watermarked_windows(spark, sf01)
    assert_same(found, duck(sf01), consumers.WATERMARKED_WINDOWS_SQL)
    everything = stream_jobs.stream_sources_per_protocol(spark, sf01)
    dropped = [df.agg({"different_src_ip": "sum"}).first()[0] for df in (everything, found)]
    assert dropped[0] > dropped[1]
