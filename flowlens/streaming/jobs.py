"""Streaming jobs replayed over a folder that holds ``topic_messages``.

Each job subscribes to the archived topics through the file stream source,
runs the consumer with ``availableNow`` until every message is read, and
returns its result. Checkpoints and update logs go to a fresh folder below
the session's checkpoint folder, or to the folder given as ``run_dir``: a
second call with the same one resumes where the first stopped. Windows are on send time (``msg_ts``), so
results are reproducible; ``live_sources_per_protocol`` uses processing
time, as the deployed consumer does.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.applications import application_mix
from flowlens.plans.live_flows import two_way_flows
from flowlens.plans.messages import decode_messages
from flowlens.plans.packets import packet_messages
from flowlens.plans.trusted import trusted_flows
from flowlens.schemas import DESTINATION_TOPIC, SOURCE_TOPIC
from flowlens.session import pin_utc, scratch_path
from flowlens.sources.jdbc import Database
from flowlens.sources.topics import publish, topic_batch, topic_stream
from flowlens.streaming import consumers
from flowlens.streaming.join import endpoint_join, endpoint_join_bounded, fixed_grid
from flowlens.streaming.ledger import host_traffic
from flowlens.streaming.reassembly import read_half_log, start_half_log, whole_packets
from flowlens.streaming.sinks import (
    UpdateLog, print_finished, settle, settle_distinct, start_append_files, start_update_log,
)

TOPIC_TABLE = "topic_messages.parquet"
TAGGED_TABLE = "tagged_messages.parquet"
FLOW_TABLE = "raw_flows.parquet"
#: Archive files read per micro-batch, so that state and watermarks advance during a replay.
REPLAY_FILES = 1000


def archived_topic(spark: SparkSession, data_dir: str, topic, table: str = TOPIC_TABLE,
                   tagged: bool = False) -> DataFrame:
    """Topics of an archived table as a stream; the table is a file or a folder.

    A missing table raises, as a stream over nothing would end without rows.
    """
    path = f"{data_dir}/{table}"
    spark.read.parquet(path)
    return topic_stream(spark, topics=topic, path=_pattern(path),
                        files_per_trigger=REPLAY_FILES, tagged=tagged)


def _pattern(path: str) -> str:
    """A pattern that matches this path alone: a stream takes a single file only by a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def source_messages(spark: SparkSession, data_dir: str, received: bool = False) -> DataFrame:
    """Decoded source-topic stream replayed from the archived topic table."""
    stream = archived_topic(spark, data_dir, SOURCE_TOPIC)
    return decode_messages(stream, "src", keep=("msg_partition", "msg_offset", "msg_ts"),
                           received=received)


def destination_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded destination-topic stream, from the first archived message."""
    stream = archived_topic(spark, data_dir, DESTINATION_TOPIC)
    return decode_messages(stream, "dst", keep=("msg_partition", "msg_offset", "msg_ts"))


def run_update_log(spark: SparkSession, table: str, aggregate: DataFrame,
                   run_dir: str | None = None, db: Database | None = None) -> DataFrame:
    """Run an aggregate to the end of its input; return its update log.

    Updates are appended to ``table`` in ``db``, or in ``run_dir`` without a
    database; offsets and state are kept in ``run_dir`` too.
    """
    run = run_dir or scratch_path(spark, table)
    log = UpdateLog(db=db, table=table) if db is not None else UpdateLog(path=f"{run}/{table}")
    query = start_update_log(aggregate, log, f"{run}/{table}-checkpoint")
    query.awaitTermination()
    return log.read(spark, aggregate.schema)


def run_append(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    """Run an append-mode stream to the end of its input; return its rows."""
    run = scratch_path(spark, name)
    query = start_append_files(stream, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    try:
        return spark.read.schema(stream.schema).parquet(f"{run}/out")
    except PySparkException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], stream.schema)


def _settled(spark, data_dir, table, build, keys, cols, received=False, run_dir=None, db=None):
    pin_utc(spark)
    log = run_update_log(spark, table, build(source_messages(spark, data_dir, received)),
                         run_dir, db)
    return settle(log, keys).select(*cols)


_S1 = ["start", "end", "different_src_ip", "protocol"]


def stream_update_log(spark, data_dir, run_dir=None, db=None):
    """Stream job 1's appended log: changed groups per micro-batch, with id."""
    pin_utc(spark)
    return run_update_log(spark, "stream_query1",
                          consumers.sources_per_protocol(source_messages(spark, data_dir)),
                          run_dir, db)


def stream_sources_per_protocol(spark, data_dir, run_dir=None, db=None):
    return _settled(spark, data_dir, "stream_query1", consumers.sources_per_protocol,
                    ["start", "protocol"], _S1, run_dir=run_dir, db=db)


def stream_window_settle(spark, data_dir):
    """The update log of stream job 1 reduced to its latest row per group."""
    return stream_sources_per_protocol(spark, data_dir)


def arrival_parts(spark: SparkSession, data_dir: str, topic: str, steps: int) -> DataFrame:
    """One archived topic with the ``step`` (from 0) in which each message arrived.

    Messages are cut by their offset within their partition, and stored by step.
    """
    archive = topic_batch(spark, topics=topic, path=f"{data_dir}/{TOPIC_TABLE}")
    spans = archive.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first"), (F.max("msg_offset") + 1).alias("end"))
    step = F.floor((F.col("msg_offset") - F.col("first")) * steps / (F.col("end") - F.col("first")))
    path = scratch_path(spark, "arrivals")
    (archive.join(spans, "msg_partition").withColumn("step", step).drop("first", "end")
     .write.partitionBy("step").parquet(path))
    return spark.read.parquet(path)


def stream_watermarked_windows(spark, data_dir, watermark: str = "10 seconds", steps: int = 20):
    """Stream job 1 on send time with a watermark that closes old windows.

    Archived messages arrive in ``steps`` parts while the query runs. After each
    part, windows that ended more than ``watermark`` before the latest message
    close: their state is freed, and messages that still come for them are
    dropped.
    """
    pin_utc(spark)
    run = scratch_path(spark, "watermarked-windows")
    parts = arrival_parts(spark, data_dir, SOURCE_TOPIC, steps)
    parts.where("step is null").drop("step").write.parquet(f"{run}/topic")
    messages = decode_messages(topic_stream(spark, path=f"{run}/topic"), "src", keep=("msg_ts",))
    windows = consumers.sources_per_protocol(messages, watermark=watermark)
    log = UpdateLog(path=f"{run}/log")
    query = start_update_log(windows, log, f"{run}/checkpoint", trigger={"processingTime": "0 seconds"})
    try:
        for step in range(steps):
            parts.where(F.col("step") == step).drop("step").write.mode("append").parquet(f"{run}/topic")
            query.processAllAvailable()
    finally:
        query.stop()
    return settle(log.read(spark, windows.schema), ["start", "protocol"]).select(*_S1)


def live_sources_per_protocol(spark, data_dir):
    """Stream job 1 as deployed: windows on processing time."""
    return _settled(spark, data_dir, "live-sources-per-protocol",
                    lambda m: consumers.sources_per_protocol(m, time_col="received_timestamp"),
                    ["start", "protocol"], _S1, received=True)


def stream_tcp_bytes(spark, data_dir, run_dir=None, db=None):
    return _settled(spark, data_dir, "stream_query2", consumers.tcp_bytes,
                    ["start"], ["start", "end", "sum_length"], run_dir=run_dir, db=db)


def stream_protocol_count(spark, data_dir, run_dir=None, db=None):
    return _settled(spark, data_dir, "stream_query3", consumers.protocol_count,
                    ["start"], ["start", "end", "different_protocols"], run_dir=run_dir, db=db)


def stream_length_spread(spark, data_dir, run_dir=None, db=None):
    return _settled(spark, data_dir, "stream_query4", consumers.length_spread,
                    ["start", "src_port"], ["start", "end", "stddev_length"],
                    run_dir=run_dir, db=db)


def stream_length_spread_by_port(spark, data_dir):
    return _settled(spark, data_dir, "length-spread", consumers.length_spread,
                    ["start", "src_port"], ["start", "end", "src_port", "stddev_length"])


def stream_sources_distinct(spark, data_dir):
    """Distinct source addresses per window and protocol, exactly.

    The stream keeps a per-(window, protocol, address) aggregate, combined
    on the map side so a hot address does not weigh on one task, and logs
    the keys each micro-batch changes; the log settles to distinct counts.
    """
    pin_utc(spark)
    log = run_update_log(spark, "sources-distinct",
                         consumers.source_keys(source_messages(spark, data_dir)))
    return settle_distinct(log, ["start", "end", "protocol"], "src_ip", "distinct_src_ip") \
        .select("start", "end", "distinct_src_ip", "protocol")


def stream_protocols_distinct(spark, data_dir):
    """Distinct protocol texts per 15-second window, exactly (map-side combined)."""
    pin_utc(spark)
    log = run_update_log(spark, "protocols-distinct",
                         consumers.protocol_keys(source_messages(spark, data_dir)))
    return settle_distinct(log, ["start", "end"], "protocol", "distinct_protocols") \
        .select("start", "end", "distinct_protocols")


def stream_endpoint_join(spark, data_dir, run_dir=None, grid: int | None = None,
                         every: str = "10 seconds"):
    """Every source/destination message pair on one address, over all history.

    Micro-batches start ``every`` so often until all messages are read. Each
    pair is written once, and the first new ones are printed. ``grid`` is the
    number of parts that a busy address is cut into on either side; it is kept
    in ``run_dir``, where a second call resumes.
    """
    pin_utc(spark)
    run = run_dir or scratch_path(spark, "endpoint-join")
    pairs = endpoint_join(source_messages(spark, data_dir), destination_messages(spark, data_dir),
                          grid=fixed_grid(spark, run, grid))
    query = start_append_files(pairs, f"{run}/out", f"{run}/checkpoint",
                               trigger={"processingTime": every})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    print_finished(spark, f"{run}/out", pairs.schema, f"{run}/printed")
    return spark.read.schema(pairs.schema).parquet(f"{run}/out")


def stream_endpoint_join_bounded(spark, data_dir, bound: str = "10 seconds"):
    """Pairs on one address sent at most ``bound`` apart, with bounded state."""
    pin_utc(spark)
    pairs = endpoint_join_bounded(source_messages(spark, data_dir),
                                  destination_messages(spark, data_dir), bound=bound)
    return run_append(spark, "endpoint-join-bounded", pairs)


def capture_replay_decode(spark, data_dir):
    """Publish archived packets to both topics and decode the source side back.

    The valid packets of ``packet_captures`` become messages in a file-backed
    topic log; the source topic is then consumed as a stream until every
    published message is read, decoded as the consumers do.
    """
    run = scratch_path(spark, "capture-replay")
    captures = spark.read.parquet(f"{data_dir}/packet_captures.parquet")
    publish(packet_messages(captures), path=f"{run}/topics")
    stream = topic_stream(spark, topics=SOURCE_TOPIC, path=f"{run}/topics")
    decoded = decode_messages(stream, "src", keep=())
    return run_append(spark, "capture-replay-decode", decoded)


def packet_reassembly(spark, data_dir, run_dir=None):
    """Whole packets rebuilt from both topics, one row per packet id.

    The halves found so far are kept in ``run_dir``; a second call with the
    same folder reads only new messages and returns the packets of all runs.
    """
    pin_utc(spark)
    run = run_dir or scratch_path(spark, "packet-reassembly")
    stream = archived_topic(spark, data_dir, [SOURCE_TOPIC, DESTINATION_TOPIC], TAGGED_TABLE,
                            tagged=True)
    start_half_log(stream, f"{run}/halves", f"{run}/checkpoint").awaitTermination()
    return whole_packets(read_half_log(spark, f"{run}/halves"))


def live_flow_export(spark, data_dir, run_dir=None):
    """Two-way flow records of the packets seen on the live topics."""
    return two_way_flows(packet_reassembly(spark, data_dir, run_dir))


def live_application_mix(spark, data_dir, run_dir=None):
    """Live packets and bytes per minute and application, by the flow history's ports."""
    history = trusted_flows(spark.read.parquet(f"{data_dir}/{FLOW_TABLE}"))
    return application_mix(packet_reassembly(spark, data_dir, run_dir), history)


def host_traffic_ledger(spark, data_dir, run_dir=None, db=None):
    """What each host sent and received per day, from a flow export that keeps arriving.

    Each micro-batch appends the accounts it changed to ``host_traffic``; the
    ledger is the latest state of each. With the same ``run_dir``, a second call
    reads only new files.
    """
    pin_utc(spark)
    path = f"{data_dir}/{FLOW_TABLE}"
    lines = (spark.readStream.schema(spark.read.parquet(path).schema)
             .option("maxFilesPerTrigger", REPLAY_FILES).parquet(_pattern(path)))
    log = run_update_log(spark, "host_traffic", host_traffic(lines), run_dir, db)
    return settle(log, ["ip", "day"])


def stream_run(spark, data_dir, seconds: int = 60):
    """Launch the four windowed consumers and the endpoint join in turn.

    Each runs until its input is consumed or ``seconds`` pass, appending its
    updates (or pairs) to its own log. Returns one row per job with the
    number of micro-batches and input rows it processed.
    """
    pin_utc(spark)
    src = source_messages(spark, data_dir)
    jobs = [
        ("stream_query1", consumers.sources_per_protocol(src), "update"),
        ("stream_query2", consumers.tcp_bytes(src), "update"),
        ("stream_query3", consumers.protocol_count(src), "update"),
        ("stream_query4", consumers.length_spread(src), "update"),
        ("endpoint_join", endpoint_join(src, destination_messages(spark, data_dir)), "append"),
    ]
    summary = []
    for name, stream, mode in jobs:
        run = scratch_path(spark, name)
        if mode == "update":
            q = start_update_log(stream, UpdateLog(path=f"{run}/log"), f"{run}/checkpoint")
        else:
            q = start_append_files(stream, f"{run}/out", f"{run}/checkpoint")
        finished = q.awaitTermination(seconds)
        if not finished:
            q.stop()
        progress = q.recentProgress
        summary.append((name, len(progress), sum(p["numInputRows"] for p in progress)))
    return spark.createDataFrame(summary, "job string, batches int, input_rows bigint")
