"""Jobs over a folder that holds the input tables as Parquet.

Each function takes a Spark session and the folder that holds
``raw_flows.parquet``, ``packet_captures.parquet`` and
``topic_messages.parquet``, runs one job over the whole tables and returns
its result as a DataFrame. They are the entry points a scheduler or a
notebook calls; the work itself lives in ``flowlens.plans`` and
``flowlens.streaming``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans import (
    capacity, cleaning, hosts, messages, models, networks, packets, reports, trusted,
)
from flowlens.schemas import EXPORT_TYPES
from flowlens.session import pin_utc, scratch_path, written_once
from flowlens.sources.catalog import read_table_as, table_replace
from flowlens.sources.flows import read_flow_csv
from flowlens.sources.jdbc import Database, jdbc_overwrite, jdbc_read
from flowlens.sources.topics import publish, topic_batch

CLEANED_TABLE = "cleaned_data"


def raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/raw_flows.parquet")


def packet_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/packet_captures.parquet")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/topic_messages.parquet")


def cleaned_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned flows, computed from the export in a UTC session."""
    pin_utc(spark)
    return cleaning.clean_flows(raw_flows(spark, data_dir))


# Flow cleaning ------------------------------------------------------------

def flow_ingest(spark: SparkSession, data_dir: str, table: str = CLEANED_TABLE) -> DataFrame:
    """Clean the flow export and replace the ``cleaned_data`` table."""
    cleaned = cleaned_flows(spark, data_dir)
    table_replace(cleaned, table)
    return read_table_as(spark, table, cleaned.columns)


def flow_ingest_csv(spark: SparkSession, csv_path: str, table: str = CLEANED_TABLE,
                    partitioned: bool = False) -> DataFrame:
    """Clean a headed CSV flow export into ``cleaned_data``.

    Columns are bound by header name and cast to the export's declared
    types; unknown columns pass through as text.
    """
    pin_utc(spark)
    raw = read_flow_csv(spark, csv_path, EXPORT_TYPES, keep_unknown=True)
    cleaned = cleaning.clean_flows(raw)
    table_replace(cleaned, table,
                  partition_by=["start_year", "start_month"] if partitioned else None)
    return read_table_as(spark, table, cleaned.columns)


def flow_ingest_partitioned(spark: SparkSession, data_dir: str,
                            table: str = CLEANED_TABLE) -> DataFrame:
    """Clean the export into ``cleaned_data`` partitioned by year and month."""
    cleaned = cleaned_flows(spark, data_dir)
    table_replace(cleaned, table, partition_by=["start_year", "start_month"])
    return read_table_as(spark, table, cleaned.columns)


# Flow reports ---------------------------------------------------------------

def _replace_report(report: DataFrame, table: str, db: Database | None) -> None:
    """Replace a report's table in ``db``, or in the session's catalog without one."""
    if db is not None:
        jdbc_overwrite(report, db, table)
    else:
        table_replace(report, table)


def _report(spark: SparkSession, data_dir: str, table: str, db: Database | None,
            ordered: bool = False) -> DataFrame:
    """Compute one report, replace its table and return the table's rows.

    Tables keep no order, so an ``ordered`` report's rows are generated again
    from its per-group summary instead.
    """
    report = dict(reports.REPORT_TABLES)[table](cleaned_flows(spark, data_dir))
    _replace_report(report, table, db)
    if ordered:
        return report
    return jdbc_read(spark, db, table) if db is not None else spark.table(table)


def http_packet_size_by_source(spark, data_dir, db=None):
    return _report(spark, data_dir, "query1", db)


def interarrival_by_destination(spark, data_dir, db=None):
    return _report(spark, data_dir, "query2", db)


def slowest_flows_by_protocol(spark, data_dir, db=None):
    return _report(spark, data_dir, "query3", db)


def daily_top_end_reason(spark, data_dir, db=None):
    return _report(spark, data_dir, "query4", db)


def hourly_interarrival(spark, data_dir, db=None):
    return _report(spark, data_dir, "query5", db, ordered=True)


def hourly_interarrival_summary(spark, data_dir):
    return reports.hourly_interarrival_summary(cleaned_flows(spark, data_dir))


def hourly_interarrival_headline(spark, data_dir):
    return reports.hourly_interarrival_headline(cleaned_flows(spark, data_dir))


def duration_by_endpoint_hour(spark, data_dir, db=None):
    return _report(spark, data_dir, "query6", db)


def daily_top_protocol(spark, data_dir, db=None):
    return _report(spark, data_dir, "query7", db)


def slowest_flow_by_pair(spark, data_dir, db=None):
    return _report(spark, data_dir, "query8", db)


def services_by_volume(spark, data_dir, db=None):
    return _report(spark, data_dir, "query9", db, ordered=True)


def services_by_volume_summary(spark, data_dir):
    return reports.services_by_volume_summary(cleaned_flows(spark, data_dir))


def least_volume_service(spark, data_dir):
    return reports.least_volume_service(cleaned_flows(spark, data_dir))


def udp_sources_by_last_octet(spark, data_dir, db=None):
    return _report(spark, data_dir, "query10", db)


def hourly_protocol_volume(spark, data_dir):
    return reports.hourly_protocol_volume(cleaned_flows(spark, data_dir))


def flow_pace_rank(spark, data_dir):
    return reports.flow_pace_rank(cleaned_flows(spark, data_dir))


# Packets --------------------------------------------------------------------

def valid_packets(spark, data_dir):
    return packets.valid_packets(packet_captures(spark, data_dir))


def split_endpoints(spark, data_dir):
    return packets.split_endpoints(packet_captures(spark, data_dir))


def packet_publish(spark, data_dir, brokers=None):
    """Publish every valid captured packet to both topics.

    With ``brokers`` the messages go to Kafka; otherwise to a fresh file-backed
    topic log with one part per topic, from which they are returned.
    """
    messages_ = packets.packet_messages(packet_captures(spark, data_dir))
    if brokers:
        publish(messages_, brokers=brokers)
        return messages_
    path = scratch_path(spark, "topics")
    publish(messages_, path=path)
    return topic_batch(spark, path=path).select("topic", F.col("value").cast("string"))


def capture_sources_per_protocol(spark, data_dir):
    pin_utc(spark)
    return packets.capture_sources_per_protocol(packet_captures(spark, data_dir))


def capture_tcp_bytes(spark, data_dir):
    pin_utc(spark)
    return packets.capture_tcp_bytes(packet_captures(spark, data_dir))


def capture_window_summary(spark, data_dir):
    pin_utc(spark)
    return packets.capture_window_summary(packet_captures(spark, data_dir))


def top_talkers(spark, data_dir):
    return packets.top_talkers(packet_captures(spark, data_dir))


def capture_flow_rollup(spark, data_dir):
    return packets.capture_flow_rollup(packet_captures(spark, data_dir))


def approx_length_quantiles(spark, data_dir):
    return packets.approx_length_quantiles(packet_captures(spark, data_dir))


# Topic messages -------------------------------------------------------------

def decode_source_messages(spark, data_dir):
    return messages.decode_source_messages(topic_messages(spark, data_dir))


def decode_destination_messages(spark, data_dir):
    return messages.decode_destination_messages(topic_messages(spark, data_dir))


def endpoint_match_counts(spark, data_dir):
    return messages.endpoint_match_counts(topic_messages(spark, data_dir))


def heavy_sources(spark, data_dir):
    return messages.heavy_sources(topic_messages(spark, data_dir))


def approx_distinct_sources(spark, data_dir):
    pin_utc(spark)
    return messages.approx_distinct_sources(topic_messages(spark, data_dir))


# Hosts ------------------------------------------------------------------------

def trusted_flows(spark, data_dir, table: str = "trusted_flows",
                  quarantine: str = "quarantined_flows"):
    """Replace the tables of usable and of unusable flows; return the usable ones."""
    raw = raw_flows(spark, data_dir)
    table_replace(trusted.quarantined_flows(raw), quarantine)
    table_replace(trusted.trusted_flows(raw), table)
    return spark.table(table)


def host_components(spark, data_dir):
    return hosts.host_components(raw_flows(spark, data_dir))


def host_exposure_trace(spark, data_dir, first: str = "10.1.0.5"):
    return hosts.host_exposure_trace(trusted.usable_flows(raw_flows(spark, data_dir)), first)


def host_volume_spikes(spark, data_dir):
    return hosts.host_volume_spikes(trusted.trusted_flows(raw_flows(spark, data_dir)))


def fanout_episodes(spark, data_dir):
    return hosts.fanout_episodes(packet_captures(spark, data_dir))


def host_inventory(spark, data_dir):
    return networks.host_inventory(trusted.usable_flows(raw_flows(spark, data_dir)))


def heavy_networks(spark, data_dir):
    return networks.heavy_networks(packet_captures(spark, data_dir))


# Capacity -----------------------------------------------------------------------

def link_load_report(spark, data_dir):
    flows = trusted.trusted_flows(raw_flows(spark, data_dir))
    return capacity.link_load_report(written_once(
        flows.select("flowStart", "flowEnd", "octetTotalCount"), "flow-spans"))


def traffic_forecast(spark, data_dir):
    pin_utc(spark)
    return capacity.traffic_forecast(trusted.trusted_flows(raw_flows(spark, data_dir)))


# Batch side ----------------------------------------------------------------

def write_reports(flows: DataFrame, db=None) -> list[str]:
    """Compute the ten reports once each and replace their tables.

    With a ``sources.jdbc.Database`` the tables are replaced in that
    database; otherwise they are catalog tables of the session.
    """
    names = []
    for table, report in reports.REPORT_TABLES:
        _replace_report(report(flows), table, db)
        names.append(table)
    return names


def _report_sizes(spark: SparkSession, tables, db=None) -> DataFrame:
    parts = []
    for t in tables:
        df = jdbc_read(spark, db, t) if db is not None else spark.table(t)
        parts.append(df.groupBy().count().select(F.lit(t).alias("table"),
                                                 F.col("count").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def flow_report_run(spark: SparkSession, data_dir: str, db=None) -> DataFrame:
    """Compute the ten reports from ``cleaned_data`` and replace their tables.

    The export is cleaned once, into ``cleaned_data`` stored by year and month,
    so reports on one month read only its part. Returns each report table with
    its row count, read back from the table.
    """
    flow_ingest_partitioned(spark, data_dir)
    tables = write_reports(spark.table(CLEANED_TABLE), db)
    return _report_sizes(spark, tables, db)


def batch_run_csv(spark: SparkSession, csv_path: str, db=None,
                  partitioned: bool = False) -> DataFrame:
    """The batch side over a headed CSV export: ingest, then the ten reports.

    With a ``sources.jdbc.Database`` the report tables are replaced there.
    """
    flow_ingest_csv(spark, csv_path, partitioned=partitioned)
    tables = write_reports(spark.table(CLEANED_TABLE), db)
    return _report_sizes(spark, [CLEANED_TABLE]).unionByName(_report_sizes(spark, tables, db))


def batch_run(spark: SparkSession, data_dir: str, db=None) -> DataFrame:
    """The batch side as one job: ingest into ``cleaned_data``, then reports.

    Returns the row counts of ``cleaned_data`` and of each report table.
    """
    sizes = flow_report_run(spark, data_dir, db)
    return _report_sizes(spark, [CLEANED_TABLE]).unionByName(sizes)


# Learned views ---------------------------------------------------------------

def flow_app_classifier(spark, data_dir):
    return models.flow_app_classifier(raw_flows(spark, data_dir))


def flow_clusters(spark, data_dir):
    return models.flow_clusters(raw_flows(spark, data_dir))
