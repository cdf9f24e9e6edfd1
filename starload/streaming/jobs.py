"""Streaming jobs. Each takes a SparkSession and the directory of its input tables.

A job replays its input table as a stream in two chunks, restarting from the checkpoint between
them, and returns the final stored result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.messages import LEASE_MAC
from starload.operators.positions import POSITION
from starload.plans.folder_load import FolderLoad
from starload.plans.incremental import IncrementalLoad
from starload.plans.log_star import DHCP, FLAT_COLUMNS, LOG_STAR
from starload.plans.pipeline import ORIGIN, LoadOptions
from starload.session import new_scratch_path
from starload.sources.archive import archived_file_id, unpack_files
from starload.sources.datasets import (
    export_files,
    kafka_export,
    enumerate_batches,
    read_stored_members,
    syslog_records,
)
from starload.streaming import deliveries, loads, monitors
from starload.streaming.deliveries import DAY, daily_table
from starload.streaming.running import split_into_chunks, replay
from starload.warehouse.catalog import create_scratch_warehouse


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from a stream of Kafka records and return the denormalized facts."""
    warehouse = create_scratch_warehouse(spark)
    star = LOG_STAR.carrying("row_id")
    first_by = ["batch_no", "row_id"]
    replay(
        kafka_export(spark, data_dir),
        lambda stream: loads.load_star(stream, warehouse, star, first_by),
    )
    return (
        IncrementalLoad(warehouse, star)
        .loader.flat_view()
        .select("row_id", *FLAT_COLUMNS)
    )


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder and append the cleaned records of each new CSV file to the raw table."""
    warehouse = create_scratch_warehouse(spark)
    folder = new_scratch_path(spark, "watched")
    for files in split_into_chunks(export_files(spark, data_dir)):
        loads.watch_into_raw(unpack_files(files, folder), warehouse)
    return (
        loads.WITH_ORIGIN.loader(warehouse)
        .raw()
        .select(archived_file_id().alias("file_id"), "*")
        .drop(*ORIGIN)
    )


def backfill_then_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a star schema in stages, switch to streaming, and return the facts with their unknown field names."""
    warehouse = create_scratch_warehouse(spark)
    folder = new_scratch_path(spark, "watched")
    load_factory = partial(
        FolderLoad,
        options=LoadOptions(infer_schema=True, keep_origin=True),
        arrival=archived_file_id,
    )
    *backfill_batches, (_, latest_files) = enumerate_batches(
        export_files(spark, data_dir)
    )
    # With nothing to backfill, run an empty load to create the tables; a stream with no input files would not.
    for load_no, files in backfill_batches or [(1, latest_files.where(F.lit(False)))]:
        load_factory(warehouse).write_raw(unpack_files(files, folder), load_no)
        load_factory(warehouse).fill_dimensions(load_no)
        load_factory(warehouse).fill_facts(load_no)
    unpack_files(latest_files, folder)
    for checkpoint_name in ("handover", "restart"):
        loads.watch_into_star(
            folder, warehouse, load_factory, checkpoint_name=checkpoint_name
        )

    load = load_factory(warehouse)
    extra_fields = load.raw().select(
        *ORIGIN, load.unknown_fields.filled_names().alias("extra_fields")
    )
    facts = load.loader.flat_view().join(extra_fields, list(ORIGIN))
    return facts.select(
        archived_file_id().alias("file_id"), "record_no", *FLAT_COLUMNS, "extra_fields"
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that each Kafka position is emitted exactly once."""
    warehouse = create_scratch_warehouse(spark)
    records = _read_monitor_records(spark, data_dir).drop("log_level")
    replay(records, lambda stream: deliveries.drop_redeliveries(stream, warehouse))
    return (
        daily_table(warehouse, deliveries.FIRST_DELIVERIES).read().drop(DAY, "batch_no")
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events that lag the stream by more than an hour to the late events table and return them."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        _read_monitor_records(spark, data_dir),
        lambda stream: deliveries.divert_late_events(stream, warehouse),
    )
    late_events = daily_table(warehouse, deliveries.LATE_EVENTS).read()
    return late_events.select(
        *POSITION, "batch_no", "host", "log_timestamp", "behind_ms"
    )


def stream_host_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, errors and leases per host and hour of device time, including late records."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        _read_monitor_records(spark, data_dir),
        lambda stream: monitors.count_hourly(stream, warehouse),
    )
    return monitors.hourly_counts(warehouse).read()


def stream_client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client sessions with three or more leases, each within five minutes of the previous one."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        _read_monitor_records(spark, data_dir),
        lambda stream: monitors.track_sessions(stream, warehouse),
    )
    return monitors.find_lease_bursts(warehouse)


def stream_lease_release_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each release to the lease it ends, regardless of arrival order."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        _read_monitor_records(spark, data_dir),
        lambda stream: monitors.pair_releases(stream, warehouse),
    )
    return monitors.released_leases(warehouse).read().drop(DAY)


def stream_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each client missing from the stored lease dimension."""
    warehouse = create_scratch_warehouse(spark)
    known_macs = read_stored_members(spark, data_dir)[DHCP.name].select(
        F.col(LEASE_MAC).alias("mac")
    )
    replay(
        _read_monitor_records(spark, data_dir),
        lambda stream: monitors.alert_unknown_clients(stream, warehouse, known_macs),
    )
    return warehouse.table(monitors.CLIENT_ALERTS).read()


def _read_monitor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all syslog records, selecting the columns the monitors need."""
    columns = [
        "batch_no",
        "create_time",
        "host",
        "message",
        "log_level",
        "log_timestamp",
    ]
    return syslog_records(spark, data_dir).select(*POSITION, *columns)
