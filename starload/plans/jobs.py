"""Pipeline steps as jobs. Each job takes a SparkSession and the directory of its input tables.

Jobs that write tables create a new warehouse in the session's shared directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.messages import LEASE_PATTERNS, TEST_MARKER
from starload.operators.positions import POSITION
from starload.plans import log_star
from starload.plans.events_star import EVENTS_STAR, flatten_events
from starload.plans.extract import MAIN_COLUMNS, decode_records, extract
from starload.plans.incremental import IncrementalLoad
from starload.plans.inferred import extract_inferred
from starload.plans.log_star import FLAT_COLUMNS, LOG_STAR
from starload.plans.pipeline import LoadOptions, load_scratch_star, run_pipeline
from starload.plans.transform import keep_parsed_leases, transform
from starload.sources.archive import archived_file_id, unpack_files
from starload.sources.csv_files import CELL_COLUMNS, read_csv_cells, read_csv_records
from starload.sources.datasets import (
    list_batch_numbers,
    export_files,
    kafka_export,
    enumerate_batches,
    read_table,
    syslog_records,
)
from starload.warehouse.catalog import create_scratch_warehouse
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.loader import StarLoader
from starload.warehouse.model import Dimension


def csv_to_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the exported CSV files and return the fact table."""
    warehouse = create_scratch_warehouse(spark, create_databases=False)
    return run_pipeline(
        spark,
        unpack_files(export_files(spark, data_dir)),
        warehouse.path,
        warehouse.prefix,
    )


def star_with_export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for downstream SQL that expects the export's field names and null for unmatched keys."""
    warehouse = create_scratch_warehouse(spark, create_databases=False)
    csv_dir = unpack_files(export_files(spark, data_dir))
    options = LoadOptions(export_names=True, unmatched=None)
    return run_pipeline(
        spark, csv_dir, warehouse.path, warehouse.prefix, options, show=0
    )


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unparsed CSV cells into a landing table, with each row's file ID and record number."""
    csv_dir = unpack_files(export_files(spark, data_dir))
    return _write_landing_table(
        read_csv_cells(spark, csv_dir, numbered=True, by_header=False)
    )


def read_csv_in_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing table with the split reader, meant for files too large for a single task."""
    csv_dir = unpack_files(export_files(spark, data_dir))
    return _write_landing_table(
        read_csv_cells(spark, csv_dir, numbered=True, by_header=False, split_above=0)
    )


def extract_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract step, producing one flat, typed row per CSV record."""
    return extract(spark, unpack_files(export_files(spark, data_dir)))


def extract_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract step with schema inference, producing one column per JSON field found in any record."""
    return extract_inferred(
        read_csv_records(spark, unpack_files(export_files(spark, data_dir)))
    )


def transform_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform step: filter out test messages, drop sparse columns and parse the four lease fields."""
    cleaned_df = transform(syslog_records(spark, data_dir))
    return cleaned_df.select(
        *[name for name in cleaned_df.columns if name != "batch_no"], "batch_no"
    )


def filter_by_parsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records with all four lease fields and flag those that contain the test marker."""
    has_test_marker = F.col("message").contains(TEST_MARKER).alias("has_test_marker")
    return keep_parsed_leases(syslog_records(spark, data_dir)).select(
        *POSITION, *LEASE_PATTERNS, has_test_marker
    )


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean the exported cells and write them to ``raw.raw_data``."""
    loader = StarLoader(create_scratch_warehouse(spark), LOG_STAR)
    loader.write_first_raw(_cleaned_export(kafka_export(spark, data_dir)))
    return loader.raw()


def build_dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host (device) dimension."""
    return _build_dimension(log_star.HOST, transform(syslog_records(spark, data_dir)))


def build_dim_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IP dimension from valid sender and lease addresses, including their four octets."""
    return _build_dimension(log_star.IP, transform(syslog_records(spark, data_dir)))


def build_dim_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Kafka partition and topic dimension from the exported metadata."""
    records = decode_records(
        kafka_export(spark, data_dir), ["kafka_partition", "topic", "message"]
    )
    return _build_dimension(log_star.KAFKA, transform(records))


def build_dim_raw_msg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw message dimension, which has almost as many rows as the fact table."""
    return _build_dimension(
        log_star.RAW_MSG, transform(syslog_records(spark, data_dir))
    )


def build_dim_dhcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DHCP dimension of MAC address, client name and circuit ID."""
    return _build_dimension(log_star.DHCP, transform(syslog_records(spark, data_dir)))


def build_fact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per cleaned record, with foreign keys from six dimension lookups."""
    return load_scratch_star(syslog_records(spark, data_dir)).facts()


def load_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load step and return the size and key range of each of the seven tables written."""
    return load_scratch_star(syslog_records(spark, data_dir)).describe()


def star_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return a denormalized view, with dimension values in place of keys."""
    return (
        load_scratch_star(syslog_records(spark, data_dir))
        .flat_view()
        .select(*FLAT_COLUMNS)
    )


def declared_star_for_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web events with the generic loader, configured only by their star schema definition."""
    loader = StarLoader(
        create_scratch_warehouse(spark, create_databases=False), EVENTS_STAR
    )
    loader.load(flatten_events(read_table(spark, data_dir, "events")))
    return loader.facts()


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load overlapping exports incrementally, replay the last batch, and return the fact table."""
    incremental_load = IncrementalLoad(
        create_scratch_warehouse(spark),
        LOG_STAR.carrying("row_id", "batch_no"),
        first_by=["row_id"],
    )
    export_df = kafka_export(spark, data_dir)
    cleaned_df = _cleaned_export(export_df)
    loads = list(enumerate(list_batch_numbers(export_df), start=1))
    incremental_load.load_all(
        (load_no, cleaned_df.where(F.col("batch_no") == batch_no))
        for load_no, batch_no in loads + loads[-1:]
    )
    return incremental_load.loader.facts()


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the last load writes its dimensions, then resume it in a new run."""
    warehouse = create_scratch_warehouse(spark)
    star = LOG_STAR.carrying("topic", "kafka_partition", "batch_no")
    *earlier_batches, (last_load_no, last_batch_df) = batches = enumerate_batches(
        transform(syslog_records(spark, data_dir))
    )
    # Flat records come directly from Kafka, so a position uniquely identifies a record even if its topic is blank.
    start_run = partial(
        IncrementalLoad,
        warehouse,
        star,
        first_by=["create_time"],
        identified=F.lit(True),
    )

    interrupted_run = start_run()
    for load_no, records in earlier_batches:
        interrupted_run.load(records, load_no)
    interrupted_run.write_raw(last_batch_df, last_load_no)
    interrupted_run.loader.fill_dimensions(last_load_no)

    resumed_run = start_run()
    for load_no, records in batches:
        resumed_run.load(records, load_no)
    return resumed_run.loader.facts()


def _cleaned_export(export_df: DataFrame) -> DataFrame:
    return transform(decode_records(export_df, MAIN_COLUMNS))


def _build_dimension(dimension: Dimension, cleaned_df: DataFrame) -> DataFrame:
    table = DimensionTable(
        create_scratch_warehouse(cleaned_df.sparkSession), dimension
    ).create()
    return table.add_members(cleaned_df, LOG_STAR.roles(dimension)).members()


def _write_landing_table(records: DataFrame) -> DataFrame:
    table = create_scratch_warehouse(records.sparkSession).table("raw.export_cells")
    table.append(
        records.select(archived_file_id().alias("file_id"), "record_no", *CELL_COLUMNS)
    )
    return table.read()
