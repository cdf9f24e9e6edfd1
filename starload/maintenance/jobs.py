"""Maintenance jobs. Each takes a SparkSession and the directory containing its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.epochs import DAY_MS, utc_date
from starload.functions.messages import LEASE_IP, extract_lease_fields
from starload.maintenance import facts, members
from starload.maintenance.consolidation import merge_star_schemas
from starload.maintenance.duplicates import merge_faulty_members
from starload.maintenance.evolution import EvolvingTable
from starload.maintenance.file_register import FileLoader
from starload.maintenance.summaries import CurrentLeases, DailySummary
from starload.maintenance.withdrawal import withdraw_batch
from starload.operators.positions import POSITION
from starload.plans.extract import MAIN_COLUMNS, decode_records
from starload.plans.incremental import IncrementalLoad
from starload.plans.log_star import (
    ADOPTED_STAR,
    DHCP_LOOKUP,
    HOST_LOOKUP,
    LEASE_IP_LOOKUP,
    REMOTE_IP_LOOKUP,
    DHCP,
    HOST,
    IP,
    LOG_STAR,
    RAW_MSG,
)
from starload.plans.pipeline import load_scratch_star
from starload.plans.transform import events, transform
from starload.session import checkpoint, run_concurrently
from starload.sources.archive import archived_file_id, unpack_files
from starload.sources.csv_files import CELL_LABELS
from starload.sources.datasets import (
    list_batch_numbers,
    batches,
    export_files,
    kafka_export,
    enumerate_batches,
    stored_facts,
    read_stored_members,
    syslog_records,
)
from starload.warehouse.catalog import (
    LOAD_NO,
    Warehouse,
    rebalance_for_write,
    create_scratch_warehouse,
)
from starload.warehouse.dimensions import ADOPTED_LOAD, DimensionTable
from starload.warehouse.loader import FACT_DATE
from starload.warehouse.model import DEFAULT_KEY, Dimension
from starload.warehouse.updates import compact, partition_sizes

RETENTION_MS = 14 * DAY_MS


def merge_dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new hosts to the host dimension, preserving existing surrogate keys."""
    cleaned_df = transform(syslog_records(spark, data_dir))
    return members.with_origin(
        _build_merged_dimension(
            create_scratch_warehouse(spark), HOST, data_dir, cleaned_df
        )
    )


def merge_dim_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new valid addresses to the IP dimension, preserving existing surrogate keys."""
    cleaned_df = transform(syslog_records(spark, data_dir))
    return members.with_origin(
        _build_merged_dimension(
            create_scratch_warehouse(spark), IP, data_dir, cleaned_df
        )
    )


def merge_dim_dhcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert members into the existing DHCP lease dimension, recording when each was last seen."""
    table = DimensionTable(
        create_scratch_warehouse(spark), members.with_last_seen(DHCP)
    )
    table.create(adopt=read_stored_members(spark, data_dir)[DHCP.name])
    members.upsert_last_seen(
        table,
        transform(syslog_records(spark, data_dir)),
        DHCP_LOOKUP,
        time="create_time",
    )
    return members.with_origin(table).select(
        DHCP.key, *DHCP.columns, "origin", members.LAST_SEEN
    )


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys in the existing dimensions without adding members. Unmatched keys are null."""
    lookups = [HOST_LOOKUP, REMOTE_IP_LOOKUP, LEASE_IP_LOOKUP, DHCP_LOOKUP]
    keyed_df = members.look_up_stored_keys(
        transform(syslog_records(spark, data_dir)),
        lookups,
        read_stored_members(spark, data_dir),
    )
    return keyed_df.select(*POSITION, *[lookup.key for lookup in lookups])


def rekey_unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts, add their late-arriving dimension members, and return the facts whose keys were backfilled."""
    warehouse = create_scratch_warehouse(spark)
    lookups = [HOST_LOOKUP, REMOTE_IP_LOOKUP, LEASE_IP_LOOKUP]
    lease_ip = extract_lease_fields()[LEASE_IP].alias(LEASE_IP)
    events_df = checkpoint(
        events(
            syslog_records(spark, data_dir),
            "batch_no",
            "host",
            "remote_address",
            lease_ip,
        )
    )
    table = warehouse.table("dw.fact_event_keys", {"batch_no": "int"})
    keyed_df = members.look_up_stored_keys(
        events_df, lookups, read_stored_members(spark, data_dir), unmatched=DEFAULT_KEY
    )
    table.append(facts.with_pending_values(keyed_df, lookups))

    dim_tables = run_concurrently(
        spark,
        lambda dimension: _build_merged_dimension(
            warehouse, dimension, data_dir, events_df
        ),
        [HOST, IP],
    )
    new_members = {
        t.dimension.name: t.stored().where(F.col(LOAD_NO) > ADOPTED_LOAD)
        for t in dim_tables
    }
    facts.repair_keys(table, lookups, new_members)
    repaired_df = table.read().where(F.col(facts.KEYS_REPAIRED) > 0)
    return repaired_df.select(
        *POSITION, *[lookup.key for lookup in lookups], facts.KEYS_REPAIRED
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import existing facts and dimensions, remove duplicate and invalid members, and return the remapped facts."""
    warehouse = create_scratch_warehouse(spark)
    stored_members = read_stored_members(spark, data_dir)
    run_concurrently(
        spark,
        lambda d: DimensionTable(warehouse, d).create(adopt=stored_members[d.name]),
        ADOPTED_STAR.dimensions,
    )
    table = warehouse.table(ADOPTED_STAR.fact_table, {FACT_DATE: "date"})
    table.append(
        rebalance_for_write(
            stored_facts(spark, data_dir).withColumn(
                FACT_DATE, utc_date("create_time")
            ),
            FACT_DATE,
        )
    )
    merge_faulty_members(warehouse, table, ADOPTED_STAR.lookups)
    return table.read().select(*ADOPTED_STAR.fact_columns)


def consolidate_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate syslog and Kafka export star schemas, merge the second into the first, and return its facts."""
    source_dfs = [
        syslog_records(spark, data_dir),
        decode_records(kafka_export(spark, data_dir), MAIN_COLUMNS),
    ]
    main_loader, other_loader = run_concurrently(spark, load_scratch_star, source_dfs)
    origin = F.when(
        F.col(LOAD_NO) == merge_star_schemas(main_loader, other_loader), "other"
    ).otherwise("main")
    return main_loader.fact_table.read().select(
        origin.alias("origin"), *LOG_STAR.fact_columns
    )


def withdraw_loaded_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export batches, roll back the second, and return the facts, flagging those added by the rollback."""
    star = LOG_STAR.carrying("row_id", "batch_no")
    load = IncrementalLoad(
        create_scratch_warehouse(spark), star, first_by=["batch_no", "row_id"]
    )
    export_df = kafka_export(spark, data_dir)
    cleaned_df = checkpoint(transform(decode_records(export_df, MAIN_COLUMNS)))
    batch_nos = list_batch_numbers(export_df)
    for load_no, batch_no in enumerate(batch_nos, start=1):
        load.load(cleaned_df.where(F.col("batch_no") == batch_no), load_no)
    is_readmitted = (
        F.col(LOAD_NO) == withdraw_batch(load, cleaned_df, batch_nos[1])
        if batch_nos[1:]
        else F.lit(False)
    )
    return load.loader.fact_table.read().select(
        *star.fact_columns, is_readmitted.alias("readmitted")
    )


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export into a flat table, evolving its schema for new JSON fields, and return a column report."""
    table = EvolvingTable(
        create_scratch_warehouse(spark), "raw.all_fields", CELL_LABELS
    )
    for load_no, batch_df in enumerate_batches(kafka_export(spark, data_dir)):
        table.load(batch_df, load_no)
    return table.column_report().select(
        "cell", "field", "data_type", F.col(LOAD_NO).alias("since_load"), "non_null"
    )


def expire_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two-week retention to the facts, delete unreferenced raw messages, and return the remaining messages."""
    loader = load_scratch_star(syslog_records(spark, data_dir))
    facts.expire_facts(loader, RETENTION_MS)
    facts.delete_unused_members(loader, RAW_MSG)
    return facts.count_member_references(loader, RAW_MSG).select(
        RAW_MSG.key, *RAW_MSG.columns, "facts"
    )


def upsert_current_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the table of latest leases per client, then replay the last batch."""
    current_leases = CurrentLeases(create_scratch_warehouse(spark))
    input_batches = batches(syslog_records(spark, data_dir))
    for batch_no, batch_df in input_batches + input_batches[-1:]:
        current_leases.merge(batch_df, batch_no)
    return current_leases.read()


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch to the daily summary, overwriting only the affected date partitions."""
    summary = DailySummary(create_scratch_warehouse(spark))
    for batch_no, batch_df in batches(syslog_records(spark, data_dir)):
        summary.apply(batch_df, batch_no)
    return summary.read()


def load_new_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch directory, replay the last one, and return the file register."""
    loader = FileLoader(create_scratch_warehouse(spark), arrival=archived_file_id)
    batch_dirs = run_concurrently(
        spark,
        unpack_files,
        [files_df for _, files_df in batches(export_files(spark, data_dir))],
    )
    for batch_dir in batch_dirs + batch_dirs[-1:]:
        loader.load_folder(batch_dir)
    return loader.register.read().select(
        archived_file_id("file_path").alias("file_id"),
        "status",
        archived_file_id("first_path").alias("first_file_id"),
        "records_read",
        "rows_loaded",
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to a table partitioned by device date, then compact the small files caused by late data."""
    table = create_scratch_warehouse(spark).table(
        "raw.records_by_day", {"log_date": "date"}
    )
    for _, batch_df in batches(syslog_records(spark, data_dir)):
        table.append(
            rebalance_for_write(
                transform(batch_df).withColumn("log_date", utc_date("log_timestamp")),
                "log_date",
            )
        )
    before_df = compact(table).select(
        F.col("log_date").alias("day"), F.col("files").alias("files_before")
    )
    sizes_df = partition_sizes(table).join(
        before_df, F.col("log_date").eqNullSafe(F.col("day"))
    )
    return sizes_df.select(
        "log_date", "records", "files_before", F.col("files").alias("files_after")
    )


def _build_merged_dimension(
    warehouse: Warehouse, dimension: Dimension, data_dir: str, cleaned_df: DataFrame
) -> DimensionTable:
    stored_df = read_stored_members(warehouse.spark, data_dir)[dimension.name]
    return (
        DimensionTable(warehouse, dimension)
        .create(adopt=stored_df)
        .add_members(cleaned_df, LOG_STAR.roles(dimension))
    )
