"""Data quality jobs. Each job takes a SparkSession and the directory of its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.columns import drop_columns, union_all
from starload.operators.json_arrays import find_arrays, typed_arrays, unnest
from starload.plans.extract import SPARSE_COLUMNS
from starload.plans.log_star import ADOPTED_STAR, LOG_STAR
from starload.plans.pipeline import load_scratch_star
from starload.plans.transform import kept, transform
from starload.quality import keys, offsets, parsing, records, schemas
from starload.session import checkpoint, run_concurrently
from starload.sources.archive import archived_file_id, unpack_files
from starload.sources.csv_files import CELL_LABELS, read_csv_cells
from starload.sources.datasets import (
    export_files,
    kafka_export,
    stored_facts,
    read_stored_members,
    syslog_records,
)
from starload.warehouse.audit import audit_keys, audit_star
from starload.warehouse.catalog import create_scratch_warehouse
from starload.warehouse.dimensions import DimensionTable


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of both JSON cells from all rows, including rare and nested fields."""
    return schemas.build_schema_report(kafka_export(spark, data_dir))


def schema_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields that are added, are removed or change type between consecutive exports."""
    return schemas.detect_schema_drift(kafka_export(spark, data_dir))


def first_record_schema_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would be lost if each CSV file's schema were inferred from its first record."""
    export_df = read_csv_cells(
        spark, unpack_files(export_files(spark, data_dir)), numbered=True
    )
    return schemas.find_fields_missing_from_first_record(
        export_df.withColumn("file_id", archived_file_id()), "file_id"
    )


def flatten_inferred_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export with one column per JSON field and report each column's non-null count."""
    export_df = kafka_export(spark, data_dir).withColumnsRenamed(
        {"row_id": "_row_id", "batch_no": "_batch_no"}
    )
    fields_by_cell = schemas.plan_flat_columns(export_df, reserved=export_df.columns)
    table = create_scratch_warehouse(spark).table("raw.flat_export")
    table.append(schemas.flatten_all(export_df, fields_by_cell))
    return schemas.count_populated_values(table.read(), fields_by_cell)


def extract_typed_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's JSON arrays as typed columns and return them exploded to one row per element."""
    export_df = kafka_export(spark, data_dir)
    table = create_scratch_warehouse(spark).table("raw.export_arrays")
    arrays = find_arrays(export_df, CELL_LABELS)
    table.append(typed_arrays(export_df, CELL_LABELS, arrays))
    return unnest(table.read(), arrays, keep=["row_id"])


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to ``raw.accepted`` and invalid ones to ``raw.rejects``, and return the rejects."""
    warehouse = create_scratch_warehouse(spark)
    validated_df = checkpoint(records.validate(kafka_export(spark, data_dir)))
    outputs = {
        "raw.accepted": records.accepted(validated_df),
        "raw.rejects": records.rejected(validated_df),
    }
    run_concurrently(
        spark, lambda name: warehouse.table(name).append(outputs[name]), outputs
    )
    return warehouse.table("raw.rejects").read()


def repair_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the records rejected only because their integers were encoded as strings or floats."""
    rejected_df = records.rejected(records.validate(kafka_export(spark, data_dir)))
    return records.repaired(checkpoint(rejected_df)).drop(*SPARSE_COLUMNS)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of each exported batch."""
    return records.reconcile(kafka_export(spark, data_dir))


def position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that loads skip as redeliveries despite different content, and the columns that differ."""
    return records.conflicting_deliveries(kafka_export(spark, data_dir))


def host_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the host in the Kafka key and the host it overrides in the value."""
    return records.conflicting_hosts(kafka_export(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records without their all-null columns and compare those columns with the fixed drop list."""
    syslog_df = syslog_records(spark, data_dir)
    column_stats_df = checkpoint(records.column_fill(syslog_df))
    pruned_df = drop_columns(syslog_df, records.null_columns(column_stats_df))
    # Empty input leaves no columns, and a table needs at least one.
    if pruned_df.columns:
        create_scratch_warehouse(spark).table("raw.filled_columns").append(pruned_df)
    return column_stats_df.withColumns(
        {
            "dropped": F.col("non_null") == 0,
            "on_fixed_list": F.col("column_name").isin(*SPARSE_COLUMNS),
        }
    )


def reparse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events whose lease fields are corrected by reparsing the raw message with tolerant patterns."""
    return parsing.find_lease_parse_mismatches(syslog_records(spark, data_dir))


def check_header_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events whose facility or level can be corrected from the raw message's syslog header."""
    return parsing.find_priority_mismatches(syslog_records(spark, data_dir))


def lease_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lease fields are parsed per host, to detect devices with a different log format."""
    return parsing.compute_parse_coverage(syslog_records(spark, data_dir))


def invalid_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the addresses rejected by the IP dimension, with the rejection reason."""
    return parsing.find_invalid_addresses(syslog_records(spark, data_dir))


def default_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that fall back to the default member, per batch and foreign key."""
    return keys.compute_default_key_rates(
        transform(syslog_records(spark, data_dir)), LOG_STAR, by="batch_no"
    )


def dimension_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new members per batch and dimension, to show which dimensions stop growing."""
    return keys.compute_member_growth(
        transform(syslog_records(spark, data_dir)), LOG_STAR, by="batch_no"
    )


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and duplicate members of the existing dimensions, with the number of affected records."""
    return keys.audit_members(
        transform(syslog_records(spark, data_dir)),
        LOG_STAR,
        read_stored_members(spark, data_dir),
    )


def host_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report host names that differ only in case or surrounding spaces, splitting a device across members."""
    return keys.find_spelling_variants(kept(syslog_records(spark, data_dir)), "host")


def audit_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys of the existing star schema and a newly loaded one, also checking the latter against its raw rows."""
    warehouse = create_scratch_warehouse(spark)
    stored_members = read_stored_members(spark, data_dir)
    tables = run_concurrently(
        spark,
        lambda dim: DimensionTable(warehouse, dim).create(stored_members[dim.name]),
        ADOPTED_STAR.dimensions,
    )
    members = {table.dimension.name: table.members() for table in tables}
    findings = {
        "adopted": audit_keys(stored_facts(spark, data_dir), ADOPTED_STAR, members),
        "loaded": audit_star(load_scratch_star(syslog_records(spark, data_dir))),
    }
    return union_all(
        audit_df.select(F.lit(star_name).alias("star"), "*")
        for star_name, audit_df in findings.items()
    )


def kafka_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing offset ranges that need to be refetched."""
    return offsets.find_offset_gaps(syslog_records(spark, data_dir))


def kafka_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record, redelivery and out-of-order counts for each Kafka partition."""
    return offsets.compute_partition_health(syslog_records(spark, data_dir))
