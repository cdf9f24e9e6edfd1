"""Modelling jobs. Each takes a SparkSession and the directory containing its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.messages import extract_lease_fields
from starload.modelling import advisor, dimensions, hash_keys, kinds
from starload.operators.columns import union_all
from starload.operators.positions import POSITION
from starload.plans.extract import SPARSE_COLUMNS
from starload.plans.log_star import LOG_STAR
from starload.plans.transform import kept, transform
from starload.sources.datasets import syslog_records
from starload.warehouse.catalog import create_scratch_warehouse


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the role-playing date dimension for send time and device time."""
    return _write_and_read_back(
        "dw.dim_date",
        dimensions.build_date_dimension(kept(syslog_records(spark, data_dir))),
    )


def build_dim_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a junk dimension of facility and level, with readable level names."""
    return _write_and_read_back(
        "dw.dim_priority",
        dimensions.build_priority_dimension(kept(syslog_records(spark, data_dir))),
    )


def auto_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension for each normally empty column that now contains data."""
    records_df = kept(syslog_records(spark, data_dir))
    return dimensions.build_sparse_dimensions(
        create_scratch_warehouse(spark), records_df, SPARSE_COLUMNS
    )


def stateless_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all five dimensions with deterministic hash keys derived from their values."""
    cleaned_df = transform(syslog_records(spark, data_dir))
    members_df = _write_and_read_back(
        "dw.hashed_members", hash_keys.hashed_members(cleaned_df, LOG_STAR)
    )
    hash_keys.check_no_collisions(members_df)
    return members_df


def client_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each client's name and DHCP option 82."""
    return _write_and_read_back(
        "dw.dim_client_history",
        dimensions.build_client_history(syslog_records(spark, data_dir)),
    )


def split_by_message_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per message kind and return their union."""
    tables = kinds.split_by_kind(
        create_scratch_warehouse(spark), syslog_records(spark, data_dir)
    )
    union_df = union_all(
        table.read().withColumn("kind", F.lit(kind)) for kind, table in tables.items()
    )
    return union_df.select(*POSITION, "kind", "ip", "mac", "user_name", "port")


def link_outage_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a second star schema of device ports and their outages (link down to link up)."""
    return kinds.load_link_outages(
        create_scratch_warehouse(spark), syslog_records(spark, data_dir)
    )


def suggest_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a star schema role for each log column, including the extracted lease fields."""
    return advisor.suggest_model(
        kept(syslog_records(spark, data_dir)).withColumns(extract_lease_fields())
    )


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    table = create_scratch_warehouse(df.sparkSession).table(table_name)
    table.append(df)
    return table.read()
