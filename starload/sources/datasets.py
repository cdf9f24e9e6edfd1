"""Readers for the Parquet input tables in the jobs' data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.columns import distinct_values


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to parallelize expensive parsing if it has fewer partitions than there are cores.

    This only happens below a few megabytes per core; larger tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def syslog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened log records; rows with the same Kafka position are duplicates."""
    return read_table(spark, data_dir, "syslog_records")


def kafka_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Kafka export, leaving its two JSON columns unparsed."""
    return repartition_if_small(read_table(spark, data_dir, "kafka_export"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one file per row."""
    return read_table(spark, data_dir, "export_files")


def read_stored_members(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the members and surrogate keys of earlier loads, by dimension name; values may be invalid or duplicated."""
    tables = {"host": "stored_hosts", "ip": "stored_ips", "dhcp": "stored_leases"}
    return {
        dimension: read_table(spark, data_dir, table_name)
        for dimension, table_name in tables.items()
    }


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts of earlier loads; their foreign keys may reference invalid or missing dimension members."""
    return read_table(spark, data_dir, "stored_facts")


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in ascending order. Empty input is treated as a single empty batch."""
    return distinct_values(df, "batch_no") or [0]


def batches(df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Return a ``(batch_no, batch_df)`` pair for each batch in ``list_batch_numbers``."""
    return [
        (batch_no, df.where(F.col("batch_no") == batch_no))
        for batch_no in list_batch_numbers(df)
    ]


def enumerate_batches(df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Return a ``(load_no, batch_df)`` pair for each batch, with load numbers starting at 1."""
    return [
        (load_no, batch_df)
        for load_no, (_, batch_df) in enumerate(batches(df), start=1)
    ]
