"""Reporting jobs. Each takes a SparkSession and the directory containing its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.analytics import (
    addresses,
    clients,
    estimates,
    hosts,
    levels,
    patterns,
    subnets,
)
from starload.functions.messages import LEASE_PATTERNS
from starload.operators.positions import POSITION
from starload.plans.log_star import LOG_STAR
from starload.plans.transform import events, transform
from starload.session import new_scratch_path
from starload.sources.datasets import read_table, syslog_records
from starload.warehouse.catalog import create_scratch_warehouse


def subnet_lease_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leases, addresses and clients per /24, /16, /8 and overall."""
    return subnets.roll_up_by_prefix(syslog_records(spark, data_dir))


def subnet_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily utilisation of each subnet in the address plan."""
    return subnets.compute_subnet_usage(
        syslog_records(spark, data_dir), read_table(spark, data_dir, "subnets")
    )


def address_pool_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in use per /24 at the start of every hour, to detect pool exhaustion."""
    return subnets.snapshot_addresses_in_use(syslog_records(spark, data_dir))


def address_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periods during which each address was assigned to each client."""
    return addresses.compute_holding_periods(syslog_records(spark, data_dir))


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses leased to two different clients within ten minutes."""
    return addresses.find_address_conflicts(syslog_records(spark, data_dir))


def attribute_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each failed login to a client and circuit by its source address."""
    return addresses.failed_login_sources(syslog_records(spark, data_dir))


def top_clients_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five clients with the most leases on each host."""
    return clients.get_top_clients(syslog_records(spark, data_dir))


def daily_client_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and last-seen clients per day."""
    return clients.compute_client_turnover(syslog_records(spark, data_dir))


def client_circuit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that are directly or transitively connected by shared circuits."""
    return clients.group_clients_by_circuit(transform(syslog_records(spark, data_dir)))


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four groups by lease count, active days and share of evening leases."""
    return clients.cluster_by_habits(
        clients.build_lease_features(syslog_records(spark, data_dir))
    )


def host_level_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and clients by day, host and level with all subtotals, for dashboards."""
    return hosts.build_fact_cube(syslog_records(spark, data_dir))


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than six hours without a record from a host."""
    return hosts.find_inactive_periods(syslog_records(spark, data_dir))


def host_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a host's log volume is more than four standard deviations above its mean."""
    return hosts.detect_volume_anomalies(syslog_records(spark, data_dir))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates by masking numbers, and count the occurrences of each."""
    return patterns.extract_templates(syslog_records(spark, data_dir))


def learn_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a regular expression for each message type using only the log itself."""
    return patterns.learn_patterns(syslog_records(spark, data_dir))


def predict_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all earlier batches, save the model, and predict the levels of the latest batch."""
    records = syslog_records(spark, data_dir)
    is_latest = F.col("batch_no") == records.agg(F.max("batch_no")).first()[0]
    latest = events(records.where(is_latest), "log_level", "message")
    model_path = new_scratch_path(spark, "level-model")
    if levels.train_level_model(records.where(~is_latest), model_path):
        scored = levels.predict_levels(latest, model_path)
    else:
        scored = latest.withColumn("predicted_level", F.lit(None).cast("int"))
    return scored.select(*POSITION, "log_level", "predicted_level")


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality, to plan a load before running it."""
    return estimates.estimate_dimension_sizes(
        transform(syslog_records(spark, data_dir)), LOG_STAR
    )


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per host and day, and estimate daily and weekly clients from the sketches."""
    table = create_scratch_warehouse(spark).table("dw.daily_client_sketches")
    table.append(estimates.daily_client_sketches(syslog_records(spark, data_dir)))
    return estimates.estimate_weekly_clients(table.read())


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from each host to Kafka."""
    return estimates.estimate_delivery_lag(syslog_records(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent hosts, addresses, clients and circuits in the log."""
    return estimates.find_frequent_values(
        transform(syslog_records(spark, data_dir)),
        ["host", "remote_address", *LEASE_PATTERNS],
    )
