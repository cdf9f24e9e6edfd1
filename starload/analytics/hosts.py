"""Host analytics: log volume, inactive periods and volume spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.epochs import HOUR_MS, floor_div, hour_start, utc_date
from starload.functions.messages import LEASE_MAC, LEASE_PATTERNS, extract_or_null
from starload.functions.values import is_non_blank, or_empty
from starload.plans.transform import events, kept
from starload.session import checkpoint

INACTIVITY_THRESHOLD_MS = 6 * HOUR_MS


def build_fact_cube(records: DataFrame) -> DataFrame:
    """Count facts and distinct clients by day, host and level, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for day, 2 for host and 1 for level.
    """
    group_cols = ["create_date", "host", "log_level"]
    # Pre-aggregate so that the cube does not expand every input row eightfold.
    grouped = kept(records).groupBy(
        utc_date("create_time").alias("create_date"),
        or_empty("host").alias("host"),
        "log_level",
        extract_or_null(LEASE_PATTERNS[LEASE_MAC]).alias("mac"),
    )
    cube = grouped.count().cube(*group_cols)
    aggs = F.sum("count").alias("facts"), F.count_distinct("mac").alias("clients")
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    return cube.agg(rolled_up, *aggs).select(
        "rolled_up", *group_cols, "facts", "clients"
    )


def find_inactive_periods(
    records: DataFrame, threshold_ms: int = INACTIVITY_THRESHOLD_MS
) -> DataFrame:
    """Find per-host gaps longer than ``threshold_ms``; a gap that reaches the end of the log is ``ongoing``."""
    # A gap over the threshold cannot fit inside one slot, so only each slot's first and last timestamps matter.
    slots = (
        records.where(is_non_blank("host"))
        .groupBy("host", floor_div("create_time", threshold_ms))
        .agg(
            F.min("create_time").alias("first"),
            F.max("create_time").alias("silent_from"),
        )
    )
    end_of_log = records.agg(F.max("create_time")).scalar()
    resumed_at = F.lead("first").over(Window.partitionBy("host").orderBy("first"))
    gaps = slots.withColumn("resumed", resumed_at).withColumn(
        "silent_to", F.coalesce("resumed", end_of_log)
    )
    return gaps.select(
        "host",
        "silent_from",
        "silent_to",
        (F.col("silent_to") - F.col("silent_from")).alias("silent_ms"),
        F.col("resumed").isNull().alias("ongoing"),
    ).where(F.col("silent_ms") > threshold_ms)


def detect_volume_anomalies(
    records: DataFrame, min_events: int = 3, min_z_score: float = 4.0
) -> DataFrame:
    """Find spikes in each host's hourly event count, using a z-score over all hours of the log."""
    hourly_counts = checkpoint(
        events(
            records.where(is_non_blank("host")),
            "host",
            hour_start("create_time").alias("hour_start"),
        )
        .groupBy("host", "hour_start")
        .agg(F.count("*").alias("events"))
    )
    total_hours = hourly_counts.agg(
        (F.max("hour_start") - F.min("hour_start")) / HOUR_MS + 1
    ).scalar()
    count = F.col("events")
    mean = F.col("mean_events")
    host_window = Window.partitionBy("host")
    # Hours without events have no row, but each still contributes a squared deviation of mean**2.
    sum_squares = (
        F.sum((count - mean) ** 2).over(host_window)
        + (F.col("hours") - F.count("*").over(host_window)) * mean**2
    )
    return (
        hourly_counts.withColumn("hours", total_hours)
        .withColumn("mean_events", F.sum(count).over(host_window) / F.col("hours"))
        .withColumn("std_events", F.sqrt(sum_squares / F.col("hours")))
        .withColumn("z_score", F.try_divide(count - mean, "std_events"))
        .where((count >= min_events) & (F.col("z_score") > min_z_score))
        .drop("hours")
    )
