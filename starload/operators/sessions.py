"""Gap-based sessionization: build sessions per day, then merge them across midnight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.epochs import DAY_MS, floor_div


def sessionize_by_day(
    events: DataFrame, keys: Sequence[str], time_col: str, day_col: str, gap_ms: int
) -> DataFrame:
    """Sessionize events per key and day, returning ``first_at``, ``last_at`` and ``events`` for each session.

    Events in the same ``gap_ms``-wide time bucket always share a session. They are pre-aggregated, so
    a window partition holds at most one row per bucket of the day, even for a hot key.
    """
    buckets = events.groupBy(*keys, day_col, floor_div(time_col, gap_ms)).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("events"),
    )
    return _merge_spans_within_gap(buckets, [*keys, day_col], gap_ms)


def merge_daily_sessions(
    daily: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Merge sessions that span midnight; at most two sessions per key and day are shuffled."""
    daily = daily.select(*keys, "first_at", "last_at", "events")
    near_midnight = (F.pmod("first_at", F.lit(DAY_MS)) < gap_ms) | (
        F.pmod("last_at", F.lit(DAY_MS)) >= DAY_MS - gap_ms
    )
    return daily.where(~near_midnight).unionByName(
        _merge_spans_within_gap(daily.where(near_midnight), keys, gap_ms)
    )


def _merge_spans_within_gap(
    spans: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_at")
    idle_ms = F.try_subtract("first_at", F.lag("last_at").over(window))
    flagged = spans.withColumn("_starts", F.when(idle_ms <= gap_ms, 0).otherwise(1))
    return (
        flagged.withColumn("_session", F.sum("_starts").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
