"""Sketch-based estimates of metrics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.epochs import utc_date
from starload.functions.values import or_empty
from starload.operators.columns import stack
from starload.operators.sketches import (
    HLL_BITS,
    group_by_merge_bucket,
    aggregate_sketches,
)
from starload.plans.transform import events, leases
from starload.warehouse.model import Star

# This many counters bound the frequency error to about 0.02 percent of the row count.
_MAX_TRACKED_VALUES = 10_000
# The rank error of a quantile is at most 1 / _PERCENTILE_ACCURACY of the row count.
_PERCENTILE_ACCURACY = 10_000


def estimate_dimension_sizes(cleaned: DataFrame, star: Star) -> DataFrame:
    """Estimate the cardinality of each dimension in a single pass, without a large shuffle."""
    hashes = {
        lookup.key: F.when(
            lookup.dimension.is_member(lookup.sources), F.xxhash64(*lookup.sources)
        )
        for lookup in star.lookups
    }
    totals = aggregate_sketches(cleaned, hashes, {"kept_rows": F.lit(1)})
    sizes = []
    for dimension in star.dimensions:
        sketch, *other_sketches = [F.col(role.key) for role in star.roles(dimension)]
        for other in other_sketches:
            sketch = F.hll_union(sketch, other, True)
        cardinality = F.hll_sketch_estimate(sketch)
        sizes.append(
            {
                "dimension": F.lit(dimension.name),
                "members": cardinality,
                "kept_rows": "kept_rows",
            }
        )
    return stack(totals, sizes)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find each string column's non-blank values estimated to occur in at least ``min_share`` of the rows."""
    partial_sketches = group_by_merge_bucket(df).agg(
        F.count("*").alias("rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", or_empty(c), F.lit(_MAX_TRACKED_VALUES)
            ).alias(c)
            for c in columns
        ],
    )
    # Combining zero sketches raises an error, so group by a constant key: empty input then yields no groups.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        *[
            F.call_function(
                "approx_top_k_combine", F.col(c), F.lit(_MAX_TRACKED_VALUES)
            ).alias(c)
            for c in columns
        ],
    )
    # At most 1 / min_share values can reach the threshold.
    k = F.lit(int(2 / min_share))
    top_k = [
        {
            "column_name": F.lit(c),
            "top": F.call_function("approx_top_k_estimate", F.col(c), k),
        }
        for c in columns
    ]
    return (
        stack(merged, top_k, keep=["rows"])
        .select("column_name", "rows", F.inline("top"))
        .where((F.col("item") != "") & (F.col("count") >= min_share * F.col("rows")))
        .select(
            "column_name",
            F.col("item").alias("hot_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def estimate_delivery_lag(records: DataFrame) -> DataFrame:
    """Estimate the per-host distribution of the lag between logging an event and sending it to Kafka."""
    lag = F.try_subtract("create_time", "log_timestamp").alias("lag")
    lags = events(
        records.dropna(subset="log_timestamp"), or_empty("host").alias("host"), lag
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    stats = lags.groupBy("host").agg(
        F.count("*").alias("events"),
        F.min("lag").alias("min_ms"),
        F.max("lag").alias("max_ms"),
        F.percentile_approx(
            "lag", list(quantiles.values()), _PERCENTILE_ACCURACY
        ).alias("quantiles"),
    )
    return stats.withColumns(
        {name: F.get("quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def daily_client_sketches(records: DataFrame) -> DataFrame:
    """Compute the lease count and an HLL sketch of client MACs (at most 16 kB) per host and day."""
    lease_df = leases(
        records,
        or_empty("host").alias("host"),
        utc_date("log_timestamp").alias("log_date"),
        "mac",
    )
    sketch = F.hll_sketch_agg("mac", HLL_BITS).alias("clients")
    return lease_df.groupBy("host", "log_date").agg(
        F.count("*").alias("leases"), sketch
    )


def estimate_weekly_clients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct clients using only the daily sketches."""
    week_window = (
        Window.partitionBy("host").orderBy(F.unix_date("log_date")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "host",
        "log_date",
        "leases",
        F.hll_sketch_estimate("clients").alias("day_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("clients", True).over(week_window)).alias(
            "week_clients"
        ),
    )
