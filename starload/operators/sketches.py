"""Table-wide sums and approximate distinct counts in a single pass with bounded memory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8 percent.
HLL_BITS = 14

_NUM_MERGE_BUCKETS = 64


def group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group the input partitions into a small number of buckets for two-stage aggregation.

    Merging sketches per bucket first keeps the final task from receiving one sketch per scan task.
    """
    return df.withColumn("_lane", F.spark_partition_id() % _NUM_MERGE_BUCKETS).groupBy(
        "_lane"
    )


def aggregate_sketches(
    df: DataFrame, hash_cols: Mapping[str, Column], sum_cols: Mapping[str, Column]
) -> DataFrame:
    """Return a single row with an HLL sketch for each of ``hash_cols`` and a sum for each of ``sum_cols``."""
    # Sketch aggregation does not use codegen, so compute its inputs in a separate projection.
    inputs = df.select(
        [
            value.cast("bigint").alias(name)
            for name, value in {**hash_cols, **sum_cols}.items()
        ]
    )
    partials = group_by_merge_bucket(inputs).agg(
        *[F.hll_sketch_agg(name, HLL_BITS).alias(name) for name in hash_cols],
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    return partials.agg(
        *[F.hll_union_agg(name, True).alias(name) for name in hash_cols],
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols],
    )
