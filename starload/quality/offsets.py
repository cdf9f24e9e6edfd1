"""Completeness and ordering checks for Kafka partitions.

Partitions may be heavily skewed, so neither report sorts a partition's offsets
in a single task. Both pre-aggregate blocks of consecutive offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.epochs import floor_div
from starload.operators.ordered import sort_into_slices, with_preceding_aggregates

PARTITION = ["topic", "kafka_partition"]

_OFFSETS_PER_BLOCK = 1024


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last record."""
    # Pack offsets into 64-bit bitmap words, which deduplicates them before the shuffle.
    offset_mask = _shift_left(1, F.col("kafka_offset").bitwiseAND(63))
    bitmaps_df = records.groupBy(
        *PARTITION, F.shiftright("kafka_offset", 6).alias("word")
    ).agg(F.bit_or(offset_mask).alias("bits"))
    bits = F.col("bits")
    base_offset = F.col("word") * 64

    def get_max_offset(bitmap: Column) -> Column:
        return F.when(bitmap != 0, base_offset + (F.length(F.bin(bitmap)) - 1))

    bitmaps_df = with_preceding_aggregates(
        sort_into_slices(bitmaps_df, [*PARTITION, "word"]),
        PARTITION,
        maxima={"before": get_max_offset(bits)},
    )
    # Skip words that have all bits set and are contiguous with the previous offset: they have no gaps.
    candidates_df = bitmaps_df.where((bits != -1) | (F.col("before") + 1 < base_offset))
    bit_index = F.col("place")
    run_starts_df = candidates_df.withColumn(
        "place", F.explode(F.lit(list(range(64))))
    ).where(
        F.bit_get(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))), bit_index) == 1
    )
    lower_bits = bits.bitwiseAND(F.bitwise_not(_shift_left(-1, bit_index)))
    prev_offset = F.coalesce(get_max_offset(lower_bits), "before")
    run_start = base_offset + bit_index
    return run_starts_df.where(prev_offset + 1 < run_start).select(
        *PARTITION,
        (prev_offset + 1).alias("first_missing"),
        (run_start - 1).alias("last_missing"),
        (run_start - 1 - prev_offset).alias("missing"),
    )


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Compute each partition's offset range, share of its topic, and record, redelivery and out-of-order counts."""
    grouped_by_block = records.groupBy(
        *PARTITION, floor_div("kafka_offset", _OFFSETS_PER_BLOCK).alias("block")
    )
    max_times_df = sort_into_slices(
        grouped_by_block.agg(F.max("create_time").alias("high")), [*PARTITION, "block"]
    )
    max_times_df = with_preceding_aggregates(
        max_times_df, PARTITION, maxima={"high_before": F.col("high")}
    )
    blocks_df = grouped_by_block.agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_set(F.struct("kafka_offset", "create_time"))).alias(
            "records"
        ),
    ).join(
        max_times_df.select(*PARTITION, "block", "high_before"), [*PARTITION, "block"]
    )

    def count_out_of_order(acc: Column, record: Column) -> Column:
        increment = F.when(record["create_time"] < acc["high"], 1).otherwise(0)
        max_time = F.greatest(acc["high"], record["create_time"])
        return F.struct(max_time.alias("high"), (acc["late"] + increment).alias("late"))

    initial_state = F.struct(F.col("high_before").alias("high"), F.lit(0).alias("late"))
    distinct_count = F.size("records")
    health_df = blocks_df.groupBy(*PARTITION).agg(
        F.sum(distinct_count).alias("records"),
        F.sum(F.col("rows") - distinct_count).alias("redelivered"),
        F.min(F.get("records", 0)["kafka_offset"]).alias("min_offset"),
        F.max(F.get("records", distinct_count - 1)["kafka_offset"]).alias("max_offset"),
        F.sum(F.aggregate("records", initial_state, count_out_of_order)["late"]).alias(
            "out_of_order"
        ),
    )
    return health_df.withColumn(
        "topic_share",
        F.col("records") / F.sum("records").over(Window.partitionBy("topic")),
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("bigint"), num_bits.cast("int")
    )
