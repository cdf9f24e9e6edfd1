"""Order-dependent operators that avoid single-task bottlenecks.

A window shuffles all rows of a key to one task, or the whole table if it has no partition key. These
operators instead range-partition rows into sorted slices of similar size, so a hot key spans many
slices. Each slice is processed independently, then adjusted with aggregates from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.values import all_of, or_zero
from starload.operators.columns import stack
from starload.session import checkpoint

SLICE = "_slice"
SEQUENCE = "_sequence"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_SLICE_MASK = (1 << 33) - 1


def sort_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort into slices for ``with_preceding_aggregates``; the added ``SLICE`` and ``SEQUENCE`` follow ``order``."""
    sliced_df, num_slices = _build_sorted_slices(df, order)
    sliced_df = sliced_df.withMetadata(SLICE, {"slices": num_slices})
    # A window's default hash partitioning could put several slices of a hot key back in the same task.
    return sliced_df.repartitionById(num_slices, SLICE) if num_slices > 1 else sliced_df


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in ``order``, starting at ``after + 1``."""
    sliced_df, num_slices = _build_sorted_slices(df, order)
    slice_sizes = (
        dict(sliced_df.groupBy(SLICE).count().collect()) if num_slices > 1 else {}
    )
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(num_slices - 1)),
        initial=after + 1,
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(SLICE)
    ]
    return sliced_df.withColumn(name, slice_offset + _row_in_slice()).drop(
        SLICE, SEQUENCE
    )


def number_in_one_task(
    df: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number rows like ``number_rows``, but without sampling, shuffling or checkpointing. For small inputs only."""
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id() + after + 1)
    )


def with_preceding_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over each key's preceding rows to ``sort_into_slices`` output, sorted by ``keys`` first.

    ``sums`` start at 0, ``maxima`` start at null, and ``latest`` returns the last non-null value.
    Columns may be added after slicing, but rows must not be removed.
    """
    sums, maxima, latest = sums or {}, maxima or {}, latest or {}
    slice_window = _preceding_rows_window([SLICE, *keys], SEQUENCE)
    partial_df = sliced_df.withColumns(
        {name: or_zero(F.sum(value).over(slice_window)) for name, value in sums.items()}
        | {name: F.max(value).over(slice_window) for name, value in maxima.items()}
        | {
            name: F.last(value, ignorenulls=True).over(slice_window)
            for name, value in latest.items()
        }
    )
    if sliced_df.schema[SLICE].metadata["slices"] == 1:
        return partial_df

    carry = F.col("_carry")
    merged_aggregates = (
        {name: F.col(name) + or_zero(carry[name]) for name in sums}
        | {name: F.greatest(name, carry[name]) for name in maxima}
        | {name: F.coalesce(name, carry[name]["value"]) for name in latest}
    )
    sequenced = {
        name: F.when(v.isNotNull(), F.struct(SEQUENCE, v.alias("value")))
        for name, v in latest.items()
    }
    carries = _compute_slice_carries(sliced_df, keys, sums, {**maxima, **sequenced})
    joined = partial_df.join(
        F.broadcast(carries), _matches_struct(carry, [SLICE, *keys]), "left"
    )
    return joined.withColumns(merged_aggregates).drop("_carry")


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``values`` into one row; time ties are broken by ``values``.

    Returns the keys and values, ``run_no`` (1-based per key), ``first_at``, ``last_at``, ``rows``
    and ``next_at`` (the start of the next run, or null).
    """
    rows = sort_into_slices(
        df.select(*keys, time_col, *values), [*keys, time_col, *values]
    ).withColumn("_values", F.struct(*values))
    rows = with_preceding_aggregates(rows, keys, latest={"previous": F.col("_values")})
    rows = rows.withColumn(
        "starts", (~F.col("_values").eqNullSafe(F.col("previous"))).cast("bigint")
    )
    rows = with_preceding_aggregates(rows, keys, sums={"runs_before": F.col("starts")})

    # Each row contributes to its own run, and a run's first row also closes the previous run.
    current_run = {
        "run_no": F.col("runs_before") + F.col("starts"),
        "run": "_values",
        "own": F.lit(True),
    }
    prev_run = {
        "run_no": F.when(F.col("starts") == 1, F.col("runs_before")),
        "run": "previous",
        "own": F.lit(False),
    }
    run_rows = stack(rows, [current_run, prev_run], keep=[*keys, time_col]).where(
        F.col("run_no") > 0
    )
    time_in_run = F.when(F.col("own"), F.col(time_col))
    return run_rows.groupBy(
        *keys, "run_no", *[F.col("run")[name].alias(name) for name in values]
    ).agg(
        F.min(time_in_run).alias("first_at"),
        F.max(time_in_run).alias("last_at"),
        F.count_if("own").alias("rows"),
        F.max(F.when(~F.col("own"), F.col(time_col))).alias("next_at"),
    )


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    The match is added as the struct column ``name``, containing ``time_col`` and the other non-key right
    columns, or null if there is none. Time ties resolve to the greatest right row. Null keys and times
    never match. Both sides are unioned and sorted together, so no candidate row pairs are generated.
    """
    payload = [column for column in right.columns if column not in (*keys, time_col)]
    candidate = F.struct(time_col, *payload).alias("_offer")
    candidates = (
        right.dropna(subset=[*keys, time_col])
        .distinct()
        .select(*keys, time_col, candidate, F.lit(False).alias("_is_left"))
    )
    combined = candidates.unionByName(
        left.withColumn("_is_left", F.lit(True)), allowMissingColumns=True
    )
    sliced_df = sort_into_slices(combined, [*keys, time_col, "_is_left", "_offer"])
    return (
        with_preceding_aggregates(sliced_df, keys, latest={name: F.col("_offer")})
        .where("_is_left")
        .select(*left.columns, name)
    )


def _build_sorted_slices(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the sorted rows with ``SLICE`` and ``SEQUENCE`` added, and the number of slices.

    Ties are broken by source partition ID, so even identical rows can span several slices. The
    result is checkpointed because the range boundaries are sampled and could change if it were
    recomputed.
    """
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*order, "_source")
    sorted_df = partitioned_df.drop("_source").sortWithinPartitions(*order)
    sliced_df = checkpoint(
        sorted_df.withColumns(
            {SLICE: F.spark_partition_id(), SEQUENCE: F.monotonically_increasing_id()}
        )
    )
    return sliced_df, max(sliced_df.rdd.getNumPartitions(), 1)


def _compute_slice_carries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Return ``_carry`` structs holding a slice ID, a key and that key's aggregates over the preceding slices.

    Only the first key in a slice can have rows in earlier slices. Both the set of first keys and the
    result therefore have at most one row per slice, and all other keys are filtered out during the scan.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    first_keys = sliced_df.where(_row_in_slice() == 0).select(
        F.struct(*keys).alias("_head")
    )
    partials = (
        sliced_df.join(
            F.broadcast(first_keys), _matches_struct(F.col("_head"), keys), "left_semi"
        )
        .groupBy(SLICE, *keys)
        .agg(
            *[
                agg_funcs[name](value).alias(name)
                for name, value in {**sums, **maxima}.items()
            ]
        )
    )
    window = _preceding_rows_window(keys, SLICE)
    totals = {name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()}
    carries = partials.withColumns(
        {**totals, "_earlier": F.count("*").over(window)}
    ).where(F.col("_earlier") > 0)
    return carries.select(F.struct(SLICE, *keys, *totals).alias("_carry"))


def _row_in_slice() -> Column:
    return F.col(SEQUENCE).bitwiseAND(_ROW_IN_SLICE_MASK)


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _matches_struct(struct: Column, names: Sequence[str]) -> Column:
    return all_of(F.col(name).eqNullSafe(struct[name]) for name in names)
