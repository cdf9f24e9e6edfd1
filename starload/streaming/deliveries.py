"""Deduplicate streaming records and route late events to a separate table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.epochs import HOUR_MS, to_epoch_day
from starload.operators.columns import distinct_values, create_small_df
from starload.operators.positions import POSITION, filter_new_records
from starload.plans.transform import kept
from starload.session import run_concurrently
from starload.streaming.running import for_each_batch
from starload.warehouse.catalog import Table, Warehouse, rebalance_for_write
from starload.warehouse.narrowing import read_matching

DAY = "day"

FIRST_DELIVERIES = "raw.first_deliveries"
LATE_EVENTS = "raw.late_events"
ON_TIME_EVENTS = "raw.on_time_events"
BATCH_HIGH_WATERMARKS = "raw.batch_highs"


def daily_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return a table partitioned by epoch day."""
    return warehouse.table(table_name, {DAY: "bigint"})


def with_day(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(DAY, to_epoch_day(time_column))


def append_first_deliveries(table: Table, df: DataFrame) -> list[int]:
    """Append the records not yet in a ``daily_table`` and return the distinct days in ``df``.

    A redelivery is a duplicate with the same day as its original, so only those day partitions
    are read. The append is idempotent.
    """
    existing_df = read_matching(table.create(df.schema), df, POSITION)
    days = distinct_values(df, DAY)
    if days:
        table.append(
            rebalance_for_write(
                filter_new_records(df.dropDuplicates(POSITION), existing_df, DAY, days),
                DAY,
            )
        )
    return days


def drop_redeliveries(
    records_df: DataFrame,
    warehouse: Warehouse,
    table_name: str = FIRST_DELIVERIES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first delivery of each Kafka position to ``table_name``, partitioned by the day of ``create_time``."""

    def append_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        append_first_deliveries(daily_table(warehouse, table_name), batch_df)

    dated_df = with_day(records_df, "create_time")
    daily_table(warehouse, table_name).create(dated_df.schema)
    return for_each_batch(dated_df, warehouse, table_name, append_batch, every)


def divert_late_events(
    records_df: DataFrame,
    warehouse: Warehouse,
    allowed_lateness_ms: int = HOUR_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each event to ``raw.on_time_events`` or to ``raw.late_events``.

    An event is late if its device timestamp is more than ``allowed_lateness_ms`` behind the watermark,
    the maximum ``create_time`` of all preceding batches; ``behind_ms`` records the lag. The watermark
    is persisted in a table and is independent of micro-batch boundaries.
    """

    def route_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        lag_ms = F.try_subtract(
            _batch_watermark(_advance_high_watermarks(warehouse, batch_df)),
            "log_timestamp",
        )
        events_df = with_day(kept(batch_df), "create_time").withColumn(
            "behind_ms", lag_ms
        )
        is_late = F.coalesce(F.col("behind_ms") > allowed_lateness_ms, F.lit(False))
        events_by_table = {
            LATE_EVENTS: events_df.where(is_late),
            ON_TIME_EVENTS: events_df.where(~is_late),
        }

        def append_events(table_name: str) -> None:
            append_first_deliveries(
                daily_table(warehouse, table_name), events_by_table[table_name]
            )

        run_concurrently(warehouse.spark, append_events, events_by_table)

    schema = (
        with_day(records_df, "create_time")
        .withColumn("behind_ms", F.lit(None).cast("bigint"))
        .schema
    )
    for table_name in (LATE_EVENTS, ON_TIME_EVENTS):
        daily_table(warehouse, table_name).create(schema)
    return for_each_batch(records_df, warehouse, LATE_EVENTS, route_batch, every)


def _advance_high_watermarks(
    warehouse: Warehouse, batch_df: DataFrame
) -> dict[int, int]:
    """Update and return the maximum ``create_time`` per batch, merging batches before this micro-batch into one entry.

    This state is enough to replay this micro-batch or process any later one. Writes alternate between two ``slot``
    partitions, so the table stays bounded and a failed write leaves the other partition intact.
    """
    table = warehouse.table(BATCH_HIGH_WATERMARKS, {"slot": "int"})
    schema = "batch_no int, high bigint, version bigint, slot int"
    incoming_watermarks = batch_df.groupBy("batch_no").max("create_time").collect()
    state_rows = table.read().collect() if table.exists() else []
    version = max((row.version for row in state_rows), default=0)
    stored_watermarks = [
        (row.batch_no, row.high) for row in state_rows if row.version == version
    ]

    min_batch_no = min((row.batch_no for row in incoming_watermarks), default=None)
    earlier_batches = [
        batch_no
        for batch_no, _ in stored_watermarks
        if min_batch_no is not None and batch_no < min_batch_no
    ]
    high_watermarks: dict[int, int] = {}
    for batch_no, max_create_time in [*stored_watermarks, *incoming_watermarks]:
        batch_no = max(earlier_batches) if batch_no in earlier_batches else batch_no
        high_watermarks[batch_no] = max(
            max_create_time, high_watermarks.get(batch_no, max_create_time)
        )
    new_state_rows = [
        (*entry, version + 1, version % 2) for entry in high_watermarks.items()
    ]
    table.replace_partitions(create_small_df(warehouse.spark, new_state_rows, schema))
    return high_watermarks


def _batch_watermark(high_watermarks: dict[int, int]) -> Column:
    """Return the watermark for a row's ``batch_no``: the maximum ``create_time`` of all preceding batches."""
    map_entries, watermark = [], None
    for batch_no, max_create_time in sorted(high_watermarks.items()):
        map_entries.append(f"{batch_no}, {'NULL' if watermark is None else watermark}")
        watermark = (
            max_create_time if watermark is None else max(watermark, max_create_time)
        )
    return F.try_element_at(
        F.expr(f"CAST(map({', '.join(map_entries)}) AS map<int, bigint>)"), "batch_no"
    )
