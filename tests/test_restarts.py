"""Tests that streams and summary tables count each record exactly once, even when a batch is retried."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starload.maintenance.file_register import FileLoader
from starload.maintenance.summaries import CurrentLeases, DailySummary
from starload.sources.datasets import batches, syslog_records
from starload.streaming import deliveries, monitors
from starload.streaming.deliveries import daily_table
from starload.streaming.running import for_each_batch, replay
from starload.warehouse.journal import DeliveryError
from starload.warehouse.layers import LayeredTable
from tests.awkward_data import (
    DAY,
    HOUR,
    MINUTE,
    serialize_cells,
    csv_text,
    lease_message,
    make_log_record,
    write_log,
)
from tests.compare import assert_same_rows


@pytest.fixture
def log(spark, tmp_path):
    return lambda rows: syslog_records(spark, write_log(tmp_path, rows))


@pytest.mark.parametrize(
    "failing_table", [monitors.HOST_EVENTS, monitors.HOURLY_COUNTS]
)
def test_micro_batch_retry_after_post_write_failure_does_not_double_count(
    spark, warehouse, log, tmp_path, failing_writes, failing_table
):
    log_df = log(
        [{"kafka_offset": 1}, {"kafka_offset": 1}, {"kafka_offset": 2, "log_level": 3}]
    )
    stream = spark.readStream.schema(log_df.schema).parquet(str(tmp_path))
    with failing_writes(failing_table, after=True), pytest.raises(
        StreamingQueryException
    ):
        monitors.count_hourly(stream, warehouse)
    monitors.count_hourly(stream, warehouse)
    assert_same_rows(monitors.hourly_counts(warehouse).read(), [("h1", DAY, 2, 1, 2)])


def test_redeliveries_are_deduplicated_across_micro_batches(warehouse, log):
    log_df = log(
        [
            {"kafka_offset": offset, "batch_no": batch_no}
            for batch_no, offset in enumerate([5, 2, 5])
        ]
    )
    replay(
        log_df,
        lambda stream: deliveries.drop_redeliveries(stream.drop("batch_no"), warehouse),
        waves=3,
    )
    assert_same_rows(
        daily_table(warehouse, deliveries.FIRST_DELIVERIES)
        .read()
        .select("kafka_offset"),
        [(2,), (5,)],
    )


def test_late_lease_merges_two_sessions(warehouse, log):
    times = {1: [DAY - 4 * MINUTE, DAY + 6 * MINUTE], 2: [9 * DAY], 3: [DAY + MINUTE]}
    log_df = log(
        [
            {"batch_no": batch_no, "log_timestamp": time}
            for batch_no in times
            for time in times[batch_no]
        ]
    )
    replay(log_df, lambda stream: monitors.track_sessions(stream, warehouse), waves=3)
    assert_same_rows(
        monitors.find_lease_bursts(warehouse),
        [("aa:01", DAY - 4 * MINUTE, DAY + 6 * MINUTE, 3)],
    )


def test_release_matches_late_lease_from_previous_day(warehouse, log):
    release = {
        "message": 'Event "DHCP_RELEASE": 10.0.0.1 from aa:01',
        "log_timestamp": DAY + HOUR,
    }
    log_df = log([release, {"batch_no": 2, "log_timestamp": HOUR}])
    replay(log_df, lambda stream: monitors.pair_releases(stream, warehouse))
    pairs_df = monitors.released_leases(warehouse).read()
    assert_same_rows(pairs_df.select("leased_at", "held_ms"), [(HOUR, DAY)])


def test_micro_batches_run_with_aqe_enabled(warehouse, log):
    aqe_settings = []

    def capture_aqe_setting(batch_df, *_):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    replay(
        log([{}]),
        lambda stream: for_each_batch(
            stream, warehouse, "probe", capture_aqe_setting, every=None
        ),
    )
    assert aqe_settings == ["true"]


def test_daily_summary_rewrites_only_affected_partitions(warehouse, log):
    days = {1: [1, 2], 2: [2, 3]}
    first, second = batches(
        log(
            [
                {"batch_no": n, "log_timestamp": day * DAY}
                for n in days
                for day in days[n]
            ]
        )
    )
    summary = DailySummary(warehouse)
    summary.apply(first[1], 1)
    files_before = set(summary.table.read().inputFiles())
    summary.apply(second[1], 2)
    summary.apply(second[1], 2)

    unchanged_files = files_before & set(summary.table.read().inputFiles())
    assert [Path(path).parent.name for path in unchanged_files] == [
        "log_date=1970-01-02"
    ]
    assert_same_rows(
        summary.read().select("events", "written_by_batch"), [(1, 1), (2, 2), (1, 2)]
    )


@pytest.mark.parametrize("table", [CurrentLeases, DailySummary])
def test_out_of_order_or_reused_batch_number_is_rejected(warehouse, log, table):
    (_, batch4_df), (_, batch5_df) = batches(
        log([{"batch_no": 4, "log_timestamp": 9 * DAY}, {"batch_no": 5}])
    )
    summary = table(warehouse)
    apply_batch = summary.merge if table is CurrentLeases else summary.apply
    apply_batch(batch5_df, 5)
    rows_before = summary.read().collect()
    for batch_no, expected_error in [(4, "must ascend"), (5, "other records")]:
        with pytest.raises(DeliveryError, match=expected_error):
            apply_batch(batch4_df, batch_no)
    assert summary.read().collect() == rows_before


@pytest.mark.parametrize(
    ("monitor", "layers"),
    [
        (monitors.count_hourly, monitors.hourly_counts),
        (monitors.track_sessions, monitors.lease_sessions),
        (monitors.pair_releases, monitors.released_leases),
    ],
)
def test_small_micro_batch_writes_only_changed_rows(warehouse, log, monitor, layers):
    def make_events(client: int, batch_no: int) -> list[dict]:
        messages = (
            lease_message("10.0.0.1", f"aa:0{client}"),
            f'Event "DHCP_RELEASE": 10.0.0.1 from aa:0{client}',
        )
        return [
            {"message": message, "host": f"h{client}", "batch_no": batch_no}
            for message in messages
        ]

    def consume(stream) -> None:
        monitor(stream, warehouse)
        files_per_run.append(set(layers(warehouse).table.read().inputFiles()))

    files_per_run = []
    replay(
        log(
            [
                *make_events(1, 1),
                *make_events(2, 1),
                *make_events(3, 1),
                make_events(2, 2)[0],
            ]
        ),
        consume,
    )
    assert files_per_run[0] < files_per_run[1] and layers(warehouse).read().count() == 3
    assert_same_rows(
        layers(warehouse).table.read().groupBy("layer").count(), [(1, 3), (2, 1)]
    )


def test_layer_compaction_recovers_from_failure_without_double_counting(
    spark, warehouse, failing_writes
):
    totals = LayeredTable(
        warehouse, "dw.totals", lambda df: df.groupBy("id").sum("n").toDF("id", "n"), 3
    )
    update_df = spark.range(2).selectExpr("id", "1L AS n")
    totals.add(update_df)
    with failing_writes("dw.totals", after=True), pytest.raises(OSError):
        totals.compact()
    assert_same_rows(totals.read(), [(0, 1), (1, 1)])
    for _ in range(3):
        totals.add(update_df)
    assert_same_rows(totals.read(), [(0, 4), (1, 4)])
    assert len(totals.table.read().inputFiles()) == 1


def test_high_watermark_persists_across_restarts_with_bounded_state(warehouse, log):
    create_times = [5 * DAY, DAY, DAY, DAY]
    log_df = log(
        [
            {"batch_no": batch_no, "create_time": time}
            for batch_no, time in enumerate(create_times)
        ]
    )
    replay(
        log_df, lambda stream: deliveries.divert_late_events(stream, warehouse), waves=4
    )
    late_df = daily_table(warehouse, deliveries.LATE_EVENTS).read()
    assert_same_rows(
        late_df.select("batch_no", "behind_ms"),
        [(1, 4 * DAY), (2, 4 * DAY), (3, 4 * DAY)],
    )
    assert warehouse.table(deliveries.BATCH_HIGH_WATERMARKS).read().count() == 4


def test_files_load_exactly_once_after_failed_registration(
    warehouse, tmp_path, failing_writes
):
    for name, offsets in {"a.csv": [1, 2], "b copy.csv": [1, 2], "c.csv": [3]}.items():
        (tmp_path / name).write_text(
            csv_text([serialize_cells(make_log_record(offset)) for offset in offsets])
        )
    loader = FileLoader(warehouse)
    with failing_writes("raw.file_register"), pytest.raises(OSError):
        loader.load_folder(tmp_path)
    loader.load_folder(tmp_path)
    assert_same_rows(loader.raw.read().select("kafka_offset"), [(1,), (2,), (3,)])
    register_df = loader.register.read().select("status", "rows_loaded")
    assert_same_rows(register_df, [("loaded", 2), ("duplicate", 0), ("loaded", 1)])


def test_load_folder_runs_in_batches_and_skips_registered_files(warehouse, tmp_path):
    def write_csv(name: str, offset: int) -> None:
        (tmp_path / name).write_text(
            csv_text([serialize_cells(make_log_record(offset))])
        )
        os.utime(tmp_path / name, (0, 0))

    for name, offset in {"a.csv": 1, "b's.csv": 2, "c.csv": 1}.items():
        write_csv(name, offset)
    loader = FileLoader(warehouse, files_per_load=2)
    loader.load_folder(tmp_path)
    # a.csv keeps the same size and mtime, so the change can only be detected by reading it.
    write_csv("a.csv", 7)
    write_csv("c.csv", 33)
    loader.load_folder(tmp_path)
    assert_same_rows(loader.raw.read().select("kafka_offset"), [(1,), (2,), (33,)])
    assert_same_rows(
        loader.register.read().select("status"), [("loaded",)] * 3 + [("duplicate",)]
    )
