"""Test each job against hand-computed expected results on small synthetic inputs that cover edge cases."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pytest

from starload.analytics import jobs as analytics
from starload.maintenance import jobs as maintenance
from starload.modelling import jobs as modelling
from starload.plans import jobs as plans
from starload.quality import jobs as quality
from starload.streaming import jobs as streaming
from tests import awkward_data
from tests.awkward_data import (
    DAY,
    HOUR,
    MINUTE,
    serialize_cells,
    csv_text,
    lease_message,
    make_log_record,
    write_log,
    write_table,
)
from tests.compare import assert_same_rows

JAN_1, JAN_2, JAN_4 = (date(1970, 1, day) for day in (1, 2, 4))
TEST_MESSAGE = {"message": "a test message"}
DUPLICATE_OF_FIRST = {"kafka_offset": 0}


@dataclass
class Example:
    """A job test case. ``tables`` holds the inputs; ``log`` rows override the default lease from ``make_log_record``."""

    job: Callable
    columns: str
    expected: list[tuple]
    tables: dict[str, list]


def make_example(
    job: Callable, columns: str, *expected: tuple, **tables: list
) -> Example:
    return Example(job, columns, list(expected), tables)


def lease(
    timestamp: int = DAY,
    mac: str = "aa",
    ip: str = "10.0.0.1",
    name: str = "box",
    line: str = "01",
    **overrides,
) -> dict:
    return {
        "message": lease_message(ip, mac, name, line),
        "log_timestamp": timestamp,
        **overrides,
    }


def make_event(event_type: str, text: str, timestamp: int | None = DAY) -> dict:
    return {"message": f'Event "{event_type}": {text}', "log_timestamp": timestamp}


def make_release_event(timestamp: int, mac: str) -> dict:
    return make_event("DHCP_RELEASE", f"10.0.0.1 from {mac}", timestamp)


def make_export_rows(*rows: dict | tuple) -> list[tuple]:
    """Build ``kafka_export`` rows from raw tuples (batch number and two cells) or ``make_log_record`` overrides."""
    return [
        (
            (row_id, *row)
            if isinstance(row, tuple)
            else (
                row_id,
                row.get("batch_no", 1),
                *serialize_cells(make_log_record(row_id, **row)),
            )
        )
        for row_id, row in enumerate(rows)
    ]


PIPELINE_EXAMPLES = [
    make_example(
        plans.build_dim_host,
        "host_id host",
        *[(-1, ""), (1, "B"), (2, "a"), (3, "a ")],
        log=[
            *({"host": host} for host in ("a ", "a", "B", "", None, "a")),
            TEST_MESSAGE,
        ],
    ),
    make_example(
        plans.build_dim_ip,
        "ip_id ip byte1",
        *[
            (-1, "0.0.0.0", 0),
            (1, "9.0.0.0", 9),
            (2, "010.0.0.1", 10),
            (3, "10.0.0.1", 10),
        ],
        log=[
            {"remote_address": address}
            for address in ("010.0.0.1", "9.0.0.0", "0.0.0.0", "1.2.3.4.5", "256.0.0.1")
        ],
    ),
    make_example(
        plans.build_dim_kafka,
        "kafka_id kafka_partition topic",
        *[(-1, 0, ""), (1, 2, "b"), (2, 10, "a")],
        kafka_export=make_export_rows(
            {"kafka_partition": 10},
            {"kafka_partition": 2, "topic": "b"},
            {"kafka_partition": "3"},
        ),
    ),
    make_example(
        plans.build_dim_dhcp,
        "dhcp_id dhcp_lease_client_name",
        *[(-1, ""), (1, "a, b"), (2, "box")],
        log=[
            lease(),
            lease(name="a, b"),
            lease(name=""),
            lease(mac="AA"),
            lease(line=""),
        ],
    ),
    make_example(
        plans.build_fact_logs,
        "kafka_offset host_id raw_msg_id remote_ip_address_id dhcp_lease_ip_address_id dhcp_id",
        *[
            (0, 1, 1, 2, 1, 1),
            (0, 1, 1, 2, 1, 1),
            (2, 1, 1, 2, 1, 2),
            (3, -1, -1, -1, -1, -1),
        ],
        log=[
            {},
            DUPLICATE_OF_FIRST,
            lease(mac="bb"),
            {"message": "", "host": "", "log_type": "", "remote_address": "n/a"},
        ],
    ),
    make_example(
        plans.filter_by_parsed_fields,
        "kafka_offset has_test_marker",
        *[(0, False), (1, True)],
        log=[lease(), lease(name="latest messages"), lease(line=""), {"message": None}],
    ),
    make_example(
        plans.declared_star_for_events,
        "event_id type_key user_key k_key",
        *[(1, 2, 2, 2), (2, 1, 1, 1), (3, -1, -1, -1)],
        events=[
            (1, 10, "b", 0.0, '{"k": 10}'),
            (2, 9, "B", 0.0, '{"k": 9}'),
            (3, None, "", 0.0, '{"k": "9"}'),
        ],
    ),
]

QUALITY_EXAMPLES = [
    make_example(
        quality.schema_drift_by_batch,
        "batch_no field kinds_before kinds_after drift",
        *[(5, "a", "integer", "fraction", "retyped"), (5, "b", "array", "", "removed")],
        (5, "c", "", "string", "added"),
        kafka_export=make_export_rows(
            (1, '{"a": 1, "b": []}', None), (5, '{"a": 1.0, "b": null, "c": "1"}', None)
        ),
    ),
    make_example(
        quality.first_record_schema_loss,
        "cell field sample_usable lost_values",
        *[("metadata", "A", True, 1), ("value", "a", False, 1)],
        export_files=[
            (
                1,
                1,
                "f",
                csv_text(
                    [('{"a": null}', "{"), ('{"a": 1, "A": 1, "n": null}', '{"a": 1}')]
                ),
            )
        ],
    ),
    make_example(
        quality.flatten_inferred_columns,
        "column_name non_null",
        *[("host", 1), ("metadata_x", 2), ("value_X", 0)],
        kafka_export=make_export_rows(
            (1, '{"key": {"host": "h"}, "x": 1}', '{"X": null}'),
            (1, '{"x": []}', '{"host": "v"}'),
        ),
    ),
    make_example(
        quality.quarantine_bad_records,
        "row_id reason",
        *[
            (0, "missing_cell"),
            (1, "bad_json"),
            (2, "bad_type"),
            (3, "bad_type"),
            (4, "no_position"),
        ],
        kafka_export=make_export_rows(
            *[(1, "", "["), (1, "{}", "[]"), (1, "{}", '{"level": {"a": 1, "a": 2}}')],
            *[{"facility": 2**31}, {"topic": ""}, TEST_MESSAGE],
        ),
    ),
    make_example(
        quality.repair_quarantined_records,
        "row_id log_level",
        *[(0, 6), (1, 5)],
        kafka_export=make_export_rows(
            *({"log_level": level} for level in ("6", 5.0, 1.5, "high", 4))
        ),
    ),
    make_example(
        quality.load_reconciliation,
        "rows_in unreadable no_message test_messages repeats loaded",
        (7, 1, 1, 1, 1, 3),
        kafka_export=make_export_rows(
            TEST_MESSAGE,
            DUPLICATE_OF_FIRST,
            DUPLICATE_OF_FIRST,
            (1, "{}", "{"),
            (1, "{", "{}"),
            *[{"topic": ""}] * 2,
        ),
    ),
    make_example(
        quality.position_conflicts,
        "row_id loaded_row_id differing_columns",
        (2, 0, "host"),
        kafka_export=make_export_rows(
            {}, DUPLICATE_OF_FIRST, {**DUPLICATE_OF_FIRST, "host": None}
        ),
    ),
    make_example(
        quality.host_key_conflicts,
        "key_host value_host records first_row_id",
        *[(None, "", 2, 0), ("h", "H", 1, 3)],
        kafka_export=make_export_rows(
            *[
                (1, '{"key": "h"}', '{"host": ""}'),
                (1, "{}", '{"host": ""}'),
                (1, "{}", "{}"),
            ],
            *[
                (1, '{"key": {"host": "h"}}', '{"host": "H"}'),
                (1, "{", '{"host": "x"}'),
            ],
        ),
    ),
    make_example(
        quality.reparse_raw_messages,
        "kafka_offset old_mac old_client_name mac client_name",
        (1, "", "box", "aa:0b", "box"),
        log=[
            {},
            dict.fromkeys(
                ["message", "raw_message"], lease_message("10.0.0.1", "AA:0B")
            ),
            {"raw_message": ""},
        ],
    ),
    make_example(
        quality.lease_parse_coverage,
        "host has_ip has_mac records host_share",
        *[("", True, True, 3, 0.75), ("", True, False, 1, 0.25)],
        log=[
            *[lease(ip="999", host=None)] * 3,
            lease(mac="XX", host=""),
            {"message": "dhcp_lease"},
        ],
    ),
    make_example(
        quality.check_header_priorities,
        "kafka_offset header_facility header_level",
        *[(1, 16, 3), (3, 16, 6)],
        log=[
            *({"raw_message": f"<{priority}>"} for priority in (134, 131, 192)),
            {"raw_message": "<134>", "facility": None},
        ],
    ),
    make_example(
        quality.invalid_address_report,
        "address reason records",
        *[("", "missing", 2), ("1.2.3", "byte_count", 1)],
        *[("1.2..999", "not_digits", 1), ("1.2.3.256", "out_of_range", 1)],
        log=[
            {"remote_address": address}
            for address in (
                None,
                "",
                "1.2.3",
                "1.2..999",
                "1.2.3.256",
                "0.0.0.0",
                "001.0.0.1",
            )
        ],
    ),
    make_example(
        quality.default_key_counts,
        "key_name default_share",
        *[
            ("host_id", 0.5),
            ("kafka_id", 0.0),
            ("raw_msg_id", 0.5),
            ("remote_ip_address_id", 0.0),
        ],
        *[("dhcp_lease_ip_address_id", 0.5), ("dhcp_id", 0.0)],
        log=[{}, lease(ip="0.0.0.0", host=None, log_type=""), TEST_MESSAGE],
    ),
    make_example(
        quality.stored_key_audit,
        "dimension member_id problem keep_id matching_rows",
        *[
            ("host", 1, "invalid", -1, 1),
            ("host", 2, "invalid", -1, 0),
            ("ip", 9, "duplicate", 4, 2),
        ],
        log=[{"host": "", "remote_address": "10.0.0.1"}, {"host": None}],
        stored_hosts=[(1, ""), (2, None)],
        stored_ips=[(9, "10.0.0.1"), (4, "10.0.0.1")],
    ),
    make_example(
        quality.host_spelling_variants,
        "host usual_spelling usual_records",
        *[("H1", "h1", 2), ("h1 ", "h1", 2)],
        log=[{"host": host} for host in ("h1", "h1", "H1", "h1 ", "h2", " ", "")],
    ),
    make_example(
        quality.dimension_growth_by_batch,
        "dimension batch_no new_members members",
        *[("host", 1, 1, 1), ("host", 7, 1, 2), ("ip", 1, 2, 2), ("ip", 7, 0, 2)],
        *[
            (name, *batch_stats)
            for name in ("kafka", "raw_msg", "dhcp")
            for batch_stats in [(1, 1, 1), (7, 0, 1)]
        ],
        log=[{}, {"batch_no": 7, "host": "h2"}],
    ),
    make_example(
        quality.kafka_offset_gaps,
        "first_missing last_missing missing",
        *[(7, 7, 1), (9, 2**40 - 1, 2**40 - 9)],
        log=[
            {"kafka_offset": offset, **TEST_MESSAGE} for offset in (8, 5, 6, 6, 2**40)
        ],
    ),
    make_example(
        quality.kafka_partition_health,
        "kafka_partition records redelivered out_of_order topic_share",
        *[(0, 3, 1, 1, 0.75), (1, 1, 0, 0, 0.25)],
        log=[
            {},
            DUPLICATE_OF_FIRST,
            {"create_time": DAY - 1},
            {},
            {"kafka_partition": 1},
        ],
    ),
]

MAINTENANCE_EXAMPLES = [
    make_example(
        maintenance.merge_dim_host,
        "host_id host origin",
        *[(-1, "odd", "stored"), (-5, "h1", "stored"), (1, "H1", "new")],
        log=[{}, {"host": "H1"}, {"host": ""}],
        stored_hosts=[(-1, "odd"), (-5, "h1")],
    ),
    make_example(
        maintenance.merge_dim_ip,
        "ip_id ip byte4 origin",
        *[
            (-1, "0.0.0.0", 0, "default"),
            (3, "10.0.0.2", 2, "stored"),
            (7, "n/a", None, "stored"),
        ],
        (8, "10.0.0.1", 1, "new"),
        log=[{}],
        stored_ips=[(7, "n/a"), (3, "10.0.0.2")],
    ),
    make_example(
        maintenance.merge_dim_dhcp,
        "dhcp_id origin last_seen",
        *[
            (-1, "default", None),
            (1, "stored", 9),
            (2, "stored", 9),
            (3, "stored", None),
            (4, "new", DAY),
        ],
        log=[
            lease(create_time=9),
            lease(create_time=5),
            lease(mac="bb"),
            lease(name=""),
        ],
        stored_leases=[
            (1, "aa", "box", "01"),
            (2, "aa", "box", "01"),
            (3, "aa", "", "01"),
        ],
    ),
    make_example(
        maintenance.lookup_stored_keys,
        "kafka_offset host_id dhcp_id",
        *[(0, 4, None), (1, 6, 8), (2, None, None)],
        log=[{}, {"host": "", "message": ""}, {"host": None}],
        stored_hosts=[(9, "h1"), (4, "h1"), (6, ""), (7, None)],
        stored_leases=[(8, "", "", "")],
    ),
    make_example(
        maintenance.rekey_unmatched_facts,
        "kafka_offset host_id remote_ip_address_id dhcp_lease_ip_address_id keys_repaired",
        (0, 1, 5, 6, 2),
        log=[{}, DUPLICATE_OF_FIRST, {"host": "", "message": ""}],
        stored_ips=[(5, "10.0.0.2")],
    ),
    make_example(
        maintenance.merge_duplicate_members,
        "fact_id host_id",
        *[(0, 4), (1, 4), (2, -1), (3, 77), (4, None)],
        stored_hosts=[(9, "h1"), (4, "h1"), (6, "")],
        stored_facts=[
            (fact_id, DAY, host_id, -1, -1, -1)
            for fact_id, host_id in enumerate([9, 4, 6, 77, None])
        ],
    ),
    make_example(
        maintenance.expire_old_facts,
        "raw_msg_id raw_msg facts",
        *[(-1, "", 0), (2, "b", 1), (3, "c", 1)],
        log=[
            {"raw_message": text, "create_time": ts}
            for text, ts in zip("abbc", [DAY - 1, 0, DAY, 15 * DAY])
        ],
    ),
    make_example(
        maintenance.upsert_current_leases,
        "mac client_name first_seen last_seen leases",
        ("aa", "", 1, 5, 3),
        log=[
            lease(5, name="tied"),
            lease(5, name=""),
            lease(1, name="late", batch_no=2),
        ],
    ),
]

MODELLING_EXAMPLES = [
    make_example(
        modelling.build_dim_date,
        "date_id iso_week weekday created_facts logged_facts",
        *[(-1, None, None, 0, 2), (19700102, 1, 5, 3, 0), (19700104, 1, 7, 0, 1)],
        log=[{"log_timestamp": ts} for ts in (-1, None, 4 * DAY - 1)],
    ),
    make_example(
        modelling.build_dim_priority,
        "priority_id level_name fact_rows",
        *[(-1, "", 2), (134, "info", 1), (184, "emergency", 1)],
        log=[
            {},
            {"facility": 23, "log_level": 0},
            {"facility": 24},
            {"log_level": None},
        ],
    ),
    make_example(
        modelling.auto_dimensions,
        "column_name member_id member_value fact_rows",
        *[("severity", -1, "", 0), ("severity", 1, "10", 1), ("severity", 2, "9", 1)],
        log=[
            {"severity": "9", "app_name": ""},
            {"severity": "10"},
            {"cef_name": "x", **TEST_MESSAGE},
        ],
    ),
    make_example(
        modelling.client_version_history,
        "version_no client_name valid_from valid_to is_current",
        *[(1, "b", 1, 3, False), (2, "a", 3, 5, False), (3, "b", 5, None, True)],
        log=[
            lease(ts, name=name)
            for ts, name in [(5, "b"), (1, "a"), (1, "b"), (2, "b"), (3, "a"), (4, "")]
        ],
    ),
    make_example(
        modelling.split_by_message_kind,
        "kind ip mac user_name port",
        *[
            ("DHCP_RELEASE", "x", "Y", None, None),
            ("LOGIN_FAILED", None, None, "al", None),
            ("OTHER", *[None] * 4),
        ],
        log=[
            make_event("DHCP_RELEASE", "x from Y"),
            make_event("LOGIN_FAILED", "user al port 1"),
            make_event("NEW", "port 1"),
        ],
    ),
    make_example(
        modelling.link_outage_star,
        "port_id down_at up_at duration_ms down_messages",
        *[(2, 1, 3, 2, 2), (2, 9, None, None, 1)],
        log=[
            *[
                make_event("LINK_UP", "port a"),
                make_event("LINK_UP", "port p", 3),
                make_event("LINK_UP", "port p", 4),
            ],
            *[make_event("LINK_DOWN", "port p", ts) for ts in (1, 3, 9, None)],
        ],
    ),
]

ANALYTICS_EXAMPLES = [
    make_example(
        analytics.subnet_lease_rollup,
        "prefix_len byte3 leases addresses clients",
        *[
            (24, 0, 2, 1, 2),
            (24, 1, 1, 1, 1),
            (16, None, 3, 2, 2),
            (8, None, 3, 2, 2),
            (0, None, 3, 2, 2),
        ],
        log=[lease(), lease(mac="bb", ip="010.0.0.1"), lease(ip="10.0.1.1")],
    ),
    make_example(
        analytics.subnet_daily_usage,
        "subnet_id leases addresses utilisation",
        *[(2, 2, 1, 0.25), (None, 1, 1, None)],
        log=[lease(), lease(ip="010.0.0.1"), lease(ip="11.0.0.1")],
        subnets=[
            (1, "10.0.0.0", 8, "a"),
            (3, "10.0.0.0", 30, "b"),
            (2, "10.0.0.3", 30, "c"),
            (4, "11.0.0.1", 33, "d"),
        ],
    ),
    make_example(
        analytics.address_pool_snapshots,
        "network snapshot_at addresses",
        *[("10.0.0.0", hour * HOUR, 1) for hour in range(3)],
        log=[lease(0), make_release_event(1, "bb"), make_release_event(3 * HOUR, "aa")],
    ),
    make_example(
        analytics.address_holding_periods,
        "period_no mac held_from held_to last_lease_at leases",
        *[(1, "aa", 1, 2, 2, 2), (2, "bb", 2, 3, 2, 1), (3, "aa", 3, None, 3, 1)],
        log=[lease(3), lease(2, "bb"), lease(2), lease(1)],
    ),
    make_example(
        analytics.address_conflicts,
        "mac_a mac_b lease_pairs first_at min_gap_ms",
        ("aa", "bb", 2, 0, 9 * MINUTE),
        log=[
            lease(0, "bb"),
            lease(MINUTE, "bb"),
            lease(10 * MINUTE),
            lease(20 * MINUTE + 1, "cc"),
        ],
    ),
    make_example(
        analytics.attribute_failed_logins,
        "log_timestamp mac leased_at",
        *[(4, None, None), (5, "bb", 5), (None, None, None)],
        log=[
            lease(5, "bb"),
            lease(5),
            *[
                make_event("LOGIN_FAILED", "user al from 10.0.0.1", ts)
                for ts in (4, 5, None)
            ],
        ],
    ),
    make_example(
        analytics.top_clients_per_host,
        "place mac leases host_share",
        *[
            (1, "f", 3, 0.375),
            *[(rank, mac, 1, 0.125) for rank, mac in enumerate("abcd", start=2)],
        ],
        log=[lease(mac=mac) for mac in "fffedcba"],
    ),
    make_example(
        analytics.daily_client_turnover,
        "log_date new_clients staying_clients returning_clients last_seen_clients",
        *[(JAN_1, 1, 0, 0, 0), (JAN_2, 1, 1, 0, 1), (JAN_4, 0, 0, 1, 1)],
        log=[lease(DAY - 1), lease(DAY), lease(DAY, "bb"), lease(3 * DAY)],
    ),
    make_example(
        analytics.client_circuit_groups,
        "mac group_mac group_clients group_lines",
        *[("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("1", "1", 1, 1)],
        log=[
            *[
                lease(mac=mac, line=line)
                for mac, line in ("c1", "b1", "b2", "a2", "1a")
            ],
            lease(mac="d", name=""),
        ],
    ),
    make_example(
        analytics.host_level_day_cube,
        "rolled_up host log_level facts clients",
        *[
            (grouping_id, None if grouping_id & 2 else "", None, 2, 1)
            for grouping_id in range(8)
        ],
        log=[
            {"host": None, "log_level": None},
            {"host": "", "log_level": None, "message": ""},
        ],
    ),
    make_example(
        analytics.host_silences,
        "silent_from silent_ms ongoing",
        *[(6 * HOUR, 7 * HOUR, False), (13 * HOUR, 11 * HOUR, True)],
        log=[
            *({"create_time": hour * HOUR, **TEST_MESSAGE} for hour in (0, 6, 13)),
            {"host": None},
        ],
    ),
    make_example(
        analytics.host_volume_anomalies,
        "host events mean_events std_events z_score",
        ("h1", 13, 0.5, 2.5, 5.0),
        log=[
            *[{"create_time": 0}] * 13,
            *[{"host": "h2", "create_time": 25 * HOUR}] * 2,
        ],
    ),
    make_example(
        analytics.message_templates,
        "template events hosts",
        *[("port\t<*>  up", 2, 1), ("", 1, 1)],
        log=[
            {"message": "port\tge-0/1,  up"},
            {"message": "port\t7  up", "host": ""},
            {"message": ""},
        ],
    ),
    make_example(
        streaming.stream_unknown_clients,
        "mac batch_no create_time",
        ("bb", 1, 5),
        log=[
            lease(),
            *[
                lease(mac="bb", create_time=ts, batch_no=batch_no)
                for batch_no, ts in [(1, 9), (1, 5), (2, 1)]
            ],
        ],
        stored_leases=[(1, "aa", "", ""), (2, None, "", "")],
    ),
]

EXAMPLES = {
    case.job.__name__: case
    for case in [
        *PIPELINE_EXAMPLES,
        *QUALITY_EXAMPLES,
        *MAINTENANCE_EXAMPLES,
        *MODELLING_EXAMPLES,
        *ANALYTICS_EXAMPLES,
    ]
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool, since running them serially would leave most cores idle."""
    schemas = {name: table.schema for name, table in awkward_data.tables().items()}

    def run_example(case: Example, input_dir) -> None:
        for name, schema in schemas.items():
            write_table(
                input_dir,
                name,
                [dict(zip(schema.names, row)) for row in case.tables.get(name, [])],
                schema,
            )
        data_dir = write_log(input_dir, case.tables.get("log", []))
        assert_same_rows(
            case.job(spark, data_dir).select(case.columns.split()), case.expected
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        name: pool.submit(run_example, EXAMPLES[name], tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()
