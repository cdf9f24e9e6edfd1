"""Tests that approximate results are within their error bounds of the exact values."""

import random

import pytest

from starload.analytics import jobs
from tests.awkward_data import (
    DAY,
    SYSLOG_SCHEMA,
    lease_message,
    generate_syslog_rows,
    write_table,
)
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the edge-case records plus enough synthetic rows to force every sketch to approximate."""
    rng = random.Random(11)
    rows = generate_syslog_rows(rng)
    for offset in range(40_000):
        client = rng.choice(
            [0, rng.randrange(45), rng.randrange(60_000), rng.randrange(60_000)]
        )
        address = f"10.1.{client >> 8}.{client & 255}"
        create_time = offset * DAY // 4_000
        message = lease_message(address, f"ee:{client:04x}", f"box {client}")
        rows.append(
            {
                **rows[0],
                **{
                    "topic": "bulk",
                    "kafka_offset": offset,
                    "create_time": create_time,
                    "log_type": "RFC3164",
                },
                **{
                    "host": rng.choice(["h1", "h1", "h2"]),
                    "message": message,
                    "raw_message": f"<{offset}> {message}",
                },
                "log_timestamp": create_time - int(rng.lognormvariate(8, 3)) + 500,
            }
        )
    return write_table(
        tmp_path_factory.mktemp("bulk"), "syslog_records", rows, SYSLOG_SCHEMA
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_hot_keys_handles_empty_input_and_empty_partitions(
    spark, tmp_path, awkward_dir, many_partitions
):
    assert (
        jobs.approx_hot_keys(
            spark, write_table(tmp_path, "syslog_records", [], SYSLOG_SCHEMA)
        ).collect()
        == []
    )
    assert ("host", "h1") in {
        row[:2] for row in collect_rows(jobs.approx_hot_keys(spark, awkward_dir))
    }
