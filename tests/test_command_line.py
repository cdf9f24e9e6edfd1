"""End-to-end CLI tests, from CSV files on disk to the persisted star schema. All records are synthetic."""

import json
import re
import uuid
from pathlib import Path

import pytest

from starload.__main__ import STEPS, discover_jobs, main
from starload.streaming.loads import load_star, watch_into_raw
from starload.warehouse.journal import DeliveryError
from tests.awkward_data import serialize_cells, csv_text, make_log_record
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark):
    """Run each command with a unique prefix to simulate a new process with an empty catalog."""
    return lambda *args: main(["--prefix", f"t{uuid.uuid4().hex}_", *map(str, args)])


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports", tmp_path / "the warehouse"


def write_log_export(path, hosts: dict[int, str]) -> None:
    path.write_text(
        csv_text(
            [
                serialize_cells(make_log_record(offset, host=host), indent=2)
                for offset, host in hosts.items()
            ]
        )
    )


def read_host_keys(spark, warehouse):
    return spark.read.parquet(str(warehouse / "dw" / "fact_kafka_logs")).select(
        "kafka_offset", "host_id"
    )


def test_load_with_different_csv_layout_preserves_unknown_fields(
    spark, run, folders, capsys
):
    exports, warehouse = folders
    metadata, value = serialize_cells(make_log_record(2**33))
    text = csv_text([(value, json.dumps({"site": {"floor no": 3}}), metadata)])
    (exports / "a.csv").write_text(
        text.replace("metadata,value", "payload,headers,kafka", 1)
    )
    run("load", exports / "a.csv", warehouse, "--infer-schema")

    assert str(2**33) in capsys.readouterr().out
    assert {path.name for path in (warehouse / "dw").iterdir()} == {
        *(f"dim_{name}" for name in ("host", "ip", "kafka", "raw_msg", "dhcp")),
        "fact_kafka_logs",
    }
    assert_same_rows(read_host_keys(spark, warehouse), [(2**33, 1)])
    raw = spark.read.parquet(str(warehouse / "raw" / "raw_data"))
    assert_same_rows(raw.select("dhcp_lease_mac_addr", "site.*"), [("aa:01", 3)])


def test_star_schema_is_queryable_by_export_column_names(spark, folders):
    exports, warehouse = folders
    write_log_export(exports / "a.csv", {1: "b", 2: None})
    main(["load", str(exports), str(warehouse), "--export-names", "--null-keys"])
    joined = spark.sql("""
        SELECT f.offset, f.CreateTime = f.timestamp, f.level, f.host_id, k.partition, m.type, r.remoteAddress
        FROM dw.fact_kafka_logs f JOIN dw.dim_kafka k USING (kafka_id) JOIN dw.dim_raw_msg m USING (raw_msg_id)
        JOIN raw.raw_data r ON r.offset = f.offset AND r.rawMessage = m.raw_msg""")
    sender = "10.0.0.2"
    assert_same_rows(
        joined,
        [
            (1, True, 6, 1, 0, "RFC3164", sender),
            (2, True, 6, None, 0, "RFC3164", sender),
        ],
    )


def test_steps_run_as_separate_commands(spark, run, folders):
    exports, warehouse = folders
    write_log_export(exports / "a.csv", {1: "b", 2: "a"})
    for step in STEPS:
        run("step", step, warehouse, "--input", exports)
    assert_same_rows(read_host_keys(spark, warehouse), [(1, 2), (2, 1)])


@pytest.mark.parametrize("command", ["append", "watch"])
def test_overlapping_loads_append_only_new_records(spark, run, folders, command):
    exports, warehouse = folders
    for load_no, hosts in enumerate([{1: "m"}, {1: "m", 2: "a"}], start=1):
        write_log_export(exports / f"{load_no}.csv", hosts)
        run(
            command,
            exports,
            warehouse,
            *(["--load-no", load_no] if command == "append" else []),
        )
    assert_same_rows(read_host_keys(spark, warehouse), [(1, 1), (2, 2)])


def test_steps_accept_load_options_and_match_full_load(spark, run, folders, tmp_path):
    (exports, warehouse), options = folders, [
        "--export-names",
        "--null-keys",
        "--infer-schema",
    ]
    write_log_export(exports / "a.csv", {1: "b", 2: None})
    run("load", exports, tmp_path / "at once", *options)
    for step in STEPS:
        run("step", step, warehouse, "--input", exports, *options)
    for table in [path.relative_to(warehouse) for path in warehouse.glob("*/*")]:
        actual, expected = (
            spark.read.parquet(str(root / table))
            for root in (warehouse, tmp_path / "at once")
        )
        assert actual.dtypes == expected.dtypes and actual.exceptAll(expected).isEmpty()
        assert actual.count() == expected.count() > 0


def test_watch_after_append_loads_each_record_exactly_once(spark, run, folders):
    (exports, warehouse), options = folders, ["--export-names", "--infer-schema"]

    def write_export(name: str, offset: int, extra: str) -> None:
        records = [
            serialize_cells(make_log_record(offset)),
            serialize_cells(make_log_record(-offset, topic="")),
        ]
        (exports / name).write_text(
            csv_text(
                [(metadata, f"{{{extra}, {value[1:]}") for metadata, value in records]
            )
        )

    write_export("1.csv", 1, '"vlan": 7')
    run("append", exports, warehouse, "--load-no", 1, *options)
    write_export("2.csv", 2, '"vlan": "seven", "new": true')
    with pytest.raises(DeliveryError, match="other records"):
        run("append", exports / "2.csv", warehouse, "--load-no", 1, *options)
    for checkpoint in ("first", "new"):
        run("watch", exports, warehouse, "--checkpoint", checkpoint, *options)

    raw = spark.read.option("mergeSchema", True).parquet(
        str(warehouse / "raw" / "raw_data")
    )
    expected = [(1, 7, None, None), (2, None, "seven", True)] * 2
    assert_same_rows(
        raw.selectExpr("abs(offset)", "vlan", "value_vlan", "new"), expected
    )
    assert spark.read.parquet(str(warehouse / "dw" / "fact_kafka_logs")).count() == 4


@pytest.mark.parametrize(
    "command", [["load"], ["append", "--load-no", 1]], ids=["load", "append"]
)
def test_malformed_records_are_quarantined_and_verify_checks_integrity(
    spark, run, folders, capsys, command
):
    exports, warehouse = folders
    valid = serialize_cells(make_log_record(1))
    mistyped = serialize_cells(make_log_record(2, log_level="high"))
    (exports / "a.csv").write_text(csv_text([valid, mistyped, ("{", valid[1])]))
    run(*command, exports, warehouse, "--quarantine")
    assert_same_rows(read_host_keys(spark, warehouse), [(1, 1)])
    rejects = spark.read.parquet(str(warehouse / "raw" / "rejects")).where(
        "file_path LIKE '%/a.csv'"
    )
    assert_same_rows(
        rejects.select("reason", "metadata_json"),
        [("bad_type", mistyped[0]), ("bad_json", "{")],
    )

    run("verify", warehouse)
    assert (
        "raw.raw_data raw_rows_have_facts: 0 violations in 1" in capsys.readouterr().out
    )
    [fact_file] = (warehouse / "dw" / "fact_kafka_logs").rglob("*.parquet")
    fact_file.with_name("copy.parquet").write_bytes(fact_file.read_bytes())
    with pytest.raises(SystemExit, match="breaks its rules"):
        run("verify", warehouse)


def test_initial_load_can_be_retried_after_interrupted_write(spark, run, folders):
    exports, warehouse = folders
    write_log_export(exports / "a.csv", {1: "a"})
    spark.range(1).write.parquet(
        str(warehouse / "raw" / "raw_data" / ".spark-staging-killed" / "load_no=1")
    )
    run("load", exports, warehouse)
    assert_same_rows(read_host_keys(spark, warehouse), [(1, 1)])


def test_job_command_writes_output(spark, run, awkward_dir, tmp_path):
    run("job", "invalid_address_report", awkward_dir, "--output", tmp_path / "report")
    assert (
        not spark.read.parquet(str(tmp_path / "report"))
        .where("address = 'n/a'")
        .isEmpty()
    )


def test_every_job_is_listed_with_description(run, capsys):
    run("jobs")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs()) and all(descriptions.values())


def test_every_job_is_documented():
    text = (Path(__file__).parent.parent / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(discover_jobs())
