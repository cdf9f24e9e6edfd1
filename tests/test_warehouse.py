"""Tests for load guarantees: idempotency, failure recovery, reopening a warehouse and rejecting invalid loads."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from starload.functions.epochs import DAY_MS
from starload.maintenance.consolidation import merge_star_schemas
from starload.maintenance.duplicates import merge_faulty_members
from starload.maintenance.evolution import EvolvingTable
from starload.maintenance.facts import delete_unused_members, expire_facts
from starload.maintenance.jobs import compact_small_files
from starload.maintenance.members import with_last_seen, upsert_last_seen
from starload.plans.log_star import HOST_LOOKUP, RAW_MSG_LOOKUP, HOST, RAW_MSG
from starload.warehouse.audit import audit_star
from starload.warehouse.catalog import Table, create_scratch_warehouse
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.facts import StarIntegrityError
from starload.warehouse.loader import AlreadyLoadedError, StarLoader
from starload.warehouse.model import Star
from starload.warehouse.updates import compact, partition_sizes
from tests.compare import assert_same_rows

STAR_SCHEMA = Star(
    "raw.records",
    "dw.facts",
    ("kafka_offset", "create_time", HOST_LOOKUP),
    time="create_time",
)
SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, create_time bigint, host string"


def records(spark, hosts: dict[int, str | None]):
    """Build one record per offset, with create_time set to that many days after the epoch."""
    return spark.createDataFrame(
        [("a", 0, offset, offset * DAY_MS, host) for offset, host in hosts.items()],
        SCHEMA,
    )


def read_host_keys(loader: StarLoader):
    return loader.facts().select("kafka_offset", "host_id")


def reopen_warehouse(warehouse):
    """Reopen the same directories under a new database prefix to simulate a session with an empty catalog."""
    return replace(warehouse, prefix=f"{warehouse.prefix}again_").create_databases()


def test_load_steps_run_independently_and_are_idempotent(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.create_dimension_tables()
    loader.load(
        records(spark, {1: "b", 2: "a", 3: "", 4: None}),
        create_databases=False,
        create_dimension_tables=False,
    )

    loader = StarLoader(reopen_warehouse(warehouse), STAR_SCHEMA)
    loader.create_dimension_tables()
    loader.fill_dimensions()
    loader.fill_facts()
    assert_same_rows(
        loader.dimension_table(HOST).members(), [(-1, ""), (1, "a"), (2, "b")]
    )
    assert_same_rows(read_host_keys(loader), [(1, 2), (2, 1), (3, -1), (4, -1)])


def test_load_does_not_overwrite_raw_rows(spark, warehouse):
    StarLoader(warehouse, STAR_SCHEMA).write_first_raw(records(spark, {1: "a"}))
    loader = StarLoader(reopen_warehouse(warehouse), STAR_SCHEMA)
    with pytest.raises(AlreadyLoadedError):
        loader.load(records(spark, {2: "b"}))
    assert_same_rows(loader.raw().select("host"), [("a",)])


def test_load_skips_database_creation_when_disabled(spark):
    loader = StarLoader(
        create_scratch_warehouse(spark, create_databases=False), STAR_SCHEMA
    )
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND"):
        loader.load(records(spark, {1: "a"}), create_databases=False)


def test_existing_database_at_different_location_is_rejected(warehouse, tmp_path):
    with pytest.raises(ValueError, match="already exists at"):
        replace(warehouse, path=str(tmp_path)).create_databases()


def test_unmatched_lookup_keys_can_be_left_null(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA, unmatched=None)
    loader.load(records(spark, {1: "a", 2: None}))
    assert_same_rows(read_host_keys(loader), [(1, 1), (2, None)])


def test_flat_view_fails_on_duplicate_surrogate_key(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.load(records(spark, {1: "a"}))
    host_dim = loader.dimension_table(HOST)
    host_dim.table.append(
        host_dim.stored().where("host_id = 1").withColumn("host", F.lit("intruder"))
    )
    with pytest.raises(StarIntegrityError):
        loader.flat_view()


def test_flat_view_fails_on_orphaned_foreign_key(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.load(records(spark, {1: "a"}))
    loader.fact_table.append(loader.fact_table.read().withColumn("host_id", F.lit(99)))
    with pytest.raises(SparkRuntimeException, match="host_id = 99 has no member"):
        loader.flat_view().count()


def test_imported_members_keep_keys_and_lookup_uses_lowest_key(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.dimension_table(HOST).create(
        adopt=spark.createDataFrame([(9, "a"), (4, "a")], "host_id int, host string")
    )
    loader.load(records(spark, {1: "a", 2: "b"}))
    assert_same_rows(read_host_keys(loader), [(1, 4), (2, 10)])


def test_composite_keys_with_same_concatenation_do_not_collide(spark, warehouse):
    table = DimensionTable(warehouse, RAW_MSG).create()
    for rows in [[("ab", "c")], [("ab", "c"), ("a", "bc"), ("a", "bc")]]:
        table.add_members(
            spark.createDataFrame(rows, "raw_message string, log_type string"),
            [RAW_MSG_LOOKUP],
        )
    assert_same_rows(table.members(), [(-1, "", ""), (1, "ab", "c"), (2, "a", "bc")])


def test_deleted_surrogate_keys_are_not_reused(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.load(records(spark, {1: "a"}))
    loader.dimension_table(HOST).add_members(
        records(spark, {2: "unused"}), [HOST_LOOKUP]
    )
    delete_unused_members(loader, HOST)
    host_dim = DimensionTable(reopen_warehouse(warehouse), HOST).add_members(
        records(spark, {3: "b"}), [HOST_LOOKUP]
    )
    assert_same_rows(host_dim.members(), [(-1, ""), (1, "a"), (3, "b")])


def test_compaction_supports_two_partition_columns_and_skips_compact_partitions(
    spark, warehouse
):
    table = warehouse.table("raw.numbers", {"a": "int", "b": "int"})
    df = spark.sql(
        "VALUES (0, 1, 1), (0, 1, NULL), (0, 2, 1), (0, 2, NULL) AS t(n, a, b)"
    ).coalesce(1)
    table.append(df)
    files_before = set(table.read().inputFiles())
    table.append(df.where("a = 1 AND b = 1 OR a = 2 AND b IS NULL"))
    compact(table)
    assert_same_rows(
        partition_sizes(table).select("records", "files"),
        [(1, 1), (1, 1), (2, 1), (2, 1)],
    )
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_merge_star_schemas_rekeys_facts_idempotently(spark, warehouse):
    target = StarLoader(warehouse, STAR_SCHEMA)
    source = StarLoader(create_scratch_warehouse(spark), STAR_SCHEMA)
    target.load(records(spark, {1: "b", 2: "d"}))
    source.load(records(spark, {2: "d", 3: "B", 4: "a", 5: None}))
    assert merge_star_schemas(target, source) == merge_star_schemas(target, source)
    assert_same_rows(
        read_host_keys(target), [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (5, -1)]
    )
    assert_same_rows(
        target.dimension_table(HOST).members(),
        [(-1, ""), (1, "b"), (2, "d"), (3, "B"), (4, "a")],
    )
    assert_same_rows(read_host_keys(source), [(2, 3), (3, 1), (4, 2), (5, -1)])


def test_expiry_is_durable_and_preserves_keys_and_rows_at_cutoff(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.load(records(spark, {1: "a", 2: "b", 3: "b", 5: "c"}))
    for _ in range(2):
        expire_facts(loader, keep_ms=2 * DAY_MS)
        delete_unused_members(loader, HOST)
    loader = StarLoader(reopen_warehouse(warehouse), STAR_SCHEMA)
    assert_same_rows(read_host_keys(loader), [(3, 2), (5, 3)])
    assert_same_rows(
        loader.dimension_table(HOST).members(), [(-1, ""), (2, "b"), (3, "c")]
    )


def test_append_ignores_staging_files_from_killed_application(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.append(spark.range(1))
    staging_dir = Path(
        table.location.removeprefix("file:"),
        "_temporary",
        "0",
        "task_202401010000_0001_m_000000",
    )
    spark.range(7, 8).write.parquet(str(staging_dir))
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_resolves_columns_by_name(spark, warehouse):
    table = warehouse.table("raw.pairs")
    table.append(spark.sql("SELECT 1 AS a, 2 AS `b c`"))
    table.append(spark.sql("SELECT 4 AS `b c`, 3 AS a"))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.sql("SELECT 5 AS a"))
    assert_same_rows(table.read(), [(1, 2), (3, 4)])


def violations(loader: StarLoader) -> dict[str, int]:
    return {
        row.rule: row.violations
        for row in audit_star(loader).collect()
        if row.violations
    }


def test_audit_detects_corrupt_facts_and_dimensions(spark, warehouse):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    loader.load(records(spark, {1: "a", 2: "b", 3: None, 4: "c"}))
    assert violations(loader) == {}

    # Inject corruption: one incorrect foreign key, one orphaned foreign key and one duplicate fact.
    fact_table = loader.fact_table
    host_dim = loader.dimension_table(HOST)
    fact_table.replace_partitions(
        fact_table.read().replace({1: 2, 3: 99}, subset=["host_id"])
    )
    fact_table.append(fact_table.read().where("kafka_offset = 3"))
    expected_violations = {
        "keys_have_members": 1,
        "facts_have_raw_rows": 3,
        "raw_rows_have_facts": 2,
    }
    assert violations(loader) == expected_violations

    host_dim.table.append(host_dim.stored().where("host_id = 1"))
    host_dim.delete_members(host_dim.stored(), F.col("host_id") == -1)
    expected_violations |= {
        "keys_have_members": 3,
        "one_default": 1,
        "unique_keys": 1,
        "unique_values": 1,
    }
    assert violations(loader) == expected_violations


def test_merging_members_rekeys_facts_and_recovers_from_failure(
    spark, warehouse, failing_writes
):
    loader = StarLoader(warehouse, STAR_SCHEMA)
    host_dim = DimensionTable(warehouse, HOST)
    host_dim.create(
        adopt=spark.createDataFrame(
            [(9, "a"), (4, "a"), (5, ""), (6, None)], "host_id int, host string"
        )
    )
    loader.load(records(spark, {1: "a", 2: "", 3: "b"}))
    # Simulate keys assigned by a legacy tool for the duplicate host and the blank host.
    loader.fact_table.replace_partitions(
        loader.fact_table.read().replace({4: 9, -1: 5}, subset=["host_id"])
    )
    files_before = set(loader.fact_table.read().inputFiles())

    with failing_writes("dw.dim_host"), pytest.raises(OSError):
        merge_faulty_members(warehouse, loader.fact_table, STAR_SCHEMA.lookups)
    merge_faulty_members(warehouse, loader.fact_table, STAR_SCHEMA.lookups)
    assert_same_rows(read_host_keys(loader), [(1, 4), (2, -1), (3, 10)])
    assert_same_rows(host_dim.members(), [(-1, ""), (4, "a"), (10, "b")])
    assert len(files_before & set(loader.fact_table.read().inputFiles())) == 1
    assert violations(loader) == {}


def test_schema_evolution_handles_new_fields_and_type_changes(spark, warehouse):
    json_by_load = {
        1: '{"a": 1, "gone": true}',
        2: '{"a": "one", "A": "other", "b c": {"d": 2}}',
    }
    for load_no in (1, 2, 2):
        warehouse = reopen_warehouse(warehouse)
        json_df = spark.createDataFrame([(json_by_load[load_no],)], "text string")
        EvolvingTable(warehouse, "raw.flat", {"v": "text"}).load(json_df, load_no)
    rows = (
        EvolvingTable(reopen_warehouse(warehouse), "raw.flat", {"v": "text"})
        .read()
        .orderBy("load_no")
        .collect()
    )
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ] == [
        {"load_no": 1, "v_a_bigint": 1, "v_gone_boolean": True},
        {
            "load_no": 2,
            "v_A_string": "other",
            "v_a_string_2": "one",
            "v_b c_string": '{"d":2}',
        },
    ]


def test_upsert_last_seen_is_monotonic_and_preserves_unaffected_files(spark, warehouse):
    host_dim = DimensionTable(warehouse, with_last_seen(HOST)).create()
    upsert_last_seen(host_dim, records(spark, {5: "a"}), HOST_LOOKUP, "create_time")
    files_before = set(host_dim.table.read().inputFiles())
    upsert_last_seen(
        host_dim, records(spark, {2: "a", 3: "b"}), HOST_LOOKUP, "create_time"
    )
    assert_same_rows(
        host_dim.members(), [(-1, "", None), (1, "a", 5 * DAY_MS), (2, "b", 3 * DAY_MS)]
    )
    assert files_before < set(host_dim.table.read().inputFiles())
