"""Tests for physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.analytics import jobs as analytics
from starload.maintenance import jobs as maintenance
from starload.plans import jobs as plans
from starload.plans.extract import MAIN_COLUMNS, decode_records
from starload.plans.log_star import (
    DHCP_LOOKUP,
    HOST_LOOKUP,
    LEASE_IP_LOOKUP,
    RAW_MSG_LOOKUP,
    HOST,
    RAW_MSG,
)
from starload.plans.transform import transform
from starload.quality import jobs as quality
from starload.sources.datasets import kafka_export
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.facts import join_on_key, look_up_keys
from starload.warehouse.narrowing import read_matching

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        with settings(
            {
                "spark.sql.maxMetadataStringLength": "10000",
                "spark.sql.debug.maxToStringFields": "1000",
            }
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_transform_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(plans.transform_log_records(spark, awkward_dir))
    assert "Exchange" not in plan and "app_name" not in plan
    assert re.search(
        r"PushedFilters: \[.*Not\(StringContains\(message,test message\)\)", plan
    )


def test_json_columns_are_parsed_once_without_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(
        transform(decode_records(kafka_export(spark, awkward_dir), MAIN_COLUMNS))
    )
    assert (
        plan.count("StructField(rawMessage")
        == plan.count("StructField(CreateTime")
        == 1
    )
    assert "appName" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.address_holding_periods,
        analytics.attribute_failed_logins,
        analytics.subnet_daily_usage,
        maintenance.lookup_stored_keys,
        quality.kafka_offset_gaps,
        quality.stored_key_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_single_partition_and_cartesian_product(
    spark, awkward_dir, settings, plan_of, job
):
    with settings(NO_BROADCAST_CONF):
        assert not re.search(
            "SinglePartition|CartesianProduct|NestedLoop",
            plan_of(job(spark, awkward_dir)),
        )


def test_position_conflicts_avoids_broadcast_despite_high_threshold(
    spark, awkward_dir, settings, plan_of
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        conflicts_df = quality.position_conflicts(spark, awkward_dir)
        conflicts_df.collect()
        assert "Broadcast" not in plan_of(conflicts_df)


def test_lookups_use_skew_joins_and_do_not_shuffle_long_text(
    spark, warehouse, settings, plan_of
):
    value = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.concat(F.lit("v"), (F.col("id") % 500).cast("string"))
    )
    skewed_df = spark.range(20_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
        value.alias("host"),
        value.alias("raw_message"),
        F.lit("CEF").alias("log_type"),
    )
    members = {
        dimension.name: DimensionTable(warehouse, dimension)
        .create()
        .add_members(skewed_df, [lookup])
        .stored()
        for dimension, lookup in [(HOST, HOST_LOOKUP), (RAW_MSG, RAW_MSG_LOOKUP)]
    }
    # Scale the AQE thresholds for splitting skewed partitions down to the test data size.
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings({**NO_BROADCAST_CONF, **skew_conf}):
        df = look_up_keys(skewed_df, [HOST_LOOKUP, RAW_MSG_LOOKUP], members).select(
            "payload", "host_id", "raw_msg_id"
        )
        assert len(df.collect()) == 20_000
        assert plan_of(df).count("Join(skew=true)") == 2
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(df, "formatted"))
    assert shuffle_inputs and not any(
        re.search("raw_message#|raw_msg#", columns) for columns in shuffle_inputs
    )


def test_small_load_uses_broadcast_semi_join_and_partition_pruning(
    spark, warehouse, monkeypatch, plan_of
):
    monkeypatch.setattr("starload.warehouse.narrowing.LARGE_BYTES", 0)
    table = warehouse.table("raw.numbers", {"day": "bigint"})
    table.append(spark.range(100).withColumn("day", F.col("id") % 2))
    matched_df = read_matching(
        table, spark.range(4).select(F.col("id").cast("int")), ["id"]
    ).where("day = 1")
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi(?s:.*)PartitionFilters: \[.*day#\w+ = 1",
        plan_of(matched_df),
    )
    assert sorted(row.id for row in matched_df.collect()) == [1, 3]


def test_large_load_does_not_shuffle_stored_messages(
    spark, warehouse, settings, monkeypatch, plan_of
):
    monkeypatch.setattr("starload.warehouse.dimensions.INDEX_BUCKETS", 4)
    source_df = spark.range(100).selectExpr(
        "string(id) AS raw_message", "'CEF' AS log_type"
    )
    message_dim = (
        DimensionTable(warehouse, RAW_MSG)
        .create()
        .add_members(source_df, [RAW_MSG_LOOKUP])
    )
    with settings(NO_BROADCAST_CONF):
        matched_df = message_dim.indexed(
            message_dim.stored().where("raw_msg_id > 90").checkpoint(), last_load=1
        )
        plan_parts = plan_of(matched_df).partition("dim_raw_msg_index")
        assert "Exchange" not in plan_parts[0] and "Bucketed: true" in plan_parts[2]
        assert matched_df.count() == 10


@pytest.mark.parametrize(
    "lookup", [LEASE_IP_LOOKUP, DHCP_LOOKUP], ids=lambda lookup: lookup.key
)
def test_blank_values_and_default_keys_do_not_cause_skew_without_aqe(
    spark, settings, lookup
):
    dimension = lookup.dimension
    blank_columns = dict.fromkeys(lookup.sources, F.lit(""))
    members_df = (
        spark.range(7, 8)
        .toDF(dimension.key)
        .withColumns(dict.fromkeys(dimension.columns, F.lit("")))
    )
    with settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        keyed_df = look_up_keys(
            spark.range(8000).withColumns(blank_columns),
            [lookup],
            {dimension.name: members_df},
        )
        default_df = spark.sql(f"SELECT -1 AS key, 7 AS {lookup.key}")
        for joined_df in (
            keyed_df,
            join_on_key(
                spark.range(8000).withColumn("key", F.lit(-1)), default_df, "key"
            ),
        ):
            partition_counts = (
                joined_df.groupBy(F.spark_partition_id(), lookup.key).count().collect()
            )
            assert {row[1] for row in partition_counts} == {7} and sum(
                row[2] for row in partition_counts
            ) == 8000
            assert max(row[2] for row in partition_counts) < 1600
