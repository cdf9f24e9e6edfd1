"""Tests that every job expressible in SQL returns exactly the result of its reference query."""

import pytest
from starload.analytics import jobs as analytics
from starload.maintenance import jobs as maintenance
from starload.modelling import jobs as modelling
from starload.plans import jobs as plans
from starload.quality import jobs as quality
from starload.quality import sql as quality_sql
from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql

# Other test modules check these jobs against exact values or by their accuracy.
TESTED_ELSEWHERE = {
    plans.extract_with_inferred_schema,
    maintenance.compact_small_files,
    modelling.stateless_member_keys,
    modelling.suggest_star_model,
    analytics.cluster_clients,
    analytics.learn_message_patterns,
    analytics.predict_log_level,
    analytics.approx_dimension_sizes,
    analytics.approx_weekly_clients,
    analytics.approx_delivery_lag,
    analytics.approx_hot_keys,
}

# Simulate query plans for large inputs: multiple shuffle partitions and no broadcast joins unless hinted.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_drop_empty_columns_matches_sql_on_empty_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, empty=True)
    assert_matches_sql(
        quality.drop_empty_columns(spark, data_dir), data_dir, quality_sql.COLUMN_FILL
    )
