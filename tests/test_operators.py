"""Tests for operators that distribute a hot key across tasks, compared with plain Python on heavily skewed input."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starload.functions.epochs import DAY_MS, to_epoch_day
from starload.operators.components import connected_components
from starload.operators.groups import with_group_totals
from starload.operators.ordered import (
    SLICE,
    join_as_of,
    number_rows,
    collapse_runs,
    sort_into_slices,
    with_preceding_aggregates,
)
from starload.operators.sessions import sessionize_by_day, merge_daily_sessions
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, time bigint, value string"


def generate_skewed_rows(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 7 + ["a", "z", ""]
    return [
        (rng.choice(keys), rng.randint(-90, 90), rng.choice("xxxxxy"))
        for _ in range(count)
    ]


def test_rows_are_numbered_by_code_point_without_gaps(spark):
    names = [
        f"{letter}{number}"
        for letter in ["a", "B", " ", "é", "～", "\U0001f600"]
        for number in range(90)
    ]
    numbered = number_rows(
        spark.createDataFrame([(name,) for name in names], "name string"),
        ["name"],
        "no",
        2**40,
    )
    assert_same_rows(
        numbered,
        [
            (name, row_number)
            for row_number, name in enumerate(sorted(names), start=2**40 + 1)
        ],
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(
        spark.createDataFrame([], "name string"), ["name"], "no"
    ).isEmpty()


def test_hot_key_is_split_across_partitions(spark):
    partitioned = sort_into_slices(
        spark.createDataFrame(generate_skewed_rows(1), SCHEMA), ["key", "time"]
    )
    assert max(size for _, size in partitioned.groupBy(SLICE).count().collect()) < 80


def test_runs_merge_across_partitions(spark):
    rows, expected = generate_skewed_rows(2), []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[2])
        ]
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        for run_no, ((value, times), next_start) in enumerate(
            zip(runs, next_starts), start=1
        ):
            expected.append(
                (key, run_no, value, times[0], times[-1], len(times), next_start)
            )
    assert_same_rows(
        collapse_runs(spark.createDataFrame(rows, SCHEMA), ["key"], "time", ["value"]),
        expected,
    )


def test_as_of_join_finds_latest_row_across_partitions(spark):
    null_rows = [(None, 5, "x"), ("hot", None, "x")]
    left = generate_skewed_rows(3) + null_rows
    right = generate_skewed_rows(4, count=9) + null_rows

    def find_latest_match(key, time):
        candidates = [
            (t, v)
            for k, t, v in right
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))

    dfs = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    joined = join_as_of(*dfs, ["key"], "time", "match").select(
        "key", "time", "value", "match.*"
    )
    assert_same_rows(joined, [(*row, *find_latest_match(*row[:2])) for row in left])


def test_group_totals_are_added_to_every_row(spark):
    rows = generate_skewed_rows(5)
    actual = with_group_totals(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        {"sum": F.sum("time")},
        spread_by=["time"],
    )
    assert_same_rows(
        actual,
        [(*row, sum(time for key, time, _ in rows if key == row[0])) for row in rows],
    )


def test_sessions_merge_across_midnight(spark):
    times = [-10, 0, 0, 10, 21, DAY_MS - 1, DAY_MS + 9, 2 * DAY_MS - 11, 2 * DAY_MS]
    events = spark.createDataFrame(
        [("a", time) for time in times], "key string, time bigint"
    )
    daily = sessionize_by_day(
        events.withColumn("day", to_epoch_day("time")),
        ["key"],
        "time",
        "day",
        gap_ms=10,
    )
    assert_same_rows(
        merge_daily_sessions(daily, ["key"], gap_ms=10).drop("key"),
        [
            (-10, 10, 4),
            (21, 21, 1),
            (times[5], times[6], 2),
            (times[7], times[7], 1),
            (times[8], times[8], 1),
        ],
    )


def test_connected_components_handles_chain_hub_and_self_loop(spark):
    chain = random.Random(6).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 160)),
        (300, 300),
    ]
    components = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        components,
        [(node, 0) for node in range(1, 30)]
        + [(node, 100) for node in [*range(101, 160), 200]],
    )


def test_connected_components_avoids_plan_explosion_over_many_iterations(spark):
    components = connected_components(
        spark.range(10_000).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert_same_rows(components.groupBy("root").count(), [(0, 10_000)])


def test_duplicate_rows_span_partitions_and_collapse_into_one_run(spark):
    df = spark.range(800, numPartitions=8).selectExpr(
        "'hot' AS key", "5L AS time", "IF(id < 799, 'x', 'y') value"
    )
    assert (
        max(
            size
            for _, size in sort_into_slices(df, df.columns)
            .groupBy(SLICE)
            .count()
            .collect()
        )
        <= 200
    )
    expected = [("hot", 1, "x", 5, 5, 799, 5), ("hot", 2, "y", 5, 5, 1, None)]
    assert_same_rows(collapse_runs(df, ["key"], "time", ["value"]), expected)


def test_preceding_aggregates_preserve_partitioning(spark):
    partitioned = sort_into_slices(
        spark.createDataFrame(generate_skewed_rows(7), SCHEMA), ["key", "time"]
    )
    result = with_preceding_aggregates(
        partitioned, ["key"], sums={"before": F.col("time")}
    ).withColumn("task", F.spark_partition_id())
    assert all(row.task == row[SLICE] for row in result.collect())
