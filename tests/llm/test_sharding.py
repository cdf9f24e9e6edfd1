import datetime
import math
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starload.llm import jobs
from starload.llm.sharding import assign_shards, fit_kd_tree, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, stored


def assert_balanced_and_gapless(rows, num_shards):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[i] - sizes.total() / num_shards) <= max(row.size for row in rows)
        for i in range(num_shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_sample_is_sharded_evenly(spark, sample_dir, many_partitions):
    rows = jobs.shard_documents(spark, sample_dir).collect()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in stored(sample_dir)}
    expected = [
        (i, len(text) + 8, zlib.crc32(text), "bytes")
        for i, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_balanced_and_gapless(rows, 24)


def test_splits_widest_dimension_at_median(spark):
    points = [(8 * x + y, x, y, "") for x in range(8) for y in range(8)]
    grid = make_df(spark, points, "doc_id int, x int, y int, text string")
    rows = assign_shards(
        grid, ["x", "y"], target_bytes=16 * 8, keep=["x", "y"]
    ).collect()
    assert {(row.x // 4, row.y // 4, row.shard) for row in rows} == {
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 2),
        (1, 1, 3),
    }


def test_median_is_weighted_by_bytes(spark):
    rows = [
        (i, datetime.date(2020, 1, 1 + i), "x" * size)
        for i, size in enumerate([52, 2, 2, 2, 2, 2, 2])
    ]
    sharded = assign_shards(
        make_df(spark, rows, "doc_id int, day date, text string"), ["day"], 2
    )
    assert [row.shard for row in sharded.orderBy("doc_id").collect()] == [
        0,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


def test_rows_with_identical_keys_are_sharded_evenly(spark):
    rows = assign_shards(
        documents(spark, ["copy"] * 600), ["source", "n_chars"], 3
    ).collect()
    assert Counter(row.shard for row in rows) == {0: 200, 1: 200, 2: 200}


def test_assigns_slots_despite_nulls_duplicates_and_column_name_collisions(spark):
    numbers = [None, math.nan, math.inf, -1e308, 1e308]
    rows = [
        (i % 9 or None, text, numbers[i % 5], None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(1, "", math.nan, None)]
    docs = make_df(spark, rows, "doc_id bigint, text string, size double, shard string")
    sharded = assign_shards(docs, ["size", "shard"], 5, keep=docs.columns)
    assert sharded.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert len(actual := sharded.collect()) == len(rows)
    assert_balanced_and_gapless(actual, 5)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), ["source", "n_chars"], 3).collect() == []


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = documents(spark, ["x" * size for size in range(40)])
    write_shards(docs, fit_kd_tree(docs, ["n_chars"], 2), str(tmp_path / "shards"))
    written = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard", F.input_file_name())
        .count()
        .collect()
    )
    assert (
        sorted(row.shard for row in written) == [0, 1]
        and sum(row["count"] for row in written) == 40
    )
