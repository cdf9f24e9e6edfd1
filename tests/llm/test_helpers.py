import operator
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from starload.llm import batches
from starload.llm.frames import pack_passthrough, join_lookup, select_with_passthrough
from starload.llm.hash_table import MISSING, HashCache, HashTable
from starload.llm.text import merge_counts, hash_texts, words_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


def test_word_splitting_matches_regex_on_sliced_array():
    tokens = words_of(pa.array(TEXTS)[2:])
    assert pa.LargeListArray.from_arrays(
        tokens.bounds, tokens.values
    ).to_pylist() == list(map(words, TEXTS[2:]))


def test_hash_texts_matches_spark_xxhash64(spark):
    sql_hashes = (
        documents(spark, TEXTS).orderBy("doc_id").select(F.xxhash64("text")).collect()
    )
    assert hash_texts(pa.array(TEXTS)).tolist() == [row[0] for row in sql_hashes]


def test_merge_counts_sums_without_warning_on_empty_tables(capfd):
    counts = pa.table({"word": ["a", "b", "a"], "count": [1, 2, 4]})
    empty_counts = pickle.loads(pickle.dumps(counts.filter(pc.field("count") > 4)))
    assert merge_counts([empty_counts, counts]).sort_by("word").to_pydict() == {
        "word": ["a", "b"],
        "count": [5, 2],
    }
    assert merge_counts([empty_counts]) == empty_counts
    assert "poorly aligned" not in capfd.readouterr().err


def test_hash_table_handles_collisions():
    keys = np.arange(50) << 20
    table = HashTable(keys, np.arange(50))
    assert table.get(np.append(keys, [1, 99 << 20])).tolist() == [
        *range(50),
        MISSING,
        MISSING,
    ]
    assert HashTable(keys[:0], keys[:0]).get(keys[:2]).tolist() == [MISSING, MISSING]


def test_cache_evicts_on_collision_without_false_hits():
    cache = HashCache(bits=2)
    cache.put(np.array([1, 2]), np.array([10, 20]))
    cache.put(np.array([5]), np.array([50]))
    assert cache.get(np.array([0, 1, 2, 5])).tolist() == [MISSING, MISSING, 20, 50]


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    batch_slices = batches.slices(
        [pa.record_batch({"text": ["ab", "", "cd", "a long one", "e"]})]
    )
    assert [batch["text"].to_pylist() for batch in batch_slices] == [
        ["ab", "", "cd"],
        ["a long one"],
        ["e"],
    ]


@pytest.mark.parametrize(("count", "total"), [(1000, 499_500), (3, 3), (0, 0)])
def test_tree_aggregate_merges_many_partitions_including_empty_ones(
    spark, count, total
):
    def sum_ids(record_batches):
        return sum(batch["id"].to_numpy().sum() for batch in record_batches)

    df = spark.range(1000, numPartitions=70).where(F.col("id") < count)
    assert batches.tree_aggregate(df, sum_ids, operator.add, splits_per_task=1) == total


def test_result_column_overrides_passthrough_column_with_same_name(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, Size int, carried int")
    packed_df = df.select(pack_passthrough(df.columns), F.lit(9).alias("size"))
    assert select_with_passthrough(packed_df, ["size"]).first().asDict() == {
        "a.b": 1,
        "carried": 3,
        "size": 9,
    }


def test_salted_lookup_join_distributes_hot_key(spark, no_broadcasts, many_partitions):
    skewed_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") < 7999, 0).otherwise(1)
    )
    lookup_df = spark.createDataFrame([(0, "hot")], "key int, value string")
    joined_df = join_lookup(
        skewed_df, lookup_df, "key", spread_by=F.create_map("id", "id")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 1600
    assert [sum(row[i] for row in partition_counts) for i in (1, 2)] == [8000, 7999]
