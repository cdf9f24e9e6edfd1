import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm import jobs, popcount_join
from starload.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    prose,
    stored,
    words,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(simhashes, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    )
    return find_components(simhashes, edges)


def test_sample_groups_match_brute_force(spark, sample_dir):
    simhashes = {doc["doc_id"]: fingerprint(doc["text"]) for doc in stored(sample_dir)}
    expected = [
        (i, f"{simhashes[i]:016x}", root)
        for i, root in brute_force_clusters(simhashes).items()
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, sample_dir), expected)


def test_groups_edge_case_texts_duplicates_and_near_duplicates(spark, no_broadcasts):
    long_text = prose(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *[f"{long_text} {prose(i, i)}" for i in range(40)],
        *[prose(2)] * 30,
    ]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    expected = [
        (i, to_signed_int64(simhashes[i]), root)
        for i, root in brute_force_clusters(simhashes).items()
    ]
    assert len({row[2] for row in expected}) < len(set(simhashes.values()))
    assert_same_rows(
        find_near_duplicate_groups(
            documents(spark, texts).withColumn("fingerprint", F.lit(0))
        ),
        expected,
    )


@pytest.mark.parametrize(("segment_bits", "distance"), [(2, 4), (4, 3), (8, 5)])
def test_range_join_matches_brute_force_on_chains_and_dense_cells(
    spark, settings, monkeypatch, segment_bits, distance
):
    monkeypatch.setattr(popcount_join, "BLOCK_ROWS", 16)
    rng, centre, values = random.Random(segment_bits), 2**63 + 12345, [2**64 - 1]

    def make_random_mask(num_bits):
        return sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(300):
        values.append(
            values[-1] ^ make_random_mask(rng.choice([1, distance, distance + 1]))
        )
    values += [centre ^ make_random_mask(rng.randint(1, 6)) for _ in range(400)]
    simhashes = {to_signed_int64(value): value for value in values}
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        points = make_df(spark, [(value,) for value in simhashes], "fingerprint bigint")
        edges = popcount_join.link_similar_fingerprints(
            points, distance, segment_bits
        ).collect()
    assert find_components(simhashes, edges) == brute_force_clusters(
        simhashes, distance
    )


def generate_near_duplicates(seed, count, max_flips):
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flip_positions = (
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count)
    )
    return list(
        dict.fromkeys(centre ^ sum(1 << bit for bit in bits) for bits in flip_positions)
    )


def links_in_tiles(tiles):
    """Return the edges a Spark task would find within tiles of unsigned fingerprints, using 2-bit segments."""
    values = np.array([value for tile in tiles for value in tile], np.uint64)
    low = values & 0x5555_5555_5555_5555
    high = values >> 1 & 0x5555_5555_5555_5555
    embeddings = (low | high) | (low & high) << 1
    tile_ids = np.repeat(np.arange(len(tiles)), list(map(len, tiles)))
    left, right = popcount_join._link_tiles(
        tile_ids, embeddings.view(np.int64), values.view(np.int64), 4
    )
    return list(zip(left.tolist(), right.tolist()))


@pytest.mark.parametrize("crowded_rows", [0, 100, 10_000])
def test_dense_and_small_tiles_match_brute_force(monkeypatch, crowded_rows):
    monkeypatch.setattr(popcount_join, "CROWDED_ROWS", crowded_rows)
    chain = [(1 << bits) - 1 for bits in random.Random(0).sample(range(0, 65, 4), 17)]
    tiles = [
        generate_near_duplicates(1, 40, 6),
        generate_near_duplicates(2, 700, 7)
        + chain
        + generate_near_duplicates(3, 300, 3),
        generate_near_duplicates(4, 1, 0),
    ]
    simhashes = {to_signed_int64(value): value for tile in tiles for value in tile}
    assert find_components(simhashes, links_in_tiles(tiles)) == brute_force_clusters(
        simhashes
    )


def test_dense_group_avoids_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    original_within = popcount_join._within
    group = generate_near_duplicates(5, 30_000, 4)

    def within_spy(left, right, distance):
        comparison_counts.append(np.broadcast(left, right).size)
        return original_within(left, right, distance)

    monkeypatch.setattr(popcount_join, "_within", within_spy)
    assert len(links_in_tiles([group])) == len(group) - 1 > 10_000
    assert sum(comparison_counts) < 100 * len(group)


def test_embedding_encodes_popcount_per_segment(spark):
    df = spark.range(1).select(
        F.lit(to_signed_int64(0xF0A0_0000_0000_0E08)).alias("value")
    )
    assert df.select(popcount_join.embed_popcounts("value", 4)).first()[
        0
    ] == to_signed_int64(0xF030_0000_0000_0701)


def test_grid_resolution_increases_with_fingerprint_count():
    grids = [
        popcount_join.build_grid_masks(num_points, 4, 2)
        for num_points in (10**5, 10**9)
    ]
    assert (
        len(grids[0]) < len(grids[1])
        and (grids[0][0] % 2**64).bit_count() < (grids[1][0] % 2**64).bit_count()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1).upper().replace("É", "é")),
        (None, prose(1)),
        (7, prose(2)),
        (7, prose(2)),
    ]
    rows += [(7, prose(3)), (None, prose(4)), (None, prose(5)), (9, None), (8, "")]
    docs = documents(
        spark, [row[1] for row in rows], ids=[row[0] for row in rows]
    ).withColumn("identity", F.lit(0))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[i] for i in (1, 3, 5, 6, 7, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
