"""Approximate nearest neighbour search: candidates from a random-projection forest, reranked by exact distance.

The forest is fitted to a bounded sample and broadcast. Each row is then assigned to its leaf in every tree, and each
query is routed to the leaves it probes. Leaves are packed into blocks of bounded size, and an oversized leaf is salted
across several blocks. A task holds one block in memory at a time and streams that block's queries against it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import tree_aggregate
from starload.llm.forest import Forest
from starload.llm.frames import column
from starload.llm.text import prefix_sums
from starload.operators.columns import create_small_df
from starload.operators.groups import top_n_per_group
from starload.session import ship_package

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CHUNK_ROWS = 256
# Error bound for squared distances computed by matrix multiplication, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class SearchConfig:
    """Index and search parameters.

    The forest has ``trees`` trees, fitted to at most ``sample_size`` rows with ``leaf_size`` sampled rows per leaf.

    A query probes enough leaves to reach the target ``recall``, and more if they hold fewer than ``min_candidates``
    rows. The probe count is calibrated during indexing, using ``trials`` sampled vectors and their exact neighbours
    among all rows. The search cost thus adapts to the data: clustered vectors need few probes, uniform noise many.
    """

    k: int = 10
    recall: float = 0.95
    trials: int = 128
    trees: int = 4
    sample_size: int = 32_768
    leaf_size: int = 16
    min_candidates: int = 4096
    block_rows: int = 8192
    seed: int = 0
    id_column: str = "vec_id"
    vector: str = "embedding"


@dataclass(frozen=True)
class _Index:
    """The forest and its block layout: each leaf's ``sizes`` rows span ``blocks`` blocks from ``first_block``."""

    forest: Forest
    probes: int
    sizes: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray


class _Census(NamedTuple):
    """Row counts per leaf, plus each trial query's nearest neighbour distances and the probes needed to find them."""

    sizes: np.ndarray
    distances: np.ndarray
    turns: np.ndarray

    def merged(self, other: "_Census", k: int) -> "_Census":
        distances = np.hstack([self.distances, other.distances])
        probes = np.hstack([self.turns, other.turns])
        top_k = np.argpartition(distances, k - 1)[:, :k]
        return _Census(
            self.sizes + other.sizes,
            *(np.take_along_axis(arr, top_k, 1) for arr in (distances, probes)),
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate ``k`` nearest rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance in double precision, with ties broken by the smaller id. A query never
    matches its own id. Ids are integers; for duplicate ids the nearest row is kept. Rows and queries are dropped if
    their id is null, or their vector is null, all zero, non-finite, contains a null or differs from the most common
    dimension of the rows. The result is empty if there are no rows or no queries. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = _filter_valid_vectors(vectors, config), _filter_valid_vectors(
        queries, config
    )
    modal_dim = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dim is None:
        return create_small_df(spark, [], _RESULT_SCHEMA)
    vectors, queries = (
        rows.where(F.size("vector") == modal_dim["length"])
        for rows in (vectors, queries)
    )

    index = _build_index(vectors, modal_dim["count"], config)
    index_bc = spark.sparkContext.broadcast(index)
    rows = _assign_to_leaves(vectors, index_bc).unionByName(
        _route_queries(queries, index_bc, config)
    )
    n_tasks = min(
        int(index.first_block[-1] + index.blocks[-1]),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks = rows.repartitionById(n_tasks, "block").sortWithinPartitions(
        "block", "is_query", "id"
    )
    matches = blocks.mapInArrow(
        lambda batches: _rerank(batches, config.k),
        "query_id long, vec_id long, score double",
    )

    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], ["score", "vec_id"], config.k, place="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, config: SearchConfig) -> DataFrame:
    is_float32 = rows.select(column(config.vector)).dtypes[0][1] == "array<float>"
    vector = column(config.vector).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    rows = rows.select(
        column(config.id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    # NaN sorts above infinity, so the upper bound check rejects it too.
    low = F.array_min("vector")
    high = F.array_max("vector")
    is_valid = (
        (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
        & ~F.exists("vector", F.isnull)
    )
    return rows.where(F.col("id").isNotNull() & is_valid)


def _build_index(vectors: DataFrame, n_rows: int, config: SearchConfig) -> _Index:
    hashed = vectors.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(config.seed), "id", "vector"), F.lit(2**32))
    )
    # Prefilter so that the final top-N task does not receive ``sample_size`` rows from every partition.
    prefiltered = hashed.where(F.col("draw") <= 2**33 * config.sample_size / n_rows)
    sample = (
        prefiltered.orderBy("draw", "id").limit(config.sample_size).toArrow()
        or hashed.limit(1).toArrow()
    )
    sample = np.unique(_to_matrix(sample["vector"].combine_chunks()), axis=0)
    forest = Forest.fit(sample, config.trees, config.leaf_size, config.seed)
    trial_queries = np.random.default_rng(config.seed).permutation(sample)[
        : config.trials
    ]
    stats = _collect_index_stats(vectors, forest, trial_queries, config.k)
    required_probes = np.append(stats.turns[np.isfinite(stats.distances)], config.trees)
    n_probes = int(np.quantile(required_probes, config.recall, method="higher"))
    return _Index(
        forest, n_probes, stats.sizes, *_pack_leaves(stats.sizes, config.block_rows)
    )


def _collect_index_stats(
    vectors: DataFrame, forest: Forest, queries: np.ndarray, k: int
) -> _Census:
    forest_bc = vectors.sparkSession.sparkContext.broadcast(
        (forest, np.array([forest.turns(q) for q in queries]))
    )

    def compute_partition_stats(batches):
        local_forest, probe_ranks = forest_bc.value
        inf_padding = np.full((len(queries), k), np.inf)
        stats = _Census(
            np.zeros(local_forest.leaves, np.int64), inf_padding, inf_padding
        )
        for batch in _chunk_batches(batches):
            rows = _to_matrix(batch["vector"])
            leaves = local_forest.leaves_of(rows)
            squared_norms = _squares(queries)[:, None] + _squares(rows)
            distances = squared_norms - 2 * (queries @ rows.T)
            # Exclude self-matches and their duplicates: they are always found and would inflate the recall estimate.
            distances[distances <= _ROUNDING_TOLERANCE * squared_norms] = np.inf
            sizes = np.bincount(leaves.ravel(), minlength=local_forest.leaves)
            stats = stats.merged(
                _Census(sizes, distances, probe_ranks[:, leaves.T].min(axis=1)), k
            )
        return stats

    return tree_aggregate(
        vectors,
        compute_partition_stats,
        partial(_Census.merged, k=k),
        splits_per_task=4,
    )


def _pack_leaves(sizes: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack consecutive leaves into blocks, giving an oversized leaf several dedicated blocks."""
    first_block = np.zeros(len(sizes), np.int64)
    block_counts = np.maximum(-(-sizes // block_rows), 1)
    current_size = sizes[0]
    for leaf in range(1, len(sizes)):
        is_full = current_size + sizes[leaf] > block_rows
        first_block[leaf] = first_block[leaf - 1] + is_full * block_counts[leaf - 1]
        current_size = sizes[leaf] + (0 if is_full else current_size)
    return first_block, block_counts


def _assign_to_leaves(vectors: DataFrame, index_bc: Broadcast) -> DataFrame:
    """Emit each row once per tree, tagged with its block and leaf."""

    def assign(batches):
        index = index_bc.value
        for batch in batches:
            rows = np.arange(batch.num_rows)
            salts = batch["salt"].to_numpy()
            for leaves in index.forest.leaves_of(_to_matrix(batch["vector"])).T:
                yield _replicate_to_blocks(
                    batch,
                    rows,
                    index.first_block[leaves] + salts % index.blocks[leaves],
                    leaves,
                )

    assigned = vectors.withColumn("salt", F.xxhash64("id", "vector")).mapInArrow(
        assign, _routed_schema(vectors)
    )
    return assigned.withColumn("is_query", F.lit(False))


def _route_queries(
    queries: DataFrame, index_bc: Broadcast, config: SearchConfig
) -> DataFrame:
    """Emit each query once per block it must search, tagged with the leaves to probe in that block."""
    min_candidates = max(config.min_candidates, config.trees * (config.k + 1))

    def select_leaves(query: np.ndarray) -> list[int]:
        index = index_bc.value
        leaves = []
        n_candidates = 0
        for leaf in index.forest.search(query):
            leaves.append(leaf)
            n_candidates += index.sizes[leaf]
            if len(leaves) >= index.probes and n_candidates >= min_candidates:
                break
        return leaves

    def route(batches):
        index = index_bc.value
        for batch in _chunk_batches(batches):
            leaf_lists = [select_leaves(query) for query in _to_matrix(batch["vector"])]
            rows = np.repeat(np.arange(batch.num_rows), list(map(len, leaf_lists)))
            leaves = np.concatenate(leaf_lists)
            fanout = index.blocks[leaves]
            blocks = np.repeat(
                index.first_block[leaves] - prefix_sums(fanout)[:-1], fanout
            ) + np.arange(fanout.sum())
            yield _replicate_to_blocks(
                batch, np.repeat(rows, fanout), blocks, np.repeat(leaves, fanout)
            )

    return queries.mapInArrow(route, _routed_schema(queries)).withColumn(
        "is_query", F.lit(True)
    )


def _replicate_to_blocks(
    batch: pa.RecordBatch, rows: np.ndarray, blocks: np.ndarray, leaves: np.ndarray
) -> pa.RecordBatch:
    """Return one copy of each row per assigned block, with the list of its leaves in that block."""
    order = np.lexsort((blocks, rows))
    rows, blocks = rows[order], blocks[order]
    offsets = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(blocks, prepend=-1))
    leaf_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(rows)), leaves[order].astype(np.int32)
    )
    replicas = batch.select(["id", "vector"]).take(rows[offsets])
    return replicas.append_column(
        "block", pa.array(blocks[offsets], pa.int32())
    ).append_column("leaves", leaf_lists)


def _routed_schema(rows: DataFrame) -> str:
    return f"id bigint, vector {rows.schema['vector'].dataType.simpleString()}, block int, leaves array<int>"


def _rerank(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest rows per block. A block's rows must be sorted by id and precede its queries."""
    block_cache = {}
    for (block_id, is_query), runs in groupby(
        _split_at_block_boundaries(batches),
        key=lambda run: (run["block"][0], run["is_query"][0]),
    ):
        if not is_query.as_py():
            block_cache = {block_id: _Block(pa.concat_batches(runs), k)}
        elif block_id in block_cache:
            yield from map(block_cache[block_id].nearest, _chunk_batches(runs))


class _Block:
    """The indexed rows of one block, sorted by leaf.

    Only the first ``k + 1`` ids of identical vectors in a leaf are kept, as the rest cannot be in any query's top k.
    """

    def __init__(self, rows: pa.RecordBatch, k: int):
        vectors = _to_matrix(rows["vector"])
        keys = {
            "id": rows["id"].to_numpy(),
            "leaf": rows["leaves"].flatten().to_numpy(),
        }
        entries = pd.DataFrame(
            keys | {"vector": [vector.tobytes() for vector in vectors]}
        ).drop_duplicates()
        entries = entries[
            entries.groupby(["leaf", "vector"], sort=False).cumcount() <= k
        ].sort_values("leaf")
        self._ids = entries["id"].to_numpy()
        self._vectors = vectors[entries.index]
        self._leaves, self._squares = entries["leaf"].to_numpy(), _squares(
            self._vectors
        )
        # A block may span several trees, so the same id can appear more than once.
        self._wanted = min(k * entries["id"].value_counts().iloc[0], len(entries))

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        ids = queries["id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        leaves = queries["leaves"]
        probe_queries = pc.list_parent_indices(leaves).to_numpy()
        probe_leaves = leaves.flatten().to_pandas()

        # Prune most candidates with one matrix multiplication per leaf, then compute exact distances for the rest.
        approx_scores = np.full((len(ids), len(self._ids)), np.inf)
        for leaf, probe_idx in probe_leaves.groupby(probe_leaves).indices.items():
            query_rows = probe_queries[probe_idx]
            rows = slice(*self._leaves.searchsorted([leaf, leaf + 1]))
            approx_scores[query_rows, rows] = self._squares[rows] - 2 * (
                vectors[query_rows] @ self._vectors[rows].T
            )
        approx_scores[ids[:, None] == self._ids] = np.inf
        tolerance = _ROUNDING_TOLERANCE * (self._squares.max() + _squares(vectors))
        threshold = (
            np.partition(approx_scores, self._wanted - 1, axis=1)[:, self._wanted - 1]
            + tolerance
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores <= threshold[:, None]) & (approx_scores < np.inf)
        )
        scores = np.sqrt(
            np.square(vectors[query_idx] - self._vectors[row_idx]).sum(axis=1)
        )
        return pa.record_batch(
            {"query_id": ids[query_idx], "vec_id": self._ids[row_idx], "score": scores}
        )


def _split_at_block_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``block`` or ``is_query`` changes."""
    for batch in batches:
        group_keys = 2 * batch["block"].to_numpy().astype(np.int64) + batch[
            "is_query"
        ].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(group_keys)]
        ):
            yield batch.slice(start, end - start)


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _CHUNK_ROWS)
            for start in range(0, batch.num_rows, _CHUNK_ROWS)
        )


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
