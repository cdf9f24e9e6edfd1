"""Link 64-bit fingerprints within a Hamming distance, using a grid range join on per-segment popcounts.

Each fingerprint is embedded as the popcounts of its segments. Flipping one bit changes one count by one, so the
Manhattan distance between embeddings is a lower bound on the Hamming distance between fingerprints.

A single grid with this many dimensions would need to probe thousands of neighboring cells. Instead, the dimensions are
split into ``g`` bands: embeddings within distance ``d`` differ in at most ``d`` bands, so they share a cell in the
grid over some ``g - d`` of them. One grid is built per combination of bands. Candidate pairs within a cell are
filtered by the Manhattan bound, then verified by exact Hamming distance. Dense cells skip comparisons between rows
already known to be connected. No connection within the distance threshold is missed.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import join_lookup
from starload.session import checkpoint, ship_package

# Oversized cells are split into blocks of about this many rows, and each pair of blocks becomes one tile.
BLOCK_ROWS = 512
# Rows are replicated once per block in their cell, so past this block count the block size grows instead, up to a cap.
_FEW_BLOCKS = 16
_MAX_BLOCK_ROWS = 16_384
# Shuffling one row takes about as long as comparing this many pairs.
_PAIRS_PER_ROW = 100
_MAX_GRIDS = 2000
# The grids are too fine for random collisions to put more rows than this in a tile, so larger ones hold near duplicates.
CROWDED_ROWS = 512
_PAIR_BATCH_SIZE = 1 << 16


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return (``left``, ``right``) edges between the distinct values of ``fingerprint``.

    The edges yield the same connected components as all pairs within ``max_distance``. Each task reduces its pairs to
    a forest, so a dense cluster emits a few edges per member rather than one per pair.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segments have 2, 4 or 8 bits, and there must be more of them than max_distance"
        )
    ship_package(fingerprints.sparkSession)
    points = checkpoint(
        fingerprints.select(
            "fingerprint",
            embed_popcounts("fingerprint", segment_bits).alias("embedding"),
        )
    )
    masks_sql = ", ".join(
        f"{mask}L"
        for mask in build_grid_masks(points.count(), max_distance, segment_bits)
    )
    grids = points.withColumn("mask", F.explode(F.expr(f"array({masks_sql})")))
    cells = grids.withColumn(
        "cell", F.xxhash64("mask", F.col("embedding").bitwiseAND(F.col("mask")))
    ).drop("mask")

    def link_partition(batches):
        for columns in _rebatch_by_tile(batches):
            left, right = _link_tiles(*columns, max_distance)
            yield pa.record_batch({"left": left, "right": right})

    return (
        _assign_tiles(cells)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, "left bigint, right bigint")
    )


def embed_popcounts(fingerprint_column: str, segment_bits: int) -> Column:
    """Replace each segment with its popcount, encoded in unary.

    With this encoding, the Manhattan distance between two embeddings equals their Hamming distance.
    """
    popcounts = {
        offset: f"bit_count(shiftright({fingerprint_column}, {offset}) & {2**segment_bits - 1})"
        for offset in _starts(segment_bits)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in popcounts.items()
        )
    )


def build_grid_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return a signed bitmask selecting the dimensions of each grid. Larger inputs get more and finer grids."""
    segment_masks = [
        (2**segment_bits - 1) << offset for offset in _starts(segment_bits)
    ]
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost_per_point(band_count: int) -> float:
        points_per_cell = num_points * collision_prob ** (
            len(segment_masks) * (band_count - max_distance) / band_count
        )
        return math.comb(band_count, max_distance) * (
            _PAIRS_PER_ROW + points_per_cell / 2
        )

    # Real fingerprints are clustered, and a single-band grid would barely separate them.
    min_bands = min(max_distance + 2, len(segment_masks))
    candidates = [
        n
        for n in range(min_bands + 1, len(segment_masks) + 1)
        if math.comb(n, max_distance) <= _MAX_GRIDS
    ]
    num_bands = min([min_bands, *candidates], key=estimate_cost_per_point)
    band_masks = [sum(segment_masks[band::num_bands]) for band in range(num_bands)]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(band_masks, num_bands - max_distance)
    ]


def _starts(segment_bits: int) -> range:
    return range(0, 64, segment_bits)


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Return ``tile``, ``embedding`` and ``fingerprint`` so that any two rows in a cell share a bounded-size tile."""
    num_small_blocks, num_large_blocks = (
        F.ceil(F.count("*") / block_size)
        for block_size in (BLOCK_ROWS, _MAX_BLOCK_ROWS)
    )
    block_counts = cells.groupBy("cell").agg(
        F.greatest(
            F.least(num_small_blocks, F.lit(_FEW_BLOCKS)), num_large_blocks
        ).alias("blocks")
    )
    cells = join_lookup(
        cells,
        checkpoint(block_counts.where(F.col("blocks") > 2)),
        "cell",
        spread_by="fingerprint",
    )
    cells = cells.withColumn("own", F.pmod(F.xxhash64("cell", "fingerprint"), "blocks"))
    other_blocks = F.array_except(
        F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return cells.withColumn("other", F.explode_outer(other_blocks)).select(
        tile.alias("tile"), "embedding", "fingerprint"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch tile-sorted input into column arrays so that no tile spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    yield pending


def _link_tiles(
    tiles: np.ndarray,
    embeddings: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within these tiles."""
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    embeddings = embeddings.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    starts, ends = (np.searchsorted(tiles, tiles, side) for side in ("left", "right"))
    row_indices = np.arange(len(tiles))
    is_dense = ends - starts > CROWDED_ROWS

    root_rows = row_indices.copy()
    for start in np.unique(starts[is_dense]):
        tile = slice(start, ends[start])
        root_rows[tile] = start + _find_components_bfs(
            embeddings[tile], fingerprints[tile], max_distance
        )
    roots = _union_components(
        np.arange(len(distinct_fingerprints)), nodes, nodes[root_rows]
    )

    left = row_indices[~is_dense]
    remaining_in_tile = ends - row_indices - 1
    for offset in range(1, remaining_in_tile[left].max(initial=0) + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = left[
            _within(embeddings[left], embeddings[left + offset], max_distance)
        ]
        matches = candidates[
            _within(
                fingerprints[candidates],
                fingerprints[candidates + offset],
                max_distance,
            )
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct_fingerprints)))
    return distinct_fingerprints[non_roots], distinct_fingerprints[roots[non_roots]]


def _find_components_bfs(
    embeddings: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each row of a tile with the lowest row index in its connected component.

    The breadth-first search compares only against unvisited rows, so the cost of a dense cluster is roughly linear
    in its size.
    """
    roots = np.arange(len(embeddings))
    unvisited = np.arange(len(embeddings))
    while len(unvisited):
        root = unvisited[0]
        queue = unvisited[:1]
        unvisited = unvisited[1:]
        while len(queue) and len(unvisited):
            batch_size = max(_PAIR_BATCH_SIZE // len(unvisited), 1)
            left, right = np.nonzero(
                _within(
                    embeddings[queue[:batch_size], None],
                    embeddings[unvisited],
                    max_distance,
                )
            )
            matches = right[
                _within(
                    fingerprints[queue[left]],
                    fingerprints[unvisited[right]],
                    max_distance,
                )
            ]
            queue = queue[batch_size:]
            if len(matches):
                is_neighbor = np.bincount(matches, minlength=len(unvisited)) > 0
                roots[unvisited[is_neighbor]] = root
                queue = np.append(queue, unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
    return roots


def _within(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(left ^ right) <= max_distance


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        edge_roots = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
