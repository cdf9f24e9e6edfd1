"""Partition documents with a k-d tree into similarly sized shards, each covering a small metadata bounding box.

The tree is built level by level. Each oversized node is split along its widest dimension at the byte-weighted median,
or at the nearest matching quantile if it must produce an odd number of shards. All medians in a level are computed
together and exactly by iterative histogram refinement, so no rows are sorted or shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starload.llm.frames import (
    pack_passthrough,
    column,
    text_of,
    select_with_passthrough,
)
from starload.operators.columns import with_columns_once
from starload.operators.ordered import number_rows
from starload.session import checkpoint

ROW_OVERHEAD = 8
TARGET_BYTES = 1024**3
# The tree is embedded in the query plan, which limits its size.
MAX_SHARDS = 1 << 18

# A position is a coordinate followed by the same number of row hash bits, which break ties between equal values.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Caps the sums per node that each task emits, and that the task choosing the node's split receives.
_BINS = 256


@dataclass
class _Node:
    """A node covering ``shards`` shards starting at ``first_shard``. Positions above ``cut`` go to the right child."""

    first_shard: int
    shards: int
    bytes_before: int
    first_child: int
    dimension: int = 0
    cut: int = 1 << 2 * _POSITION_BITS


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree that assigns a shard to any row with the same columns, including unseen rows."""

    positions: Column
    nodes: list[_Node]

    @property
    def shards(self) -> int:
        return self.nodes[0].shards

    def shard(self) -> Column:
        """Return an expression that computes each row's shard id map-side."""
        shard_ids = _int_array_literal([node.first_shard for node in self.nodes])
        return shard_ids[_leaf_index(self.nodes, self.positions)].cast("int")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``size``, ``shard`` and ``slot`` (its zero-based index within the shard, ordered by id).

    See ``fit_kd_tree`` for how shards are built. Duplicate rows share a shard but get distinct slots. Null ids sort
    first.
    """
    tree = fit_kd_tree(docs, dimensions, shards, target_bytes, id_column, text)
    columns = {"id": column(id_column), "size": _row_size(text), "shard": tree.shard()}
    sharded_df = checkpoint(
        docs.select(
            pack_passthrough(keep),
            *[expr.alias(name) for name, expr in columns.items()],
        )
    )
    sharded_df = number_rows(sharded_df, ["shard", "id", "size"], "place")
    offset_by_shard = dict(sharded_df.groupBy("shard").agg(F.min("place")).collect())
    shard_offset = _int_array_literal(
        [offset_by_shard.get(shard, 0) for shard in range(tree.shards)]
    )[F.col("shard")]
    return select_with_passthrough(
        sharded_df.withColumn("slot", F.col("place") - shard_offset),
        ["size", "shard", "slot"],
    )


def write_shards(
    docs: DataFrame, tree: KdTree, path: str, id_column: str = "doc_id"
) -> None:
    """Write one Parquet file per non-empty shard to a new directory, partitioned by ``shard``, in a single shuffle."""
    sharded_df = docs.withColumn("shard", tree.shard()).repartitionById(
        tree.shards, "shard"
    )
    sharded_df.sortWithinPartitions("shard", column(id_column)).write.partitionBy(
        "shard"
    ).parquet(path)


def fit_kd_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> KdTree:
    """Fit a k-d tree with leaves sized for ``target_bytes``, or with ``shards`` equally sized leaves if given.

    A row's size is the UTF-8 length of its text (0 if null) plus ``ROW_OVERHEAD``. Each shard deviates from the mean
    size by at most the largest row, where rows with the same id, size and metadata count as one. Rows are never split,
    so a small or empty input leaves some shards empty. Numeric and temporal dimensions preserve order; other types are
    hashed. Null, NaN and infinite values sort first. Dimension widths are relative to the whole table, and ties go to
    the first dimension. Rows that share a skewed value are split by the hash of their ids.
    """
    if not dimensions:
        raise ValueError("name at least one dimension")
    positions = _positions(
        docs, dimensions, F.xxhash64(column(id_column), _row_size(text))
    )
    points = checkpoint(
        docs.select(positions.alias("positions"), _row_size(text).alias("size"))
    )
    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    nodes = [_Node(first_shard=0, shards=shards, bytes_before=0, first_child=0)]
    for _ in range(_depth(shards)):
        _split_level(points, nodes, len(dimensions), total_bytes / shards)
    return KdTree(positions, nodes)


def _split_level(
    points: DataFrame, nodes: list[_Node], num_dimensions: int, shard_bytes: float
) -> None:
    """Split each non-empty leaf that covers more than one shard, updating ``nodes`` in place."""
    points = with_columns_once(points, {"node": _leaf_index(nodes, F.col("positions"))})
    positions = [F.col("positions")[dimension] for dimension in range(num_dimensions)]
    bounding_boxes = points.groupBy("node").agg(
        F.array(*[F.array(F.min(position), F.max(position)) for position in positions])
    )

    ranges, target_left_bytes = {}, {}
    for index, box in sorted(bounding_boxes.collect()):
        if (node := nodes[index]).shards > 1:
            widths = [
                (high >> _POSITION_BITS) - (low >> _POSITION_BITS) for low, high in box
            ]
            node.dimension = widths.index(max(widths))
            ranges[index] = box[node.dimension]
            # Target the cumulative size of all preceding shards so that errors do not accumulate across levels.
            target_left_bytes[index] = max(
                round((node.first_shard + node.shards // 2) * shard_bytes)
                - node.bytes_before,
                0,
            )

    position = F.col("positions")[
        _int_array_literal([node.dimension for node in nodes])[F.col("node")].cast(
            "int"
        )
    ]
    medians = _weighted_medians(
        points.select("node", "size", position.alias("position")),
        ranges,
        target_left_bytes,
    )
    for index, (split_position, left_bytes) in sorted(medians.items()):
        node, left_shards = nodes[index], nodes[index].shards // 2
        node.cut, node.first_child = split_position, len(nodes)
        nodes.append(
            _Node(node.first_shard, left_shards, node.bytes_before, len(nodes))
        )
        nodes.append(
            _Node(
                node.first_shard + left_shards,
                node.shards - left_shards,
                node.bytes_before + left_bytes,
                len(nodes),
            )
        )


def _weighted_medians(
    points: DataFrame, ranges: dict[int, list], target_left_bytes: dict[int, int]
) -> dict[int, tuple[int, int]]:
    """Return, per node, the position whose cumulative size is closest to ``target_left_bytes``, and that size."""
    medians = {}
    while ranges:
        bins = _find_median_bins(points, ranges, target_left_bytes)
        ranges = {}
        for index, low, high, bytes_before, bin_bytes in bins:
            if low < high:
                ranges[index] = [low, high]
            elif target_left_bytes[index] - bytes_before >= bin_bytes / 2:
                medians[index] = low, bytes_before + bin_bytes
            else:
                medians[index] = low - 1, bytes_before
    return medians


def _find_median_bins(
    points: DataFrame, ranges: dict[int, list], target_left_bytes: dict[int, int]
) -> list[Row]:
    """Build a histogram over each node's range and return the last bin starting at or before its byte target."""
    node_indices = range(max(ranges) + 1)
    search_params = F.get(
        _int_array_literal(
            [
                [*ranges[i], target_left_bytes[i]] if i in ranges else None
                for i in node_indices
            ],
            nested=True,
        ),
        "node",
    )
    low = search_params[0]
    high = search_params[1]
    target = search_params[2]
    position = F.col("position")
    bin_width = F.call_function("div", high - low, F.lit(_BINS)) + 1
    bin_index = F.when(position < low, -1).otherwise(
        F.call_function("div", position - low, bin_width)
    )
    bins = (
        points.where(position <= high)
        .groupBy("node", bin_index.alias("bin"))
        .agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("size"),
        )
        .withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
            - F.col("size"),
        )
    )
    last_bin = F.max(F.struct("low", "high", "before", "size")).alias("bin")
    return (
        bins.where(F.col("before") <= target)
        .groupBy("node")
        .agg(last_bin)
        .select("node", "bin.*")
        .collect()
    )


def _leaf_index(nodes: list[_Node], positions: Column) -> Column:
    """Return the index of each row's leaf. A leaf is its own first child, so extra traversal steps are no-ops."""
    node_table = _int_array_literal(
        [[node.dimension, node.cut, node.first_child] for node in nodes], nested=True
    )

    def traverse(point: Column) -> Column:
        def descend(index: Column, _: Column) -> Column:
            dimension, split_position, first_child = (
                node_table[index][field] for field in range(3)
            )
            return (
                first_child
                + (point[dimension.cast("int")] > split_position).cast("int")
            ).cast("int")

        return F.aggregate(
            F.array_repeat(F.lit(0), _depth(nodes[0].shards)), F.lit(0), descend
        )

    # Bind the positions to a lambda argument so that they are evaluated once instead of at every level.
    return F.transform(F.array(positions), traverse)[0]


def _positions(docs: DataFrame, dimensions: Sequence[str], row_hash: Column) -> Column:
    numeric_columns = {
        name: expr
        for name in dimensions
        if (expr := _as_number(docs, name)) is not None
    }
    ranges = (
        docs.agg(
            *[F.array(F.min(col), F.max(col)) for col in numeric_columns.values()]
        ).first()
        if numeric_columns
        else []
    )
    coordinates = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in dimensions
    }
    for (name, expr), (low, high) in zip(numeric_columns.items(), ranges):
        normalized = (
            (expr / 2 - low / 2) / (high / 2 - low / 2) if low != high else expr * 0
        )
        coordinates[name] = 1 + (normalized * (_POSITION_MASK - 1)).cast("bigint")
    high_bits = [
        F.shiftleft(
            F.coalesce(value, F.lit(0)).bitwiseAND(_POSITION_MASK), _POSITION_BITS
        )
        for value in coordinates.values()
    ]
    return F.array(*[bits + row_hash.bitwiseAND(_POSITION_MASK) for bits in high_bits])


def _as_number(docs: DataFrame, name: str) -> Column | None:
    """Cast a numeric or temporal column to double, nulling non-finite values. Return None for other types."""
    data_type = docs.select(column(name)).schema[0].dataType
    value = column(name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return None


def _row_size(text: str) -> Column:
    return F.octet_length(text_of(text)).cast("bigint") + ROW_OVERHEAD


def _depth(shards: int) -> int:
    return (shards - 1).bit_length()


def _int_array_literal(values: list, nested: bool = False) -> Column:
    """Build a large integer array column from a single JSON literal."""
    return F.from_json(
        F.lit(json.dumps(values)), "array<array<bigint>>" if nested else "array<bigint>"
    )
