"""Memory-bounded Arrow batch processing and tree aggregation of per-task results."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starload.session import ship_package

Summary = TypeVar("Summary")

# Intermediate arrays use tens of bytes per byte of text, so the slice size bounds worker memory.
SLICE_BYTES = 2 * 1024 * 1024
# Maximum number of partial aggregates combined in a single merge step.
FAN_IN = 8


def slices(
    batches: Iterable[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of ``SLICE_BYTES`` bytes or list elements in column ``name``, plus at most one row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(batch[name].type)
            else pc.binary_length
        )
        sizes = length_func(batch[name]).to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_column(
    rows: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    name: str = "text",
) -> DataFrame:
    """Replace a non-null column with the columns in ``schema``. ``func`` returns one array per new column."""
    ship_package(rows.sparkSession)
    new_fields = StructType.fromDDL(schema)
    output_schema = StructType([*rows.drop(name).schema, *new_fields])
    dtypes = [to_arrow_type(field.dataType) for field in new_fields]

    def map_batches(batches):
        for batch in slices(batches, name):
            computed = [
                pa.array(values).cast(dtype)
                for values, dtype in zip(func(batch[name]), dtypes, strict=True)
            ]
            yield pa.record_batch(
                batch.drop_columns(name).columns + computed, output_schema.names
            )

    return rows.mapInArrow(map_batches, output_schema)


def tree_aggregate(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
    splits_per_task: int,
) -> Summary:
    """Aggregate all rows into a bounded-size value by tree-merging per-task results in a deterministic order.

    Each task reads up to ``splits_per_task`` input partitions, provided that leaves no core idle.
    """
    ship_package(rows.sparkSession)
    schema = "task int, summary binary"

    def to_record_batch(summary):
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        return pa.record_batch(
            {"task": partition_id, "summary": [pickle.dumps(summary)]}
        )

    def run_aggregate_stage(batches):
        yield to_record_batch(aggregate_partition(batches))

    def merge_partials(batches):
        partials = (
            pickle.loads(payload.as_buffer())
            for batch in batches
            for payload in batch["summary"]
        )
        # Spark does not start a Python worker for an empty partition, so there may be no partial aggregates.
        first = next(partials, None)
        return (
            aggregate_partition(iter([]))
            if first is None
            else reduce(merge, partials, first)
        )

    def run_merge_stage(batches):
        yield to_record_batch(merge_partials(batches))

    num_splits = rows.rdd.getNumPartitions()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.coalesce(max(num_cores, math.ceil(num_splits / splits_per_task)))
    partials, num_tasks = (
        rows.mapInArrow(run_aggregate_stage, schema),
        rows.rdd.getNumPartitions(),
    )
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        repartitioned = partials.repartitionById(
            num_tasks, F.col("task") % num_tasks
        ).sortWithinPartitions("task")
        partials = repartitioned.mapInArrow(run_merge_stage, schema)
    return merge_partials(partials.toArrow().to_batches())
