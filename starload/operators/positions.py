"""Kafka positions: topic, partition and offset identify a record across redeliveries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from starload.functions.values import isin_null_safe, is_non_blank, quoted

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def has_position() -> Column:
    return is_non_blank(*POSITION)


def filter_new_records(
    df: DataFrame,
    existing: DataFrame,
    partition_col: str,
    partitions: Iterable,
    position: Sequence[str] = POSITION,
) -> DataFrame:
    """Return the rows of ``df`` whose Kafka position is not already in ``existing``.

    ``partition_col`` is a partition column of ``existing`` whose value is the same for every delivery
    of a position, and ``partitions`` lists its values in ``df``. Only those partitions are scanned,
    so the cost scales with the incoming batch rather than the full history.
    """
    pruned = existing.where(isin_null_safe(partition_col, partitions))
    return df.join(pruned.select(*position), list(position), "left_anti").select(
        *map(quoted, df.columns)
    )
