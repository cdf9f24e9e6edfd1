"""Updates, deletes and compaction for Parquet tables, rewriting only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import isin_null_safe
from starload.operators.columns import distinct_values
from starload.session import checkpoint
from starload.warehouse.catalog import Table, rebalance_for_write
from starload.warehouse.journal import DeliveryError

WRITTEN_BY = "written_by_batch"

SMALL_FILE_BYTES = 8 * 1024 * 1024


def fold_in(
    table: Table,
    delta: DataFrame,
    batch_no: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's aggregates into the stored aggregates of the affected partitions.

    ``delta`` is read twice. ``combine`` receives the union of stored and new rows. Each partition records the batch
    that last wrote it and accepts only later batches, so the merge is idempotent even after a partial failure.
    Raises ``DeliveryError`` if a later batch has already written an affected partition.
    """
    [partition_col] = table.partition_by
    delta = delta.withColumn(WRITTEN_BY, F.lit(batch_no))
    affected_partitions = distinct_values(delta, partition_col)
    stored_df = (
        table.create(delta.schema)
        .read()
        .where(isin_null_safe(partition_col, affected_partitions))
    )
    batch_by_partition = dict(
        stored_df.groupBy(partition_col).max(WRITTEN_BY).collect()
    )
    if (latest_batch := max(batch_by_partition.values(), default=batch_no)) > batch_no:
        raise DeliveryError(
            f"batches must ascend, so batch {batch_no} cannot follow batch {latest_batch}"
        )
    if pending_partitions := [
        value
        for value in affected_partitions
        if batch_by_partition.get(value) != batch_no
    ]:
        merged_df = combine(
            stored_df.unionByName(delta).where(
                isin_null_safe(partition_col, pending_partitions)
            )
        )
        table.replace_partitions(
            rebalance_for_write(
                merged_df.withColumn(WRITTEN_BY, F.lit(batch_no)), partition_col
            )
        )


def delete_rows(table: Table, df: DataFrame, condition: Column) -> None:
    """Delete rows matching ``condition``. ``df`` must contain complete table partitions and may have extra columns."""
    partition_cols = list(table.partition_by)
    should_delete = F.coalesce(condition, F.lit(False))
    counts_df = df.groupBy(*partition_cols).agg(
        F.count_if(should_delete).alias("gone"),
        F.count_if(~should_delete).alias("left"),
    )
    affected_partitions = counts_df.where(F.col("gone") > 0).collect()
    if partitions_to_rewrite := [row for row in affected_partitions if row["left"]]:
        # Filtering each partition column independently may include unaffected partitions, which is harmless.
        for name in partition_cols:
            df = df.where(
                isin_null_safe(name, {row[name] for row in partitions_to_rewrite})
            )
        table.replace_partitions(df.where(~should_delete).select(table.read().columns))
    table.clear_partitions(
        [row.asDict() for row in affected_partitions if not row["left"]]
    )


def partition_sizes(table: Table) -> DataFrame:
    """Return ``records``, ``files`` and ``bytes`` per partition without reading any data columns."""
    files_df = (
        table.read()
        .groupBy(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    aggregates = (
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )
    return files_df.groupBy(*table.partition_by).agg(*aggregates)


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Compact partitions that have multiple files with an average size below ``small_file_bytes``.

    Returns the partition sizes before compaction. A streaming query reading the table's
    directory would reprocess the rewritten files as new data.
    """
    sizes_df = checkpoint(partition_sizes(table))
    partition_key = F.to_json(F.struct(*table.partition_by))
    is_fragmented = (F.col("files") > 1) & (
        F.col("bytes") < F.col("files") * small_file_bytes
    )
    if fragmented_partitions := distinct_values(
        sizes_df.where(is_fragmented), partition_key
    ):
        table.replace_partitions(
            rebalance_for_write(
                table.read().where(
                    isin_null_safe(partition_key, fragmented_partitions)
                ),
                *table.partition_by,
            )
        )
    return sizes_df
