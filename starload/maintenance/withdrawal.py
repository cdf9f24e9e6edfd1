"""Roll back a single bad batch from a star schema after later batches have been loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.maintenance.facts import delete_unused_members
from starload.plans.incremental import IncrementalLoad
from starload.session import run_concurrently
from starload.warehouse.catalog import LOAD_NO, Table
from starload.warehouse.updates import delete_rows

_SOURCE_PREFIX = "withdrawal of batch "


def withdraw_batch(load: IncrementalLoad, cleaned_df: DataFrame, batch_no: int) -> int:
    """Delete a batch's raw rows and facts, load the records dropped as their duplicates, and return that load number.

    ``cleaned_df`` holds the cleaned records of all batches loaded so far; the star schema must include ``batch_no``.
    Unreferenced dimension members are deleted last, and all other keys are preserved. The batch's Kafka positions are
    persisted before any delete, so an interrupted run can be resumed and rerunning a completed one is a no-op.
    """
    loader = load.loader
    spark = load.loader.warehouse.spark
    in_batch = F.col("batch_no") == batch_no
    entries = (
        load.journal.table.read()
        .where(F.col("source").startswith(_SOURCE_PREFIX))
        .collect()
    )
    rollback_load_by_batch = {
        int(entry.source.removeprefix(_SOURCE_PREFIX)): entry[LOAD_NO]
        for entry in entries
    }

    def delete_batch_rows(table: Table) -> None:
        delete_rows(table, table.read(), in_batch)

    if batch_no not in rollback_load_by_batch:
        rollback_load_by_batch[batch_no] = max(load.journal.finished(), default=0) + 1
        positions_table = loader.warehouse.table(
            "raw.freed_positions", {"batch_no": "int"}
        )
        if batch_no not in positions_table.loads():
            positions_table.replace_partitions(
                loader.raw()
                .where(in_batch & load.identified)
                .select(*load.position, "batch_no")
            )
        run_concurrently(
            spark, delete_batch_rows, [loader.fact_table, loader.raw_table]
        )
        remaining_df = cleaned_df.where(
            ~F.col("batch_no").isin(*rollback_load_by_batch)
        )
        replacements_df = remaining_df.join(
            positions_table.read().where(in_batch), load.position, "left_semi"
        )
        load.load(
            replacements_df,
            rollback_load_by_batch[batch_no],
            f"{_SOURCE_PREFIX}{batch_no}",
        )
    run_concurrently(
        spark,
        lambda dimension: delete_unused_members(loader, dimension),
        loader.star.dimensions,
    )
    return rollback_load_by_batch[batch_no]
