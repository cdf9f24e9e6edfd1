"""Helpers for starting streaming queries and replaying a table as a stream."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.columns import distinct_values
from starload.session import new_scratch_path
from starload.warehouse.catalog import Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, Warehouse, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``step`` on each micro-batch, with the warehouse as the batch's own session sees it.

    The checkpoint, called ``name``, lies with the tables it belongs to.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(batch, replace(warehouse, spark=batch.sparkSession), batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.folder("checkpoints", checkpoint_name)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def split_into_chunks(df: DataFrame, waves: int = 2) -> list[DataFrame]:
    """Split ``df`` into at most ``waves`` chunks of whole batches, in ascending ``batch_no`` order."""
    batch_nos = distinct_values(df, "batch_no")
    chunk_size = -(-len(batch_nos) // waves) or 1
    chunks = [
        batch_nos[start : start + chunk_size]
        for start in range(0, len(batch_nos), chunk_size)
    ]
    return [
        df.where(F.col("batch_no").between(chunk[0], chunk[-1])) for chunk in chunks
    ] or [df]


def replay(
    df: DataFrame, consume: Callable[[DataFrame], object], waves: int = 2
) -> None:
    """Replay ``df`` to ``consume`` as a file stream, for a backfill or a test run.

    ``consume`` is called after each chunk is written, so every call after the first restarts
    the query from its checkpoint.
    """
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    for chunk in split_into_chunks(df, waves):
        chunk.write.mode("append").parquet(source_dir)
        consume(spark.readStream.schema(df.schema).parquet(source_dir))
