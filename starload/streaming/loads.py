"""Streaming ingestion into the raw table and the star schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.plans.extract import MAIN_COLUMNS, decode_records
from starload.plans.folder_load import FolderLoad, LoadedFiles
from starload.plans.incremental import IncrementalLoad, is_incremental
from starload.plans.log_star import LOG_STAR
from starload.plans.pipeline import Delivery, LoadOptions
from starload.plans.transform import transform
from starload.session import create_folder, path_exists
from starload.sources.files import stream_file_versions
from starload.streaming.running import for_each_batch
from starload.warehouse.catalog import Warehouse
from starload.warehouse.loader import AlreadyLoadedError
from starload.warehouse.model import Star

WITH_ORIGIN = LoadOptions(keep_origin=True)


def watch_into_raw(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append cleaned records from new CSV files in ``folder`` to ``raw.raw_data``, loading each file once.

    The stream carries only the file listing. The batch reader reads the contents and splits large files across tasks.
    """

    def read_cleaned_records(warehouse: Warehouse, paths: list[str]) -> DataFrame:
        return Delivery.read(warehouse.spark, folder, WITH_ORIGIN, only=paths).cleaned

    def load_batch(files: DataFrame, warehouse: Warehouse, _: int) -> None:
        # Files are marked as loaded last, so a micro-batch that fails earlier is retried with the same load number.
        loaded_files = LoadedFiles(warehouse)
        load_no = max(loaded_files.table.loads(), default=0) + 1
        files, paths = loaded_files.new_for(files, load_no)
        if paths:
            WITH_ORIGIN.loader(warehouse).write_raw(
                read_cleaned_records(warehouse, paths), load_no
            )
            loaded_files.add(files, load_no)

    raw_table = WITH_ORIGIN.loader(warehouse).raw_table
    loaded_files_table = LoadedFiles(warehouse).table
    if not raw_table.exists():
        raw_table.create(read_cleaned_records(warehouse, []).schema)
        create_folder(warehouse.spark, loaded_files_table.location)
    elif is_incremental(warehouse) or not path_exists(
        warehouse.spark, loaded_files_table.location
    ):
        raise AlreadyLoadedError(
            f"{raw_table.name} holds the rows of a star; extend that instead"
        )
    return for_each_batch(
        stream_file_versions(warehouse.spark, folder),
        warehouse,
        "raw",
        load_batch,
        every,
    )


def watch_into_star(
    folder: str,
    warehouse: Warehouse,
    load_factory: Callable[[Warehouse], FolderLoad] = FolderLoad,
    every: str | None = None,
    checkpoint_name: str = "folder",
) -> StreamingQuery:
    """Load each micro-batch of CSV files as one ``FolderLoad``, created by ``load_factory``.

    Like a scheduled run, a micro-batch processes all pending files. Smaller batches would be split by file timestamp,
    so deduplication could keep a record over one that comes earlier in the load's arrival order.
    """

    def load_batch(files: DataFrame, warehouse: Warehouse, _: int) -> None:
        load_factory(warehouse).load(folder, files=files)

    pending_files = stream_file_versions(warehouse.spark, folder, files_per_batch=None)
    return for_each_batch(pending_files, warehouse, checkpoint_name, load_batch, every)


def load_star(
    json_records: DataFrame,
    warehouse: Warehouse,
    star: Star = LOG_STAR,
    first_by: Sequence[str] = (),
    every: str | None = None,
    checkpoint_name: str = "star",
) -> StreamingQuery:
    """Load each micro-batch of JSON records into the star schema as the next ``IncrementalLoad``.

    The journal records the query ID and batch ID of each load, so a retried micro-batch reuses its load number. A
    query started after batch loads, or with a new checkpoint, continues numbering after the existing loads.
    """

    def load_batch(batch: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        star_load = IncrementalLoad(warehouse, star, first_by)
        source = f"micro-batch {batch_id} of {query_id}"
        star_load.load(batch, star_load.number_for(source), source)

    return for_each_batch(
        transform(decode_records(json_records, MAIN_COLUMNS)),
        warehouse,
        checkpoint_name,
        load_batch,
        every,
    )
