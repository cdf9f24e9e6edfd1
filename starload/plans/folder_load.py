"""Incrementally load a folder of CSV files into a star schema, once per file, via scheduled runs or a watcher."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.positions import POSITION
from starload.plans.incremental import IncrementalLoad
from starload.plans.inferred import FieldRegister
from starload.plans.pipeline import Delivery, LoadOptions
from starload.sources.files import FILE_VERSION, list_file_versions
from starload.warehouse.catalog import LOAD_NO, Warehouse
from starload.warehouse.journal import DeliveryError, Journal
from starload.warehouse.narrowing import read_matching


class LoadedFiles:
    """Tracks which load ingested each file in ``raw.loaded_files``, keyed by path, size and modification time."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("raw.loaded_files", {LOAD_NO: "int"})

    def new_for(self, files: DataFrame, load_no: int) -> tuple[DataFrame, list[str]]:
        """Return the ``list_file_versions`` rows no other load ingested, and their paths (a scan lists them anyway)."""
        if self.table.exists():
            already_loaded = read_matching(self.table, files, FILE_VERSION).where(
                F.col(LOAD_NO) != load_no
            )
            files = files.join(already_loaded, FILE_VERSION, "left_anti")
        arrow_table = files.toArrow()
        return (
            files.sparkSession.createDataFrame(arrow_table),
            arrow_table["file_path"].to_pylist(),
        )

    def add(self, files: DataFrame, load_no: int) -> None:
        self.table.replace_partitions(
            files.coalesce(1).withColumn(LOAD_NO, F.lit(load_no))
        )


class FolderLoad:
    """Runs an ``IncrementalLoad`` over the files that earlier loads have not ingested.

    Scheduled runs and watchers share the list of loaded files, so either can take over from the other, even with a
    new checkpoint. With ``options.keep_origin``, a load's records at the same Kafka position are ranked by file,
    using the sort key that ``arrival`` derives from the path; otherwise they are ranked by content, ascending.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        options: LoadOptions = LoadOptions(),
        arrival: Callable[[Column], Column] = lambda path: path,
    ):
        dedup_order = (
            [arrival(F.col("file_path")), "record_no"] if options.keep_origin else []
        )
        position = [options.names.get(name, name) for name in POSITION]
        self._star = IncrementalLoad(
            warehouse,
            options.star,
            dedup_order,
            position=position,
            unmatched=options.unmatched,
        )
        self._warehouse = warehouse
        self._options = options
        self._files = LoadedFiles(warehouse)
        self._started = Journal(warehouse, "dw.started_loads")
        self.loader = self._star.loader
        self.unknown_fields = FieldRegister(warehouse.table("raw.unknown_fields"))

    def load(
        self, folder: str, load_no: int | None = None, files: DataFrame | None = None
    ) -> None:
        """Run all load steps; see ``write_raw`` for the arguments."""
        if load_no := self.write_raw(folder, load_no, files):
            self.loader.fill_star(load_no)
            self._finish(load_no)

    def write_raw(
        self, folder: str, load_no: int | None = None, files: DataFrame | None = None
    ) -> int | None:
        """Write the raw records of the new files among ``files``, which defaults to all files in ``folder``.

        ``load_no`` defaults to the next load number. Returns the load number, or None if there is nothing to do.
        """
        spark = self._warehouse.spark
        target_load_no = (
            max(self._star.journal.finished(), default=0) + 1
            if load_no is None
            else load_no
        )
        files, paths = self._files.new_for(
            list_file_versions(spark, folder) if files is None else files,
            target_load_no,
        )
        if not paths and load_no is None:
            return None
        delivery = Delivery.read(
            spark, folder, self._options, paths, self.unknown_fields.assign
        )
        if (
            fingerprint := self._star.write_raw(delivery.cleaned, target_load_no)
        ) is None:
            return None
        delivery.store_rejects(self._warehouse, target_load_no)
        self._files.add(files, target_load_no)
        self._started.add(target_load_no, fingerprint, source=str(folder))
        return target_load_no

    def fill_dimensions(self, load_no: int) -> None:
        if self._is_open(load_no):
            self.loader.fill_dimensions(load_no)

    def fill_facts(self, load_no: int) -> None:
        """Write the facts and any missing dimension members, then mark the load as finished."""
        if self._is_open(load_no):
            self.loader.fill_star(load_no)
            self._finish(load_no)

    def raw(self) -> DataFrame:
        """Return the raw rows with the unknown fields from all loads, even if this session's catalog lacks them."""
        self.loader.raw_table.add_columns(self.unknown_fields.schema())
        return self.loader.raw()

    def _is_open(self, load_no: int) -> bool:
        if load_no not in self._started.finished():
            raise DeliveryError(
                f"the raw rows of load {load_no} have to be written first"
            )
        return load_no not in self._star.journal.finished()

    def _finish(self, load_no: int) -> None:
        start_entry = self._started.entry(load_no)
        self._star.journal.add(load_no, start_entry.fingerprint, start_entry.source)
