"""Load each delivered CSV file once, deduplicating redelivered files by content digest."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.messages import is_valid_message
from starload.plans.extract import MAIN_COLUMNS, decode_records
from starload.plans.transform import transform
from starload.session import checkpoint
from starload.sources.csv_files import read_csv_cells
from starload.sources.files import FILE_VERSION, list_file_versions
from starload.sources.lines import content_digests
from starload.warehouse.catalog import LOAD_NO, Warehouse

_REGISTRY_SCHEMA = (
    "file_path string, file_size bigint, modified_at bigint, digest string, "
    "status string, first_path string, records_read bigint, rows_loaded bigint"
)


class FileLoader:
    """Appends the cleaned records of new files to ``raw.raw_data`` and lists files in ``raw.file_register``.

    A file that is registered with its path, size and time of change is not opened again, so a run
    costs what its new files cost, however many old ones lie in the folder. New files are taken
    ``files_per_load`` at a time, in the order that ``arrival`` derives from their paths.

    A load writes its register entries last. One that stops before then has loaded nothing as far
    as the next one is concerned, which takes over its number and replaces its raw rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        arrival: Callable[[Column], Column] = lambda path: path,
        files_per_load: int = 20_000,
    ):
        self._spark = warehouse.spark
        self._files_per_load = files_per_load
        self._arrival = F.struct(
            arrival(F.col("file_path")).alias("arrival"), "file_path"
        )
        self.raw = warehouse.table("raw.raw_data", {LOAD_NO: "int"})
        self.register = warehouse.table("raw.file_register", {LOAD_NO: "int"})
        self.register.create(StructType.fromDDL(_REGISTRY_SCHEMA))

    def load_folder(self, folder: str) -> None:
        """Register any new or modified files in the folder and load those with previously unseen content."""
        versions = list_file_versions(self._spark, folder)
        is_done = False
        while not is_done:
            unregistered = versions.join(
                self.register.read(), FILE_VERSION, "left_anti"
            )
            batch = checkpoint(
                unregistered.orderBy(self._arrival).limit(self._files_per_load)
            )
            if paths := [row.file_path for row in batch.collect()]:
                self._load(folder, checkpoint(self._classify(folder, batch, paths)))
            is_done = len(paths) < self._files_per_load

    def _classify(
        self, folder: str, files: DataFrame, paths: Sequence[str]
    ) -> DataFrame:
        """Add each file's ``digest``, ``status`` and ``first_path`` (the first file seen with the same content)."""
        with_digests = files.join(
            content_digests(self._spark, folder, paths), "file_path", "left"
        )
        with_digests = with_digests.withColumn(
            "digest", F.coalesce("digest", F.lit("empty"))
        )
        # The window is bounded by files_per_load rows, and the registry has one loaded file per digest.
        earliest_path = F.min(self._arrival).over(Window.partitionBy("digest"))[
            "file_path"
        ]
        loaded_files = (
            self.register.read()
            .where(F.col("status") == "loaded")
            .select("digest", "first_path")
        )
        joined = with_digests.withColumn("earliest", earliest_path).join(
            loaded_files, "digest", "left"
        )
        is_new = F.col("first_path").isNull() & (
            F.col("file_path") == F.col("earliest")
        )
        status = F.when(is_new, "loaded").otherwise("duplicate").alias("status")
        first_path = F.coalesce("first_path", "earliest").alias("first_path")
        return joined.select(*FILE_VERSION, "digest", status, first_path)

    def _load(self, folder: str, files: DataFrame) -> None:
        load_no = max(self.register.loads(), default=0) + 1
        new_paths = [row.file_path for row in files.collect() if row.status == "loaded"]
        records = checkpoint(
            decode_records(
                read_csv_cells(self._spark, folder, only=new_paths), MAIN_COLUMNS
            )
        )
        self.raw.replace_partitions(
            transform(records).withColumn(LOAD_NO, F.lit(load_no))
        )

        counts = F.count("*").alias("records_read"), F.count_if(
            is_valid_message()
        ).alias("rows_loaded")
        entries = files.join(
            records.groupBy("file_path").agg(*counts), "file_path", "left"
        ).fillna(0)
        self.register.replace_partitions(entries.withColumn(LOAD_NO, F.lit(load_no)))
