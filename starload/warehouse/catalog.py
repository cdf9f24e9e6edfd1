"""Manage the databases and Parquet tables under a warehouse path."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.values import quoted, sql_literal
from starload.session import (
    create_folder,
    folder_size,
    has_visible_entries,
    path_exists,
    qualify_path,
    new_scratch_path,
)

log = logging.getLogger(__name__)

DATABASES = ("raw", "dw")

# Most tables are partitioned by the load that wrote their rows. Load numbers start at 1.
LOAD_NO = "load_no"


@dataclass(frozen=True)
class Table:
    """An external table backed by a folder of Parquet files; ``partition_by`` maps column names to types.

    ``bucket_by`` is a (column, bucket count) pair that lets joins on that column read the table without a shuffle.
    Only the folder needs to persist: if the table is missing from a session's catalog, it is
    registered from the existing files. Concurrent writes to a table are not supported.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    bucket_by: tuple[str, int] | None = None

    def create(self, schema: StructType) -> "Table":
        """Register the table, including any existing data in its folder, unless it is already in the catalog."""
        if self.spark.catalog.tableExists(self.name):
            return self
        data_columns = StructType(
            [column for column in schema if column.name not in self.partition_by]
        ).toNullable()
        columns_ddl = ", ".join(
            [
                data_columns.toDDL(),
                *(
                    f"{name} {data_type}"
                    for name, data_type in self.partition_by.items()
                ),
            ]
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        if self.bucket_by:
            partitioning += " CLUSTERED BY ({}) INTO {} BUCKETS".format(*self.bucket_by)
        location_exists = path_exists(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"{partitioning} LOCATION {sql_literal(self.location)}"
        )
        if not location_exists:
            create_folder(self.spark, self.location)
        elif self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def add_columns(self, schema: StructType) -> "Table":
        """Add any columns of ``schema`` missing from the table; they read as null from files that lack them."""
        existing_columns = set(self.read().columns)
        if missing := [
            column for column in schema if column.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing).toNullable().toDDL()})"
            )
        return self

    def widened(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema with any new columns in ``df``, and return ``df`` with its missing columns as nulls."""
        self._attach()
        table_schema = self.create(df.schema).add_columns(df.schema).read().schema
        return df.withColumns(
            {
                f.name: F.lit(None).cast(f.dataType)
                for f in table_schema
                if f.name not in df.columns
            }
        )

    def exists(self) -> bool:
        """Return whether a write to the table has ever completed."""
        return has_visible_entries(self.spark, self.location)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are included."""
        self._attach()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions(self) -> list[dict[str, str]]:
        """Return the values of every partition as strings, without scanning any data."""
        if not self.exists():
            return []
        self._attach()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            dict(part.split("=") for part in row[0].split("/"))
            for row in partition_rows
        ]

    def loads(self) -> set[int]:
        """Return the distinct values of the first partition column as integers."""
        return {
            int(partition[next(iter(self.partition_by))])
            for partition in self.partitions()
        }

    def size_in_bytes(self, load_no: int | None = None) -> int:
        """Return the size of the table, or of the partition for ``load_no`` if given."""
        folder = (
            self.location
            if load_no is None
            else f"{self.location}/{next(iter(self.partition_by))}={load_no}"
        )
        return folder_size(self.spark, folder) if path_exists(self.spark, folder) else 0

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and creating the table if needed."""
        self._arranged(df).write.insertInto(self.name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the new files and swaps them in on commit, so ``df`` may be derived from
        this table, and a job that fails before the commit leaves the table unchanged.
        """
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions to replace")
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def clear_partitions(self, partitions: Sequence[Mapping[str, object]]) -> None:
        """Truncate the given partitions and drop them from the catalog."""
        specs = [
            ", ".join(
                f"{name} = {sql_literal(partition[name])}" for name in self.partition_by
            )
            for partition in partitions
        ]
        if not specs:
            return
        null_columns = ", ".join(
            "NULL" for name in self.read().columns if name not in self.partition_by
        )
        for spec in specs:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {null_columns} WHERE false"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(f'PARTITION ({spec})' for spec in specs)}"
        )

    def _attach(self) -> None:
        if not self.spark.catalog.tableExists(self.name) and path_exists(
            self.spark, self.location
        ):
            self.create(self.spark.read.parquet(self.location).schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        self.create(df.schema)
        columns = self.spark.table(self.name).columns
        if set(df.columns) != set(columns):
            raise ValueError(f"{self.name} has the columns {columns}, not {df.columns}")
        return df.selectExpr(*map(quoted, columns))


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by the partition columns before a write to produce fewer, evenly sized files.

    Unlike ``repartition``, a rebalance splits skewed partitions that are too large for one task.
    """
    return df.hint("rebalance", *partition_columns)


@dataclass(frozen=True)
class Warehouse:
    """The ``raw`` and ``dw`` databases, each in its own folder under ``path``.

    ``prefix`` is prepended to the database names so that one catalog can hold multiple
    warehouses.
    """

    spark: SparkSession
    path: str
    prefix: str = ""

    def create_databases(self) -> "Warehouse":
        for database in DATABASES:
            name = self.prefix + database
            location = self.folder(database)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(location)}"
            )
            actual_location = qualify_path(
                self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
            )
            if actual_location != location:
                raise ValueError(
                    f"database {name} already exists at {actual_location}, not at {location}"
                )
        return self

    def folder(self, *parts: str) -> str:
        return "/".join([self._root, *parts])

    def table(self, name: str, partition_by: Mapping[str, str] | None = None) -> Table:
        """Return a handle for the table named ``database.table``, which need not exist yet."""
        return Table(
            self.spark,
            self.prefix + name,
            self.folder(*name.split(".")),
            partition_by or {},
        )

    @cached_property
    def _root(self) -> str:
        return qualify_path(self.spark, self.path).rstrip("/")


def create_scratch_warehouse(
    spark: SparkSession, create_databases: bool = True
) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, with a unique path and database prefix."""
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        prefix=f"run_{uuid.uuid4().hex[:12]}_",
    )
    log.info("Storing tables under %s", warehouse.path)
    return warehouse.create_databases() if create_databases else warehouse
