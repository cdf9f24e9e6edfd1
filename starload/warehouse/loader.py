"""Load a star schema from its definition: raw table first, then dimensions, then facts."""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.epochs import utc_date
from starload.operators.columns import union_all
from starload.session import run_concurrently
from starload.warehouse.catalog import LOAD_NO, Table, Warehouse, rebalance_for_write
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.facts import look_up_keys, resolve_keys
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup, Star
from starload.warehouse.narrowing import is_large

log = logging.getLogger(__name__)

FACT_DATE = "fact_date"

# Spark's default broadcast join threshold.
_SMALL_BYTES = 10 * 1024 * 1024
# For raw loads up to this size, a single task per dimension finds new members and assigns their keys.
SINGLE_TASK_BYTES = 16 * 1024 * 1024


class AlreadyLoadedError(RuntimeError):
    """Raised when an initial load finds existing rows in the raw table."""


@dataclass(frozen=True)
class StarLoader:
    """Loads a star schema in idempotent steps that share state only through persisted tables.

    A scheduler can therefore run each step as a separate task, and an interrupted load can be
    completed by rerunning it. A load reads and writes only its own partition of the raw and fact
    tables. ``raw_partitions`` adds partition columns to the raw table. ``unmatched`` is the key
    for values with no matching member: the default member's key, or None for null.
    """

    warehouse: Warehouse
    star: Star
    raw_partitions: Mapping[str, str] = field(default_factory=dict)
    unmatched: int | None = DEFAULT_KEY

    @property
    def raw_table(self) -> Table:
        return self.warehouse.table(
            self.star.raw_table, {LOAD_NO: "int", **self.raw_partitions}
        )

    @property
    def fact_table(self) -> Table:
        date_partition = {FACT_DATE: "date"} if self.star.time else {}
        return self.warehouse.table(
            self.star.fact_table, {LOAD_NO: "int", **date_partition}
        )

    def dimension_table(self, dimension: Dimension) -> DimensionTable:
        return DimensionTable(self.warehouse, dimension)

    def load(
        self,
        rows: DataFrame,
        create_databases: bool = True,
        create_dimension_tables: bool = True,
    ) -> None:
        """Run all steps of the initial load. Disable the ``create_*`` flags to skip setup that is already done."""
        if create_databases:
            self.warehouse.create_databases()
        initial_steps = [partial(self.write_first_raw, rows)]
        if create_dimension_tables:
            initial_steps.append(self.create_dimension_tables)
        run_concurrently(self.warehouse.spark, lambda step: step(), initial_steps)
        self.fill_star()

    def create_dimension_tables(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda d: self.dimension_table(d).create(),
            self.star.dimensions,
        )

    def write_first_raw(self, rows: DataFrame) -> None:
        """Write ``rows`` as load 1, raising ``AlreadyLoadedError`` if the raw table already has data."""
        self.raw_table.create(rows.schema)
        self.check_not_loaded()
        self.write_raw(rows)

    def check_not_loaded(self) -> None:
        if self.raw_table.loads():
            raise AlreadyLoadedError(f"{self.raw_table.name} already holds rows")

    def write_raw(self, rows: DataFrame, load_no: int = 1) -> None:
        log.info("Writing load %d to %s", load_no, self.raw_table.name)
        self.raw_table.replace_partitions(rows.withColumn(LOAD_NO, F.lit(load_no)))

    def fill_dimensions(self, load_no: int = 1) -> None:
        """Insert new dimension members from a load's stored raw rows."""
        log.info("Adding the members of load %d", load_no)
        self._for_each_dimension(DimensionTable.add_members, load_no)

    def fill_facts(self, load_no: int = 1, add_members: bool = False) -> None:
        """Write one fact per stored raw row of a load, creating the fact table if it is missing."""
        keys_by_dimension = self._for_each_dimension(
            partial(DimensionTable.keys_for, add_missing=add_members), load_no
        )
        raw_df = self._raw_of(load_no).select(*self.star.raw_columns)
        self.write_facts(
            look_up_keys(
                raw_df, self._lookups_in_order(), keys_by_dimension, self.unmatched
            ),
            load_no,
        )

    def fill_star(self, load_no: int = 1) -> None:
        """Load dimensions and facts in one step, matching the load against each dimension only once."""
        self.fill_facts(load_no, add_members=True)

    def write_facts(self, keyed_df: DataFrame, load_no: int) -> None:
        log.info("Writing load %d to %s", load_no, self.fact_table.name)
        facts_df = keyed_df.select(
            *self.star.fact_columns, F.lit(load_no).alias(LOAD_NO)
        )
        if self.star.time:
            facts_df = rebalance_for_write(
                facts_df.withColumn(FACT_DATE, utc_date(self.star.time)), FACT_DATE
            )
        self.fact_table.replace_partitions(facts_df)

    def raw(self) -> DataFrame:
        return self.raw_table.read().drop(LOAD_NO, *self.raw_partitions)

    def facts(self) -> DataFrame:
        return self.fact_table.read().select(*self.star.fact_columns)

    def members(self) -> dict[str, DataFrame]:
        """Return the members of each dimension, keyed by dimension name."""
        return {
            dimension.name: self.dimension_table(dimension).members()
            for dimension in self.star.dimensions
        }

    def flat_view(self) -> DataFrame:
        """Return the denormalized facts. A key that does not match exactly one member is an error."""
        return resolve_keys(
            self.facts(), self.star, self.members(), allow_null=self.unmatched is None
        )

    def describe(self) -> DataFrame:
        """Return one row per table in the star schema with its row count and, for dimensions, its key range."""

        def summarize_table(
            name: str, rows: DataFrame, key: str | None = None
        ) -> DataFrame:
            key_col = F.col(key) if key else F.lit(None).cast("bigint")
            aggregates = (
                F.count("*").alias("row_count"),
                F.min(key_col).alias("min_id"),
                F.max(key_col).alias("max_id"),
            )
            return rows.agg(F.lit(name).alias("table_name"), *aggregates)

        dimension_stats = [
            summarize_table(d.table, self.dimension_table(d).members(), d.key)
            for d in self.star.dimensions
        ]
        raw_stats = summarize_table(self.star.raw_table, self.raw())
        fact_stats = summarize_table(self.star.fact_table, self.facts())
        return union_all([raw_stats, *dimension_stats, fact_stats])

    def _raw_of(self, load_no: int) -> DataFrame:
        return self.raw_table.read().where(F.col(LOAD_NO) == load_no)

    def _lookups_in_order(self) -> list[Lookup]:
        """Return lookups in join order: broadcastable dimensions first, then the rest by descending size.

        Each lookup replaces values with a surrogate key, and Spark does not reorder outer joins,
        so this order minimizes the amount of text that is shuffled.
        """
        tables = {
            dimension.name: self.dimension_table(dimension).table
            for dimension in self.star.dimensions
        }
        sizes = {
            name: math.inf if is_large(table) else table.size_in_bytes()
            for name, table in tables.items()
        }

        def sort_key(lookup: Lookup) -> tuple:
            size = sizes[lookup.dimension.name]
            return size > _SMALL_BYTES, -size, not lookup.dimension.long_values

        return sorted(self.star.lookups, key=sort_key)

    def _for_each_dimension(self, step: Callable, load_no: int) -> dict:
        """Run a ``DimensionTable`` method on a load for all dimensions concurrently and return results by name."""
        raw_df = self._raw_of(load_no)
        is_small_load = self.raw_table.size_in_bytes(load_no) <= SINGLE_TASK_BYTES

        def run_step(dimension: Dimension):
            return step(
                self.dimension_table(dimension),
                raw_df,
                self.star.roles(dimension),
                few_rows=is_small_load,
            )

        names = [dimension.name for dimension in self.star.dimensions]
        return dict(
            zip(
                names,
                run_concurrently(self.warehouse.spark, run_step, self.star.dimensions),
            )
        )
