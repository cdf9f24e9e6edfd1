"""Schema evolution for flattened JSON: add columns as later loads introduce new fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.values import quoted
from starload.operators.columns import deduplicate_names, create_small_df
from starload.operators.json_decode import COLUMN_TYPES, Field, decode_json
from starload.operators.json_profile import infer_fields
from starload.operators.structs import MAX_FIELDS, collect_fields
from starload.warehouse.catalog import LOAD_NO, Warehouse

_REGISTRY_SCHEMA = (
    f"cell string, field string, data_type string, column_name string, {LOAD_NO} int"
)


class EvolvingTable:
    """A table with one column per top-level JSON field and data type that has had non-null values in any load.

    A type change adds a new column, so no values are lost and existing files are never rewritten.
    Columns absent from a load are null for its rows. Objects, arrays and mixed-type values are
    stored as JSON strings. The ``<name>_columns`` registry records each column's source.

    ``json_columns`` maps labels to the input's JSON columns; other columns are stored unchanged.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, json_columns: Mapping[str, str]
    ):
        self._spark = warehouse.spark
        self._cells = json_columns
        self._table = warehouse.table(name, {LOAD_NO: "int"})
        self._register = warehouse.table(f"{name}_columns", {LOAD_NO: "int"})
        self._register.create(StructType.fromDDL(_REGISTRY_SCHEMA))

    def load(self, rows: DataFrame, load_no: int, max_fields: int = MAX_FIELDS) -> None:
        """Write one load. New columns are registered before the rows are written, so retries are safe."""
        non_null_fields = infer_fields(rows, self._cells, nested=False).where(
            F.col("non_null") > 0
        )
        field_keys = [
            (
                row.cell,
                row.names[0],
                row.data_type if row.data_type in COLUMN_TYPES else "string",
            )
            for row in collect_fields(non_null_fields, max_fields)
        ]
        column_names = {
            (row.cell, row.field, row.data_type): row.column_name
            for row in self._columns()
        }
        if new_keys := [key for key in field_keys if key not in column_names]:
            new_names = deduplicate_names(
                map("_".join, new_keys),
                taken=[*column_names.values(), *rows.columns, LOAD_NO],
            )
            column_names |= zip(new_keys, new_names)
            entries = [(*key, column_names[key], load_no) for key in new_keys]
            self._register.append(
                create_small_df(self._spark, entries, _REGISTRY_SCHEMA)
            )

        fields = {json_column: [] for json_column in self._cells.values()}
        for label, field, data_type in field_keys:
            fields[self._cells[label]].append(
                Field(column_names[label, field, data_type], field, data_type)
            )
        null_columns = {
            name: F.lit(None).cast(key[-1])
            for key, name in column_names.items()
            if key not in field_keys
        }
        flattened = (
            decode_json(rows, fields)
            .drop(*fields)
            .withColumns({**null_columns, LOAD_NO: F.lit(load_no)})
        )
        self._table.create(flattened.schema).add_columns(
            flattened.schema
        ).replace_partitions(flattened)

    def read(self) -> DataFrame:
        """Read all loads with the full schema, even if the session catalog does not have the columns yet."""
        schema = StructType()
        for column in self._columns():
            schema.add(column.column_name, COLUMN_TYPES[column.data_type])
        return self._table.add_columns(schema).read()

    def column_report(self) -> DataFrame:
        """Return the column registry with each column's ``non_null`` row count."""
        counts = [
            F.struct(F.lit(row.column_name), F.count(quoted(row.column_name)))
            for row in self._columns()
        ]
        report = (
            F.array(*counts)
            .cast("array<struct<column_name: string, non_null: bigint>>")
            .alias("report")
        )
        non_null_counts = (
            self.read().agg(report, F.count("*")).select(F.inline("report"))
        )
        return self._register.read().join(non_null_counts, "column_name")

    def _columns(self) -> list[Row]:
        return sorted(
            self._register.read().collect(),
            key=lambda row: (row[LOAD_NO], row.column_name),
        )
