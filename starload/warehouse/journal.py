"""Journal of completed loads, used to detect duplicate and conflicting deliveries."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starload.functions.values import quoted
from starload.operators.columns import create_single_row_df
from starload.warehouse.catalog import LOAD_NO, Warehouse


class DeliveryError(ValueError):
    """Raised when a delivery arrives out of order or reuses the number of a different delivery."""


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate checksum expression for ``df`` that is independent of row and column order."""
    row_hash = F.xxhash64(
        F.to_json(F.struct(*map(quoted, sorted(df.columns))), {"timeZone": "UTC"})
    )
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).alias(
        "fingerprint"
    )


class Journal:
    """Tracks completed loads in table ``name``, one partition each, with a ``fingerprint`` and optional ``source``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, {LOAD_NO: "int"})

    def create(self) -> "Journal":
        self.table.create(self._entry(0, "", None).schema)
        return self

    def finished(self) -> set[int]:
        return self.table.loads()

    def entry(self, load_no: int) -> Row:
        return self.table.read().where(F.col(LOAD_NO) == load_no).first()

    def is_repeat(
        self, load_no: int, checksum: str, completed_loads: Collection[int]
    ) -> bool:
        """Return whether this load has already completed with the same checksum.

        Raises ``DeliveryError`` if the checksum differs or a new load is out of order.
        """
        if load_no in completed_loads and self.entry(load_no).fingerprint != checksum:
            raise DeliveryError(
                f"load {load_no} was finished with other records; give these a new number"
            )
        if load_no not in completed_loads and load_no < max(
            completed_loads, default=load_no
        ):
            raise DeliveryError(
                f"loads must ascend, so load {load_no} cannot follow load {max(completed_loads)}"
            )
        return load_no in completed_loads

    def add(self, load_no: int, checksum: str, source: str | None = None) -> None:
        self.table.replace_partitions(self._entry(load_no, checksum, source))

    def remove(self, load_no: int) -> None:
        if load_no in self.finished():
            self.table.clear_partitions([{LOAD_NO: load_no}])

    def _entry(self, load_no: int, checksum: str, source: str | None) -> DataFrame:
        values = (
            F.current_timestamp(),
            F.lit(checksum),
            F.lit(source).cast("string"),
            F.lit(load_no),
        )
        return create_single_row_df(self.table.spark, *values).toDF(
            "noted_at", "fingerprint", "source", LOAD_NO
        )
