"""Merge-on-read tables that append updates, so write cost scales with the update rather than the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.groups import top_n_per_group
from starload.warehouse.catalog import Table, Warehouse, rebalance_for_write
from starload.warehouse.journal import DeliveryError

LAYER, IS_BASE = "layer", "is_base"


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores each update as a numbered delta layer and merges layers on read using ``combine``.

    Once there are ``min_layers`` deltas whose total size reaches that of the base, all layers are compacted into a
    new base. This keeps write amplification low and limits reads to roughly twice the merged size. A base supersedes
    all layers up to its number, so a run that fails before clearing them does not cause double counting.
    """

    warehouse: Warehouse
    name: str
    combine: Callable[[DataFrame], DataFrame]
    min_layers: int = 16

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name, {LAYER: "int", IS_BASE: "boolean"})

    def create(self, schema: StructType) -> None:
        self.table.create(schema)

    def next_layer(self) -> int:
        return max(self.table.loads(), default=0) + 1

    def add(self, df: DataFrame, layer: int | None = None) -> None:
        """Write an update as the next layer, or overwrite ``layer`` if given."""
        base_layer, delta_layers = self._visible()
        layer = (
            max(delta_layers, default=base_layer or 0) + 1 if layer is None else layer
        )
        if base_layer is not None and layer < base_layer:
            raise DeliveryError(
                f"layers must ascend, so layer {layer} of {self.name} cannot follow layer {base_layer}"
            )
        self._write(df, layer, is_base=False)
        if len({*delta_layers, layer}) >= self.min_layers:
            base_bytes = (
                0 if base_layer is None else self.table.size_in_bytes(base_layer)
            )
            if self.table.size_in_bytes() >= 2 * base_bytes:
                self.compact()

    def read(self) -> DataFrame:
        df, (base_layer, _) = self.table.read(), self._visible()
        if base_layer is not None:
            df = df.where(
                (F.col(LAYER) > base_layer)
                | (F.col(LAYER) == base_layer) & F.col(IS_BASE)
            )
        return self.combine(df).drop(LAYER, IS_BASE)

    def compact(self) -> None:
        if delta_layers := self._visible()[1]:
            self._write(self.read(), max(delta_layers), is_base=True)
            new_base = {LAYER: str(max(delta_layers)), IS_BASE: "true"}
            self.table.clear_partitions(
                [
                    partition
                    for partition in self.table.partitions()
                    if partition != new_base
                ]
            )

    def _visible(self) -> tuple[int | None, list[int]]:
        """Return the layer numbers of the latest base (or None) and the deltas after it."""
        layers = [
            (int(partition[LAYER]), partition[IS_BASE] == "true")
            for partition in self.table.partitions()
        ]
        base_layer = max((layer for layer, is_base in layers if is_base), default=None)
        return base_layer, [
            layer for layer, _ in layers if base_layer is None or layer > base_layer
        ]

    def _write(self, df: DataFrame, layer: int, is_base: bool) -> None:
        self.table.replace_partitions(
            rebalance_for_write(df).withColumns(
                {LAYER: F.lit(layer), IS_BASE: F.lit(is_base)}
            )
        )


def latest_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that upserts on ``keys``, keeping the row from the latest layer."""
    return lambda df: top_n_per_group(df, keys, [F.desc(LAYER)], place="_place").drop(
        "_place"
    )
