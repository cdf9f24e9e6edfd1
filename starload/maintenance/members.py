"""Maintain dimensions whose surrogate keys were assigned by earlier loads."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.columns import distinct_values
from starload.session import checkpoint, run_concurrently
from starload.warehouse.catalog import LOAD_NO
from starload.warehouse.dimensions import (
    ADOPTED_LOAD,
    DEFAULT_LOAD,
    DIGEST,
    DimensionTable,
    deduplicate_members,
)
from starload.warehouse.facts import look_up_keys
from starload.warehouse.model import Dimension, Lookup

LAST_SEEN = "last_seen"


def with_origin(dim_table: DimensionTable) -> DataFrame:
    """Return the dimension members with an ``origin`` column: 'stored' (imported), 'new' or 'default'."""
    load_no = F.col(LOAD_NO)
    origin = (
        F.when(load_no == ADOPTED_LOAD, "stored")
        .when(load_no == DEFAULT_LOAD, "default")
        .otherwise("new")
    )
    return dim_table.stored().withColumn("origin", origin).drop(LOAD_NO, DIGEST)


def look_up_stored_keys(
    df: DataFrame,
    lookups: Sequence[Lookup],
    stored_members: Mapping[str, DataFrame],
    unmatched: int | None = None,
) -> DataFrame:
    """Look up surrogate keys among existing members, using the lowest key for duplicate members."""
    dimensions = {lookup.dimension.name: lookup.dimension for lookup in lookups}
    key_dfs = run_concurrently(
        df.sparkSession,
        lambda name: deduplicate_members(stored_members[name], dimensions[name]),
        dimensions,
    )
    return look_up_keys(df, lookups, dict(zip(dimensions, key_dfs)), unmatched)


def with_last_seen(dimension: Dimension) -> Dimension:
    """Return a copy of the dimension with an additional ``last_seen`` attribute, initially null."""

    def build_attributes(*values):
        base_attributes = dimension.attributes(*values) if dimension.attributes else {}
        return {**base_attributes, LAST_SEEN: F.lit(None).cast("bigint")}

    return replace(dimension, attributes=build_attributes)


def upsert_last_seen(
    dim_table: DimensionTable, df: DataFrame, lookup: Lookup, time: str
) -> None:
    """Insert new members from ``df`` and advance ``last_seen``, overwriting only the load partitions that change."""
    natural_key_cols = list(dim_table.dimension.columns)
    latest_df = df.groupBy(*lookup.sources).agg(F.max(time).alias("_seen"))
    seen_df = checkpoint(latest_df.where(dim_table.dimension.is_member(lookup.sources)))
    dim_table.add_members(seen_df, [lookup])
    joined_df = dim_table.stored().join(
        seen_df.toDF(*natural_key_cols, "_seen"), natural_key_cols, "left"
    )
    last_seen = F.greatest(LAST_SEEN, "_seen")
    if changed_loads := distinct_values(
        joined_df.where(~last_seen.eqNullSafe(F.col(LAST_SEEN))), LOAD_NO
    ):
        updated_df = joined_df.where(F.col(LOAD_NO).isin(changed_loads)).withColumn(
            LAST_SEEN, last_seen
        )
        dim_table.table.replace_partitions(updated_df.drop("_seen"))
