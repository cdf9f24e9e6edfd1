"""Clean up adopted dimensions: deduplicate members, remove invalid ones and remap the affected facts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.values import any_of, isin_null_safe
from starload.operators.columns import distinct_values
from starload.operators.groups import with_group_totals
from starload.session import checkpoint, run_concurrently
from starload.warehouse.catalog import LOAD_NO, Table, Warehouse, rebalance_for_write
from starload.warehouse.dimensions import ADOPTED_LOAD, DimensionTable
from starload.warehouse.facts import join_on_key
from starload.warehouse.model import DEFAULT_KEY, Lookup


def merge_faulty_members(
    warehouse: Warehouse, fact_table: Table, lookups: Sequence[Lookup]
) -> None:
    """Remap foreign keys in ``fact_table`` to the surviving members, then delete duplicate and invalid members.

    This order preserves referential integrity throughout and lets a rerun complete an interrupted run.
    ``lookups`` must list every foreign key to these dimensions, so no other fact table may reference them.
    """
    tables = {
        lookup.dimension.name: DimensionTable(warehouse, lookup.dimension)
        for lookup in lookups
    }
    key_mappings = dict(
        zip(
            tables,
            run_concurrently(warehouse.spark, _build_key_mapping, tables.values()),
        )
    )
    _remap_fact_keys(fact_table, lookups, key_mappings)

    def delete_remapped_members(name: str) -> None:
        table = tables[name]
        mapped_members = _get_adopted_members(table).join(
            key_mappings[name], table.dimension.key, "left"
        )
        table.delete_members(mapped_members, F.col("keep_id").isNotNull())

    run_concurrently(warehouse.spark, delete_remapped_members, tables)


def _get_adopted_members(table: DimensionTable) -> DataFrame:
    """Return the adopted members. Only these need cleanup, as regular loads never add invalid or duplicate ones."""
    return table.stored().where(F.col(LOAD_NO) == ADOPTED_LOAD)


def _build_key_mapping(table: DimensionTable) -> DataFrame:
    """Map keys to ``keep_id``: duplicates to the lowest key with the same values, invalid members to the default."""
    key = F.col(table.dimension.key)
    columns = list(table.dimension.columns)
    members = _get_adopted_members(table)
    is_valid = table.dimension.is_member(columns)
    valid = with_group_totals(
        members.where(is_valid),
        columns,
        {"keep_id": F.min(key)},
        spread_by=[table.dimension.key],
    )
    mapped_members = valid.unionByName(
        members.where(~is_valid).withColumn("keep_id", F.lit(DEFAULT_KEY))
    )
    return checkpoint(
        mapped_members.where((key != F.col("keep_id")) & (key != DEFAULT_KEY)).select(
            key, "keep_id"
        )
    )


def _remap_fact_keys(
    fact_table: Table, lookups: Sequence[Lookup], key_mappings: Mapping[str, DataFrame]
) -> None:
    """Apply ``key_mappings``, rewriting the partitions that reference a duplicate or invalid member."""
    joined = facts = fact_table.read()
    for lookup in lookups:
        joined = join_on_key(
            joined,
            key_mappings[lookup.dimension.name].toDF(lookup.key, f"_new_{lookup.key}"),
            lookup.key,
        )
    changed = joined.where(
        any_of(F.col(f"_new_{lookup.key}").isNotNull() for lookup in lookups)
    )
    affected_partitions = checkpoint(
        changed.select(*fact_table.partition_by).distinct()
    )
    for name in fact_table.partition_by:
        joined = joined.where(
            isin_null_safe(name, distinct_values(affected_partitions, name))
        )
    keys = {
        lookup.key: F.coalesce(f"_new_{lookup.key}", lookup.key) for lookup in lookups
    }
    fact_table.replace_partitions(
        rebalance_for_write(
            joined.withColumns(keys).select(facts.columns), *fact_table.partition_by
        )
    )
