"""Merge two stored star schemas whose surrogate keys were assigned independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.columns import create_single_row_df
from starload.session import checkpoint, run_concurrently
from starload.warehouse.catalog import LOAD_NO
from starload.warehouse.facts import join_on_key, look_up_keys
from starload.warehouse.loader import StarLoader
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup


def merge_star_schemas(target: StarLoader, source: StarLoader) -> int:
    """Merge the members and facts of ``source`` into ``target`` and return the load number assigned to those facts.

    Existing members of ``target`` keep their surrogate keys, and new members are numbered after them. ``source`` is
    not modified and its raw rows are not copied. Merges use load numbers descending from -1 to avoid colliding with
    future loads. The merge is idempotent: merging the same source again replaces its facts.
    """

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        members = source.dimension_table(dimension).members()
        member_lookup = Lookup("new_key", dimension, list(dimension.columns))
        keys = target.dimension_table(dimension).keys_for(
            members, [member_lookup], add_missing=True
        )
        return checkpoint(
            look_up_keys(members, [member_lookup], {dimension.name: keys}).select(
                dimension.key, "new_key"
            )
        )

    dimensions = target.star.dimensions
    key_mappings = dict(
        zip(
            [d.name for d in dimensions],
            run_concurrently(target.warehouse.spark, build_key_mapping, dimensions),
        )
    )
    facts = source.facts()
    for lookup in target.star.lookups:
        facts = join_on_key(
            facts,
            key_mappings[lookup.dimension.name].toDF(lookup.key, "new_key"),
            lookup.key,
        )
        new_key = F.when(F.col(lookup.key) == DEFAULT_KEY, DEFAULT_KEY).otherwise(
            F.col("new_key")
        )
        facts = facts.withColumn(lookup.key, new_key).drop("new_key")
    load_no = _resolve_load_number(target, source.fact_table.location)
    target.write_facts(facts, load_no)
    return load_no


def _resolve_load_number(target: StarLoader, source_path: str) -> int:
    registry = target.warehouse.table("dw.merged_stars", {LOAD_NO: "int"})
    if (
        existing := registry.exists()
        and registry.read().where(F.col("source") == source_path).first()
    ):
        return existing[LOAD_NO]
    load_no = min(registry.loads(), default=0) - 1
    registry.append(
        create_single_row_df(
            target.warehouse.spark,
            F.lit(source_path).alias("source"),
            F.lit(load_no).alias(LOAD_NO),
        )
    )
    return load_no
