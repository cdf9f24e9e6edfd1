"""Fact table maintenance: backfill keys for late-arriving dimension members and enforce retention."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.epochs import utc_date
from starload.functions.values import any_of, isin_null_safe
from starload.operators.columns import distinct_values
from starload.session import checkpoint
from starload.warehouse.catalog import Table
from starload.warehouse.facts import look_up_keys
from starload.warehouse.loader import FACT_DATE, StarLoader
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup
from starload.warehouse.updates import delete_rows

KEYS_REPAIRED = "keys_repaired"


def with_pending_values(facts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add ``pending_*`` columns holding valid member values whose lookup resolved to the default key.

    The lookups' source columns are dropped; a later repair needs neither them nor the raw table.
    """
    pending_values = {
        pending: F.when(
            (F.col(lookup.key) == DEFAULT_KEY)
            & lookup.dimension.is_member(lookup.sources),
            F.col(source),
        )
        for lookup in lookups
        for source, pending in zip(lookup.sources, _pending_columns(lookup))
    }
    source_columns = [source for lookup in lookups for source in lookup.sources]
    return facts.withColumns({**pending_values, KEYS_REPAIRED: F.lit(0)}).drop(
        *source_columns
    )


def repair_keys(
    fact_table: Table, lookups: Sequence[Lookup], members: Mapping[str, DataFrame]
) -> None:
    """Backfill the keys of late-arriving ``members`` into facts prepared by ``with_pending_values``.

    Only facts with pending values are joined, and only partitions with repaired keys are rewritten.
    """
    [partition_column] = fact_table.partition_by
    facts = fact_table.read()
    is_pending = any_of(
        F.col(_pending_columns(lookup)[0]).isNotNull() for lookup in lookups
    )
    retry_lookups = [
        replace(lookup, key=f"_new_{lookup.key}", sources=_pending_columns(lookup))
        for lookup in lookups
    ]
    retried = checkpoint(
        look_up_keys(facts.where(is_pending), retry_lookups, members, unmatched=None)
    )

    match_flags = [F.col(retry.key).isNotNull() for retry in retry_lookups]
    updates = {
        KEYS_REPAIRED: sum(
            (is_matched.cast("int") for is_matched in match_flags), F.col(KEYS_REPAIRED)
        )
    }
    for lookup, retry, is_matched in zip(lookups, retry_lookups, match_flags):
        updates[lookup.key] = F.coalesce(retry.key, lookup.key)
        updates |= {
            pending: F.when(~is_matched, F.col(pending)) for pending in retry.sources
        }
    if affected_partitions := distinct_values(
        retried.where(any_of(match_flags)), partition_column
    ):
        repaired = facts.where(~is_pending).unionByName(
            retried.withColumns(updates).select(facts.columns)
        )
        fact_table.replace_partitions(
            repaired.where(isin_null_safe(partition_column, affected_partitions))
        )


def expire_facts(loader: StarLoader, keep_ms: int) -> None:
    """Delete facts that are more than ``keep_ms`` older than the latest fact.

    Fully expired date partitions are dropped; only the cutoff date is rewritten.
    """
    facts = loader.fact_table.read()
    event_time = F.col(loader.star.time)
    latest_time = facts.agg(F.max(event_time)).first()[0]
    if latest_time is not None:
        cutoff = F.lit(latest_time - keep_ms).cast("bigint")
        is_after_cutoff_date = (F.col(FACT_DATE) > utc_date(cutoff)).eqNullSafe(True)
        delete_rows(
            loader.fact_table, facts.where(~is_after_cutoff_date), event_time < cutoff
        )


def count_member_references(loader: StarLoader, dimension: Dimension) -> DataFrame:
    """Return the stored dimension rows with a ``facts`` column counting the foreign key references to each."""
    keys = F.explode(
        F.array(*[role.key for role in loader.star.roles(dimension)])
    ).alias(dimension.key)
    reference_counts = (
        loader.facts()
        .select(keys)
        .groupBy(dimension.key)
        .agg(F.count("*").alias("facts"))
    )
    return (
        loader.dimension_table(dimension)
        .stored()
        .join(reference_counts, dimension.key, "left")
        .fillna(0, ["facts"])
    )


def delete_unused_members(loader: StarLoader, dimension: Dimension) -> None:
    """Delete members that no fact references, except the default member. Remaining keys are unchanged."""
    is_unused = (F.col("facts") == 0) & (F.col(dimension.key) != DEFAULT_KEY)
    loader.dimension_table(dimension).delete_members(
        count_member_references(loader, dimension), is_unused
    )


def _pending_columns(lookup: Lookup) -> list[str]:
    return [f"pending_{source}" for source in lookup.sources]
