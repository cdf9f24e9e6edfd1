"""Dimension coverage metrics and checks for invalid or duplicate members."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.values import all_of, any_of, value_digest
from starload.operators.columns import stack, union_all
from starload.operators.groups import with_group_totals
from starload.warehouse.model import DEFAULT_KEY, Star


def compute_default_key_rates(cleaned_df: DataFrame, star: Star, by: str) -> DataFrame:
    """Compute the count and share of facts that map to the default member, per ``by`` value and foreign key.

    This depends only on each row's own values, so no load or join is needed.
    """
    default_counts = [
        F.count_if(~lookup.dimension.is_member(lookup.sources)).alias(lookup.key)
        for lookup in star.lookups
    ]
    counts_df = cleaned_df.groupBy(by).agg(
        F.count("*").alias("all_facts"), *default_counts
    )
    rows = [
        {
            "key_name": F.lit(lookup.key),
            "facts": "all_facts",
            "default_facts": lookup.key,
        }
        for lookup in star.lookups
    ]
    return stack(counts_df, rows, keep=[by]).withColumn(
        "default_share", F.col("default_facts") / F.col("facts")
    )


def compute_member_growth(cleaned_df: DataFrame, star: Star, by: str) -> DataFrame:
    """Count referenced, new and cumulative members per dimension and load. ``by`` is the load number column."""
    references = []
    for lookup in star.lookups:
        member_hash = F.when(
            lookup.dimension.is_member(lookup.sources), value_digest(*lookup.sources)
        )
        references.append(
            {"dimension": F.lit(lookup.dimension.name), "member": member_hash}
        )
    # Deduplicate to one row per member and load, regardless of how many facts reference it.
    references_df = (
        stack(cleaned_df, references, keep=[by]).dropna(subset="member").distinct()
    )
    is_new = F.col(by) == F.min(by).over(Window.partitionBy("dimension", "member"))
    counts_df = (
        references_df.withColumn("is_new", is_new)
        .groupBy("dimension", by)
        .agg(
            F.count("*").alias("used_members"),
            F.count_if("is_new").alias("new_members"),
        )
    )
    return counts_df.withColumn(
        "members",
        F.sum("new_members").over(Window.partitionBy("dimension").orderBy(by)),
    )


def audit_members(
    cleaned_df: DataFrame, star: Star, stored_members: Mapping[str, DataFrame]
) -> DataFrame:
    """Find invalid and duplicate members in ``stored_members``, which is keyed by dimension name.

    ``keep_id`` is the surrogate key that should replace the member's key, and ``matching_rows`` counts
    the rows that match its natural key in any role.
    """
    dimensions = [
        dimension for dimension in star.dimensions if dimension.name in stored_members
    ]

    def to_string_array(columns) -> Column:
        return F.array(*[F.col(name).cast("string") for name in columns])

    references = []
    for dimension in dimensions:
        role_sources = [role.sources for role in star.roles(dimension)]
        for index, sources in enumerate(role_sources):
            already_counted = any_of(
                to_string_array(sources) == to_string_array(prev_sources)
                for prev_sources in role_sources[:index]
            )
            should_count = (
                all_of(F.col(name).isNotNull() for name in sources) & ~already_counted
            )
            references.append(
                {
                    "dimension": F.lit(dimension.name),
                    "values": F.when(should_count, to_string_array(sources)),
                }
            )
    reference_counts_df = (
        stack(cleaned_df, references)
        .dropna(subset="values")
        .groupBy("dimension", "values")
        .count()
    )

    member_dfs = [
        stored_members[dimension.name].select(
            F.lit(dimension.name).alias("dimension"),
            to_string_array(dimension.columns).alias("values"),
            F.col(dimension.key).alias("member_id"),
            dimension.is_member(list(dimension.columns)).alias("is_valid"),
        )
        for dimension in dimensions
    ]
    aggregates = {
        "lowest_id": F.min("member_id"),
        "matching_rows": F.coalesce(F.sum("count"), F.lit(0)),
    }
    audit_df = with_group_totals(
        union_all([*member_dfs, reference_counts_df]),
        ["dimension", "values"],
        aggregates,
        spread_by=["member_id"],
    )
    is_valid = F.col("is_valid")
    violations_df = audit_df.where(
        F.col("member_id").isNotNull()
        & (~is_valid | (F.col("member_id") > F.col("lowest_id")))
    )
    return violations_df.select(
        "dimension",
        "member_id",
        F.when(is_valid, "duplicate").otherwise("invalid").alias("problem"),
        F.when(is_valid, F.col("lowest_id")).otherwise(DEFAULT_KEY).alias("keep_id"),
        "matching_rows",
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that become separate dimension members only because of case or surrounding spaces.

    ``usual_spelling`` is the most frequent variant, with ties broken by ascending sort order.
    """
    spellings_df = df.groupBy(column).agg(F.count("*").alias("records"))
    spellings_df = spellings_df.withColumn("_folded", F.lower(F.trim(column))).where(
        F.col("_folded") != ""
    )
    mode_agg = {
        "_usual": F.min(
            F.struct(
                (-F.col("records")).alias("rarity"), F.col(column).alias("spelling")
            )
        )
    }
    with_mode_df = with_group_totals(
        spellings_df, ["_folded"], mode_agg, spread_by=[column]
    )
    canonical_spelling = F.col("_usual.spelling").alias("usual_spelling")
    return with_mode_df.where(F.col(column) != canonical_spelling).select(
        column,
        "records",
        canonical_spelling,
        (-F.col("_usual.rarity")).alias("usual_records"),
    )
