"""Look up surrogate keys for fact rows and resolve them back to dimension values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import all_of, is_non_blank
from starload.operators.columns import stack, union_all
from starload.operators.groups import salted_left_join
from starload.warehouse.dimensions import match_columns
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup, Star


class StarIntegrityError(RuntimeError):
    """Raised when a surrogate key does not identify exactly one dimension member."""


def join_on_key(facts_df: DataFrame, members_df: DataFrame, key: str) -> DataFrame:
    """Left join facts to a dimension on ``key``, salting default and null keys to avoid skew."""
    return salted_left_join(
        facts_df,
        members_df,
        [key],
        F.coalesce(key, F.lit(DEFAULT_KEY)) == DEFAULT_KEY,
        ["*"],
    )


def look_up_keys(
    df: DataFrame,
    lookups: Sequence[Lookup],
    dimension_dfs: Mapping[str, DataFrame],
    unmatched: int | None = DEFAULT_KEY,
) -> DataFrame:
    """Add one surrogate key column per lookup, using ``unmatched`` where no member matches.

    ``dimension_dfs`` maps dimension names to DataFrames that are unique by natural key, so the
    row count is preserved. No broadcast hints are used: Spark broadcasts a dimension if its
    measured size allows. Otherwise it uses a shuffle join, in which blank and default values are
    salted and adaptive query execution splits any remaining skewed partitions.
    """
    # Reduce long values to digests before the first shuffle.
    join_keys_by_lookup = {
        lookup.key: {
            f"_{lookup.key}_{name}": (name, expr)
            for name, expr in match_columns(lookup.dimension, lookup.sources).items()
        }
        for lookup in lookups
    }
    keyed_df = df.withColumns(
        {
            alias: expr
            for join_keys in join_keys_by_lookup.values()
            for alias, (_, expr) in join_keys.items()
        }
    )
    keyed_df = keyed_df.withColumn("_row_hash", F.hash("*"))
    for lookup in lookups:
        join_keys = join_keys_by_lookup[lookup.key]
        keys_df = dimension_dfs[lookup.dimension.name].select(
            F.col(lookup.dimension.key).alias(lookup.key),
            *[F.col(name).alias(alias) for alias, (name, _) in join_keys.items()],
        )
        is_hot_key = _is_blank_or_default(lookup.dimension, list(join_keys))
        keyed_df = salted_left_join(
            keyed_df, keys_df, list(join_keys), is_hot_key, spread_by=["_row_hash"]
        )
    return keyed_df.select(
        *df.columns,
        *[
            F.coalesce(lookup.key, F.lit(unmatched)).alias(lookup.key)
            for lookup in lookups
        ],
    )


def resolve_keys(
    facts_df: DataFrame,
    star: Star,
    dimension_dfs: Mapping[str, DataFrame],
    allow_null: bool = False,
) -> DataFrame:
    """Denormalize facts by replacing each surrogate key with its dimension values.

    Duplicate dimension keys raise ``StarIntegrityError`` immediately. Orphaned fact keys fail lazily when the
    row is read, which avoids an extra scan of the facts. Null keys resolve to nulls if ``allow_null`` is set.
    """
    keys_df = union_all(
        dimension_dfs[d.name].select(F.lit(d.table), d.key).toDF("table", "key")
        for d in star.dimensions
    )
    if (
        duplicate_keys := keys_df.groupBy("table", "key")
        .count()
        .where(F.col("count") > 1)
        .take(5)
    ):
        raise StarIntegrityError(f"keys with more than one member: {duplicate_keys}")
    passthrough_cols = [column for column in star.columns if isinstance(column, str)]
    labels = {
        lookup.key: lookup.labels or list(lookup.dimension.columns)
        for lookup in star.lookups
    }
    # Join dimensions with long values last to keep those values out of later shuffles.
    for lookup in sorted(star.lookups, key=lambda lookup: lookup.dimension.long_values):
        values_df = dimension_dfs[lookup.dimension.name].select(
            F.col(lookup.dimension.key).alias(lookup.key),
            *[
                F.col(name).alias(label)
                for name, label in zip(lookup.dimension.columns, labels[lookup.key])
            ],
        )
        key = F.col(lookup.key)
        orphan_error = F.raise_error(
            F.format_string(f"the fact key {lookup.key} = %s has no member", key)
        )
        is_valid = F.when(F.col("_found") | key.isNull() & allow_null, True).otherwise(
            orphan_error
        )
        facts_df = (
            join_on_key(
                facts_df, values_df.withColumn("_found", F.lit(True)), lookup.key
            )
            .where(is_valid)
            .drop("_found")
        )
    return facts_df.select(
        *passthrough_cols, *[label for names in labels.values() for label in names]
    )


def count_key_references(
    facts_df: DataFrame, star: Star, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count fact references (``facts``) and dimension rows (``members``) per ``dimension`` and ``member_id``."""
    references_df = stack(
        facts_df,
        [
            {"dimension": F.lit(lookup.dimension.name), "member_id": lookup.key}
            for lookup in star.lookups
        ],
    ).withColumns({"facts": F.lit(1), "members": F.lit(0)})
    member_key_dfs = [
        dimension_dfs[dimension.name].select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("member_id"),
            F.lit(0).alias("facts"),
            F.lit(1).alias("members"),
        )
        for dimension in star.dimensions
    ]
    grouped = union_all([references_df, *member_key_dfs]).groupBy(
        "dimension", "member_id"
    )
    return grouped.agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))


def _is_blank_or_default(dimension: Dimension, join_keys: Sequence[str]) -> Column:
    defaults = match_columns(
        dimension, [F.lit(value) for value in dimension.default]
    ).values()
    return ~is_non_blank(*join_keys) | all_of(
        F.col(name) == value for name, value in zip(join_keys, defaults)
    )
