"""Deterministic hash keys derived from natural keys, so independent loads assign the same keys without a lookup.

Keys are 63 bits wide. The probability of any collision is about 0.05% at 100 million members
and 5% at 1 billion; beyond that, use the sequential surrogate keys of the stored dimensions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.columns import create_single_row_df, stack
from starload.warehouse.facts import StarIntegrityError
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup, Star

_NON_NEGATIVE_MASK = (1 << 63) - 1


def hash_key(lookup: Lookup) -> Column:
    """Return the hash of the lookup's source columns, or the default key if they are not a valid member."""
    string_cols = [F.col(source).cast("string") for source in lookup.sources]
    return F.when(
        lookup.dimension.is_member(lookup.sources), _hash(string_cols)
    ).otherwise(DEFAULT_KEY)


def hashed_members(df: DataFrame, star: Star) -> DataFrame:
    """Return the members of all dimensions with their hash keys, values as strings and reference counts."""
    max_columns = max(len(dimension.columns) for dimension in star.dimensions)
    value_names = [f"value{i}" for i in range(1, max_columns + 1)]

    def build_projection(
        dimension: Dimension,
        key: Column,
        values: Sequence[Column],
        reference_count: int,
    ) -> dict[str, Column]:
        string_cols = [
            F.when(key == DEFAULT_KEY, F.lit(default).cast("string")).otherwise(
                value.cast("string")
            )
            for value, default in zip(values, dimension.default)
        ]
        padded_cols = dict(zip(value_names, string_cols + [F.lit("")] * max_columns))
        return {
            "dimension": F.lit(dimension.name),
            **padded_cols,
            "member_id": key,
            "uses": F.lit(reference_count),
        }

    keyed_df = df.withColumns({lookup.key: hash_key(lookup) for lookup in star.lookups})
    references_df = stack(
        keyed_df,
        [
            build_projection(x.dimension, F.col(x.key), [*map(F.col, x.sources)], 1)
            for x in star.lookups
        ],
    )
    default_key = F.lit(DEFAULT_KEY).cast("bigint")
    defaults_df = stack(
        create_single_row_df(df.sparkSession),
        [
            build_projection(
                dimension, default_key, [*map(F.lit, dimension.default)], 0
            )
            for dimension in star.dimensions
        ],
    )
    return (
        references_df.unionByName(defaults_df)
        .groupBy("dimension", *value_names, "member_id")
        .agg(F.sum("uses").alias("uses"))
    )


def check_no_collisions(members_df: DataFrame) -> None:
    """Raise ``StarIntegrityError`` if two members of a dimension have the same hash key."""
    if (
        collisions := members_df.groupBy("dimension", "member_id")
        .count()
        .where(F.col("count") > 1)
        .take(5)
    ):
        raise StarIntegrityError(f"members share a key: {collisions}")


def _hash(string_cols: Sequence[Column]) -> Column:
    # Each value's hash seeds the next one, so ('ab', 'c') and ('a', 'bc') hash differently.
    return F.xxhash64(*string_cols).bitwiseAND(_NON_NEGATIVE_MASK)
