"""Skew-tolerant group aggregates, joins and ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 256


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but spreading each group across tasks.

    Rows are salted by ``spread_by``, which should vary within a group, and a group's aggregates are
    replicated only to the salts it uses. ``keys`` must not be null. ``df`` is scanned twice.

    Both sides of the join can have as many rows as ``df``, so neither is ever broadcast: the planner
    severely underestimates the size of decoded or exploded rows, and a checkpoint keeps that estimate.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))
    salted_aggregates = (
        salted.groupBy(*keys)
        .agg(
            F.collect_set("_salt").alias("_salt"),
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(salted_aggregates.hint("merge"), [*keys, "_salt"]).select(
        *df.columns, *aggregates
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join, salting known hot keys to spread them across tasks; ``is_hot_key`` is a predicate on ``keys``.

    Hot-key rows of ``left`` are salted by ``spread_by``; only hot-key rows of ``right`` are replicated to each salt.
    """
    salt = F.when(is_hot_key, F.pmod(F.hash(*spread_by), F.lit(NUM_SALTS))).otherwise(0)
    salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, NUM_SALTS - 1).otherwise(0))
    )
    return (
        left.withColumn("_salt", salt)
        .join(right.withColumn("_salt", salts), [*keys, "_salt"], "left")
        .drop("_salt")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in the ``place`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows
    per group.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(place) <= n)
