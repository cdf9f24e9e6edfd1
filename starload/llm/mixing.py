"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated to the sources by weight. Each allocation is capped at ``max_epochs`` times the source's
size, and the excess is redistributed to the other sources until none exceeds its cap. Every document is then repeated
once per full epoch of its source. For the remaining partial epoch, documents are sampled in seeded hash order until
their word count is closest to the remainder. This reduces each source's plan to an epoch count and a hash cutoff,
from which any task can compute a document's repeat count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import (
    WORD_PATTERN,
    pack_passthrough,
    column,
    join_lookup,
    text_of,
    select_with_passthrough,
)
from starload.operators.columns import create_small_df
from starload.session import checkpoint

# Adds a ``weight`` column to a DataFrame with one row per ``source.name``.
Weights = Callable[[DataFrame], DataFrame]

# The sampling hash (``draw``) has 60 bits. Each source's cutoff is resolved from the most significant bit down, with
# this many bits still unresolved at each stage.
_UNRESOLVED_BITS = (60, 48, 36, 0)


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    _check_weights(list(weights.values()))

    def assign_weights(sources: DataFrame) -> DataFrame:
        entries = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_small_df(
            sources.sparkSession, entries, "name string, weight double"
        )
        weights_df = weights_df.select(F.struct("name").alias("source"), "weight")
        return sources.join(weights_df, "source", "left").fillna({"weight": 0.0})

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by name in code point order with nulls last."""
    _check_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source.name").asc_nulls_last()
        partitioned = checkpoint(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        sizes = dict(partitioned.groupBy("range").count().collect())
        offsets = accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
        rank = F.lit(list(offsets))[F.col("range")] + F.row_number().over(
            Window.partitionBy("range").orderBy(order)
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((rank - 1) % len(weights)).cast("int")
        ]
        return partitioned.withColumn("weight", weight).drop("range")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration of a data mixture.

    ``budget`` is the output size as a multiple of the total input word count. Each source is capped at ``max_epochs``
    times its own word count.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame, mixture: Mixture, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``repeats``, along with the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    A source's sampled word count differs from its target by at most half its largest document. If the caps sum to
    less than the budget, the mix stays under budget. Null is treated as a regular source. A null or empty text has
    size 0, and the allocation of a source with no words is redistributed to the others. Rows with the same id, or the
    same text if the id is null, get the same repeat count and so act as one large document. The result depends on the
    seed but not on the partitioning.
    """
    df = checkpoint(
        docs.select(
            pack_passthrough(keep),
            *_source_and_sample_hash(mixture),
            _word_count(mixture)
        )
    )
    df = _with_repeats(df, _build_source_plans(df, mixture)).withColumn(
        "taken", F.col("size") * F.col("repeats")
    )
    return select_with_passthrough(
        df, ["size", "source_size", "target", "taken", "repeats"]
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated the number of times given by ``plan_mix``."""
    plans = _build_source_plans(
        checkpoint(
            docs.select(*_source_and_sample_hash(mixture), _word_count(mixture))
        ),
        mixture,
    )
    df = _with_repeats(
        docs.select(pack_passthrough(docs.columns), *_source_and_sample_hash(mixture)),
        plans,
    )
    return select_with_passthrough(
        df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "repeats"))), []
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        cap_sum, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (word_budget - (cap_sum or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _build_source_plans(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and ``cut``, the hash below which rows get an extra repeat."""
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = water_fill(
        checkpoint(mixture.weights(sizes)), mixture.budget, mixture.max_epochs
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = sources.withColumns(
        {
            "epochs": epochs,
            "missing": F.col("target") - epochs * F.col("source_size"),
            "cut": F.lit(0).cast("bigint"),
        }
    )
    for prefix_shift, bucket_shift in pairwise(_UNRESOLVED_BITS):
        plans = checkpoint(_refine_cutoff(df, plans, prefix_shift, bucket_shift))
    return plans


def _refine_cutoff(
    df: DataFrame, plans: DataFrame, prefix_shift: int, bucket_shift: int
) -> DataFrame:
    """Narrow each cutoff to the hash bucket in which the cumulative word count passes ``missing``.

    The window only sees per-bucket sums, so a source of any size puts just a few thousand rows in one task.
    """
    df = join_lookup(
        df.select("source", "draw", "size"), plans, "source", spread_by="draw"
    )
    buckets = (
        df.where(
            F.shiftright("draw", prefix_shift) == F.shiftright("cut", prefix_shift)
        )
        .withColumn(
            "cut", F.shiftleft(F.shiftright("draw", bucket_shift), bucket_shift)
        )
        .groupBy(*plans.columns)
        .agg(F.sum("size").alias("words"))
    )
    window = Window.partitionBy("source").orderBy("cut")
    remaining = F.greatest("missing", F.lit(0.0)) - (
        F.sum("words").over(window) - F.col("words")
    )
    buckets = buckets.withColumns(
        {"missing": remaining, "is_last": F.lead("cut").over(window).isNull()}
    )
    missing, words = F.col("missing"), F.col("words")
    cutoff_buckets = buckets.where(
        (missing >= 0) & ((missing < words) | F.col("is_last"))
    )
    if not bucket_shift:
        cutoff_buckets = cutoff_buckets.withColumn(
            "cut", F.col("cut") + (missing > words / 2).cast("int")
        )
    return cutoff_buckets.select(plans.columns)


def _with_repeats(df: DataFrame, plans: DataFrame) -> DataFrame:
    repeats = F.col("epochs") + (F.col("draw") < F.col("cut")).cast("int")
    return join_lookup(df, plans, "source", spread_by="draw").withColumn(
        "repeats", repeats.cast("int")
    )


def _source_and_sample_hash(mixture: Mixture) -> list[Column]:
    row_id = column(mixture.id_column)
    sample_hash = F.xxhash64(
        F.lit(mixture.seed), row_id, F.when(row_id.isNull(), text_of(mixture.text))
    )
    # Wrap the name in a struct to make the join key null-safe.
    source = F.struct(column(mixture.source).cast("string").alias("name"))
    return [
        source.alias("source"),
        F.shiftrightunsigned(sample_hash, 64 - _UNRESOLVED_BITS[0]).alias("draw"),
    ]


def _word_count(mixture: Mixture) -> Column:
    return (
        F.regexp_count(text_of(mixture.text), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and none below 0")
