"""Suggest a star schema for a flat table by profiling it in two passes with HyperLogLog (HLL) sketches."""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starload.functions.addresses import is_valid
from starload.functions.values import is_non_blank, quoted
from starload.operators.columns import create_small_df
from starload.operators.sketches import aggregate_sketches

# Columns with a fill rate below this are too sparse to be worth modelling yet.
SPARSITY_THRESHOLD = 0.05
# Above this ratio of distinct values to non-blank rows, a dimension grows about as fast as the fact table.
UNIQUENESS_THRESHOLD = 0.5
# Group columns into one dimension only if their combined cardinality is at most this multiple of the highest one.
MAX_CARDINALITY_GROWTH = 1.5
# The highest cardinality in a group must also be at most this multiple of each column's own. A column with
# much lower cardinality is faster to filter on in a separate dimension.
MAX_SPREAD = 4
# Minimum fraction of rows populating one column that also populate the other, since a member needs all its values.
COOCCURRENCE_THRESHOLD = 0.9
# Columns with at most this many distinct values share a junk dimension, up to a maximum number of combinations.
MAX_FLAG_VALUES = 10
MAX_FLAG_COMBINATIONS = 1000
# A column is redundant if it is a substring of another in this fraction of its rows and averages over half its length.
REDUNDANCY_THRESHOLD = 0.95
# Columns share a dimension if this fraction of the lower-cardinality column's values occurs in the other.
OVERLAP_THRESHOLD = 0.5

_SUGGESTION_SCHEMA = (
    "column_name string, data_type string, filled_share double, distinct_values bigint, "
    "role string, dimension string, reason string"
)


@dataclass
class _ColumnProfile:
    name: str
    data_type: str
    is_number: bool
    filled_share: float
    distinct: int
    mean_bytes: float
    is_address: bool
    is_nearly_unique: bool
    role: str = "dimension"
    dimension: str | None = None
    reason: str = ""


class _PairStats(NamedTuple):
    """Statistics comparing a column with a lower-cardinality column."""

    combinations: int
    common_values: int
    enclosing_share: float
    filled_together: bool


_PairStatsMap = dict[tuple[str, str], _PairStats]


def suggest_model(df: DataFrame) -> DataFrame:
    """Return one row per column with its suggested ``role`` and ``dimension``, and the ``reason``.

    drop: empty, constant, sparse or contained in another column.
    fact: numeric, so it takes no more space than a foreign key.
    dimension: text; columns with an approximate functional dependency are grouped, as are low-cardinality flags.
    shared_dimension: one of several columns with the same value domain, which use one role-playing dimension.
    """
    profiles = _profile_columns(df)
    for profile in profiles:
        if profile.filled_share < SPARSITY_THRESHOLD:
            profile.role, profile.reason = (
                "drop",
                f"filled in {profile.filled_share:.2%} of the rows",
            )
        elif profile.distinct <= 1:
            profile.role, profile.reason = "drop", "always the same value"
        elif profile.is_number:
            profile.role, profile.reason = (
                "fact",
                "a number takes no more room than a key",
            )
    candidates = sorted(
        (p for p in profiles if p.role == "dimension"),
        key=lambda p: (-p.distinct, p.name),
    )
    pair_stats = _measure_column_pairs(df, candidates)

    def get_unassigned() -> list[_ColumnProfile]:
        return [profile for profile in candidates if not profile.reason]

    _mark_redundant_columns(get_unassigned(), pair_stats)
    _assign_shared_dimensions(get_unassigned(), pair_stats)
    _assign_junk_dimension(get_unassigned(), pair_stats)
    _group_by_functional_dependency(get_unassigned(), pair_stats)

    suggestions = [
        (p.name, p.data_type, p.filled_share, p.distinct, p.role, p.dimension, p.reason)
        for p in profiles
    ]
    return create_small_df(df.sparkSession, suggestions, _SUGGESTION_SCHEMA)


def _value_hash(name: str) -> Column:
    value = F.col(quoted(name))
    return F.when(is_non_blank(value), F.xxhash64(value.cast("string")))


def _profile_columns(df: DataFrame) -> list[_ColumnProfile]:
    sketch_exprs, sum_exprs = {}, {"rows": F.lit(1)}
    for index, field in enumerate(df.schema):
        value = F.col(quoted(field.name))
        sketch_exprs[f"distinct_{index}"] = _value_hash(field.name)
        sum_exprs[f"filled_{index}"] = is_non_blank(value)
        if isinstance(field.dataType, StringType):
            sum_exprs[f"addresses_{index}"], sum_exprs[f"bytes_{index}"] = is_valid(
                value
            ), F.octet_length(value)
    estimates = {name: F.hll_sketch_estimate(name) for name in sketch_exprs}
    totals = (
        aggregate_sketches(df, sketch_exprs, sum_exprs)
        .withColumns(estimates)
        .first()
        .asDict()
    )
    profiles = []
    for index, field in enumerate(df.schema):
        non_blank_count = totals[f"filled_{index}"]
        distinct_count = totals[f"distinct_{index}"]
        profiles.append(
            _ColumnProfile(
                name=field.name,
                data_type=field.dataType.simpleString(),
                is_number=isinstance(field.dataType, NumericType),
                filled_share=non_blank_count / max(totals["rows"], 1),
                distinct=distinct_count,
                mean_bytes=totals.get(f"bytes_{index}", 0) / max(non_blank_count, 1),
                is_address=totals.get(f"addresses_{index}", 0) > 0.9 * non_blank_count,
                is_nearly_unique=distinct_count
                > UNIQUENESS_THRESHOLD * non_blank_count,
            )
        )
    return profiles


def _measure_column_pairs(
    df: DataFrame, profiles: list[_ColumnProfile]
) -> _PairStatsMap:
    """Compute pairwise statistics for ``profiles``, which must be sorted by descending cardinality."""
    pairs = list(combinations(range(len(profiles)), 2))
    if not pairs:
        return {}
    string_cols = [F.col(quoted(profile.name)).cast("string") for profile in profiles]
    hash_exprs = {
        f"h{index}": _value_hash(profile.name) for index, profile in enumerate(profiles)
    }
    contains_exprs = {
        f"e{a}_{b}": F.lit(profiles[a].mean_bytes < 2 * profiles[b].mean_bytes)
        & _contains_non_empty(string_cols[a], string_cols[b])
        for a, b in pairs
    }
    projected_df = df.select(
        [expr.alias(name) for name, expr in {**hash_exprs, **contains_exprs}.items()]
    )
    sketch_exprs = {name: F.col(name) for name in hash_exprs}
    sketch_exprs |= {
        f"h{a}_{b}": F.when(
            _both_not_null(f"h{a}", f"h{b}"), F.xxhash64(f"h{a}", f"h{b}")
        )
        for a, b in pairs
    }
    sum_exprs = {name: F.col(name) for name in contains_exprs} | {
        f"b{a}_{b}": _both_not_null(f"h{a}", f"h{b}") for a, b in pairs
    }
    totals_df = aggregate_sketches(
        projected_df, sketch_exprs, {"rows": F.lit(1), **sum_exprs}
    )
    stats_exprs = [
        F.struct(
            F.hll_sketch_estimate(f"h{a}_{b}"),
            profiles[a].distinct
            + profiles[b].distinct
            - F.hll_sketch_estimate(F.hll_union(f"h{a}", f"h{b}", True)),
            F.col(f"e{a}_{b}") / (F.col("rows") * profiles[b].filled_share),
            F.col(f"b{a}_{b}")
            >= F.col("rows")
            * COOCCURRENCE_THRESHOLD
            * max(profiles[a].filled_share, profiles[b].filled_share),
        )
        for a, b in pairs
    ]
    stats_row = totals_df.select(stats_exprs).first()
    return {
        (profiles[a].name, profiles[b].name): _PairStats(*stats)
        for (a, b), stats in zip(pairs, stats_row)
    }


def _contains_non_empty(text: Column, substring: Column) -> Column:
    return is_non_blank(text, substring) & text.contains(substring)


def _both_not_null(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _mark_redundant_columns(
    profiles: list[_ColumnProfile], pair_stats: _PairStatsMap
) -> None:
    for larger, smaller in combinations(profiles, 2):
        if (
            pair_stats[larger.name, smaller.name].enclosing_share
            >= REDUNDANCY_THRESHOLD
        ):
            smaller.role, smaller.reason = "drop", f"repeats most of {larger.name}"


def _assign_junk_dimension(
    profiles: list[_ColumnProfile], pair_stats: _PairStatsMap
) -> None:
    flags, combination_count = [], 1
    for profile in reversed(profiles):
        is_flag = (
            profile.distinct <= MAX_FLAG_VALUES
            and combination_count * profile.distinct <= MAX_FLAG_COMBINATIONS
        )
        if is_flag and all(
            pair_stats[profile.name, flag.name].filled_together for flag in flags
        ):
            flags.append(profile)
            combination_count *= profile.distinct
    if len(flags) > 1:
        for profile in flags:
            profile.dimension, profile.reason = (
                "dim_flags",
                "too few values to be worth a key of its own",
            )


def _assign_shared_dimensions(
    profiles: list[_ColumnProfile], pair_stats: _PairStatsMap
) -> None:
    for larger, smaller in combinations(profiles, 2):
        # When cardinalities differ widely, HLL estimation error could be mistaken for overlap.
        is_measurable = smaller.distinct >= 0.1 * larger.distinct
        has_overlap = (
            is_measurable
            and pair_stats[larger.name, smaller.name].common_values
            >= OVERLAP_THRESHOLD * smaller.distinct
        )
        both_addresses = larger.is_address and smaller.is_address
        if (has_overlap or both_addresses) and smaller.role == "dimension":
            reason_prefix = (
                "holds addresses like"
                if both_addresses
                else "has many values in common with"
            )
            if larger.role == "dimension":
                larger.role, larger.dimension = "shared_dimension", (
                    "dim_address" if both_addresses else f"dim_{larger.name}"
                )
                larger.reason = f"{reason_prefix} {smaller.name}"
            smaller.role, smaller.dimension, smaller.reason = (
                larger.role,
                larger.dimension,
                f"{reason_prefix} {larger.name}",
            )


def _group_by_functional_dependency(
    profiles: list[_ColumnProfile], pair_stats: _PairStatsMap
) -> None:
    """Group each column with the higher-cardinality column closest to functionally determining it, if any."""
    determinants: list[_ColumnProfile] = []
    for profile in profiles:
        # A nearly unique column trivially determines every other column, so that dependency is uninformative.
        growth_ratios = {
            determinant.name: combination_count / determinant.distinct
            for determinant in determinants
            if (
                combination_count := pair_stats[
                    determinant.name, profile.name
                ].combinations
            )
            and pair_stats[determinant.name, profile.name].filled_together
            and determinant.is_nearly_unique == profile.is_nearly_unique
            and determinant.distinct <= MAX_SPREAD * profile.distinct
        }
        best_match = min(growth_ratios, key=growth_ratios.get, default=None)
        if (
            best_match is not None
            and growth_ratios[best_match] <= MAX_CARDINALITY_GROWTH
        ):
            profile.dimension, profile.reason = (
                f"dim_{best_match}",
                f"largely determined by {best_match}",
            )
        else:
            determinants.append(profile)
            profile.dimension = f"dim_{profile.name}"
            profile.reason = (
                "nearly unique, so as large as the facts"
                if profile.is_nearly_unique
                else "repeated text"
            )
