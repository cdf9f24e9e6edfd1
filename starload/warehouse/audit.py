"""Read-only integrity checks for a stored star schema, including reconciliation with its raw table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import or_zero
from starload.operators.columns import stack, union_all
from starload.warehouse.catalog import LOAD_NO
from starload.warehouse.facts import join_on_key, count_key_references
from starload.warehouse.loader import StarLoader
from starload.warehouse.model import DEFAULT_KEY, Dimension, Star


def audit_star(loader: StarLoader) -> DataFrame:
    """Return one row per ``table_name`` and ``rule``, with counts of rows or keys ``checked`` and of ``violations``.

    one_default, unique_keys, unique_values: a dimension has exactly one default member and no duplicate
        keys or values. Imported members may violate unique_values until they are merged.
    keys_have_members: every foreign key in the fact table references a dimension member.
    facts_have_raw_rows, raw_rows_have_facts: after resolving foreign keys to dimension values, each fact
        matches one raw row from the same load, and vice versa. Expired facts count as missing.
    """
    members = loader.members()
    key_results = audit_keys(
        loader.facts(), loader.star, members, allow_null=loader.unmatched is None
    )
    return key_results.union(_reconcile_raw_and_facts(loader, members))


def audit_keys(
    facts: DataFrame,
    star: Star,
    members: Mapping[str, DataFrame],
    allow_null: bool = False,
) -> DataFrame:
    """Run the ``audit_star`` checks that need no raw table, on facts and dimension members from any source."""
    dimension_results = [
        _audit_dimension(dimension, members[dimension.name])
        for dimension in star.dimensions
    ]
    key_refs = count_key_references(facts, star, members)
    key_refs = key_refs.dropna(subset="member_id") if allow_null else key_refs
    orphan_count = F.sum(F.when(F.col("members") == 0, F.col("facts")))
    return union_all(
        [
            *dimension_results,
            _evaluate_rules(
                key_refs,
                [(star.fact_table, "keys_have_members", F.sum("facts"), orphan_count)],
            ),
        ]
    )


def _audit_dimension(dimension: Dimension, members: DataFrame) -> DataFrame:
    value_hash = F.unhex(F.md5(_to_json([*map(F.col, dimension.columns)])))
    row_count = F.count("*")
    violations = {
        "one_default": F.abs(F.count_if(F.col(dimension.key) == DEFAULT_KEY) - 1),
        "unique_keys": row_count - F.count_distinct(dimension.key),
        "unique_values": row_count - F.count_distinct(value_hash),
    }
    return _evaluate_rules(
        members,
        [
            (dimension.table, rule, row_count, count)
            for rule, count in violations.items()
        ],
    )


def _reconcile_raw_and_facts(
    loader: StarLoader, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare both tables as multisets of row hashes, which avoids shuffling text and pre-aggregates duplicates."""
    star = loader.star
    raw = _raw_with_hashes(loader.raw_table.read(), star).withColumn(
        "_is_raw", F.lit(True)
    )
    facts = _facts_with_hashes(loader.fact_table.read(), star, members).withColumn(
        "_is_raw", F.lit(False)
    )
    row_hash = F.xxhash64(_to_json([*map(F.col, [LOAD_NO, *star.fact_columns])])).alias(
        "content"
    )
    counts_by_hash = (
        union_all(df.select(row_hash, "_is_raw") for df in (raw, facts))
        .groupBy("content")
        .agg(
            F.count_if("_is_raw").alias("raw"),
            F.count_if(~F.col("_is_raw")).alias("facts"),
        )
    )

    def count_total_and_unmatched(source: str, target: str) -> tuple[Column, Column]:
        return F.sum(source), F.sum(F.greatest(F.col(source) - F.col(target), F.lit(0)))

    return _evaluate_rules(
        counts_by_hash,
        [
            (
                star.fact_table,
                "facts_have_raw_rows",
                *count_total_and_unmatched("facts", target="raw"),
            ),
            (
                star.raw_table,
                "raw_rows_have_facts",
                *count_total_and_unmatched("raw", target="facts"),
            ),
        ],
    )


def _raw_with_hashes(raw: DataFrame, star: Star) -> DataFrame:
    return raw.withColumns(
        {
            lookup.key: _member_hash(lookup.dimension, lookup.sources)
            for lookup in star.lookups
        }
    )


def _facts_with_hashes(
    facts: DataFrame, star: Star, members: Mapping[str, DataFrame]
) -> DataFrame:
    for lookup in star.lookups:
        dimension = lookup.dimension
        hashes = members[dimension.name].select(
            F.col(dimension.key).alias(lookup.key),
            _member_hash(dimension, list(dimension.columns)).alias("_hash"),
        )
        facts = (
            join_on_key(facts, hashes, lookup.key)
            .withColumn(lookup.key, F.col("_hash"))
            .drop("_hash")
        )
    return facts


def _member_hash(dimension: Dimension, column_names: Sequence[str]) -> Column:
    """Return a hash of the column values, or null if they map to the default member."""
    values = [
        F.col(name).cast(data_type)
        for name, data_type in zip(column_names, dimension.columns.values())
    ]
    return F.when(dimension.is_member(values), F.xxhash64(*values))


def _to_json(values: Sequence[Column]) -> Column:
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide unless serialized first.
    return F.to_json(F.struct(*values))


def _evaluate_rules(
    df: DataFrame, rules: Sequence[tuple[str, str, Column, Column]]
) -> DataFrame:
    """Evaluate the aggregates of all rules in a single pass and return one row per rule."""
    aggregates, result_rows = [], []
    for table, rule, checked, violations in rules:
        aggregates += [
            or_zero(checked).alias(f"{rule}_checked"),
            or_zero(violations).alias(rule),
        ]
        labels = {"table_name": F.lit(table), "rule": F.lit(rule)}
        result_rows.append({**labels, "checked": f"{rule}_checked", "violations": rule})
    return stack(df.agg(*aggregates), result_rows)
