"""Helpers for adding, dropping and stacking columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.values import as_column, quoted


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring any that do not exist."""
    to_drop = set(names)
    return df.select([quoted(name) for name in df.columns if name not in to_drop])


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with earlier or ``taken`` names, ignoring case as Spark does."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        result.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(result[-1].lower())
    return result


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(1, numPartitions=1).select(*columns)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small, single-partition metadata DataFrame. Uses Arrow so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimiser inlines a column's expression into every downstream filter that references it.
    It cannot inline generator output, so a generator is used as an optimisation barrier.
    """
    struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def stack(
    df: DataFrame, rows: Sequence[Mapping[str, Column | str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each input row into several rows in a single scan, where a union would scan once per branch."""
    structs = [
        F.struct(*[as_column(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_values(
    df: DataFrame, column: Column | str, max_values: int = 1_000_000
) -> list:
    """Collect a load or partition column's distinct values, ascending with None first; raise above ``max_values``."""
    values = [
        row[0] for row in df.select(column).distinct().coalesce(1).take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} values")
    return sorted(values, key=lambda value: (value is not None, value))
