"""Dimension tables with a default member and dense surrogate keys that are immutable and never reused."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import as_column, value_digest
from starload.operators.columns import create_single_row_df, stack
from starload.operators.ordered import number_in_one_task, number_rows
from starload.session import checkpoint
from starload.warehouse.catalog import LOAD_NO, Table, Warehouse
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup
from starload.warehouse.narrowing import (
    fits_key_filter,
    is_large,
    should_build_index,
    prefilter_by_keys,
)
from starload.warehouse.updates import delete_rows

# A dimension's load number only advances when a load adds members. These reserved numbers precede regular loads.
DEFAULT_LOAD = -1
ADOPTED_LOAD = 0

DIGEST = "value_digest"
INDEX_BUCKETS = 1024


def match_columns(
    dimension: Dimension, values: Sequence[Column | str]
) -> dict[str, Column]:
    """Map each of the dimension's join columns to an expression over the given value columns."""
    typed_cols = [
        as_column(value).cast(dtype)
        for value, dtype in zip(values, dimension.columns.values())
    ]
    return (
        {DIGEST: value_digest(*typed_cols)}
        if dimension.long_values
        else dict(zip(dimension.columns, typed_cols))
    )


def select_role_values(df: DataFrame, roles: Sequence[Lookup]) -> DataFrame:
    """Select the natural key values for every role of one dimension, using the dimension's column names."""
    columns = roles[0].dimension.columns
    projections = [
        {
            name: F.col(source).cast(dtype)
            for source, (name, dtype) in zip(role.sources, columns.items())
        }
        for role in roles
    ]
    if len(roles) == 1:
        # A plain projection allows member filters to be pushed down to the scan.
        return df.select([expr.alias(name) for name, expr in projections[0].items()])
    return stack(df, projections)


def deduplicate_members(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate members by natural key, keeping the lowest surrogate key.

    The result is checkpointed because Spark only applies skew join optimization when neither
    side comes directly from an aggregation on the join keys.
    """
    join_keys = match_columns(dimension, list(dimension.columns))
    members_df = members_df.withColumns(
        {
            name: expr
            for name, expr in join_keys.items()
            if name not in members_df.columns
        }
    )
    return checkpoint(
        members_df.groupBy(*join_keys).agg(F.min(dimension.key).alias(dimension.key))
    )


@dataclass(frozen=True)
class DimensionTable:
    warehouse: Warehouse
    dimension: Dimension

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.dimension.table, {LOAD_NO: "int"})

    def create(self, adopt: DataFrame | None = None) -> "DimensionTable":
        """Create the table with its default member. Idempotent.

        ``adopt`` contains members with externally assigned keys. They are imported without
        cleaning or validation. If one has the key -1, it serves as the default member.
        """
        table = self.table
        default_df = self._as_stored(self._default_member(), DEFAULT_LOAD)
        loads = table.create(default_df.schema).loads()
        if adopt is not None and ADOPTED_LOAD not in loads:
            if loads - {DEFAULT_LOAD}:
                raise ValueError(f"{table.name} already has members of its own")
            table.replace_partitions(self._as_stored(adopt, ADOPTED_LOAD))
            loads = table.loads()
        if DEFAULT_LOAD not in loads:
            if (
                not loads
                or table.read()
                .where(F.col(self.dimension.key) == DEFAULT_KEY)
                .isEmpty()
            ):
                table.replace_partitions(default_df)
        return self

    def add_members(
        self, df: DataFrame, roles: Sequence[Lookup], few_rows: bool = False
    ) -> "DimensionTable":
        """Append the new members in ``df``, assigning surrogate keys above the current maximum.

        They are written as a single new partition, so a failed write adds nothing and a retry
        assigns the same keys. Set ``few_rows`` if the input is small enough to assign keys in one task.
        """
        self._extend(df, roles, self.table.loads(), few_rows)
        return self

    def keys_for(
        self,
        df: DataFrame,
        roles: Sequence[Lookup],
        add_missing: bool = False,
        few_rows: bool = False,
    ) -> DataFrame:
        """Return the surrogate key and ``match_columns`` of the members referenced by ``df``.

        The result is unique by natural key and may include other members. ``add_missing`` also
        inserts new members like ``add_members``, reusing the same lookup against the table.
        """
        loads = self.table.loads()
        keys_df = (
            self._extend(df, roles, loads, few_rows)
            if add_missing
            else self.stored_for(df, roles, loads)
        )
        # Only members imported through ``adopt`` can have duplicate natural keys.
        return (
            deduplicate_members(keys_df, self.dimension)
            if ADOPTED_LOAD in loads
            else keys_df
        )

    def delete_members(self, stored_df: DataFrame, condition: Column) -> None:
        """Delete members matching ``condition``. ``stored_df`` must contain complete loads and may have extra columns.

        The key high-water mark is saved first, so keys in old extracts never resolve to a different member.
        """
        max_key = (
            F.lit(self._highest_key(self.table.loads()))
            .cast("bigint")
            .alias("highest_key")
        )
        self._key_marks.append(
            create_single_row_df(
                self.warehouse.spark, F.current_timestamp().alias("noted_at"), max_key
            )
        )
        # Clear the latest loads first so that an interrupted run leaves no gaps in the index.
        for load_no in sorted(self._index.loads(), reverse=True):
            self._index.clear_partitions([{LOAD_NO: load_no}])
        delete_rows(self.table, stored_df, condition)

    def stored(self) -> DataFrame:
        """Return all rows, including metadata columns."""
        return _with_size_estimate(self.table.read())

    def stored_for(
        self, df: DataFrame, roles: Sequence[Lookup], loads: set[int] | None = None
    ) -> DataFrame:
        """Return the surrogate key and ``match_columns`` for a superset of the stored rows matching ``df``.

        For a small load, a large table is prefiltered during the scan. For a large load, a ``long_values``
        dimension, which grows with the fact table, is read through its index once it is large enough to
        benefit. Neither path shuffles the stored side.
        """
        join_keys = match_columns(self.dimension, list(self.dimension.columns))
        last_load = max(
            self.table.loads() if loads is None else loads, default=DEFAULT_LOAD
        )
        stored_df = self._keys_of(F.col(LOAD_NO) <= last_load)
        values_df = select_role_values(df, roles).withColumns(join_keys)
        if not is_large(self.table):
            return stored_df
        if fits_key_filter(values_df):
            return checkpoint(prefilter_by_keys(stored_df, values_df, list(join_keys)))
        if self.dimension.long_values and should_build_index(self.table):
            return checkpoint(self.indexed(values_df, last_load))
        return stored_df

    def indexed(self, values_df: DataFrame, last_load: int) -> DataFrame:
        """Look up surrogate keys for the digests in ``values_df`` using an index table bucketed by digest.

        Missing loads are indexed incrementally first, so each member is only ever shuffled once.
        """
        index = self._index
        last_indexed_load = max(self._index.loads(), default=DEFAULT_LOAD - 1)
        if last_indexed_load < last_load:
            unindexed_df = self._keys_of(
                F.col(LOAD_NO).between(last_indexed_load + 1, last_load)
            )
            index.replace_partitions(
                unindexed_df.repartition(INDEX_BUCKETS, DIGEST).withColumn(
                    LOAD_NO, F.lit(last_load)
                )
            )
        digests_df = (
            values_df.select(DIGEST).distinct().repartition(INDEX_BUCKETS, DIGEST)
        )
        return index.read().join(digests_df, DIGEST, "left_semi").drop(LOAD_NO)

    def members(self) -> DataFrame:
        """Return the surrogate key, natural key and attributes of all members, including the default."""
        return self.stored().drop(DIGEST, LOAD_NO)

    def _extend(
        self, df: DataFrame, roles: Sequence[Lookup], loads: set[int], few_rows: bool
    ) -> DataFrame:
        """Insert missing members and return their keys together with the ``stored_for`` result."""
        dimension = self.dimension
        value_cols = list(self.dimension.columns)
        values_df = select_role_values(df, roles).where(dimension.is_member(value_cols))
        existing_df = self.stored_for(df, roles, loads)
        values_df = values_df.coalesce(1) if few_rows else values_df
        if loads <= {DEFAULT_LOAD}:
            new_df = values_df.distinct()
        else:
            join_keys = match_columns(dimension, value_cols)
            candidates_df = values_df.withColumns(join_keys).dropDuplicates(
                list(join_keys)
            )
            new_df = candidates_df.join(
                existing_df.select(*join_keys), list(join_keys), "left_anti"
            ).select(value_cols)

        new_df = new_df.withColumns(dimension.attribute_columns())
        order_by = dimension.order or value_cols
        max_key = self._highest_key(loads)
        load_no = max(loads | {ADOPTED_LOAD}) + 1
        keyed_df = (number_in_one_task if few_rows else number_rows)(
            new_df, order_by, dimension.key, after=max_key
        )
        self.table.replace_partitions(self._as_stored(keyed_df, load_no))
        return existing_df.unionByName(self._keys_of(F.col(LOAD_NO) == load_no))

    def _keys_of(self, condition: Column) -> DataFrame:
        join_keys = match_columns(self.dimension, list(self.dimension.columns))
        return self.table.read().where(condition).select(self.dimension.key, *join_keys)

    @property
    def _index(self) -> Table:
        """The digest index. Each partition covers the loads after the previous partition, up to its own load number."""
        table = self.warehouse.table(
            f"{self.dimension.table}_index_{INDEX_BUCKETS}", {LOAD_NO: "int"}
        )
        return replace(table, bucket_by=(DIGEST, INDEX_BUCKETS))

    @property
    def _key_marks(self) -> Table:
        return self.warehouse.table(
            f"{self.dimension.table}_key_marks", {"highest_key": "bigint"}
        )

    def _highest_key(self, loads: set[int]) -> int:
        """Return the highest positive surrogate key ever assigned, or 0 if there is none."""
        high_water_mark = max(self._key_marks.loads(), default=0)
        # Keys increase with each load, so the latest non-empty load contains the maximum.
        for load_no in sorted(loads - {DEFAULT_LOAD}, reverse=True):
            keys_df = (
                self.table.read()
                .where(F.col(LOAD_NO) == load_no)
                .select(self.dimension.key)
            )
            if max_key_row := keys_df.orderBy(F.desc(self.dimension.key)).first():
                return max(max_key_row[0], high_water_mark)
        return high_water_mark

    def _default_member(self) -> DataFrame:
        columns = self.dimension.columns
        defaults = self.dimension.default
        default_cols = [
            F.lit(value).cast(dtype).alias(name)
            for (name, dtype), value in zip(columns.items(), defaults)
        ]
        return create_single_row_df(
            self.warehouse.spark,
            F.lit(DEFAULT_KEY).alias(self.dimension.key),
            *default_cols,
        )

    def _as_stored(self, members_df: DataFrame, load_no: int) -> DataFrame:
        dimension = self.dimension
        value_cols = list(self.dimension.columns)
        return (
            members_df.select(F.col(dimension.key).cast("bigint"), *value_cols)
            .withColumns(dimension.attribute_columns())
            .withColumns(
                {**match_columns(dimension, value_cols), LOAD_NO: F.lit(load_no)}
            )
        )


def _with_size_estimate(stored_df: DataFrame) -> DataFrame:
    # A partition filter makes the planner use actual partition sizes when deciding
    # whether this side of a join is small enough to broadcast.
    return stored_df.where(F.col(LOAD_NO) >= DEFAULT_LOAD)
