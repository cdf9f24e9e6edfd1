"""Declarative star schema model. Adding a dimension or source requires only a definition, not new load logic."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.values import as_column, is_non_blank

DEFAULT_KEY = -1


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct combinations of ``columns`` with no blank values.

    name: dimension name; the table is ``dw.dim_<name>``.
    key: name of the surrogate key column.
    columns: names and types of the natural key columns.
    default: natural key values of the default member, whose surrogate key is -1.
    accepts: additional predicate that members must satisfy; called with the natural key columns.
    attributes: derives additional member columns; called with the natural key columns.
    order: sort columns for assigning surrogate keys; defaults to the natural key.
    long_values: join on a stored SHA-256 digest, so lookups move only 32 bytes per row.
    """

    name: str
    key: str
    columns: Mapping[str, str]
    default: tuple
    accepts: Callable[..., Column] | None = None
    attributes: Callable[..., Mapping[str, Column]] | None = None
    order: Sequence[str] = ()
    long_values: bool = False

    @property
    def table(self) -> str:
        return f"dw.dim_{self.name}"

    def is_member(self, values: Sequence[Column | str]) -> Column:
        """Check whether ``values`` form a valid member instead of falling back to the default member."""
        is_populated = is_non_blank(*values)
        return (
            is_populated & self.accepts(*map(as_column, values))
            if self.accepts
            else is_populated
        )

    def attribute_columns(self) -> Mapping[str, Column]:
        return self.attributes(*map(F.col, self.columns)) if self.attributes else {}


@dataclass(frozen=True)
class Lookup:
    """A lookup that populates the fact column ``key`` by matching ``sources`` to the natural key of ``dimension``.

    ``labels`` are aliases for the dimension columns in the flat view and default to the original names.
    """

    key: str
    dimension: Dimension
    sources: Sequence[str]
    labels: Sequence[str] = ()

    def __post_init__(self):
        if len(self.sources) != len(self.dimension.columns):
            raise ValueError(
                f"{self.key} needs one source for each of {list(self.dimension.columns)}"
            )


@dataclass(frozen=True)
class Star:
    """A star schema with one fact row per raw row. ``columns`` are lookups or passthrough raw columns.

    If ``time`` names a column of epoch milliseconds, facts are also partitioned by its UTC date.
    """

    raw_table: str
    fact_table: str
    columns: Sequence[Lookup | str] = field(default_factory=tuple)
    time: str | None = None

    @property
    def lookups(self) -> list[Lookup]:
        return [column for column in self.columns if isinstance(column, Lookup)]

    @property
    def dimensions(self) -> list[Dimension]:
        return list(
            {
                lookup.dimension.name: lookup.dimension for lookup in self.lookups
            }.values()
        )

    @property
    def fact_columns(self) -> list[str]:
        return [
            column.key if isinstance(column, Lookup) else column
            for column in self.columns
        ]

    @property
    def raw_columns(self) -> list[str]:
        """The raw table columns required to build the facts."""
        source_cols = [
            column.sources if isinstance(column, Lookup) else [column]
            for column in self.columns
        ]
        return list(dict.fromkeys(name for names in source_cols for name in names))

    def roles(self, dimension: Dimension) -> list[Lookup]:
        """Return all lookups that reference ``dimension``."""
        return [
            lookup for lookup in self.lookups if lookup.dimension.name == dimension.name
        ]

    def carrying(self, *columns: str) -> "Star":
        """Return a copy with additional passthrough raw columns prepended to the fact columns."""
        return replace(self, columns=(*columns, *self.columns))

    def renamed(self, column_mapping: Mapping[str, str]) -> "Star":
        """Return a copy with raw columns renamed, applying the new names to facts and dimensions as well."""

        def rename_column(name: str | None) -> str | None:
            return column_mapping.get(name, name)

        def rename_lookup(lookup: Lookup) -> Lookup:
            columns = {
                rename_column(name): dtype
                for name, dtype in lookup.dimension.columns.items()
            }
            dimension = replace(
                lookup.dimension,
                columns=columns,
                order=[*map(rename_column, lookup.dimension.order)],
            )
            return replace(
                lookup,
                dimension=dimension,
                sources=[*map(rename_column, lookup.sources)],
            )

        columns = [
            (
                rename_lookup(column)
                if isinstance(column, Lookup)
                else rename_column(column)
            )
            for column in self.columns
        ]
        return replace(self, columns=columns, time=rename_column(self.time))
