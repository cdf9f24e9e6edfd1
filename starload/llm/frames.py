"""Carrying input columns through an operator, and lookups that stay spread out on a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import as_column, quoted
from starload.operators.groups import NUM_SALTS

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

PASSTHROUGH_COLUMN = "carried"
BROADCAST_BYTES = 8 * 1024 * 1024


def column(name: str) -> Column:
    """The input column of exactly this name, dots included."""
    return F.col(quoted(name))


def text_of(name: str) -> Column:
    """The input column as ``text``, with null as ''."""
    return F.coalesce(column(name).cast("string"), F.lit("")).alias("text")


def pack_passthrough(keep: Sequence[str]) -> Column:
    """Pack input columns into one struct, where their names cannot meet those of working columns."""
    if not keep:
        raise ValueError(
            "keep at least one column, to tell the rows of the result apart"
        )
    return F.struct(*map(column, keep)).alias(PASSTHROUGH_COLUMN)


def select_with_passthrough(rows: DataFrame, results: Sequence[str]) -> DataFrame:
    """The carried columns that no result replaces, then the ``results``."""
    replaced = {name.lower() for name in results}
    kept = [
        name
        for name in rows.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *[F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in kept], *results
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Add the columns of ``table``, which has one row per ``key``; they are null where it has none.

    The table is broadcast if it measures at most ``BROADCAST_BYTES``. Otherwise the rows of a key are salted by
    ``spread_by`` and its entry is copied to the salts in use. Both inputs are read twice, so checkpoint costly ones.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    # Maps cannot be hashed, but their text can.
    salted = rows.withColumn(
        "salt",
        F.pmod(F.xxhash64(as_column(spread_by).cast("string")), F.lit(NUM_SALTS)),
    )
    copies = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(copies, [key, "salt"], "left").drop("salt")
