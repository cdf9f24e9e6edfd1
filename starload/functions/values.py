"""Helpers for null and blank handling, SQL quoting, hashing and combining predicates."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: object) -> str:
    """Format ``value`` as a Spark SQL string literal, or NULL for ``None``."""
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def is_non_blank(*values: Column | str) -> Column:
    """Check that none of the values is null or ''. Never returns null."""
    return all_of(
        as_column(v).isNotNull() & (as_column(v).cast("string") != "") for v in values
    )


def or_empty(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(""))


def or_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def value_digest(*values: Column | str) -> Column:
    """Return a fixed-size, 32-byte SHA-256 digest of the values, or null if any value is null."""
    # Length-prefix each value so that ('ab', 'c') and ('a', 'bc') hash differently.
    texts = [as_column(value).cast("string") for value in values]
    length_prefixed = F.concat(
        *[
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        ]
    )
    return F.unhex(F.sha2(length_prefixed, 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once for all references, even in a conditional branch."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def isin_null_safe(value: Column | str, choices: Iterable) -> Column:
    """Test membership like ``isin``, except that ``None`` in ``choices`` matches null."""
    choices = list(choices)
    is_match = as_column(value).isin(
        [choice for choice in choices if choice is not None]
    )
    return is_match | as_column(value).isNull() if None in choices else is_match
