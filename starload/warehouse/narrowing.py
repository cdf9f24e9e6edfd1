"""Prefilter large tables so that shuffle size for small loads, such as micro-batches, does not grow with history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.warehouse.catalog import Table

# Avoid shuffling a table of at least LARGE_BYTES for a load of at most MAX_FILTER_KEYS keys. The key
# hashes (at most 16 MB) are broadcast instead and used to filter the table during the scan.
LARGE_BYTES = 256 * 1024 * 1024
MAX_FILTER_KEYS = 2_000_000

_large_locations: set[str] = set()


def is_large(table: Table) -> bool:
    """Return whether the table has reached ``LARGE_BYTES``. True results are cached to avoid relisting files."""
    if table.location not in _large_locations and table.size_in_bytes() >= LARGE_BYTES:
        _large_locations.add(table.location)
    return table.location in _large_locations


def should_build_index(table: Table) -> bool:
    """Return whether the table is large enough to benefit from a bucketed index.

    Each of the roughly 1,000 buckets needs several megabytes, or task overhead costs more than a shuffle.
    """
    return table.size_in_bytes() >= 32 * LARGE_BYTES


def fits_key_filter(df: DataFrame) -> bool:
    return df.count() <= MAX_FILTER_KEYS


def read_matching(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the rows of ``table`` whose ``keys`` occur in ``df``. The result may also include non-matching rows."""
    return (
        prefilter_by_keys(table.read(), df, keys)
        if is_large(table) and fits_key_filter(df)
        else table.read()
    )


def prefilter_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored_df`` with a broadcast semi join on key hashes. ``keys_df`` must satisfy ``fits_key_filter``."""
    key_hash = F.xxhash64(
        *[F.col(key).cast(stored_df.schema[key].dataType) for key in keys]
    )
    hashes_df = keys_df.select(key_hash.alias("_wanted")).distinct()
    return stored_df.join(
        F.broadcast(hashes_df), key_hash == F.col("_wanted"), "left_semi"
    )
