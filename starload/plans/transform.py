"""The transform step and the base log views used by most reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import messages
from starload.functions.addresses import is_assignable
from starload.functions.messages import (
    LEASE_IP,
    LEASE_CIRCUIT,
    LEASE_MAC,
    LEASE_NAME,
    LEASE_PATTERNS,
    TEST_MARKER,
)
from starload.functions.values import is_non_blank, quoted
from starload.operators.columns import drop_columns, with_columns_once
from starload.operators.positions import POSITION
from starload.plans.extract import SPARSE_COLUMNS


def transform(
    records: DataFrame,
    drop: Iterable[str] = SPARSE_COLUMNS,
    message: str = "message",
    marker: str = TEST_MARKER,
    keep_without_message: bool = False,
) -> DataFrame:
    """Filter out test messages, replace the ``message`` column with the lease fields and remove the ``drop`` columns.

    A lease field is '' if its pattern does not match. Records with a null message are also filtered out
    unless ``keep_without_message`` is set. Records are not deduplicated.
    """
    message_col = F.col(quoted(message))
    if keep_without_message:
        message_col = F.coalesce(message_col, F.lit(""))
    parsed_df = records.where(
        messages.is_valid_message(message_col, marker)
    ).withColumns(messages.extract_lease_fields(message_col))
    return drop_columns(parsed_df, [*drop, message])


def keep_parsed_leases(records: DataFrame, message: str = "message") -> DataFrame:
    """Keep the records that have all four lease fields, regardless of the test marker."""
    candidates_df = records.where(F.col(message).contains("DHCP_LEASE"))
    return with_columns_once(
        candidates_df, messages.extract_lease_fields(message)
    ).where(is_non_blank(*LEASE_PATTERNS))


def kept(records: DataFrame) -> DataFrame:
    """Return the records that have a message and do not come from the test system."""
    return records.where(messages.is_valid_message())


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the Kafka position and ``columns``, and deduplicate redelivered records.

    Redeliveries are exact duplicates, so projecting first is safe and limits the shuffle to these columns.
    """
    return records.select(*POSITION, *columns).distinct()


def events(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the Kafka position and ``columns`` of the records with a valid message, deduplicated."""
    return deduplicate_records(kept(records), *columns)


def lease_records(records: DataFrame) -> DataFrame:
    """Return the non-test DHCP lease records, with ``ip``, ``mac``, ``client_name`` and ``opt82`` added.

    A lease requires a device timestamp, a MAC and a valid IP other than 0.0.0.0. Redeliveries are
    retained so that queries that do not count leases avoid the cost of deduplication.
    """
    fields = messages.extract_lease_fields()
    candidates_df = kept(records).where(
        F.col("log_timestamp").isNotNull() & F.col("message").contains("DHCP_LEASE")
    )
    parsed_df = with_columns_once(
        candidates_df, {"ip": fields[LEASE_IP], "mac": fields[LEASE_MAC]}
    )
    leases_df = parsed_df.where(is_assignable("ip") & (F.col("mac") != ""))
    return leases_df.withColumns(
        {"client_name": fields[LEASE_NAME], "opt82": fields[LEASE_CIRCUIT]}
    )


def leases(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the Kafka position and ``columns`` of the lease records, deduplicated."""
    return deduplicate_records(lease_records(records), *columns)


def release_records(records: DataFrame) -> DataFrame:
    """Return the non-test DHCP release records that have a device timestamp, with ``ip`` and ``mac`` added."""
    message = F.col("message")
    pattern = messages.RELEASE_PATTERN
    releases_df = kept(records).where(
        message.contains("DHCP_RELEASE") & message.rlike(pattern)
    )
    fields = {
        "ip": F.regexp_extract(message, pattern, 1),
        "mac": F.regexp_extract(message, pattern, 2),
    }
    return releases_df.dropna(subset="log_timestamp").withColumns(fields)
