"""Checks for message parsing errors and invalid IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.addresses import is_valid, rejection_reason
from starload.functions.messages import (
    LEASE_IP,
    LEASE_CIRCUIT,
    LEASE_MAC,
    LEASE_NAME,
    extract,
    extract_or_null,
    extract_lease_fields,
)
from starload.functions.values import any_of, is_non_blank, or_empty
from starload.operators.columns import stack, with_columns_once
from starload.plans.transform import kept, deduplicate_records

# Lease patterns that also accept uppercase hex, truncated messages and wrapped lines from some devices.
TOLERANT_MAC = r'DHCP_LEASE": [0-9.]* to ([0-9A-Fa-f:]+)'
TOLERANT_NAME = r"client name: (.*?)(?:,[ \n]+opt82: |\))"
TOLERANT_LINE = r"opt82: ([0-9A-Fa-f:]*)"

# A syslog header begins with the priority, which is the facility times 8 plus the level.
PRIORITY_PATTERN = r"\A<([0-9]{1,3})>"
MAX_PRIORITY = 191


def find_lease_parse_mismatches(records: DataFrame) -> DataFrame:
    """Find events whose lease fields change when the raw message is parsed with the tolerant patterns."""
    lease_fields = extract_lease_fields()
    strict_fields = {
        "old_mac": lease_fields[LEASE_MAC],
        "old_client_name": lease_fields[LEASE_NAME],
        "old_opt82": lease_fields[LEASE_CIRCUIT],
    }
    tolerant_fields = {
        "mac": F.lower(extract(TOLERANT_MAC, "raw_message")),
        "client_name": extract(TOLERANT_NAME, "raw_message"),
        "opt82": F.lower(extract(TOLERANT_LINE, "raw_message")),
    }
    parsed_df = with_columns_once(
        kept(records).where(is_non_blank("raw_message")),
        {**strict_fields, **tolerant_fields},
    )
    # Few records differ, so filter before deduplicating.
    return deduplicate_records(
        parsed_df.where(
            any_of(F.col(name) != F.col(f"old_{name}") for name in tolerant_fields)
        ),
        *strict_fields,
        *tolerant_fields,
    )


def find_priority_mismatches(records: DataFrame) -> DataFrame:
    """Find events whose facility or level is null or does not match their syslog header."""
    priority = extract_or_null(PRIORITY_PATTERN, "raw_message").cast("int")
    parsed_df = with_columns_once(kept(records), {"priority": priority}).where(
        F.col("priority") <= MAX_PRIORITY
    )
    facility = F.shiftright("priority", 3)
    level = F.col("priority") % 8
    mismatches_df = parsed_df.where(
        ~(facility.eqNullSafe(F.col("facility")) & level.eqNullSafe(F.col("log_level")))
    )
    return deduplicate_records(
        mismatches_df,
        "facility",
        "log_level",
        facility.alias("header_facility"),
        level.alias("header_level"),
    )


def compute_parse_coverage(records: DataFrame) -> DataFrame:
    """Count lease messages per host, grouped by which of the four lease fields were parsed."""
    fields_by_flag = dict(
        zip(
            ("has_ip", "has_mac", "has_name", "has_opt82"),
            extract_lease_fields().values(),
        )
    )
    counts_df = (
        kept(records)
        .where(F.col("message").contains("DHCP_LEASE"))
        .groupBy(
            or_empty("host").alias("host"),
            *[(field != "").alias(name) for name, field in fields_by_flag.items()],
        )
        .agg(F.count("*").alias("records"))
    )
    return counts_df.withColumn(
        "host_share",
        F.col("records") / F.sum("records").over(Window.partitionBy("host")),
    )


def find_invalid_addresses(records: DataFrame) -> DataFrame:
    """Return the invalid sender and lease addresses, with their rejection reason and record count."""
    address_by_role = {
        "remote": or_empty("remote_address"),
        "lease": extract_lease_fields()[LEASE_IP],
    }
    addresses_df = stack(
        kept(records),
        [
            {"address_role": F.lit(role), "address": address}
            for role, address in address_by_role.items()
        ],
    )
    counts_df = (
        addresses_df.where(~is_valid("address"))
        .groupBy("address_role", "address")
        .count()
    )
    return counts_df.select(
        "address_role",
        "address",
        rejection_reason("address").alias("reason"),
        F.col("count").alias("records"),
    )
