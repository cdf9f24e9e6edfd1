"""Validation and parsing of IPv4 addresses in dotted-quad notation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.values import as_column, is_non_blank

UNSPECIFIED = "0.0.0.0"
BYTE_COLUMNS = ("byte1", "byte2", "byte3", "byte4")

_BYTE = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def _dotted_quad_pattern(octet_pattern: str) -> str:
    # Unlike $, \z does not match before a trailing newline.
    return rf"\A{octet_pattern}(?:\.{octet_pattern}){{3}}\z"


def is_valid(address: Column | str) -> Column:
    """Check for exactly four octets from 0 to 255, each one to three ASCII digits. Never returns null."""
    return F.coalesce(
        as_column(address).rlike(_dotted_quad_pattern(_BYTE)), F.lit(False)
    )


def is_assignable(address: Column | str) -> Column:
    """Check that an address is valid and is not the placeholder ``0.0.0.0``."""
    return is_valid(address) & (as_column(address) != UNSPECIFIED)


def address_bytes(address: Column | str) -> dict[str, Column]:
    """Split an address into columns ``byte1`` to ``byte4``, all null if the address is invalid."""
    octets = F.when(is_valid(address), F.split(address, r"\."))
    return {
        name: F.get(octets, index).try_cast("int")
        for index, name in enumerate(BYTE_COLUMNS)
    }


def ip_to_int(address: Column | str) -> Column:
    """Convert a valid address to its 32-bit integer value. Leading zeros do not affect the result."""
    ip_int = F.lit(0).cast("bigint")
    for octet in address_bytes(address).values():
        ip_int = ip_int * 256 + octet
    return ip_int


def rejection_reason(address: Column | str) -> Column:
    """Return the reason an address fails validation, or null if it is valid."""
    address = as_column(address)
    return (
        F.when(~is_non_blank(address), "missing")
        .when(~address.rlike(_dotted_quad_pattern("[^.]*+")), "byte_count")
        .when(~address.rlike(_dotted_quad_pattern("[0-9]{1,3}")), "not_digits")
        .when(~is_valid(address), "out_of_range")
    )
