"""Field extraction from syslog message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.values import as_column

# Substring that identifies messages from the test system.
TEST_MARKER = "test message"

LEASE_IP = "dhcp_lease_ip_addr"
LEASE_MAC = "dhcp_lease_mac_addr"
LEASE_NAME = "dhcp_lease_client_name"
LEASE_CIRCUIT = "dhcp_lease_opt82"

# Lease message patterns; group 1 of each captures the field value.
LEASE_PATTERNS = {
    LEASE_IP: r'DHCP_LEASE": ([0-9.]*) to',
    LEASE_MAC: r'DHCP_LEASE": [0-9.]* to ([0-9a-f:]*) ',
    LEASE_NAME: r"client name: (.*),",
    LEASE_CIRCUIT: r"opt82: ([0-9a-f:]*)",
}

# Release message pattern; captures the IP address and the MAC address.
RELEASE_PATTERN = r'DHCP_RELEASE": ([0-9.]+) from ([0-9a-f:]+)'

KIND_PATTERN = r'"([A-Z_]+)": '
PORT_PATTERN = r"port (\S+)"
SOURCE_PATTERN = r"from (\S+)"


def extract(pattern: str, message: Column | str = "message") -> Column:
    """Return group 1 of the pattern's first match, or '' if there is no match."""
    return F.regexp_extract(message, pattern, 1)


def extract_or_null(pattern: str, message: Column | str = "message") -> Column:
    return F.nullif(extract(pattern, message), F.lit(""))


def extract_lease_fields(message: Column | str = "message") -> dict[str, Column]:
    return {name: extract(pattern, message) for name, pattern in LEASE_PATTERNS.items()}


def is_kind(*kinds: str, message: Column | str = "message") -> Column:
    """Check whether the first quoted keyword in the message is one of ``kinds``."""
    # Prefilter with a substring check, which is much cheaper than the regex and eliminates most rows.
    contains_kind = F.lit(False)
    for kind in kinds:
        contains_kind |= as_column(message).contains(f'"{kind}": ')
    return contains_kind & extract(KIND_PATTERN, message).isin(*kinds)


def is_valid_message(
    message: Column | str = "message", test_marker: str = TEST_MARKER
) -> Column:
    """Check that the message is not null and does not come from the test system."""
    return as_column(message).isNotNull() & ~as_column(message).contains(test_marker)


def is_error(level: Column | str = "log_level") -> Column:
    """Check whether the syslog severity is between emergency (0) and error (3), inclusive."""
    return as_column(level).between(0, 3)


def mask_numbers(message: Column | str = "message", mask: str = "<*>") -> Column:
    """Replace every word that contains a digit with ``mask``, leaving other text unchanged."""
    # The regex is possessive and anchored at the word start, so it runs in linear time on long words.
    return F.regexp_replace(
        message, r"(?<![^ \t\r\n])[^ \t\r\n0-9]*+[0-9][^ \t\r\n]*+", mask
    )
