"""Star schema definition for the Kafka logs: five dimensions and six lookups."""

from starload.functions.addresses import (
    BYTE_COLUMNS,
    UNSPECIFIED,
    address_bytes,
    is_assignable,
)
from starload.functions.messages import LEASE_IP, LEASE_CIRCUIT, LEASE_MAC, LEASE_NAME
from starload.warehouse.model import Dimension, Lookup, Star

HOST = Dimension("host", "host_id", {"host": "string"}, default=("",))

IP = Dimension(
    "ip",
    "ip_id",
    {"ip": "string"},
    default=(UNSPECIFIED,),
    accepts=is_assignable,
    attributes=address_bytes,
    order=(*BYTE_COLUMNS, "ip"),
)

KAFKA = Dimension(
    "kafka", "kafka_id", {"kafka_partition": "int", "topic": "string"}, default=(0, "")
)

RAW_MSG = Dimension(
    "raw_msg",
    "raw_msg_id",
    {"raw_msg": "string", "log_type": "string"},
    default=("", ""),
    long_values=True,
)

DHCP = Dimension(
    "dhcp",
    "dhcp_id",
    {LEASE_MAC: "string", LEASE_NAME: "string", LEASE_CIRCUIT: "string"},
    default=("", "", ""),
)

KAFKA_LOOKUP = Lookup("kafka_id", KAFKA, ["kafka_partition", "topic"])
HOST_LOOKUP = Lookup("host_id", HOST, ["host"])
RAW_MSG_LOOKUP = Lookup("raw_msg_id", RAW_MSG, ["raw_message", "log_type"])
REMOTE_IP_LOOKUP = Lookup(
    "remote_ip_address_id", IP, ["remote_address"], labels=["remote_ip"]
)
LEASE_IP_LOOKUP = Lookup(
    "dhcp_lease_ip_address_id", IP, [LEASE_IP], labels=["lease_ip"]
)
DHCP_LOOKUP = Lookup(
    "dhcp_id",
    DHCP,
    [LEASE_MAC, LEASE_NAME, LEASE_CIRCUIT],
    labels=["mac", "client_name", "opt82"],
)

LOG_STAR = Star(
    raw_table="raw.raw_data",
    fact_table="dw.fact_kafka_logs",
    columns=(
        "create_time",
        "kafka_offset",
        KAFKA_LOOKUP,
        "facility",
        HOST_LOOKUP,
        "log_level",
        RAW_MSG_LOOKUP,
        REMOTE_IP_LOOKUP,
        "log_timestamp",
        LEASE_IP_LOOKUP,
        DHCP_LOOKUP,
    ),
    time="create_time",
)

# Column order of the denormalized view exposed to analysts.
FLAT_COLUMNS = (
    *(
        "create_time",
        "kafka_offset",
        "facility",
        "log_level",
        "log_timestamp",
        "host",
        "kafka_partition",
        "topic",
    ),
    *("raw_msg", "log_type", "remote_ip", "lease_ip", "mac", "client_name", "opt82"),
)

# Facts from earlier loads. Their keys were assigned externally and they have no raw rows in this warehouse.
ADOPTED_STAR = Star(
    "raw.raw_data",
    "dw.stored_facts",
    ("fact_id", HOST_LOOKUP, REMOTE_IP_LOOKUP, LEASE_IP_LOOKUP, DHCP_LOOKUP),
)
