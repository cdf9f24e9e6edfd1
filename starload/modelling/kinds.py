"""Model non-lease messages: one table per message kind, plus a star schema of link outages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import messages
from starload.functions.messages import (
    LEASE_IP,
    LEASE_MAC,
    LEASE_PATTERNS,
    PORT_PATTERN,
    SOURCE_PATTERN,
)
from starload.functions.values import is_non_blank
from starload.operators.columns import with_columns_once
from starload.operators.ordered import collapse_runs
from starload.operators.positions import POSITION
from starload.plans.transform import events, kept, deduplicate_records
from starload.session import checkpoint, run_concurrently
from starload.warehouse.catalog import Table, Warehouse
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.facts import look_up_keys
from starload.warehouse.model import Dimension, Lookup

OTHER_KIND = "OTHER"

# Message kind -> field name -> regex that captures the field in group 1.
KIND_FIELDS = {
    "DHCP_LEASE": {"ip": LEASE_PATTERNS[LEASE_IP], "mac": LEASE_PATTERNS[LEASE_MAC]},
    "DHCP_RELEASE": {"ip": r'DHCP_RELEASE": (\S+)', "mac": SOURCE_PATTERN},
    "LOGIN_FAILED": {"user_name": r"user (\S+)", "ip": SOURCE_PATTERN},
    "LINK_DOWN": {"port": PORT_PATTERN},
    "LINK_UP": {"port": PORT_PATTERN},
}

PORT = Dimension(
    "port", "port_id", {"host": "string", "port": "string"}, default=("", "")
)
PORT_LOOKUP = Lookup("port_id", PORT, ["host", "port"])


def split_by_kind(
    warehouse: Warehouse,
    records: DataFrame,
    kinds: Mapping[str, Mapping[str, str]] = KIND_FIELDS,
) -> dict[str, Table]:
    """Write each event to ``dw.events_<kind>`` with the fields extracted for its kind; missing fields are null.

    Events of unlisted kinds go to the ``OTHER_KIND`` table. The log is parsed only once.
    """
    keyword = messages.extract(messages.KIND_PATTERN)
    labelled = with_columns_once(kept(records), {"keyword": keyword})
    kind = F.when(F.col("keyword").isin(*kinds), F.col("keyword")).otherwise(OTHER_KIND)
    exprs_by_field: dict[str, list] = {}
    for name, fields in kinds.items():
        for field, pattern in fields.items():
            exprs_by_field.setdefault(field, []).append(
                F.when(kind == name, messages.extract_or_null(pattern))
            )
    field_columns = [
        F.coalesce(*exprs).alias(field) for field, exprs in exprs_by_field.items()
    ]
    parsed = checkpoint(
        deduplicate_records(labelled, kind.alias("kind"), *field_columns)
    )

    def write_kind_table(name: str) -> Table:
        table = warehouse.table(f"dw.events_{name.lower()}")
        table.append(
            parsed.where(F.col("kind") == name).select(*POSITION, *kinds.get(name, ()))
        )
        return table

    kind_names = [*kinds, OTHER_KIND]
    return dict(
        zip(kind_names, run_concurrently(warehouse.spark, write_kind_table, kind_names))
    )


def load_link_outages(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write ``dw.dim_port`` and ``dw.fact_link_outages``, and return the facts joined with host and port.

    An outage lasts from the first of a port's consecutive LINK_DOWN events to the next LINK_UP, if any.
    """
    changes = records.where(messages.is_kind("LINK_DOWN", "LINK_UP")).dropna(
        subset="log_timestamp"
    )
    port = messages.extract(PORT_PATTERN).alias("port")
    is_up = messages.is_kind("LINK_UP").alias("is_up")
    changes = checkpoint(
        events(changes, "host", port, "log_timestamp", is_up).where(
            is_non_blank("host", "port")
        )
    )

    port_dim = (
        DimensionTable(warehouse, PORT).create().add_members(changes, [PORT_LOOKUP])
    )
    keyed_changes = look_up_keys(changes, [PORT_LOOKUP], {PORT.name: port_dim.stored()})
    outages = collapse_runs(
        keyed_changes, ["port_id"], "log_timestamp", ["is_up"]
    ).where(~F.col("is_up"))
    fact_table = warehouse.table("dw.fact_link_outages")
    fact_table.append(
        outages.select(
            "port_id",
            F.col("first_at").alias("down_at"),
            F.col("next_at").alias("up_at"),
            F.try_subtract("next_at", "first_at").alias("duration_ms"),
            F.col("rows").alias("down_messages"),
        )
    )
    return port_dim.members().join(fact_table.read(), "port_id")
