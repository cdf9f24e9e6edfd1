"""A star schema for web events that shares only its loader with the log star schema."""

from pyspark.sql import DataFrame

from starload.operators.json_decode import Field, decode_json
from starload.warehouse.model import Dimension, Lookup, Star

EVENT_TYPE = Dimension(
    "event_type", "type_key", {"event_type": "string"}, default=("",)
)
USER = Dimension("user", "user_key", {"user_id": "bigint"}, default=(None,))
K = Dimension("k", "k_key", {"k": "bigint"}, default=(None,))

EVENTS_STAR = Star(
    raw_table="raw.events",
    fact_table="dw.fact_events",
    columns=(
        "event_id",
        "value",
        Lookup("type_key", EVENT_TYPE, ["event_type"]),
        Lookup("user_key", USER, ["user_id"]),
        Lookup("k_key", K, ["k"]),
    ),
)


def flatten_events(events: DataFrame) -> DataFrame:
    """Replace the JSON ``props`` column with its integer field ``k``."""
    return decode_json(events, {"props": [Field("k", "k", "bigint")]}).drop("props")
