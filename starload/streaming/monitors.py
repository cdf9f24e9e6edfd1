"""Streaming metrics and alerts over log records, with support for arbitrarily late events."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions import messages
from starload.functions.addresses import is_assignable
from starload.functions.epochs import DAY_MS, MINUTE_MS, to_epoch_day, hour_start
from starload.functions.messages import LEASE_IP, LEASE_MAC
from starload.functions.values import or_empty
from starload.operators.ordered import join_as_of
from starload.operators.positions import POSITION
from starload.operators.sessions import sessionize_by_day, merge_daily_sessions
from starload.plans.transform import kept, lease_records, release_records
from starload.session import checkpoint, run_concurrently
from starload.streaming.deliveries import (
    DAY,
    append_first_deliveries,
    daily_table,
    with_day,
)
from starload.streaming.running import for_each_batch
from starload.warehouse.catalog import Table, Warehouse
from starload.warehouse.layers import LAYER, LayeredTable, latest_by
from starload.warehouse.narrowing import (
    fits_key_filter,
    prefilter_by_keys,
    read_matching,
)

HOST_EVENTS = "raw.host_events"
HOURLY_COUNTS = "dw.hourly_host_counts"
CLIENT_LEASES = "raw.client_leases"
LEASE_SESSIONS = "dw.daily_lease_sessions"
LEASES = "raw.leases"
RELEASES = "raw.releases"
RELEASED_LEASES = "dw.released_leases"
CLIENT_ALERTS = "dw.unknown_client_alerts"

SESSION_GAP_MS = 5 * MINUTE_MS

LEASE_JOIN_KEYS = ["ip", "mac"]
CLIENT_DAY_KEYS = ["mac", DAY]


def hourly_counts(warehouse: Warehouse) -> LayeredTable:
    """Return the table of event, error and lease counts per host and hour of device time, summed across layers."""
    return LayeredTable(warehouse, HOURLY_COUNTS, _aggregate_hourly)


def lease_sessions(warehouse: Warehouse) -> LayeredTable:
    """Return the table holding one ``sessions`` array per client and day."""
    return LayeredTable(warehouse, LEASE_SESSIONS, latest_by(CLIENT_DAY_KEYS))


def released_leases(warehouse: Warehouse) -> LayeredTable:
    """Return the table pairing each release with its latest matching lease in the preceding 24 hours."""
    return LayeredTable(warehouse, RELEASED_LEASES, latest_by([*POSITION, DAY]))


def count_hourly(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``hourly_counts`` from the deduplicated records of each micro-batch.

    Records are stored with their target layer number, which makes retries idempotent. If a micro-batch fails before
    writing that layer, the retry reuses the number and counts them; if it fails afterwards, the retry finds nothing new.
    """

    def update_counts(batch: DataFrame, warehouse: Warehouse, _: int) -> None:
        events_table = daily_table(warehouse, HOST_EVENTS)
        counts_table = hourly_counts(warehouse)
        layer = counts_table.next_layer()
        days = append_first_deliveries(
            events_table, batch.withColumn(LAYER, F.lit(layer))
        )
        counts_table.add(
            _aggregate_hourly(
                events_table.read().where(
                    F.col(DAY).isin(days) & (F.col(LAYER) == layer)
                )
            ),
            layer,
        )

    lease_fields = messages.extract_lease_fields()
    flagged_events = (
        kept(records)
        .dropna(subset="log_timestamp")
        .select(
            *POSITION,
            to_epoch_day("create_time").alias(DAY),
            or_empty("host").alias("host"),
            hour_start("log_timestamp").alias("hour_start"),
            F.lit(1).alias("events"),
            F.when(messages.is_error(), 1).otherwise(0).alias("errors"),
            F.when(
                is_assignable(lease_fields[LEASE_IP]) & (lease_fields[LEASE_MAC] != ""),
                1,
            )
            .otherwise(0)
            .alias("leases"),
        )
    )
    hourly_counts(warehouse).create(_aggregate_hourly(flagged_events).schema)
    return for_each_batch(
        flagged_events, warehouse, HOURLY_COUNTS, update_counts, every
    )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host", "hour_start").agg(
        *[F.sum(name).alias(name) for name in ("events", "errors", "leases")]
    )


def track_sessions(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each client's leases; read the results with ``find_lease_bursts``.

    A late lease can extend or merge sessions, so each (client, day) pair in a micro-batch is recomputed
    from its stored leases. Other clients and days are unchanged.
    """

    def build_daily_sessions(leases: DataFrame) -> DataFrame:
        sessions = sessionize_by_day(
            leases, ["mac"], "log_timestamp", DAY, SESSION_GAP_MS
        )
        session_list = F.collect_list(F.struct("first_at", "last_at", "events"))
        return sessions.groupBy(CLIENT_DAY_KEYS).agg(session_list.alias("sessions"))

    def update_sessions(batch: DataFrame, warehouse: Warehouse, _: int) -> None:
        leases_table = daily_table(warehouse, CLIENT_LEASES)
        batch = checkpoint(batch)
        days = append_first_deliveries(leases_table, batch)
        lease_sessions(warehouse).add(
            build_daily_sessions(
                _read_matching_rows(leases_table, batch, CLIENT_DAY_KEYS, days)
            )
        )

    leases_with_day = with_day(
        lease_records(records).select(*POSITION, "mac", "log_timestamp"),
        "log_timestamp",
    )
    lease_sessions(warehouse).create(build_daily_sessions(leases_with_day).schema)
    return for_each_batch(
        leases_with_day, warehouse, LEASE_SESSIONS, update_sessions, every
    )


def find_lease_bursts(warehouse: Warehouse, min_leases: int = 3) -> DataFrame:
    """Return the tracked sessions with at least ``min_leases`` leases, including open sessions."""
    daily_sessions = (
        lease_sessions(warehouse).read().select("mac", F.inline("sessions"))
    )
    sessions = merge_daily_sessions(daily_sessions, ["mac"], SESSION_GAP_MS)
    return sessions.withColumnRenamed("events", "leases").where(
        F.col("leases") >= min_leases
    )


def pair_releases(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``released_leases``.

    Leases and releases may arrive out of order. Both are stored partitioned by day, and any releases a
    micro-batch could affect, based on day, IP address and MAC address, are matched again.
    """

    def update_pairs(batch: DataFrame, warehouse: Warehouse, _: int) -> None:
        parsers = {LEASES: lease_records, RELEASES: release_records}

        def parse_and_append(table_name: str) -> tuple[DataFrame, list[int]]:
            parsed = parsers[table_name](batch).select(
                *POSITION, *LEASE_JOIN_KEYS, "log_timestamp"
            )
            rows = checkpoint(with_day(parsed, "log_timestamp"))
            return rows, append_first_deliveries(
                daily_table(warehouse, table_name), rows
            )

        (batch_leases, lease_days), (batch_releases, release_days) = run_concurrently(
            warehouse.spark, parse_and_append, parsers
        )
        days = {*release_days, *lease_days, *(day + 1 for day in lease_days)}
        releases = checkpoint(
            _read_matching_rows(
                daily_table(warehouse, RELEASES),
                batch_leases.union(batch_releases),
                LEASE_JOIN_KEYS,
                days,
            )
        )
        leases = _read_matching_rows(
            daily_table(warehouse, LEASES),
            releases,
            LEASE_JOIN_KEYS,
            days | {day - 1 for day in days},
        )
        released_leases(warehouse).add(_match_releases_to_leases(releases, leases))

    return for_each_batch(records, warehouse, RELEASED_LEASES, update_pairs, every)


def _read_matching_rows(
    table: Table, rows: DataFrame, keys: list[str], days: Collection[int]
) -> DataFrame:
    """Read the given day partitions of a ``daily_table``, semi-joined to ``rows`` on ``keys``."""
    stored_rows = read_matching(table, rows, keys).where(F.col(DAY).isin(*days))
    return stored_rows.join(rows.select(keys).distinct(), keys, "left_semi")


def _match_releases_to_leases(releases: DataFrame, leases: DataFrame) -> DataFrame:
    time_col = "log_timestamp"
    latest_lease_time = F.col("lease")[time_col]
    leased_at = F.when(
        F.try_subtract(time_col, latest_lease_time) <= DAY_MS, latest_lease_time
    )
    return join_as_of(
        releases,
        leases.select(*LEASE_JOIN_KEYS, time_col),
        LEASE_JOIN_KEYS,
        time_col,
        "lease",
    ).select(
        *POSITION,
        *LEASE_JOIN_KEYS,
        F.col(time_col).alias("released_at"),
        leased_at.alias("leased_at"),
        (F.col(time_col) - leased_at).alias("held_ms"),
        DAY,
    )


def alert_unknown_clients(
    records: DataFrame,
    warehouse: Warehouse,
    known_macs: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row to ``dw.unknown_client_alerts`` for each client that is not in ``known_macs``.

    The row describes the client's first lease, ordered by batch, send time and Kafka position, and is never
    updated. ``known_macs`` has the single column ``mac``.
    """
    detail_columns = ["batch_no", "create_time", "host", "ip", "opt82"]
    first_lease = F.min(
        F.struct("batch_no", "create_time", *POSITION, "host", "ip", "opt82")
    ).alias("lease")

    def get_first_leases(leases: DataFrame) -> DataFrame:
        return (
            leases.groupBy("mac")
            .agg(first_lease)
            .select("mac", *[f"lease.{name}" for name in detail_columns])
        )

    def append_alerts(batch: DataFrame, warehouse: Warehouse, _: int) -> None:
        alerts_table = warehouse.table(CLIENT_ALERTS)
        clients = checkpoint(get_first_leases(batch))
        excluded_macs = alerts_table.read().select("mac").union(known_macs)
        excluded_macs = (
            prefilter_by_keys(excluded_macs, clients, ["mac"])
            if fits_key_filter(clients)
            else excluded_macs
        )
        alerts_table.append(clients.join(excluded_macs, "mac", "left_anti"))

    leases = lease_records(records).select("mac", *POSITION, *detail_columns)
    warehouse.table(CLIENT_ALERTS).create(get_first_leases(leases).schema)
    return for_each_batch(leases, warehouse, CLIENT_ALERTS, append_alerts, every)
