"""Independent DuckDB reference queries for the final output of the streaming jobs."""

from starload.plans import sql as base
from starload.plans.sql import events, leases, position
from starload.quality.sql import build_fields_ctes, is_filled

FLAT_FIRST_DELIVERIES = f"""
WITH {base.kept_export}, {base.first_deliveries}
SELECT row_id, {base.flat_columns} FROM loaded"""

RAW_ROWS_OF_FILES = (
    f"WITH {base.kept_files} SELECT file_id, {base.cleaned_columns} FROM kept"
)

FIRST_DELIVERIES = f"SELECT DISTINCT {position}, create_time, host, message, log_timestamp FROM syslog_records"

LATE_EVENTS = f"""
WITH {events},
frontiers AS (
    SELECT batch_no,
        max(max(create_time)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM syslog_records GROUP BY batch_no
)
SELECT {position}, batch_no, host, log_timestamp, frontier - log_timestamp AS behind_ms
FROM events_once JOIN frontiers USING (batch_no) WHERE behind_ms > 3600000"""

HOURLY_COUNTS = f"""
WITH {events}
SELECT coalesce(host, '') AS host, {base.floor_div("log_timestamp", 3600000)} * 3600000 AS hour_start,
    count(*) AS events, count(*) FILTER (log_level BETWEEN 0 AND 3) AS errors,
    count(*) FILTER ({base.assignable("dhcp_lease_ip_addr")} AND dhcp_lease_mac_addr <> '') AS leases
FROM events_once WHERE log_timestamp IS NOT NULL GROUP BY ALL"""

CLIENT_BURSTS = f"""
WITH {leases},
flagged AS (
    SELECT mac, log_timestamp,
        coalesce(log_timestamp - lag(log_timestamp) OVER (PARTITION BY mac ORDER BY log_timestamp) > 300000, true)
            AS starts
    FROM leases
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mac ORDER BY log_timestamp) AS session FROM flagged)
SELECT mac, min(log_timestamp) AS first_at, max(log_timestamp) AS last_at, count(*) AS leases
FROM numbered GROUP BY mac, session HAVING count(*) >= 3"""

_release_pattern = """'DHCP_RELEASE": ([0-9.]+) from ([0-9a-f:]+)'"""

RELEASED_LEASES = f"""
WITH {leases},
releases AS (
    SELECT {position}, regexp_extract(message, {_release_pattern}, 1) AS ip, regexp_extract(message, {_release_pattern}, 2) AS mac,
        log_timestamp AS released_at
    FROM events_once WHERE log_timestamp IS NOT NULL AND regexp_matches(message, {_release_pattern})
)
SELECT *, released_at - leased_at AS held_ms FROM (
    SELECT *, (
        SELECT max(log_timestamp) FROM leases l
        WHERE l.ip = r.ip AND l.mac = r.mac AND log_timestamp BETWEEN released_at - 86400000 AND released_at
    ) AS leased_at FROM releases r
)"""

UNKNOWN_CLIENTS = f"""
WITH {leases}
SELECT mac, batch_no, create_time, host, ip, opt82
FROM leases ANTI JOIN stored_leases s ON s.dhcp_lease_mac_addr = mac
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY batch_no, create_time, {position}) = 1"""

_known_fields = [
    *(
        f"metadata.{name}"
        for name in ("offset", "partition", "topic", "CreateTime", "key")
    ),
    *(
        f"value.{name}"
        for name in (
            "type",
            "message",
            "rawMessage",
            "remoteAddress",
            "facility",
            "level",
            "timestamp",
        )
    ),
    *(f"value.{name}" for name in ("host", *base.sparse_fields.values())),
]

FLAT_FILES_WITH_UNKNOWN_FIELDS = f"""
WITH {base.kept_files},
loaded AS MATERIALIZED (
    SELECT kept.* FROM kept JOIN export_files USING (file_id)
    QUALIFY NOT {base.has_position}
        OR row_number() OVER (PARTITION BY {base.position} ORDER BY batch_no, file_id, record_no) = 1
),
{build_fields_ctes("loaded", "file_id, record_no")},
unknown AS (
    SELECT file_id, record_no, string_agg(cell || '.' || field, ',' ORDER BY cell, field) AS names
    FROM fields WHERE {is_filled} AND NOT list_contains({_known_fields}, cell || '.' || field) GROUP BY ALL
)
SELECT file_id, record_no, {base.flat_columns}, coalesce(names, '') AS extra_fields
FROM loaded LEFT JOIN unknown USING (file_id, record_no)"""
