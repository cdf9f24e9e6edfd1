"""Independent DuckDB SQL reference queries for the expected output of the reporting jobs."""

from starload.plans import sql as base
from starload.plans.sql import events, kept, leases, non_space, position

_log_date = base.utc_date("log_timestamp")


def _ip_to_int_sql(address: str) -> str:
    return " + ".join(
        f"{base.byte(address, n)}::BIGINT * {256 ** (4 - n)}" for n in range(1, 5)
    )


PREFIX_ROLLUP = f"""
WITH {leases}
SELECT (24 - 8 * bit_count(grouping(byte1, byte2, byte3)))::INTEGER AS prefix_len, byte1, byte2, byte3,
    count(*) AS leases, count(DISTINCT number) AS addresses, count(DISTINCT mac) AS clients
FROM (SELECT mac, {_ip_to_int_sql("ip")} AS number, {base.address_bytes("ip")} FROM leases)
GROUP BY ROLLUP (byte1, byte2, byte3)"""

SUBNET_USAGE = f"""
WITH {leases},
plan AS (
    SELECT *, 1::BIGINT << (32 - prefix_len) AS size, ({_ip_to_int_sql("network")}) // size * size AS lowest
    FROM (SELECT * FROM subnets WHERE {base.valid("network")} AND prefix_len BETWEEN 0 AND 32)
),
assigned AS (
    SELECT * FROM (SELECT {position}, {_ip_to_int_sql("ip")} AS number, {_log_date} AS log_date FROM leases)
    LEFT JOIN plan ON number >= lowest AND number < lowest + size
    QUALIFY row_number() OVER (PARTITION BY {position} ORDER BY prefix_len DESC, subnet_id) = 1
)
SELECT subnet_id, log_date, site, count(*) AS leases, count(DISTINCT number) AS addresses,
    count(DISTINCT number) / size AS utilisation
FROM assigned GROUP BY subnet_id, log_date, site, size"""

HOLDING_PERIODS = f"""
WITH {leases},
flagged AS (
    SELECT *, mac IS DISTINCT FROM lag(mac) OVER (PARTITION BY ip ORDER BY log_timestamp, mac) AS starts FROM leases
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ip ORDER BY log_timestamp, mac) AS period_no FROM flagged
)
SELECT ip, period_no, mac, min(log_timestamp) AS held_from,
    lead(min(log_timestamp)) OVER (PARTITION BY ip ORDER BY period_no) AS held_to,
    max(log_timestamp) AS last_lease_at, count(*) AS leases
FROM numbered GROUP BY ip, period_no, mac"""

ADDRESS_CONFLICTS = f"""
WITH {leases}
SELECT a.ip, a.mac AS mac_a, b.mac AS mac_b, count(*) AS lease_pairs,
    min(least(a.log_timestamp, b.log_timestamp)) AS first_at, min(abs(a.log_timestamp - b.log_timestamp)) AS min_gap_ms
FROM leases a JOIN leases b ON a.ip = b.ip AND a.mac < b.mac AND abs(a.log_timestamp - b.log_timestamp) <= 600000
GROUP BY ALL"""

LOGIN_SOURCES = f"""
WITH {leases},
logins AS (
    SELECT {position}, log_timestamp, nullif(regexp_extract(message, 'from ({non_space}+)', 1), '') AS source_ip
    FROM events_once WHERE regexp_extract(message, '"([A-Z_]+)": ', 1) = 'LOGIN_FAILED'
)
SELECT logins.*, l.mac, l.opt82, l.log_timestamp AS leased_at
FROM logins LEFT JOIN leases l ON l.ip = source_ip AND l.log_timestamp <= logins.log_timestamp
QUALIFY row_number() OVER (
    PARTITION BY logins.topic, logins.kafka_partition, logins.kafka_offset
    ORDER BY l.log_timestamp DESC, l.mac DESC, l.opt82 DESC
) = 1"""

TOP_CLIENTS = f"""
WITH {leases},
clients AS (
    SELECT coalesce(host, '') AS host, mac, count(*) AS leases, count(DISTINCT ip) AS addresses FROM leases GROUP BY ALL
)
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY leases DESC, mac))::INTEGER AS place,
    mac, leases, addresses,
    leases / sum(leases) OVER (PARTITION BY host) AS host_share
FROM clients QUALIFY place <= 5"""

CLIENT_TURNOVER = f"""
WITH {leases},
days AS (SELECT DISTINCT mac, {_log_date} AS log_date FROM leases),
flagged AS (
    SELECT log_date, row_number() OVER (PARTITION BY mac ORDER BY log_date NULLS FIRST) = 1 AS is_new,
        row_number() OVER (PARTITION BY mac ORDER BY log_date DESC NULLS LAST) = 1 AS is_last,
        EXISTS (FROM days other WHERE other.mac = days.mac AND other.log_date = days.log_date - 1) AS stays
    FROM days
)
SELECT log_date, count(*) AS active_clients, count(*) FILTER (is_new) AS new_clients,
    count(*) FILTER (stays) AS staying_clients, count(*) FILTER (NOT is_new AND NOT stays) AS returning_clients,
    count(*) FILTER (is_last) AS last_seen_clients
FROM flagged GROUP BY log_date"""

CIRCUIT_GROUPS = f"""
WITH RECURSIVE {kept},
links AS (SELECT DISTINCT dhcp_lease_mac_addr AS mac, dhcp_lease_opt82 AS line FROM kept WHERE {base.has_triple}),
neighbours AS (SELECT DISTINCT a.mac, b.mac AS other FROM links a JOIN links b USING (line)),
reached(mac, start) AS (
    SELECT mac, mac FROM neighbours GROUP BY mac HAVING mac = min(other)
    UNION
    SELECT other, start FROM reached JOIN neighbours USING (mac) WHERE start < other
),
members AS (SELECT mac, min(start) AS group_mac FROM reached GROUP BY mac),
sizes AS (
    SELECT group_mac, count(DISTINCT mac) AS group_clients, count(DISTINCT line) AS group_lines
    FROM members JOIN links USING (mac) GROUP BY group_mac
)
SELECT mac, group_mac, group_clients, group_lines FROM members JOIN sizes USING (group_mac)"""

FACT_CUBE = f"""
WITH {kept}
SELECT grouping(create_date, host, log_level)::INTEGER AS rolled_up, create_date, host, log_level, count(*) AS facts,
    count(DISTINCT mac) AS clients
FROM (
    SELECT {base.utc_date("create_time")} AS create_date, coalesce(host, '') AS host, log_level,
        nullif(dhcp_lease_mac_addr, '') AS mac FROM kept
)
GROUP BY CUBE (create_date, host, log_level) HAVING count(*) > 0"""

HOST_INACTIVE_PERIODS = """
WITH steps AS (
    SELECT host, create_time AS silent_from, lead(create_time) OVER (PARTITION BY host ORDER BY create_time) AS resumed
    FROM syslog_records WHERE host <> ''
)
SELECT host, silent_from, coalesce(resumed, end_of_log) AS silent_to,
    silent_to - silent_from AS silent_ms, resumed IS NULL AS ongoing
FROM (SELECT *, (SELECT max(create_time) FROM syslog_records) AS end_of_log FROM steps) WHERE silent_ms > 21600000"""

VOLUME_ANOMALIES = f"""
WITH {events},
hourly AS (
    SELECT host, {base.floor_div("create_time", 3600000)} * 3600000 AS hour_start, count(*) AS events
    FROM events_once WHERE host <> '' GROUP BY ALL
),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), 3600000)) AS hour_start FROM hourly),
grid AS (
    SELECT host, hour_start, coalesce(events, 0) AS events
    FROM (SELECT * FROM (SELECT DISTINCT host FROM hourly), hours) LEFT JOIN hourly USING (host, hour_start)
),
fitted AS (SELECT host, avg(events) AS mean_events, stddev_pop(events) AS std_events FROM grid GROUP BY host)
SELECT host, hour_start, events, mean_events, std_events, (events - mean_events) / std_events AS z_score
FROM hourly JOIN fitted USING (host) WHERE events >= 3 AND std_events > 0 AND z_score > 4"""

MESSAGE_TEMPLATES = rf"""
WITH {events}
SELECT regexp_replace(message, '[^ \t\r\n]*[0-9][^ \t\r\n]*', '<*>', 'g') AS template, count(*) AS events,
    count(DISTINCT nullif(host, '')) AS hosts, min(create_time) AS first_seen, max(create_time) AS last_seen
FROM events_once GROUP BY template"""

# Exact baselines for evaluating the approximate aggregation and machine learning jobs.

EXACT_DIMENSION_SIZES = f"""
WITH {kept}, {base.dimensions_from("kept")}
SELECT *, (SELECT count(*) FROM kept) AS kept_rows FROM (
    {" UNION ALL ".join(f"SELECT '{name}' AS dimension, count(*) - 1 AS members FROM dim_{name}"
                        for name in ("host", "ip", "kafka", "raw_msg", "dhcp"))}
)"""

EXACT_VALUE_COUNTS = f"""
WITH {kept}
SELECT column_name, value, count(*) AS rows, (SELECT count(*) FROM kept) AS kept_rows
FROM (UNPIVOT kept ON host, remote_address, dhcp_lease_ip_addr, {base.lease_triple} INTO NAME column_name VALUE value)
WHERE value <> '' GROUP BY column_name, value"""

EXACT_LAGS = f"""
WITH {events}
SELECT coalesce(host, '') AS host, list_sort(list(create_time - log_timestamp)) AS lags
FROM events_once WHERE log_timestamp IS NOT NULL GROUP BY ALL"""

EXACT_WEEKLY_CLIENTS = f"""
WITH {leases}, dated AS (SELECT coalesce(host, '') AS host, {_log_date} AS log_date, mac FROM leases)
SELECT host, log_date, count(*) AS leases, count(DISTINCT mac) AS day_clients,
    (SELECT count(DISTINCT mac) FROM dated week WHERE week.host = dated.host
        AND (dated.log_date - week.log_date BETWEEN 0 AND 6 OR week.log_date IS NOT DISTINCT FROM dated.log_date)
    ) AS week_clients
FROM dated GROUP BY host, log_date"""

LEASE_FEATURES = f"""
WITH {leases}
SELECT mac, count(*) AS leases, count(DISTINCT {base.floor_div("log_timestamp", 86400000)}) AS active_days,
    avg(({base.floor_div("log_timestamp", 3600000)} % 24 + 24) % 24 // 18) AS evening_share
FROM leases GROUP BY mac"""

EVENT_LEVELS = (
    f"WITH {events} SELECT {position}, log_level, batch_no, message FROM events_once"
)

ADDRESSES_IN_USE = f"""
WITH {leases},
releases AS (
    SELECT unnest(regexp_extract(message, 'DHCP_RELEASE": ([0-9.]+) from ([0-9a-f:]+)', ['ip', 'mac'])), log_timestamp
    FROM kept
),
holders AS (SELECT {_ip_to_int_sql("ip")} AS address, log_timestamp AS since, max(mac) AS holder FROM leases GROUP BY ALL),
freed AS (
    SELECT r.address, freed_at
    FROM (SELECT {_ip_to_int_sql("ip")} AS address, log_timestamp AS freed_at, mac FROM releases WHERE {base.valid("ip")}) r
    ASOF JOIN holders h ON h.address = r.address AND freed_at >= since
    WHERE mac = holder
),
covered AS (
    SELECT {_ip_to_int_sql("ip")} AS address, log_timestamp AS leased_at,
        ({base.floor_div("log_timestamp", 3600000)} + unnest(range(25))) * 3600000 AS snapshot_at
    FROM leases
)
SELECT concat_ws('.', address >> 24, (address >> 16) % 256, (address >> 8) % 256, 0) AS network, snapshot_at,
    count(DISTINCT address) AS addresses
FROM covered c
WHERE snapshot_at - leased_at BETWEEN 0 AND 86399999
    AND NOT EXISTS (FROM freed f WHERE f.address = c.address AND freed_at > leased_at AND freed_at <= snapshot_at)
GROUP BY ALL"""
