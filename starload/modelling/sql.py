"""Independent DuckDB SQL reference queries for the results of the modelling jobs."""

from starload.plans import sql as base
from starload.plans.sql import events, kept, leases, non_space, position

_kind = """regexp_extract(message, '"([A-Z_]+)": ', 1)"""


def _extract_word_after(prefix: str) -> str:
    return f"nullif(regexp_extract(message, '{prefix} ({non_space}+)', 1), '')"


DATE_DIMENSION = f"""
WITH {kept},
uses AS (
    SELECT unnest([create_time, log_timestamp]) AS millis, unnest([true, false]) AS is_created FROM kept
    UNION ALL SELECT NULL, NULL
),
days AS (SELECT CASE WHEN millis >= 0 THEN {base.utc_date("millis")} END AS calendar_date, is_created FROM uses)
SELECT coalesce(strftime(calendar_date, '%Y%m%d')::INTEGER, -1) AS date_id, calendar_date,
    week(calendar_date)::INTEGER AS iso_week, isodow(calendar_date)::INTEGER AS weekday,
    count(*) FILTER (is_created) AS created_facts, count(*) FILTER (NOT is_created) AS logged_facts
FROM days GROUP BY calendar_date"""

PRIORITY_DIMENSION = f"""
WITH {kept},
checked AS (SELECT *, coalesce(facility BETWEEN 0 AND 23 AND log_level BETWEEN 0 AND 7, false) AS in_range FROM kept)
SELECT facility * 8 + log_level AS priority_id, facility, log_level,
    ['emergency', 'alert', 'critical', 'error', 'warning', 'notice', 'info', 'debug'][log_level + 1] AS level_name,
    count(*) AS fact_rows
FROM checked WHERE in_range GROUP BY facility, log_level
UNION ALL SELECT -1, NULL, NULL, '', count(*) FROM checked WHERE NOT in_range"""

SPARSE_DIMENSIONS = f"""
WITH {kept},
filled AS (
    SELECT column_name, member_value, count(*) AS fact_rows
    FROM (
        SELECT unnest({list(base.sparse_fields)}) AS column_name,
            unnest([{", ".join(base.sparse_fields)}]) AS member_value FROM kept
    ) WHERE member_value <> '' GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY member_value) AS member_id,
    member_value, fact_rows FROM filled
UNION ALL
SELECT column_name, -1, '', ((SELECT count(*) FROM kept) - sum(fact_rows))::BIGINT FROM filled GROUP BY column_name"""

# The dimension members of stateless_member_keys; their hash keys are not reproduced in SQL.
MEMBER_USAGE = f"""
WITH {kept}, flat AS (SELECT {base.flat_columns} FROM kept),
used AS (
    SELECT 'host' AS dimension, host AS value1, '' AS value2, '' AS value3, 1 AS uses FROM flat
    UNION ALL SELECT 'ip', unnest([remote_ip, lease_ip]), '', '', 1 FROM flat
    UNION ALL SELECT 'kafka', kafka_partition::VARCHAR, topic, '', 1 FROM flat
    UNION ALL SELECT 'raw_msg', raw_msg, log_type, '', 1 FROM flat
    UNION ALL SELECT 'dhcp', mac, client_name, opt82, 1 FROM flat
    UNION ALL SELECT unnest(['host', 'ip', 'kafka', 'raw_msg', 'dhcp']), unnest(['', '0.0.0.0', '0', '', '']), '', '', 0
)
SELECT dimension, value1, value2, value3, sum(uses)::BIGINT AS uses FROM used GROUP BY ALL"""

CLIENT_VERSIONS = f"""
WITH {leases},
states AS (
    SELECT mac, log_timestamp, client_name, opt82 FROM leases WHERE client_name <> '' AND opt82 <> ''
    QUALIFY row_number() OVER (PARTITION BY mac, log_timestamp ORDER BY client_name DESC, opt82 DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY (client_name, opt82)
        IS DISTINCT FROM lag((client_name, opt82)) OVER (PARTITION BY mac ORDER BY log_timestamp)
)
SELECT mac, row_number() OVER client AS version_no, client_name, opt82, log_timestamp AS valid_from,
    lead(log_timestamp) OVER client AS valid_to, lead(log_timestamp) OVER client IS NULL AS is_current
FROM changes WINDOW client AS (PARTITION BY mac ORDER BY log_timestamp)"""

FIELDS_BY_KIND = f"""
WITH {events},
labelled AS (
    SELECT *,
        if({_kind} IN ('DHCP_LEASE', 'DHCP_RELEASE', 'LINK_DOWN', 'LINK_UP', 'LOGIN_FAILED'), {_kind}, 'OTHER') AS kind
    FROM events_once
)
SELECT {position}, kind,
    CASE kind WHEN 'DHCP_LEASE' THEN nullif(dhcp_lease_ip_addr, '')
        WHEN 'DHCP_RELEASE' THEN {_extract_word_after('DHCP_RELEASE":')}
        WHEN 'LOGIN_FAILED' THEN {_extract_word_after("from")} END AS ip,
    CASE kind WHEN 'DHCP_LEASE' THEN nullif(dhcp_lease_mac_addr, '')
        WHEN 'DHCP_RELEASE' THEN {_extract_word_after("from")} END AS mac,
    CASE WHEN kind = 'LOGIN_FAILED' THEN {_extract_word_after("user")} END AS user_name,
    CASE WHEN kind IN ('LINK_DOWN', 'LINK_UP') THEN {_extract_word_after("port")} END AS port
FROM labelled"""

LINK_OUTAGES = f"""
WITH {events},
changes AS (
    SELECT *, dense_rank() OVER (ORDER BY host, port) AS port_id
    FROM (SELECT host, {_extract_word_after("port")} AS port, log_timestamp, {_kind} AS kind FROM events_once)
    WHERE kind IN ('LINK_DOWN', 'LINK_UP') AND host <> '' AND port IS NOT NULL AND log_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (kind = 'LINK_UP') OVER (
        PARTITION BY port_id ORDER BY log_timestamp, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ups_before FROM changes
)
SELECT port_id, host, port, min(log_timestamp) FILTER (kind = 'LINK_DOWN') AS down_at,
    min(log_timestamp) FILTER (kind = 'LINK_UP') AS up_at, up_at - down_at AS duration_ms,
    count(*) FILTER (kind = 'LINK_DOWN') AS down_messages
FROM numbered GROUP BY port_id, host, port, ups_before HAVING down_messages > 0"""
