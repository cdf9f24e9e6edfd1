"""Independent DuckDB SQL reference queries for the expected output of the maintenance jobs."""

from starload.plans import sql as base
from starload.plans.sql import events, kept, lease_triple, leases, position
from starload.quality.sql import build_fields_ctes, is_filled


def _max_key_sql(table: str, key: str) -> str:
    return f"(SELECT greatest(coalesce(max({key}), 0), 0) FROM {table})"


_new_hosts = f"""
new_hosts AS (
    SELECT {_max_key_sql("stored_hosts", "host_id")} + row_number() OVER (ORDER BY host) AS host_id, host
    FROM (SELECT host FROM kept WHERE host <> '' EXCEPT SELECT host FROM stored_hosts)
)"""

_new_ips = f"""
new_ips AS (
    SELECT {_max_key_sql("stored_ips", "ip_id")} + row_number() OVER (ORDER BY byte1, byte2, byte3, byte4, ip) AS ip_id, ip
    FROM (
        SELECT ip, {base.address_bytes("ip")}
        FROM (SELECT unnest([remote_address, dhcp_lease_ip_addr]) AS ip FROM kept EXCEPT SELECT ip FROM stored_ips)
        WHERE {base.assignable("ip")}
    )
)"""

_stored_keys = """
    (SELECT min(host_id) FROM stored_hosts s WHERE s.host = r.host) AS host_id,
    (SELECT min(ip_id) FROM stored_ips WHERE ip = r.remote_address) AS remote_ip_address_id,
    (SELECT min(ip_id) FROM stored_ips WHERE ip = r.dhcp_lease_ip_addr) AS dhcp_lease_ip_address_id"""

_stored_lease_key = """(
    SELECT min(dhcp_id) FROM stored_leases s WHERE s.dhcp_lease_mac_addr = r.dhcp_lease_mac_addr
        AND s.dhcp_lease_client_name = r.dhcp_lease_client_name AND s.dhcp_lease_opt82 = r.dhcp_lease_opt82
) AS dhcp_id"""

MERGED_HOSTS = f"""
WITH {kept}, {_new_hosts}
SELECT host_id, host, 'stored' AS origin FROM stored_hosts
UNION ALL SELECT host_id, host, 'new' FROM new_hosts
UNION ALL SELECT -1, '', 'default' WHERE -1 NOT IN (SELECT host_id FROM stored_hosts)"""

MERGED_IPS = f"""
WITH {kept}, {_new_ips}
SELECT ip_id, ip, {base.address_bytes("ip")}, origin FROM (
    SELECT ip_id, ip, 'stored' AS origin FROM stored_ips
    UNION ALL SELECT ip_id, ip, 'new' FROM new_ips
    UNION ALL SELECT -1, '0.0.0.0', 'default' WHERE -1 NOT IN (SELECT ip_id FROM stored_ips)
)"""

MERGED_LEASES = f"""
WITH {kept},
seen AS (SELECT {lease_triple}, max(create_time) AS last_seen FROM kept WHERE {base.has_triple} GROUP BY ALL),
merged AS (
    SELECT dhcp_id, {lease_triple}, 'stored' AS origin FROM stored_leases
    UNION ALL
    SELECT {_max_key_sql("stored_leases", "dhcp_id")} + row_number() OVER (ORDER BY {lease_triple}), {lease_triple}, 'new'
    FROM seen ANTI JOIN stored_leases USING ({lease_triple})
    UNION ALL SELECT -1, '', '', '', 'default' WHERE -1 NOT IN (SELECT dhcp_id FROM stored_leases)
)
SELECT merged.*, last_seen FROM merged LEFT JOIN seen USING ({lease_triple})"""

STORED_KEYS_OF_RECORDS = f"""
WITH {kept}
SELECT {position}, {_stored_keys}, {_stored_lease_key} FROM kept r"""


def _remapped_key_sql(
    foreign_key: str, table: str, key: str, natural_key: str, is_valid: str
) -> str:
    canonical_key = f"if({is_valid}, min({key}) OVER (PARTITION BY {natural_key}), -1)"
    key_mapping = f"SELECT {key} AS old_key, {canonical_key} AS new_key FROM {table}"
    return f"""coalesce(
        (SELECT new_key FROM ({key_mapping}) WHERE old_key = f.{foreign_key} AND old_key <> -1), f.{foreign_key}
    ) AS {foreign_key}"""


REMAPPED_FACTS = f"""
SELECT fact_id, {_remapped_key_sql("host_id", "stored_hosts", "host_id", "host", "host <> ''")},
    {_remapped_key_sql("remote_ip_address_id", "stored_ips", "ip_id", "ip", base.assignable("ip"))},
    {_remapped_key_sql("dhcp_lease_ip_address_id", "stored_ips", "ip_id", "ip", base.assignable("ip"))},
    {_remapped_key_sql("dhcp_id", "stored_leases", "dhcp_id", lease_triple, base.has_triple)}
FROM stored_facts f"""

CONSOLIDATED_FACTS = f"""
WITH {base.decoded_from("kafka_export")},
feeds AS (
    SELECT 'main' AS origin, {base.record_columns}, message FROM syslog_records
    UNION ALL SELECT 'other', {base.record_columns}, message FROM decoded
),
{base.kept_from("feeds")}, {base.star_from("kept", "origin")}
SELECT origin, {base.fact_columns} FROM facts"""

FACTS_AFTER_WITHDRAWAL = f"""
WITH {base.kept_export}, {base.first_deliveries},
withdrawn AS (SELECT DISTINCT batch_no FROM kafka_export ORDER BY batch_no LIMIT 1 OFFSET 1),
staying AS (
    SELECT * FROM kept ANTI JOIN withdrawn USING (batch_no)
    QUALIFY NOT {base.has_position} OR row_number() OVER (PARTITION BY {position} ORDER BY batch_no, row_id) = 1
),
ever_loaded AS MATERIALIZED (
    SELECT *, batch_no::BIGINT AS turn, false AS readmitted FROM loaded
    UNION ALL SELECT *, 4294967296, true FROM staying ANTI JOIN loaded USING (row_id)
),
{base.star_from("ever_loaded", "turn")}
SELECT row_id, batch_no, {base.fact_columns}, readmitted FROM facts ANTI JOIN withdrawn USING (batch_no)"""

COLUMNS_BY_FIELD_AND_TYPE = f"""
WITH {build_fields_ctes("kafka_export", "batch_no")},
loads AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS load_no FROM kafka_export GROUP BY batch_no),
typed AS (
    SELECT batch_no, cell, field, count(*) AS filled,
        CASE WHEN count({base.integer_of("item", "BIGINT")}) = count(*) THEN 'bigint'
            WHEN bool_and(json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(json_type(item) = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS data_type
    FROM fields WHERE {is_filled} GROUP BY batch_no, cell, field
)
SELECT cell, field, data_type, min(load_no)::INTEGER AS since_load, sum(filled)::BIGINT AS non_null
FROM typed JOIN loads USING (batch_no) GROUP BY ALL"""

REPAIRED_FACTS = f"""
WITH {events}, {_new_hosts}, {_new_ips}, facts AS (SELECT *, {_stored_keys} FROM events_once r)
SELECT {position}, coalesce(h.host_id, f.host_id, -1) AS host_id,
    coalesce(sender.ip_id, remote_ip_address_id, -1) AS remote_ip_address_id,
    coalesce(leased.ip_id, dhcp_lease_ip_address_id, -1) AS dhcp_lease_ip_address_id,
    list_count([h.host_id, sender.ip_id, leased.ip_id])::INTEGER AS keys_repaired
FROM facts f
LEFT JOIN new_hosts h ON h.host = f.host
LEFT JOIN new_ips sender ON sender.ip = f.remote_address
LEFT JOIN new_ips leased ON leased.ip = f.dhcp_lease_ip_addr
WHERE coalesce(h.host_id, sender.ip_id, leased.ip_id) IS NOT NULL"""

RETAINED_MESSAGES = f"""
WITH {kept}, {base.star_from("kept")},
uses AS (
    SELECT raw_msg_id, count(*) AS facts FROM facts
    WHERE create_time >= (SELECT max(create_time) - 1209600000 FROM kept) GROUP BY raw_msg_id
)
SELECT raw_msg_id, raw_msg, log_type, coalesce(facts, 0) AS facts
FROM dim_raw_msg LEFT JOIN uses USING (raw_msg_id) WHERE uses.facts > 0 OR raw_msg_id = -1"""

CURRENT_LEASES = f"""
WITH {leases}
SELECT mac, ip, client_name, opt82, host, min(log_timestamp) OVER client AS first_seen,
    log_timestamp AS last_seen, count(*) OVER client AS leases
FROM leases
WINDOW client AS (PARTITION BY mac)
QUALIFY row_number() OVER (
    PARTITION BY mac ORDER BY log_timestamp DESC, topic DESC, kafka_partition DESC, kafka_offset DESC
) = 1"""

DAILY_SUMMARY = f"""
WITH {events},
days AS (
    SELECT {base.utc_date("log_timestamp")} AS log_date, coalesce(host, '') AS host, count(*) AS events,
        count(*) FILTER (log_level BETWEEN 0 AND 3) AS errors, max(batch_no) AS last_batch
    FROM events_once WHERE log_timestamp IS NOT NULL GROUP BY ALL
)
SELECT log_date, host, events, errors, max(last_batch) OVER (PARTITION BY log_date) AS written_by_batch FROM days"""

FILE_REGISTER = f"""
WITH {base.kept_files},
files AS (
    SELECT file_id, first_value(file_id) OVER (PARTITION BY csv_text ORDER BY batch_no, file_id) AS first_file_id
    FROM export_files
)
SELECT file_id, if(file_id = first_file_id, 'loaded', 'duplicate') AS status, first_file_id,
    (SELECT count(*) FROM csv_cells c WHERE c.file_id = f.file_id AND f.file_id = first_file_id) AS records_read,
    (SELECT count(*) FROM kept k WHERE k.file_id = f.file_id AND f.file_id = first_file_id) AS rows_loaded
FROM files f"""
