"""Independent DuckDB SQL reference queries for the expected output of the data quality jobs."""

from starload.plans import sql as base
from starload.plans.sql import any_char, events, kept, lease_triple, position


def build_fields_ctes(source_table: str, passthrough_columns: str) -> str:
    """Build the CTEs ``cells`` (parsed ``document``) and ``fields`` (the last value of each top-level JSON key)."""
    return f"""
cells AS MATERIALIZED (
    SELECT {passthrough_columns}, cell, {base.as_object("text")} AS document
    FROM (SELECT *, unnest(['metadata', 'value']) AS cell, unnest([metadata_json, value_json]) AS text FROM {source_table})
),
fields AS MATERIALIZED (
    SELECT {passthrough_columns}, cell, field, {_extract_last_value("document")} AS item
    FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field FROM cells)
)"""


def _extract_last_value(document: str) -> str:
    keys = f"json_keys({document})"
    return f"json_extract({document}, '$.*')[len({keys}) + 1 - list_position(list_reverse({keys}), field)]"


is_filled = "coalesce(json_type(item), 'NULL') <> 'NULL'"
_is_integer = "regexp_full_match(item::VARCHAR, '-?[0-9]+')"

_paths = f"""{build_fields_ctes("kafka_export", "row_id")},
paths(row_id, cell, path, item) AS (
    SELECT row_id, cell, field, item FROM fields
    UNION ALL
    SELECT row_id, cell, path || '.' || field, {_extract_last_value("item")}
    FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field FROM paths WHERE json_type(item) = 'OBJECT')
)"""


def _infer_types_sql(source_table: str) -> str:
    return f"""
SELECT cell, path,
    CASE WHEN count(kind) = 0 THEN 'string'
        WHEN count({base.integer_of("item", "BIGINT")}) = count(kind) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS data_type,
    count(*) AS present, count(kind) AS non_null
FROM (SELECT *, CASE WHEN {is_filled} THEN json_type(item) END AS kind FROM {source_table}) GROUP BY cell, path"""


JSON_SCHEMA = f"WITH RECURSIVE {_paths} {_infer_types_sql('paths')}"

ARRAY_ELEMENTS = f"""
WITH RECURSIVE {_paths},
arrays AS (
    SELECT row_id, cell, path, json_extract(item, '$[*]') AS items
    FROM paths JOIN ({_infer_types_sql("paths")}) USING (cell, path) WHERE data_type = 'array' AND {is_filled}
),
elements AS (
    SELECT row_id, cell, path, element_no, items[element_no] AS item
    FROM (SELECT *, unnest(range(least(len(items), 1), len(items) + 1))::INTEGER AS element_no FROM arrays)
)
SELECT row_id, cell, path, element_no, data_type AS element_type,
    CASE WHEN data_type <> 'double' THEN {base.text_of("item")} END AS text_value,
    CASE WHEN data_type = 'double' THEN {base.text_of("item")}::DOUBLE END AS number_value
FROM elements JOIN ({_infer_types_sql("elements")}) USING (cell, path)"""

SCHEMA_DRIFT = f"""
WITH {build_fields_ctes("kafka_export", "batch_no")},
kinds AS (
    SELECT batch_no, cell, field, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM (
        SELECT *, CASE WHEN {_is_integer} THEN 'integer' WHEN json_type(item) = 'DOUBLE' THEN 'fraction'
            WHEN json_type(item) = 'VARCHAR' THEN 'string' ELSE lower(json_type(item)) END AS kind
        FROM fields WHERE {is_filled}
    ) GROUP BY ALL
),
steps AS (SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS before_no FROM kafka_export GROUP BY batch_no),
compared AS (
    SELECT s.batch_no, cell, field,
        coalesce(max(kinds) FILTER (k.batch_no = s.before_no), '') AS kinds_before,
        coalesce(max(kinds) FILTER (k.batch_no = s.batch_no), '') AS kinds_after
    FROM steps s JOIN kinds k ON k.batch_no IN (s.batch_no, s.before_no)
    WHERE s.before_no IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN kinds_before = '' THEN 'added' WHEN kinds_after = '' THEN 'removed' ELSE 'retyped' END AS drift
FROM compared WHERE kinds_before <> kinds_after"""

FIRST_RECORD_LOSSES = f"""
WITH {base.csv_cells}, {build_fields_ctes("csv_cells", "file_id, record_no")}
SELECT file_id, cell, field, sample.document IS NOT NULL AS sample_usable, count(*) AS lost_values
FROM fields JOIN (SELECT * FROM cells WHERE record_no = 1) sample USING (file_id, cell)
WHERE fields.record_no > 1 AND {is_filled} AND NOT coalesce(list_contains(json_keys(sample.document), field), false)
GROUP BY ALL"""

FLAT_COLUMN_FILL = f"""
WITH {build_fields_ctes("kafka_export", "row_id")},
flat AS (
    SELECT cell, field, item FROM fields
    WHERE NOT (cell = 'metadata' AND field = 'key')
        AND NOT (field = 'host' AND (cell = 'value' OR EXISTS (FROM fields WHERE cell = 'metadata' AND field = 'key')))
    UNION ALL
    SELECT cell, 'host', CASE WHEN json_type(item) = 'OBJECT' THEN {base.member("item", "host")} END
    FROM fields WHERE cell = 'metadata' AND field = 'key'
)
SELECT if(count(DISTINCT cell) OVER (PARTITION BY lower(field)) > 1, cell || '_' || field, field) AS column_name,
    cell, count(*) FILTER ({is_filled}) AS non_null
FROM flat GROUP BY cell, field"""

_integer_fields = {
    "kafka_offset": ("m", "offset", "BIGINT"),
    "kafka_partition": ("m", "partition", "INTEGER"),
    "create_time": ("m", "CreateTime", "BIGINT"),
    "facility": ("v", "facility", "INTEGER"),
    "log_level": ("v", "level", "INTEGER"),
    "log_timestamp": ("v", "timestamp", "BIGINT"),
}
_mistyped = " OR ".join(
    f"(json_type({base.member(cell, field)}) <> 'NULL' AND {column} IS NULL)"
    for column, (cell, field, _) in _integer_fields.items()
)

REJECTED_RECORDS = f"""
WITH {base.decoded_from("kafka_export")}
SELECT row_id, batch_no,
    CASE WHEN coalesce(metadata_json, '') = '' OR coalesce(value_json, '') = '' THEN 'missing_cell'
        WHEN m IS NULL OR v IS NULL THEN 'bad_json'
        WHEN {_mistyped} OR json_type(kafka_key) NOT IN ('NULL', 'OBJECT') THEN 'bad_type'
        WHEN NOT {base.has_position} THEN 'no_position' END AS reason,
    metadata_json, value_json
FROM decoded WHERE reason IS NOT NULL"""

_raw_integer_exprs = {
    column: base.text_of(base.member(cell, field))
    for column, (cell, field, _) in _integer_fields.items()
}
_repaired_columns = ", ".join(
    rf"TRY_CAST(regexp_extract({_raw_integer_exprs[column]}, '^(-?[0-9]+)(\.0+)?$', 1) AS {sql_type}) AS {column}"
    for column, (_, _, sql_type) in _integer_fields.items()
)

REPAIRED_RECORDS = f"""
WITH {base.decoded_from("kafka_export")},
mistyped AS (SELECT * FROM decoded WHERE m IS NOT NULL AND v IS NOT NULL AND ({_mistyped})),
mended AS (SELECT * REPLACE ({_repaired_columns}) FROM mistyped)
SELECT row_id, batch_no, {base.record_columns}, message FROM mended
WHERE {" AND ".join(f"({raw_expr} IS NULL OR {column} IS NOT NULL)" for column, raw_expr in _raw_integer_exprs.items())}
    AND coalesce(json_type(kafka_key), 'NULL') IN ('NULL', 'OBJECT') AND {base.has_position}"""

RECONCILIATION = f"""
WITH {base.kept_export}, {base.first_deliveries},
outcomes AS (
    SELECT batch_no, CASE WHEN v IS NULL THEN 'unreadable' WHEN message IS NULL THEN 'no_message'
        WHEN contains(message, 'test message') THEN 'test' WHEN row_id IN (SELECT row_id FROM loaded) THEN 'loaded'
        ELSE 'repeat' END AS outcome
    FROM decoded
)
SELECT batch_no, count(*) AS rows_in, count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'no_message') AS no_message, count(*) FILTER (outcome = 'test') AS test_messages,
    count(*) FILTER (outcome = 'repeat') AS repeats, count(*) FILTER (outcome = 'loaded') AS loaded
FROM outcomes GROUP BY batch_no"""

HOST_CONFLICTS = f"""
WITH {base.decoded_from("kafka_export")}
SELECT host AS key_host, {base.text_of(base.member("v", "host"))} AS value_host,
    count(*) AS records, min(row_id) AS first_row_id
FROM decoded WHERE m IS NOT NULL AND v IS NOT NULL AND host IS DISTINCT FROM value_host GROUP BY ALL"""

COLUMN_FILL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS non_null,
        count(*) FILTER ({column}::VARCHAR = '') AS empty_strings,
    count({column}) = 0 AS dropped, {column in base.sparse_fields} AS on_fixed_list FROM syslog_records"""
    for column in [
        *base.record_columns.replace(",", " ").split(),
        "batch_no",
        "message",
        *base.sparse_fields,
    ]
)

REPARSED_LEASES = rf"""
WITH {events}
SELECT {position}, dhcp_lease_mac_addr AS old_mac, dhcp_lease_client_name AS old_client_name,
    dhcp_lease_opt82 AS old_opt82,
    lower(regexp_extract(raw_message, 'DHCP_LEASE": [0-9.]* to ([0-9A-Fa-f:]+)', 1)) AS mac,
    regexp_extract(raw_message, 'client name: ({any_char}*?)(?:,[ \n]+opt82: |\))', 1) AS client_name,
    lower(regexp_extract(raw_message, 'opt82: ([0-9A-Fa-f:]*)', 1)) AS opt82
FROM events_once
WHERE raw_message <> '' AND (mac <> old_mac OR client_name <> old_client_name OR opt82 <> old_opt82)"""

HEADER_PRIORITIES = f"""
WITH {events},
stated AS (
    SELECT *, TRY_CAST(regexp_extract(raw_message, '^<([0-9]{{1,3}})>', 1) AS INTEGER) AS priority FROM events_once
)
SELECT {position}, facility, log_level, priority // 8 AS header_facility, priority % 8 AS header_level
FROM stated
WHERE priority < 24 * 8 AND (facility IS DISTINCT FROM header_facility OR log_level IS DISTINCT FROM header_level)"""

MEMBER_GROWTH = f"""
WITH {kept},
used AS (
    SELECT 'host' AS dimension, batch_no, [host] AS member FROM kept WHERE host <> ''
    UNION SELECT 'kafka', batch_no, [kafka_partition::VARCHAR, topic] FROM kept WHERE {base.has_partition}
    UNION SELECT 'raw_msg', batch_no, [raw_message, log_type] FROM kept WHERE {base.has_message}
    UNION SELECT 'dhcp', batch_no, [{lease_triple}] FROM kept WHERE {base.has_triple}
    UNION SELECT 'ip', batch_no, [remote_address] FROM kept WHERE {base.assignable("remote_address")}
    UNION SELECT 'ip', batch_no, [dhcp_lease_ip_addr] FROM kept WHERE {base.assignable("dhcp_lease_ip_addr")}
),
firsts AS (SELECT dimension, min(batch_no) AS since FROM used GROUP BY dimension, member)
SELECT *,
    (SELECT count(*) FROM firsts f WHERE f.dimension = u.dimension AND since = batch_no) AS new_members,
    (SELECT count(*) FROM firsts f WHERE f.dimension = u.dimension AND since <= batch_no) AS members
FROM (SELECT dimension, batch_no, count(*) AS used_members FROM used GROUP BY ALL) u"""

PARSE_COVERAGE = f"""
WITH {kept},
counted AS (
    SELECT coalesce(host, '') AS host, dhcp_lease_ip_addr <> '' AS has_ip, dhcp_lease_mac_addr <> '' AS has_mac,
        dhcp_lease_client_name <> '' AS has_name, dhcp_lease_opt82 <> '' AS has_opt82, count(*) AS records
    FROM kept WHERE contains(message, 'DHCP_LEASE') GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY host) AS host_share FROM counted"""

REJECTED_ADDRESSES = rf"""
WITH {kept},
addresses AS (
    SELECT unnest(['remote', 'lease']) AS address_role,
        unnest([coalesce(remote_address, ''), dhcp_lease_ip_addr]) AS address FROM kept
)
SELECT address_role, address,
    CASE WHEN address = '' THEN 'missing' WHEN len(string_split(address, '.')) <> 4 THEN 'byte_count'
        WHEN NOT regexp_full_match(address, '[0-9]{{1,3}}(\.[0-9]{{1,3}})*') THEN 'not_digits'
        ELSE 'out_of_range' END AS reason,
    count(*) AS records
FROM addresses WHERE NOT {base.valid("address")} GROUP BY ALL"""

DEFAULT_KEY_SHARES = f"""
WITH {kept}, {base.star_from("kept")},
keyed AS (
    UNPIVOT (SELECT batch_no, host_id, kafka_id, raw_msg_id, remote_ip_address_id, dhcp_lease_ip_address_id, dhcp_id
             FROM facts)
    ON COLUMNS(* EXCLUDE batch_no) INTO NAME key_name VALUE id
)
SELECT batch_no, key_name, count(*) AS facts, count(*) FILTER (id = -1) AS default_facts,
    count(*) FILTER (id = -1) / count(*) AS default_share
FROM keyed GROUP BY batch_no, key_name"""

INVALID_MEMBERS = f"""
WITH {kept},
members AS (
    SELECT 'host' AS dimension, host_id AS member_id, coalesce(host <> '', false) AS is_valid,
        min(host_id) OVER (PARTITION BY host) AS lowest, (SELECT count(*) FROM kept WHERE kept.host = s.host) AS uses
    FROM stored_hosts s
    UNION ALL
    SELECT 'ip', ip_id, {base.assignable("ip")}, min(ip_id) OVER (PARTITION BY ip),
        (SELECT count(*) FROM kept WHERE remote_address = s.ip)
        + (SELECT count(*) FROM kept WHERE dhcp_lease_ip_addr = s.ip AND remote_address IS DISTINCT FROM s.ip)
    FROM stored_ips s
    UNION ALL
    SELECT 'dhcp', dhcp_id, coalesce('' NOT IN ({lease_triple}), false),
        min(dhcp_id) OVER (PARTITION BY {lease_triple}),
        (SELECT count(*) FROM kept k WHERE k.dhcp_lease_mac_addr = s.dhcp_lease_mac_addr
            AND k.dhcp_lease_client_name = s.dhcp_lease_client_name AND k.dhcp_lease_opt82 = s.dhcp_lease_opt82)
    FROM stored_leases s
)
SELECT dimension, member_id, if(is_valid, 'duplicate', 'invalid') AS problem, if(is_valid, lowest, -1) AS keep_id,
    uses AS matching_rows
FROM members WHERE NOT is_valid OR lowest < member_id"""

OFFSET_GAPS = f"""
WITH steps AS (
    SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS before
    FROM (SELECT DISTINCT {position} FROM syslog_records)
)
SELECT topic, kafka_partition, before + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    kafka_offset - before - 1 AS missing
FROM steps WHERE kafka_offset > before + 1"""

PARTITION_HEALTH = f"""
WITH offsets AS (
    SELECT {position}, count(*) AS deliveries, create_time < max(create_time) OVER (
        PARTITION BY topic, kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS is_late
    FROM syslog_records GROUP BY {position}, create_time
)
SELECT topic, kafka_partition, count(*) AS records, (sum(deliveries) - count(*))::BIGINT AS redelivered,
    min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, count(*) FILTER (is_late) AS out_of_order,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM offsets GROUP BY topic, kafka_partition"""

_content_columns = [
    "create_time",
    "host",
    "log_type",
    "raw_message",
    "remote_address",
    "facility",
    "log_level",
]
_content_columns += ["log_timestamp", "message", *base.sparse_fields]
_differences = ", ".join(
    f"if(r.{column} IS DISTINCT FROM l.{column}, '{column}', NULL)"
    for column in _content_columns
)

CONFLICTING_DELIVERIES = f"""
WITH {base.kept_export}, {base.first_deliveries}
SELECT r.row_id, r.batch_no, {position}, l.row_id AS loaded_row_id, concat_ws(',', {_differences}) AS differing_columns
FROM kept r JOIN loaded l USING ({position})
WHERE topic <> '' AND differing_columns <> ''"""

HOST_SPELLINGS = f"""
WITH {kept}
SELECT host, records, first_value(host) OVER alike AS usual_spelling, first_value(records) OVER alike AS usual_records
FROM (SELECT host, count(*) AS records FROM kept WHERE trim(host, ' ') <> '' GROUP BY host)
WINDOW alike AS (PARTITION BY lower(trim(host, ' ')) ORDER BY records DESC, host)
QUALIFY host <> usual_spelling"""


def _adopted_findings_sql(
    dimension: str, table: str, surrogate_key: str, value_columns: str, defaults: str
) -> str:
    return f"""
SELECT 'adopted', 'dw.dim_{dimension}', unnest(['one_default', 'unique_keys', 'unique_values']), count(*),
    unnest([0, 0, count(*) - count(DISTINCT [{value_columns}])])
FROM (SELECT {value_columns} FROM {table} UNION ALL SELECT {defaults} WHERE -1 NOT IN (SELECT {surrogate_key} FROM {table}))"""


def _count_orphan_keys_sql(foreign_key: str, table: str, surrogate_key: str) -> str:
    return f"count(*) FILTER (({foreign_key} = -1 OR {foreign_key} IN (SELECT {surrogate_key} FROM {table})) IS NOT TRUE)"


STAR_FINDINGS = f"""
SELECT 'loaded' AS star, table_name, rule, row_count * if(rule = 'keys_have_members', 6, 1) AS checked,
    0::BIGINT AS violations
FROM (
    SELECT *, unnest(CASE table_name
        WHEN 'raw.raw_data' THEN ['raw_rows_have_facts']
        WHEN 'dw.fact_kafka_logs' THEN ['facts_have_raw_rows', 'keys_have_members']
        ELSE ['one_default', 'unique_keys', 'unique_values'] END) AS rule
    FROM ({base.TABLE_SIZES})
)
UNION ALL {_adopted_findings_sql("host", "stored_hosts", "host_id", "host", "''")}
UNION ALL {_adopted_findings_sql("ip", "stored_ips", "ip_id", "ip", "'0.0.0.0'")}
UNION ALL {_adopted_findings_sql("dhcp", "stored_leases", "dhcp_id", lease_triple, "'', '', ''")}
UNION ALL SELECT 'adopted', 'dw.stored_facts', 'keys_have_members', 4 * count(*),
    {_count_orphan_keys_sql("host_id", "stored_hosts", "host_id")} + {_count_orphan_keys_sql("remote_ip_address_id", "stored_ips", "ip_id")}
    + {_count_orphan_keys_sql("dhcp_lease_ip_address_id", "stored_ips", "ip_id")}
    + {_count_orphan_keys_sql("dhcp_id", "stored_leases", "dhcp_id")}
FROM stored_facts"""
