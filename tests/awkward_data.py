"""Small edge-case input tables: ties, boundary values, hot keys, empty values and malformed records.

All data is synthetic, and much of it is intentionally corrupted.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starload.plans.extract import SPARSE_FIELDS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

BATCHES = [-2, 0, 3, 4, 9]
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
HOSTS = ["h1"] * 8 + ["H1", "h1 ", "h2", "h3", "", None, "é", "é", "～", "\U0001f600"]
VALID_IPS = ["10.0.0.1"] * 6 + ["010.0.0.1", "10.0.0.2", "10.0.1.9", "10.2.0.1"]
VALID_IPS += ["9.255.255.255", "200.1.1.1", "0.0.0.00"]
INVALID_IPS = ["", "0.0.0.0", "256.1.1.1", "1.2.3", "1.2.3.4.5", "1..2.3", "0001.2.3.4"]
SENDERS = (
    VALID_IPS
    + INVALID_IPS
    + [
        None,
        " 1.2.3.4",
        "1.2.3.4\n",
        "1e2.1.1.1",
        "+1.2.3.4",
        "１.2.3.4",
        "fd00::1",
        "n/a",
    ]
)
MACS = ["aa:01"] * 5 + [f"bb:{n:02}" for n in range(9)] + ["AA:01", "", "00:01"]
NAMES = [
    "box",
    "box",
    "Box",
    "",
    "a, b",
    "flat 3 up",
    'the "den"',
    "x\ry",
    "x y",
    "test message",
    "ab",
    "a",
]
LINES = ["00:01", "00:01", "00:02", "00:03", "0A:04", "", "aa:01"]
PORTS = ["p1", "p1", "p1", "P1", "p\x0b2", "p 2"]

SYSLOG_SCHEMA = pa.schema(
    [
        ("kafka_offset", pa.int64()),
        ("kafka_partition", pa.int32()),
        ("topic", pa.string()),
    ]
    + [("create_time", pa.int64()), ("batch_no", pa.int32())]
    + [
        (name, pa.string())
        for name in ("host", "log_type", "message", "raw_message", "remote_address")
    ]
    + [
        ("facility", pa.int32()),
        ("log_level", pa.int32()),
        ("log_timestamp", pa.int64()),
    ]
    + [(field.column, pa.string()) for field in SPARSE_FIELDS]
)

MALFORMED_CELLS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "no json",
    "{'topic': 'a'}",
    '{"level": NaN}',
    '{"a": 1,}',
]
EDGE_CASE_MEMBERS = [
    '"level": "6"',
    '"level": 1.0',
    '"level": null',
    '"facility": 2147483648',
    '"offset": 1e2',
    '"offset": 9223372036854775808',
    '"partition": [1]',
    '"timestamp": {"a": 1}',
    '"CreateTime": true',
    '"topic": ""',
    '"topic": 12',
    '"key": "unkeyed"',
    '"key": "{\\"host\\": \\"inside a string\\"}"',
    '"key": null',
    '"key": {"host": "first", "host": 5}',
    '"key": [{"host": "in an array"}]',
    '"type": {"a": [1, "x"]}',
    '"message": 17',
    '"message": null',
    '"version": false',
    '"deep": {"a": {"b": {"c": 1, "c": "x"}}, "e": {}}',
    '"deep": 3',
    '"deep": {"sizes": [1, null, 2.5], "flags": [true]}',
    '"tags": ["a", 1, null, {"b": [2]}], "hops": [{"n": 1}, {}]',
    '"load": 2.5',
    '"load": 2',
    '"odd name.`x`": true',
    '"\\u00e9": []',
    '"~tilde": "~"',
    '"7": "\\u0031"',
    '"say \\"true\\"": "true"',
    '"deep": "{\\"a\\": 1}"',
]


def lease_message(
    ip: str, mac: str, client_name: str = "box", opt82: str = "00:01"
) -> str:
    return f'Event "DHCP_LEASE": {ip} to {mac} (client name: {client_name}, opt82: {opt82})'


def _random_message(rng: random.Random) -> str | None:
    ip = rng.choice(VALID_IPS * 3 + INVALID_IPS)
    mac = rng.choice(MACS)
    lease = lease_message(ip, mac, rng.choice(NAMES), rng.choice(LINES))
    release = f'Event "DHCP_RELEASE": {ip} from {mac}'
    link = f'Event "LINK_{rng.choice(["UP", "DOWN"])}": port {rng.choice(PORTS)} (reason: x)'
    login = f'Event "LOGIN_FAILED": user {rng.choice(["op", "Op"])} from {ip}'
    malformed = [
        f"{release}\n{lease}",
        f'Event "OTHER_KIND": {link}',
        f'Event "DHCP_LEASE": {ip} to {mac}',
        lease.replace(", opt82", ",\n  opt82"),
        lease + ", lease time: 5,",
        'Event "LINK_DOWN": uplink',
        'Event "LOGIN_FAILED": ',
        None,
        "",
        " ",
        "latest messages",
        "Test Message 1",
        "x" * 40_000 + "1\ttail 2",
    ]
    return rng.choice(
        [lease] * 10
        + [release] * 3
        + [link] * 3
        + [login] * 2
        + [rng.choice(malformed)] * 3
    )


def _random_device_time(rng: random.Random) -> int | None:
    """Return a timestamp at or near a boundary that the jobs check, around one of several midnights."""
    if rng.random() < 0.05:
        return rng.choice([None, None, 253_402_300_800_000, 253_402_300_799_999])
    midnight = rng.choice([-1, 0, 0, 1, 2, 9, 10]) * DAY
    boundary = (
        midnight + rng.choice([0, 0, 0, 18 * HOUR]) + rng.randint(-4, 4) * 5 * MINUTE
    )
    return boundary + rng.choice([-1, 0, 0, 1, 77_000])


def generate_syslog_rows(rng: random.Random, count: int = 900) -> list[dict]:
    offsets = {
        ("a", 0): 1000,
        ("a", 1): -70,
        ("A", 0): (1 << 32) - 40,
        ("", 2): 0,
        ("b", 10): (1 << 26) - 20,
    }
    rows = []
    for index in range(count):
        topic, partition = rng.choice([("a", 0)] * 3 + list(offsets))
        offsets[topic, partition] += rng.choice([1] * 12 + [2, 3, 64, 1500])
        message = _random_message(rng)
        day = index * 20 // count - 3
        row = {
            "kafka_offset": offsets[topic, partition],
            "kafka_partition": partition,
            "topic": topic,
            "create_time": day * DAY
            + rng.choice([0, 0, 1, 6 * HOUR, 6 * HOUR + 1, 13 * HOUR, -HOUR]),
            "batch_no": BATCHES[index * len(BATCHES) // count],
            "host": rng.choice(HOSTS),
            "log_type": rng.choice(["RFC3164"] * 5 + ["CEF", "", None]),
            "message": message,
            "raw_message": rng.choice(
                [f"<1> {message}"] * 8 + [f"<2> {message}".upper(), "", None]
            ),
            "remote_address": rng.choice(SENDERS),
            "facility": rng.choice([0, 16, 23, 24, -1, None]),
            "log_level": rng.choice([6, 6, 6, 0, 3, 4, 7, 8, -1, None]),
            "log_timestamp": _random_device_time(rng),
            "app_name": rng.choice([None] * 5 + ["", "10", "9", "x"]),
            "severity": "",
            "cef_name": "always",
        }
        rows += [row] * (150 if index == 5 else rng.choice([1] * 9 + [2, 3]))
    # Add a chain of clients in which each shares an opt82 value with the next.
    for step in range(80):
        message = lease_message(
            "10.9.9.9",
            f"cc:{step // 2 * 37 % 41:02}",
            "chain",
            f"dd:{(step + 1) // 2:02}",
        )
        rows.append(
            {**rows[0], "topic": "chain", "kafka_offset": step, "message": message}
        )
    rng.shuffle(rows)
    return rows


def serialize_cells(row: dict, indent: int | None = None) -> tuple[str, str]:
    metadata = {
        "CreateTime": row["create_time"],
        "offset": row["kafka_offset"],
        "partition": row["kafka_partition"],
    }
    metadata |= {"topic": row["topic"], "key": {"host": row["host"]}}
    value = {
        "host": row["host"],
        "type": row["log_type"],
        "message": row["message"],
        "rawMessage": row["raw_message"],
    }
    value |= {
        "remoteAddress": row["remote_address"],
        "facility": row["facility"],
        "level": row["log_level"],
    }
    value |= {"timestamp": row["log_timestamp"], "appName": row.get("app_name")}
    return json.dumps(metadata, indent=indent), json.dumps(
        value, indent=indent, ensure_ascii=False
    )


def csv_text(records: list[tuple], line_terminator: str = "\n") -> str:
    lines = [
        ",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in record)
        for record in records
    ]
    return "".join(line + line_terminator for line in ["metadata,value", *lines])


def _maybe_corrupt(rng: random.Random, cell: str) -> str | None:
    extra_member = rng.choice(EDGE_CASE_MEMBERS)
    return rng.choice(
        [cell] * 14
        + [f"{cell[:-1]}, {extra_member}}}"] * 4
        + [f"{{{extra_member}, {cell[1:]}", f" {cell}\r\n", rng.choice(MALFORMED_CELLS)]
        + [
            rng.choice(
                [
                    cell[: rng.randrange(len(cell))],
                    cell + " x",
                    cell + cell,
                    f"{cell},{cell}",
                    f"[{cell}]",
                ]
            )
        ]
    )


def _generate_export_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    export_rows = []
    for row_id, row in enumerate(rows):
        metadata, value = (
            _maybe_corrupt(rng, cell)
            for cell in serialize_cells(row, rng.choice([None, 2]))
        )
        batch_no = rng.choice([row["batch_no"]] * 4 + BATCHES[-2:])
        export_rows.append(
            {
                "row_id": row_id - 10,
                "batch_no": batch_no,
                "metadata_json": metadata,
                "value_json": value,
            }
        )
    return export_rows


def _generate_file_rows(rng: random.Random, export_rows: list[dict]) -> list[dict]:
    texts = [
        "",
        "",
        "metadata,value",
        "metadata,value\r\n\r\n",
        'metadata,value\n"',
        "metadata,value\n,\n\na,b,c\r\nd",
    ]
    for _ in range(40):
        records = [
            (row["metadata_json"], row["value_json"])
            for row in rng.sample(export_rows, rng.randint(1, 8))
        ]
        text = csv_text(records, rng.choice(["\n", "\r\n", "\n\n"]))
        truncated = text[: rng.randrange(20, len(text) + 20)].rstrip("\r")
        texts += [
            rng.choice([text, text, text.rstrip("\r\n"), truncated])
        ] * rng.choice([1, 1, 1, 3])
    return [
        {
            "file_id": index - 3,
            "batch_no": rng.choice(BATCHES),
            "file_name": f"f{index % 7}.csv",
            "csv_text": text,
        }
        for index, text in enumerate(texts)
    ]


def tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    rows = generate_syslog_rows(rng)
    export_rows = _generate_export_rows(rng, rows[:700])
    long = pa.int64()
    integer = pa.int32()
    text = pa.string()

    def make_table(data: list, **types: pa.DataType) -> pa.Table:
        records = [
            row if isinstance(row, dict) else dict(zip(types, row)) for row in data
        ]
        return pa.Table.from_pylist(records, pa.schema(types))

    hosts = [
        (9, "h1"),
        (4, "h1"),
        (5, ""),
        (6, ""),
        (7, None),
        (8, None),
        (-1, "h2"),
        (-5, "retired"),
    ]
    ips = [
        (-7, "10.0.0.2"),
        (-3, "10.0.0.2"),
        (-4, "0.0.0.0"),
        (-8, ""),
        (-9, None),
        (-10, "256.1.1.1"),
    ]
    ips += [(-11, "10.0.0.1"), (-12, "10.0.0.1")]
    leases = [
        (3, "aa:01", "box", "00:01"),
        (2, "aa:01", "box", "00:01"),
        (1 << 40, "", "", ""),
    ]
    leases += [
        (5, None, "box", "00:01"),
        (6, "bb:01", "", "00:01"),
        (7, "bb:02", "old", None),
        (8, None, None, None),
    ]
    subnets = [
        (1, "10.0.0.0", 8, "wide"),
        (5, "10.0.0.77", 24, None),
        (3, "010.0.0.0", 24, "twice"),
    ]
    subnets += [
        (6, "10.0.1.0", 33, "x"),
        (7, None, 8, "x"),
        (8, "10.2.0", 16, "x"),
        (9, "9.0.0.0", None, "x"),
    ]
    subnets += [(4, "10.0.0.2", 32, "one"), (10, "128.0.0.0", 1, "upper half")]
    props = [
        '{"k": 10}',
        '{"k": 9}',
        '{"k": -1}',
        '{"k": "9"}',
        '{"k": 1.0}',
        '{"k": 1, "k": 2}',
    ]
    props += ['{"K": 3}', '{"k": 4} x']
    events = [
        (
            n // 2,
            rng.choice([None, -1, 0, 10, 9]),
            rng.choice(["b", "B", "", None]),
            rng.choice([None, 1.5]),
            prop,
        )
        for n, prop in enumerate((props + MALFORMED_CELLS) * 2)
    ]
    dimensions = {
        "host_id": hosts,
        "remote_ip_address_id": ips,
        "dhcp_lease_ip_address_id": ips,
        "dhcp_id": leases,
    }
    key_choices = [
        [-1, None, 999, *(member[0] for member in members)]
        for members in dimensions.values()
    ]
    facts = [
        (fact_id, rng.choice([None, 0, DAY, 2**62]), *map(rng.choice, key_choices))
        for fact_id in range(80)
    ]
    return {
        "stored_facts": make_table(
            facts, fact_id=long, create_time=long, **dict.fromkeys(dimensions, long)
        ),
        "syslog_records": pa.Table.from_pylist(rows, SYSLOG_SCHEMA),
        "kafka_export": make_table(
            export_rows,
            row_id=long,
            batch_no=integer,
            metadata_json=text,
            value_json=text,
        ),
        "export_files": make_table(
            _generate_file_rows(rng, export_rows),
            file_id=long,
            batch_no=integer,
            file_name=text,
            csv_text=text,
        ),
        "stored_hosts": make_table(hosts, host_id=long, host=text),
        "stored_ips": make_table(ips, ip_id=long, ip=text),
        "stored_leases": make_table(
            leases,
            dhcp_id=long,
            dhcp_lease_mac_addr=text,
            dhcp_lease_client_name=text,
            dhcp_lease_opt82=text,
        ),
        "subnets": make_table(
            subnets, subnet_id=long, network=text, prefix_len=integer, site=text
        ),
        "events": make_table(
            events,
            event_id=long,
            user_id=long,
            event_type=text,
            value=pa.float64(),
            props=text,
        ),
    }


def write_tables(data_dir: Path, empty: bool = False, seed: int = 7) -> str:
    for name, table in tables(seed).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def write_table(
    data_dir: Path, name: str, rows: list[dict], schema: pa.Schema | None = None
) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
    )
    return str(data_dir)


def make_log_record(offset: int, **values) -> dict:
    """Build a default DHCP lease record, overriding fields with ``values``."""
    message = lease_message("10.0.0.1", "aa:01")
    position = {
        "topic": "a",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "batch_no": 1,
    }
    string_fields = {
        "host": "h1",
        "log_type": "RFC3164",
        "message": message,
        "raw_message": message,
    }
    numeric_fields = {
        "create_time": DAY,
        "log_timestamp": DAY,
        "facility": 16,
        "log_level": 6,
    }
    return {
        **position,
        **string_fields,
        "remote_address": "10.0.0.2",
        **numeric_fields,
        **values,
    }


def write_log(data_dir: Path, rows: list[dict]) -> str:
    """Write ``syslog_records``, building each row with ``make_log_record`` at increasing offsets."""
    return write_table(
        data_dir,
        "syslog_records",
        [make_log_record(n, **row) for n, row in enumerate(rows)],
        SYSLOG_SCHEMA,
    )
