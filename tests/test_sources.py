"""Tests for the source readers. Input files are synthetic, and some are intentionally malformed."""

import csv
import gzip
import io
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from starload.plans.extract import MAIN_COLUMNS, decode_records
from starload.sources.archive import archived_file_id, unpack_files
from starload.sources.csv_files import CELL_COLUMNS, read_csv_cells, read_csv_records
from starload.sources.files import SPLIT_THRESHOLD_BYTES
from starload.sources.kafka import to_json_cells
from tests.awkward_data import csv_text
from tests.compare import assert_same_rows

HEADER = "metadata,value"

EXPECTED_RECORDS_BY_CSV = {
    "": [],
    HEADER: [],
    f"{HEADER}\r\n\r\n\n": [],
    f'{HEADER}\n"a ""b"", c\\","x\ny"': [('a "b", c\\', "x\ny")],
    f'{HEADER}\r\n"a\r\nb","c"\r\n d , e \r\n': [("a\r\nb", "c"), (" d ", " e ")],
    f'{HEADER}\n,\n"",""\nonly\na,b,c\n': [
        (None, None),
        (None, None),
        ("only", None),
        ("a", "b"),
    ],
    f'{HEADER}\n"a","open\nto the end,\r': [("a", "open\nto the end,\r")],
    f'{HEADER}\n"a","': [("a", None)],
    f"{HEADER}\n{HEADER}\n#x,é\n": [("metadata", "value"), ("#x", "é")],
    f'{HEADER}\na,5" disk\nb,c\n"d","e"\n': [("a", '5" disk'), ("b", "c"), ("d", "e")],
    f'{HEADER}\n"a" ,c\n"a"b"",c\n': [("a ", "c"), ('ab""', "c")],
    f'{HEADER}\n"""",x\n"abc\r",x\n"a","b"\r': [('"', "x"), ("abc\r", "x"), ("a", "b")],
    f'\ufeff\n{HEADER}\na,"open\n\n': [("a", "open\n\n")],
    'other, Value ,"metadata"\nx,v,m': [("m", "v")],
}


def read_numbered_records(spark, input_dir: Path, split_above: int):
    cells_df = read_csv_cells(spark, input_dir, numbered=True, split_above=split_above)
    return cells_df.select(archived_file_id(), "record_no", *CELL_COLUMNS)


@pytest.mark.parametrize(
    "split_above", [SPLIT_THRESHOLD_BYTES, 30, 0], ids=["whole", "mixed", "split"]
)
def test_parsed_records_are_independent_of_split_threshold(
    spark, tmp_path, split_above
):
    expected = []
    for file_id, (text, records) in enumerate(EXPECTED_RECORDS_BY_CSV.items()):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        expected += [
            (file_id, record_no, *record)
            for record_no, record in enumerate(records, start=1)
        ]
    assert_same_rows(read_numbered_records(spark, tmp_path, split_above), expected)


def test_records_can_span_multiple_input_splits(
    spark, tmp_path, settings, many_partitions
):
    rng = random.Random(3)

    def make_random_cell() -> str:
        return "".join(
            rng.choices(
                ["x", "é", '"', ",", "\n", "\r\n"], k=rng.choice([1, 5, 40, 1500])
            )
        )

    records = [(make_random_cell(), make_random_cell()) for _ in range(25)]
    (tmp_path / "1.csv").write_bytes(csv_text(records, "\r\n").encode())
    with settings({"spark.sql.files.maxPartitionBytes": "900"}):
        actual_df = read_numbered_records(spark, tmp_path, split_above=0)
        assert_same_rows(
            actual_df,
            [
                (1, record_no, *record)
                for record_no, record in enumerate(records, start=1)
            ],
        )


def test_record_numbering_continues_across_arrow_batches(spark, tmp_path, settings):
    records = [(str(record_no), "x") for record_no in range(1, 12)]
    for file_id in range(20):
        (tmp_path / f"{file_id}.csv").write_text(csv_text(records))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual_df = read_numbered_records(spark, tmp_path, SPLIT_THRESHOLD_BYTES)
        assert_same_rows(
            actual_df,
            [(file_id, int(row[0]), *row) for file_id in range(20) for row in records],
        )


def test_compressed_file_is_never_split(spark, tmp_path):
    records = [("a\nb", "c" * 500)] * 9
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(csv_text(records).encode()))
    assert_same_rows(
        read_csv_cells(spark, tmp_path, split_above=0).select(*CELL_COLUMNS), records
    )


@pytest.mark.parametrize(
    "split_above", [SPLIT_THRESHOLD_BYTES, 0], ids=["whole", "split"]
)
def test_reader_matches_python_csv_module_on_fuzzed_input(
    spark, tmp_path, settings, split_above
):
    rng, expected = random.Random(5), []
    for file_id in range(24):
        tokens = ["x", "é", " ", '"', '""', ",", ',"', '"\n', "\n", "\r\n"]
        text = "".join(rng.choices(tokens, k=rng.choice([8, 60, 400])))
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        records = [
            cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ]
        expected += [
            (file_id, record_no, cells)
            for record_no, cells in enumerate(records)
            if record_no
        ]
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        actual_df = read_csv_records(spark, tmp_path, split_above=split_above)
        assert (
            sorted(
                map(
                    tuple,
                    actual_df.select(
                        archived_file_id(), "record_no", "cells"
                    ).collect(),
                )
            )
            == expected
        )


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"pay")
    (tmp_path / "b.csv").write_bytes(b'payload,"kafka info"\r\n{},{}\r\n')
    (tmp_path / "c.csv").write_bytes(b"value,Value\n{},{}")
    headers = sorted(row.header for row in read_csv_records(spark, tmp_path).collect())
    assert headers == [["payload", "kafka info"], ["value", "value_2"]]
    with pytest.raises(SparkRuntimeException, match="b.csv has no column metadata"):
        read_csv_cells(spark, tmp_path / "b.csv").collect()


def test_unpack_files_preserves_exact_bytes(spark, tmp_path):
    file_contents = {-1: "", 2: 'é\r\n"cut off'}
    output_dir = tmp_path / "with space"
    unpack_files(
        spark.createDataFrame(
            list(file_contents.items()), "file_id bigint, csv_text string"
        ),
        output_dir,
    )
    assert {
        int(path.stem): path.read_bytes().decode() for path in output_dir.iterdir()
    } == file_contents


def test_kafka_messages_decode_like_exported_records(spark):
    sent_at = datetime(2024, 3, 4, 0, 0, 1, tzinfo=timezone.utc)
    kafka_df = spark.createDataFrame(
        [
            (b'{"host": "h1"}', b'{"level": 6}', "logs", 1, 2**33, sent_at),
            (b"plain key", None, "logs", 1, 5, sent_at),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    decoded_df = decode_records(to_json_cells(kafka_df), MAIN_COLUMNS)
    assert_same_rows(
        decoded_df.select(
            "topic",
            "kafka_partition",
            "kafka_offset",
            "create_time",
            "host",
            "log_level",
        ),
        [
            ("logs", 1, 2**33, 1_709_510_401_000, "h1", 6),
            ("logs", 1, 5, 1_709_510_401_000, None, None),
        ],
    )
