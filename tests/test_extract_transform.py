"""Tests for parsing JSON cells into cleaned records. Inputs are synthetic, and some are deliberately malformed."""

import json

import pytest

from starload.operators.columns import deduplicate_names, drop_columns
from starload.operators.json_decode import Field, decode_json
from starload.plans.jobs import extract_with_inferred_schema
from starload.plans.transform import transform
from starload.quality.schemas import build_schema_report
from tests.awkward_data import csv_text, lease_message, write_table
from tests.compare import assert_same_rows


def test_type_mismatch_nulls_only_affected_column(spark):
    expected = [
        ('{"n": 6, "s": "a\\"b", "o": {"x": "in"}}', 6, 'a"b', "in", True, False),
        ('{"n": "6", "s": 1.50}', None, "1.50", None, True, True),
        ('{"s": 1.10, "s": "1.1", "o": {"x": -1e2}}', None, "1.1", "-1e2", True, False),
        ('{"n": 2147483648, "s": [1]}', None, "[1]", None, True, True),
        ('{"n": 1, "n": 2, "S": "other case"}', 2, None, None, True, False),
        ('{"o": "no object", "n": 3}', 3, None, None, True, True),
        ('{"n": null, "o": null}', None, None, None, True, False),
        ('{"n": {"a": 1, "a": 2}, "s": "after"}', None, "after", None, True, True),
        (
            '{"s": "own", "n": [{"a": {"a": 1, "a": 2}, "s": "inner"}]}',
            None,
            "own",
            None,
            True,
            True,
        ),
        ('{"o": [{"x": 1, "x": 2}]}', None, None, None, True, True),
        (
            '{"s": {"q": 12345678901234567890.123}}',
            None,
            '{"q":12345678901234567890.123}',
            None,
            True,
            False,
        ),
        ('{"s": 1e999, "n": 4, "o": {"x": -0}}', 4, "1e999", "-0", True, False),
        (
            '{"s": 1.10, "o": {"s": 2, "x": [true, {"a": "{1.0,"}]}}',
            None,
            "1.10",
            '[true,{"a":"{1.0,"}]',
            True,
            False,
        ),
        ('{"s": "x"},{"__end_of_cell__":""}]} junk', None, None, None, False, False),
        ('{"n": 1}],"__cells__":[{"s": "x"}', None, None, None, False, False),
        ('{"s": 1.0, "n": 01}', None, None, None, False, False),
        ('{"s": 1.0, 1: 2}', None, None, None, False, False),
        ('{"n": 6, "s": "cut', None, None, None, False, False),
        (None, None, None, None, False, False),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "cell string")
    fields = [Field("n", "n", "int"), Field("s", "s"), Field("x", "x", within="o")]
    assert_same_rows(decode_json(df, {"cell": fields}, diagnose=True), expected)


def test_extract_with_inferred_schema_returns_all_fields(spark, tmp_path):
    documents = [
        (
            {"offset": 1, "topic": "a", "key": {"host": "h1", "rack": 7}},
            {"host": "other", "message": 'two\n"lines"'},
        ),
        (
            {"offset": 2**40, "key": "no object"},
            {"topic": "b", "load": 2.5, "geo": {"site": "x"}, "ok": True},
        ),
    ]
    records = [
        tuple(json.dumps(cell, indent=1) for cell in cells) for cells in documents
    ]
    texts = [
        "",
        csv_text(records[:1]),
        csv_text([*records[1:], ('{"offset": 3} x', None)], "\r\n"),
    ]
    write_table(
        tmp_path,
        "export_files",
        [{"file_id": index, "csv_text": text} for index, text in enumerate(texts)],
    )

    def get_offset(row: dict) -> int:
        return row.get("offset", 0)

    rows = [
        row.asDict(recursive=True)
        for row in extract_with_inferred_schema(spark, tmp_path).collect()
    ]
    assert sorted(
        ({k: v for k, v in row.items() if v is not None} for row in rows),
        key=get_offset,
    ) == [
        {},
        {
            "offset": 1,
            "metadata_topic": "a",
            "host": "h1",
            "key_rack": 7,
            "message": 'two\n"lines"',
        },
        {
            "offset": 2**40,
            "value_topic": "b",
            "load": 2.5,
            "geo": {"site": "x"},
            "ok": True,
        },
    ]


def test_schema_report_treats_dotted_key_and_nested_field_as_same_path(spark):
    rows = [('{"a.b": 1}', None), ('{"a": {"b": "x"}}', None)]
    report = build_schema_report(
        spark.createDataFrame(rows, "metadata_json string, value_json string")
    )
    assert_same_rows(
        report, [("metadata", "a", "struct", 1, 1), ("metadata", "a.b", "string", 2, 2)]
    )


def test_schema_report_counts_equivalent_paths_once_per_cell(spark):
    texts = ['{"a.b": 1, "a": {"b": 2.5}}'] * 2 + [
        '{"a": {"b": 3}}',
        '{"a.b" : null, "a": {"b": null}}',
    ]
    texts += [
        r'{"a\u002eb": null, "a": {"b": 4}}',
        r'{"q.\"": true, "q": {"\"": true}}',
    ]
    report = build_schema_report(
        spark.createDataFrame(
            [(None, t) for t in texts], "metadata_json string, value_json string"
        )
    )
    expected = [
        ("a", "struct", 5, 5),
        ("a.b", "double", 5, 4),
        ("q", "struct", 1, 1),
        ('q."', "boolean", 1, 1),
    ]
    assert_same_rows(report, [("value", *row) for row in expected])


def test_transform_accepts_custom_columns_and_marker(spark):
    texts = [
        lease_message("10.0.0.1", "aa:01"),
        "a drill",
        "A Drill",
        "test message",
        None,
    ]
    records = spark.createDataFrame(
        [(i, text, 0) for i, text in enumerate(texts)],
        "id int, `log.text` string, x int",
    )
    options = {"drop": ["x", "absent"], "message": "log.text", "marker": "drill"}
    expected = [
        (0, "10.0.0.1", "aa:01", "box", "00:01"),
        (2, "", "", "", ""),
        (3, "", "", "", ""),
    ]
    assert_same_rows(transform(records, **options), expected)
    assert_same_rows(
        transform(records, **options, keep_without_message=True),
        [*expected, (4, "", "", "", "")],
    )


def test_drop_columns_matches_exact_names(spark):
    df = spark.createDataFrame([], "tag int, Name int, `a.b` int")
    assert drop_columns(df, ["tag", "name", "absent"]).columns == ["Name", "a.b"]


def test_duplicate_names_get_numeric_suffixes():
    assert deduplicate_names(["a", "A", "a_2", "id"], taken=["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "id_2",
    ]
