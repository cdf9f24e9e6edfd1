"""Edge-case tests for column expressions. All values are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from starload.functions import addresses, epochs, messages
from starload.functions.json_text import is_object
from starload.functions.values import isin_null_safe, is_non_blank
from tests.compare import collect_rows


def evaluate_columns(spark, values, *columns, kind="string") -> dict:
    """Evaluate ``columns`` against a ``value`` column of type ``kind`` and map each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in collect_rows(df.select("value", *columns))
    }


def test_ip_address_is_valid_or_has_rejection_reason(spark):
    expected = {
        "0.0.0.0": None,
        "255.249.199.001": None,
        None: "missing",
        "": "missing",
        "1.2.3": "byte_count",
        "1.2.3.4.5": "byte_count",
        "fd00::1": "byte_count",
        "1.2.3.": "not_digits",
        " 1.2.3.4": "not_digits",
        "1.2.3.4\n": "not_digits",
        "1e2.1.1.1": "not_digits",
        "0001.2.3.4": "not_digits",
        "１.2.3.4": "not_digits",
        "1.2.3.256": "out_of_range",
    }
    actual = evaluate_columns(
        spark,
        expected,
        addresses.rejection_reason("value"),
        addresses.is_valid("value"),
    )
    assert actual == {
        address: (reason, reason is None) for address, reason in expected.items()
    }


def test_equivalent_ip_addresses_map_to_same_integer(spark):
    expected = {
        "10.0.0.1": 0x0A000001,
        "010.000.0.01": 0x0A000001,
        "255.255.255.255": 2**32 - 1,
        "10.0.0.256": None,
    }
    assert evaluate_columns(spark, expected, addresses.ip_to_int("value")) == expected


def test_date_and_hour_use_utc_and_handle_extreme_timestamps(spark):
    expected = {
        0: (date(1970, 1, 1), 0),
        -1: (date(1969, 12, 31), -3_600_000),
        86_399_999: (date(1970, 1, 1), 82_800_000),
        253_402_300_799_999: (date(9999, 12, 31), 253_402_297_200_000),
        253_402_300_800_000: (None, 253_402_300_800_000),
        -(2**63): (None, None),
        None: (None, None),
    }
    assert (
        evaluate_columns(
            spark,
            expected,
            epochs.utc_date("value"),
            epochs.hour_start("value"),
            kind="bigint",
        )
        == expected
    )


def test_lease_fields_are_extracted_independently_without_validation(spark):
    expected = {
        'Event "DHCP_LEASE": 10.0.0.1 to aa:01 (client name: box, opt82: 0f)': (
            "10.0.0.1",
            "aa:01",
            "box",
            "0f",
        ),
        'Event "DHCP_LEASE": 999 to AA:01 (client name: a, b, opt82: 0F)': (
            "999",
            "",
            "a, b",
            "0",
        ),
        'Event "DHCP_LEASE": 1.2.3.4 to aa:01': ("1.2.3.4", "", "", ""),
        "client name: box,\nnext line, opt82: 01": ("", "", "box", "01"),
        "": ("", "", "", ""),
    }
    assert (
        evaluate_columns(
            spark, expected, *messages.extract_lease_fields("value").values()
        )
        == expected
    )


def test_is_kind_matches_only_first_keyword(spark):
    expected = {
        'Event "LINK_UP": port 1': True,
        '"NOTE": "LINK_UP": port 1': False,
        "LINK_UP": False,
    }
    assert (
        evaluate_columns(spark, expected, messages.is_kind("LINK_UP", message="value"))
        == expected
    )


def test_mask_numbers_replaces_whole_tokens_of_any_length(spark):
    expected = {
        "a1b  c\t2\r\n(x=3)": "<*>  c\t<*>\r\n<*>",
        "x" * 200_000 + " 1": "x" * 200_000 + " <*>",
        "": "",
    }
    assert evaluate_columns(spark, expected, messages.mask_numbers("value")) == expected


def test_is_object_accepts_only_single_valid_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    assert evaluate_columns(spark, valid + invalid, is_object("value")) == {
        cell: cell in valid for cell in valid + invalid
    }


def test_predicates_handle_blank_and_null_values(spark):
    is_listed = F.coalesce(isin_null_safe("value", [None, " "]), F.lit(False))
    actual = evaluate_columns(spark, [None, "", " "], is_non_blank("value"), is_listed)
    assert actual == {None: (False, True), "": (False, False), " ": (True, True)}
