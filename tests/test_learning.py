"""Tests for jobs that learn from logs, evaluated on held-out records or against known ground truth.

All messages in this module are synthetic.
"""

import os
import random
import re

import numpy as np
import pytest

from starload.analytics import jobs
from starload.modelling.advisor import suggest_model
from starload.modelling.jobs import suggest_star_model
from tests.awkward_data import lease_message, write_log
from tests.compare import assert_same_rows, collect_rows


def test_clients_with_identical_features_share_cluster(spark, tmp_path):
    messages = [
        lease_message("10.0.0.1", mac) for mac in ("aa:01", "aa:02", "aa:03", "")
    ] + [None]
    rows = collect_rows(
        jobs.cluster_clients(
            spark, write_log(tmp_path, [{"message": text} for text in messages])
        )
    )
    assert len(rows) == 3 and len({row[4] for row in rows}) == 1


def test_scored_batch_labels_do_not_leak_into_predictions(spark, tmp_path):
    training = [
        ("fan 1 failed", 2),
        ("fan 2 failed", 2),
        ("all is well", 6),
        ("", 6),
        ("ignored", 99),
    ]
    holdout = [("fan 7 failed", 7)] * 9 + [("all is well", None)]
    rows = [
        {"batch_no": batch_no, "message": message, "log_level": level}
        for batch_no, batch in enumerate([training, holdout])
        for message, level in batch
    ]
    predictions = jobs.predict_log_level(spark, write_log(tmp_path, rows)).select(
        "log_level", "predicted_level"
    )
    assert_same_rows(predictions, [(7, 2)] * 9 + [(None, 6)])


def test_prediction_is_null_without_training_batches(spark, tmp_path):
    predictions = jobs.predict_log_level(
        spark, write_log(tmp_path, [{"message": "first"}])
    )
    assert_same_rows(predictions.select("predicted_level"), [(None,)])


def test_learned_patterns_capture_fields_of_unseen_messages(spark, tmp_path):
    rng = random.Random(5)

    def generate_word() -> str:
        return "".join(rng.choices("bcdfghklm", k=6))

    templates = {
        'Event "FAN_ALARM": fan {} at {} rpm': lambda: (
            str(rng.randrange(9)),
            str(rng.randrange(9000)),
        ),
        'Event "LOGIN_OK": user {} from {}': lambda: (
            generate_word(),
            f"10.0.0.{rng.randrange(256)}",
        ),
        "port {} disabled [*] (reason: {})": lambda: (
            f"ge-0/{rng.randrange(48)}",
            f"{generate_word()} {generate_word()}",
        ),
        "configuration saved": lambda: (),
    }
    messages = [
        text.format(*make_values())
        for text, make_values in templates.items()
        for _ in range(30)
    ] + [None, "test message"]
    patterns = jobs.learn_message_patterns(
        spark, write_log(tmp_path, [{"message": m} for m in messages])
    ).collect()

    assert [row.events for row in patterns] == [30] * len(templates)
    assert "user_1,from_2" in {row.fields for row in patterns}
    for text, make_values in templates.items():
        unseen = make_values()
        matches = [
            match
            for row in patterns
            if (match := re.search(row.pattern, text.format(*unseen)))
        ]
        assert [match.groups() for match in matches] == [unseen]


def test_stack_traces_of_any_length_share_one_template(spark, tmp_path):
    traces = [
        "".join(f"\n\tat {'abc'[line % depth % 3]}" for line in range(depth))
        for depth in (3, 4, 20_000, 7)
    ]
    *seen, unseen = [
        f"task crashed, trace follows:{trace}\nrestarting" for trace in traces
    ]
    [template] = jobs.learn_message_patterns(
        spark, write_log(tmp_path, [{"message": text} for text in seen])
    ).collect()
    assert (template.events, template.fields) == (3, "follows_1")
    assert re.search(template.pattern, unseen).groups() == (traces[-1],)


def test_suggested_model_recovers_known_star_schema(spark, tmp_path):
    rng, rows = random.Random(8), []
    for index in range(3000):
        client = rng.randrange(400)
        device = rng.randrange(20)
        address = f"10.0.0.{rng.randrange(250)}"
        message = lease_message(
            address, f"aa:{client:03}", f"box {client // 2}", f"{client // 3}"
        )
        rows.append(
            {
                **{
                    "message": message,
                    "raw_message": f"<{index}> {message}",
                    "log_level": rng.choice([3, 6, None]),
                },
                **{
                    "host": f"h{device}",
                    "remote_address": f"172.16.0.{device}",
                    "app_name": None if index else "rare",
                },
            }
        )
    suggestions = {
        row.column_name: row
        for row in suggest_star_model(spark, write_log(tmp_path, rows)).collect()
    }

    def get_columns_in_same_dimension(column: str) -> set[str]:
        return {
            name
            for name, row in suggestions.items()
            if row.dimension == suggestions[column].dimension
        }

    assert {suggestions[name].role for name in ("app_name", "severity", "topic")} == {
        "drop"
    }
    assert {suggestions[name].role for name in ("log_level", "kafka_offset")} == {
        "fact"
    }
    assert suggestions["remote_address"].role == "shared_dimension"
    assert get_columns_in_same_dimension("remote_address") == {
        "remote_address",
        "dhcp_lease_ip_addr",
    }
    assert get_columns_in_same_dimension("dhcp_lease_opt82") == {
        "dhcp_lease_mac_addr",
        "dhcp_lease_client_name",
        "dhcp_lease_opt82",
    }
    assert get_columns_in_same_dimension("host") == {"host"}
    assert suggestions["message"].reason == "repeats most of raw_message"


def test_low_cardinality_columns_are_not_merged_into_determinant_dimension(spark):
    df = spark.range(5000).selectExpr(
        "concat('client ', id % 600) AS client",
        "concat('s', id % 30) AS site",
        "concat('t', id % 2) AS topic",
        "concat('f', id % 3) AS format",
    )
    expected = [
        ("client", "dim_client"),
        ("site", "dim_site"),
        ("topic", "dim_flags"),
        ("format", "dim_flags"),
    ]
    assert_same_rows(suggest_model(df).select("column_name", "dimension"), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_host_is_not_grouped_with_sparse_columns(spark, scale):
    suggestions = suggest_star_model(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )
    dimensions = dict(suggestions.select("column_name", "dimension").collect())
    assert [
        name
        for name, dimension in dimensions.items()
        if dimension == dimensions["host"]
    ] == ["host"]
    assert dimensions["dhcp_lease_mac_addr"] == dimensions["dhcp_lease_opt82"]
