"""Tests for hash-based surrogate keys, which are computed from column values without a lookup."""

import pytest

from starload.modelling.hash_keys import check_no_collisions, hashed_members
from starload.modelling.jobs import stateless_member_keys
from starload.plans.transform import transform
from starload.warehouse.facts import StarIntegrityError
from tests.awkward_data import lease_message, write_log


def test_hash_key_respects_column_boundaries(spark, tmp_path):
    messages = [
        lease_message("10.0.0.1", "ab", "c"),
        lease_message("10.0.0.1", "a", "bc"),
    ]
    members = stateless_member_keys(
        spark, write_log(tmp_path, [{"message": text} for text in messages])
    )
    assert (
        len(
            {
                row.member_id
                for row in members.where("dimension = 'dhcp' AND uses > 0").collect()
            }
        )
        == 2
    )


def test_hash_collision_raises_integrity_error(spark):
    members = spark.createDataFrame(
        [("host", 1), ("ip", 1), ("ip", 1)], "dimension string, member_id bigint"
    )
    with pytest.raises(StarIntegrityError, match="ip"):
        check_no_collisions(members)
