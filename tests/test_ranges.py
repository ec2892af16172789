"""Tests that anti-joining a range-partitioned table avoids sorting and per-row interpreted expressions."""

import pyarrow as pa
import pytest

from mailcellar.operators import partitioning
from mailcellar.operators.partitioning import KeyRanges
from tests.compare import rows
from tests.probes import executed_plan

KEY_SCHEMA = "account_id bigint, id string"


@pytest.mark.parametrize(
    ("most_hashed", "join"), [(10, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_anti_join_uses_hash_join_up_to_key_limit(
    spark, monkeypatch, most_hashed, join
):
    monkeypatch.setattr(partitioning, "MAX_HASHED_KEYS", most_hashed)
    ranges = KeyRanges(
        ["account_id", "id"], pa.table({"account_id": [1, 1, 2], "id": ["b", "d", "a"]})
    )
    retained_keys = [(1, "a"), (1, "a"), (1, "c"), (1, None), (2, "b")]
    excluded_keys = [(1, "b"), (1, "b"), (2, "a")]

    result_df = ranges.without(
        spark.createDataFrame(retained_keys + excluded_keys, KEY_SCHEMA),
        spark.createDataFrame(excluded_keys, KEY_SCHEMA),
    )

    assert rows(result_df) == rows(spark.createDataFrame(retained_keys, KEY_SCHEMA))
    plan = executed_plan(result_df)
    assert join in plan and "lambdafunction" not in plan
