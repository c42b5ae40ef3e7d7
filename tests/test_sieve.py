"""Test Bloom-filtered semi and anti joins against a table that is too large to broadcast."""

import pytest

from blotter.operators import sieve
from blotter.operators.lookup import Lookup
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark, no_broadcasts):
    return spark.range(6000).selectExpr(
        "if(id % 7 = 0, NULL, id % 3000 - 1500) AS key", "id"
    )


@pytest.mark.parametrize(
    ("blocks", "key_type"), [(1, "bigint"), (1000, "bigint"), (1000, "int")]
)
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, rows, monkeypatch, blocks, key_type
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    keys_df = spark.range(-2000, 2000, 20).selectExpr(
        f"{key_type}(nullif(id, 0)) AS key"
    )
    key_lookup = Lookup.measure(keys_df.union(keys_df))
    assert_same_rows(
        key_lookup.matched(rows, ["key"]), rows.join(keys_df, "key", "left_semi")
    )
    assert_same_rows(
        key_lookup.unmatched(rows, ["key"]), rows.join(keys_df, "key", "left_anti")
    )


def test_prefilter_drops_nearly_all_unmatched_rows(spark, rows):
    keys_df = spark.range(-1500, 1500, 20).toDF("key")
    match_count = rows.join(keys_df, "key", "left_semi").count()
    assert (
        match_count
        <= Lookup.measure(keys_df).narrow(rows.dropna(), ["key"]).count()
        < match_count + 60
    )
