"""Test the generic operators against brute-force results on random, skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.operators import lookup
from blotter.operators.combine import full_outer_join_all
from blotter.operators.components import find_connected_components
from blotter.operators.counting import count_ids, with_prefix_sums
from blotter.operators.lookup import Lookup, salted_join
from blotter.operators.medians import lower_median
from blotter.operators.sampling import stratified_sample
from blotter.operators.series import densify, trailing_total
from tests.support.compare import assert_same_rows, to_sorted_tuples, values
from tests.support.rows import create_dataframe


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows in 16 partitions; a third have key 0 and a sixth have a null key."""
    return spark.range(0, 30_000, numPartitions=16).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 5000 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, no_broadcasts, how):
    lookup_df = create_dataframe(
        spark,
        [(0, "hot"), (0, "again"), (2, "cold"), (None, "null"), (-1, "unused")],
        "key long, v string",
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(skewed, spark.range(5000).toDF("key"), ["key"], "left")
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 30_000 / 4
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    assert Lookup.measure(
        create_dataframe(spark, [(1, "short")], "key int, text string")
    ).is_small
    assert not Lookup.measure(
        create_dataframe(spark, [(1, "long" * 250)], "key int, text string")
    ).is_small
    assert not Lookup.measure(spark.range(100)).is_small


def test_count_ids(spark):
    rng = random.Random(2)
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    groups = {"many": rng.choices(ids, k=900), None: [63, 64, 63], "empty": [None]}
    df = create_dataframe(
        spark,
        [(name, n) for name, group in groups.items() for n in group],
        "name string, id bigint",
    )
    for name, *actual in to_sorted_tuples(count_ids(df, "id", ["name"])):
        non_null_ids = [n for n in groups[name] if n is not None]
        min_max = [min(non_null_ids, default=None), max(non_null_ids, default=None)]
        assert actual == [
            len(groups.pop(name)),
            len(non_null_ids),
            len(set(non_null_ids)),
            *min_max,
        ]
    assert not groups


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1999, leaf) for leaf in range(1000, 1500)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)] + [
        (5000, 5000)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            find_connected_components(
                create_dataframe(spark, edges, "a bigint, b bigint")
            ).table
        )
        == expected
    )


def test_lower_median(spark):
    rng = random.Random(4)
    groups = defaultdict(list)
    for _ in range(3000):
        value = rng.choice(
            [
                rng.randrange(-(2**31), 2**31),
                rng.randrange(-3, 3),
                65_535 + rng.randrange(3),
            ]
        )
        groups[rng.choice([0, rng.randrange(900)])].append(value)
    df = create_dataframe(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key int, value int",
    )
    expected = sorted(
        (key, len(group), statistics.median_low(group)) for key, group in groups.items()
    )
    assert to_sorted_tuples(lower_median(df, ["key"], "value")) == expected


def test_stratified_sample_has_exact_size_and_is_uniform_and_order_independent(spark):
    df = spark.range(50_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id >= 500 THEN 'hot' END AS kind"
    )
    sample = to_sorted_tuples(
        stratified_sample(df, ["kind"], "id", 400).select(
            "id", "kind", "stratum_size", "weight"
        )
    )
    expected_strata = {
        ("rare", 7, 1.0): 7,
        (None, 493, 493 / 400): 400,
        ("hot", 49_500, 49_500 / 400): 400,
    }
    assert Counter(row[1:] for row in sample) == expected_strata
    assert statistics.mean(
        row[0] for row in sample if row[1] == "hot"
    ) == pytest.approx(25_250, rel=0.1)
    repartitioned_sample_df = stratified_sample(df.repartition(5), ["kind"], "id", 400)
    assert values(repartitioned_sample_df, "id") == [row[0] for row in sample]


def test_densify_fills_gaps_and_drops_rows_outside_grid(spark):
    sparse_df = create_dataframe(
        spark,
        [(1, "a", 5), (2, "stray", 7), (9, "a", 7)],
        "period int, member string, n bigint",
    )
    dense_df = densify(
        sparse_df,
        create_dataframe(spark, ["a", "b"], "member string"),
        create_dataframe(spark, zip([1, 2]), "period int"),
    )
    assert to_sorted_tuples(dense_df) == [
        (1, "a", 5),
        (1, "b", 0),
        (2, "a", 0),
        (2, "b", 0),
    ]


def test_trailing_total_is_null_when_previous_period_is_missing(spark):
    series_df = create_dataframe(
        spark,
        [("a", 1, 10), ("a", 2, 20), ("a", 4, 40)],
        "member string, period int, n bigint",
    )
    previous_total = trailing_total("n", ["member"], F.col("period"), 1, 1)
    assert to_sorted_tuples(series_df.select("period", previous_total)) == [
        (1, None),
        (2, 10),
        (4, None),
    ]


def test_full_outer_join_all_matches_null_keys(spark):
    left_df = create_dataframe(spark, [(None, 1), (1, 2)], "k int, a int")
    right_df = create_dataframe(spark, [(None, 3), (2, 4)], "k int, b int")
    assert to_sorted_tuples(full_outer_join_all([left_df, right_df], ["k"])) == [
        (1, 2, None),
        (2, None, 4),
        (None, 1, 3),
    ]


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        ("hot" if n % 10 else "cold", n, random.Random(n).randint(0, 9))
        for n in range(200)
    ]
    df = create_dataframe(spark, rows, "kind string, n int, amount int")
    actual_df = with_prefix_sums(df, ["kind"], ["n"], before=F.col("amount"))
    expected = [
        (
            n,
            sum(
                amount for other_kind, m, amount in rows if other_kind == kind and m < n
            ),
        )
        for kind, n, _ in rows
    ]
    assert to_sorted_tuples(actual_df.select("n", "before")) == expected
