import random
from collections import Counter, defaultdict

import pytest

from blotter.llm.mixing import mix_sources, plan_mix
from blotter.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_sorted_tuples


def corpus() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(
        ["a", "B", "", "é", "\U0001f600", "\uffee", None],
        [40, 1, 5, 20, 3, 9, 9],
        k=600,
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[0], (None, "no id", "en", "a"), (2000, "", "en", "wordless")]


def expected_targets(sizes: dict, weight_pattern: tuple) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights, capped_targets = {
        name: weight_pattern[n % len(weight_pattern)] for n, name in enumerate(names)
    }, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in shares
                if shares[name] > 3 * sizes[name]
            }
        ):
            return capped_targets | shares
        capped_targets, uncapped_weights = capped_targets | newly_capped, {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in newly_capped
        }


def assert_meets_targets(mix_plan: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in mix_plan:
        assert (
            row["size"] == len(words(row["text"]))
            and row["taken"] == row["copies"] * row["size"]
        )
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes, (5, 2, 1)).items():
        rows, copy_counts = rows_by_source[source], {
            row["copies"] for row in rows_by_source[source]
        }
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_plan_meets_targets_regardless_of_partitioning(spark, no_broadcasts):
    docs = with_conflicting_columns(
        documents(spark, corpus()), "size", "chance", "whole"
    )
    mix_plan = plan_mix(docs, (5, 2, 1)).toArrow()
    assert_meets_targets(mix_plan.to_pylist())
    assert_conflicting_columns_preserved(mix_plan)
    repartitioned_plan = plan_mix(documents(spark, corpus()[::-1], 7), (5, 2, 1))
    assert to_sorted_tuples(
        repartitioned_plan.select("doc_id", "copies")
    ) == to_sorted_tuples(mix_plan.select(["doc_id", "copies"]))


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [(n, "w " * (1, 4, 16)[n % 3], "en", "only") for n in range(6000)]
    averages_df = (
        plan_mix(documents(spark, rows), (1,), volume=1.4)
        .groupBy("size")
        .avg("inclusion", "copies")
    )
    averages = to_sorted_tuples(averages_df)
    assert [
        inclusion / averages[0][1] for _, inclusion, _ in averages
    ] == pytest.approx([1, 2, 4])
    assert all(
        copies - 1 == pytest.approx(inclusion, abs=0.025)
        for _, inclusion, copies in averages
    )


def test_mix_sources_applies_named_weights_and_preserves_columns(spark):
    rows = [
        (n, "a b", "en", source)
        for n, source in enumerate(["web"] * 6 + [None, "unlisted"])
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copies", "copy")
    mixed = mix_sources(docs, {"web": 1, None: 1, "absent": 9})
    assert mixed.columns == docs.columns
    assert Counter(row.source for row in mixed.collect()) == {"web": 5, None: 3}


def test_plan_handles_empty_input_and_null_text(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).isEmpty()
    assert to_sorted_tuples(
        plan_mix(documents(spark, [(1, None)]), (5, 2, 1)).select("target", "taken")
    ) == [(0, 0)]


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table(sample_dir, "documents")}
    mix_plan = source_mix(spark, sample_dir).toArrow().to_pylist()
    assert len(mix_plan) == len(docs_by_id)
    assert_meets_targets([docs_by_id[row["doc_id"]] | row for row in mix_plan])
