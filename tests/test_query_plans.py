"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from blotter.analysis.measures import aggregate
from blotter.models import queries as models
from blotter.models.star import StoredStarSchema
from tests.support.compare import discover_queries

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("models|analysis|profiling", query.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_atomic_fact_requires_no_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in plan_of(models.fct_crimes(spark, odd_dir))


def test_dimension_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, plan_of
):
    plan = plan_of(models.dim_block(spark, odd_dir), "formatted")
    assert "ReadSchema: struct<crime_date:timestamp_ntz,block:string>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(crime_date\)", plan)


def test_calendar_attributes_require_no_join(odd_marts, plan_of):
    assert "Join" not in plan_of(
        aggregate(
            StoredStarSchema(odd_marts), ["crime_count"], ["full_date", "day_part"]
        )
    )


def test_date_filter_prunes_partitions_and_pushes_down_date_range(odd_marts, plan_of):
    result_df = aggregate(
        StoredStarSchema(odd_marts),
        ["distinct_blocks"],
        ["arrest"],
        {"year": 2020, "quarter": [1, 2]},
    )
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {"period=2020"}
    assert (
        "GreaterThanOrEqual(date_key,20200101), LessThanOrEqual(date_key,20200630)"
        in plan_of(result_df, "formatted")
    )
    assert aggregate(
        StoredStarSchema(odd_marts), ["distinct_blocks"], ["arrest"], {"year": 1900}
    ).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["drill_across_by_month", "area_trend", "area_spike_alerts", "cumulative_at_month"],
)
def test_monthly_analysis_reuses_materialized_aggregate_without_rescanning(
    spark, odd_dir, plan_of, name
):
    assert "FileScan" not in plan_of(QUERIES[name](spark, odd_dir))
