"""Test that every deterministic query returns the same rows as its reference SQL definition."""

import re
import threading
from contextlib import nullcontext
from itertools import product

import pytest

from blotter.definitions import find_definition_files
from tests.support.compare import discover_queries, assert_matches_reference
from tests.support.parallel import submit_test_cases

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]
# Jobs that write to a warehouse skip the sample dataset: they are slow to start, and their models already run on it.
READ_ONLY_QUERIES = [
    name
    for name in QUERIES_WITH_DEFINITIONS
    if QUERIES[name].__module__.split(".")[1] in ("models", "analysis", "profiling")
]
CATALOG_QUERIES = [
    "landing_table_create",
    "table_scan",
    "materialize",
    "build_warehouse",
    "export_to_warehouse",
]
JOIN_QUERIES = [
    "fct_monthly_area_crimes",
    "export_fault_report",
    "load_append",
    "landing_upsert",
    "drill_through",
    "duplicate_report_groups",
    "monthly_counts_as_known",
    "stream_block_bursts",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir, sample_dir):
    data_dirs = {"odd": odd_dir, "empty": empty_dir, "sample": sample_dir}
    catalog_lock = threading.Lock()

    def compare(data: str, name: str) -> None:
        with catalog_lock if name in CATALOG_QUERIES else nullcontext():
            assert_matches_reference(
                QUERIES[name](spark, data_dirs[data]), data_dirs[data], name
            )

    yield from submit_test_cases(request, compare)


@pytest.mark.parametrize(
    ("data", "name"),
    [
        *product(["odd", "empty"], QUERIES_WITH_DEFINITIONS),
        *product(["sample"], READ_ONLY_QUERIES),
    ],
)
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, name
):
    assert_matches_reference(QUERIES[name](spark, odd_dir), odd_dir, name)
