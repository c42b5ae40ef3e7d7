"""Test that approximate profiles stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from blotter.models.star import DerivedStar
from blotter.profiling import queries, sketches
from blotter.schemas import LANDING_SCHEMA
from tests.support.compare import run_sql, to_sorted_tuples
from tests.support.rows import landing, record, write_data_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write far more distinct blocks and lags than any sketch holds, with some blocks near the heavy-hitter threshold."""
    frequent_blocks = ["third"] * 20_000 + ["just heavy"] * 600 + ["just light"] * 299
    blocks = frequent_blocks + [
        f"block {n}" for n in range(60_000 - len(frequent_blocks))
    ]
    rows = [
        record(
            n,
            block=blocks[n * 7 % len(blocks)],
            updated_on=f"2020-04-{n % 29 + 1:02} {n % 23:02}:{n % 59:02}",
        )
        for n in range(len(blocks))
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), crimes=rows)


@pytest.fixture(params=["sample_dir", "crowded_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_blocks(spark, data_dir):
    sql = """
        SELECT ['year_category', 'year', 'category', 'all'][grouping(year, category) + 1], year, category,
            count(*), count(DISTINCT block)
        FROM incidents WHERE iucr IS NOT NULL GROUP BY CUBE (year, category) HAVING count(*) > 0
    """
    exact = to_sorted_tuples(run_sql(data_dir, sql, "incidents"))
    approx = to_sorted_tuples(queries.approx_distinct_blocks(spark, data_dir))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    assert [row[-1] for row in approx] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


def test_block_sketch_size_is_bounded(spark, warehouse):
    crimes_df = landing(spark, record(1)).withColumn(
        "block", F.explode(F.sequence(F.lit(1), F.lit(500_000)))
    )
    sketches.write_block_sketches(DerivedStar(crimes_df), warehouse)
    (sketch_row,) = warehouse.read(sketches.BLOCK_SKETCHES).collect()
    assert len(sketch_row.blocks) < 2**sketches.SKETCH_BITS + 100


def test_column_profile(spark, data_dir):
    profile = {
        name: counts
        for name, *counts in to_sorted_tuples(
            queries.approx_column_profile(spark, data_dir)
        )
    }
    crimes = run_sql(data_dir, "FROM crimes")
    assert profile.keys() == set(LANDING_SCHEMA.names)
    for name, (non_null_count, null_count, distinct_count) in profile.items():
        column = crimes[name]
        assert (non_null_count, null_count) == (
            len(column) - column.null_count,
            column.null_count,
        )
        assert distinct_count == pytest.approx(
            len(column.drop_null().unique()), rel=0.05, abs=2
        )
        assert distinct_count <= non_null_count


def test_update_lag_quantiles(spark, data_dir):
    sql = """
        SELECT year(crime_date), list_sort(list(date_sub('second', crime_date, updated_on)))
        FROM crimes WHERE crime_date IS NOT NULL AND updated_on IS NOT NULL GROUP BY ALL
    """
    lags_by_year = dict(to_sorted_tuples(run_sql(data_dir, sql)))
    approx = to_sorted_tuples(queries.approx_update_lag_quantiles(spark, data_dir))
    assert {year: crime_count for year, crime_count, *_ in approx} == {
        year: len(lags_by_year[year]) for year in lags_by_year
    }
    for year, crime_count, *quantiles in approx:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, lag in enumerate(lags_by_year[year], start=1)
                if lag == quantile
            ]
            assert (
                min(abs(rank - probability * crime_count) for rank in ranks)
                <= 0.002 * crime_count + 1
            )


def test_update_lag_quantiles_stay_within_error_bound_across_many_partitions(spark):
    row_count = 3_000_000
    base_timestamp = "timestamp_ntz'2020-01-01 00:00:00'"
    crimes_df = spark.range(0, row_count, numPartitions=600).selectExpr(
        f"{base_timestamp} AS crime_date",
        f"{base_timestamp} + make_dt_interval(0, 0, 0, id * 7919 % {row_count} + 1) AS updated_on",
    )
    ((_, crime_count, *quantiles),) = to_sorted_tuples(
        sketches.update_lag_quantiles(crimes_df)
    )
    assert (crime_count, quantiles) == (
        row_count,
        pytest.approx(
            [0.5 * row_count, 0.9 * row_count, 0.99 * row_count], abs=0.002 * row_count
        ),
    )


def test_heavy_hitter_blocks(spark, data_dir):
    sql = """
        SELECT category, block, count(*), sum(count(*)) OVER (PARTITION BY category)::BIGINT
        FROM incidents WHERE category IS NOT NULL AND block IS NOT NULL GROUP BY category, block
    """
    exact = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(run_sql(data_dir, sql, "incidents"))
    }
    approx = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.approx_heavy_blocks(spark, data_dir))
    }
    assert approx.keys() >= {
        key for key, (crime_count, total) in exact.items() if crime_count * 100 >= total
    }
    for key, (category_count, estimate) in approx.items():
        crime_count, total = exact[key]
        assert category_count == total
        assert crime_count >= 0.005 * total >= abs(estimate - crime_count)
