"""Test ML models against simple baselines on holdout data, or against brute-force solutions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.learning import queries
from blotter.learning.areas import impute_areas
from blotter.learning.arrests import arrest_likelihood
from blotter.learning.blocks import block_kinds, smoothed_violent_shares
from blotter.learning.forecast import category_forecast
from blotter.models.queries import stg_crimes
from blotter.models.star import DerivedStar
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples, values
from tests.support.rows import create_dataframe, landing, record

RECENT_MONTHS_PREDICATE = "month_key IN (SELECT DISTINCT month_key FROM incidents ORDER BY month_key DESC LIMIT 12)"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def incidents(data_dir: str, sql: str) -> list[tuple]:
    return to_sorted_tuples(run_sql(data_dir, sql, "incidents"))


@pytest.mark.parametrize(
    "query",
    [
        queries.arrest_likelihood,
        queries.block_profile_clusters,
        queries.block_violent_share_smoothed,
        queries.community_area_imputation,
        queries.monthly_category_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_arrest_likelihood_is_no_worse_than_category_rate_baseline(spark, data_dir):
    sql = f"SELECT crime_id, arrest, primary_type, {RECENT_MONTHS_PREDICATE} FROM incidents WHERE arrest IS NOT NULL"
    rows = incidents(data_dir, sql)
    train_counts = Counter(
        (category, arrest) for _, arrest, category, is_recent in rows if not is_recent
    )
    holdout_rows = [row for row in rows if row[-1]]
    predictions = to_sorted_tuples(queries.arrest_likelihood(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in holdout_rows]
    assert all(0 < probability < 1 for *_, probability in predictions)

    log_loss = -sum(
        math.log(probability if arrest else 1 - probability)
        for _, arrest, probability in predictions
    )
    baseline_probs = [
        (train_counts[name, arrest] + 1)
        / (train_counts[name, True] + train_counts[name, False] + 2)
        for _, arrest, name, _ in holdout_rows
    ]
    assert log_loss <= 1.01 * -sum(map(math.log, baseline_probs))


def test_arrest_likelihood_does_not_leak_holdout_labels(spark, odd_dir):
    staged_df = stg_crimes(spark, odd_dir)
    flipped_df = staged_df.withColumn(
        "arrest", F.col("arrest") != (F.col("date_key") >= 20210101)
    )
    assert_same_rows(
        *(
            arrest_likelihood(df, 202101).drop("arrest")
            for df in (staged_df, flipped_df)
        )
    )


def test_models_return_defaults_without_training_data(spark, odd_dir):
    staged_df = stg_crimes(spark, odd_dir)
    assert set(values(arrest_likelihood(staged_df, 200001), "probability")) == {0.5}
    assert set(values(impute_areas(staged_df, 200001), "predicted_area")) == {None}
    short_history = DerivedStar(
        landing(spark, record(1), record(2, crime_date="2020-04-01"))
    )
    assert to_sorted_tuples(category_forecast(short_history)) == [
        (202003, "THEFT", 1, 0.0)
    ]


def test_area_imputation_is_no_worse_than_block_mode_baseline(spark, data_dir):
    rows = incidents(
        data_dir,
        f"SELECT crime_id, community_area, block, {RECENT_MONTHS_PREDICATE} FROM incidents",
    )
    area_counts = defaultdict(Counter)
    for _, area, block, is_recent in rows:
        if area and not is_recent:
            area_counts[block][area] += 1
    predictions = to_sorted_tuples(queries.community_area_imputation(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        (crime_id, bool(area), area)
        for crime_id, area, _, is_recent in rows
        if is_recent or not area
    ]
    assert {row[3] for row in predictions} <= {
        area for areas in area_counts.values() for area in areas
    }

    mode_by_block = {
        block: max(sorted(areas), key=areas.get)
        for block, areas in area_counts.items()
        if block
    }
    baseline_hits = [
        mode_by_block.get(block) == area
        for _, area, block, is_recent in rows
        if area and is_recent
    ]
    model_hits = [
        area == predicted
        for _, is_holdout, area, predicted in predictions
        if is_holdout
    ]
    assert (
        len(model_hits) < 1000 or np.mean(model_hits) >= np.mean(baseline_hits) - 0.02
    )


def test_area_imputation_does_not_leak_holdout_labels(spark, odd_dir):
    staged_df = stg_crimes(spark, odd_dir)
    area_col = F.col("community_area")
    perturbed_df = staged_df.withColumn(
        "community_area",
        F.when(F.col("date_key") >= 20210101, area_col * 2).otherwise(area_col),
    )
    assert_same_rows(
        *(
            impute_areas(df, 202101).drop("community_area")
            for df in (staged_df, perturbed_df)
        )
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, data_dir):
    counts = Counter(incidents(data_dir, "SELECT month_key, category FROM incidents"))
    months = sorted({month for month, _ in counts})
    holdout_keys = [
        (month, name)
        for month in months[-13:-1]
        for name in sorted({name for _, name in counts if name})
    ]
    predictions = to_sorted_tuples(queries.monthly_category_forecast(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        (*key, counts[key]) for key in holdout_keys
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in predictions)

    total_abs_error = sum(
        abs(actual - forecast) for *_, actual, forecast in predictions
    )
    assert total_abs_error <= 1.1 * sum(
        abs(counts[month, name] - counts[month - 100, name])
        for month, name in holdout_keys
    )


def test_forecast_captures_trend_and_seasonality_and_ignores_holdout_months(spark):
    def expected_count(step: int) -> int:
        return (100 + 2 * step) * (2 if step % 12 == 6 else 1)

    monthly_counts = {
        f"{2015 + step // 12}-{step % 12 + 1:02}-01": (
            expected_count(step) if step < 60 else 1
        )
        for step in range(73)
    }
    del monthly_counts["2018-03-01"]
    rows = [
        record(0, crime_date=day)
        for day, count in monthly_counts.items()
        for _ in range(count)
    ]
    forecasts = [
        row[-1]
        for row in to_sorted_tuples(
            category_forecast(DerivedStar(landing(spark, *rows)))
        )
    ]
    assert forecasts == pytest.approx(
        [expected_count(step) for step in range(60, 72)], rel=0.06
    )


def test_block_clusters_are_kmeans_solution_no_worse_than_location_mode_baseline(
    spark, data_dir
):
    location_counts = defaultdict(Counter)
    for block, location in incidents(
        data_dir,
        "SELECT block, location_description FROM incidents WHERE block NOTNULL",
    ):
        location_counts[block][location is None, location] += 1
    blocks, crime_counts, clusters, distances = zip(
        *to_sorted_tuples(queries.block_profile_clusters(spark, data_dir))
    )
    assert dict(zip(blocks, crime_counts)) == {
        block: counts.total()
        for block, counts in location_counts.items()
        if counts.total() >= 20
    }
    assert set(clusters) == set(range(6))

    locations = sorted(
        {location for counts in location_counts.values() for location in counts}
    )
    profiles = np.array(
        [
            [
                location_counts[block][location] / location_counts[block].total()
                for location in locations
            ]
            for block in blocks
        ]
    )

    def compute_centroid_distances(labels) -> dict:
        return {
            label: np.linalg.norm(
                profiles - profiles[np.equal(labels, label)].mean(axis=0), axis=1
            )
            for label in set(labels)
        }

    cluster_distances = compute_centroid_distances(clusters)
    assert distances == pytest.approx(
        [cluster_distances[cluster][n] for n, cluster in enumerate(clusters)], abs=1e-9
    )
    assert (
        np.mean(
            np.min(list(cluster_distances.values()), axis=0)
            < np.array(distances) - 1e-9
        )
        <= 0.02
    )

    location_modes = list(profiles.argmax(axis=1))
    top_locations = sorted(
        set(location_modes),
        key=lambda location: (-location_modes.count(location), location),
    )[:5]
    baseline_labels = [
        location if location in top_locations else -1 for location in location_modes
    ]
    baseline_distances = compute_centroid_distances(baseline_labels)
    assert sum(d**2 for d in distances) <= sum(
        baseline_distances[label][n] ** 2 for n, label in enumerate(baseline_labels)
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    locations_by_block = {
        "a": "SSS",
        "b": "SSSSSS",
        "c": "SSP",
        "d": "SSSSPP",
        "e": "SSSP",
    }
    rows = [
        record(0, block=block, location_description=location)
        for block, locations in locations_by_block.items()
        for location in locations
    ]
    actual = to_sorted_tuples(
        block_kinds(DerivedStar(landing(spark, *rows)), min_crimes=3)
    )
    a, b, c, d, e = (row[2] for row in actual)
    assert (a, c) == (b, d)
    assert len({a, c, e}) == 3
    assert [row[3] for row in actual] == pytest.approx([0] * 5, abs=1e-12)


def test_prior_strength_maximises_likelihood(spark, data_dir):
    sql = """
        SELECT block, count(*), count(*) FILTER (crime_class = 'violent')
        FROM incidents LEFT JOIN crime_classes c ON c.primary_type = category
        WHERE block IS NOT NULL AND iucr IS NOT NULL GROUP BY block
    """
    block_counts = incidents(data_dir, sql)
    actual = to_sorted_tuples(queries.block_violent_share_smoothed(spark, data_dir))
    assert [row[:3] for row in actual] == block_counts
    prior_mean = sum(violent for *_, violent in block_counts) / sum(
        crimes for _, crimes, _ in block_counts
    )
    (prior_strength,) = {row[3] for row in actual}
    assert [row[4] for row in actual] == pytest.approx(
        [
            (v + prior_strength * prior_mean) / (n + prior_strength)
            for _, n, v in block_counts
        ]
    )

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(strength: float) -> float:
        a = strength * prior_mean
        b = strength * (1 - prior_mean)
        return sum(
            log_beta(a + v, b + n - v) - log_beta(a, b) for _, n, v in block_counts
        )

    assert (
        log_likelihood(prior_strength)
        >= max(map(log_likelihood, np.geomspace(1, 10_000, 300))) - 0.05
    )


@pytest.mark.parametrize(("crime_class", "share"), [("violent", 1.0), ("other", 0.0)])
def test_shares_are_not_smoothed_when_all_incidents_have_same_class(
    spark, crime_class, share
):
    classes_df = create_dataframe(
        spark, [("THEFT", crime_class)], "primary_type string, crime_class string"
    )
    star = DerivedStar(landing(spark, record(1), record(2, block="B")))
    assert values(smoothed_violent_shares(star, classes_df), "smoothed_share") == [
        share,
        share,
    ]
