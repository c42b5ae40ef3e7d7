"""Test near-repeat detection in hot spots and across tile boundaries."""

import random
from datetime import datetime, timedelta

import pytest

from blotter.analysis import repeats
from blotter.analysis.queries import near_repeat_incidents
from blotter.models.staging import stg_crimes
from tests.support.compare import assert_matches_reference, to_sorted_tuples
from tests.support.rows import landing, record, write_data_folder
from tests.support.shuffles import measured_shuffles


def incidents(points: list[tuple[int, int, int]]) -> list[dict]:
    return [
        record(
            n,
            x_coordinate=x,
            y_coordinate=y,
            crime_date=datetime(1970, 1, 1) + timedelta(hours=hour),
        )
        for n, (x, y, hour) in enumerate(points)
    ]


def test_incidents_are_not_shuffled_once_per_nearby_location(spark, tmp_path):
    rng = random.Random(4)
    locations = [
        (rng.randrange(1, 2500), rng.randrange(1, 2500)) for _ in range(150)
    ] + [(1200, 1300)] * 100
    crimes = incidents(
        [(*rng.choice(locations), rng.randrange(400)) for _ in range(2000)]
    )
    data_dir = write_data_folder(tmp_path / "data", crimes=crimes)
    with measured_shuffles(spark, tmp_path) as shuffle_metrics:
        assert_matches_reference(
            near_repeat_incidents(spark, data_dir), data_dir, "near_repeat_incidents"
        )
    assert 0 < shuffle_metrics.rows < 6 * len(crimes)


@pytest.mark.parametrize("limit", ["MAX_TILE_SPOTS", "MAX_TILE_INCIDENTS"])
def test_counts_are_exact_in_and_around_dense_tile(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(repeats, limit, 100)
    rng = random.Random(5)
    coordinate_range = range(-7920, 10560, 330)
    points = [
        (
            rng.choice(coordinate_range),
            rng.choice(coordinate_range),
            rng.randrange(-1344, 2016, 84),
        )
        for _ in range(5000)
    ]
    points += [
        (rng.randrange(2640), rng.randrange(2640), rng.randrange(672))
        for _ in range(200)
    ]
    data_dir = write_data_folder(tmp_path, crimes=incidents(points))
    assert_matches_reference(
        near_repeat_incidents(spark, data_dir), data_dir, "near_repeat_incidents"
    )


def test_duplicate_rows_are_each_counted_and_returned(spark):
    duplicated_rows = incidents([(5, 5, 0), (5, 5, 1)]) * 2
    actual_df = repeats.near_repeats(
        stg_crimes(landing(spark, *duplicated_rows))
    ).select("crime_id", "forerunners", "same_spot")
    assert to_sorted_tuples(actual_df) == [(0, 0, 0), (0, 0, 0), (1, 2, 2), (1, 2, 2)]
