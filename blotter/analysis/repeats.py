"""Exact repeat and near-repeat offence counts, computed without a pairwise self-join of incidents.

Each category is partitioned into space-time tiles. Within a tile, each incident is joined to nearby locations, and its
prior incidents are counted by binary search over chunks of each location's sorted timestamps. Only the incidents are
shuffled, never the join output.

Around skewed tiles (too many locations or incidents), each location's search radius is covered with a hierarchical grid
instead. A cell is accepted if the bounding box of its points is fully inside the radius, pruned if it is fully outside,
and subdivided otherwise. Incidents in accepted cells are then counted from running totals over time. This bounds the
work per incident, regardless of how dense a hotspot is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import total, integer_divide
from blotter.models.dimensions import dim_crime_type
from blotter.operators.combine import union_all
from blotter.operators.lookup import Lookup, lookup
from blotter.sources.scratch import spill

# A tile is skewed if it exceeds either limit (distinct locations or incidents).
MAX_TILE_SPOTS = 1000
MAX_TILE_INCIDENTS = 100_000
# Tile size along each axis, as a multiple of the search distance on that axis.
_TILE_SIZE_FACTOR = 4
# Timestamps are split into chunks searchable in this many steps. Many more would generate too much code to run fast.
_BINARY_SEARCH_STEPS = 8
_MAX_RUN_LENGTH = 2**_BINARY_SEARCH_STEPS - 1
_TILE_KEYS = ("primary_type", "tile_x", "tile_y", "tile_time")
# Cells at each grid level are 2**level feet wide.
_GRID_LEVELS = (9, 6, 3, 0)
_POINT_KEYS = ("primary_type", "period", "x", "y")
_CELL_KEYS = ("primary_type", "period", "level", "cell_x", "cell_y")
_EPOCH_MICROS_SQL = (
    "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', crime_date)"
)
_OUTPUT_COLUMNS = (
    "crime_id",
    "primary_type",
    "forerunners",
    "same_spot",
    "last_forerunner_at",
)


def near_repeats(staged: DataFrame, feet: int = 660, hours: int = 168) -> DataFrame:
    """For each incident, count strictly earlier incidents of its current category within ``feet`` and ``hours``.

    Returns the total count, the count at the same location, and the latest prior timestamp. Incidents with a
    null category or coordinate, or located at (0, 0), are excluded.
    """
    lookback_us = hours * 3_600_000_000
    categories = dim_crime_type(staged).select("iucr", "primary_type").dropna()
    points = staged.selectExpr(
        "crime_id",
        "iucr",
        "crime_date",
        "bigint(x_coordinate) x",
        "bigint(y_coordinate) y",
    )
    incidents = lookup(
        points.dropna(subset=["x", "y"]).where("x <> 0 OR y <> 0"),
        categories,
        ["iucr"],
        "inner",
    )
    incidents = incidents.withColumn("time", F.expr(_EPOCH_MICROS_SQL)).withColumns(
        {
            f"tile_{axis}": _tile_index(F.col(axis), reach)
            for axis, reach in {"x": feet, "y": feet, "time": lookback_us}.items()
        }
    )

    skewed_tiles = _expand_to_adjacent_tiles(
        _find_skewed_tiles(incidents), later=[0, 1]
    )
    if not skewed_tiles.rows:
        return _count_by_points(incidents, incidents, feet, lookback_us)
    grid_input = _expand_to_adjacent_tiles(skewed_tiles.table, later=[-1, 0]).matched(
        incidents, _TILE_KEYS
    )
    skewed_counts = skewed_tiles.matched(
        _count_by_cells(grid_input, feet, lookback_us), _TILE_KEYS
    ).select(*_OUTPUT_COLUMNS)
    return _count_by_points(
        skewed_tiles.unmatched(incidents, _TILE_KEYS),
        incidents,
        feet,
        lookback_us,
        skewed_tiles,
    ).unionByName(skewed_counts)


def _floor_div(value: Column, divisor: int) -> Column:
    return integer_divide(value - F.pmod(value, F.lit(divisor)), divisor)


def _tile_index(position: Column, reach: int) -> Column:
    return _floor_div(position, max(reach, 1) * _TILE_SIZE_FACTOR)


def _find_skewed_tiles(incidents: DataFrame) -> DataFrame:
    """Return the skewed tiles, counting distinct locations only in tiles large enough to exceed a limit."""
    tile_counts = incidents.groupBy(*_TILE_KEYS).count()
    large_tiles = Lookup.write(
        tile_counts.where(
            F.col("count") > min(MAX_TILE_SPOTS, MAX_TILE_INCIDENTS)
        ).select(*_TILE_KEYS)
    )
    if not large_tiles.rows:
        return large_tiles.table
    is_skewed = (F.count_distinct("x", "y") > MAX_TILE_SPOTS) | (
        F.count("*") > MAX_TILE_INCIDENTS
    )
    return (
        large_tiles.matched(incidents, _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(is_skewed.alias("is_crowded"))
        .where("is_crowded")
    )


def _expand_to_adjacent_tiles(tiles: DataFrame, later: Sequence[int]) -> Lookup:
    """Expand each tile to its 3x3 spatial neighbourhood at each time-tile offset in ``later``."""
    for name, offsets in {
        "tile_x": [-1, 0, 1],
        "tile_y": [-1, 0, 1],
        "tile_time": later,
    }.items():
        tiles = tiles.withColumn(
            name, F.explode(F.array(*[F.col(name) + offset for offset in offsets]))
        )
    return Lookup.write(tiles.select(*_TILE_KEYS).distinct())


def _count_by_points(
    targets: DataFrame,
    candidates: DataFrame,
    feet: int,
    lookback_us: int,
    skewed_tiles: Lookup | None = None,
) -> DataFrame:
    """Count the prior incidents of ``targets`` among ``candidates``. No target may be in ``skewed_tiles``."""
    for axis, (lower_margin, reach) in {
        "x": (feet, feet),
        "y": (feet, feet),
        "time": (0, lookback_us),
    }.items():
        tile_range = F.sequence(
            _tile_index(F.col(axis) - lower_margin, reach),
            _tile_index(F.col(axis) + reach, reach),
        )
        candidates = candidates.withColumn(f"tile_{axis}", F.explode(tile_range))
    candidates = candidates.select(*_TILE_KEYS, "x", "y", "crime_date")
    if skewed_tiles:
        candidates = skewed_tiles.unmatched(candidates, _TILE_KEYS)

    # Every join and aggregation below includes the tile keys, so the two repartitions are the only shuffles.
    locations = (
        candidates.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS, "x", "y")
        .agg(F.sort_array(F.collect_list("crime_date")))
    )
    locations = locations.toDF(
        *[f"spot_{name}" for name in (*_TILE_KEYS, "x", "y")], "times"
    )
    chunks_sql = f"transform(sequence(1, size(times), {_MAX_RUN_LENGTH}), start -> slice(times, start, {_MAX_RUN_LENGTH}))"
    locations = locations.withColumn("times", F.explode(F.expr(chunks_sql)))
    targets = targets.select(
        *_TILE_KEYS, "crime_id", "x", "y", "crime_date"
    ).repartition(*_TILE_KEYS)
    window_start = F.col("crime_date") - F.expr(f"INTERVAL {lookback_us} MICROSECONDS")
    targets = targets.withColumns(
        {"row": F.monotonically_increasing_id(), "since": window_start}
    )

    dx = F.col("x") - F.col("spot_x")
    dy = F.col("y") - F.col("spot_y")
    times = F.col("times")
    join_conditions = [
        *[F.col(name) == F.col(f"spot_{name}") for name in _TILE_KEYS],
        dx * dx + dy * dy <= feet**2,
        F.get(times, 0) < F.col("crime_date"),
        F.get(times, F.size(times) - 1) >= F.col("since"),
    ]
    joined = _binary_search(
        targets.join(locations.hint("merge"), join_conditions, "left"),
        earlier="crime_date",
        expired="since",
    )
    prior_count = F.col("earlier") - F.col("expired")
    counts = joined.groupBy(*_TILE_KEYS, "row", "crime_id").agg(
        total(prior_count).alias("forerunners"),
        total(F.when((dx == 0) & (dy == 0), prior_count)).alias("same_spot"),
        F.max(F.when(prior_count > 0, F.get(times, F.col("earlier") - 1))).alias(
            "last_forerunner_at"
        ),
    )
    return counts.select(*_OUTPUT_COLUMNS)


def _binary_search(rows: DataFrame, **bounds: str) -> DataFrame:
    """Add one column per bound, counting the elements of the sorted ``times`` array strictly below it."""
    rows = rows.withColumns(dict.fromkeys(bounds, F.lit(0)))
    for power in reversed(range(_BINARY_SEARCH_STEPS)):
        step_sql = (
            f"{{0}} + if(get(times, {{0}} + {2**power - 1}) < {{1}}, {2**power}, 0)"
        )
        rows = rows.withColumns(
            {
                name: F.expr(step_sql.format(name, bound))
                for name, bound in bounds.items()
            }
        )
    return rows


def _count_by_cells(incidents: DataFrame, feet: int, lookback_us: int) -> DataFrame:
    """Count each incident's prior incidents within ``incidents``, using grid cells to handle any density."""
    incidents = incidents.withColumn("period", _floor_div(F.col("time"), lookback_us))
    point_counts = spill(incidents.groupBy(*_POINT_KEYS, "time", "crime_date").count())
    # Prior incidents fall in the same or the previous period, so replicate each row into the next period.
    candidates = point_counts.withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1))
    )
    nearby_cells = point_counts.select(*_POINT_KEYS, "time").join(
        _find_covering_cells(point_counts, candidates, feet), list(_POINT_KEYS)
    )
    own_cell = point_counts.selectExpr(
        *_POINT_KEYS,
        "time",
        "0 AS level",
        "x AS cell_x",
        "y AS cell_y",
        "true AS is_own",
    )
    probes = spill(
        union_all([nearby_cells.withColumn("is_own", F.lit(False)), own_cell])
    )

    cell_candidates = candidates.withColumn(
        "level", F.explode(F.lit(list(_GRID_LEVELS)))
    )
    cell_candidates = cell_candidates.withColumns(
        {f"cell_{axis}": F.expr(f"shiftright({axis}, level)") for axis in "xy"}
    )
    series = union_all([cell_candidates, probes]).groupBy(*_CELL_KEYS, "time")
    series = series.agg(
        total("count").alias("count"), F.max("crime_date").alias("crime_date")
    )
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy("time")
    prior_window, expired_window = (
        cell_window.rangeBetween(Window.unboundedPreceding, -1 - offset)
        for offset in (0, lookback_us)
    )
    prior_count = F.zeroifnull(F.sum("count").over(prior_window)) - F.zeroifnull(
        F.sum("count").over(expired_window)
    )
    cell_counts = series.select(
        *_CELL_KEYS,
        "time",
        prior_count.alias("recent"),
        F.max("crime_date").over(prior_window).alias("latest"),
    )

    counts = (
        probes.join(cell_counts.where("recent > 0"), [*_CELL_KEYS, "time"])
        .groupBy(*_POINT_KEYS, "time")
        .agg(
            F.expr("sum(recent) FILTER (WHERE NOT is_own)").alias("forerunners"),
            F.expr("sum(recent) FILTER (WHERE is_own)").alias("same_spot"),
            F.max("latest").alias("last_forerunner_at"),
        )
    )
    return (
        Lookup.write(counts)
        .join(incidents, [*_POINT_KEYS, "time"])
        .fillna(0, ["forerunners", "same_spot"])
    )


def _find_covering_cells(
    points: DataFrame, candidates: DataFrame, feet: int
) -> DataFrame:
    """For each location and period, return cells that together contain exactly the candidates within ``feet``."""
    pending = points.select(*_POINT_KEYS).distinct()
    accepted = []
    for axis in "xy":
        cell_bounds = [
            F.shiftright(F.col(axis) + sign * feet, _GRID_LEVELS[0]) for sign in (-1, 1)
        ]
        pending = pending.withColumn(
            f"outer_{axis}", F.explode(F.sequence(*cell_bounds))
        )

    def is_within_radius(distance_sql: str) -> Column:
        return (
            F.expr(" + ".join(f"pow({distance_sql.format(axis)}, 2)" for axis in "xy"))
            <= feet**2
        )

    for parent_level, level in zip([_GRID_LEVELS[0], *_GRID_LEVELS], _GRID_LEVELS):
        cell_keys = [F.shiftright(axis, level).alias(f"cell_{axis}") for axis in "xy"]
        bounding_box = [
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in "xy"
            for bound in ("min", "max")
        ]
        cells = candidates.groupBy("primary_type", "period", *cell_keys).agg(
            *bounding_box
        )
        cells = cells.withColumns(
            {
                f"outer_{axis}": F.shiftright(f"cell_{axis}", parent_level - level)
                for axis in "xy"
            }
        )
        joined = pending.join(cells, ["primary_type", "period", "outer_x", "outer_y"])
        joined = joined.where(
            is_within_radius("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
        )
        is_inside = is_within_radius("greatest({0} - min_{0}, max_{0} - {0})").alias(
            "is_inside"
        )
        joined = spill(joined.select(*_POINT_KEYS, "cell_x", "cell_y", is_inside))
        accepted.append(
            joined.where("is_inside")
            .drop("is_inside")
            .withColumn("level", F.lit(level))
        )
        pending = joined.where("NOT is_inside").selectExpr(
            *_POINT_KEYS, "cell_x AS outer_x", "cell_y AS outer_y"
        )
    return union_all(accepted)
