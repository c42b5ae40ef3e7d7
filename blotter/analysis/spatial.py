"""Spatial analyses based on coordinates rather than administrative areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.keys import HEX_KEYS
from blotter.functions.numeric import total
from blotter.operators.combine import melt
from blotter.operators.components import find_connected_components
from blotter.operators.lookup import lookup
from blotter.operators.medians import lower_median
from blotter.sources.scratch import checkpoint_with_metrics

CELL_FEET = 660
_MICRODEGREES = 1_000_000
_AXES = ("latitude", "longitude")


def block_centres(staged: DataFrame) -> DataFrame:
    """Return each block's median latitude and longitude, which are robust to outliers."""
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    microdegrees = {
        axis: F.when(
            has_coordinates, (F.col(axis) * _MICRODEGREES).cast("int")
        ).otherwise(0)
        for axis in _AXES
    }
    incidents = staged.where(F.isnotnull("block")).withColumn(
        "is_located", has_coordinates
    )
    unpivoted = melt(incidents, ["block", "is_located"], microdegrees, "axis", "value")
    is_located = F.col("is_located")
    median = (F.col("median").cast("decimal(10,0)") / _MICRODEGREES).cast(
        "decimal(9,6)"
    )
    centres = (
        lower_median(unpivoted, ["block", "is_located", "axis"], "value")
        .groupBy("block")
        .agg(
            F.max(F.when(is_located, F.col("size")).otherwise(0)).alias(
                "located_crimes"
            ),
            *[
                F.max(F.when(is_located & (F.col("axis") == axis), median)).alias(axis)
                for axis in _AXES
            ],
        )
    )
    return centres.select(HEX_KEYS.natural("block").alias("block_key"), "*")


def hotspots(
    staged: DataFrame, cell_feet: int = CELL_FEET, mean_multiplier: int = 2
) -> DataFrame:
    """Find the dense cells of a square grid and cluster those that share an edge or corner into hotspots."""
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    cells, metrics = checkpoint_with_metrics(
        staged.where(x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0)))
        .groupBy(
            F.floor(x / cell_feet).alias("cell_x"),
            F.floor(y / cell_feet).alias("cell_y"),
        )
        .agg(F.count("*").alias("crime_count")),
        cells=F.count("*"),
        crimes=total("crime_count"),
    )
    min_count = -(-mean_multiplier * metrics["crimes"] // max(metrics["cells"], 1))
    # Pack (cell_x, cell_y) into a single bigint that preserves their sort order.
    node_id = F.shiftleft("cell_x", 32) + (F.col("cell_y") + 2**31)
    dense_cells = cells.where(F.col("crime_count") >= min_count).withColumn(
        "node", node_id
    )

    clustered = find_connected_components(_link_contiguous_cells(dense_cells)).join(
        dense_cells, ["node"], skewed=False
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "node"))
    sizes = clustered.groupBy("root").agg(
        F.count("*").alias("hotspot_cells"),
        F.sum("crime_count").alias("hotspot_crimes"),
    )
    return lookup(clustered, sizes, ["root"], "inner").select(
        F.col("cell_x").cast("int"),
        F.col("cell_y").cast("int"),
        "crime_count",
        F.shiftright("root", 32).cast("int").alias("hotspot_x"),
        (F.pmod("root", F.lit(2**32)) - 2**31).cast("int").alias("hotspot_y"),
        "hotspot_cells",
        "hotspot_crimes",
    )


def _link_contiguous_cells(cells: DataFrame) -> DataFrame:
    """Build edges from each cell to the first cell of its contiguous run along its row, column and both diagonals.

    This gives the same connected components as linking adjacent cells, but spans a run of any length in one hop.
    """
    x, y = F.col("cell_x"), F.col("cell_y")
    directions = [(x, y), (y, x), (x - y, x), (x + y, x)]
    lines = F.array(
        *[F.struct(line.alias("line"), step.alias("step")) for line, step in directions]
    )
    line_window = Window.partitionBy("direction", "line").orderBy("step")
    is_contiguous = (F.lag("step").over(line_window) + 1).eqNullSafe(F.col("step"))
    return (
        cells.select("node", F.posexplode(lines).alias("direction", "place"))
        .select("node", "direction", "place.*")
        .withColumn("start", F.when(~is_contiguous, F.col("node")))
        .select(
            "node", F.last("start", ignorenulls=True).over(line_window).alias("first")
        )
    )
