"""Overwrite the crime type dimension with newer labels (SCD Type 1) and report the impact on published counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.dimensions import LABEL_COLUMNS, dim_crime_category, dim_crime_type
from blotter.models.facts import COUNT_COLUMNS
from blotter.operators.combine import full_outer_join_all
from blotter.warehouse import Warehouse


def relabel(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Rebuild the stored crime type and category dimensions from ``staged_df`` and return a per-code diff."""
    before_df = warehouse.read("dim_crime_type")
    with warehouse.transaction():
        warehouse.overwrite("dim_crime_type", dim_crime_type(staged_df, warehouse.keys))
        after_df = warehouse.read("dim_crime_type")
        warehouse.overwrite(
            "dim_crime_category", dim_crime_category(after_df, warehouse.keys)
        )
    return diff_crime_types(before_df, after_df)


def diff_crime_types(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each code in two dimension versions as ``inserted``, ``removed``, ``updated`` or ``unchanged``."""
    join_keys = ["crime_type_key", "iucr"]
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        before_df.select(*join_keys, F.struct(*LABEL_COLUMNS).alias("old"))
        .join(
            after_df.select(*join_keys, F.struct(*LABEL_COLUMNS).alias("new")),
            join_keys,
            "full",
        )
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            "new.*",
            old["primary_type"].alias("old_primary_type"),
        )
    )


def diff_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the groups whose counts differ between two versions of an aggregate, treating missing groups as 0."""
    join_keys = [name for name in before_df.columns if name not in COUNT_COLUMNS]
    old_counts_df = before_df.withColumnsRenamed(
        {name: f"old_{name}" for name in COUNT_COLUMNS}
    )
    joined_df = full_outer_join_all([old_counts_df, after_df], join_keys)
    deltas = {
        name: F.zeroifnull(name) - F.zeroifnull(f"old_{name}") for name in COUNT_COLUMNS
    }
    return joined_df.where(F.greatest(*map(F.abs, deltas.values())) > 0).select(
        *join_keys,
        F.zeroifnull("old_crime_count").alias("crimes_before"),
        F.zeroifnull("crime_count").alias("crimes_after"),
        deltas["arrest_count"].alias("arrest_change"),
        deltas["domestic_count"].alias("domestic_change"),
    )
