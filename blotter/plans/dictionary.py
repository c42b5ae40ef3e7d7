"""Data dictionary: each model's catalog descriptions, inputs, check counts and non-null counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.graph import LANDING_TABLE, MODELS, STAGING_TABLE
from blotter.operators.combine import union_all
from blotter.quality.suite import get_model_checks
from blotter.sources.tables import create_literal_df
from blotter.warehouse import Warehouse

_ALL_COLUMNS = "*"
_DESCRIPTION_SCHEMA = "model string, column_name string, schema_name string, description string, inputs string, declared_checks int"


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored model (with column name ``*``) and one row per landing and staging column."""
    spark = warehouse.spark
    metadata_rows = []
    count_dfs = []
    for model in [
        LANDING_TABLE,
        *[model for model in MODELS if model in warehouse.tables],
    ]:
        table_name = warehouse.catalog_name(model)
        catalog_table = spark.catalog.getTable(table_name)
        df = spark.table(table_name)
        descriptions = {_ALL_COLUMNS: catalog_table.description}
        if model in (LANDING_TABLE, STAGING_TABLE):
            descriptions |= {
                column.name: column.description
                for column in spark.catalog.listColumns(table_name)
            }
        model_inputs = (
            ",".join(sorted(MODELS[model].reads if model in MODELS else ())) or None
        )
        for column, description in descriptions.items():
            check_count = sum(
                column in (_ALL_COLUMNS, check.column_name)
                for check in get_model_checks([model])
            )
            row_inputs = model_inputs if column == _ALL_COLUMNS else None
            metadata_rows.append(
                (
                    model,
                    column,
                    catalog_table.database,
                    description,
                    row_inputs,
                    check_count,
                )
            )
        counts = F.map_from_arrays(
            F.lit(list(descriptions)), F.array(*map(F.count, descriptions))
        )
        counts = df.agg(counts.alias("counts")).select(
            F.explode("counts").alias("column_name", "filled_rows")
        )
        count_dfs.append(counts.withColumn("model", F.lit(model)))
    return create_literal_df(spark, metadata_rows, _DESCRIPTION_SCHEMA).join(
        union_all(count_dfs), ["model", "column_name"]
    )
