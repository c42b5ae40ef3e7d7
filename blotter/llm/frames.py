"""Helpers for passing a caller's extra columns through an operator unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Temporarily renames the columns an operator does not use, to avoid collisions with its internal columns."""

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = {
            name if name in input_cols else f"_carried_{i}": name
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original columns and append ``output_cols``, which replace any columns of the same name."""
        restored = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in output_cols
        ]
        return df.select(*restored, *output_cols)
