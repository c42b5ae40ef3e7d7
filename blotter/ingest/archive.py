"""The export archive: a metadata table of past CSV exports and a table of their records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.ingest.loader import Load, LoadResult, Mode, load_exports
from blotter.operators.combine import union_all
from blotter.sources.scratch import create_scratch_dir
from blotter.sources.tables import read_source
from blotter.warehouse import Warehouse


@dataclass(frozen=True)
class Archive:
    """Archived CSV exports.

    ``exports`` has one row per export, with its header and load setting. ``lines`` has one row per record.
    """

    exports: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Read the archive from a data directory."""
        return cls(
            read_source(spark, data_dir, "export_files"),
            read_source(spark, data_dir, "export_lines"),
        )

    def restore(self, output_dir: str) -> dict[int, Load]:
        """Write each export as CSV under ``export_id=<id>`` in a new directory and return the load requests in order.

        Each task writes its own part file, ordered after the one containing the header, so even a heavily
        skewed export is written in parallel and without a shuffle.
        """
        settings = dict(
            sorted(self.exports.select("export_id", "load_clean").collect())
        )
        headers_df = self.exports.select(
            "export_id", F.coalesce("header_line", F.lit("")).alias("line_text")
        )
        (
            union_all(
                [headers_df, self.lines.where(F.col("export_id").isin(*settings))]
            )
            .sortWithinPartitions("export_id", "line_id")
            .select("export_id", "line_text")
            .write.partitionBy("export_id")
            .text(output_dir)
        )
        return {
            export_id: Load(
                f"{output_dir}/export_id={export_id}", Mode.from_setting(clean)
            )
            for export_id, clean in settings.items()
        }

    def replay(
        self, warehouse: Warehouse, mode: Mode | None = None
    ) -> dict[int, LoadResult]:
        """Load the exports in order, using ``mode`` if given and each export's own load setting otherwise."""
        restored = self.restore(f"{create_scratch_dir(warehouse.spark)}/exports")
        requests = [
            Load(request.path, mode or request.mode) for request in restored.values()
        ]
        return dict(zip(restored, load_exports(warehouse, requests), strict=True))
