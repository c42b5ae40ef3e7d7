"""The warehouse: a table store for the landing table and the star schema, registered in the Spark catalog."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from blotter.functions.keys import COMPACT_KEYS, HEX_KEYS, KeyScheme
from blotter.models.graph import LANDING_TABLE, MARTS, MODELS, STAGING_TABLE
from blotter.models.staging import build_staging_query, stg_crimes
from blotter.schemas import COLUMN_DESCRIPTIONS, LANDING_SCHEMA, LANDING_DESCRIPTION
from blotter.sources.catalog import Catalog, TableMetadata, quote_identifier
from blotter.sources.scratch import create_scratch_dir
from blotter.sources.store import TableStore
from blotter.sources.tables import source_path


@dataclass(frozen=True)
class Namespaces:
    """Catalog namespaces for the landing tables, the staging view and the marts."""

    landing: str = "orm"
    staging: str = "dw_staging"
    marts: str = "dw_marts"

    def of(self, table: str) -> str:
        """Return the namespace of a table."""
        if table == STAGING_TABLE:
            return self.staging
        return self.marts if table in MARTS else self.landing


DEFAULT_NAMESPACES = Namespaces()


class Warehouse(TableStore):
    """A table store under ``root`` that syncs the catalog when opened and after every commit.

    If ``namespaces`` is None, the catalog is not updated. Catalog entries belong to ``owner``, by default the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Namespaces | None = DEFAULT_NAMESPACES,
        owner: str | None = None,
    ):
        super().__init__(spark, root)
        self.namespaces = namespaces
        self.owner = owner or self.root
        self._catalog = Catalog(spark, self.owner, f"{self.root}/namespaces")
        self.published(list(self.tables))

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str | None = None, listed: bool = False
    ) -> "Warehouse":
        """Create a temporary warehouse that lasts until the application ends.

        If ``data_dir`` is given, its ``crimes`` table is read in place as the landing table. If ``listed`` is
        true, the tables are registered in the catalog, replacing the entries of any previous scratch warehouse.
        """
        warehouse = cls(
            spark,
            create_scratch_dir(spark),
            DEFAULT_NAMESPACES if listed else None,
            owner="scratch",
        )
        if data_dir is not None:
            warehouse.adopt_landing(source_path(data_dir, LANDING_TABLE))
        return warehouse

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse at its latest commit."""
        return Warehouse(self.spark, self.root, self.namespaces, self.owner)

    def create_landing(self) -> None:
        """Create the landing namespace and an empty table with the landing schema, if they do not exist."""
        self.create(LANDING_TABLE, LANDING_SCHEMA)

    def adopt_landing(self, path: str) -> None:
        """Use existing Parquet data as the landing table. The source files are never modified."""
        self.commit({LANDING_TABLE: self.adopt(LANDING_TABLE, path, LANDING_SCHEMA)})

    @property
    def keys(self) -> KeyScheme:
        """The hash key scheme of the stored marts, which any rows added to them must also use."""
        columns = [
            column
            for name in MARTS
            if name in self.tables
            for column in self.tables[name].schema
        ]
        return (
            COMPACT_KEYS
            if any(column.dataType == BinaryType() for column in columns)
            else HEX_KEYS
        )

    def read(self, name: str) -> DataFrame:
        """Read the landing table, the staging view or a mart."""
        return (
            stg_crimes(self.read(LANDING_TABLE))
            if name == STAGING_TABLE
            else super().read(name)
        )

    def catalog_name(self, name: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        if not self.namespaces:
            raise LookupError(
                f"the warehouse under {self.root} is not listed in the catalog"
            )
        return quote_identifier(self.namespaces.of(name), name)

    def published(self, names: Collection[str]) -> None:
        """Register the current versions of these tables in the catalog."""
        if not self.namespaces:
            return
        materialized = [name for name in names if name != STAGING_TABLE]
        self._catalog.register_tables(
            {
                (self.namespaces.of(name), name): (
                    self._listing(name),
                    self.paths(self.tables[name]),
                )
                for name in materialized
            }
        )
        if STAGING_TABLE in names:
            query = build_staging_query(self.catalog_name(LANDING_TABLE))
            self._catalog.register_view(
                self.namespaces.staging,
                STAGING_TABLE,
                self._listing(STAGING_TABLE),
                query,
            )

    def _listing(self, name: str) -> TableMetadata:
        schema = self.tables[name].schema
        if name == LANDING_TABLE:
            return TableMetadata(schema, LANDING_DESCRIPTION, COLUMN_DESCRIPTIONS)
        description = MODELS[name].description if name in MODELS else ""
        return TableMetadata(
            schema, description, COLUMN_DESCRIPTIONS if name == STAGING_TABLE else {}
        )
