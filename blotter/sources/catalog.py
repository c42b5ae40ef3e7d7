"""Register stored tables in the Spark catalog so that SQL users and BI tools can query them.

The tables are external, so replacing a catalog entry never modifies data files.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Table property keys for the owning warehouse and the column DDL the table was created with.
_OWNER = "blotter.warehouse"
_COLUMNS = "blotter.columns"


class NameTakenError(RuntimeError):
    """Raised when the catalog already has a table with the same name that this warehouse does not own."""


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted multipart identifier that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def build_location_glob(paths: Sequence[str]) -> str:
    """Build a compact glob pattern that matches exactly the given directories."""
    common_dir = posixpath.commonprefix(paths).rpartition("/")[0]
    names_by_parent = defaultdict(list)
    for path in paths:
        parent, slash, name = path[len(common_dir) + 1 :].rpartition("/")
        names_by_parent[parent + slash].append(name)
    return f"{common_dir}/{_glob_alternation([parent + _glob_alternation(names) for parent, names in names_by_parent.items()])}"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table or view: its schema, description and column descriptions."""

    schema: StructType
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    def columns(self, typed: bool) -> str:
        """Return the column DDL for a ``CREATE`` statement, including data types if ``typed`` is true."""
        definitions = []
        for column in self.schema:
            parts = (
                [quote_identifier(column.name), column.dataType.simpleString()]
                if typed
                else [quote_identifier(column.name)]
            )
            if column.name in self.column_descriptions:
                parts += [
                    "COMMENT",
                    _sql_string_literal(self.column_descriptions[column.name]),
                ]
            definitions.append(" ".join(parts))
        return ", ".join(definitions)


class Catalog:
    """Manages the catalog entries of a single owner. Never replaces entries that belong to other owners."""

    def __init__(self, spark: SparkSession, owner: str, folder: str):
        self._spark = spark
        self._owner = owner
        self._folder = folder
        self._namespaces: set[str] = set()

    def register_tables(
        self, tables: Mapping[tuple[str, str], tuple[TableMetadata, Sequence[str]]]
    ) -> None:
        """Create or update each (namespace, table) with its metadata and data paths.

        All tables whose columns changed are dropped before any is recreated, so the catalog never exposes
        a mix of old and new column types.
        """
        statements = []
        for (namespace, table), (metadata, paths) in tables.items():
            qualified_name = quote_identifier(namespace, table)
            columns_ddl = metadata.columns(typed=True)
            location = _sql_string_literal(build_location_glob(paths))
            properties = self._claim(namespace, table)
            if properties.get(_COLUMNS) == columns_ddl:
                statements.append(
                    f"ALTER TABLE {qualified_name} SET LOCATION {location}"
                )
                continue
            if properties:
                statements.insert(0, f"DROP TABLE {qualified_name}")
            statements.append(
                f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet LOCATION {location}"
                f" COMMENT {_sql_string_literal(metadata.description)}"
                f" TBLPROPERTIES ('{_OWNER}' = {_sql_string_literal(self._owner)}, '{_COLUMNS}' = {_sql_string_literal(columns_ddl)})"
            )
        for statement in statements:
            self._spark.sql(statement)

    def register_view(
        self, namespace: str, view: str, metadata: TableMetadata, query: str
    ) -> None:
        """Create or replace a view."""
        self._claim(namespace, view)
        properties_ddl = (
            f"TBLPROPERTIES ('{_OWNER}' = {_sql_string_literal(self._owner)})"
        )
        metadata_ddl = f"({metadata.columns(typed=False)}) COMMENT {_sql_string_literal(metadata.description)}"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(namespace, view)} {metadata_ddl} {properties_ddl} AS {query}"
        )

    def _claim(self, namespace: str, table: str) -> dict[str, str]:
        """Check that the name is unused or belongs to this owner, and return any existing table properties."""
        if namespace not in self._namespaces:
            location = _sql_string_literal(f"{self._folder}/{namespace}")
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location}"
            )
            self._namespaces.add(namespace)
        qualified_name = quote_identifier(namespace, table)
        if not self._spark.catalog.tableExists(qualified_name):
            return {}
        ((metadata_json,),) = self._spark.sql(
            f"DESCRIBE EXTENDED {qualified_name} AS JSON"
        ).collect()
        properties = json.loads(metadata_json).get("table_properties", {})
        if properties.get(_OWNER) != self._owner:
            raise NameTakenError(
                f"{namespace}.{table} is not part of this warehouse; choose another namespace"
            )
        return properties


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _glob_alternation(alternatives: Sequence[str]) -> str:
    return (
        alternatives[0]
        if len(alternatives) == 1
        else "{" + ",".join(alternatives) + "}"
    )
