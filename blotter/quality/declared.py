"""User-defined checks, configured in TOML files such as ``example_checks.toml`` in this package.

Each ``[[check]]`` requires a ``model`` and a ``name``. The ``unique``, ``not_null`` and ``relationships`` checks
take a ``column``. ``relationships`` also takes the parent table ``to`` and, if the parent column has a different name,
its ``field``. Any other check takes a SQL ``query`` that returns the failing rows, with table names in braces.
"""

import string
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.graph import LANDING_TABLE, MODELS
from blotter.operators.lookup import lookup
from blotter.quality.checks import find_grain_duplicates
from blotter.sources.store import TableStore

_REQUIRED_FIELDS = {
    "unique": {"column"},
    "not_null": {"column"},
    "relationships": {"column", "to"},
}
_WAREHOUSE_TABLES = (LANDING_TABLE, *MODELS)


class DeclarationError(ValueError):
    """Raised when a check configuration is invalid."""


@dataclass(frozen=True)
class OwnCheck:
    """A user-defined check. ``outside`` holds the external (non-warehouse) tables it can read."""

    model: str
    check_name: str
    column_name: str = "*"
    parent: tuple[str, str] | None = None
    query: str | None = None
    outside: Mapping[str, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def __str__(self) -> str:
        return f"{self.check_name} on {self.model}.{self.column_name}"

    @property
    def tables(self) -> set[str]:
        """The warehouse tables that the check depends on."""
        query_tables = {
            name for _, name, _, _ in string.Formatter().parse(self.query or "") if name
        }
        return {
            self.model,
            *(self.parent or ())[:1],
            *query_tables,
        } - self.outside.keys()

    def violations(self, store: TableStore) -> DataFrame:
        """Return one row per violation."""
        tables = {**self.outside, **{name: store.read(name) for name in self.tables}}
        if self.query:
            return store.spark.sql(self.query, **tables)
        df, column = tables[self.model], self.column_name
        if self.check_name == "not_null":
            return df.where(F.isnull(column))
        if self.check_name == "unique":
            return find_grain_duplicates(df.where(F.isnotnull(column)), [column])
        parent_table, parent_key = self.parent
        parent_keys_df = (
            tables[parent_table].select(F.col(parent_key).alias(column)).distinct()
        )
        return lookup(
            df.where(F.isnotnull(column)), parent_keys_df, [column], "left_anti"
        )


def parse_checks(
    toml_text: str, external_tables: Mapping[str, DataFrame] | None = None
) -> list[OwnCheck]:
    """Parse checks from TOML. They may read ``external_tables`` in addition to the warehouse tables."""
    try:
        entries = tomllib.loads(toml_text).get("check", [])
    except tomllib.TOMLDecodeError as error:
        raise DeclarationError(f"the checks are not valid TOML: {error}") from error
    external_tables = {
        name: df
        for name, df in (external_tables or {}).items()
        if name not in _WAREHOUSE_TABLES
    }
    return [_parse_check(entry, external_tables) for entry in entries]


def _parse_check(
    entry: Mapping[str, str], external_tables: Mapping[str, DataFrame]
) -> OwnCheck:
    required_fields = {
        "model",
        "name",
        *_REQUIRED_FIELDS.get(entry.get("name"), ["query"]),
    }
    if entry.keys() - {"field"} != required_fields:
        raise DeclarationError(
            f"the check {entry} must have {', '.join(sorted(required_fields))}"
        )
    parent = (
        (entry["to"], entry.get("field", entry["column"])) if "to" in entry else None
    )
    check = OwnCheck(
        entry["model"],
        entry["name"],
        entry.get("column", "*"),
        parent,
        entry.get("query"),
        external_tables,
    )
    if unknown_tables := {check.model, *check.tables}.difference(_WAREHOUSE_TABLES):
        raise DeclarationError(
            f"{check} needs a table {min(unknown_tables)}, and there is none"
        )
    return check
