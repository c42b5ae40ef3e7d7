"""Migrate hash keys from 32-character hex strings to 16-byte binary, halving their size."""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from blotter.functions.keys import COMPACT_KEYS, HASH_KEY_COLUMNS, convert_hash_keys
from blotter.models.facts import fact_month
from blotter.models.graph import ATOMIC_FACT, MARTS
from blotter.quality.suite import CHECKS, run_checks
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse


class BrokenRelationshipsError(RuntimeError):
    """Raised when fact rows would have no matching dimension row."""


def compact_keys(warehouse: Warehouse) -> list[str]:
    """Rewrite every mart that has a hash key column to use binary keys, and return the mart names.

    The marts are published in one commit, and only if all relationship checks pass on the rewritten tables.
    Subsequent builds and refreshes continue to use compact keys.
    """
    if warehouse.keys is COMPACT_KEYS:
        return []
    marts_to_migrate = [
        name
        for name in MARTS
        if set(warehouse.version(name).schema.names) & set(HASH_KEY_COLUMNS)
    ]
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [partial(_migrate_mart, warehouse, name) for name in marts_to_migrate],
        )
        if failures := run_checks(
            warehouse,
            [check for check in CHECKS if check.check_name == "relationships"],
        ):
            raise BrokenRelationshipsError(
                f"rebuild the warehouse first; these fail: {', '.join(map(str, failures))}"
            )
    return marts_to_migrate


def _migrate_mart(warehouse: Warehouse, mart: str) -> None:
    old_version = warehouse.version(mart)
    new_version = warehouse.write(
        mart,
        convert_hash_keys(warehouse.scan(old_version), F.unhex),
        fact_month() if mart == ATOMIC_FACT else None,
    )
    # The data is logically unchanged, so reuse the version id and metadata to keep downstream models up to date.
    warehouse.commit(
        {mart: replace(new_version, id=old_version.id, notes=old_version.notes)}
    )
