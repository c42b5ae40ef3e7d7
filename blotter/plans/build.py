"""Build the star schema from the landing table.

Each model is committed as soon as it is written, along with metadata recording its input versions.
A later run needs only that metadata to distinguish up-to-date models from missing or stale ones.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.models.dimensions import extract_dimension_members
from blotter.models.facts import fact_month
from blotter.models.graph import (
    ATOMIC_FACT,
    LANDING_TABLE,
    MODELS,
    STAGING_TABLE,
    group_into_layers,
    select_models,
    upstream,
)
from blotter.quality.declared import OwnCheck
from blotter.quality.suite import AnyCheck, get_model_checks, run_checks
from blotter.session import run_concurrently
from blotter.sources.store import Version
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps a model name to a function that builds its new version incrementally, avoiding a full rebuild.
IncrementalBuilders = Mapping[str, Callable[[], Version]]


@dataclass
class BuildReport:
    """The models that a build wrote or skipped, and the result of each check."""

    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failures: dict[AnyCheck, int] = field(default_factory=dict)
    passed_checks: list[AnyCheck] = field(default_factory=list)
    skipped_checks: list[AnyCheck] = field(default_factory=list)

    def failed_checks(self, model: str) -> int:
        """Return the number of failed checks defined on the model."""
        return sum(check.model == model for check in self.failures)

    def status(self, model: str) -> str:
        """Return the model's build status: ``skipped``, ``failed`` or ``ok``."""
        if model in self.skipped:
            return "skipped"
        return "failed" if self.failed_checks(model) else "ok"


def build(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    resume: bool = False,
    own_checks: Sequence[OwnCheck] = (),
) -> BuildReport:
    """Write the models, then run their checks. Check failures do not stop the build.

    With ``resume``, models already built from the same inputs are checked but not rewritten.
    """
    written = write_models(warehouse, models, resume)
    return replace(check_models(warehouse, models, own_checks), written=written)


def build_gated(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    resume: bool = False,
    own_checks: Sequence[OwnCheck] = (),
) -> BuildReport:
    """Check each model before its dependents are built, and skip everything downstream of a failure.

    A check that references a model in a later layer is deferred until that layer has been processed.
    """
    report = BuildReport()
    run_number = _next_run_number(warehouse)
    pending_checks, pending_models = _select_checks(models, own_checks), set(models)
    for layer in group_into_layers(models):
        runnable_models = [
            model
            for model in layer
            if not any(map(report.failed_checks, upstream(model)))
        ]
        report.skipped += [model for model in layer if model not in runnable_models]
        report.written += _write_layer(
            warehouse, runnable_models, run_number, resume, {}
        )
        pending_models.difference_update(layer)
        _run_checks(
            warehouse,
            [check for check in pending_checks if not check.tables & pending_models],
            report,
        )
        pending_checks = [
            check for check in pending_checks if check.tables & pending_models
        ]
    return report


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, *models: str
) -> Warehouse:
    """Build the given models (default: all) and their dependencies in a scratch warehouse, without running checks."""
    warehouse = Warehouse.scratch(spark, data_dir)
    write_models(warehouse, select_models([f"+{model}" for model in models or MODELS]))
    return warehouse


def write_models(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    resume: bool = False,
    shortcuts: IncrementalBuilders | None = None,
) -> list[str]:
    """Write models in dependency order, layer by layer, and return the names of those written."""
    run_number = _next_run_number(warehouse)
    written = []
    for layer in group_into_layers(models):
        written += _write_layer(warehouse, layer, run_number, resume, shortcuts or {})
    return written


def check_models(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    own_checks: Sequence[OwnCheck] = (),
) -> BuildReport:
    """Run the checks for the given models, plus the landing table's checks if staging is included.

    A check that references another model that has never been built is reported as skipped.
    """
    if missing := [model for model in models if model not in warehouse.tables]:
        raise LookupError(f"{missing[0]} has not been built under {warehouse.root}")
    report = BuildReport()
    _run_checks(warehouse, _select_checks(models, own_checks), report)
    return report


def is_current(warehouse: Warehouse, model: str) -> bool:
    """Return whether the stored model and all its upstream models were built from the current landing table."""
    inputs = [name for name in MODELS[model].reads if name in MODELS]
    return (
        model in warehouse.tables
        and all(is_current(warehouse, name) for name in inputs)
        and warehouse.version(model).notes.get("inputs")
        == _input_version_ids(warehouse, model)
    )


def _select_checks(
    models: Collection[str], own_checks: Sequence[OwnCheck]
) -> list[AnyCheck]:
    tables = [LANDING_TABLE, *models] if STAGING_TABLE in models else models
    return [
        *get_model_checks(tables),
        *[check for check in own_checks if check.model in tables],
    ]


def _run_checks(
    warehouse: Warehouse, checks: Sequence[AnyCheck], report: BuildReport
) -> None:
    available_tables = warehouse.tables.keys() - report.skipped
    runnable_checks = [check for check in checks if check.tables <= available_tables]
    failures = run_checks(warehouse, runnable_checks)
    passed = [c for c in runnable_checks if c not in failures]
    skipped = [c for c in checks if c not in runnable_checks]
    report.failures |= failures
    report.passed_checks += passed
    report.skipped_checks += skipped
    log.info(
        "%d checks pass, %d fail and %d are skipped",
        len(passed),
        len(failures),
        len(skipped),
    )


def _write_layer(
    warehouse: Warehouse,
    layer: Sequence[str],
    run_number: int,
    resume: bool,
    shortcuts: IncrementalBuilders,
) -> list[str]:
    def write_model(model: str) -> None:
        version = (
            shortcuts[model]()
            if model in shortcuts
            else _build_full_version(warehouse, model, members_by_model.get(model))
        )
        warehouse.commit(
            {
                model: replace(
                    version,
                    notes={
                        "run": run_number,
                        "inputs": _input_version_ids(warehouse, model),
                    },
                )
            }
        )
        log.info("wrote %s", model)

    models_to_write = [
        model for model in layer if not (resume and is_current(warehouse, model))
    ]
    staging_dependents = [
        model
        for model in models_to_write
        if STAGING_TABLE in MODELS[model].reads and model not in shortcuts
    ]
    members_by_model = (
        extract_dimension_members(warehouse.read(STAGING_TABLE), staging_dependents)
        if staging_dependents
        else {}
    )
    run_concurrently(
        warehouse.spark, [partial(write_model, model) for model in models_to_write]
    )
    return models_to_write


def _build_full_version(
    warehouse: Warehouse, model: str, members_df: DataFrame | None
) -> Version:
    """Fully rebuild a model from its stored inputs.

    Staging is a view, the atomic fact is partitioned by period, and other models are unpartitioned.
    A dimension with precomputed members reads ``members_df`` instead of the staging view.
    """
    read_input = warehouse.read if members_df is None else lambda _: members_df
    df = MODELS[model].rows(warehouse.spark, read_input, warehouse.keys)
    if model == STAGING_TABLE:
        return Version(df.schema)
    return warehouse.write(model, df, fact_month() if model == ATOMIC_FACT else None)


def _next_run_number(warehouse: Warehouse) -> int:
    """Return the next run number, starting at 1. Only runs that write a model are counted."""
    return 1 + max(
        (version.notes.get("run", 0) for version in warehouse.tables.values()),
        default=0,
    )


def _input_version_ids(warehouse: Warehouse, model: str) -> dict[str, str]:
    return {name: warehouse.version(name).id for name in MODELS[model].reads}
