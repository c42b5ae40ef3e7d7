"""The warehouse's 74 data quality checks, batched to share table scans instead of running one query each."""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import total
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    HOURLY_FACT,
    LANDING_TABLE,
    MONTHLY_FACT,
    STAGING_TABLE,
)
from blotter.operators.combine import union_all
from blotter.operators.counting import count_ids
from blotter.operators.lookup import lookup
from blotter.quality import checks
from blotter.quality.declared import OwnCheck
from blotter.session import run_concurrently
from blotter.sources.scratch import spill
from blotter.sources.store import TableStore
from blotter.sources.tables import create_literal_df


class Check(NamedTuple):
    """A built-in check. ``column_name`` is ``*`` for table-level checks."""

    model: str
    check_name: str
    column_name: str = "*"

    def __str__(self) -> str:
        return f"{self.check_name} on {self.model}.{self.column_name}"

    @property
    def tables(self) -> set[str]:
        """The tables that the check depends on: its model and any table it is compared with."""
        if self.check_name == "relationships":
            return {self.model, DIMENSION_BY_KEY[self.column_name]}
        return (
            {self.model, ATOMIC_FACT}
            if self.check_name in ("reconciles", "grand_total")
            else {self.model}
        )


AnyCheck = Check | OwnCheck

_ROW_ID_COLUMNS = [
    (LANDING_TABLE, "id"),
    (STAGING_TABLE, "crime_id"),
    (ATOMIC_FACT, "crime_id"),
]
_ROW_DATE_COLUMNS = [(STAGING_TABLE, "crime_date"), (STAGING_TABLE, "date_key")]
_DIMENSION_KEYS = [
    *((dimension, key) for key, dimension in DIMENSION_BY_KEY.items()),
    ("dim_crime_type", "iucr"),
    ("dim_crime_category", "primary_type"),
    ("dim_block", "block"),
]
_FACT_KEYS = [(fact, key) for fact, keys in FOREIGN_KEYS.items() for key in keys]
# An incident's offence code may be null; rollups that drop such incidents fail reconciliation instead.
_NULLABLE_FOREIGN_KEY = (ATOMIC_FACT, "crime_type_key")

CHECKS = (
    *(
        Check(model, name, column)
        for model, column in _ROW_ID_COLUMNS + _DIMENSION_KEYS
        for name in ("unique", "not_null")
    ),
    *(Check(model, "not_null", column) for model, column in _ROW_DATE_COLUMNS),
    *(
        Check(fact, "not_null", key)
        for fact, key in _FACT_KEYS
        if (fact, key) != _NULLABLE_FOREIGN_KEY
    ),
    *(Check(fact, "relationships", key) for fact, key in _FACT_KEYS),
    *(
        Check(rollup, "reconciles")
        for rollup in (MONTHLY_FACT, AREA_FACT, HOURLY_FACT, BLOCK_PROFILE_FACT)
    ),
    Check(MONTHLY_FACT, "grain"),
    Check(BLOCK_PROFILE_FACT, "shares"),
    Check(CUMULATIVE_FACT, "grand_total"),
)


def get_model_checks(models: Collection[str]) -> list[Check]:
    """Return the built-in checks for the given models."""
    return [check for check in CHECKS if check.model in models]


def violations(store: TableStore, check: AnyCheck) -> DataFrame:
    """Return one row per violation of a check, for debugging failures."""
    if isinstance(check, OwnCheck):
        return check.violations(store)
    df = store.read(check.model)
    column = check.column_name
    match check.check_name:
        case "not_null":
            return df.where(F.isnull(column))
        case "unique":
            return checks.find_grain_duplicates(df.where(F.isnotnull(column)), [column])
        case "relationships":
            dim_keys_df = store.read(DIMENSION_BY_KEY[column]).select(column)
            return lookup(
                df.where(F.isnotnull(column)), dim_keys_df, [column], "left_anti"
            )
        case "reconciles":
            return checks.find_unreconciled_rollups(
                {check.model: df}, store.read(ATOMIC_FACT)
            )
        case "grain":
            return checks.find_grain_duplicates(df, FOREIGN_KEYS[check.model])
        case "shares":
            return checks.find_unbalanced_shares(df)
        case "grand_total":
            return checks.find_cumulative_mismatches(df, store.read(ATOMIC_FACT))
    raise LookupError(f"there is no check {check.check_name}")


def run_checks(
    store: TableStore, selected: Sequence[AnyCheck] = CHECKS
) -> dict[AnyCheck, int]:
    """Run the selected checks and return the violation count of each one that fails."""
    batches, jobs = defaultdict(list), []
    for check in selected:
        if isinstance(check, Check) and (batch_runner := _get_batch_runner(check)):
            batches[batch_runner].append(check)
        else:
            jobs.append(partial(_run_single_check, store, check))
    jobs = [
        partial(batch_runner, store, batch) for batch_runner, batch in batches.items()
    ] + jobs
    failures = {
        check: count
        for result in run_concurrently(store.spark, jobs)
        for check, count in result.items()
    }
    return {check: failures[check] for check in selected if failures.get(check)}


def quality_report(store: TableStore, selected: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its ``failures`` count, which is 0 if it passes."""
    failures = run_checks(store, selected)
    rows = [(*check, failures.get(check, 0)) for check in selected]
    return create_literal_df(
        store.spark,
        rows,
        "model string, check_name string, column_name string, failures bigint",
    )


def _get_batch_runner(
    check: Check,
) -> Callable[[TableStore, Sequence[Check]], dict[Check, int]] | None:
    model_column = (check.model, check.column_name)
    if model_column in _ROW_ID_COLUMNS or model_column in _ROW_DATE_COLUMNS:
        return _check_row_ids
    if (
        model_column in _DIMENSION_KEYS
        or model_column in _FACT_KEYS
        or check.check_name in ("reconciles", "grand_total")
    ):
        return _check_keys_and_totals
    return None


def _run_single_check(store: TableStore, check: AnyCheck) -> dict[AnyCheck, int]:
    return {check: violations(store, check).count()}


def _check_row_ids(store: TableStore, selected: Sequence[Check]) -> dict[Check, int]:
    """Run the id and date checks with a cheap distinct id count that also detects null dates.

    The full checks only run on tables with duplicate ids or null dates.
    """
    id_cols = {check.model: dict(_ROW_ID_COLUMNS)[check.model] for check in selected}
    date_checks = [
        check
        for check in selected
        if (check.model, check.column_name) in _ROW_DATE_COLUMNS
    ]

    def read_ids(model: str) -> DataFrame:
        null_date_sql = " OR ".join(
            f"{check.column_name} IS NULL"
            for check in date_checks
            if check.model == model
        )
        select_exprs = F.lit(model), F.expr(null_date_sql or "false"), id_cols[model]
        return store.read(model).select(*select_exprs).toDF("model", "lacks_date", "id")

    null_id_counts = Counter()
    follow_up_checks = set()
    for stats in count_ids(
        union_all(map(read_ids, id_cols)), "id", ["model", "lacks_date"]
    ).collect():
        null_id_counts[Check(stats.model, "not_null", id_cols[stats.model])] += (
            stats.rows - stats.ids
        )
        if stats.lacks_date:
            follow_up_checks.update(date_checks)
        # Rows with a null date are grouped separately, so they may duplicate an id in the other group.
        if stats.lacks_date or stats.distinct_ids < stats.ids:
            follow_up_checks.add(Check(stats.model, "unique", id_cols[stats.model]))
    failures = dict(null_id_counts)
    for check in follow_up_checks:
        failures |= _run_single_check(store, check)
    return failures


def _check_keys_and_totals(
    store: TableStore, selected: Sequence[Check]
) -> dict[Check, int]:
    """Count the atomic fact's rows per key once, and reuse the counts for key checks and rollup reconciliation."""
    type_key = "crime_type_key"
    key_checks = [check for check in selected if check.column_name != "*"]
    total_checks = [check for check in selected if check.column_name == "*"]
    key_cols = {
        check.column_name for check in key_checks if check.model == ATOMIC_FACT
    } | ({type_key} if total_checks else set())
    if not key_cols:
        return _check_keys(store, key_checks, None)
    fact_df = store.read(ATOMIC_FACT)
    counts_df = (
        checks.unpivot_columns(fact_df, sorted(key_cols), "value")
        .groupBy("column_name", "value")
        .count()
    )
    if not total_checks:
        return _check_keys(store, key_checks, counts_df)

    counts_df = spill(counts_df)
    type_counts_df = counts_df.where(F.col("column_name") == type_key).select(
        F.col("value").cast(fact_df.schema[type_key].dataType).alias(type_key),
        F.col("count").alias("crime_count"),
    )
    return _check_totals(store, total_checks, type_counts_df) | (
        _check_keys(store, key_checks, counts_df) if key_checks else {}
    )


def _check_keys(
    store: TableStore, selected: Sequence[Check], atomic_counts_df: DataFrame | None
) -> dict[Check, int]:
    """Detect null, duplicate and orphaned keys from each key's row counts in its dimension and in each fact."""
    columns_by_model = defaultdict(set)
    for model, check_name, column in selected:
        columns_by_model[model].add(column)
        if check_name == "relationships":
            columns_by_model[DIMENSION_BY_KEY[column]].add(column)
    # Checked column names are unique across dimensions, so all dimensions can share one count column.
    role_by_model = {
        model: model if model in FOREIGN_KEYS else "dimension"
        for model in columns_by_model
    }
    roles = sorted({"dimension", *role_by_model.values()})

    def get_key_counts(model: str) -> DataFrame:
        # Only the atomic fact is large enough for pre-aggregation to justify an extra shuffle.
        if model == ATOMIC_FACT:
            return atomic_counts_df
        return checks.unpivot_columns(
            store.read(model), sorted(columns_by_model[model]), "value"
        ).withColumn("count", F.lit(1))

    is_null = F.isnull("value")
    row_count = F.col("rows")
    summary_df = (
        union_all(
            get_key_counts(model).withColumn("role", F.lit(role_by_model[model]))
            for model in columns_by_model
        )
        .groupBy("column_name", "value")
        .agg(
            *[
                total(F.when(F.col("role") == role, F.col("count"))).alias(role)
                for role in roles
            ]
        )
        .where(is_null | (F.col("dimension") != 1))
        .withColumn("is_orphan", ~is_null & (F.col("dimension") == 0))
        .unpivot(["column_name", "value", "is_orphan"], roles, "role", "rows")
        .groupBy("role", "column_name")
        .agg(
            total(F.when(is_null, row_count)).alias("not_null"),
            F.count_if(~is_null & (row_count > 1)).alias("unique"),
            total(F.when(F.col("is_orphan"), row_count)).alias("relationships"),
        )
    )
    results = {
        (row.role, row.column_name): row.asDict() for row in summary_df.collect()
    }
    return {
        check: results.get((role_by_model[check.model], check.column_name), {}).get(
            check.check_name, 0
        )
        for check in selected
    }


def _check_totals(
    store: TableStore, selected: Sequence[Check], type_counts_df: DataFrame
) -> dict[Check, int]:
    rollups = {
        check.model: store.read(check.model)
        for check in selected
        if check.check_name == "reconciles"
    }
    unreconciled_rows = (
        checks.find_unreconciled_rollups(rollups, type_counts_df).collect()
        if rollups
        else []
    )
    failures = {Check(row.model, "reconciles"): 1 for row in unreconciled_rows}
    for check in selected:
        if check.check_name == "grand_total":
            failures[check] = checks.find_cumulative_mismatches(
                store.read(check.model), type_counts_df
            ).count()
    return failures
