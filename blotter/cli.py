"""Load police incident reports, build and check their star schema, and put questions to it.

The exit status is 0 on success, 1 if a load is refused or a check fails, and 2 if the job cannot be run.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.analysis.measures import MEASURES, UnanswerableError, aggregate
from blotter.ingest.archive import Archive
from blotter.ingest.backfill import backfill
from blotter.ingest.loader import Load, LoadResult, Mode, load_exports
from blotter.ingest.screening import Status
from blotter.models.graph import (
    LANDING_TABLE,
    MARTS,
    MODELS,
    STAGING_TABLE,
    select_models,
)
from blotter.models.star import StoredStarSchema
from blotter.plans.audit import merge_into_history, write_snapshot_diff
from blotter.plans.build import (
    BuildReport,
    build,
    build_gated,
    check_models,
    is_current,
)
from blotter.plans.deliver import publish, write_extract
from blotter.plans.dictionary import data_dictionary
from blotter.plans.merge import merge_feed
from blotter.plans.migrate import BrokenRelationshipsError, compact_keys
from blotter.plans.refresh import refresh
from blotter.plans.relabel import relabel
from blotter.profiling.sketches import write_block_sketches
from blotter.quality.declared import DeclarationError, OwnCheck, parse_checks
from blotter.quality.suite import violations
from blotter.reports import REPORTS, Inputs
from blotter.schemas import FEED_SCHEMA, LANDING_SCHEMA
from blotter.session import get_spark
from blotter.sources.catalog import NameTakenError
from blotter.sources.files import HadoopFileSystem
from blotter.sources.jdbc import SETTINGS_PREFIX, Database
from blotter.sources.store import ConcurrentWriteError, TableStore
from blotter.sources.tables import read_all_tables
from blotter.streaming import bursts, exports, marts, monitors
from blotter.streaming.runner import read_feed_stream
from blotter.warehouse import DEFAULT_NAMESPACES, Namespaces, Warehouse

OK, FAILED, CANNOT_RUN = 0, 1, 2

Arguments = argparse.Namespace

FEED_STREAMS = {
    "fact": marts.maintain_fact,
    "monthly-counts": marts.maintain_monthly_counts,
    "feed-quality": monitors.monitor_feed,
    "district-weeks": monitors.monitor_districts,
    "block-runs": bursts.track_runs,
}

# Errors whose message tells the user what to do, so that a stack trace would only hide it.
_USER_FACING_ERRORS = (
    AnalysisException,
    BrokenRelationshipsError,
    ConcurrentWriteError,
    DeclarationError,
    FileExistsError,
    FileNotFoundError,
    LookupError,
    NameTakenError,
    UnanswerableError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    namespaces = Namespaces(
        args.landing_namespace, args.staging_namespace, args.marts_namespace
    )
    if spark is None:
        spark = get_spark(args.master, dict(args.conf))
        spark.sparkContext.setLogLevel(
            spark.conf.get("spark.log.level", None) or "ERROR"
        )
    try:
        return args.command(Warehouse(spark, args.root, namespaces), args) or OK
    except _USER_FACING_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return CANNOT_RUN


def _create(warehouse: Warehouse, args: Arguments) -> None:
    """Create the landing namespace and its typed table, unless they exist."""
    warehouse.create_landing()
    print(f"{args.landing_namespace}.crimes is ready")


def _load(warehouse: Warehouse, args: Arguments) -> int:
    """Load CSV exports into the landing table in the given order, each whole or not at all."""
    mode = args.mode or Mode.from_setting(args.clean)
    return _report_load_results(
        load_exports(warehouse, [Load(path, mode) for path in args.exports])
    )


def _import(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the landing table by records that are typed already, from Parquet or from a database."""
    if args.parquet:
        warehouse.adopt_landing(args.parquet)
    else:
        records = _get_database(warehouse).read_table(
            args.database_schema, LANDING_TABLE, split_on="id"
        )
        warehouse.overwrite(
            LANDING_TABLE, records.select(*LANDING_SCHEMA.names).to(LANDING_SCHEMA)
        )


def _replay(warehouse: Warehouse, args: Arguments) -> int:
    """Load the exports of an archive again, each in the mode that it was loaded in."""
    return _report_load_results(
        list(
            Archive.of(warehouse.spark, args.data).replay(warehouse, args.mode).values()
        )
    )


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the landing table by the sound lines of an archive, and quarantine the others."""
    result = backfill(warehouse, Archive.of(warehouse.spark, args.data))
    print(
        f"{result.loaded} loaded, {result.superseded} superseded, {result.quarantined} quarantined"
    )


def _build(warehouse: Warehouse, args: Arguments) -> int:
    """Build the staging view and the marts from the landing table, and check them."""
    job = build_gated if args.gated else build
    report = job(
        warehouse,
        _get_selected_models(args),
        args.resume,
        _load_custom_checks(warehouse, args),
    )
    return _report_check_results(warehouse, report, args.examples)


def _check(warehouse: Warehouse, args: Arguments) -> int:
    """Run the data checks on the stored models."""
    report = check_models(
        warehouse, _get_selected_models(args), _load_custom_checks(warehouse, args)
    )
    return _report_check_results(warehouse, report, args.examples)


def _run(warehouse: Warehouse, args: Arguments) -> int:
    """Create, load and build in one go. The build goes ahead with whatever could be loaded."""
    return max(_load(warehouse, args), _build(warehouse, args))


def _merge(warehouse: Warehouse, args: Arguments) -> None:
    """Merge new and corrected records into the landing table."""
    print(
        f"{merge_feed(warehouse, _read_feed(warehouse, args)).count} records added or replaced"
    )


def _refresh(warehouse: Warehouse, args: Arguments) -> int:
    """Merge new and corrected records, bring all marts up to date, and reconcile them."""
    report = refresh(warehouse, _read_feed(warehouse, args))
    print(
        f"{report.changed_records} records added or replaced, in {len(report.touched_months)} months"
    )
    for rollup, difference in report.differences.items():
        print(
            f"FAILED {rollup} differs from the atomic fact by {difference:+d} incidents"
        )
    return FAILED if report.differences else OK


def _history(warehouse: Warehouse, args: Arguments) -> None:
    """Add new and corrected records to the table record_history, which keeps every version. Run it before a merge."""
    merge_into_history(warehouse, _read_feed(warehouse, args))


def _changes(warehouse: Warehouse, args: Arguments) -> None:
    """Compare two snapshots of the landing table, and keep the differences as the table reload_changes."""
    old, new = (
        warehouse.spark.read.schema(LANDING_SCHEMA).parquet(path)
        for path in args.snapshots
    )
    _write_or_show(write_snapshot_diff(warehouse, old, new), args)


def _relabel(warehouse: Warehouse, args: Arguments) -> None:
    """Bring the offence and category dimensions in line with the landing table, and list the changes."""
    _write_or_show(
        relabel(warehouse, warehouse.read(STAGING_TABLE)).where(
            "change_kind <> 'unchanged'"
        ),
        args,
    )


def _compact_keys(warehouse: Warehouse, args: Arguments) -> None:
    """Turn every hexadecimal hash key into 16 bytes, in all marts at once."""
    print(f"{len(compact_keys(warehouse))} marts rewritten")


def _sketch(warehouse: Warehouse, args: Arguments) -> None:
    """Store the sketches from which the report approx_distinct_blocks answers."""
    write_block_sketches(StoredStarSchema(warehouse), warehouse)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Keep tables current from a folder in which CSV exports, or Parquet files of the feed, arrive."""
    if args.job == "exports":
        query = exports.watch_exports(warehouse, args.folder, args.every)
    else:
        query = FEED_STREAMS[args.job](
            warehouse, read_feed_stream(warehouse.spark, args.folder), args.every
        )
    query.awaitTermination()


def _extract(warehouse: Warehouse, args: Arguments) -> None:
    """Write all incidents with their labels as yearly folders for a BI tool, and print where they are."""
    print(
        write_extract(
            StoredStarSchema(warehouse), TableStore(warehouse.spark, args.target)
        )
    )


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Replace marts in the database that the settings spark.blotter.jdbc.url, .user and .password name."""
    selected = [model for model in _get_selected_models(args) if model in MARTS]
    publish(warehouse, _get_database(warehouse), args.marts_namespace, selected)


def _ask(warehouse: Warehouse, args: Arguments) -> None:
    """Give measures by dimension attributes, from the smallest fact that has the right answer."""
    choices = {
        name: [value or None for value in values.split("|")]
        for name, values in args.where
    }
    where = {
        name: values if len(values) > 1 else values[0]
        for name, values in choices.items()
    }
    answer = aggregate(
        StoredStarSchema(warehouse), args.measures, args.by, where, args.coded_only
    )
    _write_or_show(answer.orderBy(*args.by) if args.by else answer, args)


def _report(warehouse: Warehouse, args: Arguments) -> None:
    """Run one of the standing reports."""
    _write_or_show(REPORTS[args.name](Inputs(warehouse, args.data)), args)


def _dictionary(warehouse: Warehouse, args: Arguments) -> None:
    """List the catalog's descriptions of the models and columns, with their inputs, checks and rows."""
    _write_or_show(data_dictionary(warehouse).orderBy("model", "column_name"), args)


def _sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run Spark SQL on the tables under their catalog names, such as dw_marts.fct_crimes."""
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _status(warehouse: Warehouse, args: Arguments) -> None:
    """List each model as current, stale or missing, and the folders that no table uses any more."""
    for model in MODELS:
        state = (
            "current"
            if is_current(warehouse, model)
            else "stale" if model in warehouse.tables else "missing"
        )
        print(state, model)
    for folder in warehouse.unused_folders():
        print("unused", folder)


def _get_selected_models(args: Arguments) -> list[str]:
    excluded = select_models(args.exclude)
    return [model for model in select_models(args.select) if model not in excluded]


def _read_feed(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.spark.read.schema(FEED_SCHEMA).parquet(args.feed)


def _load_custom_checks(warehouse: Warehouse, args: Arguments) -> list[OwnCheck]:
    outside = read_all_tables(warehouse.spark, args.data) if args.data else {}
    texts = [
        HadoopFileSystem(warehouse.spark, path).read_text(path) for path in args.checks
    ]
    return [check for text in texts for check in parse_checks(text, outside)]


def _get_database(warehouse: Warehouse) -> Database:
    database = Database.from_settings(warehouse.spark)
    if database is None:
        raise LookupError(f"set {SETTINGS_PREFIX}url to the database")
    return database


def _report_load_results(results: Sequence[LoadResult]) -> int:
    refused = [result for result in results if result.status is not Status.LOADED]
    for result in refused:
        print(f"REFUSED {result}")
    return FAILED if refused else OK


def _report_check_results(
    warehouse: Warehouse, report: BuildReport, examples: int
) -> int:
    for skipped in [*report.skipped, *report.skipped_checks]:
        print(f"SKIPPED {skipped}")
    for check, count in report.failures.items():
        print(f"FAILED {check}: {count}")
        if examples:
            violations(warehouse, check).show(examples, truncate=False)
    return FAILED if report.failures else OK


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.options(header=True, escape='"').save(
            args.output, format=args.format
        )
    else:
        rows.show(args.show, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, is_assignment, value = text.partition("=")
    if not is_assignment:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument(
        "--root",
        required=True,
        help="the warehouse's folder, on any file system that Spark reads",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    for layer, namespace in vars(DEFAULT_NAMESPACES).items():
        parser.add_argument(
            f"--{layer}-namespace",
            default=namespace,
            metavar="NAME",
            help="default: %(default)s",
        )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_options in option_groups:
            add_options(options)
        return options

    add(_create)
    add(_load, _load_options)
    add(_import, _import_options)
    add(_replay, _archive_option).add_argument(
        "--mode", type=Mode, choices=list(Mode), help="load all in this mode"
    )
    add(_backfill, _archive_option)
    add(_build, _selection_options, _build_options, _check_options)
    add(_check, _selection_options, _check_options)
    add(_run, _load_options, _selection_options, _build_options, _check_options)
    add(_merge, _feed_option)
    add(_refresh, _feed_option)
    add(_history, _feed_option)
    add(_changes, _output_options).add_argument(
        "snapshots", nargs=2, metavar="PARQUET", help="the old and the new one"
    )
    add(_relabel, _output_options)
    add(_compact_keys)
    add(_sketch)
    add(_stream, _stream_options)
    add(_extract).add_argument(
        "target", help="the folder in which flat_extract is published"
    )
    add(_publish, _selection_options)
    add(_ask, _question_options, _output_options)
    add(_report, _report_options, _output_options)
    add(_dictionary, _output_options)
    add(_sql, _output_options).add_argument("statement")
    add(_status)
    return parser


def _load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "exports",
        nargs="+",
        metavar="EXPORT",
        help="a CSV file, or a folder with the parts of one",
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--mode", type=Mode, choices=list(Mode), help="default: replace")
    mode.add_argument(
        "--clean",
        help="the mode as a yes-or-no setting: false, 0 and no append, all else replaces",
    )


def _import_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--parquet",
        metavar="PATH",
        help="files that are read where they lie and never changed",
    )
    source.add_argument(
        "--database-schema",
        metavar="NAME",
        help="the schema with the table crimes; see publish",
    )


def _archive_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data", help="the folder with export_files.parquet and export_lines.parquet"
    )


def _feed_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "feed", help="Parquet data with update_id, sent_at and the landing columns"
    )


def _selection_options(parser: argparse.ArgumentParser) -> None:
    models = {"nargs": "+", "metavar": "MODEL"}
    parser.add_argument(
        "--select",
        default=MODELS,
        help="+MODEL adds what it reads, MODEL+ what reads it",
        **models,
    )
    parser.add_argument(
        "--exclude",
        default=(),
        help="models to leave out, written the same way",
        **models,
    )


def _build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--gated",
        action="store_true",
        help="build nothing on a model that fails a check",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="write only the models that are missing or stale",
    )


def _check_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--examples",
        type=int,
        default=0,
        metavar="N",
        help="show N violations of each failing check",
    )
    parser.add_argument(
        "--checks",
        nargs="+",
        default=(),
        metavar="FILE",
        help="TOML files with checks of your own",
    )
    parser.add_argument(
        "--data", help="a folder whose NAME.parquet tables those checks may read"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=["exports", *FEED_STREAMS])
    parser.add_argument("folder", help="where the files arrive")
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 hour', say",
    )


def _question_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "measures",
        nargs="+",
        choices=list(MEASURES),
        metavar="MEASURE",
        help="%(choices)s",
    )
    parser.add_argument(
        "--by",
        nargs="+",
        default=(),
        metavar="ATTRIBUTE",
        help="columns of the dimensions",
    )
    condition = "ATTRIBUTE=VALUE, or =A|B|C; an empty value is null"
    parser.add_argument(
        "--where", type=_assignment, action="append", default=[], help=condition
    )
    parser.add_argument(
        "--coded-only",
        action="store_true",
        help="leave out incidents without an offence code",
    )


def _report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=list(REPORTS), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data",
        help="a data folder with crime_classes, area_population or crime_updates",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="default: parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="without --output, print the first N rows",
    )
