"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory is not atomic, so every write goes to a new directory. The data becomes
visible only when a small numbered manifest, which lists the directories of every table, is renamed to its
final name. A job that fails before then leaves nothing visible to readers and nothing for a rerun to
clean up. Files are never overwritten or deleted, so a running query keeps reading the snapshot it
started with. A store supports only one writer at a time.
"""

import json
import math
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import with_defaults
from blotter.sources.files import HadoopFileSystem

# Whether dated tables are partitioned by "year" or by "month". Yearly partitions are written without a shuffle.
# Monthly partitions are rebalanced first; otherwise every task would write a tiny file to each month for which
# it holds a late record.
PERIOD_SETTING = "spark.blotter.folderPeriod"
# An update rewrites the whole file containing the old row, so this limit bounds write amplification.
MAX_FILE_ROWS = 500_000
# Used unless the session sets a codec. Snappy, Spark's default, compresses hexadecimal keys and timestamps poorly.
COMPRESSION = "zstd"
# Each task keeps one file open per partition it writes. Otherwise Spark would first sort the task's rows by partition,
# spilling more than twice the output size on a large table. Beyond this limit it falls back to sorting the rest.
MAX_OPEN_FILES = 40
# Once a partition has this many directories of similar size, they are compacted into one. This keeps both the
# directory count and the number of times compaction rewrites a row logarithmic in the table size.
MAX_LIKE_FOLDERS = 16
_SMALL_FOLDER_BYTES = 4 << 20
# Name of the column that holds each row's source file path.
FILE = "_file"

# The inclusive range of months (YYYYMM) that a directory can contain, or None if it is unpartitioned.
Period = tuple[int, int] | None


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this one opened the store."""


def _new_id() -> str:
    return uuid.uuid4().hex[:12]


def bounded_file_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with the store's compression codec and per-file row limit."""
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", COMPRESSION
    )
    return rows.write.options(maxRecordsPerFile=MAX_FILE_ROWS, compression=codec)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, its Parquet directories, and the superseded files within them."""

    schema: StructType
    folders: Mapping[str, Period] = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)
    id: str = field(default_factory=_new_id)
    replaced: frozenset[str] = frozenset()

    def during(self, months: Collection[int]) -> "Version":
        """Prune to the directories that may contain these months. They may contain other months too."""
        if not months:
            return Version(self.schema)
        return self._where(
            lambda first, last: any(first <= month <= last for month in months)
        )

    def since(self, month: int) -> "Version":
        """Prune to the directories that may contain this month or a later one."""
        return self._where(lambda first, last: last >= month)

    def plus(self, other: "Version") -> "Version":
        """Return a version with the directories of both versions."""
        return Version(
            self.schema,
            {**self.folders, **other.folders},
            replaced=self.replaced | other.replaced,
        )

    def minus(self, other: "Version") -> "Version":
        """Return this version without the directories or individual files listed in ``other``."""
        folders = self.folders.keys() - other.folders.keys()
        return replace(self, replaced=self.replaced.union(other.folders)).only(folders)

    def only(self, paths: Collection[str]) -> "Version":
        """Return this version restricted to the given directories."""
        folders = {
            path: period for path, period in self.folders.items() if path in paths
        }
        replaced = frozenset(
            file for file in self.replaced if posixpath.dirname(file) in folders
        )
        return Version(self.schema, folders, replaced=replaced)

    def to_json(self) -> dict:
        """Serialize this version to a manifest entry."""
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "replaced": sorted(self.replaced),
        }

    @classmethod
    def from_json(cls, entry: dict) -> "Version":
        """Deserialize a version from a manifest entry."""
        folders = {
            path: period and tuple(period) for path, period in entry["folders"].items()
        }
        replaced = frozenset(entry.get("replaced", ()))
        return cls(
            StructType.fromJson(entry["schema"]),
            folders,
            entry["notes"],
            entry["id"],
            replaced,
        )

    def _where(self, predicate: Callable[[int, int], bool]) -> "Version":
        return self.only(
            {
                path
                for path, period in self.folders.items()
                if not period or predicate(*period)
            }
        )


class TableStore:
    """The tables under ``root``, as of the latest commit when opened plus any commits made by this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))
        self._lock = threading.Lock()
        self._in_transaction = False
        self._listed = lru_cache(maxsize=64)(self._list)
        self._data_files, self._size = cache(self.files.data_files), cache(
            self.files.size
        )

        latest = self.files.last_matching(f"{self.root}/manifests/*.json")
        manifest = (
            json.loads(self.files.read_text(latest))
            if latest
            else {"number": 0, "tables": {}, "batches": {}}
        )
        self._number: int = manifest["number"]
        self.tables = {
            name: Version.from_json(entry) for name, entry in manifest["tables"].items()
        }
        # The ID of the last micro-batch committed by each stream.
        self.batches: dict[str, int] = manifest["batches"]

    def version(self, name: str) -> Version:
        """Return the current version of a table."""
        if name not in self.tables:
            raise LookupError(f"there is no table {name} under {self.root}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.scan(self.version(name))

    def scan(self, version: Version) -> DataFrame:
        """Read a version, committed or not. Its files are immutable, so the file listing is cached."""
        return self._listed(version.schema.json(), *self.paths(version))

    def paths(self, version: Version) -> list[str]:
        """Return the directories and files to scan for a version, or an empty placeholder directory if it has none."""
        if paths := [
            path
            for live_paths in self._contents(version).values()
            for path in live_paths
        ]:
            return paths
        self.files.make_folder(f"{self.root}/empty")
        return [f"{self.root}/empty"]

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data directory of a table."""
        return f"{self.root}/tables/{name}/{_new_id()}"

    def write(self, name: str, rows: DataFrame, month: Column | None = None) -> Version:
        """Write rows as a new version, which stays invisible until it is committed.

        If ``month`` (a non-null YYYYMM column) is given, rows are partitioned by period and can be rewritten by period.
        """
        folder = self.new_folder(name)
        schema = rows.schema.toNullable()
        if month is None:
            bounded_file_writer(rows).parquet(folder)
            return Version(schema, {folder: None})

        granularity = self.spark.conf.get(PERIOD_SETTING, "year")
        if granularity == "year":
            rows = rows.withColumn("period", F.floor(month / 100))
        elif granularity == "month":
            rows = rows.withColumn("period", month).hint("rebalance", "period")
        else:
            raise ValueError(
                f"{PERIOD_SETTING} must be year or month, not {granularity}"
            )
        with with_defaults(
            rows, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        ) as unsorted_df:
            bounded_file_writer(unsorted_df).partitionBy("period").parquet(folder)

        def parse_period(path: str) -> Period:
            key = int(path.rpartition("=")[2])
            return (key * 100, key * 100 + 12) if granularity == "year" else (key, key)

        return Version(
            schema,
            {
                path: parse_period(path)
                for path in self.files.matching(f"{folder}/period=*")
            },
        )

    def adopt(self, name: str, path: str, schema: StructType) -> Version:
        """Create a version from existing Parquet data, copying it only if it is on another file system."""
        source_fs = HadoopFileSystem(self.spark, path)
        if not source_fs.exists(path):
            raise FileNotFoundError(path)
        if source_fs.qualified("/") != self.files.qualified("/"):
            return self.write(name, self.spark.read.schema(schema).parquet(path))
        return Version(schema, {source_fs.qualified(path): None})

    def scan_with_files(self, version: Version) -> DataFrame:
        """Read a version with each row's source file path in the ``FILE`` column."""
        return self.scan(version).withColumn(FILE, F.col("_metadata.file_path"))

    def files_with(
        self, version: Version, select: Callable[[DataFrame], DataFrame]
    ) -> Version:
        """Return the files of a version that contain any row returned by ``select``."""
        return (
            self.files_of(version, select(self.scan_with_files(version)))
            if version.folders
            else version
        )

    def files_of(self, version: Version, rows: DataFrame) -> Version:
        """Return the files of a version that contain ``rows``, which must come from ``scan_with_files``."""
        matched_paths = {}
        for (uri,) in rows.select(FILE).distinct().collect():
            file = self.files.from_uri(uri)
            folder = next(
                folder
                for folder in version.folders
                if f"{file}/".startswith(f"{folder}/")
            )
            # An imported directory with subdirectories can only be replaced as a whole.
            matched_paths[file if posixpath.dirname(file) == folder else folder] = (
                version.folders[folder]
            )
        return Version(version.schema, matched_paths)

    def revise(
        self,
        name: str,
        stale: Version,
        transform: Callable[[DataFrame], DataFrame],
        month: Column,
    ) -> Version:
        """Return a new table version with the ``stale`` directories or files rewritten by ``transform``.

        All other data is retained. ``transform`` may add rows for any month. It must pass unrelated rows
        through unchanged, because it also receives the rows of directories being compacted.
        """
        retained = self.version(name).minus(stale)
        retained = retained.only(
            {folder for folder, paths in self._contents(retained).items() if paths}
        )
        to_compact = self._scattered(retained)
        return self.write(
            name, transform(self.scan(stale.plus(to_compact))), month
        ).plus(retained.minus(to_compact))

    def extended(self, name: str, added: Version) -> Version:
        """Return a new table version with unpartitioned directories appended, compacting them if needed."""
        version = self.version(name).plus(added)
        to_compact = self._scattered(
            version.only(
                {folder for folder, period in version.folders.items() if not period}
            )
        )
        return (
            version.minus(to_compact).plus(self.write(name, self.scan(to_compact)))
            if to_compact.folders
            else version
        )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.tables:
            self.commit({name: Version(schema.toNullable())})

    def overwrite(
        self, name: str, rows: DataFrame, month: Column | None = None
    ) -> None:
        """Replace the contents of a table with ``rows`` and commit."""
        self.commit({name: self.write(name, rows, month)})

    def append(self, name: str, rows: DataFrame, month: Column) -> None:
        """Append rows to a table partitioned by period and commit."""
        self.commit(
            {
                name: self.revise(
                    name, self.version(name).during(()), rows.unionByName, month
                )
            }
        )

    def commit(
        self, versions: Mapping[str, Version], batches: Mapping[str, int] | None = None
    ) -> None:
        """Atomically make these versions current."""
        with self._lock:
            state = {**self.tables, **versions}, {**self.batches, **(batches or {})}
            should_publish = not self._in_transaction and state != (
                self.tables,
                self.batches,
            )
            if should_publish:
                self._write_manifest(*state)
            self.tables, self.batches = state
        if should_publish:
            self.published(list(versions))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Combine all commits in the block into one. Until it exits, they are visible only to this instance."""
        tables = self.tables
        batches = self.batches
        is_nested = self._in_transaction
        self._in_transaction = True
        try:
            yield
            changed = {
                name: version
                for name, version in self.tables.items()
                if version != tables.get(name)
            }
            applied_batches = self.batches
        finally:
            self.tables, self.batches, self._in_transaction = tables, batches, is_nested
        self.commit(changed, applied_batches)

    def published(self, names: Collection[str]) -> None:
        """Post-commit hook, called with the names of the committed tables."""

    def unused_folders(self) -> list[str]:
        """List orphaned paths from superseded versions and failed jobs. They can be deleted when no job is running."""
        used = {path for version in self.tables.values() for path in version.folders}
        used_parents = set(map(posixpath.dirname, used))
        unused = []
        for folder in self.files.matching(f"{self.root}/tables/*/*"):
            candidates = (
                self.files.matching(f"{folder}/*=*")
                if folder in used_parents
                else [folder]
            )
            unused += [path for path in candidates if path not in used]
        replaced = {
            file for version in self.tables.values() for file in version.replaced
        }
        return unused + sorted(
            file for file in replaced if file.startswith(f"{self.root}/tables/")
        )

    def _contents(self, version: Version) -> dict[str, list[str]]:
        """Map each directory to its live files, or to itself if none of its files were replaced."""
        modified = set(map(posixpath.dirname, version.replaced))
        return {
            folder: (
                sorted(set(self._data_files(folder)) - version.replaced)
                if folder in modified
                else [folder]
            )
            for folder in version.folders
        }

    def _scattered(self, version: Version) -> Version:
        """Return the directories that are due for size-tiered compaction."""
        by_period = defaultdict(list)
        by_tier = defaultdict(list)
        for folder, period in version.folders.items():
            by_period[period].append(folder)
        for period, folders in by_period.items():
            for folder in folders if len(folders) >= MAX_LIKE_FOLDERS else ():
                by_tier[
                    period,
                    int(math.log(max(self._size(folder) / _SMALL_FOLDER_BYTES, 1), 8)),
                ].append(folder)
        return version.only(
            {
                path
                for paths in by_tier.values()
                if len(paths) >= MAX_LIKE_FOLDERS
                for path in paths
            }
        )

    def _list(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(
            *paths
        )

    def _write_manifest(
        self, tables: Mapping[str, Version], batches: Mapping[str, int]
    ) -> None:
        number = self._number + 1
        entries = {name: version.to_json() for name, version in tables.items()}
        temp_path = f"{self.root}/manifests/{_new_id()}.draft"
        self.files.write_text(
            temp_path,
            json.dumps({"number": number, "batches": batches, "tables": entries}),
        )
        try:
            self.files.rename(temp_path, f"{self.root}/manifests/{number:012d}.json")
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another job has changed {self.root}; run this one again"
            ) from exc
        self._number = number
