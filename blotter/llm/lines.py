"""Line-level deduplication across documents, backed by an LSM-style index of sorted runs.

The index is a set of Parquet tables of 128-bit line hashes, each bucketed and sorted by hash. A new batch is checked
against them with sort-merge anti joins, which shuffle only the batch, and its new keys are written as a level-0 run.
A full level is compacted into a single run in the next level, so the number of runs grows only logarithmically.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.frames import PassthroughColumns
from blotter.llm.text import map_text, iter_slices
from blotter.sources.files import HadoopFileSystem
from blotter.sources.scratch import create_scratch_dir, spill

MIN_LENGTH = 10
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


def deduplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = 4
) -> DataFrame:
    """Remove from ``text`` every line whose key also appears in a document with a smaller ``doc_id``.

    Lines are split on line feeds. A line's key is the line with surrounding whitespace stripped and A-Z lowercased;
    keys shorter than ``min_length`` code points are never deduplicated. The first document containing a key keeps
    every occurrence of it. The corpus is added to a new ``LineIndex`` in ``batches`` ID ranges; the number of batches
    does not affect the result. Returns all rows with ``n_lines`` (before deduplication) and ``n_dropped`` added,
    overwriting any existing columns with those names.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id`` are treated as
    one document. Rows with a null ``doc_id`` are not indexed and keep all their lines. Empty input gives empty output.
    """
    index = LineIndex(
        docs.sparkSession, create_scratch_dir(docs.sparkSession), min_length
    )
    keys = spill(_extract_line_keys(docs, min_length))
    quantiles = [n / batches for n in range(1, batches + 1)]
    boundaries = sorted(
        set((docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or [0])[:-1])
    )
    lower = [F.lit(True), *[F.col("doc_id") > boundary for boundary in boundaries]]
    upper = [*[F.col("doc_id") <= boundary for boundary in boundaries], F.lit(True)]
    new_keys = [
        index.admit(keys.where(low & high), batch)
        for batch, (low, high) in enumerate(zip(lower, upper))
    ]
    return _keep_first_occurrences(docs, reduce(DataFrame.union, new_keys), min_length)


def drop_duplicate_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Apply ``deduplicate_lines`` and return only the original columns of ``docs``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(deduplicate_lines(passthrough.rows, min_length))


class LineIndex:
    """A persistent index of the line keys seen so far, stored in ``folder``. Supports only one writer at a time.

    Each level holds fewer than ``fanout`` runs. A new index uses the session's shuffle partition count as its bucket
    count; an existing index keeps its bucket count and ``min_length``. Runs are not deleted after compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("the fanout must be at least 2")
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._fanout = fanout
        self._folder = self._files.qualified(folder)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "batch": -1,
            "buckets": num_buckets,
            "min_length": min_length,
            "levels": [],
        }
        if latest_commit := self._files.last_matching(f"{self._folder}/batch-*.json"):
            self._state = json.loads(self._files.read_text(latest_commit))

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level."""
        return self._state["levels"]

    def add(self, docs: DataFrame, batch: int) -> DataFrame:
        """Apply the ``deduplicate_lines`` rules and also drop lines seen in earlier batches, regardless of ID."""
        min_length = self._state["min_length"]
        return _keep_first_occurrences(
            docs, self.admit(_extract_line_keys(docs, min_length), batch), min_length
        )

    def admit(self, keys: DataFrame, batch: int) -> DataFrame:
        """Commit a batch of (``key``, ``doc_id``) rows and return its new keys, each with its minimum ``doc_id``.

        Batch numbers must increase. Commits are idempotent: replaying a batch number returns the same keys and leaves
        the index unchanged, so a restarted job or stream can safely retry its last batch.
        """
        commit_path = f"{self._folder}/batch-{batch:012d}.json"
        if self._files.exists(commit_path):
            return self._read(json.loads(self._files.read_text(commit_path))["added"])
        if batch <= self._state["batch"]:
            raise ValueError(f"batch {batch} comes before batch {self._state['batch']}")
        new_run = self._write(self.unseen(keys))
        state = self._state | {
            "batch": batch,
            "added": new_run,
            "levels": self._compacted(self.levels, new_run),
        }
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(state))
        self._files.rename(temp_path, commit_path)
        self._state = state
        return self._read(new_run)

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return the keys that are not yet in the index, each with its minimum ``doc_id``."""
        new_keys = (
            keys.groupBy("key")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self._state["buckets"], "key")
        )
        for level in reversed(self.levels):
            for run in level:
                new_keys = new_keys.join(
                    self._read(run).select("key").hint("merge"), "key", "left_anti"
                )
        return new_keys

    def _compacted(self, levels: Sequence[list[str]], run: str) -> list[list[str]]:
        """Return ``levels`` with ``run`` added to the first level, recursively compacting any level that fills up."""
        runs = [*(levels[0] if levels else []), run]
        if len(runs) < self._fanout:
            return [runs, *levels[1:]]
        merged = self._spark.read.schema("key binary, doc_id long").parquet(
            *[f"{self._folder}/{run}" for run in runs]
        )
        return [
            [],
            *self._compacted(
                levels[1:],
                self._write(merged.repartition(self._state["buckets"], "key")),
            ),
        ]

    def _write(self, keys: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._table_name() as name:
            writer = keys.write.bucketBy(self._state["buckets"], "key").sortBy("key")
            writer.saveAsTable(name, format="parquet", path=f"{self._folder}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (key binary, doc_id bigint) USING parquet CLUSTERED BY (key) SORTED BY (key)"
                f" INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog, so runs are briefly registered as external tables.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _key(line: bytes, min_length: int) -> bytes | None:
    """Hash the normalised line, or return None if it is too short. Bytes ``strip`` and ``lower`` are ASCII-only."""
    normalised = line.strip().lower()
    if (
        len(normalised) < 4 * min_length
        and len(normalised.decode(errors="replace")) < min_length
    ):
        return None
    return xxhash.xxh3_128_digest(normalised)


def _extract_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one (``key``, ``doc_id``) row for each distinct line key in each document."""

    def hash_distinct_lines(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        key_sets = [
            {_key(line, min_length) for line in text.split(b"\n")} - {None}
            for text in texts
        ]
        return pa.array(key_sets, pa.list_(pa.binary()))

    keys = map_text(hash_distinct_lines, "array<binary>").alias("keys")
    doc_keys = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), keys
    )
    return doc_keys.select(F.explode("keys").alias("key"), "doc_id")


def _keep_first_occurrences(
    docs: DataFrame, first_seen: DataFrame, min_length: int
) -> DataFrame:
    """Drop each line whose key is not assigned to its document in ``first_seen``.

    The join is on ``doc_id`` rather than the line key, so very common lines do not cause skew.
    """

    def filter_lines(
        text: bytes | None, keys: list[bytes] | None, keep_all: bool
    ) -> tuple:
        lines = (text or b"").split(b"\n")
        allowed_keys = {None, *(keys or ())}
        kept_lines = [
            line for line in lines if keep_all or _key(line, min_length) in allowed_keys
        ]
        return text and b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def filter_lines_udf(
        texts: pa.Array, keys: pa.Array, keep_all: pa.Array
    ) -> pa.Array:
        columns = (texts.cast(pa.binary()), keys, keep_all)
        chunks = (
            map(filter_lines, *[column[chunk].to_pylist() for column in columns])
            for chunk in iter_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), _DEDUP_RESULT_TYPE) for chunk in chunks]
        )

    passthrough = PassthroughColumns(docs, "doc_id", "text")
    df = passthrough.rows.join(
        first_seen.groupBy("doc_id").agg(F.collect_list("key").alias("keys")),
        "doc_id",
        "left",
    )
    df = df.withColumn(
        "kept", filter_lines_udf("text", "keys", F.col("doc_id").isNull())
    )
    count_cols = {name: F.col(f"kept.{name}") for name in ("n_lines", "n_dropped")}
    return passthrough.restore(
        df.withColumns({"text": F.col("kept.text").cast("string"), **count_cols}),
        *count_cols,
    )
