"""Read CSV exports in parallel splits, with support for multiline quoted fields.

An export is either a single file or a directory of part files that form one file when concatenated in name order.

Spark's CSV reader cannot split a file in multiline mode, and it skips empty lines, which a strict load
must detect. Exports are therefore read as text lines and processed in two passes. The first summarises
each split as a few flags, which determine whether each split starts inside a quoted field. The second
assembles lines into records within each split. Only records that cross a split boundary are shuffled.
"""

import codecs
import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.csv import (
    count_fields,
    ends_in_quotes,
    ends_record,
    is_single_record,
)
from blotter.operators.lookup import Lookup
from blotter.sources.csv_splits import JOINED_SCHEMA, SplitContext, join_lines
from blotter.sources.files import MAX_FILE_AGE_OPTIONS, HadoopFileSystem
from blotter.sources.tables import create_literal_df

LINE_SCHEMA = "value string"

# File extensions that Hadoop maps to a compression codec.
_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst", ".zstd")
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_FILE_PATH_COLUMN = "_metadata.file_path"


def export_name(spark: SparkSession, path: str) -> str:
    """Return the URI that identifies this export in the ``export`` column."""
    return HadoopFileSystem(spark, path).uri(path)


def read_lines(spark: SparkSession, export_paths: Sequence[str]) -> DataFrame:
    """Read the given exports as text lines, for use with ``assemble_records``."""
    paths_by_name = {export_name(spark, path): path for path in export_paths}
    lines_df = (
        spark.read.schema(LINE_SCHEMA)
        .options(**_READ_OPTIONS)
        .text(list(paths_by_name.values()))
    )
    return _with_file_metadata(
        lines_df, is_part=~F.col(_FILE_PATH_COLUMN).isin(*paths_by_name)
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of exports moved into a directory. Each micro-batch reads all new exports in full."""
    lines_df = (
        spark.readStream.schema(LINE_SCHEMA)
        .options(**_READ_OPTIONS, **MAX_FILE_AGE_OPTIONS)
        .text(input_dir)
    )
    return _with_file_metadata(
        lines_df, is_part=_parent_folder() != export_name(spark, input_dir)
    )


def resolve_export_names(
    spark: SparkSession, input_dir: str, uris: Collection[str]
) -> set[str]:
    """Map file URIs to the export names that ``stream_lines`` assigns when reading ``input_dir``."""
    fs = HadoopFileSystem(spark, input_dir)
    input_dir_uri = export_name(spark, input_dir)
    file_uris = [fs.uri(fs.from_uri(uri)) for uri in uris]
    return {
        uri if posixpath.dirname(uri) == input_dir_uri else posixpath.dirname(uri)
        for uri in file_uris
    }


def assemble_records(lines_df: DataFrame, fields: int | None = None) -> DataFrame:
    """Return one row per CSV record, with columns ``export``, ``is_header``, ``text``, ``is_whole`` and ``is_utf8``.

    A record may span any number of lines. ``is_whole`` is false if a quote is never properly closed; if the export
    ends mid-record, ``text`` holds only the record's first line. If ``fields`` is set, a data record that spans
    multiple splits may be truncated after that many fields, so the excess text is never collected in one task.
    """
    lines_df = _with_fixed_splits(
        lines_df.withColumn("text", F.col("text").cast("binary"))
    )
    text = F.col("text").cast("string")
    has_quote = text.contains('"')
    lines_df = lines_df.withColumns(
        {
            "opens": has_quote & ends_in_quotes(text),
            "closes": has_quote & ends_record(text),
        }
    )
    lines_df = lines_df.withColumn("split", F.xxhash64("file", "start"))
    split_contexts, unclosed_splits = _resolve_split_states(
        _summarise_splits(lines_df).collect()
    )

    def join_split_lines(df: DataFrame) -> DataFrame:
        flagged_df = df.select("split", "text", "opens", "closes")
        return flagged_df.mapInArrow(
            lambda batches: join_lines(batches, split_contexts), JOINED_SCHEMA
        ).withColumn("text", text)

    is_whole = F.when(
        F.col("is_header") | text.contains("\n"), is_single_record(text)
    ).otherwise(True)
    records_df = join_split_lines(lines_df).where("begun_in IS NULL")
    records_df = records_df.select(
        "export", "is_header", "text", is_whole.alias("is_whole"), _is_utf8()
    )
    if fragment_splits := unclosed_splits.union(
        *(
            {split_id, context.inherited}
            for split_id, context in split_contexts.items()
            if context.inherited is not None
        )
    ):
        fragment_splits = Lookup(
            create_literal_df(
                lines_df.sparkSession, zip(fragment_splits), "split bigint"
            ),
            len(fragment_splits),
        )
        candidate_lines_df = (
            fragment_splits.matched(lines_df, ["split"])
            if fragment_splits.is_small
            else lines_df
        )
        fragments_df = join_split_lines(candidate_lines_df).where(
            "begun_in IS NOT NULL"
        )
        records_df = records_df.union(
            _merge_fragments(fragments_df, unclosed_splits, fields)
        )
    return records_df.withColumn(
        "text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )


def _parent_folder() -> Column:
    return F.left(
        _FILE_PATH_COLUMN,
        F.length(_FILE_PATH_COLUMN)
        - F.length(F.substring_index(_FILE_PATH_COLUMN, "/", -1))
        - 1,
    )


def _with_file_metadata(lines_df: DataFrame, is_part: Column) -> DataFrame:
    export = F.when(is_part, _parent_folder()).otherwise(F.col(_FILE_PATH_COLUMN))
    with_metadata_df = lines_df.select(
        export,
        _FILE_PATH_COLUMN,
        "_metadata.file_size",
        "_metadata.file_block_start",
        "value",
    )
    return with_metadata_df.toDF("export", "file", "file_size", "start", "text")


def _is_utf8() -> Column:
    return F.is_valid_utf8("text").alias("is_utf8")


def _with_fixed_splits(lines_df: DataFrame) -> DataFrame:
    """Rebuild the DataFrame from its RDD, so the scan is planned once and every pass sees the same splits.

    Otherwise Spark recomputes the file splits for each query, based on the current number of executors.
    """
    spark = lines_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return one small summary row per split, including its final quote state for each possible initial state."""
    line_flags = F.struct("seq", "opens", "closes")
    splits_df = (
        lines_df.withColumn("seq", F.monotonically_increasing_id())
        .groupBy("export", "file", "file_size", "start", "split")
        .agg(
            F.sum(F.octet_length("text") + 1).alias("bytes"),
            F.min(line_flags).alias("first"),
            F.sort_array(
                F.collect_list(F.when(F.col("opens") | F.col("closes"), line_flags))
            ).alias("turns"),
        )
    )

    def final_quote_state(starts_in_quotes: bool) -> Column:
        def next_quote_state(in_quotes: Column, transition: Column) -> Column:
            return F.when(in_quotes, ~transition.closes).otherwise(transition.opens)

        return F.aggregate("turns", F.lit(starts_in_quotes), next_quote_state)

    first_line = F.col("first")
    summary_columns = {
        "from_outside": final_quote_state(False),
        "from_inside": final_quote_state(True),
        "ends_first": ~first_line.opens
        | F.exists(
            "turns",
            lambda transition: transition.closes & (transition.seq > first_line.seq),
        ),
        "ends_inherited": F.exists("turns", lambda transition: transition.closes),
    }
    return splits_df.withColumns(summary_columns).drop("first", "turns")


def _resolve_split_states(
    summaries: Sequence[Row],
) -> tuple[dict[int, SplitContext], set[int]]:
    """Return each split's context, and the IDs of splits that start a record left unclosed at the end of its export."""
    bytes_read = Counter()
    for summary in summaries:
        bytes_read[summary.file] += summary.bytes

    def is_bom_stripped(summary: Row) -> bool:
        """Detect from the file size whether Spark stripped a leading byte-order mark (uncompressed files only)."""
        missing_bytes = summary.file_size - bytes_read[summary.file]
        return (
            not summary.start
            and 0 < missing_bytes <= len(codecs.BOM_UTF8)
            and not summary.file.endswith(_COMPRESSED_EXTENSIONS)
        )

    split_contexts, unclosed_splits = {}, set()
    for export, export_summaries in groupby(
        sorted(summaries), lambda summary: summary.export
    ):
        record_start_split, in_header = None, True
        for split_index, summary in enumerate(export_summaries):
            split_contexts[summary.split] = SplitContext(
                export,
                split_index,
                record_start_split,
                in_header,
                split_index > 0 and is_bom_stripped(summary),
            )
            if record_start_split is None:
                record_start_split = summary.split if summary.from_outside else None
                in_header = in_header and not summary.ends_first
            elif summary.ends_inherited:
                record_start_split = summary.split if summary.from_inside else None
                in_header = False
        unclosed_splits.add(record_start_split)
    return split_contexts, unclosed_splits - {None}


def _merge_fragments(
    fragments_df: DataFrame, unclosed_splits: Collection[int], fields: int | None
) -> DataFrame:
    """Merge fragments into records. Each fragment is validated independently, after balancing its quotes."""
    record_window = Window.partitionBy("begun_in").orderBy("place")
    text = F.col("text")
    is_unclosed = F.col("begun_in").isin(*unclosed_splits)
    quote = F.lit('"')
    is_continuation = F.row_number().over(record_window) > 1
    fragments_df = fragments_df.withColumns(
        {"is_later": is_continuation, "is_utf8": _is_utf8()}
    )
    balanced_text = F.concat_ws(
        "", F.when(F.col("is_later"), quote), text, F.when(F.col("is_open"), quote)
    )
    preceding_field_count = F.sum(count_fields(balanced_text) - 1).over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_discard = F.col("is_later") & (
        is_unclosed | ~F.col("is_header") & (preceding_field_count >= F.lit(fields))
    )
    retained_text = (
        F.when(should_discard, None)
        .when(is_unclosed, F.substring_index(text, "\n", 1))
        .otherwise(text)
    )
    return (
        fragments_df.withColumns(
            {
                "text": retained_text,
                "is_whole": ~is_unclosed & is_single_record(balanced_text),
            }
        )
        .groupBy("begun_in", "export", "is_header")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n"
            ),
            F.every("is_whole"),
            F.every("is_utf8"),
        )
        .drop("begun_in")
    )
