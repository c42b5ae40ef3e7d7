"""Write web pages to WARC files with payload deduplication, and read them back."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.warc_source import WarcSource
from blotter.operators.lookup import Lookup
from blotter.sources.files import HadoopFileSystem
from blotter.sources.scratch import spill

_PAGE_ID = "Page-ID"
# Constants for the WARC 1.1 format.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: str | int
) -> DataFrame:
    """Read records matching ``where`` from a WARC file or directory. See ``warc_source`` for the schema and options.

    Enables filter pushdown for Python data sources on the session, and pushes down only ``where``. Spark 4.1 stores
    the most recently pushed filters on the loaded source, so they would leak into other queries that use it. The
    ``observe`` call on the record count blocks pushdown of later filters, which makes the result safe to reuse.
    """
    _register_data_source(spark)
    records = (
        spark.read.format("warc")
        .options(**options)
        .load(HadoopFileSystem(spark, path).qualified(path))
    )
    return records.where(where).observe(
        f"warc-{uuid.uuid4().hex}", F.count("*").alias("records")
    )


def write_warc(records: DataFrame, folder: str, **options: str | int) -> None:
    """Append records with the ``read_warc`` schema to a directory of WARC files."""
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").options(**options).mode("append")
    writer.save(HadoopFileSystem(records.sparkSession, folder).qualified(folder))


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, **options: str | int
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256. The page with the largest id is written as
    a response, and its duplicates as revisit records that reference it and have no payload. Payloads are not shuffled
    as long as the set of duplicate hashes is small enough to broadcast.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null id sorts lowest. Rows
    with the same id and payload get the same record type and record id. Empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_hashes = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    profile = F.when(is_revisit, _REVISIT_PROFILE)
    records = Lookup.write(duplicate_hashes).join(pages, ["content"])
    records = records.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.expr(
            "date_format(convert_timezone('UTC', localtimestamp()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"
        ).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.lit(_HTTP_RESPONSE).alias("content_type"),
        F.create_map(
            F.lit(_PAGE_ID),
            F.col("page_id").cast("string"),
            F.lit("WARC-Profile"),
            profile,
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload"), F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder, **options)


def read_pages(
    spark: SparkSession,
    folder: str,
    partition_bytes: int = 32 << 20,
    **derived_cols: Column,
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id) and the full ``payload``.

    A revisit resolves to the payload of the response it references, or null if that response is not in the directory.
    If given, ``derived_cols`` (expressions over ``payload``) replace the payload and are computed before any join.
    """
    derived_cols = derived_cols or {"payload": F.col("payload")}

    def read_records(record_type: str, **options: str) -> DataFrame:
        predicate = F.col("record_type") == record_type
        df = read_warc(
            spark,
            folder,
            predicate,
            extraHeaders=_PAGE_ID,
            partitionBytes=partition_bytes,
            **options,
        )
        return df.withColumns(
            {"page_id": F.col("page_id").cast("long"), "url": F.col("target_uri")}
        )

    page_cols = ["page_id", "url", "record_type"]
    responses = spill(
        read_records("response").select(
            *page_cols,
            "record_id",
            *[derived_cols[name].alias(name) for name in derived_cols],
        )
    )
    revisits = spill(
        read_records("revisit", payloads="false").select(
            *page_cols, F.col("refers_to").alias("record_id")
        )
    )
    referenced_ids = Lookup.write(revisits.select("record_id").distinct())
    originals = referenced_ids.join(
        responses, ["record_id"], "left_semi", skewed=False
    ).dropDuplicates(["record_id"])
    originals = Lookup.write(
        originals.select(
            "record_id", F.col("page_id").alias("refers_to"), *derived_cols
        )
    )
    pages = originals.join(revisits, ["record_id"]).unionByName(
        responses, allowMissingColumns=True
    )
    return pages.select(*page_cols, "refers_to", *derived_cols)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload hash, so a revisit can derive its response's id without a join."""
    digest = F.md5(F.concat_ws(":", F.hex("content"), page_id_col))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
