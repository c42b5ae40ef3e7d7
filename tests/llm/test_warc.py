import gzip
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, In, IsNotNull, Not, StringContains

from blotter.llm.queries import archived_pages
from blotter.llm.warc import archive_pages, read_pages, read_warc
from blotter.llm.warc_records import encode_gzip_record
from blotter.llm.warc_source import WarcReader, WarcWriter
from tests.llm.corpus import (
    assert_query_matches_reference,
    write_data_dir,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
RANDOM_BYTES = random.Random(9).randbytes(1_500_000)
# Synthetic records as a third-party crawler might write them.
THIRD_PARTY_RECORDS = [
    (b"WARC-Type: warcinfo", b"software: test"),
    (b"warc-type: resource\r\nX-Note: one\r\n\ttwo\r\nX-Note: three", RANDOM_BYTES),
    (
        b"WARC-Type: response\r\nContent-Type: application/http",
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nWARC/1.0\r\n",
    ),
    (b"WARC-Type: metadata\r\nWARC-Target-URI: http://example.com/a", b""),
]
RECORD_TEMPLATE = b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
RECORDS = [
    RECORD_TEMPLATE % (headers, len(block), block)
    for headers, block in THIRD_PARTY_RECORDS
]
FILES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


def pages() -> pa.Table:
    # Synthetic adversarial input for the reader: one payload mimics a record boundary and one URL injects a header.
    payloads = (
        ["é" * 500] * 3
        + ["x" * 999] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n\x00", RANDOM_BYTES.hex(), RANDOM_BYTES.hex()]
    )
    rows = [
        (n * 7 % 11, f"http://example.com/{n}", html) for n, html in enumerate(payloads)
    ]
    rows += [rows[0], rows[1], (20, None, "a"), (None, "", payloads[0])]
    rows += [(21, "http://example.com/\r\nWARC-Type: revisit", "b")]
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def scan(path, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), **options})
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_round_trip_preserves_all_pages(spark, tmp_path, no_broadcasts):
    archive_dir = tmp_path / "an archive"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages()), "payload", "original"
    )
    archive_pages(pages_df, str(archive_dir), fileBytes=900)
    actual_df = read_pages(spark, str(archive_dir), partition_bytes=2000).select(
        "page_id", "payload"
    )
    expected = [
        (row["page_id"], (row["html"] or "").encode()) for row in pages().to_pylist()
    ]
    assert sorted(to_sorted_tuples(actual_df), key=repr) == sorted(expected, key=repr)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: re")
        for file in archive_dir.iterdir()
    )
    assert [
        row["payload"]
        for row in scan(archive_dir, EqualTo(("record_type",), "revisit"))
    ] == [b""] * 5


@pytest.mark.parametrize("name", FILES)
def test_reads_third_party_archives(tmp_path, name):
    (tmp_path / name).write_bytes(FILES[name])
    rows = scan(tmp_path / name, extraHeaders="X-Note")
    assert [row["payload"] for row in rows] == [
        b"software: test",
        RANDOM_BYTES,
        b"body\r\n\r\nWARC/1.0\r\n",
        b"",
    ]
    assert rows[1]["x_note"] == "one two, three"
    assert scan(
        tmp_path, Not(EqualTo(("record_type",), "resource")), extraHeaders="X-Note"
    ) == [rows[0], *rows[2:]]
    assert [row["payload"] for row in scan(tmp_path, payloads="false")] == [None] * 4


@pytest.mark.parametrize("payloads", ["true", "false"])
@pytest.mark.parametrize("name", FILES)
def test_truncated_archive_raises(tmp_path, name, payloads):
    (tmp_path / name).write_bytes(FILES[name][:100_000])
    with pytest.raises(ValueError, match=f"{name}.*cut short"):
        scan(tmp_path, payloads=payloads)


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    skipped_record, matching_record = (
        encode_gzip_record([("WARC-Type", record_type)], RANDOM_BYTES, 1)
        for record_type in ("resource", "response")
    )
    # The first record is corrupted on purpose.
    (tmp_path / "a.warc.gz").write_bytes(
        skipped_record[:9000] + bytes(len(skipped_record) - 9000) + matching_record
    )
    (row,) = scan(tmp_path, EqualTo(("record_type",), "response"))
    assert zlib.crc32(row["payload"]) == zlib.crc32(RANDOM_BYTES)
    with pytest.raises(ValueError, match="damaged"):
        scan(tmp_path)


def test_pushed_filters_follow_sql_null_semantics(tmp_path):
    (tmp_path / "a.warc").write_bytes(FILES["plain.warc"])
    assert len(scan(tmp_path, Not(StringContains(("target_uri",), "other")))) == 1
    assert not scan(tmp_path, Not(In(("record_type",), ("warcinfo", None))))
    assert list(WarcReader({"path": ""}).pushFilters([IsNotNull(("payload",))])) == [
        IsNotNull(("payload",))
    ]


def test_header_predicates_are_pushed_down(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(FILES["plain.warc"])
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        "record_type IN ('resource', 'response') AND content_length < 99",
    )
    filtered_df.explain()
    assert "Filter " not in capsys.readouterr().out
    assert to_sorted_tuples(filtered_df.select("record_type", "http_head")) == [
        ("response", b"HTTP/1.1 200 OK\r\n\r\n")
    ]


def test_filters_do_not_leak_between_queries_on_same_source(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(FILES["plain.warc"])
    records_df = read_warc(spark, str(tmp_path))
    responses_df = records_df.where("record_type = 'response'")
    small_df = records_df.where("content_length < 99")
    assert [
        responses_df.count(),
        responses_df.union(small_df).count(),
        records_df.count(),
    ] == [1, 4, 4]


def test_only_committed_files_are_visible_and_small_files_share_a_partition(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "fileBytes": "1"})
    batch = pa.record_batch(
        {"record_type": ["resource"] * 4, "payload": [RANDOM_BYTES[:1000]] * 4}
    )
    _ = writer.write(iter([batch]))
    retry_commit_message = writer.write(iter([batch]))
    assert not scan(tmp_path)
    writer.commit([retry_commit_message])
    assert len(scan(tmp_path)) == 4
    partitions = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "2500"}
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_query_matches_reference(spark, archived_pages, sample_dir, "pages")


@pytest.mark.parametrize(
    "table", [pages(), PAGE_SCHEMA.empty_table()], ids=["odd", "empty"]
)
def test_query_matches_reference_on_synthetic_tables(spark, tmp_path, table):
    assert_query_matches_reference(
        spark, archived_pages, write_data_dir(tmp_path, pages=table), "pages"
    )
