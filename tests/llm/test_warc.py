"""WARC read, write and archive tests. All pages, URLs and corrupt files are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from mailcellar.llm.plans import archived_pages, sql_statement
from mailcellar.llm.warc import (
    RECORDS_SCHEMA,
    read_warc,
    build_response_records,
    list_warc_files,
    write_warc,
)
from mailcellar.llm.warc_archive import ContentArchive
from tests.compare import assert_rows, records, rows
from tests.llm.samples import run_sql, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(position, warc_type, http_header, payload):
    content_type = "application/http" if http_header else "text/plain"
    fields = f"warc-type:  {warc_type}\r\nWARC-Record-ID: <urn:x:{position}>\r\nX-Note: caf\xe9\r\ncontent-type: {content_type}"
    header = (
        f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(http_header + payload)}\r\n\r\n"
    )
    return "crawl.warc", position, header.encode("latin-1"), http_header, payload


HTTP_OK_HEADERS = b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
CRAWL_RECORDS = [
    record(0, "warcinfo", b"", b"software: none\r\n\r\n"),
    record(1, "resource", b"", BINARY_PAYLOAD),
    record(2, "response", HTTP_OK_HEADERS, BINARY_PAYLOAD),
    record(3, "response", b"HTTP/1.0 404 Gone\n\n", BINARY_PAYLOAD),
    record(4, "request", b"GET / HTTP/1.1\r\n\r\n", b""),
]


def serialize_records(warc_records):
    return b"".join(b"".join(row[2:]) + b"\r\n\r\n" for row in warc_records)


def gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_archived_pages_match_sql_for_edge_cases_and_skewed_payloads(spark, tmp_path):
    pages = [(n, f"http://a.example/{n}", "é" * 50) for n in range(5, 60)] + [
        (n, None, "x" * 99) for n in (60, 61)
    ]
    pages += [
        (62, "", None),
        (63, "http://b.example/ü\r\nWARC-Type: revisit", ""),
        (-4, "u", "é" * 50),
    ]
    pages += [
        (64, "u", "\r\n\r\nWARC/1.1\r\n" * 300_000),
        (65, "u", "y" * 100),
        (65, "u", "y" * 100),
        (None, "u", "z"),
    ]
    with_conflicting_columns(
        table(spark, PAGE_SCHEMA, pages), "digest", "payload"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archived_pages(spark, str(tmp_path), str(tmp_path / "it's out"))
    assert_rows(result_df, run_sql(sql_statement("archived_pages"), tmp_path, "pages"))
    assert (
        ContentArchive.open(spark, str(tmp_path / "it's out/archive")).payloads.count()
        == 6
    )
    members = [
        member
        for file in tmp_path.glob("*/warc/*.warc.gz")
        for member in gzip_members(file.read_bytes())
    ]
    assert (
        len(members) == len(pages)
        and sum("é".encode() in member for member in members) == 1
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    table(spark, PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(archived_pages(spark, str(tmp_path))) == []


def test_response_record_has_expected_warc_header(spark):
    pages_df = table(spark, PAGE_SCHEMA, [(7, "http://a.example/a b", "é")])
    (row,) = records(
        build_response_records(pages_df, datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    )
    lines = row["warc_header"].decode().split("\r\n")
    assert lines.pop(2).startswith("WARC-Record-ID: <urn:uuid:")
    assert lines == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://a.example/a%20b",
        "WARC-Page-ID: 7",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256('é'.encode()).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(row['http_header']) + 2}",
        "",
        "",
    ]


def test_external_records_round_trip_exactly_or_deduplicate_to_revisits(
    spark, tmp_path, settings
):
    (tmp_path / "crawl.warc").write_bytes(serialize_records(CRAWL_RECORDS))
    archive = ContentArchive.create(
        read_warc(list_warc_files(spark, str(tmp_path)), str(tmp_path)),
        str(tmp_path / "archive"),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(archive.records(), CRAWL_RECORDS)
    written_df = write_warc(
        archive.records().orderBy("position").coalesce(1), str(tmp_path / "out")
    )
    assert gzip.decompress(
        (tmp_path / "out" / written_df.first().file_name).read_bytes()
    ) == serialize_records(CRAWL_RECORDS)
    with pytest.raises(FileExistsError):
        write_warc(archive.records(), str(tmp_path / "out"))

    revisit_header = (
        b"WARC/1.0\r\nWARC-Record-ID: <urn:x:3>\r\nX-Note: caf\xe9\r\ncontent-type: application/http\r\n"
        b"WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"
        b"WARC-Refers-To: <urn:x:2>\r\nContent-Length: 19\r\n\r\n"
    )
    assert_rows(
        archive.records(100),
        [
            *CRAWL_RECORDS[:3],
            ("crawl.warc", 3, revisit_header, CRAWL_RECORDS[3][3], b""),
            CRAWL_RECORDS[4],
        ],
    )


def test_skewed_payload_is_restored_across_multiple_partitions(
    spark, tmp_path, settings
):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", "'<p>same</p>' AS html"
    )
    archive = ContentArchive.create(
        build_response_records(pages_df, datetime(2024, 1, 1, tzinfo=UTC)),
        f"{tmp_path}/archive",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = rows(
            archive.records()
            .groupBy(spark_partition_id(), "payload")
            .count()
            .drop("payload")
        )
    assert (
        sum(count for _, count in partition_counts) == 20_000
        and max(count for _, count in partition_counts) < 12_000
    )


def test_corrupt_or_missing_payload_raises(spark, tmp_path):
    archive = ContentArchive.create(
        table(spark, RECORDS_SCHEMA, CRAWL_RECORDS), str(tmp_path)
    )
    corrupt_df = archive.payloads.withColumn("payload", concat("payload", lit(b"!")))
    incomplete_df = archive.payloads.filter("n_records = 1")
    for payloads_df, expected_error in (
        (corrupt_df, "a damaged payload"),
        (incomplete_df, "no payload"),
    ):
        with pytest.raises(Exception, match=expected_error):
            ContentArchive(archive.headers, payloads_df).records().collect()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(serialize_records(CRAWL_RECORDS[:3])[:-20])
    )
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_warc(list_warc_files(spark, str(tmp_path)), str(tmp_path)).collect()
