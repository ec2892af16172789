"""Build, read and write WARC records (ISO 28500) as DataFrame rows.

Each record is a row of ``RECORDS_SCHEMA``, ordered by ``source`` and ``position``. It is serialized as
``warc_header``, ``http_header`` and ``payload``, followed by two CRLFs. Each header includes its terminating blank
line. Files are read and written on executors, so the folder must be a shared mount or a URI that PyArrow can open.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailcellar.llm.columns import iter_slices
from mailcellar.operators.scans import repartition_expensive_rows
from mailcellar.sources.file_tree import FileTree
from mailcellar.sources.files import to_arrow_uri
from mailcellar.sources.hadoop import HadoopPath
from mailcellar.sources.scratch import save

RECORDS_SCHEMA = "source string, position bigint, warc_header binary, http_header binary, payload binary"
MANIFEST_SCHEMA = "file_name string, n_records bigint, size_bytes bigint"

_RECORD_END = b"\r\n\r\n"
_HTML_RESPONSE_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/%s/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, including duplicates.

    The payload is the full HTML in UTF-8, or empty if null. The id populates ``position`` and the ``WARC-Page-ID``
    field, which is omitted for a null id. A null or empty URL becomes ``about:blank``, and whitespace in a URL is
    percent-encoded so that it cannot terminate a header field. Other columns are ignored.
    """
    target_uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for char in " \t\r\n":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    typed_df = pages.select(
        col("page_id").cast("bigint").alias("position"),
        target_uri.alias("uri"),
        payload.alias("payload"),
    )
    http_header = concat(
        lit(_HTML_RESPONSE_PREFIX),
        octet_length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    responses_df = typed_df.withColumn("http_header", http_header.cast("binary"))
    record_hash = md5(
        concat_ws(
            " ", "position", "uri", xxhash64("payload"), lit(captured_at.isoformat())
        )
    )
    lines = _format_header_lines(
        {
            "WARC-Type": lit("response"),
            "WARC-Record-ID": regexp_replace(
                record_hash,
                "(.{8})(.{4}).(...).(...)(.+)",
                "<urn:uuid:$1-$2-3$3-8$4-$5>",
            ),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": col("uri"),
            "WARC-Page-ID": col("position"),
            "WARC-Payload-Digest": concat(lit("sha256:"), sha2("payload", 256)),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length("http_header") + octet_length("payload"),
        }
    )
    header = concat(lit("WARC/1.1\r\n"), lines, lit("\r\n")).cast("binary")
    return responses_df.select(
        lit("").alias("source"),
        "position",
        header.alias("warc_header"),
        "http_header",
        "payload",
    )


def get_header_field(
    header: Column | str, name: str, charset: str = "ISO-8859-1"
) -> Column:
    """Return a header field's value, or null if it is missing or empty. The default charset preserves every byte."""
    value = regexp_extract(
        decode(header, charset), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def build_revisit_header(
    header: Column, http_header: Column, original_header: Column
) -> Column:
    """Rewrite a response header for a revisit record that keeps its HTTP header and references the original payload."""
    text = decode(header, "ISO-8859-1")
    base_header = regexp_replace(
        text,
        r"(?i)(?<=\n)((WARC-Type|WARC-Block-Digest|Content-Length):[^\n]*\n|\r?\n\z)",
        "",
    )
    lines = _format_header_lines(
        {
            "WARC-Type": lit("revisit"),
            "WARC-Profile": format_string(
                _REVISIT_PROFILE, regexp_extract(text, r"\AWARC/([\d.]+)", 1)
            ),
            "WARC-Refers-To": get_header_field(original_header, "WARC-Record-ID"),
            "WARC-Refers-To-Target-URI": get_header_field(
                original_header, "WARC-Target-URI"
            ),
            "WARC-Refers-To-Date": get_header_field(original_header, "WARC-Date"),
            "Content-Length": octet_length(http_header),
        }
    )
    return encode(concat(base_header, lines, lit("\r\n")), "ISO-8859-1")


def write_warc(records: DataFrame, folder: str, gzip_level: int = 4) -> DataFrame:
    """Write one ``.warc.gz`` file per partition to a new folder, compressing each record separately.

    Returns a manifest (``MANIFEST_SCHEMA``), which is saved alongside the files once all are complete. A retried task
    overwrites its own file. Nulls are written as empty bytes, and empty partitions produce no file. Raises
    ``FileExistsError`` if the folder is not empty.
    """
    spark = records.sparkSession
    if HadoopPath(spark, folder).child_names():
        raise FileExistsError(f"{folder} is not empty")
    uri = to_arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (
            content
            for batch in batches
            for chunk in iter_slices(batch["content"])
            for content in chunk.to_pylist()
        )
        if (first := next(contents, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        size_bytes = 0
        with FileTree(uri) as tree, tree.create(f"/{file_name}") as stream:
            for content in chain([first], contents):
                size_bytes += stream.write(
                    zlib.compress(content, gzip_level, _GZIP_WINDOW)
                )
                n_records += 1
        yield pa.record_batch([[file_name], [n_records], [size_bytes]], schema=schema)

    parts = (
        coalesce(name, lit(b"")) for name in ("warc_header", "http_header", "payload")
    )
    serialized_df = records.select(concat(*parts, lit(_RECORD_END)).alias("content"))
    return save(
        serialized_df.mapInArrow(write_partition, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of each ``.warc`` and ``.warc.gz`` file directly in a folder, without opening any."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return listing.select(substring_index("path", "/", -1).alias("file_name"))


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_name`` under a folder into rows of ``RECORDS_SCHEMA``.

    ``source`` is the file name and ``position`` is the record's 0-based index in that file. Files are streamed, so
    they can be any size. A truncated or malformed file fails the job with an error that names the file.
    """
    uri = to_arrow_uri(files.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        with FileTree(uri) as tree:
            for file_name in (
                file_name
                for batch in batches
                for file_name in batch["file_name"].to_pylist()
            ):
                for position, parts in enumerate(_iter_file_records(tree, file_name)):
                    rows.append((file_name, position, *parts))
                    n_bytes += sum(map(len, parts))
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return repartition_expensive_rows(files.select("file_name").dropna()).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _format_header_lines(values: dict[str, Column]) -> Column:
    """Format fields as header lines, skipping null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"), lit("\r\n"))
        for name, value in values.items()
    )
    return concat_ws("", *lines)


def _iter_file_records(
    tree: FileTree, name: str
) -> Iterator[tuple[bytes, bytes, bytes]]:
    with tree.open(f"/{name}") as file:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file, mode="rb") if name.endswith(".gz") else file,
            1 << 20,
        )
        try:
            for line in stream:
                if line.strip():
                    yield _read_record(line, stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{name} is damaged: {error}") from error


def _read_record(
    first_line: bytes, stream: io.BufferedReader
) -> tuple[bytes, bytes, bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {first_line[:20]!r}")
    lines = [first_line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    if not length_match or len(block := stream.read(int(length_match[1]))) < int(
        length_match[1]
    ):
        raise ValueError("a record is cut off or has no length")
    blank_line = (
        _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
    )
    payload_start = blank_line.end() if blank_line else 0
    return header, block[:payload_start], block[payload_start:]
