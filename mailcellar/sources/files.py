"""List, read and write individual files under ``<folder>/<account_id>/...`` on the executors.

Spark's ``binaryFile`` source is unsuitable for mail: it holds the entire listing on the driver and skips file names
with a leading underscore, which valid ids can have. The folder must be a shared mount or a URI that PyArrow can open.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    forall,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from mailcellar.operators.scans import repartition_expensive_rows
from mailcellar.sources.file_tree import FileTree
from mailcellar.sources.hadoop import HadoopPath

_ENTRY_SCHEMA = "path string, is_file boolean, modified_us bigint, size_bytes bigint"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_READ = 64
_CONTENT_BYTES_PER_BATCH = 4 << 20
_MAX_NAME_BYTES = 255

Batches = Iterable[pa.RecordBatch]


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every account's files as ``account_id``, ``object_path``, ``modified_at`` and ``content``."""
    return with_contents(list_files(spark, folder).drop("size_bytes"), folder).filter(
        "content IS NOT NULL"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every account's files as ``account_id``, ``object_path``, ``modified_at`` and ``size_bytes``."""
    uri = to_arrow_uri(spark, folder)
    entries = spark.sql(
        "SELECT '' AS path, false AS is_file, 0L AS modified_us, 0L AS size_bytes"
    )
    # Repartition after each listing pass: account folders, then prefix folders, then files.
    for max_depth in (1, 2, None):
        entries = repartition_expensive_rows(
            _expand_folders(entries, uri, max_depth), "path"
        )
    files = entries.select(
        regexp_extract("path", r"\A/(0|-?[1-9]\d*)/", 1)
        .try_cast("bigint")
        .alias("account_id"),
        regexp_replace("path", r"\A/[^/]*", "").alias("object_path"),
        timestamp_micros("modified_us").alias("modified_at"),
        "size_bytes",
    )
    return files.filter("account_id IS NOT NULL")


def with_contents(
    files: DataFrame, folder: str, only: Column | bool = True
) -> DataFrame:
    """Add the ``content`` of the file at each row's ``account_id`` and ``object_path``, or null if it is missing.

    Files are opened only for rows matching the ``only`` condition. All other rows also get null.
    """
    uri = to_arrow_uri(files.sparkSession, folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with FileTree(uri) as tree:
            for batch in batches:
                yield from _read_content_batches(batch, tree)

    with_path = files.withColumn(
        "path", when(lit(only), expr("concat('/', account_id, object_path)"))
    )
    return with_path.mapInArrow(
        read_partition, _extend_schema(with_path, "content binary")
    ).drop("path")


def drop_existing_files(files: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose ``account_id`` and ``object_path`` point to an existing file. Rows with a null path are kept."""
    uri = to_arrow_uri(files.sparkSession, folder)

    def filter_missing(batches: Batches) -> Iterator[pa.RecordBatch]:
        with FileTree(uri) as tree:
            for batch in batches:
                is_missing = tree.map(
                    lambda path: path is None or not tree.exists(path),
                    batch["path"].to_pylist(),
                )
                yield batch.filter(pa.array(is_missing, pa.bool_()))

    with_path = files.withColumn("path", expr("concat('/', account_id, object_path)"))
    return with_path.mapInArrow(filter_missing, with_path.schema).drop("path")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<account_id>/<file_path>`` when the result is evaluated.

    Returns the remaining columns plus ``size_bytes`` and ``content_md5``, computed by reading each file back. Rows
    with a null ``file_path`` pass through. Writes are atomic, so tasks are safe to retry.
    """
    uri = to_arrow_uri(files.sparkSession, folder)

    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        def write_and_hash(
            path: str | None, content: bytes
        ) -> tuple[int | None, str | None]:
            if path is None:
                return None, None
            tree.write(path, content)
            stored = tree.read(path)
            return len(stored), hashlib.md5(stored).hexdigest()

        with FileTree(uri) as tree:
            for batch in filter(len, batches):
                sizes, hashes = zip(
                    *tree.map(
                        write_and_hash,
                        batch["path"].to_pylist(),
                        batch["content"].to_pylist(),
                    )
                )
                out = batch.drop_columns(["path", "content"]).append_column(
                    "size_bytes", pa.array(sizes, pa.int64())
                )
                yield out.append_column("content_md5", pa.array(hashes, pa.string()))

    with_path = files.withColumn(
        "path", expr("concat('/', account_id, '/', file_path)")
    )
    return with_path.mapInArrow(
        write,
        _extend_schema(files.drop("content"), "size_bytes bigint, content_md5 string"),
    )


def lay_out(objects: DataFrame, folder: str) -> None:
    """Write rows with the ``read_files`` schema as files, preserving modification times where supported."""
    uri = to_arrow_uri(objects.sparkSession, folder)

    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        with FileTree(uri) as tree:
            for batch in batches:
                paths = batch["path"].to_pylist()
                tree.map(tree.write, paths, batch["content"].to_pylist())
                tree.map(tree.backdate, paths, batch["modified_us"].to_pylist())
                yield batch.select(["path"])

    columns = (
        "concat('/', account_id, object_path) AS path",
        "content",
        "unix_micros(modified_at) AS modified_us",
    )
    objects.selectExpr(*columns).mapInArrow(write, "path string").count()


def is_valid_file_path(relative_path: Column) -> Column:
    """Check whether an object store path is also a valid file system path."""
    return forall(
        split(relative_path, "/"),
        lambda name: ~name.isin("", ".", "..")
        & ~name.contains("\0")
        & (octet_length(name) <= _MAX_NAME_BYTES),
    )


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a fully qualified URI that ``FileTree`` can open on any node."""
    return re.sub(r"\As3[an]:", "s3:", HadoopPath(spark, folder).uri())


def _read_content_batches(
    batch: pa.RecordBatch, tree: FileTree
) -> Iterator[pa.RecordBatch]:
    """Yield rows with their file contents, batched by byte size so small files don't produce many small batches."""
    paths = batch["path"].to_pylist()
    offset = 0
    contents = []
    n_bytes = 0
    for start in range(0, len(paths), _FILES_PER_READ):
        chunk = tree.map(
            lambda path: path and tree.read(path),
            paths[start : start + _FILES_PER_READ],
        )
        contents += chunk
        n_bytes += sum(map(len, filter(None, chunk)))
        if n_bytes >= _CONTENT_BYTES_PER_BATCH or offset + len(contents) == len(paths):
            yield batch.slice(offset, len(contents)).append_column(
                "content", pa.array(contents, pa.binary())
            )
            offset = offset + len(contents)
            contents = []
            n_bytes = 0


def _expand_folders(entries: DataFrame, uri: str, max_depth: int | None) -> DataFrame:
    """Replace each folder with its entries down to ``max_depth``, or with all its files if that is ``None``."""

    def expand(batches: Batches) -> Iterator[pa.RecordBatch]:
        with FileTree(uri) as tree:
            for batch in batches:
                yield batch.filter(batch["is_file"])
                folders = (
                    entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
                )
                descendants = (
                    entry
                    for folder in folders
                    for entry in tree.entries(folder, max_depth)
                )
                while chunk := list(islice(descendants, _ENTRIES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)

    return entries.mapInArrow(expand, _ENTRY_SCHEMA)


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(columns_ddl).fields])
