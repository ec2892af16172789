"""Compaction of the batches that accumulate across runs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_entries, xxhash64

from mailcellar.jobs.archive import ARCHIVE_TABLES, BLOBS, EMAILS, EXPIRED, MAILBOXES
from mailcellar.operators.partitioning import KeySample
from mailcellar.parallel import run_concurrently
from mailcellar.search.index import INDEX_TABLES, POSTINGS, STORED_DOCUMENTS
from mailcellar.sources.directory import BLOB_DIRECTORY
from mailcellar.sources.store import Store, Table

ALL_TABLES = (*ARCHIVE_TABLES, *INDEX_TABLES)

# Auto-compaction interval for streams, and the per-table limit on bytes rewritten while ingestion is blocked.
COMMITS_PER_TIDYING = 16
MAX_TIDIED_BYTES = 256 << 20

# Like the blobs, these tables are range-partitioned so that each account, and each of its terms, spans few files.
_IN_RANGES = (EMAILS, MAILBOXES, BLOB_DIRECTORY, EXPIRED, POSTINGS, STORED_DOCUMENTS)


def compact(
    spark: SparkSession,
    folder: str,
    after: int = 0,
    tables: Sequence[Table] = ALL_TABLES,
) -> Store:
    """Compact each table into a single batch, and commit once all tables have been validated.

    Pass the version of the last compaction as ``after`` to skip data that is already compacted. Old batches remain
    in storage for active readers.
    """
    store = Store.existing(spark, folder)
    _merge_batches(store, dict.fromkeys(tables, after))
    return store


def auto_compact(store: Store, tables: Sequence[Table] = ALL_TABLES) -> None:
    """Compact the latest small batches every few commits. Call this immediately after a commit.

    A running stream is its store's only writer, so no other job can compact the store.
    """
    if store.version % COMMITS_PER_TIDYING == 0:
        _merge_batches(
            store,
            {
                table: store.version_before_last(table, MAX_TIDIED_BYTES)
                for table in tables
            },
        )


def checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same row count and sum of row hashes."""
    hashable = [
        map_entries(name) if data_type.startswith("map<") else name
        for name, data_type in left.dtypes
    ]
    row_hash = xxhash64(*hashable).cast("decimal(20, 0)").alias("row_hash")
    signed = left.select(row_hash, lit(1).alias("sign")).union(
        right.select(row_hash, lit(-1))
    )
    return not any(signed.selectExpr("sum(sign)", "sum(sign * row_hash)").first())


def _merge_batches(store: Store, after: Mapping[Table, int]) -> None:
    fragmented = [
        table for table in after if len(store.batches(table, after[table])) > 1
    ]
    if fragmented:
        run_concurrently(
            store.spark,
            *(
                partial(_rewrite_table, store, table, after[table])
                for table in fragmented
            ),
        )
        store.commit()


def _rewrite_table(store: Store, table: Table, after: int) -> None:
    original = store.read(table, after)
    if not checksums_match(
        original, store.replace(table, _repartition_for_write(table, original), after)
    ):
        raise RuntimeError(
            f"the merged table {table.name} differs from its batches; nothing was switched"
        )


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Partition rows into output files. Blobs use a key sample, as Spark's own sampling would read every message."""
    if table is BLOBS:
        return KeySample.of(df, table.order).ranges(table.order).deal(df)
    return table.in_ranges(df) if table in _IN_RANGES else df
