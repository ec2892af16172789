"""Delete mail that is past its retention date from an archive and its search index.

All tables are updated in one atomic commit, so an interrupted job leaves the archive unchanged. Mailboxes and
watermarks are retained. The ``expired`` table stores tombstones that prevent deleted emails from being reingested.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from mailcellar.functions.records import has_keyword
from mailcellar.jobs import archive as tables
from mailcellar.jobs.compaction import ALL_TABLES
from mailcellar.operators.partitioning import KeySample
from mailcellar.operators.scans import prefilter_if_large
from mailcellar.operators.skew import lookup_join
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.documents import EVERY
from mailcellar.search.index import (
    FIELD_STATS,
    POSTINGS,
    STORED_DOCUMENTS,
    count_fields,
)
from mailcellar.sources.scratch import materialize
from mailcellar.sources.store import Store, Table

HOLD_KEYWORD = "$flagged"

_EMAIL_LEVEL_TABLES = (
    tables.EMAILS,
    tables.MISSING_BLOBS,
    tables.PASSED_OVER,
    tables.REJECTED_RECORDS,
    STORED_DOCUMENTS,
    POSTINGS,
)


def outcome(cutoff: datetime, hold_keyword: str = HOLD_KEYWORD) -> Column:
    """Classify an email as ``expired``, ``held`` (old, but has the hold keyword) or ``kept``. Undated mail is kept."""
    is_old = col("received_at") < cutoff
    return (
        when(is_old & has_keyword(hold_keyword), "held")
        .when(is_old, "expired")
        .otherwise("kept")
    )


def expire(
    spark: SparkSession,
    folder: str,
    cutoff: datetime,
    into: str | None = None,
    hold_keyword: str = HOLD_KEYWORD,
) -> Store:
    """Delete expired emails, their index entries and any of their blobs that no remaining email references.

    Only affected batches are rewritten. Their old folders, including the deleted data, remain available to active
    readers until the paths in ``Store.unused_batches`` are removed. If ``into`` is set, the archive is left unchanged
    and the result is written to that new folder, so none of its files ever contain the deleted mail.
    """
    archive = Store.existing(spark, folder)
    target = archive if into is None else archive.successor(into)
    emails = archive.read(tables.EMAILS)
    is_expired = outcome(cutoff, hold_keyword) == "expired"
    expired = materialize(
        emails.filter(is_expired).select(
            *EMAIL_KEY, "blob_id", lit(cutoff).alias("expired_before")
        )
    )
    if into is None and expired.isEmpty():
        return archive
    referenced_blobs = (
        prefilter_if_large(emails.filter(~is_expired), expired, BLOB_KEY)
        .select(*BLOB_KEY)
        .distinct()
    )
    orphaned_blobs = materialize(
        expired.select(*BLOB_KEY)
        .distinct()
        .join(referenced_blobs, BLOB_KEY, "left_anti")
    )

    delete_keys = {
        **dict.fromkeys(_EMAIL_LEVEL_TABLES, expired.select(*EMAIL_KEY)),
        tables.BLOBS: orphaned_blobs,
    }
    tables_to_copy = (
        []
        if into is None
        else [table for table in ALL_TABLES if table not in (*delete_keys, FIELD_STATS)]
    )
    run_concurrently(
        spark,
        *(
            partial(_delete_rows, archive, target, table, keys)
            for table, keys in delete_keys.items()
        ),
        *(
            partial(target.append, table, archive.read(table))
            for table in tables_to_copy
            if archive.batches(table)
        ),
    )
    run_concurrently(
        spark,
        lambda: target.replace(FIELD_STATS, count_fields(target.read(POSTINGS))),
        lambda: target.append(
            tables.EXPIRED,
            tables.with_run_no(target, tables.EXPIRED.in_ranges(expired)),
        ),
    )
    target.commit()
    return target


def _delete_rows(
    archive: Store, target: Store, table: Table, unwanted: DataFrame
) -> None:
    batches = archive.batches(table)
    key_cols = unwanted.columns
    if batches and target is archive:
        batches = _find_affected_batches(
            _select_one_row_per_key(table, archive.read(table)), unwanted, batches
        )
    if batches:
        df = archive.scan(table, batches)
        ranges = KeySample.of(_select_one_row_per_key(table, df), key_cols).ranges(
            key_cols
        )
        target.exchange(table, batches, ranges.without(df, unwanted))


def _find_affected_batches(
    df: DataFrame, unwanted: DataFrame, batches: Sequence[str]
) -> list[str]:
    key_cols = unwanted.columns
    batch_keys = prefilter_if_large(
        df.selectExpr(*key_cols, "split_part(_metadata.file_path, '/', -2) AS batch"),
        unwanted,
        key_cols,
    )
    affected = {
        row.batch
        for row in lookup_join(batch_keys, unwanted, key_cols, "left_semi")
        .select("batch")
        .distinct()
        .collect()
    }
    return [folder for folder in batches if folder.rpartition("/")[2] in affected]


def _select_one_row_per_key(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.filter(f"field = '{EVERY}' AND term = '{EVERY}'")
        if table is POSTINGS
        else df
    )
