"""Backup jobs. Each run writes its data, then its watermarks, and commits both atomically.

A failed or interrupted run leaves the archive unchanged and is safe to retry.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from mailcellar.jobs import archive as tables
from mailcellar.jobs.intake import SourceReader
from mailcellar.jobs.sliced_emails import SlicedEmails
from mailcellar.operators.absence import MissingBlobs
from mailcellar.operators.partitioning import KeySample
from mailcellar.operators.progress import (
    OVERLAP,
    filter_behind_cursor,
    filter_from_cursor,
    compute_watermarks,
    find_skipped_emails,
)
from mailcellar.operators.scans import (
    find_new_rows,
    is_small_scan,
    should_prefilter,
    prefilter_if_large,
    prefilter_by_keys,
)
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.operators.versions import first_versions, is_accepted
from mailcellar.parallel import run_once, run_concurrently
from mailcellar.schemas import ACCOUNT_KEY, BLOB_KEY, EMAIL_KEY
from mailcellar.search.index import (
    DOCUMENT_KEYS,
    STORED_DOCUMENTS,
    IndexBatch,
    add_field_stats,
    find_unindexed_emails,
    write_batch,
)
from mailcellar.sources.landing import MailSource
from mailcellar.sources.scratch import materialize, short_lived_scratch
from mailcellar.sources.store import Store


class WrittenBatch(NamedTuple):
    """Rows written by a run to the email, blob and stored document tables, plus any postings."""

    emails: DataFrame
    blobs: DataFrame
    documents: DataFrame
    postings: DataFrame | None = None


class _EligibleRecords(NamedTuple):
    """Records that pass the cursor filter, and a superset of their already archived or expired keys."""

    records: DataFrame
    known: DataFrame


def run_backup(
    source: MailSource, folder: str, overlap: timedelta | None = OVERLAP
) -> Store:
    """Back up the source to the archive in ``folder``, creating the archive if needed.

    For each account, ingest the mail received since its watermark minus ``overlap``. Pass ``None`` to ingest all
    mail regardless of age, which suits feeds that deliver each record only once.
    """
    archive = Store(source.emails.sparkSession, folder)
    written = write_data(archive, source, overlap)
    commit_run(archive, written, source.accounts)
    return archive


def write_data(
    archive: Store, source: MailSource, overlap: timedelta | None = OVERLAP
) -> WrittenBatch:
    """Stage a run's data. It is not visible to other readers until ``commit_run``."""
    reader = SourceReader(archive, source)
    eligible, write_skipped = _split_records_by_cursor(archive, reader, overlap)

    def write_eligible() -> WrittenBatch:
        new_emails = (
            None
            if eligible is None
            else _none_if_empty(
                tables.deduplicate_and_append_emails(archive, *eligible)
            )
        )
        return _store_blobs_and_index(
            archive, new_emails, reader.blobs_for(new_emails), source.accounts
        )

    written, *_ = run_concurrently(
        archive.spark,
        write_eligible,
        write_skipped,
        *_build_independent_writes(archive, reader),
        lambda: reader.consume("mailboxes", "emails", "blobs"),
    )
    return written


def run_backup_in_slices(
    source: MailSource, folder: str, max_emails: int, overlap: timedelta = OVERLAP
) -> Store:
    """Back up oldest first, committing every ``max_emails`` emails. A restart resumes from the last commit."""
    archive = Store(source.emails.sparkSession, folder)
    for written in write_slices(archive, source, max_emails, overlap):
        commit_run(archive, written, source.accounts)
    return archive


def write_slices(
    archive: Store, source: MailSource, max_emails: int, overlap: timedelta = OVERLAP
) -> Iterator[WrittenBatch]:
    """Stage and yield one batch per slice, always at least one. Commit each batch before requesting the next."""
    if max_emails < 1:
        raise ValueError(f"a slice must hold at least one email, got {max_emails}")
    reader = SourceReader(archive, source)
    eligible, write_skipped = _split_records_by_cursor(archive, reader, overlap)
    emails = archive.scan(tables.EMAILS, [])
    if eligible is not None:
        emails = first_versions(eligible.records).join(
            eligible.known, EMAIL_KEY, "left_anti"
        )
    sliced, *_ = run_concurrently(
        archive.spark,
        lambda: SlicedEmails(emails, max_emails),
        *_build_independent_writes(archive, reader),
        lambda: reader.consume("mailboxes", "blobs"),
    )
    read_slice_blobs = reader.blobs_by_slice(sliced.blob_keys)
    n_slices = len(sliced)
    for slice_no in range(n_slices):
        if slice_no == n_slices - 1:
            run_concurrently(
                archive.spark, write_skipped, lambda: reader.consume("emails")
            )
        with short_lived_scratch():
            new_emails = tables.append_emails(archive, sliced.of_slice(slice_no))
            written = _store_blobs_and_index(
                archive, new_emails, read_slice_blobs(slice_no), source.accounts
            )
        yield written


def commit_run(
    archive: Store,
    written: WrittenBatch,
    accounts: DataFrame | None,
    advance_marks: bool = True,
) -> None:
    """Write the watermarks, index statistics and per-account run log, then commit them with the staged data."""
    # Records with a null record_no were rebuilt from a message. Their sender-supplied time must not move watermarks.
    new_watermarks = compute_watermarks(
        written.emails.filter(isnotnull("record_no") & lit(advance_marks))
    )
    all_watermarks = archive.read(tables.PROGRESS).unionByName(new_watermarks)

    def write_log() -> None:
        counts = union_by_name(
            written.emails.selectExpr("account_id", "1 AS n_emails"),
            written.blobs.selectExpr("account_id", "1 AS n_blobs"),
            written.documents.selectExpr("account_id", "1 AS n_indexed"),
            archive.read(tables.MAILBOX_COUNTS),
            *([] if accounts is None else [accounts.select("account_id")]),
        )
        archive.append(
            tables.RUN_LOG,
            tables.with_run_no(
                archive, tables.aggregate_totals_with_watermark(counts, all_watermarks)
            ),
        )

    run_concurrently(
        archive.spark,
        write_log,
        lambda: archive.append(tables.PROGRESS, new_watermarks),
        lambda: add_field_stats(archive, written.postings),
    )
    archive.commit()


def backfill(source: MailSource, folder: str) -> Store:
    """Ingest mail that regular runs skip because it is behind the cursor or undated. Watermarks are unchanged."""
    archive = Store(source.emails.sparkSession, folder)
    skipped = filter_behind_cursor(
        first_versions(source.emails), archive.read(tables.PROGRESS)
    )
    reader = SourceReader(archive, source)
    new_emails = tables.add_emails(archive, skipped)
    written, *_ = run_concurrently(
        archive.spark,
        lambda: _store_blobs_and_index(
            archive, new_emails, reader.blobs_for(new_emails), source.accounts
        ),
        lambda: archive.replace(
            tables.PASSED_OVER, tables.get_pending_skipped_records(archive)
        ),
        lambda: tables.refresh_mailbox_counts(archive),
        reader.enter_blobs,
        lambda: reader.consume("blobs"),
    )
    commit_run(archive, written, source.accounts, advance_marks=False)
    return archive


def _split_records_by_cursor(
    archive: Store, reader: SourceReader, overlap: timedelta | None
) -> tuple[_EligibleRecords | None, Callable[[], object]]:
    """Return the eligible records (``None`` if there is no input) and a callback that writes the skipped records."""
    watermarks, new_records, replayed = (
        archive.read(tables.PROGRESS),
        reader.new_rows("emails"),
        None,
    )
    if reader.is_tracked("emails"):
        replayed = _find_eligible_skipped_records(archive, watermarks, overlap)
    if replayed is None and not reader.has_new("emails"):
        return None, lambda: None
    candidates = (
        new_records
        if replayed is None
        else union_by_name(new_records, replayed).select(new_records.columns)
    )
    known_keys = tables.get_known_email_keys(archive, candidates)

    def write_skipped() -> None:
        if overlap is not None:
            skipped = lookup_join(
                find_skipped_emails(
                    new_records.filter(is_accepted()), watermarks, overlap
                ),
                known_keys,
                EMAIL_KEY,
                "left_anti",
            )
            if not reader.is_tracked("emails"):
                skipped = find_new_rows(
                    archive.read(tables.PASSED_OVER), skipped, [*EMAIL_KEY, "record_no"]
                )
            archive.append(
                tables.PASSED_OVER,
                tables.with_run_no(archive, skipped).hint("rebalance"),
            )
        elif replayed is not None:
            archive.replace(tables.PASSED_OVER, replayed.limit(0))

    eligible = (
        candidates
        if overlap is None
        else filter_from_cursor(candidates, watermarks, overlap)
    )
    return _EligibleRecords(eligible, known_keys), write_skipped


def _find_eligible_skipped_records(
    archive: Store, watermarks: DataFrame, overlap: timedelta | None
) -> DataFrame | None:
    """Return previously skipped records that now pass the cursor filter, or ``None`` if there are none.

    A cursor moves back when the overlap grows, a stalled account restarts or the first watermark is at the epoch.
    Watermarks never move back, so records that were already later than ``overlap`` are filtered out at the scan.
    """
    if not archive.batches(tables.PASSED_OVER):
        return None
    records = archive.read(tables.PASSED_OVER)
    if overlap is not None:
        is_within_overlap = isnull("seconds_late") | (
            col("seconds_late") <= int(overlap.total_seconds())
        )
        records = filter_from_cursor(
            records.filter(is_within_overlap), watermarks, overlap
        )
    return _none_if_empty(records)


def _build_independent_writes(
    archive: Store, reader: SourceReader
) -> list[Callable[[], None]]:
    """Return the write steps that depend only on the new source files."""

    def write_mailboxes() -> None:
        if reader.has_new("mailboxes"):
            tables.upsert_mailboxes(archive, reader.new_rows("mailboxes"))
        tables.refresh_mailbox_counts(archive)

    def write_rejected() -> None:
        if reader.has_new("emails"):
            tables.quarantine_records(archive, reader.new_rows("emails"))

    return [write_mailboxes, write_rejected, reader.enter_blobs]


def _store_blobs_and_index(
    archive: Store,
    emails: DataFrame | None,
    source_blobs: DataFrame,
    accounts: DataFrame | None,
) -> WrittenBatch:
    """Store blobs for newly archived emails, retry missing blobs, and index the emails whose blob is available."""
    empty_batch = WrittenBatch(
        *(
            archive.scan(table, [])
            for table in (tables.EMAILS, tables.BLOBS, STORED_DOCUMENTS)
        )
    )
    unindexed = archive.read(tables.UNINDEXED_ACCOUNTS)
    enabled = (
        None
        if accounts is None
        else accounts.filter("search_enabled").select("account_id")
    )
    newly_enabled = (
        None
        if enabled is None
        else _none_if_empty(unindexed.join(enabled, ACCOUNT_KEY, "left_semi"))
    )
    if emails is None and newly_enabled is None and source_blobs.isEmpty():
        return empty_batch

    new_emails, retried = (
        empty_batch.emails if emails is None else emails
    ), archive.read(tables.MISSING_BLOBS)
    if should_prefilter(retried):
        retried = materialize(prefilter_by_keys(retried, source_blobs, BLOB_KEY))
    pending = retried.unionByName(new_emails)
    is_large = should_prefilter(source_blobs)
    archived_blobs, sample = run_concurrently(
        archive.spark,
        lambda: (
            empty_batch.blobs
            if emails is None
            else tables.find_archived_blobs(archive, emails, always_narrow=is_large)
        ),
        lambda: KeySample.of(pending, DOCUMENT_KEYS),
    )
    store_blobs = cache(
        lambda: tables.append_blobs(
            archive, source_blobs, pending, archived_blobs, sample
        )
    )
    # Rereading a small input is faster than waiting for the write. Large inputs are stored first and indexed from there.
    blobs = union_by_name(
        archived_blobs,
        (
            source_blobs
            if newly_enabled is None and is_small_scan(source_blobs)
            else store_blobs()
        ),
    )
    find_missing_blobs = run_once(lambda: MissingBlobs(pending, blobs))

    def write_index() -> IndexBatch:
        if enabled is None:
            return IndexBatch(empty_batch.documents)
        to_index = lookup_join(pending, enabled, ACCOUNT_KEY, "left_semi")
        if newly_enabled is not None:
            return _index_with_backlog(archive, to_index, newly_enabled)
        # Large runs have already filtered blobs by key, so only accounts with search disabled need to be dropped.
        required_blobs = (
            prefilter_if_large(blobs, enabled, ACCOUNT_KEY)
            if is_large
            else prefilter_if_large(blobs, to_index, BLOB_KEY)
        )
        return write_batch(
            archive, to_index, required_blobs, sample, find_missing_blobs
        )

    new_blobs, indexed, *_ = run_concurrently(
        archive.spark,
        store_blobs,
        write_index,
        lambda: tables.record_missing_blobs(
            archive, new_emails, retried, find_missing_blobs()
        ),
        lambda: _record_unindexed_accounts(archive, pending, unindexed, enabled),
    )
    return WrittenBatch(new_emails, new_blobs, *indexed)


def _index_with_backlog(
    archive: Store, to_index: DataFrame, newly_enabled: DataFrame
) -> IndexBatch:
    """Index the given emails along with the backlog of accounts that have just enabled search."""
    backlog = find_unindexed_emails(
        archive, archive.read_accounts(tables.EMAILS, newly_enabled)
    )
    emails = materialize(
        lookup_join(to_index, newly_enabled, ACCOUNT_KEY, "left_anti").unionByName(
            backlog
        )
    )
    archived_blobs = tables.find_archived_blobs(archive, emails)
    return write_batch(
        archive,
        emails,
        archived_blobs,
        find_absent=lambda: MissingBlobs(emails, archived_blobs),
    )


def _none_if_empty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else df


def _record_unindexed_accounts(
    archive: Store, pending: DataFrame, unindexed: DataFrame, enabled: DataFrame | None
) -> None:
    accounts = unindexed.union(pending.select("account_id")).distinct()
    archive.replace(
        tables.UNINDEXED_ACCOUNTS,
        accounts if enabled is None else accounts.subtract(enabled),
    )
