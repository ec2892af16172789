"""Streaming jobs that incrementally update an archive, its mailbox table or a search index."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailcellar.jobs.archive import MAILBOXES
from mailcellar.jobs.backup import run_backup
from mailcellar.jobs.compaction import auto_compact
from mailcellar.operators.scans import should_prefilter, prefilter_if_large
from mailcellar.operators.versions import mailbox_histories
from mailcellar.schemas import BLOB_KEY
from mailcellar.search.documents import filter_emails_with_blob
from mailcellar.search.index import DOCUMENT_KEYS, add_documents, find_unindexed_emails
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import materialize, new_work_folder
from mailcellar.sources.store import Store, Table
from mailcellar.streaming.feeds import start_foreach_batch


def start_backup(
    emails: DataFrame, landing: LandingZone, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Run a backup for each micro-batch of email records, using the current state of the other landing tables.

    No cursor filter is applied, so late-arriving mail is kept.
    """

    def back_up_batch(batch_df: DataFrame) -> None:
        archive = run_backup(
            replace(landing.mail, emails=batch_df), folder, overlap=None
        )
        auto_compact(archive)

    return start_foreach_batch(
        emails, back_up_batch, f"{folder}/checkpoints/backup", interval
    )


def start_mailbox_upserts(
    listings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of listings, which may arrive out of order, into an archive's mailbox table."""

    def upsert_batch(batch_df: DataFrame) -> None:
        archive = Store(batch_df.sparkSession, folder)
        archive.append(MAILBOXES, mailbox_histories(batch_df))
        archive.commit()
        auto_compact(archive)

    return start_foreach_batch(
        listings, upsert_batch, f"{folder}/checkpoints/mailboxes", interval
    )


def start_indexing(
    blobs: DataFrame, emails: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Index each email as soon as its blob arrives in the stream. ``emails`` must have one row per email."""
    find_candidate_emails = _build_email_lookup(emails)

    def index_batch(batch_df: DataFrame) -> None:
        # Spark reads all columns of a micro-batch each time it is used, so materialize the keys first.
        store = Store(batch_df.sparkSession, folder)
        blob_keys = materialize(batch_df.select(*BLOB_KEY))
        emails_with_blob = materialize(
            filter_emails_with_blob(find_candidate_emails(blob_keys), blob_keys)
        )
        add_documents(
            store, materialize(find_unindexed_emails(store, emails_with_blob)), batch_df
        )
        store.commit()
        auto_compact(store)

    return start_foreach_batch(
        blobs, index_batch, f"{folder}/checkpoints/index", interval
    )


def _build_email_lookup(emails: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that returns a superset of the emails referencing the given blobs.

    A large email table is range-partitioned and written once to avoid a full scan in every micro-batch.
    """
    if not should_prefilter(emails):
        return lambda _blobs: emails
    table = Table(
        "emails", emails.schema.toDDL(), order=DOCUMENT_KEYS, id_column="blob_id"
    )
    store = Store(emails.sparkSession, new_work_folder(emails.sparkSession, "by_blob"))
    store.append(table, table.in_ranges(emails))
    store.commit()
    return lambda blobs: prefilter_if_large(
        store.files_with(table, blobs), blobs, BLOB_KEY
    )
