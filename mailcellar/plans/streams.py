"""Run the streaming jobs by replaying the landing tables in several batches, stopping after each batch.

Each job stores its tables and checkpoint in ``output_dir`` and returns the final table contents.
"""

from pyspark.sql import DataFrame, SparkSession

from mailcellar.functions.records import format_set_members
from mailcellar.jobs.archive import MAILBOXES, get_email_states
from mailcellar.operators.versions import first_versions
from mailcellar.schemas import EMAIL_KEY, MAILBOX_KEY
from mailcellar.search.index import (
    TERM_KEY,
    open_index,
    term_counts,
    with_ranking_inputs,
)
from mailcellar.search.query import DEFAULT_FIELDS
from mailcellar.search.requests import validate_requests
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import materialize, resolve_output_folder
from mailcellar.sources.store import Store
from mailcellar.streaming import alerts, archiving, monitors
from mailcellar.streaming.replay import replay


def streaming_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up an email stream in micro-batches. Unlike a cursor-based backup, this captures late-arriving emails.

    Returns every archived email with its message size and indexing status.
    """
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    replay(
        [landing.emails],
        "record_no",
        lambda stream: archiving.start_backup(stream, landing, folder),
    )
    emails = get_email_states(Store(spark, folder)).withColumn(
        "mailbox_ids", format_set_members("mailbox_ids")
    )
    email_columns = ("record_no", "blob_id", "received_at", "subject", "mailbox_ids")
    return emails.select(*EMAIL_KEY, *email_columns, "blob_bytes", "indexed")


def stream_mailboxes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of mailbox records into the mailbox table. Versions may arrive out of order.

    Returns the latest version of each mailbox with its first-seen and last-seen timestamps.
    """
    mailboxes = LandingZone(spark, data_dir).mailboxes
    folder = resolve_output_folder(spark, output_dir)
    replay(
        [mailboxes],
        "landed_at",
        lambda stream: archiving.start_mailbox_upserts(stream, folder),
    )
    mailbox_columns = (
        "record_no",
        "name",
        "parent_id",
        "role",
        "total_emails",
        "unread_emails",
    )
    return (
        Store(spark, folder)
        .read(MAILBOXES)
        .select(*MAILBOX_KEY, *mailbox_columns, "first_seen_at", "last_seen_at")
    )


def stream_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index each email as soon as its raw message arrives on the stream, with no limit on lateness.

    Returns the subject and body vocabulary of the final index, which matches that of a single-batch build.
    """
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    emails = materialize(first_versions(landing.emails))
    replay(
        [landing.blobs],
        "landed_at",
        lambda stream: archiving.start_indexing(stream, emails, folder),
    )
    index = open_index(spark, folder)
    vocabulary = term_counts(index.postings_in(DEFAULT_FIELDS))
    return with_ranking_inputs(vocabulary, index.field_stats).select(
        *TERM_KEY, "df", "total_tf", "n_docs"
    )


def stream_attach_blobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the email stream against the raw message stream to monitor download lag.

    Returns every blob seen in either stream, classified as on_time, late (by over an hour), missing or orphan.
    """
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    source_tables = [
        landing.emails.select(*EMAIL_KEY, "blob_id", "landed_at"),
        landing.blobs.drop("content"),
    ]
    replay(
        source_tables,
        "landed_at",
        lambda emails, blobs: monitors.start_download_monitor(emails, blobs, folder),
    )
    return Store(spark, folder).read(monitors.DOWNLOADS)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the email stream's volume and ingestion lag by account and received date."""
    records = LandingZone(spark, data_dir).emails.select(
        "record_no", *EMAIL_KEY, "blob_id", "received_at", "landed_at"
    )
    folder = resolve_output_folder(spark, output_dir)
    replay(
        [records],
        "record_no",
        lambda stream: monitors.start_volume_monitor(stream, folder),
    )
    return Store(spark, folder).read(monitors.DAILY_VOLUME)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Treat requests as saved searches and emit one alert per matching email ingested after the request."""
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    saved_searches = alerts.prepare_standing_searches(
        validate_requests(landing.search_requests, landing.accounts)
    )
    replay(
        [landing.emails],
        "record_no",
        lambda stream: alerts.start_alerts(stream, landing, saved_searches, folder),
    )
    return Store(spark, folder).read(alerts.ALERTS)
