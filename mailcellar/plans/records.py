"""Jobs that list, fetch and validate landed records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from mailcellar.functions.times import midnight
from mailcellar.jobs.archive import quarantine_records
from mailcellar.operators.audit import reconcile_counts, audit_records
from mailcellar.operators.changes import diff_mailbox_listings, detect_archive_drift
from mailcellar.operators.fetching import fetch, filter_requests_by_kind
from mailcellar.operators.messages import compute_fingerprints, with_fingerprints
from mailcellar.operators.paging import EMAIL_ORDER, MAILBOX_ORDER, with_pages
from mailcellar.operators.progress import (
    OVERLAP,
    compute_daily_watermarks,
    count_missed_by_overlap,
)
from mailcellar.operators.scans import prefilter_by_keys
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.operators.versions import (
    current_mailboxes,
    first_versions,
    first_versions_since,
    mailbox_histories,
    with_vanished,
)
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY, MAILBOX_KEY
from mailcellar.sources.directory import update_directory
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import resolve_output_folder, save
from mailcellar.sources.store import Store

_LISTED = ("blob_id", "received_at", "subject")
_OVERLAPS = (
    OVERLAP,
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=30),
)


def validate_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report data quality issues that prevent a backup from keying, exporting, ordering or filing a landed email.

    Records without an id or a blob id are also written to ``<output_dir>/quarantine``, with the reason.
    """
    landing = LandingZone(spark, data_dir)
    quarantine = Store(spark, f"{resolve_output_folder(spark, output_dir)}/quarantine")
    quarantine_records(quarantine, landing.emails)
    quarantine.commit()
    return audit_records(landing.emails, landing.mailboxes).select(
        "record_no", "problem", *EMAIL_KEY
    )


def advance_cursor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's watermark after every daily batch to ``<output_dir>/progress``.

    The watermark is the latest received timestamp so far, so a batch of only late or undated mail does not advance it.
    """
    return save(
        compute_daily_watermarks(LandingZone(spark, data_dir).emails),
        f"{resolve_output_folder(spark, output_dir)}/progress",
    )


def size_backup_overlap(
    spark: SparkSession, data_dir: str, overlaps: Sequence[timedelta] = _OVERLAPS
) -> DataFrame:
    """Count the late-arriving emails a daily backup would skip with each overlap window, to help choose one.

    Returns counts of all emails, missed emails and emails with no valid received timestamp, per account and overlap.
    """
    return count_missed_by_overlap(LandingZone(spark, data_dir).emails, overlaps)


def filter_received_since(
    spark: SparkSession, data_dir: str, since: str = "2024-06-01"
) -> DataFrame:
    """Return emails received on or after a UTC date, based on the archived (first) version of each."""
    return first_versions_since(
        LandingZone(spark, data_dir).emails, midnight(since)
    ).select(*EMAIL_KEY, *_LISTED)


def page_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's archived emails, oldest first. Use ``paging.get_page`` for a single page."""
    landing = LandingZone(spark, data_dir)
    emails = first_versions(landing.emails).select(*EMAIL_KEY, *_LISTED)
    return with_pages(emails, landing.accounts, EMAIL_ORDER).select(
        *EMAIL_KEY, "position", "page_no", *_LISTED
    )


def page_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's mailboxes, ordered by id. Use ``paging.get_page`` for a single page."""
    landing = LandingZone(spark, data_dir)
    mailboxes = current_mailboxes(landing.mailboxes).select(
        *MAILBOX_KEY, "name", "role"
    )
    totals = mailboxes.groupBy("account_id").agg(count("*").alias("n_mailboxes"))
    paginated = lookup_join(
        with_pages(mailboxes, landing.accounts, MAILBOX_ORDER), totals, ["account_id"]
    )
    return paginated.select(
        *MAILBOX_KEY, "position", "page_no", "name", "role", "n_mailboxes"
    )


def count_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's mailboxes: all ever listed, user-created folders, and those no longer listed."""
    landing = LandingZone(spark, data_dir)
    counts = (
        with_vanished(mailbox_histories(landing.mailboxes))
        .groupBy("account_id")
        .agg(
            count("*").alias("n_mailboxes"),
            count_if(isnull("role")).alias("n_own_folders"),
            count_if("vanished").alias("n_vanished"),
        )
    )
    return (
        landing.accounts.select("account_id")
        .join(counts, "account_id", "left")
        .fillna(0)
    )


def fetch_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the distinct archived emails and mailboxes that users requested by id. Unknown ids return no rows."""
    landing = LandingZone(spark, data_dir)
    requests = landing.fetch_requests
    email_requests = filter_requests_by_kind(requests, "email")
    mailbox_requests = filter_requests_by_kind(requests, "mailbox")
    emails = fetch(
        first_versions(prefilter_by_keys(landing.emails, email_requests, EMAIL_KEY)),
        email_requests,
        EMAIL_KEY,
    )
    listings = prefilter_by_keys(landing.mailboxes, mailbox_requests, MAILBOX_KEY)
    mailboxes = fetch(current_mailboxes(listings), mailbox_requests, MAILBOX_KEY)
    id_columns = ("id AS object_id", "record_no")
    return union_by_name(
        emails.selectExpr(
            "account_id",
            "'email' AS kind",
            *id_columns,
            "subject AS title",
            "blob_id",
            "received_at",
        ),
        mailboxes.selectExpr(
            "account_id", "'mailbox' AS kind", *id_columns, "name AS title"
        ),
    )


def lookup_blob(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the raw messages requested by blob id and return their size, MD5 and request count.

    Lookups use the file index in ``<output_dir>/directory``, so only files containing the requested blobs are read.
    Reuse the same ``output_dir`` across runs so that later lookups only index newly landed files.
    """
    landing = LandingZone(spark, data_dir)
    file_index = update_directory(
        landing.deliveries("blobs"),
        f"{resolve_output_folder(spark, output_dir)}/directory",
    )
    requests = filter_requests_by_kind(landing.fetch_requests, "blob", "blob_id")
    matched = fetch(
        compute_fingerprints(file_index.fetch(requests)), requests, BLOB_KEY
    )
    return matched.select(*BLOB_KEY, "n_requests", "size_bytes", "content_md5")


def attach_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived email to the size and MD5 of its raw message, flagging emails that have none."""
    landing = LandingZone(spark, data_dir)
    fingerprinted = with_fingerprints(first_versions(landing.emails), landing.blobs)
    return fingerprinted.select(
        *EMAIL_KEY, "blob_id", "has_blob", "size_bytes", "content_md5"
    )


def reconcile_mailbox_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare server-reported and observed email counts per mailbox. A ``shortfall`` may indicate missed mail."""
    landing = LandingZone(spark, data_dir)
    reported = current_mailboxes(landing.mailboxes).select(
        *MAILBOX_KEY, "name", "total_emails", "unread_emails"
    )
    return reconcile_counts(reported, landing.emails)


def mailbox_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when mailboxes were added, removed, renamed or moved, since the archive only keeps the latest version."""
    return diff_mailbox_listings(LandingZone(spark, data_dir).mailboxes)


def email_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mailboxes and keywords added to or removed from each email since it was archived.

    A restore returns the first version of each email, so these are the changes needed to bring it up to date.
    """
    return detect_archive_drift(LandingZone(spark, data_dir).emails)
