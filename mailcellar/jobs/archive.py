"""Archive table definitions and the idempotent steps that write to them.

Each step writes through a store. The calling job is responsible for committing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull, lit, struct, when

from mailcellar import schemas
from mailcellar.functions.records import size_bytes
from mailcellar.operators.absence import MissingBlobs
from mailcellar.operators.audit import rejected_records
from mailcellar.operators.messages import with_messages_in_ranges
from mailcellar.operators.partitioning import KeySample
from mailcellar.operators.progress import latest_marks
from mailcellar.operators.scans import (
    count_files,
    should_prefilter,
    prefilter_if_large,
    prefilter_by_keys,
    prune_files,
)
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.operators.usage import latest_email
from mailcellar.operators.versions import (
    first_versions,
    first_versions_in_ranges,
    mailbox_histories,
    merge_mailbox_histories,
)
from mailcellar.schemas import ACCOUNT_KEY, BLOB_KEY, EMAIL_KEY, MAILBOX_KEY, OBJECT_KEY
from mailcellar.search.index import STORED_DOCUMENTS
from mailcellar.sources.deliveries import CONSUMED_FILES
from mailcellar.sources.directory import BLOB_DIRECTORY
from mailcellar.sources.scratch import materialize
from mailcellar.sources.store import Store, Table

# Core mail tables. ``run_no`` is the archive version in which the row was first written.
EMAILS = Table(
    "emails", f"{schemas.EMAILS}, run_no int", order=EMAIL_KEY, id_column="id"
)
BLOBS = Table(
    "blobs",
    "account_id bigint, blob_id string, content binary, size_bytes bigint, run_no int",
    order=BLOB_KEY,
    id_column="blob_id",
)
MAILBOXES = Table(
    "mailboxes",
    f"{schemas.MAILBOXES}, first_seen_at timestamp, last_seen_at timestamp",
    order=MAILBOX_KEY,
    merge=merge_mailbox_histories,
    id_column="id",
)

# Precomputed to avoid merging all mailboxes for the run log. The store note records the version of the last refresh.
MAILBOX_COUNTS = Table(
    "mailbox_counts", "account_id bigint, n_mailboxes bigint", order=ACCOUNT_KEY
)
_COUNTED_NOTE = "mailboxes_counted"

# Per-account watermarks and per-run row counts.
PROGRESS = Table(
    "progress",
    "account_id bigint, last_processed_date timestamp",
    order=ACCOUNT_KEY,
    merge=latest_marks,
)
RUN_LOG = Table(
    "run_log",
    """account_id bigint, run_no int, n_emails bigint, n_blobs bigint, n_indexed bigint, n_mailboxes bigint,
    last_processed_date timestamp""",
    order=ACCOUNT_KEY,
)

# Pending work, tracked so that runs can find it without a full scan: emails whose blob has not arrived yet,
# and accounts with mail that was archived while search was disabled.
MISSING_BLOBS = Table("missing_blobs", EMAILS.schema, order=EMAIL_KEY)
UNINDEXED_ACCOUNTS = Table("unindexed_accounts", "account_id bigint", order=ACCOUNT_KEY)

# Records skipped by a cursor. Their source files are not reread, so they are replayed from here if it moves back.
PASSED_OVER = Table(
    "passed_over",
    f"{EMAILS.schema}, reason string, seconds_late bigint",
    order=("seconds_late",),
)

# Tombstones for expired emails, which prevent later deliveries from reinserting them.
EXPIRED = Table(
    "expired",
    "account_id bigint, id string, blob_id string, expired_before timestamp, run_no int",
    order=EMAIL_KEY,
    id_column="id",
)

# Quarantine.
REJECTED_RECORDS = Table(
    "rejected_records", f"{schemas.EMAILS}, reason string", order=("record_no",)
)
REJECTED_OBJECTS = Table(
    "rejected_objects",
    f"{schemas.STORED_OBJECTS}, kind string, reason string",
    order=OBJECT_KEY,
)

ARCHIVE_TABLES = (
    EMAILS,
    BLOBS,
    MAILBOXES,
    MAILBOX_COUNTS,
    PROGRESS,
    RUN_LOG,
    MISSING_BLOBS,
    UNINDEXED_ACCOUNTS,
    CONSUMED_FILES,
    BLOB_DIRECTORY,
    PASSED_OVER,
    EXPIRED,
    REJECTED_RECORDS,
    REJECTED_OBJECTS,
)


def add_emails(archive: Store, records: DataFrame) -> DataFrame:
    """Append the first version of each new email and return the written rows."""
    return append_emails(
        archive,
        first_versions(records).join(
            get_known_email_keys(archive, records), EMAIL_KEY, "left_anti"
        ),
    )


def deduplicate_and_append_emails(
    archive: Store, records: DataFrame, known_keys: DataFrame
) -> DataFrame:
    """Single-shuffle ``add_emails`` for records with cheap-to-read keys, given their ``get_known_email_keys``."""
    if not should_prefilter(records):
        # For small inputs, a second shuffle is cheaper than counting and sampling.
        return append_emails(
            archive, first_versions(records).join(known_keys, EMAIL_KEY, "left_anti")
        )
    return archive.append(
        EMAILS, with_run_no(archive, first_versions_in_ranges(records, known_keys))
    )


def append_emails(archive: Store, emails: DataFrame) -> DataFrame:
    """Append emails and return the written rows. The input must be deduplicated and contain only new emails."""
    return archive.append(EMAILS, with_run_no(archive, EMAILS.in_ranges(emails)))


def get_known_email_keys(archive: Store, records: DataFrame) -> DataFrame:
    """Return all archived or expired email keys that match ``records``, possibly with a few false positives."""
    return archive.keys_among(EMAILS, records).union(
        archive.keys_among(EXPIRED, records)
    )


def find_archived_blobs(
    archive: Store, emails: DataFrame, always_narrow: bool = False
) -> DataFrame:
    """Return the archived blobs referenced by ``emails``, possibly with a few extras, pruning files where possible.

    New emails rarely reference existing blobs, so a filter on the matched keys is much smaller than one on all keys.
    Small scans are left unfiltered unless ``always_narrow`` is set.
    """
    candidates = archive.files_with(BLOBS, emails)
    if not count_files(candidates) or not (
        always_narrow or should_prefilter(candidates)
    ):
        return candidates
    matched_keys = materialize(
        lookup_join(
            candidates.select(*BLOB_KEY),
            emails.select(*BLOB_KEY).distinct(),
            BLOB_KEY,
            "left_semi",
        )
    )
    return prefilter_by_keys(
        prune_files(candidates, matched_keys, BLOB_KEY), matched_keys, BLOB_KEY
    )


def add_blobs(archive: Store, offered: DataFrame, emails: DataFrame) -> DataFrame:
    """Append and return the blobs in ``offered`` that are referenced by ``emails`` and not yet archived."""
    archived_blobs = prefilter_if_large(
        archive.files_with(BLOBS, emails), emails, BLOB_KEY
    )
    return append_blobs(
        archive, offered, emails, archived_blobs, KeySample.of(emails, BLOB_KEY)
    )


def append_blobs(
    archive: Store,
    offered: DataFrame,
    emails: DataFrame,
    held: DataFrame,
    keys: KeySample,
) -> DataFrame:
    """Like ``add_blobs``, but reuse the emails' ``find_archived_blobs`` result (``held``) and key sample."""
    missing_keys = emails.select(*BLOB_KEY).distinct().join(held, BLOB_KEY, "left_anti")
    ranges = keys.ranges(BLOB_KEY)
    if should_prefilter(offered):
        missing_keys = materialize(missing_keys)
    new_blobs = with_messages_in_ranges(
        missing_keys, offered, lambda df: df.select(*BLOB_KEY, "content"), ranges
    )
    return archive.append(
        BLOBS, with_run_no(archive, new_blobs.select("*", size_bytes()))
    )


def record_missing_blobs(
    archive: Store, new_emails: DataFrame, retried: DataFrame, missing: MissingBlobs
) -> None:
    """Record new emails with a missing blob. Rewrite existing entries only if a retried email's blob has arrived."""
    pending = missing.lacking(new_emails)
    resolved_keys = missing.complete(retried).select(*BLOB_KEY)
    replaced_batches = []
    if not resolved_keys.isEmpty():
        replaced_batches = archive.batches(MISSING_BLOBS)
        pending = lookup_join(
            archive.read(MISSING_BLOBS), resolved_keys, BLOB_KEY, "left_anti"
        ).unionByName(pending)
    archive.exchange(MISSING_BLOBS, replaced_batches, pending.hint("rebalance"))


def upsert_mailboxes(archive: Store, listings: DataFrame) -> DataFrame:
    """Upsert new or changed mailboxes, reading existing rows only for the accounts in ``listings``.

    The latest version of a mailbox takes precedence regardless of arrival order. Mailboxes are never deleted.
    """
    is_known = expr(
        """known.account_id = listed.account_id AND known.id = listed.id AND known.record_no >= listed.record_no
        AND known.first_seen_at <= listed.first_seen_at AND known.last_seen_at >= listed.last_seen_at"""
    )
    known = archive.read_accounts(MAILBOXES, listings).alias("known")
    updates = (
        mailbox_histories(listings).alias("listed").join(known, is_known, "left_anti")
    )
    return archive.append(
        MAILBOXES,
        MAILBOXES.in_ranges(updates) if should_prefilter(listings) else updates,
    )


def refresh_mailbox_counts(archive: Store) -> None:
    """Recompute mailbox counts for the accounts whose mailboxes changed since the last refresh."""
    if batches := archive.batches(MAILBOXES, after=archive.notes.get(_COUNTED_NOTE, 0)):
        changed = archive.read_accounts(MAILBOXES, archive.scan(MAILBOXES, batches))
        counts = archive.read(MAILBOX_COUNTS).union(
            changed.groupBy("account_id").count()
        )
        archive.replace(
            MAILBOX_COUNTS,
            counts.groupBy("account_id").agg(F.max("n_mailboxes").alias("n_mailboxes")),
        )
        archive.notes[_COUNTED_NOTE] = archive.next_version


def get_pending_skipped_records(archive: Store) -> DataFrame:
    """Return records skipped by a cursor whose emails have not been ingested since. ``backfill`` loads these."""
    records = archive.read(PASSED_OVER)
    return lookup_join(
        records, get_known_email_keys(archive, records), EMAIL_KEY, "left_anti"
    )


def quarantine_records(archive: Store, records: DataFrame) -> DataFrame:
    """Quarantine records without a valid key, along with the reason. Return the newly quarantined rows."""
    new_rejects = rejected_records(records).join(
        archive.read(REJECTED_RECORDS), "record_no", "left_anti"
    )
    return archive.append(REJECTED_RECORDS, new_rejects)


def with_run_no(archive: Store, df: DataFrame) -> DataFrame:
    """Add a ``run_no`` column set to the archive's next version."""
    return df.withColumn("run_no", lit(archive.next_version))


def get_email_states(archive: Store) -> DataFrame:
    """Return each email with ``has_blob``, ``blob_bytes``, ``indexed`` and ``blob_run`` (the run that completed it)."""
    blobs = archive.read(BLOBS).selectExpr(
        *BLOB_KEY, "size_bytes AS blob_bytes", "run_no AS blob_run"
    )
    documents = archive.read(STORED_DOCUMENTS).selectExpr(*EMAIL_KEY, "true AS indexed")
    joined = lookup_join(archive.read(EMAILS), blobs, BLOB_KEY, "left").join(
        documents, EMAIL_KEY, "left"
    )
    has_blob = isnotnull("blob_bytes")
    return joined.withColumns(
        {
            "has_blob": has_blob,
            "blob_run": when(has_blob, greatest("run_no", "blob_run")),
            "indexed": isnotnull("indexed"),
        }
    )


def get_account_totals(archive: Store) -> DataFrame:
    """Return totals and the watermark for every account in the archive, without reading message content."""
    counts = union_by_name(
        archive.read(MAILBOXES).selectExpr("account_id", "1 AS n_mailboxes"),
        archive.read(EMAILS).selectExpr("account_id", "1 AS n_emails"),
        archive.read(BLOBS).selectExpr(
            "account_id", "1 AS n_blobs", "size_bytes AS blob_bytes"
        ),
        archive.read(MISSING_BLOBS).selectExpr("account_id", "1 AS n_missing_blobs"),
        archive.read(STORED_DOCUMENTS).selectExpr("account_id", "1 AS n_indexed"),
        archive.read(REJECTED_RECORDS).selectExpr("account_id", "1 AS n_rejected"),
    )
    return aggregate_totals_with_watermark(counts, archive.read(PROGRESS))


def get_archive_status(archive: Store) -> DataFrame:
    """Return ``get_account_totals`` joined with each account's latest email."""
    latest = (
        archive.read(EMAILS)
        .groupBy("account_id")
        .agg(latest_email(struct("*")).alias("latest"))
    )
    return get_account_totals(archive).join(
        latest.select("account_id", "latest.*"), "account_id", "left"
    )


def aggregate_totals_with_watermark(
    counts: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Sum the metric columns of ``counts`` per account and add the latest watermark."""
    watermark = F.max("last_processed_date").alias("last_processed_date")
    return (
        union_by_name(counts, watermarks)
        .groupBy("account_id")
        .agg(*sums(*counts.drop("account_id").columns), watermark)
    )
