"""Jobs that build and maintain an archive from the landing tables. Each writes it to ``<output_dir>/archive``.

Dates use the ``YYYY-MM-DD`` format and are interpreted as midnight UTC.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from mailcellar.functions.ranges import build_range_filters
from mailcellar.functions.records import (
    content_md5,
    email_text_columns,
    format_set_members,
    size_bytes,
)
from mailcellar.functions.times import EPOCH, midnight
from mailcellar.jobs import archive as tables
from mailcellar.jobs.backup import (
    backfill,
    commit_run,
    run_backup,
    run_backup_in_slices,
    write_data,
    write_slices,
)
from mailcellar.jobs.compaction import compact
from mailcellar.jobs.expiry import expire, outcome
from mailcellar.jobs.integrity import check_integrity
from mailcellar.jobs.takeover import (
    import_objects,
    find_stalled_accounts,
    import_and_back_up,
)
from mailcellar.operators.messages import with_fingerprints
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.operators.versions import first_versions, with_vanished
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import ACCOUNT_KEY, BLOB_KEY, EMAIL_KEY, MAILBOX_KEY
from mailcellar.search.index import read_index
from mailcellar.search.query import Text
from mailcellar.search.searcher import search_corpus
from mailcellar.sources.landing import MAIL_TABLES, LandingZone
from mailcellar.sources.scratch import (
    materialize,
    resolve_output_folder,
    save,
    new_work_folder,
)
from mailcellar.sources.store import Store


def full_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial backup of every account and return per-account archive totals.

    Stores mailboxes, email records and raw messages, and indexes the mail of accounts with search enabled. The
    totals also count emails with a missing message and records without ids, both of which need attention.
    """
    landing = LandingZone(spark, data_dir)
    archive = run_backup(landing.mail, _archive_folder(spark, output_dir))
    return (
        landing.accounts.select("account_id")
        .join(tables.get_account_totals(archive), "account_id", "left")
        .fillna(0)
    )


def incremental_backup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: str = "2024-04-01",
) -> DataFrame:
    """Back up the data landed by ``first_run``, then resume from the stored watermarks with the remaining data.

    The second run only loads mail received from one second before each account's watermark onward, and retries
    missing messages. Returns every email with the run that archived it and the run that stored its message.
    """
    source = LandingZone(spark, data_dir).mail
    archive_dir = _archive_folder(spark, output_dir)
    run_backup(source.as_of(midnight(first_run)), archive_dir)
    return tables.get_email_states(run_backup(source, archive_dir)).selectExpr(
        *EMAIL_KEY,
        "record_no",
        "blob_id",
        "received_at",
        "run_no AS archived_run",
        "blob_run",
        "indexed",
    )


def backup_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: str = "2024-02-15",
    second_run: str = "2024-04-01",
) -> DataFrame:
    """Simulate crash recovery: the second of three runs writes its data, stops before committing and is restarted.

    Returns the log of committed runs by account and run, which matches that of an uninterrupted backup.
    """
    source = LandingZone(spark, data_dir).mail
    archive_dir = _archive_folder(spark, output_dir)
    run_backup(source.as_of(midnight(first_run)), archive_dir)
    write_data(Store(spark, archive_dir), source.as_of(midnight(second_run)))
    run_backup(source.as_of(midnight(second_run)), archive_dir)
    return (
        run_backup(source, archive_dir)
        .read(tables.RUN_LOG)
        .join(source.accounts, "account_id", "left_semi")
    )


def backup_delayed_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: str = "2024-05-01",
    held_back: tuple[str, str] = ("2024-02-01", "2024-03-01"),
) -> DataFrame:
    """Simulate late-arriving data: run three regular backups while files land months late and out of order.

    Files for odd account ids arrive one run after those for even ids, and the ``held_back`` date range only arrives
    for the last run. Returns every email with status ``archived`` or ``passed_over``, and writes the skipped emails
    to ``<output_dir>/passed_over``.
    """
    landing = LandingZone(spark, data_dir)
    feed = LandingZone(spark, new_work_folder(spark, "landing"))
    base_dir = resolve_output_folder(spark, output_dir)
    is_delayed = build_range_filters("landed_at", map(midnight, held_back))[1]
    scheduled_run = when(col("landed_at") < midnight(first_run), 1).otherwise(2)
    arrival_run = when(is_delayed, 3).otherwise(
        scheduled_run + pmod("account_id", lit(2))
    )

    def append_batch(table: str, run_no: int) -> None:
        getattr(landing, table).filter(arrival_run == run_no).write.mode(
            "append"
        ).parquet(feed.deliveries(table).location)

    for run_no in (1, 2, 3):
        run_concurrently(
            spark, *(partial(append_batch, table, run_no) for table in MAIL_TABLES)
        )
        archive = run_backup(
            replace(feed.mail_without_search, accounts=landing.accounts),
            f"{base_dir}/archive",
        )
    skipped = save(
        first_versions(tables.get_pending_skipped_records(archive)),
        f"{base_dir}/passed_over",
    )
    version_columns = ("record_no", "blob_id", "received_at")
    run_columns = ("run_no AS archived_run", "blob_run")
    return union_by_name(
        tables.get_email_states(archive).selectExpr(
            *EMAIL_KEY,
            "'archived' AS status",
            *version_columns,
            *run_columns,
            "indexed",
        ),
        skipped.selectExpr(
            *EMAIL_KEY, "'passed_over' AS status", *version_columns, "false AS indexed"
        ),
    )


def checkpointed_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_slices: int = 3
) -> DataFrame:
    """Simulate crash recovery for a long initial backup that commits mail in equal slices, oldest first.

    The first attempt writes the second slice but stops before committing it. The second attempt resumes from the
    stored state. Returns every email with its slice and the attempt that committed it.
    """
    source = LandingZone(spark, data_dir).mail
    archive = Store(spark, _archive_folder(spark, output_dir))
    n_emails = first_versions(source.emails.filter(col("received_at") >= EPOCH)).count()
    max_emails = max(math.ceil(n_emails / n_slices), 1)
    first_attempt = write_slices(archive, source, max_emails)
    commit_run(archive, next(first_attempt), source.accounts)
    next(first_attempt, None)
    emails = tables.get_email_states(
        run_backup_in_slices(source, archive.folder, max_emails)
    )
    lineage_columns = (
        "run_no AS slice_no",
        f"if(run_no <= {archive.version}, 1, 2) AS attempt",
    )
    return emails.selectExpr(
        *EMAIL_KEY,
        "record_no",
        "blob_id",
        "received_at",
        "has_blob",
        "indexed",
        *lineage_columns,
    )


def resume_stored_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the object archive and resume its backup, so that nothing has to be copied again.

    Accounts with an unreadable watermark load no new mail and are listed in ``unreadable_marks``. Returns
    every email in the new archive with its ``origin``: stored or new.
    """
    landing = LandingZone(spark, data_dir)
    base_dir = resolve_output_folder(spark, output_dir)
    archive = import_and_back_up(
        landing.stored_objects, landing.mail_without_search, f"{base_dir}/archive"
    )
    save(find_stalled_accounts(archive), f"{base_dir}/unreadable_marks")
    return tables.get_email_states(archive).selectExpr(
        *EMAIL_KEY,
        "if(run_no = 1, 'stored', 'new') AS origin",
        "blob_id",
        "received_at",
        "subject",
        "has_blob",
    )


def backfill_missed_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the object archive and backfill the emails that incremental runs would never fetch.

    Returns those emails with a ``reason``: the received timestamp is either null or behind the account's cursor.
    """
    landing = LandingZone(spark, data_dir)
    archive_dir = _archive_folder(spark, output_dir)
    import_objects(landing.stored_objects, archive_dir)
    archive = backfill(landing.mail_without_search, archive_dir)
    backfilled = tables.get_email_states(archive).filter(
        col("run_no") == archive.version
    )
    reason = "if(received_at IS NULL, 'no_time', 'behind_cursor') AS reason"
    return backfilled.selectExpr(
        *EMAIL_KEY, reason, "blob_id", "received_at", "has_blob"
    )


def archive_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the insert-only email table, which keeps the first version of each email.

    Records without ids are quarantined. All records are loaded twice to simulate redelivery; the load is
    idempotent. Returns the table as read back, with sets and lists formatted as strings.
    """
    records = LandingZone(spark, data_dir).emails
    archive = Store(spark, _archive_folder(spark, output_dir))
    for _load in range(2):
        run_concurrently(
            spark,
            partial(tables.add_emails, archive, records),
            partial(tables.quarantine_records, archive, records),
        )
        archive.commit()
    formatted = archive.read(tables.EMAILS).withColumns(email_text_columns())
    return formatted.select(
        *EMAIL_KEY, *formatted.drop(*EMAIL_KEY, "landed_at", "run_no").columns
    )


def archive_blobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: str = "2024-04-01",
) -> DataFrame:
    """Write the raw messages of archived emails byte for byte, deduplicating shared blobs.

    The first load writes blobs landed before ``first_load`` and the second adds the rest. Returns each stored blob
    with its size and MD5 as read back, the number of emails that reference it and the load that stored it.
    """
    landing = LandingZone(spark, data_dir)
    archive = Store(spark, _archive_folder(spark, output_dir))
    ref_counts = materialize(
        first_versions(landing.emails)
        .groupBy(*BLOB_KEY)
        .agg(count("*").alias("n_emails"))
    )
    for batch in (
        landing.blobs.filter(col("landed_at") < midnight(first_load)),
        landing.blobs,
    ):
        tables.add_blobs(archive, batch, ref_counts)
        archive.commit()
    stored = archive.read(tables.BLOBS).select(
        *BLOB_KEY, size_bytes(), content_md5(), col("run_no").alias("load_no")
    )
    return stored.join(ref_counts, BLOB_KEY).select(
        *BLOB_KEY, "size_bytes", "content_md5", "n_emails", "load_no"
    )


def archive_mailboxes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ends: Sequence[str] = ("2024-04-01",),
) -> DataFrame:
    """Upsert the mailbox listings in several loads, keeping the latest version and never deleting a mailbox.

    Archived emails may still reference a mailbox that the server no longer lists, so it is only flagged as
    ``vanished``. Returns the table as read back.
    """
    listings = LandingZone(spark, data_dir).mailboxes
    archive = Store(spark, _archive_folder(spark, output_dir))
    for load_filter in build_range_filters("landed_at", map(midnight, load_ends)):
        tables.upsert_mailboxes(archive, listings.filter(load_filter))
        archive.commit()
    formatted = with_vanished(archive.read(tables.MAILBOXES)).withColumn(
        "my_rights", format_set_members("my_rights")
    )
    return formatted.select(
        *MAILBOX_KEY, *listings.drop(*MAILBOX_KEY, "landed_at").columns, "vanished"
    )


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ends: Sequence[str] = ("2024-03-01", "2024-05-01"),
) -> DataFrame:
    """Archive mail in batches by landing time, then compact them to keep reads fast as runs accumulate.

    The archive switches to the compacted tables only after validating them against the batches. Returns every
    email with the MD5 of its message, read from the compacted tables.
    """
    landing = LandingZone(spark, data_dir)
    archive = Store(spark, _archive_folder(spark, output_dir))
    emails = materialize(first_versions(landing.emails))
    blobs = landing.blobs
    for batch_filter in build_range_filters("landed_at", map(midnight, batch_ends)):
        run_concurrently(
            spark,
            partial(tables.add_emails, archive, emails.filter(batch_filter)),
            partial(tables.add_blobs, archive, blobs.filter(batch_filter), emails),
        )
        archive.commit()
    compacted = compact(spark, archive.folder)
    fingerprinted = with_fingerprints(
        compacted.read(tables.EMAILS), compacted.read(tables.BLOBS)
    )
    return fingerprinted.select(
        *EMAIL_KEY, "record_no", "blob_id", "received_at", "subject", "content_md5"
    )


def expire_archived_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: str = "2024-03-01",
    word: str = "invoice",
) -> DataFrame:
    """Run a backup, then delete unflagged mail received before the cutoff date from the archive and its index.

    Returns every backed-up email with its outcome (expired, held or kept), flags for what is still stored, and its
    search score for ``word``. Scores match those of an index built from only the retained mail.
    """
    original = run_backup(
        LandingZone(spark, data_dir).mail, new_work_folder(spark, "archive")
    )
    retained = expire(
        spark,
        original.folder,
        midnight(before),
        into=_archive_folder(spark, output_dir),
    )
    outcomes = original.read(tables.EMAILS).select(
        *EMAIL_KEY, "blob_id", outcome(midnight(before)).alias("outcome")
    )
    blobs = retained.read(tables.BLOBS).selectExpr(*BLOB_KEY, "true AS has_blob")
    index = read_index(retained)
    combined = union_by_name(
        lookup_join(outcomes, blobs, BLOB_KEY, "left"),
        retained.read(tables.EMAILS).selectExpr(*EMAIL_KEY, "true AS has_record"),
        index.documents.selectExpr(*EMAIL_KEY, "true AS indexed"),
        search_corpus(index, Text(word)).select(*EMAIL_KEY, "score"),
    )
    output_columns = (
        "blob_id",
        "outcome",
        "has_record",
        "has_blob",
        "indexed",
        "score",
    )
    report = (
        combined.groupBy(*EMAIL_KEY)
        .agg(*(F.max(name).alias(name) for name in output_columns))
        .fillna(False)
    )
    return lookup_join(
        report, LandingZone(spark, data_dir).accounts, ACCOUNT_KEY, "left_semi"
    )


def check_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a backup and verify that its emails, raw messages and search index are consistent before use.

    Returns the number of items checked and failed per account and rule. A valid archive has no failures.
    """
    return check_integrity(
        run_backup(
            LandingZone(spark, data_dir).mail, _archive_folder(spark, output_dir)
        )
    )


def _archive_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/archive"
