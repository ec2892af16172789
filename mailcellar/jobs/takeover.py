"""Migrate an object archive: import it into tables and resume its backup from the stored watermarks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailcellar.functions.records import size_bytes
from mailcellar.functions.times import EPOCH
from mailcellar.jobs import archive as tables
from mailcellar.jobs.backup import run_backup
from mailcellar.operators.skew import lookup_join
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.landing import MailSource
from mailcellar.sources.objects import Inventory, read_blobs
from mailcellar.sources.store import Store


def import_objects(objects: DataFrame, archive_dir: str) -> DataFrame:
    """Create a new archive from stored objects and return every object with its ``outcome``.

    Objects that are unreadable or have no key are written to the rejected objects table with their raw content.
    Accounts with an unreadable watermark are also reported there.
    """
    archive = Store(objects.sparkSession, archive_dir)
    if archive.version:
        raise FileExistsError(f"{archive_dir} already holds an archive")
    inventory = Inventory.of(objects, digests=False)

    def select_records(kind: str) -> DataFrame:
        landing_columns = (
            "CAST(NULL AS bigint) AS record_no",
            "modified_at AS landed_at",
        )
        return inventory.imported(kind).selectExpr(
            "account_id", f"{kind}.*", *landing_columns
        )

    emails = select_records("email")
    rejected = inventory.entries.filter("status IN ('unreadable', 'no_key')")
    blob_keys = inventory.imported("blob").selectExpr(
        "account_id", "object_id AS blob_id"
    )
    dfs_by_table = {
        tables.BLOBS: inventory.without_duplicates(read_blobs(objects)).select(
            "*", size_bytes()
        ),
        tables.EMAILS: emails,
        tables.MAILBOXES: select_records("mailbox").selectExpr(
            "*", "landed_at AS first_seen_at", "landed_at AS last_seen_at"
        ),
        tables.PROGRESS: inventory.entries.filter(col("kind") == "progress").select(
            "account_id", "progress.*"
        ),
        tables.MISSING_BLOBS: lookup_join(emails, blob_keys, BLOB_KEY, "left_anti"),
        tables.UNINDEXED_ACCOUNTS: emails.select("account_id").distinct(),
        tables.REJECTED_OBJECTS: rejected.withColumnRenamed("status", "reason"),
    }
    writes = (
        partial(archive.append, table, tables.with_run_no(archive, df))
        for table, df in dfs_by_table.items()
    )
    run_concurrently(archive.spark, *writes)
    archive.commit()
    return inventory.outcomes()


def import_and_back_up(
    objects: DataFrame, source: MailSource, archive_dir: str
) -> Store:
    """Import the objects if the archive does not exist yet, then run a backup from their watermarks."""
    if not Store(objects.sparkSession, archive_dir).version:
        import_objects(objects, archive_dir)
    return run_backup(source, archive_dir)


def find_stalled_accounts(archive: Store) -> DataFrame:
    """Return the accounts that ingest no new mail because their watermark was unreadable."""
    return (
        archive.read(tables.PROGRESS)
        .filter("last_processed_date IS NULL")
        .select("account_id")
    )


def restart_stalled_accounts(archive: Store) -> None:
    """Reset stalled accounts' watermarks to the Unix epoch. This is always safe, as archived mail is never added twice."""
    archive.append(
        tables.PROGRESS,
        find_stalled_accounts(archive).withColumn("last_processed_date", lit(EPOCH)),
    )
    archive.commit()
