"""Repair an object archive. The archive itself is read-only; patches are written to a separate location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, regexp_extract

from mailcellar import schemas
from mailcellar.functions.headers import ENVELOPE_SCHEMA, envelope
from mailcellar.functions.per_row import apply_scalar_udf
from mailcellar.functions.records import content_digest, members
from mailcellar.jobs.export import object_files
from mailcellar.operators.messages import prefilter_blobs
from mailcellar.operators.totals import union_by_name
from mailcellar.operators.versions import current_mailboxes, first_versions
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY, MAILBOX_KEY, OBJECT_KEY
from mailcellar.sources.files import write_files
from mailcellar.sources.landing import MailSource
from mailcellar.sources.objects import Inventory, read_blobs
from mailcellar.sources.scratch import materialize, save

# Mailbox id assigned to recovered emails, also used as the prefix of their email ids.
RECOVERED = "_recovered"

_IDENTITY_KEY = ["account_id", "kind", "object_id"]


def write_patch(
    inventory: Inventory, source: MailSource, output_dir: str, manifest_path: str
) -> DataFrame:
    """Refetch damaged, missing or altered objects and write them in a layout that can be copied over the archive.

    The manifest lists each affected email, blob and mailbox as written, refused, or lost (also missing from the source).
    """
    missing_emails = _find_missing_keys(
        inventory, "email", _find_damaged_objects(inventory, "email")
    )
    emails = materialize(
        first_versions(source.emails.join(missing_emails, EMAIL_KEY, "left_semi"))
    )
    all_emails = union_by_name(
        inventory.imported("email").select("account_id", "email.*"), emails
    )
    referenced_mailboxes = all_emails.select(
        "account_id", explode(members("mailbox_ids")).alias("id")
    )
    blobs_to_fetch, missing_mailboxes = run_concurrently(
        emails.sparkSession,
        lambda: materialize(
            _find_missing_or_altered_blobs(inventory, all_emails, source.blobs)
        ),
        lambda: materialize(
            _find_missing_keys(
                inventory,
                "mailbox",
                referenced_mailboxes.union(_find_damaged_objects(inventory, "mailbox")),
            )
        ),
    )
    mailboxes = current_mailboxes(
        source.mailboxes.join(missing_mailboxes, MAILBOX_KEY, "left_semi")
    )
    written = write_files(
        object_files(emails, blobs_to_fetch, source.blobs, mailboxes), output_dir
    )

    expected = union_by_name(
        missing_emails.selectExpr("account_id", "'email' AS kind", "id AS object_id"),
        missing_mailboxes.selectExpr(
            "account_id", "'mailbox' AS kind", "id AS object_id"
        ),
    )
    status = expr("coalesce(nullif(status, 'no_blob'), 'lost')")
    return save(
        written.join(expected, _IDENTITY_KEY, "full").withColumn("status", status),
        manifest_path,
    )


def recover_records(objects: DataFrame) -> DataFrame:
    """Rebuild email records, in the landing schema, for orphaned blobs that no stored email references.

    Records are built from the message headers. ``received_at`` is set to the sent time, capped at the time the blob
    was stored. ``record_no`` is null, so recovered records never advance a backup's watermark.
    """
    inventory = Inventory.of(objects, digests=False)
    referenced_blobs = (
        inventory.imported("email").select("account_id", "email.blob_id").distinct()
    )
    stored_blobs = inventory.imported("blob").selectExpr(
        *OBJECT_KEY, "object_id AS blob_id"
    )
    orphans = materialize(stored_blobs.join(referenced_blobs, BLOB_KEY, "left_anti"))
    messages = prefilter_blobs(read_blobs(objects), orphans).join(
        orphans, OBJECT_KEY, "left_semi"
    )
    return messages.withColumn(
        "envelope", apply_scalar_udf(envelope, ENVELOPE_SCHEMA, "content")
    ).selectExpr(
        "CAST(NULL AS bigint) AS record_no",
        "account_id",
        f"concat('{RECOVERED}-', blob_id) AS id",
        "blob_id",
        f"map('{RECOVERED}', true) AS mailbox_ids",
        f"CAST(map() AS {schemas.FLAGS}) AS keywords",
        "nvl2(envelope.sent_seconds, least(timestamp_seconds(envelope.sent_seconds), modified_at), NULL) received_at",
        *(
            f"envelope.{name}"
            for name in ("message_id", "from_addrs", "to_addrs", "cc_addrs", "subject")
        ),
        "modified_at AS landed_at",
    )


def _find_damaged_objects(inventory: Inventory, kind: str) -> DataFrame:
    """Return the keys of damaged objects. The id is parsed from the file name, as the record cannot provide it."""
    entries = inventory.entries.filter((col("kind") == kind) & (col("status") != "ok"))
    return entries.select(
        "account_id", regexp_extract("object_path", r"/([^/]+)\.json\z", 1).alias("id")
    )


def _find_missing_keys(inventory: Inventory, kind: str, keys: DataFrame) -> DataFrame:
    stored_keys = inventory.imported(kind).selectExpr("account_id", "object_id AS id")
    return keys.distinct().join(stored_keys, stored_keys.columns, "left_anti")


def _find_missing_or_altered_blobs(
    inventory: Inventory, emails: DataFrame, source_blobs: DataFrame
) -> DataFrame:
    """Return the keys of blobs that are referenced but not stored, or whose stored content differs from the source."""
    stored_blobs = inventory.imported("blob").selectExpr(
        "account_id", "object_id AS blob_id", "digest AS stored_digest"
    )
    source_digests = (
        prefilter_blobs(source_blobs, stored_blobs)
        .select(*BLOB_KEY, content_digest())
        .distinct()
    )
    altered = (
        stored_blobs.join(source_digests, BLOB_KEY)
        .filter("digest <> stored_digest")
        .select(*BLOB_KEY)
    )
    return (
        emails.select(*BLOB_KEY)
        .distinct()
        .join(stored_blobs, BLOB_KEY, "left_anti")
        .union(altered)
    )
