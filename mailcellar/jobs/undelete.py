"""Restore mail that was deleted on the server from an object archive. The archive is read-only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, expr

from mailcellar.functions.records import members
from mailcellar.jobs.export import export_emails
from mailcellar.operators.scans import prefilter_by_keys
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import ACCOUNT_KEY, BLOB_KEY, EMAIL_KEY
from mailcellar.sources.landing import MailSource
from mailcellar.sources.objects import (
    read_blobs,
    read_deduplicated_blobs,
    read_deduplicated_records,
)
from mailcellar.sources.scratch import materialize


def restore_deleted(
    objects: DataFrame, server: MailSource, output_dir: str, manifest_path: str
) -> DataFrame:
    """Export each stored email that has no matching record on the server as ``<id>.eml``.

    The manifest contains the metadata needed to re-import it: ``received_at``, ``keywords``, the ``mailbox_ids`` still
    in the account's latest mailbox listing, and the ``gone_mailbox_ids`` that would have to be recreated.
    """
    stored = read_deduplicated_records(objects, "email").select(
        *EMAIL_KEY, "blob_id", "received_at", "keywords", "mailbox_ids"
    )
    deleted = stored.join(
        server.emails.select(*EMAIL_KEY).distinct(), EMAIL_KEY, "left_anti"
    )
    to_restore = materialize(
        _split_mailbox_ids(
            deleted.withColumn("keywords", members("keywords")), server.mailboxes
        )
    )
    blobs = read_deduplicated_blobs(
        prefilter_by_keys(read_blobs(objects), to_restore, BLOB_KEY)
    )
    return export_emails(
        to_restore,
        blobs,
        output_dir,
        manifest_path,
        *to_restore.drop(*EMAIL_KEY, "blob_id").columns
    )


def _split_mailbox_ids(emails: DataFrame, listings: DataFrame) -> DataFrame:
    """Split each email's ``mailbox_ids`` into those in the latest listing and the remaining ``gone_mailbox_ids``."""
    last_polls = listings.groupBy("account_id").agg(
        F.max("landed_at").alias("last_poll")
    )
    latest_listings = lookup_join(listings, last_polls, ACCOUNT_KEY).filter(
        "landed_at = last_poll"
    )
    existing_mailboxes = latest_listings.selectExpr(
        "account_id", "id AS mailbox_id", "true AS is_listed"
    ).distinct()
    memberships = emails.withColumn("mailbox_id", explode_outer(members("mailbox_ids")))
    joined = lookup_join(
        memberships, existing_mailboxes, ["account_id", "mailbox_id"], "left"
    )
    return joined.groupBy(*emails.drop("mailbox_ids").columns).agg(
        expr(
            "sort_array(collect_list(mailbox_id) FILTER (WHERE is_listed)) AS mailbox_ids"
        ),
        expr(
            "sort_array(collect_list(mailbox_id) FILTER (WHERE is_listed IS NULL)) AS gone_mailbox_ids"
        ),
    )
