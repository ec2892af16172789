"""Report on archive contents, storage usage and duplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    max_by,
    struct,
    when,
    zeroifnull,
)

from mailcellar.functions.records import content_digest, size_bytes
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.files import list_files, with_contents
from mailcellar.sources.objects import (
    has_kind,
    filter_importable,
    parse_objects,
    filter_recognized_paths,
)


def latest_email(email: Column) -> Column:
    """Build an aggregate for the id, time and subject of the last email received. Ties go to the greatest id."""
    fields = struct(
        *(
            email[name].alias(f"last_{name}")
            for name in ("id", "received_at", "subject")
        )
    )
    return max_by(
        fields,
        when(
            email["received_at"].isNotNull(), struct(email["received_at"], email["id"])
        ),
    )


def object_archive_status(objects: DataFrame) -> DataFrame:
    """Return the importable object totals, latest email and watermark for each account with a valid object."""
    return _aggregate_status(objects.select("*", size_bytes()))


def object_folder_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``object_archive_status`` for a folder. Sizes come from the file listing, so no message is opened."""
    return _aggregate_status(
        with_contents(
            filter_recognized_paths(list_files(spark, folder)),
            folder,
            only=~has_kind("blob"),
        )
    )


def _aggregate_status(objects_with_sizes: DataFrame) -> DataFrame:
    kind = col("kind")
    importable = filter_importable(parse_objects(objects_with_sizes))
    totals = importable.groupBy("account_id").agg(
        count_if(kind == "email").alias("n_emails"),
        count_if(kind == "blob").alias("n_blobs"),
        count_if(kind == "mailbox").alias("n_mailboxes"),
        F.sum(when(kind == "blob", col("size_bytes")).otherwise(0)).alias("blob_bytes"),
        latest_email(col("email")).alias("latest"),
        F.max("progress.last_processed_date").alias("last_processed_date"),
    )
    return totals.select(
        "account_id",
        "n_emails",
        "n_blobs",
        "n_mailboxes",
        "blob_bytes",
        "latest.*",
        "last_processed_date",
    )


def storage_by_account(emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute storage usage for each account that has emails.

    ``mail_bytes`` counts a message once per email and ``stored_bytes`` once per blob. ``shared_bytes`` is the
    portion of ``stored_bytes`` that another account also stores.
    """
    blob_refs = emails.groupBy(*BLOB_KEY).agg(count("*").alias("n_emails"))
    blob_digests = blobs.select(*BLOB_KEY, size_bytes(), content_digest()).distinct()
    blob_usage = blob_refs.join(blob_digests, BLOB_KEY, "left").fillna(
        {"size_bytes": 0}
    )
    totals = blob_usage.groupBy("account_id").agg(
        F.sum("n_emails").alias("n_emails"),
        count("digest").alias("n_blobs"),
        F.sum(col("n_emails") * col("size_bytes")).alias("mail_bytes"),
        F.sum("size_bytes").alias("stored_bytes"),
    )

    # Subtract the bytes unique to one account to avoid joining heavily duplicated messages back to their accounts.
    per_digest = blob_usage.groupBy("digest").agg(
        when(F.min("account_id") == F.max("account_id"), F.min("account_id")).alias(
            "account_id"
        ),
        F.sum("size_bytes").alias("size_bytes"),
    )
    unshared = per_digest.groupBy("account_id").agg(
        F.sum("size_bytes").alias("unshared_bytes")
    )
    shared_bytes = col("stored_bytes") - zeroifnull("unshared_bytes")
    return totals.join(unshared, "account_id", "left").select(
        *totals.columns, shared_bytes.alias("shared_bytes")
    )


def find_duplicate_message_ids(emails: DataFrame) -> DataFrame:
    """Return the Message-IDs shared by multiple emails, within or across accounts."""
    with_message_id = emails.withColumn("message_id", get("message_id", 0)).filter(
        "message_id <> ''"
    )
    per_account = with_message_id.groupBy("message_id", "account_id").agg(
        count("*").alias("n_emails"),
        count_distinct("blob_id").alias("n_blobs"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    per_message_id = per_account.groupBy("message_id").agg(
        F.sum("n_emails").alias("n_emails"),
        count("*").alias("n_accounts"),
        F.sum("n_blobs").alias("n_blobs"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return per_message_id.filter("n_emails > 1")
