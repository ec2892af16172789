"""Deduplicate redelivered records. Emails keep their first version and mailboxes keep their latest."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from mailcellar.functions.records import members
from mailcellar.operators.partitioning import PART, KeySample
from mailcellar.operators.ranking import first_per_group
from mailcellar.operators.scans import prefilter_by_keys
from mailcellar.operators.skew import MAX_GROUP_ROWS, lookup_join, split_by_group_size
from mailcellar.operators.totals import union_by_name
from mailcellar.schemas import EMAIL_KEY, MAILBOX_KEY


def is_accepted() -> Column:
    """Return a predicate that is true if a record has both an id and a blob id, and false or null otherwise."""
    return expr("id <> '' AND blob_id <> ''")


def first_versions(emails: DataFrame) -> DataFrame:
    """Return the first accepted record for each email, which is the version the archive stores."""
    return first_per_group(emails.filter(is_accepted()), EMAIL_KEY, ["record_no"])


def first_versions_in_ranges(emails: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the ``first_versions`` not in ``existing_keys``, range-partitioned by key.

    Deduplication, the existing-key check and the write share a single shuffle. Only hot keys, with enough
    duplicates to skew their partition, are deduplicated beforehand.
    """
    non_skewed, skewed = split_by_group_size(
        emails.filter(is_accepted()), EMAIL_KEY, MAX_GROUP_ROWS
    )
    records = (
        non_skewed if skewed is None else non_skewed.unionByName(first_versions(skewed))
    )
    ranges = KeySample.of(records, EMAIL_KEY).ranges(EMAIL_KEY)
    partitioned = ranges.deal(
        union_by_name(
            records, existing_keys.select(*EMAIL_KEY, lit(True).alias("is_known"))
        )
    )
    deduplicated = first_per_group(
        partitioned, [*EMAIL_KEY, PART], [desc("is_known"), "record_no"]
    )
    return deduplicated.filter(isnull("is_known")).select(emails.columns)


def first_versions_since(emails: DataFrame, since: datetime) -> DataFrame:
    """Return the ``first_versions`` received at or after ``since``, pushing the filter down to the scan.

    For older and undated records, only the keys are read, and only those that might precede a recent version are kept.
    """
    is_recent = col("received_at") >= since
    recent = emails.filter(is_recent)
    older_or_undated = emails.filter(~is_recent | isnull("received_at"))
    candidates = prefilter_by_keys(
        older_or_undated.select(*EMAIL_KEY, "blob_id", "record_no"), recent, EMAIL_KEY
    )
    return first_versions(union_by_name(recent, candidates)).filter(is_recent)


def current_versions(emails: DataFrame) -> DataFrame:
    """Return the latest accepted record for each email, which reflects its current state on the server."""
    return first_per_group(emails.filter(is_accepted()), EMAIL_KEY, [desc("record_no")])


def current_mailboxes(listings: DataFrame) -> DataFrame:
    """Return the latest version of every mailbox ever listed."""
    return first_per_group(listings, MAILBOX_KEY, [desc("record_no")])


def mailbox_histories(listings: DataFrame) -> DataFrame:
    """Return the latest version of each mailbox with its first-seen and last-seen timestamps."""
    landed_at = col("landed_at")
    return merge_mailbox_histories(
        listings.withColumns({"first_seen_at": landed_at, "last_seen_at": landed_at})
    )


def merge_mailbox_histories(histories: DataFrame) -> DataFrame:
    """Merge histories into one row per mailbox, regardless of order or duplicates. A null ``record_no`` is oldest."""
    value_columns = [
        name
        for name in histories.columns
        if name not in (*MAILBOX_KEY, "first_seen_at", "last_seen_at")
    ]
    merged = histories.groupBy(*MAILBOX_KEY).agg(
        max_by(struct(*value_columns), struct("record_no")).alias("newest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return merged.select(*MAILBOX_KEY, "newest.*", "first_seen_at", "last_seen_at")


def with_vanished(histories: DataFrame) -> DataFrame:
    """Flag mailboxes as ``vanished`` if their latest version predates their account's latest listing."""
    last_polls = histories.groupBy("account_id").agg(
        F.max("last_seen_at").alias("last_poll")
    )
    flagged = lookup_join(histories, last_polls, ["account_id"]).withColumn(
        "vanished", expr("landed_at < last_poll")
    )
    return flagged.drop("last_poll")


def merge_keeping_history(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join archived and current server emails, recording the server-side change in ``state``.

    The stored version takes precedence when both sides have an email, so deletes and moves never reach the archive.
    """
    record = struct("blob_id", "subject", "mailbox_ids", "keywords")
    joined = stored.select(*EMAIL_KEY, record.alias("stored")).join(
        current.select(*EMAIL_KEY, record.alias("source")), EMAIL_KEY, "full"
    )
    state = (
        when(isnull("source"), "deleted_at_source")
        .when(isnull("stored"), "new")
        .when(members("stored.mailbox_ids") != members("source.mailbox_ids"), "moved")
        .otherwise("unmoved")
    )
    merged = joined.select(
        *EMAIL_KEY, state.alias("state"), coalesce("stored", "source").alias("kept")
    )
    return merged.select(*EMAIL_KEY, "state", "kept.*")
