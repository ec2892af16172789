"""Data quality checks for landed records and object archives."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    min_by,
    size,
    try_subtract,
    when,
)

from mailcellar.functions.records import (
    content_digest,
    has_keyword,
    is_missing,
    is_safe_id,
    members,
)
from mailcellar.functions.times import EPOCH
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.operators.versions import is_accepted
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY, MAILBOX_KEY, OBJECT_KEY
from mailcellar.sources.objects import Inventory, canonical_path


def rejected_records(emails: DataFrame) -> DataFrame:
    """Return the deduplicated records that are missing an id or blob id, with the rejection ``reason``."""
    reason = concat_ws(
        ",",
        *(
            when(condition, problem)
            for problem, condition in _missing_key_checks().items()
        ),
    )
    return (
        emails.withColumn("reason", reason)
        .filter("reason <> ''")
        .dropDuplicates(["record_no"])
    )


def audit_records(emails: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per email record and ``problem`` that breaks backup keys, export, ordering or mailbox assignment."""
    record_key = ("record_no", *EMAIL_KEY)
    received_at = col("received_at")
    checks = {
        **_missing_key_checks(),
        "unsafe_id": ~is_missing("id") & ~is_safe_id("id"),
        "unsafe_blob_id": ~is_missing("blob_id") & ~is_safe_id("blob_id"),
        "no_time": received_at.isNull(),
        "before_epoch": received_at < EPOCH,
        "future_time": received_at > col("landed_at"),
        "no_mailbox": size(members("mailbox_ids")) == 0,
    }
    unknown_refs = _find_unknown_mailbox_refs(emails, listings).select(
        *record_key, lit("unknown_mailbox").alias("problem")
    )
    return union_by_name(
        emails.select(*record_key, _explode_failed_checks(checks)), unknown_refs
    ).distinct()


def audit_archive(inventory: Inventory, source_blobs: DataFrame) -> DataFrame:
    """Return one row per stored object and ``problem`` that would break a restore."""
    outcomes = inventory.outcomes()
    failed = outcomes.filter(
        "outcome NOT IN ('imported', 'ignored')"
    ).withColumnRenamed("outcome", "problem")
    expected_paths = (
        when(col("kind") == kind, canonical_path(kind, "object_id"))
        for kind in ("email", "blob", "mailbox")
    )
    misplaced = outcomes.filter(
        (col("outcome") == "imported")
        & (col("object_path") != coalesce(*expected_paths))
    )

    emails = inventory.imported("email").select(
        *OBJECT_KEY, "email.blob_id", "email.mailbox_ids"
    )
    blobs = inventory.imported("blob").selectExpr(
        *OBJECT_KEY, "object_id AS blob_id", "digest AS stored_digest"
    )
    mailboxes = inventory.imported("mailbox").select("account_id", "mailbox.id")
    source_digests = source_blobs.select(*BLOB_KEY, content_digest()).distinct()
    findings = {
        "misplaced": misplaced,
        "missing_blob": lookup_join(emails, blobs, BLOB_KEY, "left_anti"),
        "unknown_mailbox": _find_unknown_mailbox_refs(emails, mailboxes)
        .select(*OBJECT_KEY)
        .distinct(),
        "orphan_blob": blobs.join(
            emails.select(*BLOB_KEY).distinct(), BLOB_KEY, "left_anti"
        ),
        "blob_differs": blobs.join(source_digests, BLOB_KEY).filter(
            "digest <> stored_digest"
        ),
    }
    labelled = (
        df.select(*OBJECT_KEY, lit(problem).alias("problem"))
        for problem, df in findings.items()
    )
    return union_by_name(failed.select(*OBJECT_KEY, "problem"), *labelled)


def reconcile_counts(mailboxes: DataFrame, emails: DataFrame) -> DataFrame:
    """Add each mailbox's archived, current and unread email counts, and its ``shortfall`` against the server total."""
    versions = (
        emails.filter(is_accepted())
        .groupBy(*EMAIL_KEY)
        .agg(
            min_by(members("mailbox_ids"), "record_no").alias("archived_in"),
            max_by(members("mailbox_ids"), "record_no").alias("now_in"),
            max_by(has_keyword("$seen"), "record_no").alias("seen"),
        )
    )
    memberships = versions.withColumn(
        "id", explode(array_union("archived_in", "now_in"))
    ).selectExpr(
        *MAILBOX_KEY,
        "int(array_contains(archived_in, id)) AS n_archived",
        "int(array_contains(now_in, id)) AS n_current",
        "int(array_contains(now_in, id) AND NOT seen) AS n_unread",
    )
    count_columns = ["n_archived", "n_current", "n_unread"]
    with_counts = mailboxes.join(
        memberships.groupBy(*MAILBOX_KEY).agg(*sums(*count_columns)),
        MAILBOX_KEY,
        "left",
    )
    return with_counts.fillna(0, count_columns).withColumn(
        "shortfall", try_subtract("total_emails", "n_current")
    )


def _missing_key_checks() -> dict[str, Column]:
    return {"missing_id": is_missing("id"), "missing_blob_id": is_missing("blob_id")}


def _explode_failed_checks(checks: Mapping[str, Column]) -> Column:
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in checks.items()))
        )
    ).alias("problem")


def _find_unknown_mailbox_refs(emails: DataFrame, mailboxes: DataFrame) -> DataFrame:
    memberships = emails.withColumn("mailbox_id", explode(members("mailbox_ids")))
    mailbox_keys = mailboxes.select(
        "account_id", col("id").alias("mailbox_id")
    ).distinct()
    return lookup_join(memberships, mailbox_keys, mailbox_keys.columns, "left_anti")
