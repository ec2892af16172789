"""Watermarks and the cursors from which backups resume.

A watermark table has ``account_id`` and ``last_processed_date``. An account without a row has never been backed
up and starts at the Unix epoch. A null watermark means it was unreadable: guessing could skip mail, so no emails
are processed for that account.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from mailcellar.functions.times import EPOCH, utc_date
from mailcellar.operators.paging import page_size
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.versions import is_accepted
from mailcellar.schemas import EMAIL_KEY

# Receipt times have one-second precision, so more mail can still arrive in the same second as the watermark.
OVERLAP = timedelta(seconds=1)


def with_cursor(
    df: DataFrame, marks: DataFrame, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Add the account's ``last_processed_date``, ``mark_status`` (none, unreadable or ok) and ``resume_from``."""
    marks_with_status = marks.selectExpr(
        "account_id",
        "last_processed_date",
        "if(last_processed_date IS NULL, 'unreadable', 'ok') AS mark_status",
    )
    resume_from = when(isnull("mark_status"), EPOCH).otherwise(
        col("last_processed_date") - _interval(overlap)
    )
    joined = lookup_join(df, marks_with_status, ["account_id"], "left").withColumn(
        "resume_from", resume_from
    )
    return joined.fillna({"mark_status": "none"})


def filter_from_cursor(
    emails: DataFrame, marks: DataFrame, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return the rows at or after the cursor, which the next backup reads. Excludes rows without a receipt time."""
    return (
        with_cursor(emails, marks, overlap)
        .filter("received_at >= resume_from")
        .select(emails.columns)
    )


def filter_behind_cursor(
    emails: DataFrame, marks: DataFrame, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return the rows that no future backup will read, for accounts with a known cursor."""
    is_behind_cursor = (
        "resume_from IS NOT NULL AND (received_at IS NULL OR received_at < resume_from)"
    )
    return (
        with_cursor(emails, marks, overlap)
        .filter(is_behind_cursor)
        .select(emails.columns)
    )


def find_skipped_emails(
    emails: DataFrame, marks: DataFrame, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return rows ``filter_from_cursor`` drops, with the ``reason`` and whole ``seconds_late`` behind the watermark."""
    skipped = with_cursor(emails, marks, overlap).filter(
        "(received_at >= resume_from) IS NOT TRUE"
    )
    reason = "CASE WHEN received_at IS NULL THEN 'no_time' WHEN resume_from IS NULL THEN 'stalled' ELSE 'too_old' END"
    seconds_late = (
        "(unix_micros(last_processed_date) - unix_micros(received_at)) div 1000000"
    )
    return skipped.select(
        *emails.columns,
        expr(reason).alias("reason"),
        expr(seconds_late).alias("seconds_late")
    )


def latest_marks(marks: DataFrame) -> DataFrame:
    """Return one watermark per account, taking the maximum so that it never moves backwards."""
    return marks.groupBy("account_id").agg(
        F.max("last_processed_date").alias("last_processed_date")
    )


def compute_watermarks(emails: DataFrame) -> DataFrame:
    """Return the latest receipt time for each account that has one."""
    return latest_marks(
        emails.selectExpr("account_id", "received_at AS last_processed_date").dropna()
    )


def compute_daily_watermarks(emails: DataFrame) -> DataFrame:
    """Compute the watermark after each UTC landing date. The window runs over one row per account and day."""
    batches = emails.groupBy(
        "account_id", utc_date("landed_at").alias("batch_date")
    ).agg(
        count_distinct(when(is_accepted(), col("record_no"))).alias("n_records"),
        F.max(when(is_accepted(), col("received_at"))).alias("batch_latest"),
    )
    window = Window.partitionBy("account_id").orderBy("batch_date")
    daily_marks = batches.withColumn(
        "last_processed_date", F.max("batch_latest").over(window)
    )
    watermark = col("last_processed_date")
    return daily_marks.withColumn(
        "advanced", ~watermark.eqNullSafe(lag(watermark).over(window))
    )


def count_missed_by_overlap(
    emails: DataFrame, overlaps: Sequence[timedelta]
) -> DataFrame:
    """Count, per account and overlap, the emails that a backup at the end of every UTC day would miss.

    Watermarks do not depend on the overlap, so one pass computes how far behind its watermark each email landed.
    Emails with a missing or pre-1970 receipt time are counted separately as ``n_undated``.
    """
    received_at = when(col("received_at") >= EPOCH, col("received_at")).alias(
        "received_at"
    )
    deliveries = emails.filter(is_accepted()).select(
        *EMAIL_KEY, received_at, utc_date("landed_at").alias("day")
    )
    daily_latest = deliveries.groupBy("account_id", "day").agg(
        F.max("received_at").alias("latest")
    )
    preceding_days = (
        Window.partitionBy("account_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = daily_latest.withColumn(
        "mark", coalesce(F.max("latest").over(preceding_days), lit(EPOCH))
    )
    min_lateness = F.min(unix_micros("mark") - unix_micros("received_at")).alias(
        "micros_behind"
    )
    per_email = (
        lookup_join(deliveries, marks, ["account_id", "day"])
        .groupBy(*EMAIL_KEY)
        .agg(min_lateness)
    )

    seconds = lit(sorted({int(overlap.total_seconds()) for overlap in overlaps})).cast(
        "array<bigint>"
    )
    return (
        per_email.withColumn("overlap_seconds", explode(seconds))
        .groupBy("account_id", "overlap_seconds")
        .agg(
            count("*").alias("n_emails"),
            count_if(col("micros_behind") > col("overlap_seconds") * 10**6).alias(
                "n_missed"
            ),
            count_if(isnull("micros_behind")).alias("n_undated"),
        )
    )


def summarize_pending_work(
    accounts: DataFrame, marks: DataFrame, emails: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count each account's emails at or after the cursor, the server pages they fill and its current mailboxes."""
    pending_emails = filter_from_cursor(
        emails.filter("id <> ''").select("account_id", "id", "received_at"), marks
    )
    pending_counts = pending_emails.groupBy("account_id").agg(
        count_distinct("id").alias("n_pending")
    )
    polls = listings.groupBy("account_id", "landed_at").agg(
        count_distinct("id").alias("n_listed")
    )
    latest_poll = polls.groupBy("account_id").agg(
        max_by("n_listed", "landed_at").alias("n_mailboxes")
    )
    joined = (
        with_cursor(accounts, marks)
        .join(pending_counts, "account_id", "left")
        .join(latest_poll, "account_id", "left")
    )
    n_pending = when(isnotnull("resume_from"), zeroifnull("n_pending"))
    return joined.select(
        "account_id",
        "resume_from",
        n_pending.alias("n_pending"),
        page_size().alias("page_size"),
        ceil(n_pending / page_size()).alias("n_pages"),
        zeroifnull("n_mailboxes").alias("n_mailboxes"),
    )


def _interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))
