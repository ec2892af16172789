"""Streaming monitors for a running backup: mail volume, ingestion delay and outstanding downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, isnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from mailcellar.functions.times import utc_date
from mailcellar.jobs.compaction import auto_compact
from mailcellar.operators.scans import find_new_rows, prefilter_if_large
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.operators.versions import first_versions, is_accepted
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.sources.store import Store, Table
from mailcellar.streaming.feeds import start_foreach_batch

LATE_AFTER_SECONDS = 3600


def _sum_volumes(volumes: DataFrame) -> DataFrame:
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return volumes.groupBy("account_id", "received_date").agg(
        *sums("n_emails", "n_late"), max_delay
    )


def _compute_download_statuses(sightings: DataFrame) -> DataFrame:
    first_seen = sightings.groupBy(*BLOB_KEY).agg(
        F.min("first_named_at").alias("first_named_at"),
        F.min("blob_landed_at").alias("blob_landed_at"),
    )
    status = (
        when(isnull("blob_landed_at"), "missing")
        .when(isnull("first_named_at"), "orphan")
        .when(
            unix_micros("blob_landed_at") - unix_micros("first_named_at")
            > LATE_AFTER_SECONDS * 10**6,
            "late",
        )
        .otherwise("on_time")
    )
    return first_seen.withColumn("status", status)


ARRIVALS = Table(
    "arrivals",
    "account_id bigint, id string, received_at timestamp, landed_at timestamp",
    order=EMAIL_KEY,
)
DAILY_VOLUME = Table(
    "daily_volume",
    "account_id bigint, received_date string, n_emails bigint, n_late bigint, max_delay_seconds bigint",
    order=("account_id", "received_date"),
    merge=_sum_volumes,
)
DOWNLOADS = Table(
    "downloads",
    "account_id bigint, blob_id string, first_named_at timestamp, blob_landed_at timestamp, status string",
    order=BLOB_KEY,
    merge=_compute_download_statuses,
)


def start_volume_monitor(
    emails: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``DAILY_VOLUME`` from a stream. Counts are committed with their emails to prevent double counting."""
    delay_seconds = floor(
        (unix_micros("landed_at") - unix_micros("received_at")).cast("decimal(20, 0)")
        / 10**6
    )

    def update_daily_volume(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, folder)
        new_emails = find_new_rows(
            store.read(ARRIVALS), first_versions(batch_df), EMAIL_KEY
        )
        volumes = store.append(ARRIVALS, new_emails).select(
            "account_id",
            coalesce(utc_date("received_at"), lit("unknown")).alias("received_date"),
            lit(1).alias("n_emails"),
            (delay_seconds > LATE_AFTER_SECONDS).cast("int").alias("n_late"),
            delay_seconds.cast("bigint").alias("max_delay_seconds"),
        )
        store.append(DAILY_VOLUME, _sum_volumes(volumes))
        store.commit()
        auto_compact(store, [ARRIVALS, DAILY_VOLUME])

    return start_foreach_batch(
        emails, update_daily_volume, f"{folder}/checkpoints/volume", interval
    )


def start_download_monitor(
    emails: DataFrame, blobs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``DOWNLOADS`` from the email and blob streams. Each micro-batch upserts only the affected statuses.

    A stream-stream outer join requires a watermark, which would drop late rows, and without one Spark's state
    would grow with every blob ever seen. The table holds the state instead, so a status can be updated at any time.
    """
    sightings = union_by_name(
        emails.filter(is_accepted()).selectExpr(
            *BLOB_KEY, "landed_at AS first_named_at"
        ),
        blobs.selectExpr(*BLOB_KEY, "landed_at AS blob_landed_at"),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, folder)
        blob_keys = batch_df.select(*BLOB_KEY).distinct()
        existing = prefilter_if_large(store.read(DOWNLOADS), batch_df, BLOB_KEY).join(
            blob_keys, BLOB_KEY, "left_semi"
        )
        store.append(
            DOWNLOADS, _compute_download_statuses(union_by_name(batch_df, existing))
        )
        store.commit()
        auto_compact(store, [DOWNLOADS])

    return start_foreach_batch(
        sightings, upsert_batch, f"{folder}/checkpoints/downloads", interval
    )
