"""Standing search alerts: notify users when new mail matches one of their earlier searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from mailcellar.functions.records import null_to_empty
from mailcellar.jobs.archive import (
    EMAILS,
    MISSING_BLOBS,
    add_emails,
    record_missing_blobs,
)
from mailcellar.jobs.compaction import auto_compact
from mailcellar.operators.absence import MissingBlobs
from mailcellar.operators.scans import prefilter_if_large
from mailcellar.operators.skew import lookup_join
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.batch import find_batch_matches
from mailcellar.search.index import build_postings
from mailcellar.search.spans import PreparedSearches, prepare_searches
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store, Table
from mailcellar.streaming.feeds import start_foreach_batch

ALERTS = Table(
    "alerts",
    "request_id bigint, id string, account_id bigint, landed_at timestamp, subject string",
    order=("request_id", "id"),
)


def prepare_standing_searches(validated_requests: DataFrame) -> PreparedSearches:
    """Read the requests with status ``ok`` once and prepare them for reuse across micro-batches."""
    ok_requests = validated_requests.filter("status = 'ok'")
    return prepare_searches(
        ok_requests.selectExpr(
            "request_id AS search_id", "account_id", "query_text", "asked_at"
        )
    )


def start_alerts(
    emails: DataFrame,
    landing: LandingZone,
    searches: PreparedSearches,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``ALERTS`` each streamed email that matches a standing search and landed after it was submitted.

    Each micro-batch is indexed separately and queried like any other index. Alerts are committed atomically with
    the emails that triggered them, so later email versions and replayed batches do not create duplicate alerts.
    An email whose blob has not landed yet is retried in each subsequent batch.
    """

    def write_alerts(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, folder)
        blobs = landing.blobs
        new_emails = add_emails(store, batch_df)
        previously_missing = store.read(MISSING_BLOBS)
        pending = previously_missing.unionByName(new_emails)
        run_concurrently(
            store.spark,
            lambda: store.append(ALERTS, _build_alerts(pending, blobs, searches)),
            lambda: record_missing_blobs(
                store,
                new_emails,
                previously_missing,
                MissingBlobs(pending, prefilter_if_large(blobs, pending, BLOB_KEY)),
            ),
        )
        store.commit()
        auto_compact(store, [EMAILS, MISSING_BLOBS, ALERTS])

    return start_foreach_batch(
        emails, write_alerts, f"{folder}/checkpoints/alerts", interval
    )


def _build_alerts(
    emails: DataFrame, blobs: DataFrame, searches: PreparedSearches
) -> DataFrame:
    active_spans = searches.spans.filter(
        col("asked_at") < emails.agg(F.max("landed_at")).scalar()
    )
    matches = find_batch_matches(
        build_postings(emails, blobs, searches.fields),
        searches._replace(spans=active_spans),
    )
    search_times = active_spans.select("search_id", "asked_at").distinct()
    alerts = lookup_join(
        lookup_join(matches, emails, EMAIL_KEY), search_times, ["search_id"]
    ).filter("landed_at > asked_at")
    return alerts.withColumns(
        {"request_id": col("search_id"), "subject": null_to_empty("subject")}
    )
