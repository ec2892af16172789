"""Tests that streaming output is independent of micro-batch boundaries and that batch replay is idempotent."""

import pytest
from pyspark.errors import StreamingQueryException

from mailcellar import schemas
from mailcellar.jobs import archive as tables
from mailcellar.operators.versions import first_versions
from mailcellar.search.index import FIELD_STATS, POSTINGS, STORED_DOCUMENTS
from mailcellar.search.requests import validate_requests
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store
from mailcellar.streaming import alerts, archiving, monitors
from mailcellar.streaming.feeds import read_feed
from mailcellar.streaming.replay import replay
from tests.builders import account, blob, email, search_request, write_landing
from tests.compare import rows

JOBS = {
    "backup": (
        lambda landing, feed, store_dir: archiving.start_backup(
            feed("emails"), landing, store_dir
        ),
        [
            tables.EMAILS,
            tables.BLOBS,
            tables.MAILBOXES,
            tables.PROGRESS,
            tables.REJECTED_RECORDS,
            POSTINGS,
        ],
    ),
    "mailboxes": (
        lambda landing, feed, store_dir: archiving.start_mailbox_upserts(
            feed("mailboxes"), store_dir
        ),
        [tables.MAILBOXES],
    ),
    "index": (
        lambda landing, feed, store_dir: archiving.start_indexing(
            feed("blobs"), first_versions(landing.emails), store_dir
        ),
        [POSTINGS, STORED_DOCUMENTS, FIELD_STATS],
    ),
    "volume": (
        lambda landing, feed, store_dir: monitors.start_volume_monitor(
            feed("emails"), store_dir
        ),
        [monitors.DAILY_VOLUME],
    ),
    "downloads": (
        lambda landing, feed, store_dir: monitors.start_download_monitor(
            feed("emails"), feed("blobs"), store_dir
        ),
        [monitors.DOWNLOADS],
    ),
    "alerts": (
        lambda landing, feed, store_dir: alerts.start_alerts(
            feed("emails"), landing, load_standing_searches(landing), store_dir
        ),
        [alerts.ALERTS],
    ),
}


def load_standing_searches(landing):
    return alerts.prepare_standing_searches(
        validate_requests(landing.search_requests, landing.accounts)
    )


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    (start, output_tables), landing, store_dir = (
        JOBS[name],
        LandingZone(spark, awkward_dir),
        str(tmp_path / "store"),
    )

    def create_feed(table):
        getattr(landing, table).write.mode("ignore").parquet(str(tmp_path / table))
        return read_feed(spark, str(tmp_path / table), getattr(schemas, table.upper()))

    def commit_then_fail(store, original_commit=Store.commit):
        original_commit(store)
        raise RuntimeError("stopped before Spark could note the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        start(landing, create_feed, store_dir).awaitTermination()
    rows_before_replay = [
        rows(Store(spark, store_dir).read(table)) for table in output_tables
    ]

    start(landing, create_feed, store_dir).awaitTermination()

    assert Store(spark, store_dir).version == 2
    assert all(rows_before_replay)
    assert [
        rows(Store(spark, store_dir).read(table)) for table in output_tables
    ] == rows_before_replay


@pytest.mark.parametrize(
    ("start", "names", "kept"),
    [
        (archiving.start_mailbox_upserts, ["mailboxes"], tables.MAILBOXES),
        (monitors.start_download_monitor, ["emails", "blobs"], monitors.DOWNLOADS),
    ],
)
def test_output_is_independent_of_arrival_order(
    spark, sample_dir, tmp_path, start, names, kept
):
    def replay_in_order(order_expr):
        store_dir = str(tmp_path / order_expr[:3])
        feeds = [
            getattr(LandingZone(spark, sample_dir), name).selectExpr(
                "*", f"{order_expr} AS turn"
            )
            for name in names
        ]
        replay(feeds, "turn", lambda *streams: start(*streams, store_dir))
        assert Store(spark, store_dir).version == 3
        return rows(Store(spark, store_dir).read(kept))

    assert (
        replay_in_order("landed_at")
        == replay_in_order("-unix_micros(landed_at)")
        == replay_in_order("hash(landed_at)")
    )


def test_max_files_limits_micro_batch_size(spark, sample_dir, tmp_path):
    LandingZone(spark, sample_dir).mailboxes.repartition(5).write.parquet(
        str(tmp_path / "feed")
    )
    mailbox_stream = read_feed(
        spark, str(tmp_path / "feed"), schemas.MAILBOXES, max_files=2
    )

    archiving.start_mailbox_upserts(
        mailbox_stream, str(tmp_path / "store")
    ).awaitTermination()

    assert Store(spark, str(tmp_path / "store")).version == 3


def test_running_backup_ingests_late_arriving_blobs(spark, tmp_path):
    source = LandingZone(
        spark, write_landing(tmp_path / "all", emails=[email("a"), email("b")])
    )
    landing = LandingZone(spark, write_landing(tmp_path / "landing"))
    feed_dir = str(tmp_path / "feed")
    archive_dir = str(tmp_path / "archive")
    source.emails.filter("id = 'a'").write.parquet(feed_dir)
    query = archiving.start_backup(
        read_feed(spark, feed_dir, schemas.EMAILS),
        landing,
        archive_dir,
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        write_landing(tmp_path / "landing", blobs=[blob("Ba")])
        source.emails.filter("id = 'b'").write.mode("append").parquet(feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows(
        Store(spark, archive_dir).read(tables.MISSING_BLOBS).select("id", "blob_id")
    ) == [("b", "Bb")]


def test_email_triggers_alert_once_when_blob_arrives_late(spark, tmp_path):
    search_tables = {
        "mail_accounts": [account()],
        "search_requests": [search_request("hi")],
    }
    source = LandingZone(
        spark, write_landing(tmp_path / "all", emails=[email("a")], **search_tables)
    )
    searches = load_standing_searches(source)
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "alerts")
    alerts_per_run = []
    for blobs in ([], [blob("Ba", "hi")], [blob("Ba", "hi")]):
        landing = LandingZone(spark, write_landing(tmp_path / "landing", blobs=blobs))
        source.emails.write.mode("append").parquet(feed_dir)
        alerts.start_alerts(
            read_feed(spark, feed_dir, schemas.EMAILS), landing, searches, store_dir
        ).awaitTermination()
        alerts_per_run.append(
            rows(Store(spark, store_dir).read(alerts.ALERTS).select("request_id", "id"))
        )

    assert alerts_per_run == [[], [(1, "a")], [(1, "a")]]
