"""Test incremental ingestion: runs read new files regardless of row age, and reread consumed files only as needed."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from mailcellar.functions.times import EPOCH
from mailcellar.jobs import archive as tables
from mailcellar.jobs import sliced_blobs
from mailcellar.jobs.backup import (
    backfill,
    run_backup,
    run_backup_in_slices,
    write_data,
)
from mailcellar.jobs.intake import SourceReader
from mailcellar.plans.records import lookup_blob
from mailcellar.search.index import POSTINGS, STORED_DOCUMENTS
from mailcellar.sources.deliveries import CONSUMED_FILES, IncrementalSource
from mailcellar.sources.directory import update_directory
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store
from tests.builders import (
    JANUARY,
    MAY,
    account,
    utc_datetime,
    blob,
    append_delivery,
    email,
    fetch_request,
    mailbox,
    write_landing,
)
from tests.compare import assert_rows, collect_column, rows
from tests.probes import MANY_FILES_CONF, input_files, corrupt_files

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


@pytest.fixture
def feed(tmp_path):
    """Create a landing zone with one directory per mail table, at a path that requires URI escaping."""
    landing_dir = tmp_path / "100% landed"
    write_landing(landing_dir, as_folders=True, mail_accounts=[account(1), account(2)])
    return landing_dir


@pytest.fixture
def back_up(spark, feed, tmp_path):
    def run(job=run_backup, *args):
        return job(LandingZone(spark, str(feed)).mail, str(tmp_path / "archive"), *args)

    return run


def collect_email_states(archive):
    return rows(
        tables.get_email_states(archive).select("id", "run_no", "blob_run", "indexed")
    )


def test_backs_up_late_arriving_files_and_skips_consumed_files(feed, back_up):
    initial_files = append_delivery(
        feed, emails=[email("a", MAY, landed_at=MAY)], blobs=[blob("Ba", landed_at=MAY)]
    )
    initial_files += append_delivery(feed, mailboxes=[mailbox("in", landed_at=MAY)])
    back_up()
    corrupt_files(initial_files)

    late_fields = {"account_id": 2, "landed_at": JANUARY}
    append_delivery(
        feed,
        "{late}[1]",
        emails=[email("b", **late_fields)],
        blobs=[blob("Bb", **late_fields)],
    )
    append_delivery(feed, mailboxes=[mailbox("x", **late_fields)])
    archive = back_up()

    assert collect_email_states(archive) == [("a", 1, 1, True), ("b", 2, 2, True)]
    assert collect_column(archive.read(tables.MAILBOXES), "id") == ["in", "x"]
    run_log_df = archive.read(tables.RUN_LOG).select(
        "run_no", "account_id", "n_mailboxes"
    )
    assert rows(run_log_df) == [(1, 1, 1), (1, 2, 0), (2, 1, 1), (2, 2, 1)]


def test_run_without_new_data_reads_no_landed_files_or_archived_mail(feed, back_up):
    landed_files = append_delivery(
        feed,
        emails=[email("a"), email("lacks_blob")],
        blobs=[blob("Ba")],
        mailboxes=[mailbox("in")],
    )
    archive = back_up()
    mail_tables = (
        tables.EMAILS,
        tables.BLOBS,
        tables.MAILBOXES,
        POSTINGS,
        STORED_DOCUMENTS,
    )
    corrupt_files(
        [
            *landed_files,
            *(
                file
                for table in mail_tables
                for file in input_files(archive.read(table))
            ),
        ]
    )

    run_log_df = (
        back_up()
        .read(tables.RUN_LOG)
        .filter("account_id = 1")
        .select("run_no", "n_emails", "n_mailboxes")
    )

    assert rows(run_log_df) == [(1, 2, 1), (2, 0, 1)]


def test_initial_watermark_at_epoch_lets_next_run_ingest_previous_second(feed, back_up):
    append_delivery(
        feed,
        emails=[
            email("zero", EPOCH),
            email("before", EPOCH - SECOND),
            email("long_before", EPOCH - DAY),
        ],
    )
    back_up()
    assert rows(back_up().read(tables.EMAILS).select("id", "run_no")) == [
        ("before", 2),
        ("zero", 1),
    ]


def test_skipped_mail_is_reported_until_ingested_by_wider_overlap_or_backfill(
    feed, back_up
):
    def collect_skipped(archive):
        return rows(
            tables.get_pending_skipped_records(archive).select(
                "id", "reason", "seconds_late"
            )
        )

    append_delivery(feed, emails=[email("a", MAY)])
    back_up()
    late_emails = [
        email("a", JANUARY),
        email("day", MAY - DAY),
        email("week", MAY - 7 * DAY),
        email("undated", None),
    ]
    append_delivery(feed, emails=late_emails, blobs=[blob("Bday"), blob("Bweek")])

    still_skipped = [("undated", "no_time", None), ("week", "too_old", 604_800)]
    assert collect_skipped(back_up()) == [("day", "too_old", 86_400), *still_skipped]
    assert collect_skipped(back_up(run_backup, DAY)) == still_skipped
    archive = back_up(backfill)
    assert not rows(archive.read(tables.PASSED_OVER))
    assert collect_email_states(archive)[1:] == [
        ("day", 3, 3, True),
        ("undated", 4, None, False),
        ("week", 4, 4, True),
    ]


def test_file_is_consumed_only_after_commit_and_reprocessed_when_overwritten(
    spark, feed, back_up, tmp_path
):
    append_delivery(feed, "part", emails=[email("a")])
    write_data(
        Store(spark, str(tmp_path / "archive")), LandingZone(spark, str(feed)).mail
    )
    assert collect_column(back_up().read(tables.EMAILS), "id") == ["a"]

    append_delivery(feed, "part", emails=[email("a"), email("b")])
    archive = back_up()

    assert collect_column(archive.read(tables.EMAILS), "id") == ["a", "b"]
    assert collect_column(
        archive.read(CONSUMED_FILES).filter("endswith(file_path, '/part.parquet')"),
        "run_no",
    ) == [1, 2]


def test_replayed_run_defers_remaining_rows_to_next_run(spark, feed, tmp_path):
    earlier_mailboxes = [
        mailbox("in"),
        mailbox("old"),
        mailbox("in", landed_at=utc_datetime("2024-04-01")),
    ]
    append_delivery(
        feed, mailboxes=[*earlier_mailboxes, mailbox("in", name="New", landed_at=MAY)]
    )
    source = LandingZone(spark, str(feed)).mail_without_search
    archive_dir = str(tmp_path / "archive")
    archive = run_backup(source.as_of(MAY), archive_dir)

    assert collect_column(
        SourceReader(archive, source).new_rows("mailboxes"), "name"
    ) == ["New"]
    assert (
        SourceReader(archive, replace(source, mailboxes=source.mailboxes.limit(9)))
        .new_rows("mailboxes")
        .count()
        == 4
    )

    archive = run_backup(source, archive_dir)
    history_df = archive.read(tables.MAILBOXES).select(
        "id", "name", "first_seen_at", "last_seen_at"
    )
    assert_rows(
        history_df, [("in", "New", JANUARY, MAY), ("old", "Old", JANUARY, JANUARY)]
    )
    assert not SourceReader(archive, source).has_new("mailboxes")
    assert tables.upsert_mailboxes(archive, source.as_of(MAY).mailboxes).isEmpty()


def test_fetching_early_arriving_blob_reads_only_its_file(feed, back_up):
    files = [
        append_delivery(feed, blobs=[blob(f"B{number}")])[0] for number in range(5)
    ]
    back_up()
    corrupt_files(files[:3])
    files[4].unlink()
    append_delivery(feed, emails=[email("3"), email("4")])

    assert collect_email_states(back_up()) == [("3", 2, 2, True), ("4", 2, None, False)]


def test_blob_missing_from_another_source_is_looked_up_in_consumed_files(
    spark, feed, back_up
):
    append_delivery(feed, blobs=[blob("Ba")])
    archive_dir = back_up().folder
    append_delivery(feed, emails=[email("a")])
    source = LandingZone(spark, str(feed)).mail
    run_backup(replace(source, blobs=source.blobs.limit(0)), archive_dir)

    assert collect_email_states(back_up()) == [("a", 2, 3, True)]


def test_sliced_backup_reads_each_blob_file_once(feed, back_up, monkeypatch):
    for day in range(8):
        append_delivery(
            feed, emails=[email(str(day), JANUARY + day * DAY)], blobs=[blob(f"B{day}")]
        )
    scanned_files = []

    def spy_append_blobs(archive, blobs_df, *args, original_append=tables.append_blobs):
        scanned_files.extend(input_files(blobs_df))
        return original_append(archive, blobs_df, *args)

    monkeypatch.setattr(tables, "append_blobs", spy_append_blobs)
    archive = back_up(run_backup_in_slices, 2)

    assert collect_email_states(archive) == [
        (str(day), 1 + day // 2, 1 + day // 2, True) for day in range(8)
    ]
    assert len(scanned_files) == len(set(scanned_files)) == 8


def test_sliced_backup_with_late_mail_reads_each_file_at_most_twice(
    feed, back_up, monkeypatch, lower_thresholds
):
    # Each daily file has three emails from that day and one from each earlier day. IDs are prefixed with the email's day.
    ids_by_file = [
        [f"{day}{suffix}" for suffix in "abc"]
        + [f"{earlier_day}in{day}" for earlier_day in range(day)]
        for day in range(3)
    ]
    ids_by_file.append(["1d", "2d", "2e"])
    files = []
    for email_ids in ids_by_file:
        append_delivery(
            feed,
            emails=[
                email(email_id, JANUARY + int(email_id[0]) * DAY)
                for email_id in email_ids
            ],
        )
        files += append_delivery(
            feed,
            blobs=[blob(f"B{email_id}", email_id.encode()) for email_id in email_ids]
            * 2,
        )
    scan_counts = Counter()

    def spy_with_messages_in_ranges(
        requested_df, blobs_df, *args, original_join=tables.with_messages_in_ranges
    ):
        scan_counts.update(input_files(blobs_df))
        return original_join(requested_df, blobs_df, *args)

    for module in (tables, sliced_blobs):
        monkeypatch.setattr(
            module, "with_messages_in_ranges", spy_with_messages_in_ranges
        )
    lower_thresholds()
    archive, email_ids = back_up(run_backup_in_slices, 5), sorted(
        email_id for email_ids in ids_by_file for email_id in email_ids
    )

    assert collect_email_states(archive) == [
        (email_id, 1 + int(email_id[0]), 1 + int(email_id[0]), True)
        for email_id in email_ids
    ]
    assert_rows(
        archive.read(tables.BLOBS).select("blob_id", "content"),
        [(f"B{email_id}", email_id.encode()) for email_id in email_ids],
    )
    assert [scan_counts[file] for file in files] == [1, 2, 2, 2]


def test_file_shared_evenly_by_slices_is_read_only_before_first_slice(
    spark, feed, tmp_path, lower_thresholds
):
    shared_files = append_delivery(
        feed, blobs=[blob(str(number), bytes([number])) for number in range(21)] * 2
    )
    append_delivery(feed, blobs=[blob("crowd", b"")] * 200)
    requested_blobs = [(1, str(number), number % 10) for number in range(20)] + [
        (1, "0", 7),
        (1, "crowd", 0),
        (1, "absent", 10),
    ]
    directory = update_directory(
        LandingZone(spark, str(feed)).deliveries("blobs"), str(tmp_path / "directory")
    )
    lower_thresholds()
    schema = "account_id bigint, blob_id string, slice_no bigint"
    blob_slices = sliced_blobs.SlicedBlobs(
        directory, spark.createDataFrame(requested_blobs, schema)
    )
    corrupt_files(shared_files)

    assert_rows(
        blob_slices.of_slice(0),
        [(1, "0", bytes([0])), (1, "10", bytes([10])), (1, "crowd", b"")],
    )
    assert_rows(blob_slices.of_slice(7), [(1, "7", bytes([7])), (1, "17", bytes([17]))])
    assert not rows(blob_slices.of_slice(10))


def test_small_batch_skips_archived_files_of_other_accounts(
    spark, feed, back_up, settings, lower_thresholds
):
    def build_mail_tables(account_ids, record_ids):
        pairs = [
            (record_id, {"account_id": account_id})
            for account_id in account_ids
            for record_id in record_ids
        ]
        return {
            "emails": [email(record_id, **overrides) for record_id, overrides in pairs],
            "blobs": [
                blob(f"B{record_id}", **overrides) for record_id, overrides in pairs
            ],
            "mailboxes": [
                mailbox(record_id, **overrides) for record_id, overrides in pairs
            ],
        }

    lower_thresholds()
    append_delivery(feed, **build_mail_tables(range(1, 25), "ace"))
    with settings(MANY_FILES_CONF):
        archive = back_up()
    for table in (tables.EMAILS, tables.BLOBS, tables.MAILBOXES):
        account_file_names = collect_column(
            archive.read(table).filter("account_id = 1"), "_metadata.file_name"
        )
        other_files = [
            file
            for file in input_files(archive.read(table))
            if file.name not in account_file_names
        ]
        assert len(other_files) >= 10
        corrupt_files(other_files)

    batch_file = append_delivery(feed, **build_mail_tables([1], "ab"))[0]
    source = replace(
        LandingZone(spark, str(feed)).mail, emails=spark.read.parquet(str(batch_file))
    )
    run_log_df = (
        run_backup(source, archive.folder, overlap=None)
        .read(tables.RUN_LOG)
        .filter("run_no = 2 AND account_id < 3")
    )

    assert rows(
        run_log_df.select("account_id", "n_emails", "n_blobs", "n_mailboxes")
    ) == [(1, 1, 1, 4), (2, 0, 0, 3)]


def test_lookup_indexes_new_files_and_reads_only_required_files(spark, feed, tmp_path):
    files = [
        append_delivery(feed, blobs=[blob(f"B{number}", b"x" * number)])[0]
        for number in range(6)
    ]
    assert not rows(lookup_blob(spark, str(feed), str(tmp_path / "output")))
    corrupt_files(files[2:])
    append_delivery(
        feed,
        blobs=[
            blob("B9", b"late"),
            blob("B1", b"x"),
            blob("B5", b"other account", account_id=2),
        ],
    )
    append_delivery(
        feed,
        fetch_requests=[
            fetch_request("blob", blob_id)
            for blob_id in ("B0", "B1", "B1", "B9", "absent")
        ],
    )

    result_df = lookup_blob(spark, str(feed), str(tmp_path / "output")).select(
        "blob_id", "n_requests", "size_bytes"
    )

    assert rows(result_df) == [("B0", 1, 0), ("B1", 2, 1), ("B9", 1, 4)]


def test_supports_partitioned_landing_table(spark, awkward_dir, tmp_path):
    blobs_df = LandingZone(spark, awkward_dir).blobs
    table_path = str(tmp_path / "blobs")
    blobs_df.write.partitionBy("account_id").parquet(table_path)
    directory = update_directory(
        IncrementalSource(spark, table_path, blobs_df.schema.toDDL()),
        str(tmp_path / "directory"),
    )
    requested_df = blobs_df.filter("account_id = 2")

    assert (
        rows(directory.fetch(requested_df).select(blobs_df.columns))
        == rows(requested_df)
        != []
    )
