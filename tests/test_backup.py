"""Test backup guarantees across repeated, interrupted and failed runs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, lower, raise_error

from mailcellar.jobs import archive as tables
from mailcellar.jobs import compaction
from mailcellar.jobs.backup import backfill, run_backup, write_data
from mailcellar.jobs.takeover import (
    import_objects,
    restart_stalled_accounts,
    find_stalled_accounts,
    import_and_back_up,
)
from mailcellar.operators.progress import count_missed_by_overlap
from mailcellar.plans.backups import checkpointed_backup
from mailcellar.search.index import INDEX_TABLES, open_index
from mailcellar.search.searcher import search_corpus
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store
from tests.builders import (
    JANUARY,
    MAY,
    account,
    utc_datetime,
    blob,
    email,
    mailbox,
    write_landing,
)
from tests.compare import assert_rows, collect_column, rows

APRIL = utc_datetime("2024-04-01")
ONE_SECOND = timedelta(seconds=1)
DATA_TABLES = [
    table
    for table in (*tables.ARCHIVE_TABLES, *INDEX_TABLES)
    if table != tables.RUN_LOG
]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "archive")


@pytest.fixture
def awkward(spark, awkward_dir):
    return LandingZone(spark, awkward_dir)


def read_archive_tables(spark, archive_dir):
    archive = Store(spark, archive_dir)
    return {table.name: rows(archive.read(table)) for table in DATA_TABLES}


def make_mail_source(spark, tmp_path, **landing_tables):
    return LandingZone(
        spark,
        write_landing(
            tmp_path / "landing", mail_accounts=[account()], **landing_tables
        ),
    ).mail


def test_large_backup_archives_all_records(spark, tmp_path, folder):
    source = make_mail_source(
        spark,
        tmp_path,
        emails=[email(f"e{n}", JANUARY + n * ONE_SECOND) for n in range(120)],
        mailboxes=[mailbox(f"m{n}") for n in range(60)],
    )
    status_df = tables.get_archive_status(run_backup(source, folder))
    result_df = status_df.select(
        "n_emails", "n_mailboxes", "n_missing_blobs", "last_id", "last_processed_date"
    )
    assert_rows(result_df, [(120, 60, 120, "e119", JANUARY + 119 * ONE_SECOND)])


def test_repeated_and_empty_runs_leave_data_unchanged(spark, awkward, folder):
    run_backup(awkward.mail, folder)
    before = read_archive_tables(spark, folder)

    run_backup(awkward.mail, folder)
    run_backup(awkward.mail.as_of(utc_datetime("2000-01-01")), folder)

    assert read_archive_tables(spark, folder) == before
    assert sorted(row[-1] for row in before["rejected_records"]) == [
        "missing_blob_id",
        "missing_id",
        "missing_id,missing_blob_id",
    ]


@pytest.mark.parametrize(
    ("overlap", "taken"), [(ONE_SECOND, 2), (2 * ONE_SECOND, 3), (None, 4)]
)
def test_overlap_window_controls_ingestion_of_late_arriving_emails(
    spark, tmp_path, folder, overlap, taken
):
    late_emails = [
        email(f"late{n}", JANUARY - n * ONE_SECOND, blob_id="B", landed_at=MAY)
        for n in range(4)
    ]
    source = make_mail_source(
        spark,
        tmp_path,
        emails=[email("first", blob_id="B"), *late_emails],
        blobs=[blob("B")],
    )

    run_backup(source.as_of(APRIL), folder)
    run_backup(source, folder, overlap)

    assert collect_column(search_corpus(open_index(spark, folder), "hello"), "id") == [
        "first",
        *(f"late{n}" for n in range(taken)),
    ]
    if overlap:
        assert collect_column(
            count_missed_by_overlap(source.emails, [overlap]), "n_missed"
        ) == [len(late_emails) - taken]


def test_missing_blob_is_reported_and_fetched_on_next_run(spark, tmp_path, folder):
    source = make_mail_source(
        spark, tmp_path, emails=[email("a")], blobs=[blob("Ba", landed_at=MAY)]
    )

    assert collect_column(
        run_backup(source.as_of(APRIL), folder).read(tables.MISSING_BLOBS), "blob_id"
    ) == ["Ba"]
    assert not rows(search_corpus(open_index(spark, folder), "*"))

    assert not rows(
        run_backup(replace(source, emails=source.emails.limit(0)), folder).read(
            tables.MISSING_BLOBS
        )
    )
    assert collect_column(search_corpus(open_index(spark, folder), "hello"), "id") == [
        "a"
    ]


def test_enabling_search_indexes_previously_archived_emails(spark, tmp_path, folder):
    source = make_mail_source(spark, tmp_path, emails=[email("a")], blobs=[blob("Ba")])
    run_backup(replace(source, accounts=None), folder)
    assert not rows(search_corpus(open_index(spark, folder), "hello"))

    run_backup(source.as_of(utc_datetime("2000-01-01")), folder)

    assert collect_column(search_corpus(open_index(spark, folder), "hello"), "id") == [
        "a"
    ]


def test_interrupted_and_failed_runs_leave_committed_state_unchanged(
    spark, awkward, folder, tmp_path
):
    source = awkward.mail
    baseline_dir = str(tmp_path / "undisturbed")
    for archive_dir in (folder, baseline_dir):
        run_backup(source.as_of(APRIL), archive_dir)
    before = read_archive_tables(spark, folder)

    write_data(Store(spark, folder), source)
    unreadable_blobs_df = source.blobs.withColumn(
        "content", raise_error(lit("disk gone")).cast("binary")
    )
    with pytest.raises(PySparkException, match="disk gone"):
        run_backup(replace(source, blobs=unreadable_blobs_df), folder)
    assert read_archive_tables(spark, folder) == before

    run_logs = [
        rows(run_backup(source, archive_dir).read(tables.RUN_LOG))
        for archive_dir in (folder, baseline_dir)
    ]
    assert run_logs[0] == run_logs[1]
    assert (
        read_archive_tables(spark, folder)
        == read_archive_tables(spark, baseline_dir)
        != before
    )


def test_resumed_checkpointed_backup_matches_uninterrupted_backup(
    spark, data_dir, tmp_path
):
    checkpointed_df = checkpointed_backup(spark, data_dir, str(tmp_path / "sliced"))
    baseline_archive = run_backup(LandingZone(spark, data_dir).mail, str(tmp_path))
    resumed_archive = Store(spark, f"{tmp_path}/sliced/archive")

    assert rows(checkpointed_df.drop("slice_no", "attempt")) == rows(
        tables.get_email_states(baseline_archive).select(checkpointed_df.columns[:-2])
    )
    assert rows(tables.get_account_totals(resumed_archive)) == rows(
        tables.get_account_totals(baseline_archive)
    )
    slice_attempts = [
        row[1:]
        for row in sorted(
            rows(checkpointed_df.select("received_at", "slice_no", "attempt"))
        )
    ]
    assert slice_attempts == sorted(slice_attempts) and set(slice_attempts) == {
        (1, 1),
        (2, 2),
        (3, 2),
    }
    assert (
        max(map(slice_attempts.count, set(slice_attempts))) <= len(slice_attempts) / 2
    )
    assert len(resumed_archive.unused_batches(tables.EMAILS)) == 1


def test_conflicting_commit_from_concurrent_writer_is_rejected(spark, folder):
    first_writer = Store(spark, folder)
    second_writer = Store(spark, folder)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Store.existing(spark, folder).version == 1


def test_unused_batches_are_unreferenced_by_current_or_pending_commits(spark, folder):
    table = tables.UNINDEXED_ACCOUNTS
    accounts_df = spark.range(2).toDF("account_id")
    interrupted_store = Store(spark, folder)
    store = Store(spark, folder)
    interrupted_store.append(table, accounts_df)
    store.append(table, accounts_df)
    store.commit()
    replaced_batches = store.batches(table)
    store.replace(table, accounts_df)

    assert Store(spark, folder).unused_batches(table) == interrupted_store.batches(
        table
    )
    store.commit()
    assert set(Store(spark, folder).unused_batches(table)) == {
        *interrupted_store.batches(table),
        *replaced_batches,
    }
    assert not store.unused_batches(tables.EMAILS)


def test_store_opens_at_latest_version(spark, folder):
    for version in range(20):
        store = Store(spark, folder)
        assert store.version == version
        store.commit()


def test_import_quarantines_corrupt_objects_with_raw_content(spark, awkward, folder):
    import_objects(awkward.stored_objects, folder)

    rejected_rows = rows(
        Store(spark, folder)
        .read(tables.REJECTED_OBJECTS)
        .select("object_path", "reason", "content")
    )
    assert (
        "/emails/u/cut.json",
        "unreadable",
        b'{"id":"u","blobId":"B"',
    ) in rejected_rows
    assert ("/emails/k/empty.json", "no_key", b"{}") in rejected_rows
    with pytest.raises(FileExistsError):
        import_objects(awkward.stored_objects, folder)


def test_unreadable_watermark_stalls_account_until_restarted(awkward, folder):
    archive = import_and_back_up(
        awkward.stored_objects, awkward.mail_without_search, folder
    )
    assert rows(find_stalled_accounts(archive)) == [(2,)]
    assert not rows(archive.read(tables.EMAILS).filter("account_id = 2"))
    assert (1, utc_datetime("2024-06-01")) in rows(archive.read(tables.PROGRESS))

    restart_stalled_accounts(archive)
    archive = import_and_back_up(
        awkward.stored_objects, awkward.mail_without_search, folder
    )

    assert not rows(find_stalled_accounts(archive))
    assert collect_column(
        archive.read(tables.EMAILS).filter("account_id = 2"), "id"
    ) == ["a", "no_blob"]


def test_backup_after_import_preserves_blobs_and_upserts_mailboxes(awkward, folder):
    archive = import_and_back_up(
        awkward.stored_objects, awkward.mail_without_search, folder
    )

    blobs = dict(
        rows(
            archive.read(tables.BLOBS)
            .filter("account_id = 1")
            .select("blob_id", "content")
        )
    )
    assert (blobs["Ba"], blobs["Bold"]) == (b"", b"an older copy")
    totals = dict(
        rows(
            archive.read(tables.MAILBOXES)
            .filter("account_id = 1")
            .select("id", "total_emails")
        )
    )
    assert (totals["in"], totals["elsewhere"]) == (40, None)


def test_backfill_is_idempotent_and_preserves_watermarks_and_imported_emails(
    spark, awkward, folder
):
    import_objects(awkward.stored_objects, folder)
    after_import = read_archive_tables(spark, folder)

    backfill(awkward.mail_without_search, folder)
    after_backfill = read_archive_tables(spark, folder)
    backfill(awkward.mail_without_search, folder)

    assert after_backfill["progress"] == after_import["progress"]
    assert (
        [row for row in after_backfill["emails"] if row[-1] == 1]
        == after_import["emails"]
        != after_backfill["emails"]
    )
    assert read_archive_tables(spark, folder) == after_backfill


def test_compaction_preserves_rows_and_commits_only_after_validation(
    spark, awkward, folder, monkeypatch
):
    run_backup(awkward.mail.as_of(APRIL), folder)
    run_backup(awkward.mail, folder)
    before = read_archive_tables(spark, folder)

    def replace_with_data_loss(
        store, table, compacted_df, after, original_replace=Store.replace
    ):
        return original_replace(store, table, compacted_df.limit(1), after)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="differs from its batches"
    ):
        patch.setattr(Store, "replace", replace_with_data_loss)
        compaction.compact(spark, folder)
    assert read_archive_tables(spark, folder) == before

    compacted_store = compaction.compact(spark, folder)
    assert read_archive_tables(spark, folder) == before
    assert all(len(compacted_store.batches(table)) <= 1 for table in DATA_TABLES)
    assert compaction.compact(spark, folder).version == compacted_store.version


def test_compaction_can_skip_older_batches(spark, awkward, folder):
    archive = Store(spark, folder)
    for account_id in (1, 2, 3, 9):
        tables.add_emails(
            archive, awkward.emails.filter(col("account_id") == account_id)
        )
        archive.commit()

    compacted_store = compaction.compact(spark, folder, after=2)

    assert (
        compacted_store.batches(tables.EMAILS)[:-1]
        == archive.batches(tables.EMAILS)[:2]
    )
    assert rows(compacted_store.read(tables.EMAILS)) == rows(
        archive.read(tables.EMAILS)
    )


def test_auto_compaction_runs_at_commit_interval_and_skips_large_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_TIDIED_BYTES", 100_000)
    table = tables.UNINDEXED_ACCOUNTS
    store = Store(spark, folder)
    batch_sizes = [1, 50_000, *[1] * (compaction.COMMITS_PER_TIDYING - 2)]
    for batch_size in batch_sizes:
        store.append(
            table,
            spark.range(batch_size, numPartitions=1).selectExpr(
                "xxhash64(id) AS account_id"
            ),
        )
        store.commit()
        written_batches = store.batches(table)
        compaction.auto_compact(store)

    compacted_store = Store(spark, folder)
    assert len(written_batches) == len(batch_sizes)
    assert compacted_store.batches(table)[:-1] == written_batches[:2]
    assert compacted_store.read(table).count() == sum(batch_sizes)


def test_compaction_checksum_detects_changed_values(awkward):
    emails_df = awkward.emails
    assert compaction.checksums_match(emails_df, emails_df.repartition(3))
    assert not compaction.checksums_match(
        emails_df, emails_df.withColumn("subject", lower("subject"))
    )
    assert not compaction.checksums_match(
        emails_df, emails_df.withColumn("keywords", col("mailbox_ids"))
    )
