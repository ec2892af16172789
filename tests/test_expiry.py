"""Test that expired mail is removed atomically from the archive and its index, and is not re-ingested."""

import pyarrow.parquet as pq
import pytest

from mailcellar.jobs import archive as tables
from mailcellar.jobs.backup import backfill, run_backup
from mailcellar.jobs.compaction import ALL_TABLES
from mailcellar.jobs.expiry import expire
from mailcellar.jobs.integrity import check_integrity
from mailcellar.plans.backups import expire_archived_mail
from mailcellar.search.index import FIELD_STATS, read_index
from mailcellar.search.searcher import search_corpus
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store
from tests import brute_force
from tests.builders import (
    MAY,
    account,
    utc_datetime,
    blob,
    email,
    mailbox,
    write_landing,
)
from tests.compare import assert_rows, collect_column, rows

MARCH = utc_datetime("2024-03-01")
RETAINED_EMAILS = [
    email("flagged", keywords={"$flagged": True}),
    email("on_the_day", MARCH),
    email("sharing", MAY, blob_id="Bshared", landed_at=MAY),
]
EXPIRING_EMAILS = [
    email("shared", subject="outdated"),
    email(
        "unflagged", keywords={"$flagged": False, "$Flagged": True}, subject="outdated"
    ),
    email("no_blob", subject="outdated"),
    email("only", account_id=2, subject="outdated"),
]
BLOBS = [
    blob("Bflagged", "invoice"),
    blob("Bon_the_day", "an invoice"),
    blob("Bshared"),
    blob("Bunflagged", "outdated invoice"),
    blob("Bonly", "outdated", account_id=2),
]


def back_up(spark, base_dir, emails):
    landing_tables = {
        "mail_accounts": [account(1), account(2)],
        "mailboxes": [mailbox("in")],
        "blobs": BLOBS,
    }
    source = LandingZone(
        spark, write_landing(base_dir / "landing", emails=emails, **landing_tables)
    ).mail
    run_backup(source.as_of(MAY), str(base_dir / "archive"))
    return source, run_backup(source, str(base_dir / "archive"))


def scores(archive):
    return rows(
        search_corpus(read_index(archive), "invoice hello outdated").select(
            "account_id", "id", "score"
        )
    )


def test_expiry_in_place_and_into_new_directory(spark, tmp_path, monkeypatch):
    source, before = back_up(spark, tmp_path, [*RETAINED_EMAILS, *EXPIRING_EMAILS])
    _, reference_archive = back_up(spark, tmp_path / "fresh", RETAINED_EMAILS)

    def fail_on_field_stats(store, table, *args, original_replace=Store.replace):
        if table is FIELD_STATS:
            raise OSError("disk gone")
        return original_replace(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(Store, "replace", fail_on_field_stats)
        expire(spark, before.folder, MARCH)
    assert scores(Store(spark, before.folder)) == scores(before)

    for target_dir in (str(tmp_path / "successor"), None):
        after = expire(spark, before.folder, MARCH, target_dir)
        assert collect_column(after.read(tables.EMAILS), "id") == [
            "flagged",
            "on_the_day",
            "sharing",
        ]
        assert collect_column(after.read(tables.BLOBS), "blob_id") == [
            "Bflagged",
            "Bon_the_day",
            "Bshared",
        ]
        assert collect_column(after.read(tables.EXPIRED), "id") == [
            "no_blob",
            "only",
            "shared",
            "unflagged",
        ]
        assert scores(after) == scores(reference_archive)
        assert all(
            rows(after.read(table)) == rows(before.read(table))
            for table in (tables.MAILBOXES, tables.PROGRESS)
        )
        assert check_integrity(after).filter("n_failed > 0").isEmpty()
        assert expire(spark, after.folder, MARCH).version == after.version == 3
        assert len(rows(backfill(source, after.folder).read(tables.EMAILS))) == len(
            RETAINED_EMAILS
        )

    assert after.unused_batches(tables.EMAILS)[0] == before.batches(tables.EMAILS)[0]
    assert before.batches(tables.EMAILS)[1] in after.batches(tables.EMAILS)
    assert not any("outdated" in str(rows(after.read(table))) for table in ALL_TABLES)
    files = list((tmp_path / "successor").rglob("*.parquet"))
    assert files and not any(
        "outdated" in str(pq.read_table(file).to_pylist()) for file in files
    )
    with pytest.raises(FileExistsError):
        expire(spark, before.folder, MARCH, into=reference_archive.folder)


def test_expiry_job_matches_brute_force(spark, data_dir):
    def read_table(name):
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    search_enabled = {
        row["account_id"]: row["search_enabled"] for row in read_table("mail_accounts")
    }
    blob_contents = {
        (row["account_id"], row["blob_id"]): row["content"]
        for row in read_table("blobs")
    }
    dated_rows = (
        row
        for row in read_table("emails")
        if row["received_at"] and row["received_at"] >= utc_datetime("1970-01-01")
    )
    valid_rows = (
        row
        for row in dated_rows
        if row["id"] and row["blob_id"] and row["account_id"] in search_enabled
    )
    emails = {
        (row["account_id"], row["id"]): row
        for row in sorted(valid_rows, key=lambda row: -row["record_no"])
    }

    def get_outcome(row):
        is_flagged = "$flagged" in brute_force.members(row["keywords"])
        return (
            "kept"
            if row["received_at"] >= MARCH
            else "held" if is_flagged else "expired"
        )

    def get_blob_key(row):
        return row["account_id"], row["blob_id"]

    retained_with_blob = [
        row
        for row in emails.values()
        if get_outcome(row) != "expired" and get_blob_key(row) in blob_contents
    ]
    documents = [
        brute_force.Document(row, blob_contents[get_blob_key(row)])
        for row in retained_with_blob
        if search_enabled[row["account_id"]]
    ]
    retained_blob_keys = set(map(get_blob_key, retained_with_blob))
    indexed_keys = {doc.key for doc in documents}
    expected_scores = {}
    for account_id in search_enabled:
        collection = brute_force.Collection(
            [doc for doc in documents if doc.key[0] == account_id]
        )
        for doc in collection.documents:
            for field in ("subject", "body"):
                if tf := doc.counts[field]["invoice"]:
                    expected_scores[doc.key] = expected_scores.get(
                        doc.key, 0
                    ) + collection.term_score(
                        doc, field, collection.idf(field, "invoice"), tf
                    )

    def build_expected_row(key, row):
        storage_flags = (
            get_outcome(row) != "expired",
            get_blob_key(row) in retained_blob_keys,
            key in indexed_keys,
        )
        return (
            *key,
            row["blob_id"],
            get_outcome(row),
            *storage_flags,
            expected_scores.get(key),
        )

    assert_rows(
        expire_archived_mail(spark, data_dir),
        [build_expected_row(*item) for item in emails.items()],
    )
