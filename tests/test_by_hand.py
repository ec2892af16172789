"""Check job outputs and auxiliary tables against hand-computed results for small synthetic accounts."""

import hashlib

import pytest

from mailcellar.jobs.archive import REJECTED_RECORDS
from mailcellar.learning.search_ranking import (
    RANKED_FIELDS,
    retrieve_candidates,
    explode_request_terms,
)
from mailcellar.plans import get_jobs
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.search.index import build_partial_index
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store
from tests import builders
from tests.builders import (
    JANUARY,
    MAY,
    account,
    address,
    utc_datetime,
    blob,
    email,
    fetch_request,
    mailbox,
    stored_object,
    write_landing,
)
from tests.compare import assert_rows, rows

JOBS = get_jobs()
MARCH = utc_datetime("2024-03-01")
LUNCH = builders.message("lunch soup")
BILL = builders.message("invoice payment")
LUNCH_MD5, BILL_MD5, OLD_MD5 = (
    hashlib.md5(content).hexdigest() for content in (LUNCH, BILL, b"old")
)

# Full expected rows of each report, for two accounts that received the same message.
EXPECTED_REPORTS = {
    "address_book": [
        (1, "ann@x.example", "Ann", 2, 1, 0, 3, JANUARY, MAY),
        (1, "bo@x.example", None, 0, 1, 1, 1, JANUARY, JANUARY),
    ],
    "storage_usage": [
        (1, "Fs", 3, 2, 13, 8, 5),
        (2, "Fs", 1, 1, 5, 5, 5),
        (3, "Fs", 0, 0, 0, 0, 0),
    ],
    "trace_message_copies": [("m1", 3, 2, 2, JANUARY, MARCH)],
    "mailbox_paths": [
        (1, "in", "ok", "in", 0, "In"),
        (1, "sub", "ok", "in", 1, "In/Sub"),
        (1, "lost", "orphan", "lost", 0, "Lost"),
        (2, "in", "cycle", None, None, None),
    ],
    "mailbox_subtree_totals": [
        (1, "in", 2, 2, 3, 13),
        (1, "sub", 1, 2, 2, 8),
        (1, "lost", 1, 0, 0, 0),
        (2, "in", 1, 1, 1, 5),
    ],
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("small"),
        mail_accounts=[account(1), account(2)],
        emails=[
            email("a", subject="Hotel"),
            email("a", subject="changed", mailbox_ids={"work": True}, landed_at=MAY),
            email("b", MAY, subject="Refund", landed_at=MAY),
            email("late", utc_datetime("2023-06-01"), landed_at=MAY),
            email(None, blob_id="Ba"),
        ],
        blobs=[blob("Ba", LUNCH), blob("Bb", BILL, landed_at=MAY)],
        mailboxes=[
            mailbox("in"),
            mailbox("work"),
            mailbox("in", name="Inbox", role="inbox", landed_at=MAY),
        ],
        stored_objects=[
            stored_object(
                "/emails/a/a.json",
                {"id": "a", "blobId": "Ba", "mailboxIds": {"in": True}},
            ),
            stored_object(
                "/emails/gon/gone.json",
                {
                    "id": "gone",
                    "blobId": "Bold",
                    "mailboxIds": {"in": True, "work": True},
                },
            ),
            stored_object("/emails/cut/cut.json", b'{"id":'),
            stored_object("/blobs/xx/Bold", b"old"),
            stored_object("/mailboxes/in.json", {"id": "in", "name": "In"}),
            stored_object(
                "/progress/email.json", {"last_processed_date": MARCH.isoformat()}
            ),
            stored_object("/progress/email.json", b"{", account_id=2),
        ],
        fetch_requests=[
            fetch_request(*args)
            for args in [("email", "a"), ("mailbox", "in"), *[("blob", "Ba")] * 2]
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, tmp_path, name):
    ann = address("ann@x.example", "Ann")
    ann_uppercase = address(" ANN@x.example", "ANN")
    bo = address("bo@x.example", "")
    landing_dir = write_landing(
        tmp_path,
        mail_accounts=[account(1), account(2), account(3)],
        emails=[
            email(
                "a",
                from_addrs=[ann],
                to_addrs=[bo, bo],
                cc_addrs=[bo],
                message_id=["m1"],
            ),
            email("a", to_addrs=[address("later@x.example")], message_id=["m2"]),
            email(
                "b",
                MARCH,
                blob_id="Ba",
                from_addrs=[ann],
                mailbox_ids={"in": True, "sub": True},
                message_id=["m1"],
            ),
            email(
                "c",
                MAY,
                to_addrs=[ann_uppercase],
                mailbox_ids={"in": False, "sub": True},
                message_id=["m2", "m1"],
            ),
            email("z", account_id=2, message_id=["m1"]),
        ],
        blobs=[
            blob("Ba", b"hello"),
            blob("Bc", b"bye"),
            blob("unnamed"),
            blob("Bz", b"hello", account_id=2),
        ],
        mailboxes=[
            mailbox("in"),
            mailbox("sub", "in"),
            mailbox("lost", "gone"),
            mailbox("in", "in", account_id=2),
        ],
    )
    assert_rows(JOBS[name](spark, landing_dir), EXPECTED_REPORTS[name])


def test_record_with_missing_id_is_quarantined(spark, landing, tmp_path):
    JOBS["validate_emails"](spark, landing, str(tmp_path))
    quarantine_df = Store(spark, str(tmp_path / "quarantine")).read(REJECTED_RECORDS)
    assert rows(quarantine_df.select("record_no", "reason")) == [(5, "missing_id")]


def test_resume_stored_backup_reports_account_with_unreadable_watermark(
    spark, landing, tmp_path
):
    result_df = JOBS["resume_stored_backup"](spark, landing, str(tmp_path))
    assert rows(result_df.select("id", "origin")) == [
        ("a", "stored"),
        ("b", "new"),
        ("gone", "stored"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "unreadable_marks"))) == [(2,)]


def test_topics_table_contains_top_terms(spark, landing, tmp_path):
    JOBS["mail_topics"](spark, landing, str(tmp_path), n_topics=2)
    topics_df = spark.read.parquet(str(tmp_path / "topics")).select(
        "size", "leading_terms"
    )
    assert rows(topics_df) == [
        (1, ["hotel", "lunch", "soup"]),
        (1, ["invoice", "payment", "refund"]),
    ]


def test_coverage_counts_all_terms_in_seventy_term_query(spark, tmp_path):
    terms = [f"w{n}" for n in range(70)]
    mail_tables = {
        "emails": [email("a")],
        "blobs": [blob("Ba", "w0 w64 w69 w69 other")],
    }
    landing_dir = write_landing(
        tmp_path,
        search_requests=[builders.search_request(" ".join(terms))],
        **mail_tables,
    )
    (emails_df, blobs_df), query_terms_df = read_archived_mail(
        spark, landing_dir
    ), explode_request_terms(LandingZone(spark, landing_dir).search_requests)
    candidates_df = retrieve_candidates(
        build_partial_index(emails_df, blobs_df, RANKED_FIELDS, query_terms_df),
        emails_df,
        query_terms_df,
    )
    assert_rows(candidates_df.select("coverage"), [(3 / 70,)])
