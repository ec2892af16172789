"""Test detection of server-side changes on small histories with known results."""

from mailcellar.plans.records import email_changes, mailbox_changes
from tests.builders import utc_datetime, email, mailbox, write_landing
from tests.compare import assert_rows


def test_mailbox_changes_detects_rename_move_deletion_and_reappearance(spark, tmp_path):
    poll_times = [utc_datetime(f"2024-01-0{day}") for day in range(1, 6)]
    snapshots = [
        *(mailbox("in", landed_at=poll_time) for poll_time in poll_times),
        mailbox("work", landed_at=poll_times[0]),
        mailbox("work", name="Replaced within the poll", landed_at=poll_times[1]),
        mailbox("work", "in", name=None, landed_at=poll_times[1]),
        *(
            mailbox("work", name=None, landed_at=poll_time)
            for poll_time in poll_times[3:]
        ),
        mailbox("work", account_id=2, landed_at=poll_times[2]),
    ]
    assert_rows(
        mailbox_changes(spark, write_landing(tmp_path, mailboxes=snapshots)),
        [
            (1, "work", poll_times[1], "renamed", "Work", None),
            (1, "work", poll_times[1], "moved", None, "in"),
            (1, "work", poll_times[2], "vanished", None, None),
            (1, "work", poll_times[3], "appeared", None, None),
        ],
    )


def test_email_changes_reports_only_net_changes_from_archived_version(spark, tmp_path):
    versions = [
        email("a", blob_id=None, keywords={"$draft": True}),
        email("a", keywords={"$seen": False}),
        email("a", mailbox_ids={"trash": True}, keywords={"$junk": True}),
        email("a", mailbox_ids={"in": False, "work": True}, keywords={"$seen": True}),
        *(
            email("back", mailbox_ids={mailbox_id: True})
            for mailbox_id in ("in", "trash", "in")
        ),
    ]
    assert_rows(
        email_changes(spark, write_landing(tmp_path, emails=versions)),
        [
            (1, "a", "mailbox_removed", "in"),
            (1, "a", "mailbox_added", "work"),
            (1, "a", "keyword_added", "$seen"),
        ],
    )
