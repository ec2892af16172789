"""Tests that mail restored as mbox files round-trips through the standard library's reader."""

import hashlib
import mailbox
import re
from contextlib import closing

import pytest
from mailcellar.jobs.mbox import restore_as_mbox
from mailcellar.plans.inputs import read_archived_mail
from tests import brute_force
from tests.builders import utc_datetime, blob, email, write_landing
from tests.compare import read_file_tree, records


def read_mbox_messages(path):
    """Return the separator line and unescaped bytes of each message in an mbox file."""
    with closing(mailbox.mbox(path, create=False)) as mbox:
        entries = [
            mbox.get_bytes(key, from_=True).partition(b"\n") for key in mbox.keys()
        ]
    return [
        (separator.decode(), re.sub(rb"(?m)^>(>*From )", rb"\1", content))
        for separator, _, content in entries
    ]


def expected_statuses(mail):
    for (account_id, email_id), record in mail.emails.items():
        for mailbox_id in brute_force.members(record["mailbox_ids"]) or ["_unfiled"]:
            is_safe = all(
                re.fullmatch("[A-Za-z0-9_-]{1,250}", name)
                for name in (email_id, mailbox_id)
            )
            status = (
                "written"
                if (account_id, record["blob_id"]) in mail.blobs
                else "no_blob"
            )
            yield account_id, email_id, mailbox_id, status if is_safe else "refused"


def test_restore_splits_large_mailbox_and_preserves_separator_like_lines(
    spark, tmp_path
):
    # Synthetic message covering every byte value, every kind of line that needs escaping, and similar lines that don't.
    content = (
        b"From the start\n>From a\r\n>>From b\rFrom c\x85From d\nFromage\n"
        + bytes(range(256))
        + b"\n\n"
    )
    dates = [utc_datetime(f"2024-01-{n % 28 + 1:02}") for n in range(300)]
    emails = [
        email(f"e{n}", received_at, blob_id="B") for n, received_at in enumerate(dates)
    ]
    landing_dir = write_landing(
        tmp_path / "landing", emails=emails, blobs=[blob("B", content)]
    )

    output_dirs = (str(tmp_path / "files"), str(tmp_path / "manifest"))
    restore_as_mbox(
        *read_archived_mail(spark, landing_dir), *output_dirs, part_bytes=20_000
    )

    parts = list((tmp_path / "files/1/in").iterdir())
    assert len(parts) == 6 and all(part.stat().st_size < 30_000 for part in parts)
    assert [message for part in parts for _, message in read_mbox_messages(part)] == [
        content
    ] * 300
    for part in parts:
        days_in_part = [
            int(separator.split()[4]) for separator, _ in read_mbox_messages(part)
        ]
        assert days_in_part == sorted(days_in_part)


def test_skewed_partition_is_split_into_multiple_files(spark, tmp_path):
    same_partition_rows = (
        spark.range(2000)
        .selectExpr("'e' || id AS id")
        .filter("pmod(xxhash64(id), 6) = 0")
        .take(60)
    )
    content = b"x" * 954 + b"\n"
    emails = [email(row.id, blob_id="B") for row in same_partition_rows]
    landing_dir = write_landing(
        tmp_path / "landing", emails=emails, blobs=[blob("B", content)]
    )

    restore_as_mbox(
        *read_archived_mail(spark, landing_dir),
        str(tmp_path / "files"),
        str(tmp_path / "manifest"),
        10_000,
    )

    sizes = {
        name: len(part)
        for name, part in read_file_tree(tmp_path / "files/1/in").items()
    }
    assert sizes == {
        "00000.mbox": 20_000,
        "00000-1.mbox": 20_000,
        "00000-2.mbox": 20_000,
    }


def test_smaller_restore_fails_if_it_would_leave_stale_part_files(spark, tmp_path):
    emails = [email(f"e{n}", blob_id="B") for n in range(40)]
    emails, blobs = read_archived_mail(
        spark, write_landing(tmp_path / "landing", emails=emails, blobs=[blob("B")])
    )
    for attempt in ("first", "again"):
        restore_as_mbox(
            emails,
            blobs,
            str(tmp_path / "files"),
            str(tmp_path / attempt),
            part_bytes=1000,
        )
    files_before = read_file_tree(tmp_path / "files")

    with pytest.raises(FileExistsError, match="another restore"):
        restore_as_mbox(
            emails.filter("id < 'e2'"),
            blobs,
            str(tmp_path / "files"),
            str(tmp_path / "smaller"),
            1000,
        )
    assert read_file_tree(tmp_path / "files") == files_before
