"""End-to-end tests of the archive lifecycle through the CLI."""

import shutil

import pyarrow.parquet as pq
import pytest

from mailcellar.cli import main
from tests.builders import (
    MAY,
    account,
    blob,
    email,
    mailbox,
    message,
    search_request,
    write_landing,
)
from tests.compare import collect_column, rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def run_command(*args):
        report_path = str(tmp_path_factory.mktemp("report") / "rows")
        main([*map(str, args), "--report", report_path])
        return spark.read.parquet(report_path)

    return run_command


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("source"),
        mail_accounts=[account(1), account(2)],
        emails=[
            email("a", subject="Lunch"),
            email("b", MAY, subject="Invoice"),
            email("undated", None),
            email("a", account_id=2),
        ],
        blobs=[blob("Ba"), blob("Bb", "hello hello"), blob("Ba", account_id=2)],
        mailboxes=[mailbox("in"), mailbox("in", account_id=2)],
        search_requests=[search_request("hello AND lunch"), search_request("-hello")],
    )


@pytest.fixture(scope="module")
def archive(run, source, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    assert rows(
        run("backup", source, archive_dir).select("account_id", "n_emails", "n_indexed")
    ) == [(1, 2, 2), (2, 1, 1)]
    return archive_dir


def test_status(run, archive):
    status_df = run("status", archive).select("account_id", "n_emails", "last_subject")
    assert rows(status_df) == [(1, 2, "Invoice"), (2, 1, None)]


def test_search(run, archive):
    assert rows(
        run("search", archive, "hello", "--limit", 1, "--fields", "blob_id").drop(
            "score"
        )
    ) == [
        (1, 1, "Bb"),
        (2, 1, "Ba"),
    ]
    assert collect_column(
        run("search", archive, "hello -invoice", "--account", 1), "subject"
    ) == ["Lunch"]


def test_list_prints_a_page(archive, capsys):
    main(["list", str(archive), "--account", "1", "--offset", "1"])
    stdout = capsys.readouterr().out
    assert "Invoice" in stdout and "Lunch" not in stdout


def test_long_results_are_not_truncated_and_manifests_use_sibling_directory(
    run, tmp_path, capsys
):
    emails = [email(f"e{n}", blob_id="B" if n < 520 else "absent") for n in range(540)]
    landing_dir = write_landing(
        tmp_path / "landing",
        mail_accounts=[account()],
        emails=emails,
        blobs=[blob("B")],
    )
    assert collect_column(
        run("backup", landing_dir, tmp_path / "archive", "--slice-emails", 300),
        "n_emails",
    ) == [540]

    main(["search", str(tmp_path / "archive"), "hello", "--limit", "500"])
    assert len(capsys.readouterr().out.splitlines()) == 501
    main(["restore", str(tmp_path / "archive"), str(tmp_path / "files")])
    assert "no_blob\t20\nwritten\t520\n" in capsys.readouterr().out
    assert [
        pq.read_table(manifest_dir).num_rows
        for manifest_dir in (tmp_path / "files.manifests").iterdir()
    ] == [540]


def test_object_archive_is_searchable_via_index(run, source, tmp_path):
    run(
        "backup",
        source,
        tmp_path / "objects",
        "--of-objects",
        "--index",
        tmp_path / "index",
    )
    assert collect_column(run("search", tmp_path / "index", "lunch"), "id") == ["a"]


def test_open_and_restore(run, archive, tmp_path):
    open_report_df = run(
        "open", archive, tmp_path, "Bb", "nope", "../x", "--account", 1
    )
    run("restore", archive, tmp_path)

    assert rows(open_report_df.select("blob_id", "status")) == [
        ("../x", "refused"),
        ("Bb", "written"),
        ("nope", "not_found"),
    ]
    assert (
        (tmp_path / "1/Bb.eml").read_bytes()
        == (tmp_path / "1/in/b.eml").read_bytes()
        == message("hello hello")
    )


def test_restore_as_mbox(run, archive, tmp_path):
    assert (
        collect_column(run("restore", archive, tmp_path, "--mbox"), "file_path")
        == ["in/00000.mbox"] * 3
    )
    assert (
        (tmp_path / "1/in/00000.mbox")
        .read_bytes()
        .endswith(message("hello hello") + b"\n\n")
    )


def test_check_fails_on_duplicate_files(run, archive, tmp_path):
    assert set(collect_column(run("check", archive), "n_failed")) == {0}

    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    for file in list(archive_copy.glob("emails/*/*.parquet")):
        shutil.copy(file, file.with_name(f"again-{file.name}"))
    with pytest.raises(SystemExit, match="1"):
        run("check", archive_copy)


def test_wider_overlap_ingests_late_mail_and_earlier_run_stays_readable(run, tmp_path):
    for run_no, emails in enumerate([[email("b", MAY)], [email("a")]], start=1):
        landing_tables = {
            "mail_accounts": [account()],
            "emails": emails,
            "blobs": [blob("Ba"), blob("Bb")],
        }
        run(
            "backup",
            write_landing(tmp_path / str(run_no), **landing_tables),
            tmp_path / "archive",
            "--overlap",
            200 * 86400,
        )

    assert collect_column(run("list", tmp_path / "archive", "--account", 1), "id") == [
        "a",
        "b",
    ]
    assert collect_column(
        run("search", tmp_path / "archive", "hello", "--as-of-run", 1), "id"
    ) == ["b"]


def test_repair_and_recover(spark, run, source, archive, tmp_path):
    run("export", archive, tmp_path / "objects")
    (tmp_path / "objects/1/emails/b/b.json").write_bytes(b"")

    assert collect_column(
        run("repair", tmp_path / "objects", source, tmp_path / "patch"), "file_path"
    ) == ["emails/b/b.json"]
    assert collect_column(
        run("recover", tmp_path / "objects", tmp_path / "feed"), "id"
    ) == ["_recovered-Bb"]
    totals_df = run("follow", tmp_path / "feed", source, tmp_path / "archive")
    assert rows(totals_df.filter("account_id = 1").select("n_emails", "n_indexed")) == [
        (1, 1)
    ]


def test_export_verify_import_backfill_and_compact(run, source, archive, tmp_path):
    objects_dir = tmp_path / "objects"
    archive_copy = tmp_path / "copy"
    common_columns = [
        "account_id",
        "n_emails",
        "n_blobs",
        "n_mailboxes",
        "blob_bytes",
        "last_id",
        "last_processed_date",
    ]
    run("export", archive, objects_dir)
    assert not rows(run("verify", objects_dir, source))
    open_report_df = run(
        "open",
        objects_dir,
        tmp_path / "opened",
        "Bb",
        "nope",
        "../x",
        "--account",
        1,
        "--of-objects",
    )
    assert collect_column(open_report_df, "status") == [
        "not_found",
        "refused",
        "written",
    ]
    assert set(collect_column(run("import", objects_dir, archive_copy), "outcome")) == {
        "imported"
    }

    status_dfs = [
        run("status", archive),
        run("status", objects_dir, "--of-objects"),
        run("status", archive_copy),
    ]
    assert len({tuple(rows(df.select(common_columns))) for df in status_dfs}) == 1

    assert collect_column(run("backfill", source, archive_copy), "n_emails") == [0, 1]
    assert rows(run("compact", archive_copy).select("n_emails", "n_indexed")) == [
        (1, 1),
        (3, 2),
    ]
    assert collect_column(run("unused", archive_copy), "table").count("emails") == 2


def test_backup_and_backfill_of_an_object_archive(run, source, tmp_path):
    backup_df, backfill_df = (
        run(command, source, tmp_path, "--of-objects")
        for command in ("backup", "backfill")
    )
    assert collect_column(backup_df.filter("kind = 'email'"), "object_id") == [
        "a",
        "a",
        "b",
    ]
    assert collect_column(backfill_df.filter("kind = 'email'"), "object_id") == [
        "undated"
    ]


def test_answer(run, source, archive, tmp_path):
    assert rows(run("answer", source, archive, tmp_path)) == [
        ("ok", 1),
        ("only_exclusions", 1),
    ]
    results = pq.read_table(tmp_path / "results", columns=["request_id", "id"])
    assert results.to_pylist() == [{"request_id": 1, "id": "a"}]


def test_follow_includes_undated_mail(spark, run, source, tmp_path):
    spark.read.parquet(f"{source}/emails.parquet").write.parquet(str(tmp_path / "feed"))
    totals_df = run("follow", tmp_path / "feed", source, tmp_path / "archive")
    assert rows(totals_df.select("account_id", "n_emails")) == [(1, 3), (2, 1)]


def test_builtin_job_persists_output_for_later_commands(run, source, tmp_path):
    assert collect_column(run("run", "count_mailboxes", source), "n_mailboxes") == [
        1,
        1,
    ]
    run("run", "build_search_index", source, "--output", tmp_path)
    assert collect_column(run("search", tmp_path / "index", "lunch"), "id") == ["a"]


def test_jobs_are_listed_with_descriptions(run):
    assert "first backup" in dict(rows(run("jobs")))["full_backup"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["search", "{}", "sender:x"], "unknown field"),
        (["search", "{}", "hello", "--account", "3"], "none of this mail is indexed"),
        (["status", "{}/typo"], "nothing has been committed"),
        (["status", "{}", "--as-of-run", "2"], "there is no version 2"),
        (["list", "{}", "--account", "1", "--limit", "0"], "a limit from 1"),
        (["run", "search_term", "{}", "--output", "{}"], "writes nothing"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    archive, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main([argument.format(archive) for argument in arguments])
    assert exc_info.value.code == 1
    assert complaint in capsys.readouterr().err


def test_missed_mail_is_listed_and_old_mail_expires(run, source, tmp_path):
    archive_dir = tmp_path / "archive"
    run("backup", source, archive_dir)
    assert rows(run("missed", archive_dir)) == [(1, "undated", None, "no_time", None)]
    remaining_df = run("expire", archive_dir, "2024-03-01")
    assert rows(
        remaining_df.select("account_id", "n_emails", "n_blobs", "n_indexed")
    ) == [(1, 1, 1, 1), (2, 0, 0, 0)]

    run("export", archive_dir, tmp_path / "objects")
    assert set(
        collect_column(
            run("mirror", tmp_path / "objects", tmp_path / "mirror"), "status"
        )
    ) == {"copied"}
    statuses = [
        rows(run("status", "--of-objects", tmp_path / name))
        for name in ("objects", "mirror")
    ]
    assert statuses[0] == statuses[1] != []
