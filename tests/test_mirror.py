"""Tests that mirroring copies missing or changed files, writes progress markers last, and never deletes target files."""

import pytest

from mailcellar.jobs import mirror
from mailcellar.jobs.mirror import mirror_folder, mirror_objects
from mailcellar.sources.landing import LandingZone
from tests.builders import stored_object, write_landing
from tests.compare import read_file_tree, rows

SOURCE_FILES = {
    "1/emails/a/a.json": b"{",
    "1/blobs/_B/_B1": b"message",
    "1/blobs/Be/Bempty": b"",
    "1/stray.tmp": b"stray",
    "1/progress/email.json": b"{}",
    "2/blobs/_B/_B1": b"another",
}


def write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


@pytest.fixture
def run_pass(spark, tmp_path, tmp_path_factory):
    write_tree(tmp_path / "source", SOURCE_FILES)

    def run_mirror():
        report_dir = str(tmp_path_factory.mktemp("report") / "rows")
        report = mirror_folder(
            spark, str(tmp_path / "source"), str(tmp_path / "target"), report_dir
        )
        return dict(
            rows(
                report.selectExpr(
                    "concat(account_id, object_path)", "coalesce(reason, status)"
                )
            )
        )

    return run_mirror


def test_mirror_writes_only_missing_or_changed_files(run_pass, tmp_path):
    target = tmp_path / "target"
    assert run_pass() == dict.fromkeys(SOURCE_FILES, "copied")

    write_tree(
        target,
        {"1/blobs/_B/_B1": b"massage", "1/stray.tmp": b"", "3/only_here": b"kept"},
    )
    write_tree(tmp_path / "source", {"2/new": b"new"})
    changes = {
        "1/blobs/_B/_B1": "replaced",
        "1/stray.tmp": "replaced",
        "2/new": "copied",
    }
    assert run_pass() == dict.fromkeys(SOURCE_FILES, "unchanged") | changes
    assert read_file_tree(target) == SOURCE_FILES | {
        "2/new": b"new",
        "3/only_here": b"kept",
    }

    mtimes = {path: path.stat().st_mtime_ns for path in target.rglob("*")}
    assert set(run_pass().values()) == {"unchanged"}
    assert {path: path.stat().st_mtime_ns for path in target.rglob("*")} == mtimes


def test_conflicting_target_paths_are_preserved(run_pass, tmp_path):
    conflicting_files = {"1/emails": b"a file", "1/stray.tmp/inner": b"in a folder"}
    write_tree(tmp_path / "target", conflicting_files)
    blocked = dict.fromkeys(("1/emails/a/a.json", "1/stray.tmp"), "blocked_in_target")
    assert run_pass() == dict.fromkeys(SOURCE_FILES, "copied") | blocked
    assert conflicting_files.items() <= read_file_tree(tmp_path / "target").items()


def test_progress_marker_is_not_written_when_copy_verification_fails(
    run_pass, tmp_path, monkeypatch
):
    def write_truncated(files, target_dir, original=mirror.write_files):
        return original(
            files.withColumn("content", files["content"].substr(1, 3)), target_dir
        )

    monkeypatch.setattr(mirror, "write_files", write_truncated)
    with pytest.raises(OSError, match="differs from its source"):
        run_pass()
    assert read_file_tree(tmp_path / "target").keys() == SOURCE_FILES.keys() - {
        "1/progress/email.json"
    }


def test_invalid_file_paths_are_rejected(spark, tmp_path):
    unsafe = [
        "",
        "/",
        "relative",
        "/../up",
        "/a//b",
        "/...",
        "/dir/",
        "/sp ace",
        "/é",
        "/line\n",
        "/" + "x" * 256,
    ]
    safe = ["/a/b/c", "/.hidden", "/" + "x" * 255]
    records = [
        stored_object(path, b"x") for path in (*unsafe, *safe, "/a/b", "/dir")
    ] + [stored_object("/a", b"x", account_id=2)]
    objects = LandingZone(
        spark, write_landing(tmp_path / "landing", stored_objects=records)
    ).stored_objects

    report = mirror_objects(
        objects, str(tmp_path / "root" / "target"), str(tmp_path / "report")
    )

    reasons = dict.fromkeys(unsafe, "unsafe_path") | dict.fromkeys(
        ("/a/b", "/dir"), "holds_other_objects"
    )
    assert (
        dict(rows(report.select("object_path", "reason")))
        == dict.fromkeys([*safe, "/a"]) | reasons
    )
    assert read_file_tree(tmp_path / "root").keys() == {
        "target/2/a",
        *(f"target/1{path}" for path in safe),
    }


def test_target_inside_source_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="within the other"):
        mirror_folder(
            spark, str(tmp_path), str(tmp_path / "1"), str(tmp_path / "report")
        )
