"""Test that exports write the reported files, stay within the output directory and can be read back."""

import json

import pytest
from pyspark.errors import PythonException
from mailcellar.operators.versions import current_mailboxes, first_versions
from mailcellar.sources.file_tree import FileTree
from mailcellar.sources.files import read_files, write_files
from mailcellar.sources.landing import LandingZone
from tests.compare import read_file_tree, rows

FILE_SCHEMA = "account_id bigint, file_path string, content binary"


def load_mail_tables(spark, data_dir):
    landing = LandingZone(spark, data_dir)
    return (
        first_versions(landing.emails),
        landing.blobs,
        current_mailboxes(landing.mailboxes),
    )


@pytest.mark.parametrize("path", ["../2/x", "a/../../x", "/etc/x", "a/.."])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="would leave"):
        write_files(
            spark.createDataFrame([(1, path, b"x")], FILE_SCHEMA), str(tmp_path / "out")
        ).collect()
    assert not read_file_tree(tmp_path)


def test_files_of_any_name_depth_and_size_round_trip(spark, tmp_path):
    output_dir = tmp_path / "a folder%20é"
    files = [
        (1, "_hidden/.x", b"1"),
        (1, "a/b/c/d/e:f g.gz", b"2"),
        (-2, "top", b""),
        (3, "big", b"x" * (40 << 20)),
    ]
    write_files(spark.createDataFrame(files, FILE_SCHEMA), str(output_dir)).collect()
    (output_dir / "outside any account").write_text("ignored")
    (output_dir / "1/.lost.mailcellar-draft").write_text("ignored")

    actual = rows(read_files(spark, str(output_dir)).drop("modified_at"))

    assert sorted(actual) == sorted(
        (account_id, f"/{path}", content) for account_id, path, content in files
    )


def test_concurrent_requests_preserve_order():
    with FileTree("mock:///folder") as tree:
        tree.write("/1/a", b"a")
        assert tree.map(tree.read, ["/1/a", "/1/absent"] * 50) == [b"a", None] * 50
        assert [entry[:2] for entry in tree.entries("", None)] == [("/1/a", True)]
