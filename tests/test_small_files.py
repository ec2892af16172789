"""Tests that per-file overhead stays low when handling many small files."""

import pyarrow as pa

from mailcellar.sources import files
from mailcellar.sources.file_tree import FileTree
from tests.compare import read_file_tree


def test_local_file_io_bypasses_filesystem_streams_and_folder_tracking(tmp_path):
    with FileTree(tmp_path.as_uri()) as tree:
        tree._fs = tree._create_folder = None
        for path, content in [
            ("/1/a/x", b"old and long"),
            ("/1/a/x", b"new"),
            ("/1/b/y", b""),
        ]:
            tree.write(path, content)

        assert [tree.read(path) for path in ("/1/a/x", "/1/b/y", "/1/c/z")] == [
            b"new",
            b"",
            None,
        ]
        assert [tree.exists(path) for path in ("/1/a/x", "/1/a", "/1/a/x/y", "/2")] == [
            True,
            False,
            False,
            False,
        ]
        assert sorted((path, size) for path, _, _, size in tree.entries("", None)) == [
            ("/1/a/x", 3),
            ("/1/b/y", 0),
        ]
        assert not list(tree.entries("/2", None))
    assert read_file_tree(tmp_path) == {"1/a/x": b"new", "1/b/y": b""}


def test_file_contents_are_batched_by_size(tmp_path):
    contents = [b"x" * 100_000] * 64 + [str(i).encode() for i in range(300)]
    paths = [f"/{i}" for i in range(len(contents))]
    with FileTree(tmp_path.as_uri()) as tree:
        tree.map(tree.write, paths, contents)
        batches = list(
            files._read_content_batches(
                pa.record_batch({"path": [*paths, None, "/absent"]}), tree
            )
        )

    assert [len(batch) for batch in batches] == [64, 302]
    assert pa.Table.from_batches(batches).to_pydict() == {
        "path": [*paths, None, "/absent"],
        "content": [*contents, None, None],
    }
