"""Per-task file system access to the files under a root folder."""

import errno
import os
import posixpath
import re
import stat
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem

_MAX_CONCURRENT_REQUESTS = 32
_ATOMIC_UPLOAD_FILESYSTEMS = ("s3", "gcs")
_BYTES_PER_READ = 64 << 10
_O_BINARY = getattr(os, "O_BINARY", 0)
_CREATE_FILE_FLAGS = os.O_WRONLY | os.O_CREAT | os.O_TRUNC | _O_BINARY
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)
_UNSAFE_PATH_SEGMENT = re.compile(r"/\.{0,2}(?![^/])")

# A task that fails between writing and renaming a file leaves an orphaned temp file with this suffix.
_TEMP_FILE_SUFFIX = ".mailcellar-draft"


class FileTree:
    """File access scoped to a root folder. Paths start with a slash, are relative to the root and cannot escape it.

    On mounted file systems, small files use direct OS calls because a stream object costs more than the I/O itself.
    """

    def __init__(self, uri: str) -> None:
        self._fs, self._root = FileSystem.from_uri(uri)
        self._is_mounted = self._fs.type_name == "local"
        self._create_folder = cache(self._fs.create_dir)
        self._draft_name = f".{uuid.uuid4().hex}"
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS)

    def __enter__(self) -> "FileTree":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def map(self, operation: Callable, *iterables: Iterable) -> list:
        """Apply an operation to many files. Runs concurrently on remote storage, where latency dominates."""
        return list(
            (map if self._is_mounted else self._pool.map)(operation, *iterables)
        )

    def entries(
        self, folder: str, max_depth: int | None
    ) -> Iterator[tuple[str, bool, int, int]]:
        """Yield ``(path, is_file, modified_us, size)`` for files down to ``max_depth`` and folders at that depth."""
        for name, is_file, modified_ns, size in self._children(self._located(folder)):
            path = f"{folder}/{name}"
            if not is_file and max_depth != 1:
                yield from self.entries(path, max_depth and max_depth - 1)
            elif not path.endswith(_TEMP_FILE_SUFFIX):
                yield path, is_file, modified_ns // 1000, size

    def exists(self, path: str) -> bool:
        if not self._is_mounted:
            return self._fs.get_file_info(self._located(path)).is_file
        file_stat = _stat_or_none(self._located(path))
        return file_stat is not None and stat.S_ISREG(file_stat.st_mode)

    def read(self, path: str) -> bytes | None:
        try:
            if self._is_mounted:
                return _read_bytes(self._located(path))
            with self.open(path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, path: str, content: bytes) -> None:
        if not self._is_mounted:
            with self.create(path) as stream:
                stream.write(content)
            return
        target = self._located(path)
        parent = target.rpartition("/")[0]
        temp_path = (
            f"{parent}/{self._draft_name}{threading.get_ident():x}{_TEMP_FILE_SUFFIX}"
        )
        fd = _create_file(parent, temp_path)
        remaining = memoryview(content)
        try:
            while remaining:
                remaining = remaining[os.write(fd, remaining) :]
        finally:
            os.close(fd)
        os.replace(temp_path, target)

    def backdate(self, path: str, modified_us: int) -> None:
        """Set a file's modification time, if the storage supports it."""
        if self._is_mounted:
            os.utime(self._located(path), ns=(modified_us * 1000, modified_us * 1000))

    def open(self, path: str) -> NativeFile:
        return self._fs.open_input_file(self._located(path))

    @contextmanager
    def create(self, path: str) -> Iterator[NativeFile]:
        """Open an output stream that atomically creates or replaces a file."""
        target = write_path = self._located(path)
        if self._fs.type_name not in _ATOMIC_UPLOAD_FILESYSTEMS:
            parent = posixpath.dirname(target)
            write_path = f"{parent}/.{uuid.uuid4().hex}{_TEMP_FILE_SUFFIX}"
            self._create_folder(parent)
        with self._fs.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != target:
            self._fs.move(write_path, target)

    def _children(self, folder: str) -> Iterator[tuple[str, bool, int, int]]:
        if not self._is_mounted:
            for info in self._fs.get_file_info(
                FileSelector(folder, allow_not_found=True)
            ):
                yield info.base_name, info.is_file, info.mtime_ns or 0, info.size or 0
            return
        with suppress(FileNotFoundError), os.scandir(folder) as children:
            for child in children:
                if child.is_dir():
                    yield child.name, False, 0, 0
                elif file_stat := _stat_or_none(child.path):
                    yield child.name, stat.S_ISREG(
                        file_stat.st_mode
                    ), file_stat.st_mtime_ns, file_stat.st_size

    def _located(self, path: str) -> str:
        if _UNSAFE_PATH_SEGMENT.search(path):
            raise ValueError(f"{path!r} would leave its folder")
        return self._root + path


def _stat_or_none(path: str) -> os.stat_result | None:
    try:
        return os.stat(path)
    except OSError as error:
        if error.errno not in _NOT_FOUND_ERRNOS:
            raise
        return None


def _read_bytes(path: str) -> bytes:
    fd = os.open(path, os.O_RDONLY | _O_BINARY)
    try:
        return b"".join(iter(lambda: os.read(fd, _BYTES_PER_READ), b""))
    finally:
        os.close(fd)


def _create_file(folder: str, path: str) -> int:
    """Open a new file for writing. Its folder is created on demand, so tasks need not track which folders exist."""
    try:
        return os.open(path, _CREATE_FILE_FLAGS, 0o666)
    except FileNotFoundError:
        os.makedirs(folder, exist_ok=True)
        return os.open(path, _CREATE_FILE_FLAGS, 0o666)
