"""Incremental source reads: new files, plus any consumed files that contain a blob the run needs.

Data from consumed files stays available to later runs: mailbox listings are merged, blobs are registered in the blob
directory, and each email record is archived, quarantined or recorded as skipped. Tables that are not read directly
from a landing folder have no files to track and are read in full.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mailcellar.jobs.archive import MISSING_BLOBS
from mailcellar.jobs.sliced_blobs import SlicedBlobs
from mailcellar.operators.scans import count_files
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.deliveries import mark_consumed, find_unread_files
from mailcellar.sources.directory import BlobDirectory, get_file_paths
from mailcellar.sources.landing import MailSource
from mailcellar.sources.store import Store

# Records the blob landing location, if any, whose consumed files have already been searched for all missing blobs.
_SEARCHED_METADATA_KEY = "searched_for_missing"


class SourceReader:
    """Incremental reader of a source's ``mailboxes``, ``emails`` and ``blobs`` tables for a single run."""

    def __init__(self, archive: Store, source: MailSource) -> None:
        self._archive, self._source = archive, source
        landed_tables = source.landed_tables()
        self._unread = dict(
            zip(landed_tables, find_unread_files(archive, list(landed_tables.values())))
        )
        self._directory = (
            BlobDirectory(archive, landed_tables["blobs"])
            if "blobs" in landed_tables
            else None
        )
        self._missing = archive.read(MISSING_BLOBS).select(*BLOB_KEY)
        self._searched = archive.notes.get(_SEARCHED_METADATA_KEY)

    def is_tracked(self, table: str) -> bool:
        return table in self._unread

    def has_new(self, table: str) -> bool:
        return not self.is_tracked(table) or bool(self._unread[table].files)

    def new_rows(self, table: str) -> DataFrame:
        return (
            self._unread[table].rows()
            if self.is_tracked(table)
            else getattr(self._source, table)
        )

    def blobs_for(self, emails: DataFrame | None) -> DataFrame:
        """Return a superset of the source blobs needed for any new emails and for previously missing blobs."""
        if self._directory is None:
            return self._source.blobs
        landed_blobs = self._directory.blobs
        paths = self._unread["blobs"].paths
        required_keys = None if emails is None else emails.select(*BLOB_KEY)
        if self._searched != landed_blobs.location:
            required_keys = (
                self._missing
                if required_keys is None
                else required_keys.union(self._missing)
            )
        if required_keys is not None and len(paths) < count_files(landed_blobs.files):
            paths += get_file_paths(self._directory.locate(required_keys))
        return landed_blobs.read(paths)

    def blobs_by_slice(self, emails: DataFrame) -> Callable[[int], DataFrame]:
        """Locate the blobs for all slices at once and return a function that reads them by ``slice_no``.

        Call ``enter_blobs`` first. Previously missing blobs are assigned to slice 0.
        """
        if self._directory is None:
            return lambda _slice_no: self._source.blobs
        required_keys = emails.select(*BLOB_KEY, "slice_no").union(
            self._missing.withColumn("slice_no", lit(0))
        )
        return SlicedBlobs(self._directory, required_keys).of_slice

    def enter_blobs(self) -> None:
        """Register blobs from new files in the blob directory. Every run that reads blobs must call this."""
        self._archive.notes.pop(_SEARCHED_METADATA_KEY, None)
        if self._directory is not None:
            self._directory.add(self._unread["blobs"])
            if self._directory.blobs.until is None:
                self._archive.notes[_SEARCHED_METADATA_KEY] = (
                    self._directory.blobs.location
                )

    def consume(self, *tables: str) -> None:
        """Mark the tables' new files as consumed in the next commit, so that later runs skip them."""
        mark_consumed(
            self._archive,
            *(self._unread[table] for table in tables if self.is_tracked(table))
        )
