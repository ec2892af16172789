"""A persistent index that maps each landed blob to the file containing it.

The keys of each landed file are read once, when the file is first seen. Messages can then be fetched by key: the
directory is sorted and has key range summaries, so a lookup reads only a few index files, followed by just the landed
files that contain the requested blobs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from mailcellar.operators.scans import prefilter_if_large
from mailcellar.operators.skew import lookup_join
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.deliveries import (
    IncrementalSource,
    UnreadFiles,
    mark_consumed,
    find_unread_files,
)
from mailcellar.sources.store import Store, Table

BLOB_DIRECTORY = Table(
    "blob_directory",
    "account_id bigint, blob_id string, file_no bigint",
    order=BLOB_KEY,
    id_column="blob_id",
)


@dataclass(frozen=True)
class BlobDirectory:
    """A blob-to-file index kept in ``store``, covering the landed files of ``blobs``."""

    store: Store
    blobs: IncrementalSource

    def add(self, unread: UnreadFiles) -> None:
        """Index the blobs in new files. Does not read message contents or commit."""
        if unread.files:
            entries = unread.rows(
                *BLOB_KEY,
                xxhash64("_metadata.file_path", "_metadata.file_size").alias("file_no")
            )
            self.store.append(
                BLOB_DIRECTORY, entries.repartitionByRange(*BLOB_KEY, "file_no")
            )

    def locate(self, wanted: DataFrame) -> DataFrame:
        """Return one ``file_path`` for each requested blob that has landed, skipping files that no longer exist."""
        keys = wanted.select(*BLOB_KEY).distinct()
        entries = prefilter_if_large(
            self.store.files_with(BLOB_DIRECTORY, wanted), wanted, BLOB_KEY
        )
        existing_files = self.blobs.files.select(
            "file_path", xxhash64("file_path", "file_size").alias("file_no")
        )
        locations = lookup_join(
            lookup_join(entries, keys, BLOB_KEY, "left_semi"),
            existing_files,
            ["file_no"],
        )
        return locations.groupBy(*BLOB_KEY).agg(F.min("file_path").alias("file_path"))

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Read the requested blobs, scanning only the files that contain them, regardless of file count.

        The result may include a few blobs that were not requested.
        """
        return prefilter_if_large(
            self.blobs.read(get_file_paths(self.locate(wanted))), wanted, BLOB_KEY
        )


def update_directory(blobs: IncrementalSource, folder: str) -> BlobDirectory:
    """Create or update a standalone blob directory in ``folder``. Archives maintain their own."""
    store = Store(blobs.spark, folder)
    directory, (unread,) = BlobDirectory(store, blobs), find_unread_files(
        store, [blobs]
    )
    if unread.files:
        run_concurrently(
            store.spark,
            lambda: directory.add(unread),
            lambda: mark_consumed(store, unread),
        )
        store.commit()
    return directory


def get_file_paths(locations: DataFrame) -> list[str]:
    """Collect the distinct file paths from a DataFrame of blob locations."""
    return locations.select("file_path").distinct().toArrow()["file_path"].to_pylist()
