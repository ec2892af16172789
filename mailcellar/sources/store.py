"""Parquet tables with atomic multi-table commits.

Every write goes to a new batch folder, ``<table>/<version>-<random>``, and nothing is ever overwritten. A commit
publishes a manifest, ``commits/<version>.json``, which lists the batches that make up each table. Readers use the
latest manifest, so they never see uncommitted data from an interrupted run. A store supports one writer at a time.

Once a table that is looked up by id has grown large, the manifest also references a key range summary for each
batch, stored in the batch's folder under ``_keys``.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailcellar.operators.scans import should_prefilter, prefilter_if_large
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import empty_dataframe
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import ACCOUNT_KEY
from mailcellar.sources import key_ranges
from mailcellar.sources.hadoop import HadoopPath

_PARQUET_OPTIONS = {
    # Mail is mostly text and is retained for years, so favor compression ratio.
    "compression": "zstd",
    # A larger dictionary page keeps the email ids in postings dictionary-encoded.
    "parquet.dictionary.page.size": 8 << 20,
    # The commit marks a batch as complete, so _SUCCESS files are unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_BATCH_NAME = re.compile(r"\d+-[0-9a-f]+")
_NOTES, _SUMMARIES = "_notes", "_summaries"

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Each file is sorted by ``order``, so filters on those columns skip most pages.

    ``merge`` makes the table an upsert table: it merges rows from multiple batches into one row per key.
    ``id_column`` is the lookup key within an account.
    """

    name: str
    schema: str
    order: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    id_column: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows by the sort columns so that filters can also skip whole files."""
        return df.repartitionByRange(*self.order)


class Store:
    """A committed snapshot of the tables in a folder, plus any later writes made through this instance.

    ``notes`` holds a small amount of JSON metadata that is committed along with the tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        if version is not None and not self._commit_file(version).exists():
            raise FileNotFoundError(f"there is no version {version} in {folder}")
        self.version = version or self._latest_version()
        self._batches = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes = self._batches.pop(_NOTES, {})
        self._summaries = self._batches.pop(_SUMMARIES, {})
        self._changed: set[Table] = set()

    @classmethod
    def existing(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Store":
        """Open a store for reading. Fail if it has no commits, so a mistyped path is not read as an empty archive.

        Pass an earlier ``version`` to read that snapshot, provided its batches have not been deleted.
        """
        store = cls(spark, folder, version)
        if not store.version:
            raise FileNotFoundError(f"nothing has been committed in {folder}")
        return store

    def successor(self, folder: str) -> "Store":
        """Create an empty store in a new folder that continues this store's version numbering and copies its notes."""
        store = Store(self.spark, folder)
        if store._batches or store.version > self.version:
            raise FileExistsError(f"{folder} already holds an archive")
        while store.version < self.version:
            store.commit()
        store.notes = dict(self.notes)
        return store

    @property
    def next_version(self) -> int:
        return self.version + 1

    def batches(self, table: Table, after: int = 0) -> list[str]:
        """Return the table's batch folders, optionally only those written after version ``after``."""
        batch_names = self._batches.get(table.name, [])
        return [
            f"{self.folder}/{table.name}/{name}"
            for name in batch_names
            if _parse_batch_version(name) > after
        ]

    def version_before_last(self, table: Table, byte_budget: int) -> int:
        """Return the earliest version after which the table's batches total at most ``byte_budget`` bytes."""
        for name in reversed(self._batches.get(table.name, [])):
            byte_budget -= HadoopPath(
                self.spark, f"{self.folder}/{table.name}/{name}"
            ).total_bytes()
            if byte_budget < 0:
                return _parse_batch_version(name)
        return 0

    def unused_batches(self, table: Table) -> list[str]:
        """Return batch folders orphaned by interrupted runs or by compaction that no future commit can reference.

        They are safe to delete once no reader of an older version is running. The library never deletes them.
        """
        child_names = HadoopPath(
            self.spark, f"{self.folder}/{table.name}"
        ).child_names()
        unlisted = sorted(
            set(filter(_BATCH_NAME.fullmatch, child_names))
            - set(self._batches.get(table.name, []))
        )
        return [
            f"{self.folder}/{table.name}/{name}"
            for name in unlisted
            if _parse_batch_version(name) <= self.version
        ]

    def read(self, table: Table, after: int = 0) -> DataFrame:
        """Read the table, or only the batches written after version ``after``. Upsert tables are merged on read."""
        batch_paths = self.batches(table, after)
        df = self.scan(table, batch_paths)
        return (
            table.merge(df).select(df.columns)
            if table.merge and len(batch_paths) > 1
            else df
        )

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given batches or files of a table without merging their rows."""
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, table.schema)
        )

    def files_with(self, table: Table, wanted: DataFrame) -> DataFrame:
        """Read all rows of the files that may contain an account and id in ``wanted``. Pruned files are not listed."""
        return self._scan_chosen(
            table,
            partial(
                key_ranges.files_with_ids, wanted=wanted, id_column=table.id_column
            ),
        )

    def keys_among(self, table: Table, wanted: DataFrame) -> DataFrame:
        """Return the table's keys that appear in ``wanted``, possibly with some false positives."""
        key_columns = ["account_id", table.id_column]
        return prefilter_if_large(
            self.files_with(table, wanted), wanted, key_columns
        ).select(key_columns)

    def read_accounts(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``read``, but filter to the accounts in ``df`` before merging."""
        accounts = df.select("account_id").distinct()
        candidates = self._scan_chosen(
            table, partial(key_ranges.files_with_accounts, accounts=accounts)
        )
        matched = lookup_join(
            prefilter_if_large(candidates, accounts, ACCOUNT_KEY),
            accounts,
            ACCOUNT_KEY,
            "left_semi",
        )
        return (
            table.merge(matched)
            if table.merge and len(self.batches(table)) > 1
            else matched
        ).select(candidates.columns)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append a batch and return the written rows. For an upsert table, ``df`` must have one row per key."""
        return self.exchange(table, [], df)

    def replace(self, table: Table, df: DataFrame, after: int = 0) -> DataFrame:
        """Replace the rows that ``read`` would return with ``df``. Old batches stay in storage for active readers."""
        return self.exchange(table, self.batches(table, after), df)

    def exchange(
        self, table: Table, batch_paths: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Replace the given batches with a single new batch and return the written rows."""
        batch_name = self._new_name()
        replaced_names = {folder.rpartition("/")[2] for folder in batch_paths}
        folder = f"{self.folder}/{table.name}/{batch_name}"
        sorted_df = df.select(table.columns).sortWithinPartitions(*table.order)
        sorted_df.write.options(**_PARQUET_OPTIONS).parquet(folder)
        _log.info("Wrote %s", folder)
        retained_names = [
            name
            for name in self._batches.get(table.name, [])
            if name not in replaced_names
        ]
        self._batches[table.name] = [*retained_names, batch_name]
        self._changed.add(table)
        return self.scan(table, [folder])

    def commit(self) -> None:
        """Publish all pending writes as the next version. Fail if another writer has already committed it."""
        run_concurrently(
            self.spark,
            *(
                partial(self._summarize, table)
                for table in self._changed
                if table.id_column
            ),
        )
        manifest = {**self._batches, _NOTES: self.notes, _SUMMARIES: self._summaries}
        self._commit_file(self.next_version).publish_text(
            json.dumps(manifest, indent=2, sort_keys=True)
        )
        self.version += 1
        self._changed.clear()
        _log.info("Committed version %d of %s", self.version, self.folder)

    def _summarize(self, table: Table) -> None:
        """Write missing key range summaries, unless the table is still small enough that a full key scan is cheaper."""
        existing = self._summaries.get(table.name, {})
        root = f"{self.folder}/{table.name}"
        if not existing and not should_prefilter(self.scan(table, self.batches(table))):
            return
        summaries = {
            batch: existing.get(batch) or self._new_name()
            for batch in self._batches[table.name]
        }
        for batch in summaries.keys() - existing.keys():
            summary = key_ranges.summarize_key_ranges(
                self.scan(table, [f"{root}/{batch}"]), table.id_column, batch
            )
            summary.write.options(**_PARQUET_OPTIONS).parquet(
                f"{root}/{batch}/_keys/{summaries[batch]}"
            )
        self._summaries[table.name] = summaries

    def _scan_chosen(
        self, table: Table, select_files: Callable[[DataFrame], list[str]]
    ) -> DataFrame:
        """Scan the files that ``select_files`` picks from the summaries, plus any batches without a summary."""
        summaries = self._summaries.get(table.name, {})
        root = f"{self.folder}/{table.name}"
        batches = self._batches.get(table.name, [])
        relative_paths = [batch for batch in batches if batch not in summaries]
        if summary_paths := [
            f"{root}/{batch}/_keys/{summaries[batch]}"
            for batch in batches
            if batch in summaries
        ]:
            relative_paths += select_files(
                self.spark.read.schema(key_ranges.SUMMARY_SCHEMA).parquet(
                    *summary_paths
                )
            )
        return self.scan(table, [f"{root}/{path}" for path in relative_paths])

    def _new_name(self) -> str:
        return f"{self.next_version:08d}-{uuid.uuid4().hex[:12]}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so commits need not be listed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/commits/{version:08d}.json")


def _parse_batch_version(batch_name: str) -> int:
    return int(batch_name.partition("-")[0])
