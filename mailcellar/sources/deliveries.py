"""Incremental reads of landed tables, backed by a store's ledger of consumed files.

Files are identified by path, size and modification time, never by the timestamps in their rows. A file that arrives
months late or is rewritten is therefore treated as new. The ledger is a regular store table, so a file only counts as
consumed once everything derived from it has been committed.

As with any scan, the paths of the files to read pass through the driver. Row data never does.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from mailcellar.operators.totals import empty_dataframe, union_by_name
from mailcellar.sources.hadoop import HadoopPath
from mailcellar.sources.store import Store, Table

# A point-in-time replay only sees rows that landed before its cutoff, and records that cutoff as ``read_until``.
CONSUMED_FILES = Table(
    "consumed_files",
    "file_path string, file_size bigint, modified_at timestamp, read_until timestamp, run_no int",
    order=("file_path",),
)

_FILE_KEY = ["file_path", "file_size", "modified_at"]
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class IncrementalSource:
    """A Parquet file or folder at ``location``. If ``until`` is set, only rows that landed before it are read."""

    spark: SparkSession
    location: str
    schema: str
    until: datetime | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return self._visible(self.spark.read.schema(self.schema).parquet(self.location))

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_path``, ``file_size`` and ``modified_at`` of each current file, listed without opening any."""
        listing = (
            self.spark.read.format("binaryFile")
            .load(self.location)
            .select("_metadata.*")
        )
        return listing.selectExpr(
            "file_path", "file_size", "file_modification_time AS modified_at"
        )

    def read(self, file_paths: Iterable[str]) -> DataFrame:
        """Read the given files without listing or opening any others."""
        paths = [
            _WILDCARD.sub(r"\\\g<0>", unquote(path)) for path in sorted(set(file_paths))
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.rows.schema)
        if HadoopPath(self.spark, self.location).is_folder():
            reader = reader.option("basePath", self.location)
        return self._visible(reader.parquet(*paths))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df if self.until is None else df.filter(col("landed_at") < self.until)


@dataclass(frozen=True)
class UnreadFiles:
    """Source files that a store has not fully consumed. ``read_from`` is set for partially consumed files."""

    deliveries: IncrementalSource
    files: pa.Table

    @property
    def paths(self) -> list[str]:
        return self.files["file_path"].to_pylist()

    def rows(self, *columns: Column | str) -> DataFrame:
        """Return the unconsumed rows, optionally projected to ``columns``, which may reference ``_metadata``."""
        by_start = defaultdict(list)
        for path, start in zip(self.paths, self.files["read_from"].to_pylist()):
            by_start[start].append(path)
        dfs = [
            _filter_landed_since(start, self.deliveries.read(paths))
            for start, paths in by_start.items()
        ]
        return union_by_name(
            *(df.select(*columns or "*") for df in dfs or [self.deliveries.read([])])
        )


def find_unread_files(
    store: Store, sources: Sequence[IncrementalSource]
) -> list[UnreadFiles]:
    """Find each source's unread files by comparing its file listing with the ledger."""
    if not sources:
        return []
    listings = (
        source.files.withColumns(
            {"table_no": lit(index), "read_until": lit(source.until or _MAX_TIMESTAMP)}
        )
        for index, source in enumerate(sources)
    )
    consumed = store.read(CONSUMED_FILES).selectExpr(
        *_FILE_KEY, "read_until AS read_from"
    )
    max_exprs = (
        F.max(name).alias(name) for name in ("table_no", "read_from", "read_until")
    )
    file_states = union_by_name(*listings, consumed).groupBy(*_FILE_KEY).agg(*max_exprs)
    unread = file_states.filter(
        "table_no IS NOT NULL AND (read_from IS NULL OR read_from < read_until)"
    ).toArrow()
    table_nos = unread["table_no"].to_numpy()
    return [
        UnreadFiles(source, unread.filter(table_nos == index))
        for index, source in enumerate(sources)
    ]


def mark_consumed(store: Store, *batches: UnreadFiles) -> None:
    """Append the files to the ledger as part of the store's next commit."""
    if any(batch.files for batch in batches):
        files = store.spark.createDataFrame(
            pa.concat_tables(batch.files for batch in batches if batch.files)
        )
        store.append(
            CONSUMED_FILES,
            files.coalesce(1).withColumn("run_no", lit(store.next_version)),
        )


def _filter_landed_since(start: datetime | None, df: DataFrame) -> DataFrame:
    return (
        df
        if start is None
        else df.filter((col("landed_at") >= start) | isnull("landed_at"))
    )
