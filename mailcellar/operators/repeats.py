"""Deduplicate large rows in the scan stage to avoid shuffling them.

Duplicates are detected from the key columns only, and distinguished by a row locator derived from the file path
and row index. Rows with equal keys must be exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, struct, xxhash64

from mailcellar.operators import scans
from mailcellar.sources.scratch import materialize

# A key with more copies than this is a hot key. Only the hottest keys matter for shuffle skew.
MAX_COPIES = 100
_MAX_HOT_KEYS = 100_000

_ROW_LOCATOR_EXPR = "xxhash64(_metadata.file_path, _metadata.row_index) AS locator"


def deduplicate_by_key(
    table: DataFrame, keys: Sequence[str], extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``extract``, which must preserve the key columns, and return one row per key.

    If the duplicate keys are few enough to broadcast, no full rows are shuffled and each key is extracted once.
    Otherwise, only the rows that a Bloom filter flags as possible duplicates are shuffled. Falls back to
    ``dropDuplicates`` if the table is small or is not a direct Parquet scan.
    """
    if not _should_use_row_locators(table):
        return extract(table).dropDuplicates(list(keys))
    duplicate_keys = materialize(_find_duplicate_keys(table, keys, more_than=1))
    if duplicate_keys.count() <= scans.MAX_BROADCAST_KEYS:
        return extract(_keep_first_copies(table, duplicate_keys, keys))
    flagged = scans.with_prefilter_flag(table, duplicate_keys.select("key.*"), keys)
    unique, candidates = (
        flagged.filter(col("maybe_wanted") == flag).select(table.columns)
        for flag in (False, True)
    )
    return extract(unique).unionByName(extract(candidates).dropDuplicates(list(keys)))


def deduplicate_hot_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per hot key to avoid shuffle skew. Duplicates of other keys are retained."""
    if not _should_use_row_locators(table) or not _may_have_hot_keys(table, keys):
        return table
    hot_keys = (
        _find_duplicate_keys(table, keys, more_than=MAX_COPIES)
        .orderBy(desc("n_copies"))
        .limit(_MAX_HOT_KEYS)
    )
    return _keep_first_copies(table, hot_keys, keys)


def _should_use_row_locators(table: DataFrame) -> bool:
    return scans.is_parquet_scan(table) and scans.should_prefilter(table)


def _may_have_hot_keys(table: DataFrame, keys: Sequence[str]) -> bool:
    """Check for hot keys by counting key hashes, which gives no false negatives.

    This lets most tables skip the per-row locator and join.
    """
    return (
        not table.groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") > MAX_COPIES)
        .isEmpty()
    )


def _find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], more_than: int
) -> DataFrame:
    """Return each ``key`` whose row count exceeds ``more_than``, with its minimum row locator as ``first``."""
    locators = table.select(struct(*keys).alias("key"), expr(_ROW_LOCATOR_EXPR))
    key_counts = locators.groupBy("key").agg(
        F.min("locator").alias("first"), count("*").alias("n_copies")
    )
    return key_counts.filter(col("n_copies") > more_than)


def _keep_first_copies(
    table: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    df = table.select("*", expr(_ROW_LOCATOR_EXPR))
    first_copies = broadcast(duplicate_keys.select("key", "first"))
    is_duplicate = (struct(*(df[key] for key in keys)) == first_copies["key"]) & (
        df["locator"] != first_copies["first"]
    )
    return df.join(first_copies, is_duplicate, "left_anti").select(table.columns)
