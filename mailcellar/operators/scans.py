"""Scan optimizations: prune files, filter rows before parsing or shuffling, and repartition to use every core.

None of these change a job's result. Each function falls back to the plain scan when it cannot help.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    struct,
)

from mailcellar.functions.ranges import bisect_count
from mailcellar.operators.skew import lookup_join
from mailcellar.session import is_local
from mailcellar.sources.hadoop import get_file_sizes

# Maximum number of rows to broadcast. With numbers or short keys, this takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# A task processes this many bytes in about the time an extra job takes, so prefiltering less does not pay off.
SMALL_TABLE_BYTES = 8 << 20

_SMALLEST_SPLIT_BYTES = 4 << 20
_MOST_TASKS_FOR_SMALL = 32
_FEW_FILES = 64
_MOST_LISTED_FILES = 10_000


def prefilter_if_large(
    table: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``prefilter_by_keys`` if the table's size justifies it, so a small batch never shuffles a large table."""
    return prefilter_by_keys(table, wanted, keys) if should_prefilter(table) else table


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of the ``wanted`` keys at the scan. False positives remain, so callers must still join."""
    return df.join(*_bloom_filter(wanted, keys), "left_semi")


def with_prefilter_flag(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``maybe_wanted``, true for rows that ``prefilter_by_keys`` keeps. Rows with equal keys get the same value."""
    joined = df.join(*_bloom_filter(wanted, keys), "left")
    return joined.select(*df.columns, isnotnull("filter_bits").alias("maybe_wanted"))


def find_new_rows(
    table: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not yet in ``table``, which may be much larger."""
    return incoming.join(
        prefilter_if_large(table, incoming, keys), list(keys), "left_anti"
    )


def prune_files(table: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restrict a scan to the files containing a ``wanted`` key, found by reading only the key columns.

    A join would read every message just to select a few. Returns the table unchanged if pruning cannot help: it is
    small, is a single file, is not a direct Parquet scan, or all of its files are needed.
    """
    if (
        count_files(table) < 2
        or not is_parquet_scan(table)
        or not should_prefilter(table)
    ):
        return table
    file_hash_sql = "xxhash64(_metadata.file_path)"
    file_hash = expr(file_hash_sql)
    matches = lookup_join(
        table.select(*keys, file_hash.alias("file_no")),
        wanted.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    matched_hashes = sorted(
        matches.select("file_no").distinct().toArrow()["file_no"].to_pylist()
    )
    if len(matched_hashes) == count_files(table):
        return table
    # Spark re-evaluates the filter for every row, and compiles an IN list but not a binary search.
    # Only a very long list is more expensive to plan.
    if 0 < len(matched_hashes) <= _MOST_LISTED_FILES:
        return table.filter(
            f"{file_hash_sql} IN ({', '.join(f'{value}L' for value in matched_hashes)})"
        )
    n_lower = bisect_count(matched_hashes, "bigint", lambda value: value < file_hash)
    return table.filter(
        bisect_count(matched_hashes, "bigint", lambda value: value <= file_hash)
        > n_lower
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input dominated by one file too small for the scan to split. Other inputs are unchanged."""
    n_tasks = count_tasks_for_small_input(df)
    sizes = _get_file_sizes(df)
    if (
        sizes
        and sum(sizes) < n_tasks * _SMALLEST_SPLIT_BYTES
        and max(sizes) > 2 * sum(sizes) / n_tasks
    ):
        return df.repartition(n_tasks)
    return df


def repartition_expensive_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as files to fetch.

    Size-based partitioning would assign too many of them to each task.
    """
    spark = df.sparkSession
    n_tasks = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # With dynamic allocation, a cluster may have few executors now and add more as tasks queue up.
        n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n_tasks, *keys)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that downstream filters do not re-evaluate them."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def count_files(df: DataFrame) -> int:
    """Count the input files without fetching their names from the JVM, which has already listed them."""
    return len(df._jdf.inputFiles())


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with at most projections and filters on top."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().toString().lower() == "parquet"
    )


def should_prefilter(table: DataFrame) -> bool:
    """Return whether a table is large enough that processing it in full would take longer than prefiltering it."""
    sizes = _get_file_sizes(table)
    return sizes is None or sum(
        sizes
    ) > SMALL_TABLE_BYTES * count_tasks_for_small_input(table)


def is_small_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct Parquet scan that is small enough to re-read cheaply."""
    return is_parquet_scan(df) and not should_prefilter(df)


def count_tasks_for_small_input(df: DataFrame) -> int:
    """Return the task count for a small input: one per core, capped to avoid writing many small files."""
    return min(df.sparkSession.sparkContext.defaultParallelism, _MOST_TASKS_FOR_SMALL)


def _get_file_sizes(df: DataFrame) -> list[int] | None:
    """Return the size of each input file, or ``None`` if there are too many files to look up."""
    return (
        get_file_sizes(df.sparkSession, df.inputFiles())
        if count_files(df) < _FEW_FILES
        else None
    )


def _bloom_filter(wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Build a broadcast Bloom filter table and the join condition that probes it. Each key sets four bits in one word.

    The table has at most ``MAX_BROADCAST_KEYS`` words regardless of the number of keys. At ten keys per word, it
    still drops 90% of non-matching rows.
    """
    columns = ", ".join(keys)
    word_index = expr(f"pmod(xxhash64({columns}), {MAX_BROADCAST_KEYS})")
    mask = expr(
        " | ".join(
            f"(1L << ((hash({columns}) >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    words = wanted.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    return broadcast(words), (word_index == col("filter_word")) & (
        mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
