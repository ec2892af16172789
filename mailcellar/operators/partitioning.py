"""Co-partition tables by key range, using bounds sampled from the key columns only.

``repartitionByRange`` recomputes its entire input to sample it, and joins cannot reuse its partitioning. This module
computes the bounds up front. Rows partitioned by them can be deduplicated, joined and written as files that each
cover one range, all with a single shuffle, as long as every step includes ``PART`` in its keys.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    struct,
)

from mailcellar.functions.ranges import with_bisect_count
from mailcellar.operators.scans import count_tasks_for_small_input

PART = "part_no"

# Target rows per range. A range falls below the minimum only if there are too few rows, and exceeds the maximum
# only if there would otherwise be more ranges than ``spark.sql.shuffle.partitions``.
MIN_ROWS_PER_RANGE = 2_000
MAX_ROWS_PER_RANGE = 20_000

# Maximum average number of keys per range for a hash join. A hash table of this size takes about 20 MB.
MAX_HASHED_KEYS = 200_000

_SAMPLED_PER_RANGE = 100
_MOST_SAMPLED = 1_000_000


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges. ``bounds`` is sorted in ascending order, and each bound starts a new range."""

    keys: Sequence[str]
    bounds: pa.Table

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by key range and add the partition number as ``PART``.

        Rows that have only a prefix of the keys are replicated to every range covering that prefix. A hot key
        spanning many ranges is therefore joined in as many tasks, each with its own copy of the matching row.
        """
        keys = [key for key in self.keys if key in df.columns]
        with_bounds = self._count_bounds(df, "last_part", keys, operator.le)
        partition_ids = array("last_part")
        if len(keys) < len(self.keys):
            with_bounds = self._count_bounds(
                with_bounds, "first_part", keys, operator.lt
            )
            partition_ids = sequence("first_part", "last_part")
        # The generator stops the optimizer from inferring the binary search as a filter on a join's other side.
        assigned = with_bounds.withColumn(PART, explode(partition_ids)).drop(
            "first_part", "last_part"
        )
        return assigned.repartitionById(len(self.bounds) + 1, PART)

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Co-partition both sides, deduplicate ``right`` by key and join them. Neither side is ever broadcast."""
        join_keys = [*keys, PART]
        return (
            self.deal(left)
            .join(
                self.deal(right).dropDuplicates(join_keys).hint("merge"), join_keys, how
            )
            .drop(PART)
        )

    def without(self, df: DataFrame, excluded: DataFrame) -> DataFrame:
        """Range-partition ``df`` and drop the keys in ``excluded``. Sorted input reaches a task as a few sorted runs.

        Only one range's excluded keys are held in memory. If there are too many, a sort-merge join is used instead.
        """
        join_keys = [*self.keys, PART]
        flags = excluded.select(*self.keys, lit(True).alias("is_unwanted"))
        join_hint = (
            "shuffle_hash"
            if excluded.count() <= MAX_HASHED_KEYS * (len(self.bounds) + 1)
            else "merge"
        )
        # The optimizer would push an anti-join below the shuffle, where it would need a shuffle of its own.
        flagged = self.deal(df).join(
            self.deal(flags).dropDuplicates(join_keys).hint(join_hint),
            join_keys,
            "left",
        )
        return flagged.filter(isnull("is_unwanted")).select(df.columns)

    def _count_bounds(
        self, df: DataFrame, name: str, keys: Sequence[str], compare: Callable
    ) -> DataFrame:
        row_key = struct(*keys)
        key_type = ", ".join(df.schema[key].simpleString() for key in keys)
        bounds = self.bounds.select(keys).to_pylist()
        return with_bisect_count(
            df,
            name,
            bounds,
            f"struct<{key_type}>",
            lambda bound: compare(bound, row_key),
        )


@dataclass(frozen=True)
class KeySample:
    """A bounded sample of a DataFrame's keys and its target number of ranges."""

    keys: pa.Table
    n_ranges: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeySample":
        """Sample ``df``, reading only the key columns, which must be numeric or string."""
        n_rows, dtypes = df.count(), dict(df.dtypes)
        n_ranges = _choose_partition_count(df, n_rows)
        if n_ranges <= 1:
            return cls(pa.table({key: pa.array([], pa.string()) for key in keys}), 1)
        fraction = min(n_ranges * _SAMPLED_PER_RANGE, _MOST_SAMPLED, n_rows) / n_rows
        sanitized_keys = (
            make_valid_utf8(key).alias(key) if dtypes[key] == "string" else key
            for key in keys
        )
        return cls(
            df.select(*sanitized_keys).sample(fraction, seed=0).toArrow().drop_null(),
            n_ranges,
        )

    def ranges(self, keys: Sequence[str]) -> KeyRanges:
        """Build ranges over ``keys``, in the order given, with roughly equal numbers of distinct values."""
        distinct_keys = (
            self.keys.group_by(list(keys))
            .aggregate([])
            .sort_by([(key, "ascending") for key in keys])
        )
        bound_indices = {
            len(distinct_keys) * i // self.n_ranges for i in range(self.n_ranges)
        } - {0}
        return KeyRanges(
            keys, distinct_keys.take(pa.array(sorted(bound_indices), pa.int64()))
        )


def _choose_partition_count(df: DataFrame, n_rows: int) -> int:
    """Choose a partition count, coalescing small partitions as adaptive execution does unless that is disabled."""
    conf = df.sparkSession.conf
    max_partitions = min(int(conf.get("spark.sql.shuffle.partitions")), n_rows)
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "false":
        return max_partitions
    min_parallelism = min(
        math.ceil(n_rows / MIN_ROWS_PER_RANGE), count_tasks_for_small_input(df)
    )
    return min(
        max(math.ceil(n_rows / MAX_ROWS_PER_RANGE), min_parallelism), max_partitions
    )
