"""Mitigate data skew when a single account, blob or thread has a large fraction of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from mailcellar.sources.scratch import materialize

# Maximum number of rows from one group that a single task sorts or holds in memory.
MAX_GROUP_ROWS = 100_000

# In a many-to-many join, a key gets one salt bucket per this many right-side rows, up to a limit.
PARTNERS_PER_SHARE = 64
_MOST_SHARES = 1024


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive execution can split any hot key in ``df``. Key types must match on both sides.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. That rules out a table just grouped by the same keys, as nearly every table here
    is. An extra, derived join key gives the join its own partitioning and is cheap to sort by. A side that Spark
    measures as small is still broadcast.
    """
    left, right = (side.withColumn("key_hash", xxhash64(*keys)) for side in (df, table))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def null_safe_lookup_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but null keys match each other, as they do in ``groupBy``."""
    left, right = (side.withColumn("group_key", struct(*keys)) for side in (df, groups))
    return lookup_join(left, right.drop(*keys), ["group_key"], how).drop("group_key")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join, salting keys with many ``right`` rows and replicating those rows to every salt bucket.

    Adaptive execution detects skew from a join's input size and would miss the fan-out of such keys.
    """
    bucket_count = least(
        ceil(count("*") / PARTNERS_PER_SHARE), lit(_MOST_SHARES)
    ).alias("n_shares")
    hot_keys = right.groupBy(*keys).agg(bucket_count).filter("n_shares > 1")
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    hot_keys = materialize(hot_keys)
    n_salts = coalesce("n_shares", lit(1))
    salted = lookup_join(left, hot_keys, keys, "left").withColumn(
        "share", pmod(xxhash64(spread_by), n_salts)
    )
    replicated = lookup_join(right, hot_keys, keys, "left").withColumn(
        "share", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "share"]).drop("share", "n_shares")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows``, and the rows in larger groups (``None`` if there are none)."""
    hot_keys = df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys)
    return null_safe_lookup_join(
        df, hot_keys, keys, "left_anti"
    ), null_safe_lookup_join(df, hot_keys, keys, "left_semi")
