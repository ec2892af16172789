"""Rank rows within groups without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from mailcellar.operators.skew import (
    MAX_GROUP_ROWS,
    null_safe_lookup_join,
    split_by_group_size,
)
from mailcellar.sources.scratch import materialize

Order = Sequence[Column | str]


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group. Each task keeps only its first row per group before the shuffle."""
    return _rank_by_window(df, keys, order_by).filter("rank = 1").drop("rank")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``rank``.

    Up to a threshold, Spark applies the limit before the shuffle. Above it, large groups are ranked across partitions.
    """
    threshold = get_window_group_limit_threshold(df.sparkSession)
    ranked = (
        _rank_by_window(df, keys, order_by)
        if limit <= threshold
        else rank_rows(materialize(df), keys, order_by)
    )
    return ranked.filter(col("rank") <= limit).withColumn(
        "rank", col("rank").cast("int")
    )


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group limit that Spark applies before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Null keys group like any other value. Ties are broken arbitrarily."""
    small_groups, large_groups = split_by_group_size(df, keys, max_group_rows)
    ranked = _rank_by_window(small_groups, keys, order_by).withColumn(
        "rank", col("rank").cast("bigint")
    )
    return (
        ranked
        if large_groups is None
        else ranked.unionByName(_rank_across_partitions(large_groups, keys, order_by))
    )


def _rank_by_window(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    # Spark sorts fastest when the leading key has high cardinality, and callers pass the most specific key last.
    return df.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*reversed(keys)).orderBy(*order_by)),
    )


def _rank_across_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort across partitions, then offset each row's local position by its group's row count in earlier partitions."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(position_columns))
    partition_stats = indexed.groupBy(*keys, "slice").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = partition_stats.select(
        *keys, "slice", (last_rank - col("last_place")).alias("shift")
    )
    return null_safe_lookup_join(indexed, offsets, [*keys, "slice"]).select(
        *df.columns, expr("place + shift AS rank")
    )
