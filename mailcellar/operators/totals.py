"""Helpers for multi-table reports that union their inputs and aggregate once instead of chaining joins."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(
        f"SELECT typed.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS typed) LIMIT 0"
    )


def sums(*column_names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column name and defaulting to 0 instead of null."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]
