"""Range filters for batching rows, and binary search over sorted values."""

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
    zeroifnull,
)


def build_range_filters(column: str, boundaries: Iterable[object]) -> list[Column]:
    """Build half-open range filters from ascending boundaries, including both unbounded ends. Nulls are excluded."""
    bound_checks = [
        lit(True),
        *(col(column) >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        at_least_lower & ~at_least_upper
        for at_least_lower, at_least_upper in pairwise(bound_checks)
    ]


def bisect_count(
    values: Sequence, value_type: str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading values that satisfy ``predicate``, which must hold for a prefix and for no later value.

    The values are embedded in the plan as one JSON literal and binary searched, so this scales to hundreds of thousands.
    """
    lookup_array = from_json(lit(json.dumps(values)), f"array<{value_type}>")
    steps_sql = ", ".join(
        str(1 << power) for power in reversed(range(len(values).bit_length() or 1))
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step
        return when(
            predicate(try_element_at(lookup_array, candidate)), candidate
        ).otherwise(count)

    return zeroifnull(aggregate(expr(f"array({steps_sql})"), lit(0), advance))


def with_bisect_count(
    df: DataFrame,
    output_col: str,
    values: Sequence,
    value_type: str,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add ``bisect_count`` as a column, with one projection per search step because Spark has no codegen for lambdas."""
    lookup_array = from_json(lit(json.dumps(values)), f"array<{value_type}>")
    count = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(values).bit_length())):
        candidate = count + (1 << power)
        df = df.withColumn(
            output_col,
            when(
                predicate(try_element_at(lookup_array, candidate)), candidate
            ).otherwise(count),
        )
    return df
