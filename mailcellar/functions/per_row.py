"""Applying a small Python helper to a column, in Arrow batches."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_scalar_udf(
    helper: Callable[[Any], Any], result_type: str, column: Column | str
) -> Column:
    """The helper's result for each text or byte string. Nulls stay null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(values: pa.Array) -> pa.Array:
        objects = values.to_numpy(zero_copy_only=False)
        return pa.array(
            [None if value is None else helper(value) for value in objects], arrow_type
        )

    apply.__name__ = helper.__name__
    return arrow_udf(apply, result_type)(column)
