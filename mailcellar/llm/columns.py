"""Columns computed by Python from Arrow arrays, in slices small enough to bound a worker's memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20

Kernel = Callable[..., pa.Array | np.ndarray | Sequence]


def apply_batched_udf(
    start_task: Callable[[], Kernel], result_type: str, *columns: Column | str
) -> Column:
    """A column computed by the function that ``start_task`` returns once in every task.

    That function gets one array per input column, of about a megabyte in all or of a single row, and returns one
    value per row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or start_task()
            for rows in iter_slices(batch):
                values = kernel(*rows.flatten())
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    apply.__name__ = start_task.__name__
    return arrow_udf(apply, result_type)(F.struct(*columns))


def iter_slices(rows: pa.Array) -> Iterator[pa.Array]:
    """The rows in order, halved until each part is small or a single row."""
    if len(rows) > 1 and rows.nbytes > _SLICE_BYTES:
        yield from iter_slices(rows[: len(rows) // 2])
        yield from iter_slices(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def fields(struct: Column) -> Column:
    """A costly struct's fields as columns. Later filters on them do not get their own copy of the work."""
    return inline(array(struct))


def text_or_empty(column: Column | str) -> Column:
    """The text, empty for null, with each sequence of bytes that is not UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def lists(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
