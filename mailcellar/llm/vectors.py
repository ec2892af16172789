"""Vector column utilities: validation, quantization, conversion to matrices and distributed summation."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall

Batches = Iterable[pa.RecordBatch]


def is_finite(column: str) -> Column:
    """Return true if all components of the vector are non-null and finite, otherwise false or null."""
    return forall(
        column, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def quantize(column: str, scale: int, shift: int = 0) -> Column:
    """Map each component to ``floor(scale * x) + shift``, using doubles to preserve non-finite values."""
    scaled = f"{scale}D * x"
    return expr(
        f"transform({column}, x -> rint({scaled}) - double(rint({scaled}) > {scaled}) + {shift}D)"
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector. Raises ``ValueError`` if any is longer than ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    if sizes.max() > width:
        raise ValueError(
            f"a vector has {sizes.max()} components, but the model was fitted on {width}"
        )
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum ``batch_fn`` over all record batches of ``df``, returning an array with the shape and dtype of ``zero``.

    Each task computes a partial sum and Spark aggregates those element-wise, so only one array is collected.
    """

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)), zero).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    value_type = "double" if zero.dtype == np.float64 else "bigint"
    partial_sums = df.mapInArrow(sum_partition, f"cell bigint, value {value_type}")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = zero.flatten()
    result[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result.reshape(zero.shape)
