"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

The covariance matrix is never built, so the cost is not quadratic in the dimension. ``jacobi_davidson`` needs only its
products with a few columns. Each product is one scan of the distinct vectors, which tasks centre before multiplying.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, greatest, size

from mailcellar.llm.columns import Kernel, lists, apply_batched_udf
from mailcellar.llm.jacobi_davidson import largest_eigenpairs, rounding_tolerance
from mailcellar.llm.vectors import (
    Batches,
    is_finite,
    to_padded_matrix,
    sum_over_batches,
)
from mailcellar.sources.scratch import materialize

# Vectors are packed into binary rows of this size, which Spark transfers much faster than arrays.
_BLOCK_BYTES = 4096

# Larger components could overflow when raised to the fourth power, as in the norm of a covariance product.
_MAX_COMPONENT_VALUE = 1e60


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``n_vectors`` distinct vectors. Variances are population variances.

    ``sums`` totals the vectors minus ``origin``, which is one of them, so a large common offset loses no precision.
    ``components`` has one unit column per entry of ``variances`` (descending), with its largest entry positive.
    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    n_vectors: int
    origin: np.ndarray
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float

    def transform(self, matrix: np.ndarray) -> np.ndarray:
        centred = (matrix - self.origin) - self.sums / max(self.n_vectors, 1)
        return centred @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, n_components: int = 16) -> WhiteningModel:
    """Fit up to ``n_components`` on the distinct ``embedding`` values, so that duplicates do not bias the fit.

    Vectors that are null or contain a null or non-finite value are skipped, and shorter ones are zero-padded.
    Zero-variance directions cannot be whitened and are dropped, so empty or constant input produces no components.
    When variances are tied, any orthogonal directions may be chosen. Other columns are ignored. A value above 1e60
    in magnitude raises ``ValueError``.
    """
    if n_components < 1:
        raise ValueError("at least one component must be asked for")
    valid_vectors = vectors.filter(is_finite("embedding")).select(
        col("embedding").cast("array<double>").alias("vector")
    )
    max_abs = F.max(greatest(array_max("vector"), -array_min("vector")))
    dim, max_magnitude, min_vector = valid_vectors.agg(
        F.max(size("vector")), max_abs, F.min("vector")
    ).first()
    if not dim:
        return WhiteningModel(
            int(dim == 0),
            np.zeros(0),
            np.zeros(0),
            0.0,
            np.zeros(0),
            np.zeros((0, 0)),
            0.0,
        )
    if max_magnitude > _MAX_COMPONENT_VALUE:
        raise ValueError(f"a component of {max_magnitude} is too large to whiten")

    origin = np.pad(min_vector, (0, dim - len(min_vector)))
    shifted = _ShiftedVectors(valid_vectors, origin)
    count_and_sums = shifted.total(
        lambda rows: np.append(len(rows), rows.sum(axis=0)), 1 + dim
    )
    n_vectors = int(count_and_sums[0])
    sums = count_and_sums[1:]

    def compute_mean(
        batch_fn: Callable[[np.ndarray], np.ndarray], shape: int | tuple[int, ...]
    ) -> np.ndarray:
        return (
            shifted.total(lambda rows: batch_fn(rows - sums / n_vectors), shape)
            / n_vectors
        )

    def multiply_by_covariance(columns: np.ndarray) -> np.ndarray:
        return compute_mean(
            lambda centred: centred.T @ (centred @ columns), columns.shape
        )

    total_variance = compute_mean(
        lambda centred: np.square(centred).sum(axis=0), dim
    ).sum()
    eigenpairs = largest_eigenpairs(multiply_by_covariance, dim, n_components)
    has_variance = eigenpairs.values > rounding_tolerance(dim) * eigenpairs.values[0]
    variances, components = (
        eigenpairs.values[has_variance],
        eigenpairs.vectors[:, has_variance],
    )
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
    )

    def compute_whitened_gram(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ components / np.sqrt(variances)
        return whitened.T @ whitened

    identity = np.eye(len(variances))
    identity_error = np.abs(
        compute_mean(compute_whitened_gram, identity.shape) - identity
    ).max(initial=0)
    return WhiteningModel(
        n_vectors,
        origin,
        sums,
        float(total_variance),
        variances,
        components,
        float(identity_error),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace ``whitened``, the scaled projection of each row's ``embedding`` onto the model's components.

    Rows are filtered and padded as in ``fit_whitening``, but duplicates are kept. Other columns pass through. A vector
    longer than those the model was fitted on fails the job.
    """

    def build_kernel() -> Kernel:
        def whiten_batch(batch: pa.ListArray) -> pa.ListArray:
            whitened = model.transform(to_padded_matrix(batch, len(model.origin)))
            return lists(whitened.ravel(), np.full(len(batch), len(model.variances)))

        return whiten_batch

    whitened = apply_batched_udf(
        build_kernel, "array<double>", col("embedding").cast("array<double>")
    )
    return vectors.filter(is_finite("embedding")).withColumn("whitened", whitened)


class _ShiftedVectors:
    """The distinct vectors minus an origin, materialized to shared storage for reuse across passes."""

    def __init__(self, valid_vectors: DataFrame, origin: np.ndarray) -> None:
        self._width = dim = len(origin)
        rows_per_block = max(_BLOCK_BYTES // origin.nbytes, 1)

        def pack_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = to_padded_matrix(batch["vector"], dim) - origin
                blocks = [
                    rows[start : start + rows_per_block].tobytes()
                    for start in range(0, len(rows), rows_per_block)
                ]
                yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

        padded = valid_vectors.selectExpr(
            f"concat(vector, array_repeat(0D, {dim} - size(vector))) AS vector"
        )
        self._blocks = materialize(
            padded.distinct().mapInArrow(pack_blocks, "block binary")
        )

    def total(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], shape: int | tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``batch_fn`` to each batch's matrix and sum the results. Every vector is in exactly one batch."""
        dim = self._width

        def process_batch(batch: pa.RecordBatch) -> np.ndarray:
            return batch_fn(
                np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(-1, dim)
            )

        return sum_over_batches(self._blocks, process_batch, np.zeros(shape))
