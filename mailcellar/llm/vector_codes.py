"""Vector compression to one byte per subvector using integer product quantization (Jégou, Douze and Schmid, 2011).

Distances from each subvector to a few fixed pivots are precomputed and stored with it. Each iteration then needs only
the centroid-to-pivot distances to get a lower bound on every distance; see ``laesa``. An iteration scans that table
once and shuffles only the partial sums per centroid. Every iteration uses all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    greatest,
    size,
    struct,
)

from mailcellar.llm import laesa
from mailcellar.llm.columns import Kernel, fields, apply_batched_udf
from mailcellar.llm.vectors import is_finite, to_padded_matrix, sum_over_batches
from mailcellar.operators.scans import repartition_small_input
from mailcellar.sources.scratch import materialize

MAX_ENTRIES = 256

_STORED_SCHEMA = "struct<parts: binary, to_pivots: binary>"


class CompressedVectors(NamedTuple):
    """Encoded rows and their integer codebooks, indexed by (subvector, centroid, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def compress(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    scale: int = 1024,
    n_pivots: int = 16,
) -> CompressedVectors:
    """Train codebooks on rows of ``vec_id`` and ``embedding``, and replace ``embedding`` with ``code`` and ``error``.

    Components are quantized to ``floor(scale * x)``, and each vector is split into equal contiguous subvectors. Each
    codebook is seeded from the rows with the smallest ids. An iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each used centroid to the floored mean of its subvectors.
    ``code`` holds one byte per subvector from a final assignment, and ``error`` is the sum of squared distances.
    ``n_pivots`` does not affect the result.

    Null vectors and vectors with a null or non-finite component are dropped. The rest are zero-padded to the maximum
    length, rounded up to a multiple of ``n_parts``. Duplicate rows are all used in training and encoded. When seeding,
    null ids sort last and equal ids are ordered by vector. Other columns pass through, except an existing ``code`` or
    ``error``. Empty input returns no rows and empty codebooks. Raises ``ValueError`` if a component is too large for
    64-bit distances.
    """
    if (
        min(n_parts, n_pivots, scale, n_rounds + 1) < 1
        or not 1 <= n_entries <= MAX_ENTRIES
    ):
        raise ValueError(
            f"parts, pivots and scale must be positive, and a codebook has 1 to {MAX_ENTRIES} entries"
        )
    finite_df = vectors.filter(is_finite("embedding")).drop("code", "error")
    valid_df = finite_df.select(
        "vec_id",
        col("embedding").cast("array<double>").alias("vector"),
        struct("*").dropFields("embedding").alias("row"),
    )
    splitter = _Cutter.fitting(valid_df, n_parts, scale)
    lowest_ids_df = valid_df.orderBy(asc_nulls_last("vec_id"), "vector").limit(
        n_entries
    )
    # Materialize so that the per-task candidates are merged in a single task, which streams them.
    seeds_df = materialize(lowest_ids_df.select("vec_id", "vector")).coalesce(1)
    sorted_seeds = seeds_df.sortWithinPartitions(
        asc_nulls_last("vec_id"), "vector"
    ).toArrow()
    codebooks = splitter.parts(sorted_seeds["vector"].combine_chunks()).transpose(
        1, 0, 2
    )
    if not codebooks.size:
        return CompressedVectors(
            valid_df.selectExpr(
                "row.*", "binary(NULL) AS code", "bigint(NULL) AS error"
            ),
            codebooks,
        )

    pivots = np.stack(
        [laesa.choose_pivots(centroids, n_pivots) for centroids in codebooks]
    )
    parts_df = materialize(
        repartition_small_input(valid_df).select(
            "row", fields(_compute_pivot_distances(splitter, pivots))
        )
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(parts_df, _CentroidAssigner(codebooks, pivots))
    return CompressedVectors(
        parts_df.select(
            "row.*", fields(_encode_vectors(_CentroidAssigner(codebooks, pivots)))
        ),
        codebooks,
    )


def decompress(codes: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """Add or replace ``embedding`` with each ``code``'s centroids divided by ``scale``. Null codes decode to null."""

    def make_decoder() -> Kernel:
        def decode(code: bytes) -> np.ndarray:
            return (
                codebooks[
                    np.arange(len(codebooks)), np.frombuffer(code, np.uint8)
                ].ravel()
                / scale
            )

        return lambda batch: [
            None if code is None else decode(code) for code in batch.to_pylist()
        ]

    return codes.withColumn(
        "embedding", apply_batched_udf(make_decoder, "array<double>", "code")
    )


@dataclass(frozen=True)
class _Cutter:
    n_parts: int
    part_size: int
    scale: int

    @classmethod
    def fitting(cls, valid_df: DataFrame, n_parts: int, scale: int) -> "_Cutter":
        max_abs_component = greatest(array_max("vector"), -array_min("vector"))
        width, magnitude = valid_df.agg(
            F.max(size("vector")), F.max(max_abs_component)
        ).first()
        quantized_bound = scale * (magnitude or 0) + 1
        if quantized_bound >= math.sqrt(2**61 / (width or 1)):
            raise ValueError(
                f"a component of {magnitude} is too large for exact distances at a scale of {scale}"
            )
        return cls(n_parts, math.ceil((width or 1) / n_parts), scale)

    def parts(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize and split vectors into an integer array indexed by (vector, subvector, component)."""
        matrix = np.floor(
            to_padded_matrix(vectors, self.n_parts * self.part_size) * self.scale
        )
        return matrix.astype(np.int64).reshape(
            len(vectors), self.n_parts, self.part_size
        )


class _CentroidAssigner:
    """Nearest-centroid lookup for one iteration's codebooks, with precomputed centroid-to-pivot distances."""

    def __init__(self, codebooks: np.ndarray, pivots: np.ndarray) -> None:
        self.codebooks = np.ascontiguousarray(codebooks)
        self._to_pivots = list(map(laesa.distances, codebooks, pivots))

    def assign(
        self, parts: pa.Array, pivot_distances: pa.Array
    ) -> Iterator[tuple[np.ndarray, laesa.NearestResult]]:
        """Yield the unpacked subvectors and their nearest centroids for each subspace."""
        n_parts = len(self.codebooks)
        by_part = (
            _unpack_rows(parts, np.int32, n_parts),
            _unpack_rows(pivot_distances, np.float32, n_parts),
        )
        for points, point_distances, centroids, centroid_distances in zip(
            *by_part, self.codebooks, self._to_pivots
        ):
            yield points, laesa.find_nearest(
                points, point_distances, centroids, centroid_distances
            )


def _compute_pivot_distances(splitter: _Cutter, pivots: np.ndarray) -> Column:
    def make_distance_kernel() -> Kernel:
        def compute_distances(vectors: pa.ListArray) -> pa.StructArray:
            parts = splitter.parts(vectors)
            pivot_distances = np.stack(
                list(map(laesa.distances, parts.transpose(1, 0, 2), pivots)), axis=1
            )
            columns = [_pack_rows(parts.astype(np.int32)), _pack_rows(pivot_distances)]
            return pa.StructArray.from_arrays(columns, ["parts", "to_pivots"])

        return compute_distances

    return apply_batched_udf(make_distance_kernel, _STORED_SCHEMA, "vector")


def _update_centroids(parts_df: DataFrame, assigner: _CentroidAssigner) -> np.ndarray:
    n_parts, n_entries, part_size = assigner.codebooks.shape
    zero = np.zeros((n_parts, n_entries, 1 + part_size), np.int64)

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        totals = zero.copy()
        for part_totals, (points, nearest) in zip(
            totals, assigner.assign(*batch.columns)
        ):
            np.add.at(
                part_totals,
                nearest.entries,
                np.column_stack([np.ones(len(points), np.int64), points]),
            )
        return totals

    counts, sums = np.split(
        sum_over_batches(parts_df.select("parts", "to_pivots"), count_and_sum, zero),
        [1],
        axis=2,
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), assigner.codebooks)


def _encode_vectors(assigner: _CentroidAssigner) -> Column:
    def make_encoder() -> Kernel:
        def encode_batch(parts: pa.Array, pivot_distances: pa.Array) -> pa.StructArray:
            results = [
                nearest for _, nearest in assigner.assign(parts, pivot_distances)
            ]
            codes = _pack_rows(
                np.column_stack([nearest.entries for nearest in results]).astype(
                    np.uint8
                )
            )
            return pa.StructArray.from_arrays(
                [codes, sum(nearest.errors for nearest in results)], ["code", "error"]
            )

        return encode_batch

    return apply_batched_udf(
        make_encoder, "struct<code: binary, error: bigint>", "parts", "to_pivots"
    )


def _pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialize each row as a binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(rows[0].nbytes), len(rows), buffers).cast(
        pa.binary()
    )


def _unpack_rows(rows: pa.Array, dtype: type, n_parts: int) -> np.ndarray:
    """Deserialize packed rows into an array indexed by (subvector, row, element)."""
    return (
        np.frombuffer(b"".join(rows.to_pylist()), dtype)
        .reshape(len(rows), n_parts, -1)
        .transpose(1, 0, 2)
    )
