"""Link 64-bit fingerprints within a Hamming distance threshold, based on Qin and Xiao, "Pigeonring: A Principle for
Faster Thresholded Similarity Search" (2018).

The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, some segment starts
a chain whose first ``n`` segments contain at most ``n * d / m`` differing bits, for every ``n``. With ``m = 2 * d + 1``
that threshold is zero for the first two segments, so their bits serve as a grouping key. Longer chains prune the
candidate pairs in each bucket before the full Hamming distance is computed.

Oversized buckets are split recursively using a new ring over only the bits that vary within the bucket. This bounds
the group size in each task without losing any edges.
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    posexplode,
)

from mailcellar.llm.columns import Kernel, lists, apply_batched_udf, sizes_to_offsets
from mailcellar.llm.components import merge_roots
from mailcellar.operators.skew import lookup_join
from mailcellar.sources.scratch import materialize

MAX_BUCKET_SIZE = 512
MAX_DISTANCE = 7

_ALL_BITS = -1


@dataclass(frozen=True)
class Ring:
    max_distance: int

    @property
    def n_segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> np.ndarray:
        """The maximum number of differing bits for each chain length from 1 to ``n_segments``."""
        return np.arange(1, self.n_segments + 1) * self.max_distance // self.n_segments

    def chain_masks(self, bits: int) -> np.ndarray:
        """Return the chain bitmasks for a ring over ``bits``, by start segment (row) and length from 1 (column)."""
        bit_values = np.int64(1) << np.arange(64)
        segments = [
            part.sum()
            for part in np.array_split(
                bit_values[bit_values & bits != 0], self.n_segments
            )
        ]
        return np.array(
            [
                np.bitwise_or.accumulate(np.roll(segments, -start))
                for start in range(self.n_segments)
            ]
        )

    def key_masks(self, bits: int) -> list[int]:
        """Return the bitmask of the longest chain that must match exactly, for each start segment."""
        return self.chain_masks(bits)[
            :, np.count_nonzero(self.budgets == 0) - 1
        ].tolist()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"64 bits give useful keys for distances from 0 to {MAX_DISTANCE}"
        )
    ring = Ring(max_distance)

    def compare_members() -> Kernel:
        return _BucketComparator(ring).roots

    buckets = _build_bounded_buckets(fingerprints, ring, max_bucket_size)
    roots = apply_batched_udf(
        compare_members, "array<bigint>", "members", "bits", "start"
    )
    edge_arrays = buckets.select(col("members").alias("a"), roots.alias("b"))
    return edge_arrays.select(inline(arrays_zip("a", "b"))).filter("a <> b")


def _build_bounded_buckets(
    fingerprints: DataFrame, ring: Ring, max_size: int
) -> DataFrame:
    """Return the ``members``, ring ``bits`` and chain ``start`` of each bucket with at least two members."""

    def compute_key_masks() -> Kernel:
        return lambda bit_sets: [ring.key_masks(bits) for bits in bit_sets.to_pylist()]

    initial_ring = {
        "bucket": lit(0).cast("bigint"),
        "bits": lit(_ALL_BITS).cast("bigint"),
        "masks": array(
            *(lit(mask).cast("bigint") for mask in ring.key_masks(_ALL_BITS))
        ),
    }
    members = fingerprints.select("fingerprint").withColumns(initial_ring)
    bounded_dfs = []
    # With fewer varying bits than segments, a bucket cannot have more than 4 ** MAX_DISTANCE members.
    needs_split = (col("size") > max_size) & (bit_count("varying") >= ring.n_segments)
    while True:
        entries = members.select(
            "*", posexplode("masks").alias("start", "mask")
        ).selectExpr(
            "xxhash64(bucket, start, fingerprint & mask) AS bucket",
            "fingerprint",
            "bits",
            "start",
        )
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        buckets = materialize(
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        bounded_dfs.append(
            lookup_join(
                entries,
                buckets.filter(~needs_split).select("bucket"),
                ["bucket"],
                "left_semi",
            )
        )
        oversized = buckets.filter(needs_split).select(
            "bucket", col("varying").alias("bits")
        )
        if oversized.isEmpty():
            break
        rings = oversized.withColumn(
            "masks", apply_batched_udf(compute_key_masks, "array<bigint>", "bits")
        )
        members = materialize(
            lookup_join(entries.select("bucket", "fingerprint"), rings, ["bucket"])
        )
    grouped = reduce(DataFrame.union, bounded_dfs).groupBy("bucket", "bits", "start")
    return grouped.agg(collect_list("fingerprint").alias("members"))


class _BucketComparator:
    def __init__(self, ring: Ring) -> None:
        self._ring = ring
        self._chain_masks = cache(ring.chain_masks)

    def roots(
        self, members: pa.ListArray, bit_sets: pa.Array, starts: pa.Array
    ) -> pa.ListArray:
        """Return each member's root: the first member of its connected component within the bucket."""
        values = members.flatten().to_numpy()
        sizes = members.value_lengths().to_numpy()
        chains = np.array(
            [
                self._chain_masks(bits)[start]
                for bits, start in zip(bit_sets.to_pylist(), starts.to_pylist())
            ]
        )
        bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
        bucket_ends = sizes_to_offsets(sizes)[1:][bucket_ids]
        root_indices = np.arange(len(values))
        indices = np.arange(len(values))
        # Compare one offset at a time, so the candidate pairs in memory never outnumber the members.
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            matched = indices[
                self._near(
                    values[indices] ^ values[indices + offset],
                    chains,
                    bucket_ids[indices],
                )
            ]
            root_indices = merge_roots(root_indices, matched, matched + offset)
        return lists(values[root_indices], sizes)

    def _near(
        self, diff_bits: np.ndarray, chains: np.ndarray, bucket_ids: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidate pairs that pass every chain threshold and the full Hamming distance check."""
        candidates = np.arange(len(diff_bits))
        for masks, threshold in zip(chains.T[:-1], self._ring.budgets):
            if threshold:
                candidates = candidates[
                    _popcount(diff_bits[candidates] & masks[bucket_ids[candidates]])
                    <= threshold
                ]
        return candidates[_popcount(diff_bits[candidates]) <= self._ring.max_distance]


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
