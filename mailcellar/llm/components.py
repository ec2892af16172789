"""Connected components of a graph with 64-bit node ids, regardless of its size or degree skew.

Each task computes components from its local edges. A node seen by several tasks connects their components, which
gives a smaller graph for the next iteration, as in Lulli et al., "Fast Connected Components Computation in Large Graphs
by Vertex Pruning" (2017). Every iteration is materialized to shared storage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from mailcellar.operators.skew import lookup_join
from mailcellar.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` connected by edges ``(a, b)`` with its ``component``, identified by one member's id."""
    mappings = []
    while not (edges_df := _deduplicate_edges(edges_df)).isEmpty():
        local_roots_df = materialize(
            _find_local_components(edges_df, seed=len(mappings))
        )
        mappings.append(
            local_roots_df.groupBy("node").agg(
                min_by("root", "root_order").alias("component")
            )
        )
        edges_df = lookup_join(local_roots_df, mappings[-1], ["node"]).selectExpr(
            "root AS a", "component AS b"
        )
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        merged_df = lookup_join(
            mapping_df, labels_df.toDF("component", "merged"), ["component"], "left"
        )
        labels_df = merged_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels_df


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the node indices in ``src`` and ``dst`` pairwise and return the lowest index in each node's component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component within a batch: the member with the lowest seeded hash."""

    def find_batch_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            # Hashing a single 64-bit value is collision-free, so the hash uniquely identifies the node.
            hashes, first_seen, indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_seen]
            roots = merge_roots(np.arange(len(hashes)), *indices.reshape(2, len(batch)))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "root_order": hashes[roots]}
            )

    hashed_df = edges_df.select(
        "a", "b", *(xxhash64(lit(seed), name).alias(f"{name}_order") for name in "ab")
    )
    return hashed_df.mapInArrow(
        find_batch_roots, "node bigint, root bigint, root_order bigint"
    )
