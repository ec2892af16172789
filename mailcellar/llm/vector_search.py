"""Exact top-k inner product search over a forest of M-trees, stored as a table with one row per page.

Each vector is assigned to the cell of its nearest pivot. A cell's vectors are hash-partitioned by id across its trees,
so duplicate vectors do not cause task skew. A query first searches one tree in its highest-scoring cell. It is then
routed only to cells whose covering radius allows a score at least as high as its current k-th best.

A task holds one tree and one block of queries at a time. Only the cell metadata, at most ``MAX_CELLS`` entries, is
sent to every task.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from mailcellar.llm.columns import (
    Kernel,
    fields,
    lists,
    apply_batched_udf,
    sizes_to_offsets,
)
from mailcellar.llm.mtree import Page, build_pages, search_pages
from mailcellar.llm.vectors import to_padded_matrix
from mailcellar.operators.ranking import first_per_group, top_per_group
from mailcellar.operators.skew import lookup_join
from mailcellar.sources.scratch import materialize

# The first page of each tree also stores the cell's pivot and the tree's covering radius around that pivot.
PAGES_SCHEMA = (
    "tree_no int, page_no bigint, is_leaf boolean, targets array<bigint>, points array<double>,"
    " parent_distances array<double>, radii array<double>, pivot array<double>, radius double"
)
MAX_CELLS = 4096

_ARRAY_FIELDS = Page._fields[1:]
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLES_PER_CELL = 16
_VECTOR_BATCH_SIZE = 1024

# Bounds are widened by this fraction of the vector norms, which far exceeds any rounding error in a score.
_TOLERANCE = 1e-9

# Sums of squares of larger components could overflow.
_MAX_COMPONENT_VALUE = 1e150


def build_index(
    vectors: DataFrame, tree_size: int = 8192, page_size: int = 512
) -> DataFrame:
    """Index rows of an integer ``vec_id`` and an ``embedding`` into M-trees of up to about ``tree_size`` vectors each.

    Rows with a null id, a null vector, or a component that is null, non-finite or above 1e150 in magnitude are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Vectors are zero-padded to a common length, and
    other columns are ignored. Returns one row per page, which can be stored like any table. Empty input has no pages.
    """
    if page_size < 2:
        raise ValueError("a page must have room for two entries")
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    pivots = _choose_pivots(valid_df, tree_size)

    def build_tree(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        pivot = pivots[members["cell_no"][0].as_py()]
        matrix = to_padded_matrix(members["vector"].combine_chunks(), len(pivot))
        pages = build_pages(members["id"].to_numpy(), matrix, page_size)
        null_padding = [None] * (len(pages) - 1)
        columns = {
            "tree_no": pa.repeat(members["tree_no"][0], len(pages)),
            "page_no": np.arange(len(pages)),
            "is_leaf": [page.is_leaf for page in pages],
            "pivot": pa.array([pivot, *null_padding], pa.list_(pa.float64())),
            "radius": [np.linalg.norm(matrix - pivot, axis=1).max(), *null_padding],
        }
        for name in _ARRAY_FIELDS:
            values = [getattr(page, name).ravel() for page in pages]
            columns[name] = lists(
                np.concatenate(values), [len(value) for value in values]
            )
        return pa.table(columns)

    with_cell_df = materialize(valid_df.withColumn("cell_no", _nearest_pivot(pivots)))
    sizes = dict(with_cell_df.groupBy("cell_no").count().collect())
    tree_offsets = sizes_to_offsets(
        [math.ceil(sizes.get(cell_no, 0) / tree_size) for cell_no in range(len(pivots))]
    )
    with_tree_df = with_cell_df.withColumn(
        "tree_no", _assign_tree(tree_offsets, col("cell_no"))
    )
    return materialize(
        with_tree_df.groupBy("tree_no").applyInArrow(build_tree, PAGES_SCHEMA)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = 4096,
) -> DataFrame:
    """Return the ``k`` highest inner products for each row of ``query_id`` and ``embedding``.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. If there are fewer than ``k``
    matches, all are returned. Ties are broken by smallest ``vec_id``. Scores are doubles, so they are exact for integer
    vectors whose sums stay below 2 ** 53. Queries are filtered and deduplicated as in ``build_index``. With
    ``skip_own_id``, the vector that has the same id as the query is excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cells = _Cells.of(index)
    valid_df = _filter_valid_vectors(queries, "query_id")

    def search_and_rank(
        probes: DataFrame, previous_hits: DataFrame | None = None
    ) -> DataFrame:
        hits = _search(index, probes, k + skip_own_id, block_size)
        filtered_hits = hits.filter("query_id <> vec_id") if skip_own_id else hits
        candidates = (
            filtered_hits
            if previous_hits is None
            else filtered_hits.unionByName(previous_hits.drop("rank"))
        )
        return top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)

    assigned_df = materialize(
        valid_df.withColumn(
            "first_tree", _assign_tree(cells.first_trees, cells.most_promising())
        )
    )
    initial_hits = materialize(
        search_and_rank(
            assigned_df.selectExpr(
                "*", "first_tree AS tree_no", "double('-inf') AS to_reach"
            )
        )
    )
    kth_scores = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS to_reach"
    )
    with_threshold_df = assigned_df.join(kth_scores, "id", "left").fillna(
        {"to_reach": -math.inf}
    )
    routed_df = materialize(
        with_threshold_df.withColumn("cell_nos", cells.within_reach())
    )
    tree_start, tree_end = _tree_range(cells.first_trees, col("cell_no"))
    candidate_probes = routed_df.withColumn("cell_no", explode("cell_nos")).withColumn(
        "tree_no", explode(sequence(tree_start, tree_end - 1))
    )
    return search_and_rank(
        candidate_probes.filter("tree_no <> first_tree"), initial_hits
    ).select("query_id", "rank", "vec_id", "score")


class _Cells(NamedTuple):
    """Pivot, covering radius and first tree number of each cell. A cell's tree range ends where the next one starts."""

    pivots: np.ndarray
    radii: np.ndarray
    first_trees: np.ndarray

    @classmethod
    def of(cls, index: DataFrame) -> "_Cells":
        agg_exprs = (
            "max(radius) AS radius",
            "min(tree_no) AS first",
            "max(tree_no) AS last",
        )
        cells = (
            index.filter("page_no = 0")
            .groupBy("pivot")
            .agg(*map(expr, agg_exprs))
            .toArrow()
            .sort_by("first")
        )
        if not cells:
            return cls(np.zeros((1, 0)), np.zeros(1), np.arange(2))
        tree_offsets = np.append(cells["first"], cells["last"][-1].as_py() + 1)
        return cls(_to_matrix(cells["pivot"]), cells["radius"].to_numpy(), tree_offsets)

    def most_promising(self) -> Column:
        """Return the cell whose pivot has the highest inner product with the query's ``vector``."""

        def make_cell_selector() -> Kernel:
            return lambda vectors: np.concatenate(
                [
                    scores.argmax(axis=1)
                    for scores in _iter_dot_products(vectors, self.pivots)
                ]
            )

        return apply_batched_udf(make_cell_selector, "int", "vector")

    def within_reach(self) -> Column:
        """Return the cells whose score upper bound for the query's ``vector`` is at least ``to_reach``."""
        margins = self.radii + _TOLERANCE * (
            self.radii + np.linalg.norm(self.pivots, axis=1)
        )

        def find_candidate_cells(
            vectors: pa.ListArray, min_scores: pa.Array
        ) -> list[np.ndarray]:
            pivot_scores = (
                row
                for batch in _iter_dot_products(vectors, self.pivots)
                for row in batch
            )
            per_query = zip(
                pivot_scores,
                np.linalg.norm(_to_matrix(vectors), axis=1),
                min_scores.to_numpy(),
            )
            return [
                np.flatnonzero(scores + norm * margins >= min_score)
                for scores, norm, min_score in per_query
            ]

        def make_router() -> Kernel:
            return find_candidate_cells

        return apply_batched_udf(make_router, "array<bigint>", "vector", "to_reach")


def _search(index: DataFrame, probes: DataFrame, k: int, block_size: int) -> DataFrame:
    """Return the top hits scoring at least ``to_reach`` for each pair of query (``id``, ``vector``) and tree."""

    def search_tree(page_table: pa.Table, block: pa.Table) -> pa.Table:
        pages = _deserialize_pages(page_table)
        queries = zip(_to_matrix(block["vector"]), block["to_reach"].to_numpy())
        results = [
            search_pages(pages, vector, k, min_score)
            for vector, min_score in queries
            if pages
        ]
        hits = {
            "query_id": block["id"]
            .to_numpy()[: len(results)]
            .repeat([len(result.ids) for result in results]),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(result.ids for result in results)]
            ),
            "score": np.concatenate(
                [np.empty(0), *(result.scores for result in results)]
            ),
        }
        return pa.table(hits)

    block_counts = materialize(
        probes.groupBy("tree_no").agg(ceil(count("*") / block_size).alias("n_blocks"))
    )
    n_blocks = block_counts.agg(F.sum("n_blocks")).first()[0] or 1
    keys = ("tree_no", "block_no")
    # Searching is CPU-heavy relative to its input size, so adaptive query execution must not coalesce these partitions.
    n_tasks = min(
        4 * n_blocks, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    trees = index.join(block_counts, "tree_no").withColumn(
        "block_no", expr("explode(sequence(0L, n_blocks - 1))")
    )
    blocks = lookup_join(
        probes.select("id", "vector", "to_reach", "tree_no"), block_counts, ["tree_no"]
    ).withColumn("block_no", pmod(F.hash("id"), "n_blocks"))
    page_groups, query_groups = (
        df.drop("n_blocks").repartition(n_tasks, *keys).groupBy(*keys)
        for df in (trees, blocks)
    )
    return page_groups.cogroup(query_groups).applyInArrow(search_tree, _HITS_SCHEMA)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return the valid rows as ``id`` and ``vector``, deduplicated by id."""
    typed_df = df.select(
        fields(
            expr(
                f"struct(bigint({id_column}) AS id, embedding::array<double> AS vector)"
            )
        )
    )
    valid_df = typed_df.filter(
        col("id").isNotNull()
        & forall("vector", lambda x: F.abs(x) <= _MAX_COMPONENT_VALUE)
    )
    return materialize(first_per_group(valid_df, ["id"], ["vector"]))


def _choose_pivots(valid_df: DataFrame, tree_size: int) -> np.ndarray:
    """Select pivots from a bounded sample by farthest-first traversal, so that every cluster is covered."""
    n_vectors, width = valid_df.agg(count("*"), F.max(size("vector"))).first()
    n_cells = min(math.ceil(n_vectors / tree_size), MAX_CELLS)
    is_sampled = pmod(F.hash("id"), lit(n_vectors or 1)) < _SAMPLES_PER_CELL * n_cells
    sampled_rows = valid_df.filter(is_sampled).toArrow().sort_by("id")
    if not sampled_rows:
        return np.zeros((1, width or 0))
    sample = to_padded_matrix(sampled_rows["vector"].combine_chunks(), width)
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_cells and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices]


def _nearest_pivot(pivots: np.ndarray) -> Column:
    half_sq_norms = np.square(pivots).sum(axis=1) / 2

    def make_cell_assigner() -> Kernel:
        return lambda vectors: np.concatenate(
            [
                (scores - half_sq_norms).argmax(axis=1)
                for scores in _iter_dot_products(vectors, pivots)
            ]
        )

    return apply_batched_udf(make_cell_assigner, "int", "vector")


def _iter_dot_products(
    vectors: pa.ListArray, pivots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the dot products of the vectors with all pivots, one batch of vectors at a time."""
    matrix = _to_matrix(vectors)[:, : pivots.shape[1]]
    for start in range(0, len(matrix), _VECTOR_BATCH_SIZE):
        yield matrix[start : start + _VECTOR_BATCH_SIZE] @ pivots[
            :, : matrix.shape[1]
        ].T


def _tree_range(tree_offsets: np.ndarray, cell_no: Column) -> tuple[Column, Column]:
    starts = from_json(lit(str(tree_offsets.tolist())), "array<int>")
    return get(starts, cell_no.cast("int")), get(starts, cell_no.cast("int") + 1)


def _assign_tree(tree_offsets: np.ndarray, cell_no: Column) -> Column:
    tree_start, tree_end = _tree_range(tree_offsets, cell_no)
    return (tree_start + pmod(xxhash64("id"), tree_end - tree_start)).cast("int")


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _deserialize_pages(page_table: pa.Table) -> list[Page]:
    pages = []
    for is_leaf, *arrays in zip(
        *page_table.sort_by("page_no").select(Page._fields).columns
    ):
        targets, points, parent_distances, radii = (
            array.values.to_numpy() for array in arrays
        )
        pages.append(
            Page(
                is_leaf.as_py(),
                targets,
                points.reshape(len(targets), -1),
                parent_distances,
                radii,
            )
        )
    return pages
