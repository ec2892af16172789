"""Connected components of graphs whose edges never cross accounts.

An account with few enough edges is solved in a single task. Larger graphs are contracted in Spark until they fit,
following Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from mailcellar.operators.skew import MAX_GROUP_ROWS, lookup_join, split_by_group_size
from mailcellar.sources.scratch import materialize

_LABELS_SCHEMA = "account_id bigint, node string, component string"


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Given edges ``(account_id, a, b)``, label each ``node`` with its ``component``, identified by one member node."""
    return _compute_components(edges, max_task_edges, seed=0)


def _compute_components(edges: DataFrame, max_task_edges: int, seed: int) -> DataFrame:
    small_graphs, large_graphs = split_by_group_size(
        materialize(edges), ["account_id"], max_task_edges
    )
    small_labels = small_graphs.groupBy("account_id").applyInArrow(
        _compute_account_components, _LABELS_SCHEMA
    )
    if large_graphs is None:
        return small_labels
    node_to_leader = materialize(_assign_leaders(large_graphs, seed))
    for endpoint in ("a", "b"):
        joined = lookup_join(
            large_graphs,
            node_to_leader.withColumnRenamed("node", endpoint),
            ["account_id", endpoint],
        )
        large_graphs = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    contracted = (
        large_graphs.filter("a <> b")
        .selectExpr("account_id", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    leader_labels = _compute_components(
        contracted, max_task_edges, seed + 1
    ).withColumnRenamed("node", "leader")
    expanded = lookup_join(
        node_to_leader, leader_labels, ["account_id", "leader"], "left"
    )
    return small_labels.unionByName(
        expanded.selectExpr(
            "account_id", "node", "coalesce(component, leader) AS component"
        )
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("order"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    endpoints = edges.select(
        "account_id",
        explode(array("a", "b")).alias("node"),
        min_endpoint.alias("first"),
    )
    return endpoints.groupBy("account_id", "node").agg(
        F.min("first")["node"].alias("leader")
    )


def _compute_account_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    account_ids = pa.repeat(edges["account_id"][0], len(root))
    return pa.table(
        {
            "account_id": account_ids,
            "node": endpoints.dictionary,
            "component": endpoints.dictionary.take(root),
        }
    )
