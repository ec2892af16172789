"""Helpers for inspecting a job's physical plan, input files and shuffle metrics."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def plan_nodes(df, node_prefix):
    """Execute the DataFrame and return the physical plan nodes whose names start with `node_prefix`."""
    df.collect()
    matching_nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(node_prefix):
            matching_nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return matching_nodes


def metric_totals(df, node_prefix, metric):
    return [
        node.metrics().apply(metric).value() for node in plan_nodes(df, node_prefix)
    ]


def shuffle_row_counts(df, column):
    """Return the number of shuffle records written by each exchange whose schema includes `column`."""
    exchanges = (
        node
        for node in plan_nodes(df, "Exchange")
        if column in list(node.schema().fieldNames())
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def corrupt_files(files):
    """Overwrite test-owned files with zeros, preserving size and timestamps so file listings are unchanged."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
