"""Reconstruct email threads from Message-IDs and reply headers, since backups do not store thread ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, lit

from mailcellar.operators.components import connected_components
from mailcellar.operators.messages import reply_tags
from mailcellar.operators.ranking import rank_rows
from mailcellar.operators.skew import MAX_GROUP_ROWS, lookup_join
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.sources.scratch import materialize

_THREAD_KEY = ["account_id", "component"]


def with_threads(
    emails: DataFrame, blobs: DataFrame, max_task_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each email's ``thread_id`` (the thread's lowest id), ``thread_size`` and ``thread_position``.

    Positions are ordered by receipt time. Emails and Message-IDs form a bipartite graph, which avoids a self-join
    of emails that share an id and still connects two replies to a message that was not archived.
    """
    email_nodes = emails.withColumn("node", concat(lit("email "), "id"))
    message_refs = lookup_join(
        email_nodes, reply_tags(blobs), BLOB_KEY, "left"
    ).selectExpr(
        "account_id",
        "node",
        "explode(array_union(ifnull(message_id, array()), ifnull(reply_tags, array()))) AS tag",
    )
    edges = message_refs.filter("tag <> ''").selectExpr(
        "account_id", "node AS a", "concat('tag ', tag) AS b"
    )
    components = connected_components(edges, max_task_rows).filter(
        col("node").startswith("email ")
    )
    labelled = email_nodes.join(components, ["account_id", "node"], "left")
    members = materialize(
        labelled.selectExpr(
            *EMAIL_KEY, "received_at", "coalesce(component, node) AS component"
        )
    )

    threads = members.groupBy(*_THREAD_KEY).agg(
        F.min("id").alias("thread_id"), count("*").alias("thread_size")
    )
    ranked = rank_rows(
        members, _THREAD_KEY, [asc_nulls_last("received_at"), "id"], max_task_rows
    )
    threaded = lookup_join(ranked, threads, _THREAD_KEY)
    return threaded.selectExpr(
        *EMAIL_KEY, "thread_id", "thread_size", "rank AS thread_position"
    )
