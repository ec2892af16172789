"""Correspondent analysis: address books, and PageRank over the email traffic of all accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from mailcellar.functions.records import distinct_addresses, normal_address
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.schemas import EMAIL_KEY
from mailcellar.sources.scratch import materialize

# Senders are paired directly with recipients only if one of the two lists has at most this many addresses.
MAX_PAIRED_ADDRESSES = 8

_HEADERS = ("from", "to", "cc")
_WEIGHTS = ("out_weight", "in_weight")
_ITERATIONS_PER_PLAN = 5

# Virtual node for all dangling nodes (addresses that never send). No address is empty, so the name cannot collide.
_DANGLING_POOL_NODE = ""

# No address starts with a space, so relay node names cannot collide with one either.
_RELAY_PREFIX = " "


def build_address_books(emails: DataFrame) -> DataFrame:
    """Return the email counts by header, time range and most common display name for each account and address."""
    map_args = (
        column
        for header in _HEADERS
        for column in (lit(header), col(f"{header}_addrs"))
    )
    per_header = emails.select(
        *EMAIL_KEY,
        "received_at",
        explode(create_map(*map_args)).alias("header", "entries"),
    )
    entries = per_header.select("*", inline("entries")).withColumn(
        "address", normal_address("email")
    )

    # Count each entry under a null name for the address totals, and under its own name to choose the display name.
    names = expr("if(name <> '', array(NULL, name), array(NULL))")
    name_occurrences = entries.filter("address <> ''").withColumn(
        "name", explode(names)
    )
    per_email = name_occurrences.groupBy(
        *EMAIL_KEY, "received_at", "address", "name"
    ).agg(
        *(expr(f"max(int(header = '{header}')) AS n_{header}") for header in _HEADERS),
        lit(1).alias("n_emails"),
    )
    count_columns = [*(f"n_{header}" for header in _HEADERS), "n_emails"]
    per_name = per_email.groupBy("account_id", "address", "name").agg(
        *sums(*count_columns),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_name.groupBy("account_id", "address").agg(
        min_by("name", when(isnotnull("name"), struct(-col("n_emails"), "name"))).alias(
            "display_name"
        ),
        *(F.max(name).alias(name) for name in count_columns),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def build_traffic_edges(
    emails: DataFrame, max_paired: int = MAX_PAIRED_ADDRESSES
) -> DataFrame:
    """Build edges from ``sender`` to ``recipient``, with the email counts they add to each endpoint's weight.

    To avoid a Cartesian product, an email with many senders and many recipients becomes a relay node, with an edge
    from each sender and an edge to each recipient. A negative self-loop cancels the weight that an address would
    send to itself through the relay.
    """
    senders = col("senders")
    recipients = col("recipients")
    relay = concat(lit(_RELAY_PREFIX), concat_ws("/", *EMAIL_KEY))
    direct_edges = transform(
        senders,
        lambda src: transform(
            array_remove(recipients, src), lambda dst: _edge(src, dst)
        ),
    )
    relay_edges = concat(
        transform(
            senders, lambda sender: _edge(sender, relay, out_weight=size(recipients))
        ),
        transform(
            recipients,
            lambda recipient: _edge(relay, recipient, in_weight=size(senders)),
        ),
        transform(
            array_intersect(senders, recipients),
            lambda address: _edge(address, address, -1, -1),
        ),
    )
    edges = when(
        least(size(senders), size(recipients)) > max_paired, relay_edges
    ).otherwise(flatten(direct_edges))
    endpoints = {
        "senders": distinct_addresses("from_addrs"),
        "recipients": distinct_addresses("to_addrs", "cc_addrs"),
    }
    return (
        emails.withColumns(endpoints)
        .select(inline(edges))
        .groupBy("sender", "recipient")
        .agg(*sums(*_WEIGHTS))
    )


def page_rank(
    edges: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the output of ``build_traffic_edges``, starting from a uniform distribution.

    Dangling nodes (addresses that never send) distribute their score to all addresses. Their total score is tracked
    as one extra node, so each iteration is a single join and sum with no global aggregate to wait for, and several
    iterations fit into one query plan. Relays receive and forward their score within the same iteration.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        edges.selectExpr("sender AS address", "out_weight"),
        edges.selectExpr("recipient AS address", "in_weight"),
    )
    nodes = materialize(endpoints.groupBy("address").agg(*sums(*_WEIGHTS)))
    n_addresses, n_relays = nodes.agg(
        count_if(~_is_relay("address")), count_if(_is_relay("address"))
    ).first()
    transitions = materialize(_build_transitions(edges, nodes, n_addresses))
    to_relays = transitions.filter(_is_relay("recipient"))
    to_non_relays = transitions.filter(~_is_relay("recipient"))

    # The dangling pool's outgoing shares are uniform, so they also serve as the initial and teleport distributions.
    teleport = when(col("sender") == _DANGLING_POOL_NODE, col("share")).otherwise(0.0)
    contribution = col("share") * col("rank_score")
    damped_contribution = damping * contribution + (1 - damping) * teleport
    scores = transitions.filter(col("sender") == _DANGLING_POOL_NODE).selectExpr(
        "recipient AS sender", "share AS rank_score"
    )
    for iteration in range(n_iterations):
        if n_relays:
            scores = materialize(scores)
            scores = scores.union(_sum_incoming_scores(to_relays, scores, contribution))
        elif iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = _sum_incoming_scores(to_non_relays, scores, damped_contribution)
    return nodes.join(scores.withColumnRenamed("sender", "address"), "address")


def _edge(
    sender: Column,
    recipient: Column,
    out_weight: Column | int = 1,
    in_weight: Column | int = 1,
) -> Column:
    fields = {
        "sender": sender,
        "recipient": recipient,
        "out_weight": out_weight,
        "in_weight": in_weight,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _is_relay(node_column: str) -> Column:
    return col(node_column).startswith(_RELAY_PREFIX)


def _sum_incoming_scores(
    transitions: DataFrame, scores: DataFrame, contribution: Column
) -> DataFrame:
    """Sum the contributions to each recipient, keyed as ``sender`` for the next join."""
    by_recipient = lookup_join(transitions, scores, ["sender"]).groupBy(
        col("recipient").alias("sender")
    )
    return by_recipient.agg(F.sum(contribution).alias("rank_score"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_addresses: int
) -> DataFrame:
    """Compute the ``share`` of its score that each sender, including the dangling pool, passes to each recipient."""
    out_weights = nodes.selectExpr("address AS sender", "out_weight AS total")
    edge_shares = lookup_join(edges, out_weights, ["sender"]).selectExpr(
        "sender", "recipient", "out_weight / total AS share"
    )
    uniform_shares = nodes.filter(~_is_relay("address")).select(
        lit(_DANGLING_POOL_NODE), "address", lit(1 / max(n_addresses, 1))
    )
    transitions = edge_shares.union(uniform_shares)
    dangling_nodes = nodes.filter("out_weight = 0").selectExpr("address AS recipient")
    to_dangling = lookup_join(transitions, dangling_nodes, ["recipient"], "left_semi")
    return transitions.unionByName(
        to_dangling.groupBy("sender").agg(
            lit(_DANGLING_POOL_NODE).alias("recipient"), *sums("share")
        )
    )
