"""Resolve folder hierarchies of any depth, handling missing parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from mailcellar.functions.records import members, null_to_empty, size_bytes
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.schemas import BLOB_KEY, MAILBOX_KEY
from mailcellar.sources.scratch import materialize

_HOPS_PER_PASS = 3


def resolve_ancestry(mailboxes: DataFrame) -> DataFrame:
    """Return each mailbox's ``status`` (ok, orphan or cycle), ``chain`` of ids towards the root, and ``path``.

    Each pass extends the unresolved chains with the chains found so far (pointer jumping), so the number of passes
    is logarithmic in the depth.
    """
    chains = mailboxes.select(
        *MAILBOX_KEY,
        array("id").alias("chain"),
        null_to_empty("name").alias("path"),
        col("parent_id").alias("next_id"),
        when(isnull("parent_id"), "ok").alias("status"),
    )
    while True:
        chains = materialize(chains)
        unresolved = chains.filter("status IS NULL")
        if unresolved.isEmpty():
            return chains.drop("next_id")
        for _ in range(_HOPS_PER_PASS):
            unresolved = _extend_chains(unresolved, chains)
        chains = chains.filter("status IS NOT NULL").unionByName(unresolved)


def folder_paths(mailboxes: DataFrame) -> DataFrame:
    """Return each mailbox's root, depth and full path. All three are null for mailboxes in or below a cycle."""
    return resolve_ancestry(mailboxes).selectExpr(
        *MAILBOX_KEY,
        "status",
        "if(status = 'cycle', NULL, element_at(chain, -1)) AS root_id",
        "if(status = 'cycle', NULL, size(chain) - 1) AS depth",
        "if(status = 'cycle', NULL, path) AS full_path",
    )


def subtree_totals(
    mailboxes: DataFrame, emails: DataFrame, blobs: DataFrame
) -> DataFrame:
    """Roll up mailbox, email and byte counts for each mailbox's subtree, counting an email once per subtree.

    Emails are pre-aggregated by their set of mailboxes, so only those sets are joined to the hierarchy.
    """
    chains = resolve_ancestry(mailboxes).select(*MAILBOX_KEY, "chain")
    with_sizes = lookup_join(
        emails, blobs.select(*BLOB_KEY, size_bytes()).distinct(), BLOB_KEY, "left"
    )
    set_totals = with_sizes.groupBy(
        "account_id", members("mailbox_ids").alias("filed_in")
    ).agg(count("*").alias("n_emails"), F.sum("size_bytes").alias("mail_bytes"))
    memberships = lookup_join(
        set_totals.withColumn("id", explode("filed_in")), chains, MAILBOX_KEY
    )
    ancestors = memberships.select(
        *set_totals.columns, posexplode("chain").alias("distance", "id")
    )
    email_counts = ancestors.groupBy(*set_totals.columns, "id").agg(
        expr("max(if(distance = 0, n_emails, 0)) AS n_direct")
    )
    mailbox_counts = chains.select(
        "account_id", explode("chain").alias("id"), lit(1).alias("n_mailboxes")
    )
    totals = sums("n_mailboxes", "n_direct", "n_emails", "mail_bytes")
    return (
        union_by_name(mailbox_counts, email_counts).groupBy(*MAILBOX_KEY).agg(*totals)
    )


def _extend_chains(partial_chains: DataFrame, known_chains: DataFrame) -> DataFrame:
    ancestors = known_chains.selectExpr(
        "account_id", "id AS next_id", "struct(chain, path, next_id, status) AS above"
    )
    joined = lookup_join(partial_chains, ancestors, ["account_id", "next_id"], "left")
    return joined.withColumn(
        "goes_on", expr("status IS NULL AND above IS NOT NULL")
    ).selectExpr(
        *MAILBOX_KEY,
        "if(goes_on, array_union(chain, above.chain), chain) AS chain",
        "if(goes_on, concat(above.path, '/', path), path) AS path",
        "above.next_id",
        """CASE WHEN NOT goes_on THEN coalesce(status, 'orphan')
                WHEN array_contains(concat(chain, above.chain), above.next_id) THEN 'cycle'
                ELSE above.status END AS status""",
    )
