"""Post-process search results: mailbox filters, facet counts, snippets and similar documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    substring_index,
)

from mailcellar.functions import text
from mailcellar.functions.records import members, null_to_empty, sender_domain
from mailcellar.functions.scoring import score_desc, bm25_sql
from mailcellar.functions.times import utc_date
from mailcellar.operators.messages import deduplicate_blobs, parse_bodies
from mailcellar.operators.ranking import first_per_group, top_per_group
from mailcellar.operators.scans import with_columns_evaluated_once
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.corpus import Index
from mailcellar.search.documents import documents, postings
from mailcellar.search.index import TERM_KEY, term_counts, with_ranking_inputs


def filter_by_mailboxes(emails: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Return the emails that belong to at least one of the given mailboxes."""
    memberships = emails.withColumn("mailbox_id", explode(members("mailbox_ids")))
    mailbox_keys = mailboxes.select("account_id", F.col("id").alias("mailbox_id"))
    matches = lookup_join(
        memberships, mailbox_keys, ["account_id", "mailbox_id"], "left_semi"
    )
    return first_per_group(matches, EMAIL_KEY, ["mailbox_id"]).drop("mailbox_id")


def count_facets(emails: DataFrame) -> DataFrame:
    """Return ``n_hits`` per account, ``facet`` and ``facet_value``. Missing values count as an empty string."""
    facets = {
        "month": array(substring_index(utc_date("received_at"), "-", 2)),
        "sender_domain": array(sender_domain()),
        "mailbox": members("mailbox_ids"),
    }
    per_facet = array(
        *(
            struct(lit(name).alias("facet"), col.alias("values"))
            for name, col in facets.items()
        )
    )
    exploded = emails.select("account_id", inline(per_facet)).withColumn(
        "value", explode_outer("values")
    )
    return exploded.groupBy(
        "account_id", "facet", null_to_empty("value").alias("facet_value")
    ).agg(count("*").alias("n_hits"))


def build_snippets(
    emails: DataFrame, blobs: DataFrame, word: str, context_size: int = 5
) -> DataFrame:
    """For each email whose body contains the word, return the terms within ``context_size`` of the first match."""
    term = word.lower()
    tokenized = with_columns_evaluated_once(
        parse_bodies(blobs), terms=text.tokenize("body")
    )
    first_position = array_position("terms", term).cast("int") - 1
    start = greatest(first_position - context_size, lit(0))
    snippets = tokenized.filter(first_position >= 0).select(
        *BLOB_KEY,
        (size("terms") - size(array_remove("terms", term)))
        .cast("bigint")
        .alias("n_matches"),
        first_position.alias("first_position"),
        array_join(
            F.slice("terms", start + 1, first_position + context_size + 1 - start), " "
        ).alias("snippet"),
    )
    return lookup_join(
        emails.select(*EMAIL_KEY, "blob_id"), deduplicate_blobs(snippets), BLOB_KEY
    ).drop("blob_id")


def get_source_terms(source_emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the body terms of a small set of emails, each with its ``tf`` and the email ID as ``source_id``."""
    source_postings = postings(documents(source_emails, blobs), ["body"])
    return source_postings.selectExpr(*TERM_KEY, "id AS source_id", "tf")


def find_similar_documents(
    index: Index, terms: DataFrame, n_terms: int = 10, limit: int = 10
) -> DataFrame:
    """Return the other documents in the same account that best match each source email's top TF-IDF terms.

    ``terms`` is the output of ``get_source_terms``. Terms found in no other document cannot match and are ignored.
    """
    source_key = ["account_id", "source_id"]
    body_postings = index.postings_in(["body"])
    shared_terms = term_counts(
        lookup_join(body_postings, terms, TERM_KEY, "left_semi")
    ).filter("df >= 2")
    weighted_terms = with_ranking_inputs(
        lookup_join(terms, shared_terms, TERM_KEY), index.field_stats
    )
    top_terms = top_per_group(
        weighted_terms, source_key, [score_desc("tf * idf"), "term"], n_terms
    )

    matches = lookup_join(
        body_postings,
        top_terms.select(*TERM_KEY, "source_id", "idf", "avg_len"),
        TERM_KEY,
    )
    scores = (
        matches.filter("id <> source_id")
        .groupBy(*source_key, "id")
        .agg(expr(f"sum({bm25_sql()}) AS score"))
    )
    return top_per_group(scores, source_key, [score_desc(), "id"], limit)
