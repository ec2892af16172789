"""Consistency checks across an archive's tables, to detect problems such as lost or duplicated files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, stack

from mailcellar.jobs.archive import BLOBS, EMAILS, MISSING_BLOBS, UNINDEXED_ACCOUNTS
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.schemas import ACCOUNT_KEY, BLOB_KEY, EMAIL_KEY
from mailcellar.search.documents import EVERY
from mailcellar.search.index import FIELD_KEY, count_fields, read_index
from mailcellar.sources.store import Store


def check_integrity(archive: Store) -> DataFrame:
    """Return the number of checked and failed emails, messages or fields per account and ``rule``.

    ``email_stored_once``      an email referenced by any table is archived exactly once
    ``message_accounted_for``  an email's message is either stored or listed as missing
    ``email_indexed_once``     an email with a message is indexed exactly once, unless its account is pending indexing
    ``message_stored_whole``   a message is stored exactly once and its length matches the recorded size
    ``statistics_add_up``      a field's statistics, which all scores depend on, match its postings
    """
    results = union_by_name(
        _check_emails(archive), _check_messages(archive), _check_statistics(archive)
    )
    return results.groupBy("account_id", "rule").agg(
        count("*").alias("n_checked"), count_if(~col("holds")).alias("n_failed")
    )


def _check_emails(archive: Store) -> DataFrame:
    index = read_index(archive)
    stored_blobs = (
        archive.read(BLOBS).selectExpr(*BLOB_KEY, "1 AS n_complete").distinct()
    )
    emails = lookup_join(archive.read(EMAILS), stored_blobs, BLOB_KEY, "left")
    occurrences = union_by_name(
        emails.selectExpr(*EMAIL_KEY, "1 AS n_archived", "n_complete"),
        archive.read(MISSING_BLOBS).selectExpr(*EMAIL_KEY, "1 AS n_missing"),
        index.documents.selectExpr(*EMAIL_KEY, "1 AS n_documents"),
        index.postings_in([EVERY]).selectExpr(*EMAIL_KEY, "1 AS n_inverted"),
    )
    counts = occurrences.groupBy(*EMAIL_KEY).agg(
        *sums(*occurrences.drop(*EMAIL_KEY).columns)
    )
    unindexed_accounts = archive.read(UNINDEXED_ACCOUNTS).withColumn(
        "may_be_unindexed", lit(True)
    )
    return _evaluate_rules(
        lookup_join(counts, unindexed_accounts, ACCOUNT_KEY, "left"),
        email_stored_once="n_archived = 1",
        message_accounted_for="n_complete + n_missing = n_archived",
        email_indexed_once="""n_documents = n_inverted
            AND (n_documents = least(n_complete, 1) OR n_documents = 0 AND may_be_unindexed IS TRUE)""",
    )


def _check_messages(archive: Store) -> DataFrame:
    is_intact = expr(
        "count(*) = 1 AND every(length(content) <=> size_bytes) AS is_whole"
    )
    return _evaluate_rules(
        archive.read(BLOBS).groupBy(*BLOB_KEY).agg(is_intact),
        message_stored_whole="is_whole",
    )


def _check_statistics(archive: Store) -> DataFrame:
    index = read_index(archive)
    negated_counts = count_fields(index.postings).selectExpr(
        *FIELD_KEY, "-n_docs AS n_docs", "-n_tokens AS n_tokens"
    )
    differences = (
        union_by_name(index.field_stats, negated_counts)
        .groupBy(*FIELD_KEY)
        .agg(*sums("n_docs", "n_tokens"))
    )
    return _evaluate_rules(differences, statistics_add_up="n_docs = 0 AND n_tokens = 0")


def _evaluate_rules(df: DataFrame, **rules: str) -> DataFrame:
    stack_args = (
        arg for rule, predicate in rules.items() for arg in (lit(rule), expr(predicate))
    )
    return df.select(
        "account_id", stack(lit(len(rules)), *stack_args).alias("rule", "holds")
    )
