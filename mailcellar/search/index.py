"""The inverted index, persisted as three tables in a store.

Only additive counts are written, so incremental and single-batch builds produce the same scores. Postings are
partitioned by document, so a file covers a range of accounts or part of a large account, and is sorted by account,
field and term. This avoids a shuffle by term, which common terms would skew, and Parquet statistics let a
search skip other accounts' files and other terms' pages.

Each document also has one sentinel posting in the ``EVERY`` field, used for document counts and ``*`` queries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from mailcellar.functions.scoring import idf_sql
from mailcellar.operators.absence import MissingBlobs
from mailcellar.operators.messages import prepare_blobs_for_partitioning, parse_bodies
from mailcellar.operators.partitioning import KeySample
from mailcellar.operators.scans import prefilter_if_large, with_prefilter_flag
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.parallel import run_concurrently
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.corpus import Index
from mailcellar.search.documents import (
    EVERY,
    documents,
    filter_emails_with_blob,
    postings,
    terms_by_field,
    with_record_fields,
)
from mailcellar.search.inversion import POSTINGS_SCHEMA
from mailcellar.search.query import FIELDS
from mailcellar.sources.scratch import materialize
from mailcellar.sources.store import Store, Table

FIELD_KEY = ["account_id", "field"]
TERM_KEY = ["account_id", "field", "term"]
DOCUMENT_KEYS = [*BLOB_KEY, "id"]


def _sum_field_stats(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*FIELD_KEY).agg(*sums("n_docs", "n_tokens"))


POSTINGS = Table("postings", POSTINGS_SCHEMA, order=[*TERM_KEY, "id"])
STORED_DOCUMENTS = Table(
    "stored_documents",
    """account_id bigint, id string, blob_id string, subject string, from_name array<string>,
    from_email array<string>, to_name array<string>, to_email array<string>, batch_no int""",
    order=EMAIL_KEY,
    id_column="id",
)
FIELD_STATS = Table(
    "field_stats",
    "account_id bigint, field string, n_docs bigint, n_tokens bigint",
    order=FIELD_KEY,
    merge=_sum_field_stats,
)
INDEX_TABLES = (POSTINGS, STORED_DOCUMENTS, FIELD_STATS)


class IndexBatch(NamedTuple):
    """The stored documents and postings written for a batch. ``postings`` is None if nothing was written."""

    documents: DataFrame
    postings: DataFrame | None = None


def open_index(spark: SparkSession, folder: str) -> Index:
    """Open the committed index in a folder, which may also be an archive folder."""
    return read_index(Store.existing(spark, folder))


def read_index(store: Store) -> Index:
    """Read the index from a store, including uncommitted writes made through that store instance."""
    return Index(*(store.read(table) for table in INDEX_TABLES))


def index_mail(emails: DataFrame, blobs: DataFrame, folder: str) -> Index:
    """Add emails to a folder's index, creating it if needed, and commit. ``emails`` must have one row per email."""
    store = Store(emails.sparkSession, folder)
    new_emails = materialize(
        find_unindexed_emails(store, emails) if store.version else emails
    )
    add_documents(store, new_emails, blobs, some_missing=True)
    store.commit()
    return read_index(store)


def find_unindexed_emails(store: Store, emails: DataFrame) -> DataFrame:
    """Return emails that are not yet in the store's index."""
    return emails.join(
        store.keys_among(STORED_DOCUMENTS, emails), EMAIL_KEY, "left_anti"
    )


def add_documents(
    store: Store,
    emails: DataFrame,
    blobs: DataFrame,
    sample: KeySample | None = None,
    some_missing: bool = False,
) -> DataFrame:
    """Write an index batch for emails with a matching blob, without committing, and return its documents.

    Emails and bodies are co-partitioned by range, using the ``sample`` of ``DOCUMENT_KEYS`` if provided.
    Unless ``some_missing`` is set, every email must have a blob, and the key scan for missing blobs is skipped.
    """
    find_absent = (
        (lambda: MissingBlobs(emails, prefilter_if_large(blobs, emails, BLOB_KEY)))
        if some_missing
        else None
    )
    batch = write_batch(
        store,
        emails,
        prepare_blobs_for_partitioning(blobs, emails),
        sample,
        find_absent,
    )
    add_field_stats(store, batch.postings)
    return batch.documents


def write_batch(
    store: Store,
    emails: DataFrame,
    blobs: DataFrame,
    sample: KeySample | None = None,
    find_absent: Callable[[], MissingBlobs] | None = None,
) -> IndexBatch:
    """Like ``add_documents``, but the caller must run ``add_field_stats`` with its own aggregates before committing.

    All blobs are parsed, so few should be unreferenced. Without ``find_absent``, every email must have a blob.
    """
    sample = sample or KeySample.of(emails, DOCUMENT_KEYS)

    def write_postings() -> DataFrame:
        docs = sample.ranges(DOCUMENT_KEYS).join(emails, parse_bodies(blobs), BLOB_KEY)
        return store.append(POSTINGS, postings(docs, sorted({*FIELDS, EVERY})))

    def write_documents() -> DataFrame:
        emails_with_blob = (
            emails if find_absent is None else find_absent().complete(emails)
        )
        stored_fields = with_record_fields(emails_with_blob).withColumn(
            "batch_no", lit(store.next_version)
        )
        return store.append(
            STORED_DOCUMENTS, sample.ranges(EMAIL_KEY).deal(stored_fields)
        )

    return IndexBatch(*run_concurrently(store.spark, write_documents, write_postings))


def add_field_stats(store: Store, new_postings: DataFrame | None) -> None:
    """Append the field statistics used for ranking, if the batch has postings."""
    if new_postings is not None:
        store.append(FIELD_STATS, count_fields(new_postings))


def build_postings(
    emails: DataFrame, blobs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build postings for the given emails and fields without writing an index."""
    return postings(documents(emails, blobs), sorted({*fields, EVERY}))


def build_partial_index(
    emails: DataFrame, blobs: DataFrame, fields: Sequence[str], terms: DataFrame
) -> Index:
    """Build a temporary, non-positional index limited to the ``account_id`` and ``term`` pairs in ``terms``.

    Nearly all other terms are collapsed into one posting per account and field before the shuffle, which keeps the
    field statistics exact.
    """
    tokenized = terms_by_field(documents(emails, blobs), [*fields, EVERY]).withColumn(
        "terms", array_compact("terms")
    )
    tokens = tokenized.withColumn("field_len", size("terms")).withColumn(
        "term", explode_outer("terms")
    )
    flagged_tokens = with_prefilter_flag(
        tokens.filter("term IS NOT NULL").drop("terms"), terms, ["account_id", "term"]
    )
    masked_columns = [
        when(col("maybe_wanted"), col(name)).alias(name)
        for name in ("term", "id", "field_len")
    ]
    partial_postings = materialize(
        flagged_tokens.groupBy(*FIELD_KEY, *masked_columns).agg(count("*").alias("tf"))
    )
    return Index(
        partial_postings,
        with_record_fields(filter_emails_with_blob(emails, blobs), ["subject"]),
        count_fields(partial_postings, fields),
    )


def term_counts(term_postings: DataFrame) -> DataFrame:
    """Compute document frequency (``df``) and total term frequency (``total_tf``) per account, field and term."""
    return term_postings.groupBy(*TERM_KEY).agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def with_ranking_inputs(counts: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Add ``n_docs``, ``avg_len`` and ``idf`` to rows with ``account_id``, ``field`` and ``df`` columns."""
    counts_with_stats = lookup_join(counts, field_stats, FIELD_KEY, "left")
    return counts_with_stats.selectExpr(
        "*", "n_tokens / n_docs AS avg_len", f"{idf_sql()} AS idf"
    )


def term_statistics(emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute ranking inputs for every term directly from emails. Only the vocabulary is materialized."""
    counts = materialize(term_counts(build_postings(emails, blobs)))
    field_stats = count_fields(counts.withColumnRenamed("total_tf", "tf"))
    return with_ranking_inputs(counts.filter(col("field") != EVERY), field_stats)


def describe_index(index: Index) -> DataFrame:
    """Return index size statistics per account and field, including empty fields."""
    vocabulary = term_counts(index.postings_in(FIELDS)).selectExpr(
        *FIELD_KEY, "1 AS n_terms", "df AS n_postings"
    )
    agg_exprs = sums("n_docs", "n_tokens", "n_terms", "n_postings")
    field_sizes = (
        union_by_name(index.field_stats, vocabulary).groupBy(*FIELD_KEY).agg(*agg_exprs)
    )
    return field_sizes.withColumn("avg_len", expr("n_tokens / n_docs"))


def count_fields(term_postings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Compute ``n_docs`` and ``n_tokens`` from postings for each account and each of the given fields."""
    field_counts = term_postings.groupBy(*FIELD_KEY).agg(*sums("tf"))
    totals = map_from_entries(collect_list(struct("field", "tf"))).alias("totals")
    account_fields = (
        field_counts.groupBy("account_id")
        .agg(totals)
        .withColumn("field", explode(lit(list(fields))))
    )
    return account_fields.selectExpr(
        *FIELD_KEY,
        f"totals['{EVERY}'] AS n_docs",
        "zeroifnull(totals[field]) AS n_tokens",
    )
