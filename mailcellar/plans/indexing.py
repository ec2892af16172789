"""Jobs that build the search index from raw messages, one per step so that each can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from mailcellar.functions.times import midnight
from mailcellar.operators.messages import extract_attachments, extract_bodies
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import EMAIL_KEY
from mailcellar.search import index
from mailcellar.search.documents import (
    LIST_FIELDS,
    documents,
    postings,
    tokens,
    with_record_fields,
)
from mailcellar.search.query import FIELDS
from mailcellar.search.searcher import search_corpus
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import resolve_output_folder


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the searchable text of each raw message: its first HTML body, falling back to plain text as HTML.

    A message that is malformed, or has neither, gets an empty body and does not fail the job.
    """
    return extract_bodies(LandingZone(spark, data_dir).blobs)


def attachment_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the type, name, size and MD5 of every attachment, since the search index excludes attachments."""
    return extract_attachments(LandingZone(spark, data_dir).blobs)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven searchable fields of each email that has a message, joining multiple values with ``|``.

    Only the body comes from the raw message. The subject and addresses come from the server's record.
    """
    docs = with_record_fields(documents(*read_archived_mail(spark, data_dir))).select(
        "account_id", *FIELDS
    )
    return docs.withColumns({field: array_join(field, "|") for field in LIST_FIELDS})


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every field into terms and positions, to help debug why a query does or does not match an email."""
    return tokens(documents(*read_archived_mail(spark, data_dir)))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index as a table of term frequencies and positions per document and field."""
    postings_df = postings(documents(*read_archived_mail(spark, data_dir)))
    return postings_df.withColumn(
        "positions", array_join(col("positions").cast("array<string>"), ",")
    )


def index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking statistics per account, field and term: frequencies, IDF and average field length."""
    statistics = index.term_statistics(*read_archived_mail(spark, data_dir))
    return statistics.select(
        *index.TERM_KEY, "df", "total_tf", "n_docs", "avg_len", "idf"
    )


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all mail into ``<output_dir>/index`` and return the index size per account and field."""
    index_dir = f"{resolve_output_folder(spark, output_dir)}/index"
    return index.describe_index(
        index.index_mail(*read_archived_mail(spark, data_dir), index_dir)
    )


def incremental_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_batch: str = "2024-04-01",
    query: str = "invoice",
) -> DataFrame:
    """Index mail landed before ``first_batch``, then rerun on all mail, adding only the unindexed documents.

    Returns every document with the batch that added it, its token count and its score for ``query``. Scores match
    those of an index built in a single batch.
    """
    emails, blobs = read_archived_mail(spark, data_dir)
    index_dir = f"{resolve_output_folder(spark, output_dir)}/index"
    in_first_batch = col("landed_at") < midnight(first_batch)
    index.index_mail(
        emails.filter(in_first_batch), blobs.filter(in_first_batch), index_dir
    )
    updated_index = index.index_mail(emails, blobs, index_dir)
    combined = union_by_name(
        updated_index.documents.select(*EMAIL_KEY, "batch_no"),
        updated_index.postings_in(FIELDS).selectExpr(*EMAIL_KEY, "tf AS n_tokens"),
        search_corpus(updated_index, query).select(*EMAIL_KEY, "score"),
    )
    return combined.groupBy(*EMAIL_KEY).agg(
        F.max("batch_no").alias("batch_no"),
        *sums("n_tokens"),
        F.max("score").alias("score"),
    )
