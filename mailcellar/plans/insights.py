"""Reports on the archived mail: storage, correspondents, threads, folders and size estimates."""

from pyspark.sql import DataFrame, SparkSession

from mailcellar.functions.records import size_bytes
from mailcellar.operators import correspondents, folders, sketches, usage
from mailcellar.operators.threads import with_threads
from mailcellar.operators.versions import current_mailboxes, first_versions
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import BLOB_KEY
from mailcellar.search.documents import documents
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.objects import read_blobs
from mailcellar.sources.scratch import resolve_output_folder, save


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive storage per account, with actual and potential savings from deduplicating raw messages."""
    accounts = LandingZone(spark, data_dir).accounts.select(
        "account_id", "storage_scheme"
    )
    return accounts.join(
        usage.storage_by_account(*read_archived_mail(spark, data_dir)),
        "account_id",
        "left",
    ).fillna(0)


def trace_message_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate archived messages by Message-ID and count the accounts each appears in."""
    return usage.find_duplicate_message_ids(
        first_versions(LandingZone(spark, data_dir).emails)
    )


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's address book from its mail, since backups do not include contacts.

    Returns each address with its most frequent name, its email count per header and the time span of those emails.
    """
    return correspondents.build_address_books(
        first_versions(LandingZone(spark, data_dir).emails)
    )


def correspondent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the sender-recipient graph of all accounts, weighted by email volume."""
    return correspondents.page_rank(
        correspondents.build_traffic_edges(
            first_versions(LandingZone(spark, data_dir).emails)
        )
    )


def email_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's thread and its position in that thread, reconstructed from the reply headers."""
    return with_threads(*read_archived_mail(spark, data_dir))


def mailbox_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mailbox's root, depth and full path, flagging orphans (missing parent) and parent cycles."""
    return folders.folder_paths(
        current_mailboxes(LandingZone(spark, data_dir).mailboxes)
    )


def mailbox_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up email counts and bytes over each mailbox and its descendants, matching what a restore would contain."""
    mailboxes = current_mailboxes(LandingZone(spark, data_dir).mailboxes)
    return folders.subtree_totals(mailboxes, *read_archived_mail(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per account and field, to size an index before building it."""
    return sketches.estimate_vocabulary_sizes(
        documents(*read_archived_mail(spark, data_dir))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent body terms that dominate the index, such as markup and stop words."""
    return sketches.find_frequent_terms(documents(*read_archived_mail(spark, data_dir)))


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count of each plain-text query, to show a total without running it."""
    return sketches.estimate_hit_counts(
        LandingZone(spark, data_dir).search_requests,
        documents(*read_archived_mail(spark, data_dir)),
    )


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of message size per account, for batch and storage planning."""
    return sketches.approx_size_percentiles(LandingZone(spark, data_dir).blobs)


def approx_blob_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify landed messages that are definitely new, so that only the rest need a lookup in the object archive.

    The Bloom filter of stored blob ids is saved to ``<output_dir>/blob_summary`` for later runs.
    """
    landing = LandingZone(spark, data_dir)
    base_dir = resolve_output_folder(spark, output_dir)
    bloom_filter = save(
        sketches.build_blob_bloom_filter(read_blobs(landing.stored_objects)),
        f"{base_dir}/blob_summary",
    )
    return sketches.with_maybe_stored(
        landing.blobs.select(*BLOB_KEY, size_bytes()).distinct(), bloom_filter
    )
