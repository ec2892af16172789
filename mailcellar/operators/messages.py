"""Extract bodies, attachments and reply headers from raw messages.

Messages account for most of the data volume. They are parsed in the scan stage and deduplicated afterwards, so
only the fields a job needs are shuffled, and only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnotnull,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from mailcellar.functions import mime
from mailcellar.functions.per_row import apply_scalar_udf
from mailcellar.functions.records import content_md5, size_bytes
from mailcellar.operators.partitioning import KeyRanges
from mailcellar.operators.repeats import deduplicate_by_key, deduplicate_hot_keys
from mailcellar.operators.scans import (
    should_prefilter,
    prefilter_if_large,
    prefilter_by_keys,
    prune_files,
    repartition_small_input,
)
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.scratch import materialize

# A message referenced by more than this many emails is replicated across several tasks.
MAX_EMAILS_PER_COPY = 1000

_ATTACHMENTS = "array<struct<media_type: string, file_name: string, size_bytes: bigint, content_md5: string>>"


def deduplicate_blobs(rows: DataFrame) -> DataFrame:
    """Keep one row per blob key. Blob content is immutable, so any duplicate can be kept."""
    return rows.dropDuplicates(BLOB_KEY)


def prefilter_blobs(blobs: DataFrame, blob_refs: DataFrame) -> DataFrame:
    """Keep the blobs referenced by ``blob_refs`` and drop as many others as possible without shuffling them."""
    return prefilter_if_large(
        prune_files(blobs, blob_refs, BLOB_KEY), blob_refs, BLOB_KEY
    )


def prepare_blobs_for_partitioning(blobs: DataFrame, blob_refs: DataFrame) -> DataFrame:
    """Like ``prefilter_blobs``, but also deduplicate hot keys to avoid partition skew. Reads ``blob_refs`` twice."""
    if not should_prefilter(blobs):
        return blobs
    return prefilter_by_keys(
        deduplicate_hot_keys(prune_files(blobs, blob_refs, BLOB_KEY), BLOB_KEY),
        blob_refs,
        BLOB_KEY,
    )


def with_messages_in_ranges(
    rows: DataFrame,
    blobs: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
    ranges: KeyRanges,
) -> DataFrame:
    """Inner join each row to the ``extract`` output for its blob, using ranges whose keys start with the blob key.

    A single shuffle of the extracted data serves deduplication and the join, and gives each task one range to write.
    """
    return ranges.join(
        rows, extract(prepare_blobs_for_partitioning(blobs, rows)), BLOB_KEY
    )


def with_messages(
    emails: DataFrame,
    blobs: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
    how: str = "inner",
    salt_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Join each email to the ``extract`` output for its blob, which may be as large as the message itself.

    Unreferenced blobs are dropped at the scan where possible, and the join reuses the deduplication shuffle.
    Adaptive execution detects skew from a join's input size and would miss the fan-out of a widely shared message,
    so such a message is salted and replicated once per salt value.
    """
    blob_refs = emails.groupBy(*BLOB_KEY).agg(
        ceil(count("*") / MAX_EMAILS_PER_COPY).alias("n_copies")
    )
    if should_prefilter(blobs):
        blob_refs = materialize(blob_refs)
    messages = extract(prefilter_blobs(blobs, blob_refs))
    hot_keys = blob_refs.filter("n_copies > 1")
    if hot_keys.isEmpty():
        return _join_deduplicated(emails, messages, BLOB_KEY, how)

    hot_keys = materialize(hot_keys)
    salt = zeroifnull(pmod(xxhash64(*salt_by), "n_copies")).alias("copy_no")
    salted_emails = lookup_join(emails, hot_keys, BLOB_KEY, "left").select(
        *emails.columns, salt
    )
    hot_messages = deduplicate_blobs(extract(prefilter_blobs(blobs, hot_keys))).join(
        hot_keys, BLOB_KEY
    )
    replicas = hot_messages.withColumn(
        "copy_no", expr("explode(sequence(1L, n_copies - 1))")
    ).drop("n_copies")
    salted_messages = messages.withColumn("copy_no", expr("0L")).unionByName(replicas)
    return _join_deduplicated(
        salted_emails, salted_messages, [*BLOB_KEY, "copy_no"], how
    ).drop("copy_no")


def parse_bodies(blobs: DataFrame) -> DataFrame:
    """Parse the ``body`` of every row, including duplicates, so callers can shrink it before ``deduplicate_blobs``."""
    return repartition_small_input(blobs).select(
        *BLOB_KEY, apply_scalar_udf(mime.body_html, "string", "content").alias("body")
    )


def extract_bodies(blobs: DataFrame) -> DataFrame:
    """Return each message's first body as HTML. The body is empty if there is none or the blob is not an email."""
    return deduplicate_by_key(blobs, BLOB_KEY, parse_bodies)


def extract_attachments(blobs: DataFrame) -> DataFrame:
    """Return one row per attachment, numbered from 1 within its message."""
    attachments = apply_scalar_udf(mime.attachments, _ATTACHMENTS, "content")
    parts = blobs.select(*BLOB_KEY, posexplode(attachments).alias("index", "part"))
    return parts.select(
        *BLOB_KEY, (col("index") + 1).alias("attachment_no"), "part.*"
    ).distinct()


def reply_tags(blobs: DataFrame) -> DataFrame:
    """Return the Message-IDs that each message replies to, as ``reply_tags``."""
    return blobs.select(
        *BLOB_KEY,
        apply_scalar_udf(mime.reply_tags, "array<string>", "content").alias(
            "reply_tags"
        )
    ).distinct()


def compute_fingerprints(blobs: DataFrame) -> DataFrame:
    """Compute the size and MD5 of each message."""
    return blobs.select(*BLOB_KEY, size_bytes(), content_md5()).distinct()


def with_fingerprints(emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Add each email's message size and MD5, plus ``has_blob``, which is false if the blob is missing."""
    return lookup_join(
        emails, compute_fingerprints(blobs), BLOB_KEY, "left"
    ).withColumn("has_blob", isnotnull("size_bytes"))


def _join_deduplicated(
    emails: DataFrame, messages: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # The planner estimates every string at 20 bytes, so without the hint it might broadcast the messages.
    return emails.join(messages.dropDuplicates(keys).hint("merge"), keys, how)
