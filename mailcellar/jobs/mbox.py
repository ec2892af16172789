"""Restore mail as mbox files, which mail clients can import and which avoid writing one small file per message.

Uses the mboxrd variant (see RFC 4155 for the format family): lines that look like a message separator are escaped
with an extra leading ``>``, which readers strip. A trailing newline is added to messages that lack one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    format_string,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailcellar.functions.records import size_bytes
from mailcellar.functions.times import EPOCH, format_asctime
from mailcellar.jobs.export import export_status, filings
from mailcellar.operators.messages import with_messages
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.sources.files import list_files, write_files
from mailcellar.sources.hadoop import HadoopPath
from mailcellar.sources.scratch import materialize, save

# Target size of a mailbox's part files, since each task holds a whole part in memory. Even with skew,
# a part never exceeds twice this size plus one message.
PART_BYTES = 16 << 20

_FOLDER_KEY = ["account_id", "mailbox_id"]
_SEPARATOR_BYTES = len("From MAILER-DAEMON Thu Jan  1 00:00:00 1970\n\n")

# This charset maps each byte to one character, so string functions can process any message losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def restore_as_mbox(
    emails: DataFrame,
    blobs: DataFrame,
    folder: str,
    manifest: str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write each mailbox as ``<mailbox id>/<part>.mbox`` files, sorted oldest first within each part.

    The manifest has one row per email and mailbox, with its ``status`` and, if written, the part's ``file_path`` and
    the ``file_bytes`` and ``file_md5`` read back from storage. Raises ``FileExistsError`` if the folder contains parts
    that this restore would not write, since a mail client would import those too.
    """
    planned = materialize(
        _assign_parts(filings(emails, "received_at"), blobs, part_bytes)
    )
    _reject_unexpected_parts(planned, folder)
    entries = with_messages(
        planned.filter("status = 'written'"),
        blobs,
        _escape_from_lines,
        salt_by=["mailbox_id", "id"],
    )
    sorted_entries = sort_array(
        collect_list(struct("received_at", "id", _format_mbox_entry().alias("entry")))
    )["entry"]
    content = encode(array_join(sorted_entries, ""), _BYTE_PRESERVING_CHARSET).alias(
        "content"
    )
    parts = materialize(
        write_files(entries.groupBy("account_id", "file_path").agg(content), folder)
    )
    manifest_df = lookup_join(
        planned, parts, ["account_id", "file_path"], "left"
    ).selectExpr(
        *EMAIL_KEY,
        "mailbox_id",
        "status",
        "file_path",
        "size_bytes AS file_bytes",
        "content_md5 AS file_md5",
    )
    return save(manifest_df, manifest)


def _assign_parts(
    mailbox_emails: DataFrame, blobs: DataFrame, part_bytes: int
) -> DataFrame:
    """Hash-partition each mailbox's emails into parts of about ``part_bytes``, splitting any oversized parts."""
    # Use the archive's precomputed sizes when available to avoid reading message content twice.
    sizes = blobs.select(
        *BLOB_KEY, "size_bytes" if "size_bytes" in blobs.columns else size_bytes()
    ).distinct()
    status = export_status(["mailbox_id", "id"], is_absent=isnull("size_bytes"))
    with_sizes = materialize(
        lookup_join(mailbox_emails, sizes, BLOB_KEY, "left").withColumn(
            "status", status
        )
    )
    entry_bytes = zeroifnull("size_bytes") + _SEPARATOR_BYTES
    n_parts = ceil(F.sum(entry_bytes) / part_bytes).alias("n_parts")
    with_part_counts = lookup_join(
        with_sizes, with_sizes.groupBy(*_FOLDER_KEY).agg(n_parts), _FOLDER_KEY
    )
    part_no = pmod(xxhash64("id"), "n_parts")
    part_window = Window.partitionBy(*_FOLDER_KEY, part_no).orderBy("received_at", "id")
    byte_offset = F.sum(entry_bytes).over(part_window) - entry_bytes
    overflow_no = floor(byte_offset / (2 * part_bytes))
    suffix = when(overflow_no > 0, format_string("-%d", overflow_no)).otherwise("")
    file_path = format_string("%s/%05d%s.mbox", "mailbox_id", part_no, suffix)
    return with_part_counts.select(
        *mailbox_emails.columns,
        "status",
        when(col("status") == "written", file_path).alias("file_path"),
    )


def _reject_unexpected_parts(planned: DataFrame, folder: str) -> None:
    if HadoopPath(planned.sparkSession, folder).exists():
        existing_files = list_files(planned.sparkSession, folder).filter(
            col("object_path").endswith(".mbox")
        )
        parts = existing_files.selectExpr(
            "account_id", "substr(object_path, 2) AS file_path"
        )
        if unexpected := parts.subtract(
            planned.select(parts.columns).distinct()
        ).first():
            raise FileExistsError(
                f"{folder} holds {unexpected.account_id}/{unexpected.file_path} of another restore"
            )


def _escape_from_lines(blobs: DataFrame) -> DataFrame:
    text = regexp_replace(
        decode("content", _BYTE_PRESERVING_CHARSET), r"(?md)^>*+From ", ">$0"
    )
    return blobs.select(*BLOB_KEY, text.alias("text"))


def _format_mbox_entry() -> Column:
    received = format_asctime(coalesce("received_at", lit(EPOCH)))
    terminator = when(col("text").endswith("\n"), "\n").otherwise("\n\n")
    return concat(lit("From MAILER-DAEMON "), received, lit("\n"), "text", terminator)
