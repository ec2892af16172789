"""Column expressions over the properties of email and mailbox records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    map_filter,
    map_keys,
    md5,
    sha2,
    sort_array,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

# Ids that are safe as file names: JMAP id characters only, short enough to leave room for an extension.
_SAFE_ID = r"\A[A-Za-z0-9_-]{1,250}\z"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_missing(id_col: Column | str) -> Column:
    """Check whether an id is null or empty."""
    return null_to_empty(id_col) == ""


def is_safe_id(id_col: Column | str) -> Column:
    """Check whether an id can be used in a file path without risk of path traversal."""
    return null_to_empty(id_col).rlike(_SAFE_ID)


def members(set_col: Column | str) -> Column:
    """Return a JMAP set's members (keys mapped to true) in byte order. A null set gives an empty array."""
    member_keys = map_keys(map_filter(set_col, lambda _, is_member: is_member))
    return coalesce(sort_array(array_distinct(member_keys)), array())


def has_keyword(keyword: str) -> Column:
    """Check whether an email has a keyword set to true. Never returns null."""
    return col("keywords")[keyword].eqNullSafe(True)


def normal_address(email: Column | str) -> Column:
    """Normalize an email address for comparison by trimming and lowercasing it."""
    return lower(trim(email))


def distinct_addresses(*address_cols: str) -> Column:
    """Return the distinct, non-empty normalized addresses from the given address list columns."""
    emails = concat(*(coalesce(f"{name}.email", array()) for name in address_cols))
    return array_distinct(
        F.filter(transform(emails, normal_address), lambda address: address != "")
    )


def sender_domain() -> Column:
    """Return the first sender's domain (after the last ``@``), or an empty string if there is none."""
    sender = get("from_addrs.email", 0)
    return when(
        sender.contains("@"), normal_address(substring_index(sender, "@", -1))
    ).otherwise("")


def format_set_members(set_col: Column | str) -> Column:
    """Format the members of a JMAP set as a comma-separated string."""
    return array_join(members(set_col), ",")


def email_text_columns() -> dict[str, Column]:
    """Flatten an email's sets and lists to comma-separated strings, for reports that don't support nested types."""

    def format_addresses(name: str) -> Column:
        formatted = transform(
            name,
            lambda addr: concat_ws(
                "", addr["name"], lit(" <"), addr["email"], lit(">")
            ),
        )
        return concat_ws(",", formatted)

    return {
        "mailbox_ids": format_set_members("mailbox_ids"),
        "keywords": format_set_members("keywords"),
        "message_id": concat_ws(",", "message_id"),
        **{
            name: format_addresses(name)
            for name in ("from_addrs", "to_addrs", "cc_addrs")
        },
    }


def size_bytes() -> Column:
    """Return the size of ``content`` in bytes."""
    return length("content").cast("bigint").alias("size_bytes")


def content_md5() -> Column:
    """Return the MD5 checksum of ``content``, used in reports to show that the bytes are unchanged."""
    return md5("content").alias("content_md5")


def content_digest() -> Column:
    """Return a collision-resistant SHA-256 digest of ``content``, to compare messages without shuffling them."""
    return unhex(sha2("content", 256)).alias("digest")
