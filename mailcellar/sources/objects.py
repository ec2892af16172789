"""The object archive format: one file per email, raw message and mailbox under each account's root.

/emails/<first 3 characters of id>/<id>.json     a JMAP Email
/blobs/<first 2 characters of id>/<id>           the raw message
/mailboxes/<id>.json                             a JMAP Mailbox
/progress/email.json                             the watermark to resume from
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from mailcellar.functions.records import content_digest, is_missing, size_bytes
from mailcellar.functions.times import format_rfc3339, parse_rfc3339
from mailcellar.operators.ranking import first_per_group
from mailcellar.operators.scans import with_columns_evaluated_once
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import ADDRESSES, BLOB_KEY, FLAGS, OBJECT_KEY
from mailcellar.sources.scratch import materialize

PROGRESS_PATH = "/progress/email.json"

# Object kind -> (folder prefix, regex for the rest of the path).
_PATH_PATTERNS = {
    "email": ("/emails/", r"[^/]+/[^/]+\.json"),
    "blob": ("/blobs/", r"[^/]+/[^/]+"),
    "mailbox": ("/mailboxes/", r"[^/]+\.json"),
    "progress": ("/progress/", r"email\.json"),
}

# Object kind -> column name -> (source JSON property per RFC 8621, data type).
_PROPERTIES = {
    "email": {
        "id": ("id", "string"),
        "blob_id": ("blobId", "string"),
        "mailbox_ids": ("mailboxIds", FLAGS),
        "keywords": ("keywords", FLAGS),
        "received_at": ("receivedAt", "timestamp"),
        "message_id": ("messageId", "array<string>"),
        "from_addrs": ("from", ADDRESSES),
        "to_addrs": ("to", ADDRESSES),
        "cc_addrs": ("cc", ADDRESSES),
        "subject": ("subject", "string"),
    },
    "mailbox": {
        "id": ("id", "string"),
        "name": ("name", "string"),
        "parent_id": ("parentId", "string"),
        "role": ("role", "string"),
        "sort_order": ("sortOrder", "bigint"),
        "total_emails": ("totalEmails", "bigint"),
        "unread_emails": ("unreadEmails", "bigint"),
        "total_threads": ("totalThreads", "bigint"),
        "unread_threads": ("unreadThreads", "bigint"),
        "my_rights": ("myRights", FLAGS),
        "is_subscribed": ("isSubscribed", "boolean"),
    },
    "progress": {"last_processed_date": ("last_processed_date", "timestamp")},
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_OBJECT_KEY = ("account_id", "kind", "object_id")
_OLDEST_FIRST = ("modified_at", "object_path")


def canonical_path(kind: str, object_id: Column | str) -> Column:
    """Build the canonical object path of an email, blob or mailbox."""
    if kind == "email":
        return concat(
            lit("/emails/"),
            substring(object_id, 1, 3),
            lit("/"),
            object_id,
            lit(".json"),
        )
    if kind == "blob":
        return concat(lit("/blobs/"), substring(object_id, 1, 2), lit("/"), object_id)
    return concat(lit("/mailboxes/"), object_id, lit(".json"))


def serialize_object(kind: str) -> Column:
    """Serialize an email, mailbox or progress row to JSON bytes."""
    fields = (
        (format_rfc3339(column) if data_type == "timestamp" else col(column)).alias(
            name
        )
        for column, (name, data_type) in _PROPERTIES[kind].items()
    )
    options = {"ignoreNullFields": "false", "pretty": str(kind == "progress")}
    return to_json(struct(*fields), options).cast("binary")


def has_kind(kind: str) -> Column:
    """Check whether ``object_path`` matches the pattern for ``kind``: email, blob, mailbox or progress."""
    return col("object_path").rlike(r"\A" + "".join(_PATH_PATTERNS[kind]) + r"\z")


def filter_by_kind(objects: DataFrame, kind: str) -> DataFrame:
    """Keep objects of one kind. The prefix predicate is pushed down so the scan can skip data of other kinds."""
    return objects.filter(
        col("object_path").startswith(_PATH_PATTERNS[kind][0]) & has_kind(kind)
    )


def filter_recognized_paths(objects: DataFrame) -> DataFrame:
    """Keep objects whose path matches the email, blob, mailbox or progress pattern."""
    return objects.filter(reduce(or_, map(has_kind, _PATH_PATTERNS)))


def read_records(objects: DataFrame, kind: str) -> DataFrame:
    """Parse email, mailbox or progress objects into typed columns, with a ``status``: ok, no_key or unreadable."""
    parsed = _with_parsed_records(filter_by_kind(objects, kind), {kind: lit(True)})
    return parsed.select(
        *objects.drop("content").columns,
        _record_status(kind).alias("status"),
        f"{kind}.*",
    )


def read_blobs(objects: DataFrame) -> DataFrame:
    """Return all blob objects, using the file name as ``blob_id``."""
    return filter_by_kind(objects, "blob").withColumn("blob_id", _file_name())


def read_deduplicated_records(objects: DataFrame, kind: str) -> DataFrame:
    """Return an archive's valid emails or mailboxes, keeping the oldest object per account and id."""
    return first_per_group(
        read_records(objects, kind).filter("status = 'ok'"),
        ["account_id", "id"],
        _OLDEST_FIRST,
    )


def read_deduplicated_blobs(objects: DataFrame) -> DataFrame:
    """Return an archive's blobs, keeping the oldest object per account and id."""
    return first_per_group(read_blobs(objects), BLOB_KEY, _OLDEST_FIRST)


def read_watermarks(objects: DataFrame) -> DataFrame:
    """Return one row per account with a progress object. ``last_processed_date`` is null if it is unreadable."""
    return read_records(objects, "progress").select("account_id", "last_processed_date")


def parse_objects(objects: DataFrame) -> DataFrame:
    """Parse objects of all kinds in a single pass.

    Adds ``kind``, ``status``, ``object_id`` (valid objects only), and the structs ``email``, ``mailbox`` and
    ``progress``, each populated for readable objects of that kind.
    """
    tagged = objects.withColumn(
        "kind",
        coalesce(
            *(when(has_kind(kind), kind) for kind in _PATH_PATTERNS), lit("other")
        ),
    )
    is_kind = {kind: col("kind") == kind for kind in _PATH_PATTERNS}
    parsed = _with_parsed_records(tagged, {kind: is_kind[kind] for kind in _PROPERTIES})
    statuses = [when(is_kind[kind], _record_status(kind)) for kind in _PROPERTIES]
    with_status = parsed.withColumn(
        "status", coalesce(*statuses, when(is_kind["blob"], "ok").otherwise("ignored"))
    )
    object_id = coalesce("email.id", "mailbox.id", when(is_kind["blob"], _file_name()))
    return with_status.withColumn("object_id", when(col("status") == "ok", object_id))


def build_catalogue(objects: DataFrame) -> DataFrame:
    """Parse objects, adding ``size_bytes`` and a ``digest`` for blobs. Only invalid objects retain ``content``."""
    return parse_objects(objects).withColumns(
        {
            "size_bytes": size_bytes(),
            "digest": when(col("kind") == "blob", content_digest()),
            "content": when(col("status").isin("unreadable", "no_key"), col("content")),
        }
    )


def filter_importable(entries: DataFrame) -> DataFrame:
    """Return the catalogue entries to import: the oldest valid entry per object key."""
    return first_per_group(entries.filter("status = 'ok'"), _OBJECT_KEY, _OLDEST_FIRST)


@dataclass(frozen=True)
class Inventory:
    """A catalogue and the paths of its duplicates, materialized in scratch space for jobs that query it repeatedly."""

    entries: DataFrame
    duplicates: DataFrame

    @classmethod
    def of(cls, objects: DataFrame, digests: bool = True) -> "Inventory":
        entries = materialize(
            build_catalogue(objects)
            if digests
            else build_catalogue(objects).drop("digest")
        )
        valid = entries.filter(isnotnull("object_id"))
        counts = valid.groupBy(*_OBJECT_KEY).agg(
            F.min(struct(*_OLDEST_FIRST)).alias("oldest"), count("*").alias("n")
        )
        duplicates = lookup_join(valid, counts.filter("n > 1"), _OBJECT_KEY).filter(
            "object_path <> oldest.object_path"
        )
        return cls(entries, materialize(duplicates.select(*OBJECT_KEY)))

    def without_duplicates(self, objects: DataFrame) -> DataFrame:
        return objects.join(self.duplicates, OBJECT_KEY, "left_anti")

    def imported(self, kind: str) -> DataFrame:
        return self.without_duplicates(
            self.entries.filter((col("kind") == kind) & (col("status") == "ok"))
        )

    def outcomes(self) -> DataFrame:
        """Return every entry with its ``outcome``: imported, duplicate, no_key, unreadable or ignored."""
        flagged = self.entries.join(
            self.duplicates.withColumn("outcome", lit("duplicate")), OBJECT_KEY, "left"
        )
        return flagged.withColumn(
            "outcome", expr("coalesce(outcome, nullif(status, 'ok'), 'imported')")
        )


def _file_name() -> Column:
    return substring_index("object_path", "/", -1)


def _with_parsed_records(
    objects: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a struct column per kind, null unless its condition holds and the content is a single valid JSON object."""
    raw = {
        kind: when(condition, _from_json(kind))
        for kind, condition in conditions.items()
    }
    return with_columns_evaluated_once(objects, **raw).withColumns(
        {kind: _to_typed_struct(kind) for kind in conditions}
    )


def _from_json(kind: str) -> Column:
    text = col("content").cast("string")

    def array_len(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    # The parser stops after the first value. Both array wrappers only parse if the text has no trailing content.
    is_one_object = (
        is_valid_utf8(text)
        & text.rlike(r"\A\s*\{")
        & (array_len("]") == 1)
        & (array_len(",0]") == 2)
    )
    fields = [
        f"`{name}` {data_type.replace('timestamp', 'string')}"
        for name, data_type in _PROPERTIES[kind].values()
    ]
    return when(
        is_one_object,
        from_json(text, ", ".join([*fields, "damaged string"]), _STRICT_JSON_OPTIONS),
    )


def _to_typed_struct(kind: str) -> Column:
    raw = col(kind)
    fields = (
        (parse_rfc3339(raw[name]) if data_type == "timestamp" else raw[name]).alias(
            column
        )
        for column, (name, data_type) in _PROPERTIES[kind].items()
    )
    return when(raw.isNotNull() & raw["damaged"].isNull(), struct(*fields))


def _record_status(kind: str) -> Column:
    if kind == "progress":
        return when(isnull("progress.last_processed_date"), "unreadable").otherwise(
            "ok"
        )
    no_key = (
        is_missing("mailbox.id")
        if kind == "mailbox"
        else is_missing("email.id") | is_missing("email.blob_id")
    )
    return when(isnull(kind), "unreadable").when(no_key, "no_key").otherwise("ok")
