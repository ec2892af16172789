"""Search documents, which represent an archived email and its message body as eleven text fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, posexplode_outer

from mailcellar.functions import text
from mailcellar.operators.messages import parse_bodies, with_messages
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.inversion import build_inverted_index
from mailcellar.search.query import FIELDS

# Sentinel term that every document implicitly contains once, in a field of the same name.
EVERY = "every"

# Multi-valued fields and their source expressions in an email record. Servers don't provide Bcc recipients.
LIST_FIELDS = {
    "from_name": "from_addrs.name",
    "from_email": "from_addrs.email",
    "to_name": "to_addrs.name",
    "to_email": "to_addrs.email",
    "cc_name": "cc_addrs.name",
    "cc_email": "cc_addrs.email",
    "bcc": "CAST(array() AS array<string>)",
}


def documents(emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return emails that have a raw message, with its parsed ``body``. ``emails`` must have one row per email."""
    return with_messages(emails, blobs, parse_bodies)


def filter_emails_with_blob(emails: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return emails that have a matching blob and so become documents, without reading blob content."""
    return lookup_join(
        emails, blobs.select(*BLOB_KEY).distinct(), BLOB_KEY, "left_semi"
    )


def with_record_fields(emails: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add the subject and selected address fields in result format, replacing nulls with empty values."""
    list_columns = {
        field: expr(
            f"transform(ifnull({source_sql}, array()), value -> ifnull(value, ''))"
        )
        for field, source_sql in LIST_FIELDS.items()
        if field in fields
    }
    return emails.withColumns({"subject": expr("ifnull(subject, '')"), **list_columns})


def field_terms(field: str) -> Column:
    """Tokenize a document field into an array of terms indexed by position."""
    return text.tokenize(_field_text(field))


def terms_by_field(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return one row per document and non-empty field, with the field's ``terms`` array."""
    return _texts_by_field(docs, fields).select(
        *EMAIL_KEY, "field", text.tokenize("text").alias("terms")
    )


def tokens(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return one row per token retained by the tokenizer, with its ``field``, ``position`` and ``term``."""
    # With an inner explode, Spark would infer a non-empty array filter that tokenizes every text a second time.
    exploded_terms = posexplode_outer("terms").alias("position", "term")
    return (
        terms_by_field(docs, fields)
        .select(*EMAIL_KEY, "field", exploded_terms)
        .filter(isnotnull("term"))
    )


def postings(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return one row per document, field and term. No row holds a full posting list, so none grows with the index."""
    return build_inverted_index(_texts_by_field(docs, fields))


def _texts_by_field(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{field}', {_field_text(field)}" for field in fields)
    return docs.selectExpr(
        *EMAIL_KEY, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    ).filter("text <> ''")


def _field_text(field: str) -> str:
    if field == EVERY:
        return f"'{EVERY}'"
    return (
        text.join_with_gaps_sql(LIST_FIELDS[field])
        if field in LIST_FIELDS
        else f"ifnull({field}, '')"
    )
