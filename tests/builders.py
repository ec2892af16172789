"""Builders for small landing tables. All emails, names and addresses in the tests are synthetic."""

import json
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FLAGS_TYPE = pa.map_(pa.string(), pa.bool_())
_ADDRESSES_TYPE = pa.list_(pa.struct({"name": pa.string(), "email": pa.string()}))
_COUNT_COLUMNS = (
    "sort_order",
    "total_emails",
    "unread_emails",
    "total_threads",
    "unread_threads",
)
_DELIVERY_COUNTER = count(1)

_COLUMNS = {
    "mail_accounts": "account_id name host auth_mode storage_scheme storage_root search_enabled max_objects_in_get",
    "emails": "record_no account_id id blob_id mailbox_ids keywords received_at message_id from_addrs to_addrs "
    "cc_addrs subject landed_at",
    "blobs": "blob_id account_id content landed_at",
    "mailboxes": f"record_no account_id id name parent_id role {' '.join(_COUNT_COLUMNS)} my_rights is_subscribed landed_at",
    "stored_objects": "object_path account_id content modified_at",
    "search_requests": "request_id account_id query_text result_fields result_limit asked_at",
    "nested_requests": "request_id account_id query_text result_fields result_limit asked_at",
    "fetch_requests": "fetch_id account_id kind object_id request_id asked_at",
}
_TYPES = {
    **dict.fromkeys(
        ("account_id", "record_no", "request_id", "fetch_id", *_COUNT_COLUMNS),
        pa.int64(),
    ),
    **dict.fromkeys(("max_objects_in_get", "result_limit"), pa.int32()),
    **dict.fromkeys(("search_enabled", "is_subscribed"), pa.bool_()),
    **dict.fromkeys(
        ("received_at", "landed_at", "modified_at", "asked_at"), _TIMESTAMP_TYPE
    ),
    **dict.fromkeys(("mailbox_ids", "keywords", "my_rights"), _FLAGS_TYPE),
    **dict.fromkeys(("from_addrs", "to_addrs", "cc_addrs"), _ADDRESSES_TYPE),
    **dict.fromkeys(("message_id", "result_fields"), pa.list_(pa.string())),
    "content": pa.binary(),
}


def utc_datetime(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


JANUARY = utc_datetime("2024-01-10 12:00:00")
MAY = utc_datetime("2024-05-10 12:00:00")


def write_landing(landing_dir, as_folders=False, **tables):
    """Write every landing table, leaving unspecified ones empty.

    Rows missing their leading ID column are numbered sequentially. All rows are written in reverse order.
    """
    for table in _COLUMNS:
        path = landing_dir / f"{table}.parquet"
        _write_table(
            path / "first.parquet" if as_folders else path,
            table,
            tables.get(table, []),
            first_number=1,
        )
    return str(landing_dir)


def append_delivery(landing_dir, name=None, **tables):
    """Append a Parquet file to each given table and return the paths. The tables must be stored as directories."""
    delivery_no = next(_DELIVERY_COUNTER)
    paths = [
        landing_dir / f"{table}.parquet" / f"{name or delivery_no}.parquet"
        for table in tables
    ]
    for path, (table, rows) in zip(paths, tables.items()):
        _write_table(path, table, rows, first_number=1000 * delivery_no)
    return paths


def _write_table(path, table, rows, first_number):
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _TYPES.get(name, pa.string()) for name in _COLUMNS[table].split()}
    )
    numbered_rows = [
        {schema.names[0]: number, **row}
        for number, row in enumerate(rows, start=first_number)
    ]
    pq.write_table(pa.Table.from_pylist(numbered_rows[::-1], schema), path)


def account(account_id=1, **changes):
    defaults = {
        "name": "personal",
        "host": "mail.example",
        "auth_mode": "token",
        "storage_scheme": "Fs",
    }
    return {"account_id": account_id, **defaults, "search_enabled": True, **changes}


def address(email, name=None):
    return {"name": name, "email": email}


def email(email_id, received_at=JANUARY, **changes):
    defaults = {
        "account_id": 1,
        "blob_id": f"B{email_id}",
        "mailbox_ids": {"in": True},
        "landed_at": JANUARY,
    }
    return {"id": email_id, "received_at": received_at, **defaults, **changes}


def message(html, *headers):
    return "\r\n".join(
        [*headers, "Content-Type: text/html; charset=utf-8", "", html]
    ).encode()


def blob(blob_id, content="hello", **changes):
    raw = message(content) if isinstance(content, str) else content
    return {
        "account_id": 1,
        "blob_id": blob_id,
        "content": raw,
        "landed_at": JANUARY,
        **changes,
    }


def mailbox(mailbox_id, parent_id=None, **changes):
    defaults = {"account_id": 1, "name": mailbox_id.title(), "landed_at": JANUARY}
    return {"id": mailbox_id, "parent_id": parent_id, **defaults, **changes}


def stored_object(path, content, **changes):
    raw = (
        content
        if isinstance(content, bytes)
        else json.dumps(content, indent=1).encode()
    )
    return {
        "account_id": 1,
        "object_path": path,
        "content": raw,
        "modified_at": JANUARY,
        **changes,
    }


def search_request(query_text, **changes):
    return {
        "account_id": 1,
        "query_text": query_text,
        "asked_at": utc_datetime("2024-01-01"),
        **changes,
    }


def fetch_request(kind, object_id, **changes):
    return {
        "account_id": 1,
        "kind": kind,
        "object_id": object_id,
        "asked_at": MAY,
        **changes,
    }
